"""Conversations from messages that quote each other, as in mail and forums.

Quoted lines start with one ">" per level.  Each quoted passage is looked up as a
whole in what the same discussion's earlier messages wrote themselves, and line by
line if none holds it; the message that most of the quoted text comes from is the one
replied to.  The result has the messages without quotes, in reply order, ready for a
chat format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.storage import stored

_MARKS = r"^(?:[ \t]*>)+"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), r"\r?\n")


def own_text(text: Column) -> Column:
    """What a message says itself: its lines without quoted ones, trimmed."""
    return F.btrim(F.array_join(F.filter(_lines(text), lambda line: ~line.rlike(_MARKS)), "\n"), F.lit(" \t\r\n"))


def _parsed(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, the hashes of the message's ``own`` lines and its
    ``quotes``: runs of lines of one quote level, each line as hash and length of its
    normalised words.  Blank lines are left out."""
    def line(x: Column) -> Column:
        words = F.btrim(F.regexp_replace(F.lower(F.regexp_replace(x, _MARKS, "")), r"\s+", " "))
        return F.struct(F.regexp_count(F.regexp_extract(x, _MARKS, 0), F.lit(">")).alias("level"),
                        F.xxhash64(words).alias("hash"), F.length(words).alias("chars"))

    def run(start: Column, i: Column) -> Column:
        end = F.coalesce(F.get("_starts", i + 1), F.size("_lines") + 1)
        return F.struct(F.get("_lines", start - 1)["level"].alias("level"),
                        F.filter(F.slice("_lines", start, end - start), lambda x: x["chars"] > 0).alias("lines"))

    starts = F.filter(F.sequence(F.lit(1), F.size("_lines")), lambda i: (i == 1) | (
        F.get("_lines", i - 1)["level"] != F.get("_lines", i - 2)["level"]))
    own = F.filter("_lines", lambda x: (x["level"] == 0) & (x["chars"] > 0))
    return (messages.select("conv_id", "turn", F.transform(_lines(F.col("text")), line).alias("_lines"))
            .select("*", starts.alias("_starts"))
            .select("conv_id", "turn", own["hash"].alias("own"),
                    F.filter(F.transform("_starts", run), lambda q: (q["level"] > 0) & (F.size(q["lines"]) > 0)).alias("quotes")))


def link_replies(messages: DataFrame) -> DataFrame:
    """``conv_id`` and ``turn`` of every message that quotes an earlier one of its
    discussion, and ``reply_to``, that message's turn.

    A passage comes from the latest earlier message that holds it whole, in lines that
    follow each other; if none does, each of its lines comes from the latest that wrote
    it.  The outermost quote level with a known passage decides.  Of its sources the one
    with most characters that no other message wrote wins, then the one with most
    characters, then the later one: greetings and signatures decide only by themselves.
    """
    parsed = stored(_parsed(messages.where("conv_id IS NOT NULL AND turn IS NOT NULL")), "message-lines")
    quoted = (parsed.select("conv_id", "turn", F.posexplode("quotes").alias("place", "quote"))
              .select("conv_id", "turn", "place", "quote.level", "quote.lines"))
    # a message is indexed under its passages of just those lengths that its discussion quotes
    lengths = quoted.groupBy("conv_id").agg(F.array_union(F.array(F.lit(1)), F.collect_set(F.size("lines"))).alias("lengths"))
    held = F.flatten(F.transform(F.filter("lengths", lambda n: n <= F.size("own")), lambda n: F.transform(
        F.sequence(F.lit(1), F.size("own") - n + 1), lambda i: F.xxhash64(F.slice("own", i, n)))))
    written = parsed.join(lengths, "conv_id").select("conv_id", "turn", F.explode(F.array_distinct(held)).alias("passage"))

    whole = F.struct(F.lit(True).alias("whole"), F.xxhash64(F.col("lines")["hash"]).alias("passage"),
                     F.aggregate("lines", F.lit(0), lambda n, x: n + x["chars"]).alias("chars"))
    single = F.transform(F.filter("lines", lambda x: F.size("lines") > 1), lambda x: F.struct(
        F.lit(False).alias("whole"), F.xxhash64(F.array(x["hash"])).alias("passage"), x["chars"].alias("chars")))
    wanted = (quoted.select("conv_id", "turn", "place", "level", F.xxhash64("lines").alias("quote"),
                            F.explode(F.concat(F.array(whole), single)).alias("_part"))
              .select("conv_id", "turn", "place", "level", "quote", "_part.*"))

    # one pass in the order of turns finds the latest source, however many messages wrote a passage
    earlier = (Window.partitionBy("conv_id", "passage").orderBy("turn", F.col("writer").isNotNull())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (wanted.withColumn("writer", F.lit(None).cast(messages.schema["turn"].dataType))
             .unionByName(written.withColumn("writer", F.col("turn")), allowMissingColumns=True)
             .select("*", F.max("writer").over(earlier).alias("source"), F.min("writer").over(earlier).alias("_first"))
             .where("writer IS NULL AND source IS NOT NULL").repartition("conv_id", "turn"))
    by_quote = Window.partitionBy("conv_id", "turn", "place", "quote")
    votes = (found.withColumn("_held", F.max("whole").over(by_quote)).where("whole = _held")
             .groupBy("conv_id", "turn", "level", "source")
             .agg(F.sum("chars").alias("chars"), F.sum(F.when(F.col("source") == F.col("_first"), F.col("chars")).otherwise(0)).alias("sole")))
    return votes.groupBy("conv_id", "turn").agg(
        F.max_by("source", F.struct(-F.col("level"), "sole", "chars", "source")).alias("reply_to"))


def reply_threads(messages: DataFrame) -> DataFrame:
    """Messages (``conv_id``, ``turn``, ``role``, ``text``) as reply-ordered
    conversations, one row per message.

    ``text`` loses its quotes.  ``reply_to`` is the turn it answers (null if it quotes
    nothing known), ``thread`` the turn that its chain of replies starts from, and
    ``depth`` its place in that chain; a thread reads in the order of ``depth, turn``.
    A null text is empty.  Rows without ``conv_id`` or ``turn`` stay, without links;
    rows that share both have the same links.  Other columns are ignored.
    """
    links = stored(link_replies(messages), "reply-links")
    # each round doubles how far up its chain a message sees; those that see its start are settled
    state = links.select("conv_id", "turn", F.col("reply_to").alias("top"), F.lit(1).cast("long").alias("depth"),
                         F.lit(True).alias("open"))
    while True:
        upper = state.select("conv_id", F.col("turn").alias("top"), F.col("top").alias("_top"), F.col("depth").alias("_depth"),
                             F.col("open").alias("_open"))
        looked = state.where("open").join(upper, ["conv_id", "top"], "left").select(
            "conv_id", "turn", F.coalesce("_top", "top").alias("top"),
            (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"), F.coalesce("_open", F.lit(False)).alias("open"))
        state = stored(state.where("NOT open").unionByName(looked), "reply-chains")
        if state.where("open").isEmpty():
            break
    placed = state.drop("open").join(links, ["conv_id", "turn"])
    return (messages.select("conv_id", "turn", "role", "text").join(placed, ["conv_id", "turn"], "left")
            .select("conv_id", F.coalesce("top", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"), "turn",
                    "reply_to", "role", own_text(F.col("text")).alias("text")))
