"""Main text of web pages.

The markup gives text blocks and says which of them lie in an article and which in
page furniture (menus, footers, forms and the like).  Every page's blocks are compared
with those of the page with the nearest URL on the same host: blocks in their longest
common subsequence may belong to the site's template.  They go unless the markup shows
that they are part of the article, where passages may well be repeated.
"""

from __future__ import annotations

import bisect
import hashlib
import html
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.storage import stored

# elements without text of their own, elements around furniture, and elements that begin a new block
_RAW = "script style noscript template iframe svg canvas math object video audio title".split()
_RAW_ENDS = {name: re.compile(rf"</{name}\s*>", re.I) for name in _RAW}
_FURNITURE = "nav footer aside button select textarea label legend datalist menu dialog".split()
_BLOCKS = set("""address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot
    th thead tr ul""".split())
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_PAGE = {"html", "head", "body"}
_ARTICLES = ("article", "main")
# elements that end others by beginning, as those may lack an end tag, and what keeps outer ones open
_ENDS = {
    "li": (("li",), ("ul", "ol", "menu")), **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th", "caption"), ("table",))), "tr": (("tr", "td", "th", "caption"), ("table",)),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (("thead", "tbody", "tfoot", "tr", "caption"), ("table",)))}
# words that name furniture; "has-sidebar" and the like describe a layout
_WORDS = (r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|login|masthead|menu|modal|nav\w*|newsletter|"
          r"notices?|popup|promo\w*|related|replies|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|widget)")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAMED = re.compile(rf"(?<![a-z])(?<!has[-_])(?<!no[-_])(?<!with[-_])(?<!without[-_]){_WORDS}(?![a-z])", re.I)
# inside an article a part of a name says little: "related-work" and "social-history" are sections
_WHOLLY = re.compile(rf"(?:{_WORDS}[-_]?)+(?:[-_]?(?:area|bar|block|box|buttons?|container|form|item|links?|list|panel|section|thread|wrapper))?", re.I)
_MARKUP = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][^\s/>]*))")
_STOPS = re.compile("[>\"']")
_MANY_PAIRS = 100_000  # of equal blocks in two pages
# what the markup says of a block: text of the article, text of an element in it whose name hints at
# furniture, or text outside
_OWN, _DOUBTFUL, _OUTSIDE = range(3)


def _is_furniture(attributes: str, in_article: bool) -> bool:
    """Whether a class, an id or a role names furniture."""
    values = ("".join(filter(None, m.groups())) for m in _NAMES.finditer(attributes))
    if in_article:
        return any(_WHOLLY.fullmatch(name) for value in values for name in value.split())
    return any(_NAMED.search(value) for value in values)


def _tag_end(page: str, at: int) -> int:
    """Place of the ">" that ends a tag, quoted ones aside, or -1.  A quote that is never
    closed counts as none.  What is read once isn't read again for a later tag."""
    while stop := _STOPS.search(page, at):
        if stop[0] == ">":
            return stop.start()
        closed = page.find(stop[0], stop.end())
        at = closed + 1 if closed >= 0 else stop.end()
    return -1


def _tags(page: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """Start and end of each comment (nameless) and tag, with its name, whether it is an end
    tag, and its attributes.  To go on behind an element, send the place."""
    at = 0
    while found := _MARKUP.search(page, at):
        if found[3] is None:
            end = page.find("-->" if found[1] else ">", found.end())
            at = len(page) if end < 0 else end + (3 if found[1] else 1)
            sent = yield found.start(), at, "", False, ""
        else:
            end = _tag_end(page, found.end())
            if end < 0:  # nor does any later tag end
                return
            at = end + 1
            sent = yield found.start(), at, found[3].lower(), bool(found[2]), page[found.end():end]
        if sent is not None:
            at = sent
            yield 0, 0, "", False, ""  # what send() returns


class _Place(NamedTuple):
    """Where text lies: the furniture around its article, its article (0: none),
    whether it is furniture itself, and whether a name in its article hints at that."""

    around: int = 0
    article: int = 0
    skipped: bool = False
    doubtful: bool = False


class _Open:
    """The open elements, each with the place of the text before it."""

    def __init__(self) -> None:
        self.place = _Place()
        self.stack: list[tuple[str, _Place, bool]] = []
        self.where: dict[str, list[int]] = defaultdict(list)  # positions in the stack by name; "" has all blocks

    def last(self, *names: str) -> int:
        return max((self.where[n][-1] for n in names if self.where[n]), default=-1)

    def begin(self, name: str, place: _Place) -> None:
        for key in ("", name) if name in _BLOCKS or name in _FURNITURE else (name,):
            self.where[key].append(len(self.stack))
        self.stack.append((name, self.place, place.skipped and place != self.place))
        self.place = place

    def cut(self, at: int) -> None:
        self.place = self.stack[at][1]
        while len(self.stack) > at:
            name = self.stack.pop()[0]
            for key in ("", name) if name in _BLOCKS or name in _FURNITURE else (name,):
                self.where[key].pop()

    def make_way(self, name: str) -> None:
        """End the elements that ``name`` ends by beginning."""
        if name in _BLOCKS and self.where["p"] and self.last("p") == self.last(""):
            self.cut(self.last("p"))
        if name in _ENDS:
            ended, holders = _ENDS[name]
            held = self.last(*holders, *_ARTICLES)
            if ends := [self.last(n) for n in ended if self.last(n) > held]:
                self.cut(min(ends))

    def end(self, name: str) -> None:
        """An end tag ends what its element still holds, but an article lasts until its
        own, and elements within a line end no blocks unless they are furniture."""
        at = self.last(name)
        if at > (-1 if name in _ARTICLES else self.last(*_ARTICLES)) and (
                name in _BLOCKS or name in _FURNITURE or self.stack[at][2] or at > self.last("")):
            self.cut(at)


def blocks(page: str) -> tuple[list[str], list[str]]:
    """Text blocks of a page in order: those of its article or main part, and all
    others.  Furniture is left out of both."""
    found = _judged(page)
    return [line for kind, line in found if kind != _OUTSIDE], [line for kind, line in found if kind == _OUTSIDE]


def _judged(page: str) -> list[tuple[int, str]]:
    """Text blocks of a page in order, without furniture, and what the markup says of each.

    What looks like furniture may be a wrapper around the page.  A main part in it
    counts like any other.  Articles in it do if one of them is longer than all text
    outside; if not, and the page has no other article, they join the other blocks.
    """
    found: list[tuple[_Place, str]] = []
    held: list[str] = []
    elements, held_at, number, at = _Open(), _Place(), 0, 0

    def close() -> None:
        line = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if line:
            found.append((held_at, line))

    def hold(text: str) -> None:
        nonlocal held_at
        if text and not elements.place.skipped:
            held_at = elements.place
            held.append(text)

    tags = _tags(page)
    for start, end, name, ends, attributes in tags:
        hold(page[at:start])
        at = end
        if not name:
            continue
        if name in _BLOCKS:
            close()
        elif name == "br":
            hold(" ")
        if ends:
            elements.end(name)
            continue
        if name in _RAW:
            if not attributes.endswith("/"):
                end = _RAW_ENDS[name].search(page, at)  # may hold anything that looks like markup
                at = end.end() if end else len(page)
                tags.send(at)
            continue
        elements.make_way(name)
        place = elements.place
        if name in _VOID or name in _PAGE:
            continue
        number += 1
        if name in _ARTICLES:
            if place.skipped:
                place = _Place(0 if name == "main" else place.around, number)
            elif not place.article:
                place = _Place(0, number)
        elif not place.skipped and (name in _FURNITURE or name == ("form" if place.article else "header")
                                    or _is_furniture(attributes, bool(place.article))):
            place = _Place(number, 0, True)
        elif place.article and not place.doubtful and _is_furniture(attributes, False):
            place = place._replace(doubtful=True)
        elements.begin(name, place)
    hold(page[at:])
    close()

    wrapped: dict[_Place, int] = defaultdict(int)
    for place, line in found:
        if place.around:
            wrapped[place._replace(doubtful=False)] += len(line)
    inside = any(p.article and not p.around for p, _ in found)
    wrapper = max(wrapped, key=wrapped.__getitem__, default=_Place())
    outside = sum(len(line) for p, line in found if not p.around and bool(p.article) == inside)
    if wrapped[wrapper] > outside:
        inside = True
    elif inside:
        wrapper = _Place()
    return [((_DOUBTFUL if p.doubtful else _OWN) if p.article and (inside or not p.around) else _OUTSIDE, line)
            for p, line in found if p.around in (0, wrapper.around)]


def common(a: Sequence, b: Sequence) -> set[int]:
    """Places in ``a`` of a longest common subsequence of ``a`` and ``b``."""
    head = 0
    while head < min(len(a), len(b)) and a[head] == b[head]:
        head += 1
    tail = 0
    while tail < min(len(a), len(b)) - head and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    where = defaultdict(list)
    for j in range(len(b) - tail - 1, head - 1, -1):
        where[b[j]].append(j)
    ends_kept = {*range(head), *range(len(a) - tail, len(a))}
    if sum(len(where.get(a[i], ())) for i in range(head, len(a) - tail)) > _MANY_PAIRS:
        return ends_kept | {head + i for i in _common_of_repeated(a[head:len(a) - tail], b[head:len(b) - tail])}
    ends: list[int] = []  # smallest end in b of a common subsequence of each length
    links: list[tuple | None] = []
    for i in range(head, len(a) - tail):
        for j in where.get(a[i], ()):
            k = bisect.bisect_left(ends, j)
            link = (i, links[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                links.append(link)
            else:
                ends[k], links[k] = j, link
    out = ends_kept
    link = links[-1] if links else None
    while link:
        out.add(link[0])
        link = link[1]
    return out


def _common_of_repeated(a: Sequence, b: Sequence) -> set[int]:
    """The same for sequences that repeat few values, such as the cells of a large table: a
    step handles all places of ``b`` at once, as bits that are 0 where the length grows."""
    where: dict = defaultdict(int)
    for j, x in enumerate(b):
        where[x] |= 1 << j
    every = (1 << len(b)) - 1
    rows = [every]
    for x in a:
        met = rows[-1] & where.get(x, 0)
        rows.append((rows[-1] + met | rows[-1] - met) & every)
    out, i, j = set(), len(a), len(b)
    while i and j:
        if rows[i] >> j - 1 & 1:
            j -= 1
        else:
            i -= 1
            if rows[i] >> j - 1 & 1:
                out.add(i)
                j -= 1
    return out


class _End(NamedTuple):
    """The first or last page of a task: its host, its blocks, and those of the nearest
    different page of the host in the task, if any."""

    host: str
    own: list[int]
    other: list[int] | None


def _shared(own: Sequence[int], other: Sequence[int]) -> list[bool]:
    """For each block of a page, whether it is in the text it has in common with another."""
    places = common(own, other)
    return [i in places for i in range(len(own))]


def _neighbour(ends: dict[int, list[_End]], part: int) -> Sequence[int]:
    """Blocks of the nearest different page of the host before the first page of a task,
    or else after it; ``ends`` has the first and last page of every task."""
    first, last = ends[part]
    order = sorted(ends)
    at = order.index(part)
    for near, tasks in ((1, reversed(order[:at])), (0, order[at + 1:])):
        if near == 0 and (first.other is not None or last.host != first.host):
            return first.other or ()
        for task in tasks:
            end = ends[task][near]
            if end.host != first.host:
                break
            if end.own != first.own:
                return end.own
            if end.other is not None or ends[task][1 - near].host != first.host:
                if end.other is not None:
                    return end.other
                break
    return ()


def shared_blocks(pages: DataFrame) -> DataFrame:
    """For each of ``pages`` (``k1``, ``k2``, ``page_id``, ``url``, ``html``), which of its blocks it shares with
    the page of the nearest URL on its host: ``k1``, ``k2`` and the array ``shared``.

    A neighbour with exactly the same blocks is a copy and says nothing about the template, so the
    one before it counts.  Blocks are compared by 64-bit hashes, so that no text is moved.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [[int.from_bytes(hashlib.blake2b(line.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)
                      for _, line in _judged(h or "")] for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("k1", "k2", "page_id", "url")), pa.array(lines, pa.list_(pa.int64()))],
                                             ["k1", "k2", "page_id", "url", "lines"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The neighbour of a task's first pages may lie in another task, so these come without
        a result, and a last row tells what the task's ends look like."""
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        waiting: list[dict] = []  # first pages of a host, before its second different page is known
        before: dict | None = None
        start: _End | None = None

        def result(row: dict, other: Sequence[int]) -> dict:
            return {"k1": row["k1"], "k2": row["k2"], "shared": _shared(row["lines"], other)}

        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if before is not None and before["host"] != row["host"]:
                    out += [result(r, ()) for r in waiting]
                    waiting, before = [], row | {"pair": None}
                elif before is None:
                    before = row | {"pair": None}
                    start = _End(row["host"], row["lines"], None)
                elif row["lines"] != before["lines"]:
                    out += [result(r, row["lines"]) for r in waiting]
                    if start.other is None and before["pair"] is None and row["host"] == start.host:
                        start = start._replace(other=row["lines"])
                    waiting, before = [], row | {"pair": before["lines"]}
                if before["pair"] is not None:
                    out.append(result(row, before["pair"]))
                elif row["host"] == start.host:
                    out.append({"k1": row["k1"], "k2": row["k2"], "part": part})
                else:
                    waiting.append(row)
            yield pa.RecordBatch.from_pylist(out, _SHARED)
        out = [result(r, ()) for r in waiting]
        if before is not None:
            last = _End(before["host"], before["lines"], before["pair"])
            out.append({"part": part, "ends": [e._asdict() for e in (start, last)]})
        yield pa.RecordBatch.from_pylist(out, _SHARED)

    found = stored(pages.select("k1", "k2", "page_id", "url", "html").mapInArrow(
        hashed, "k1 long, k2 long, page_id long, url string, lines array<long>"), "page-blocks")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#]*)", 1)), F.lit(""))
    path = F.regexp_replace("url", r"^\w+://[^/?#]*", "")
    order = ["host", "path", "page_id", "k1", "k2"]
    results = stored(found.select("k1", "k2", "page_id", "lines", host.alias("host"), path.alias("path"))
                     .repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compared, _SHARED_COLUMNS), "page-shared")
    ends = {r.part: [_End(*e) for e in r.ends] for r in results.where("ends IS NOT NULL").select("part", "ends").collect()}
    open_parts = [r.part for r in results.where("ends IS NULL AND part IS NOT NULL").select("part").distinct().collect()]
    firsts = pages.sparkSession.createDataFrame(
        [(p, _shared(ends[p][0].own, _neighbour(ends, p))) for p in open_parts], "part long, first array<boolean>")
    return (results.where("ends IS NULL").join(F.broadcast(firsts), "part", "left")
            .select("k1", "k2", F.coalesce("shared", "first").alias("shared")))


def main_text(pages: DataFrame) -> DataFrame:
    """Main text of ``pages`` (``page_id``, ``url``, ``html``): ``page_id``, ``url``,
    ``text``, ``n_chars`` and ``n_shared``, the number of blocks outside page furniture that
    the page shares with its neighbour in URL order on the same host.

    Character references are decoded, white space in a block becomes one space, and
    blocks are joined by a line feed.  A null or empty page has an empty text.  Shared blocks
    are deleted from a page without an article or main element.  In an article they are deleted
    if an element's name hints at furniture, unless the neighbour has all the rest of the article
    too and so is a version of the same page.  Other columns are ignored, repeated rows are kept.
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_judged(h or "") for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("page_id", "url", "k1", "k2")), pa.array([[k for k, _ in f] for f in found], pa.list_(pa.int8())),
                 pa.array([[line for _, line in f] for f in found], pa.list_(pa.string()))], ["page_id", "url", "k1", "k2", "kinds", "lines"])

    # equal rows have equal keys and results
    content = ("page_id", "url", "html")
    keyed = pages.select(F.col("page_id").cast("long"), "url", "html").select(
        *content, F.xxhash64(*content).alias("k1"), F.xxhash64(F.lit(1), *content).alias("k2"))
    shared = shared_blocks(keyed).groupBy("k1", "k2").agg(F.first("shared").alias("shared"))
    found = keyed.mapInArrow(parsed, "page_id long, url string, k1 long, k2 long, kinds array<tinyint>, lines array<string>")
    both = found.join(shared, ["k1", "k2"])
    marked = F.exists("kinds", lambda k: k != _OUTSIDE)
    version = F.forall(F.zip_with("kinds", "shared", lambda k, s: (k != _OWN) | s), lambda x: x)
    flagged = both.select("page_id", "url", "kinds", "lines", "shared", marked.alias("marked"), version.alias("version"))

    def stays(_, i):
        kind, template = F.get("kinds", i), F.get("shared", i)
        return F.when(F.col("marked"), (kind == _OWN) | (kind == _DOUBTFUL) & (F.col("version") | ~template)).otherwise(~template)

    texts = flagged.select("page_id", "url", F.array_join(F.filter("lines", stays), "\n").alias("text"),
                           F.size(F.filter("shared", lambda s: s)).cast("long").alias("n_shared"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_shared")


_SHARED_COLUMNS = ("k1 long, k2 long, shared array<boolean>, part long, "
                   "ends array<struct<host: string, own: array<long>, other: array<long>>>")
_SHARED = pa.schema([
    ("k1", pa.int64()), ("k2", pa.int64()), ("shared", pa.list_(pa.bool_())), ("part", pa.int64()),
    ("ends", pa.list_(pa.struct([("host", pa.string()), ("own", pa.list_(pa.int64())), ("other", pa.list_(pa.int64()))])))])


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
