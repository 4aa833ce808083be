"""Personal data in texts: e-mail and IP addresses, payment cards, phone numbers.

Strict patterns with checks (octets, card checksum, digit counts) always count.
Looser generators propose further spans: addresses written with "(at)", numbers with
other separators or without a country code.  Boosted trees score these by their form
and their surroundings, and a threshold per kind, set on rows kept from training,
decides which are accepted.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loglens.llm import text as texts_of
from loglens.llm.boosting import BoostedTrees

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

_AT = re.compile(r" ?[\[({] ?(?:at|AT|@) ?[\])}] ?")
_LOOSE_HOST = re.compile(r"[A-Za-z0-9-]+(?:(?:\.| ?[\[({] ?(?:dot|DOT|\.) ?[\])}] ?)[A-Za-z0-9-]+)+")
_LOOSE = {
    "ip": re.compile(r"(?<![0-9.])[0-9]{1,3}(?: ?[\[({]\.[\])}] ?[0-9]{1,3}){3}(?![0-9])"),
    "card": re.compile(r"(?<![0-9])[0-9]{3,6}(?:[ ./_-]{0,2}[0-9]{3,6}){2,4}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9+.])\(?[0-9]{2,5}\)?(?:[ ./-]{1,2}\(?[0-9]{2,5}\)?){1,5}(?![0-9])"),
}
# words before a span that often name its kind
_HINTS = {
    "email": ("mail", "contact", "write", "reach", "address"), "ip": ("ip", "host", "server", "address", "client"),
    "card": ("card", "visa", "credit", "payment", "account"), "phone": ("tel", "phone", "call", "mobile", "fax"),
}
_AROUND = 30
_DATE = re.compile(r"(?<![0-9])(?:(?:19|20)[0-9]{2}([./-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([./-])[0-9]{1,2}\2(?:19|20)[0-9]{2})(?![0-9])")


def passes_checksum(digits: str) -> bool:
    """The Luhn check of card numbers: from the right, every second digit doubled."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, str, int]]:
    """Start, kind and end of every strict match, leftmost and non-overlapping per
    kind; a match that fails its check is dropped whole."""
    out, free = [], 0
    at = text.find("@")
    while at >= 0:  # start from the sign: a pattern from the left takes quadratic time on long words
        start = free + len(text[free:at].rstrip(_LOCAL))
        host = _HOST.match(text, at) if start < at else None
        if host:
            out.append((start, "email", free := host.end()))
        at = text.find("@", max(at + 1, free))
    if not _DIGIT.search(text):
        return out
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p) <= 255 for p in (x.lstrip("0") or "0" for x in m[0].split("."))):
            out.append((m.start(), "ip", m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_checksum(digits):
            out.append((m.start(), "card", m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
            out.append((m.start(), "phone", m.end()))
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[1])))


def proposed_spans(text: str) -> list[tuple[int, str, int]]:
    """Spans of the loose generators; they may overlap each other and strict ones."""
    out = []
    for m in _AT.finditer(text):
        before = text[max(0, m.start() - 64):m.start()]
        start = m.start() - len(before) + len(before.rstrip(_LOCAL))
        if start < m.start() and (host := _LOOSE_HOST.match(text, m.end())):
            out.append((start, "email", host.end()))
    if _DIGIT.search(text):
        out += [(m.start(), kind, m.end()) for kind, pattern in _LOOSE.items() for m in pattern.finditer(text)]
    return out


def refuted(kind: str, span: str) -> bool:
    """Whether a check rules out that a proposed span is such a datum."""
    if kind == "email":
        return not re.search(r"[A-Za-z]{2}$", span)  # no top-level domain ends in a digit
    if kind == "ip":
        return any(int(g) > 255 for g in re.findall("[0-9]+", span))
    digits = "".join(c for c in span if c in "0123456789")
    if kind == "card":
        return not (12 <= len(digits) <= 19 and passes_checksum(digits))
    return not 9 <= len(digits.removeprefix("00")) <= 15 or bool(_DATE.search(span))


def features(text: str, start: int, kind: str, end: int) -> list[float]:
    """Form of a span and its surroundings."""
    span = text[start:end]
    digits = "".join(c for c in span if c in "0123456789")
    groups = re.findall("[0-9]+", span)
    before, after = text[max(0, start - _AROUND):start], text[end:end + _AROUND]
    return [
        KINDS.index(kind), len(span), len(digits), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
        bool(digits) and passes_checksum(digits), all(len(g) <= 3 and int(g) <= 255 for g in groups),
        len({c for c in span if not c.isalnum()}), "(" in span, span[:1] in "0(", "." in span, "-" in span, "/" in span,
        any(h in before.lower() for h in _HINTS[kind]), bool(before) and not before[-1].isspace(),
        bool(after) and not (after[0].isspace() or after[0] in ".,;:!?)"), sum(c.isdigit() for c in before + after)]


def _loosened(kind: str, span: str, r: random.Random) -> str:
    """The same datum as people also write it."""
    if kind == "email":
        user, host = span.split("@")
        return user + r.choice([" (at) ", "[at]", " [at] "]) + host.replace(".", r.choice([".", " [dot] ", " (dot) "]))
    if kind == "ip":
        return span.replace(".", r.choice(["[.]", "(.)"]))
    digits = "".join(c for c in span if c.isdigit())
    if kind == "card":
        return r.choice([".", "/", "_", "  "]).join(digits[i:i + 4] for i in range(0, len(digits), 4))
    local = digits[-10:]
    return r.choice([f"({local[:3]}) {local[3:6]}-{local[6:]}", f"{local[:3]}-{local[3:6]}-{local[6:]}",
                     f"{local[:3]}.{local[3:6]}.{local[6:]}", f"00{digits[:-10]} {local[:3]} {local[3:]}"])


def _spoiled(kind: str, span: str, r: random.Random) -> str:
    """A span of a similar look that is no such datum."""
    if kind == "ip":
        return re.sub("[0-9]+", lambda m: str(r.randint(256, 999)), span)
    return re.sub("[0-9]", lambda m: str(r.randint(0, 9)), span) if kind == "card" else re.sub(
        "[0-9]+", lambda m: str(r.randint(10, 99999)), span)


@dataclass
class SpanModel:
    """Boosted trees and the lowest accepted score of each kind."""

    trees: BoostedTrees | None
    thresholds: dict[str, float]

    def accepted(self, text: str, strict: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
        """Proposed spans that no check refutes, that score enough and touch no strict
        span; of those that overlap, the best stays."""
        found = [s for s in proposed_spans(text) if self.thresholds.get(s[1], 2) <= 1
                 and not any(s[0] < e and b < s[2] for b, _, e in strict) and not refuted(s[1], text[s[0]:s[2]])]
        if not found or self.trees is None:
            return []
        out: list[tuple[int, str, int]] = []
        scores = self.trees.scores(np.array([features(text, *s) for s in found], float))
        for score, span in sorted(zip(scores, found, strict=True), key=lambda x: (-x[0], x[1])):
            if score >= self.thresholds[span[1]] and not any(span[0] < e and b < span[2] for b, _, e in out):
                out.append(span)
        return out


def train(docs: DataFrame, sample: int = 4000, precision: float = 0.95, seed: int = 11) -> SpanModel:
    """Fit on at most ``sample`` different texts with digits or an "@", those of the
    smallest hashes.  Only hashes are compared over all texts.

    Strict spans, rewritten in looser forms in their own surroundings, are the
    positive rows; spoiled copies of them and proposed spans that a check refutes are
    the negative ones.  Other proposed spans may be real data in just those looser
    forms, so they teach nothing.  A third of the rows sets each kind's threshold:
    the lowest score from which ``precision`` holds.  A kind without such a score, or
    an empty sample, accepts nothing beyond strict spans.
    """
    texts = docs.select("text", F.xxhash64("text").alias("h")).where(F.col("text").rlike("[0-9@]"))
    last = texts.select("h").distinct().orderBy("h").limit(sample).agg(F.max("h")).first()[0]
    picked = texts.where(F.col("h") <= last) if last is not None else texts.limit(0)
    rows = picked.dropDuplicates(["h"]).orderBy("h").limit(sample).select("text").toLocalIterator()
    r = random.Random(seed)
    x, y = [], []
    for (text,) in rows:
        strict = strict_spans(text)
        for start, kind, end in strict:
            for truth, variant in ((1, _loosened(kind, text[start:end], r)), (0, _spoiled(kind, _loosened(kind, text[start:end], r), r))):
                near = text[max(0, start - 100):start] + variant + text[end:end + 100]
                for s in proposed_spans(near):
                    if s[1] == kind and s[0] <= min(start, 100) + 2 and s[2] >= min(start, 100) + len(variant) - 2 \
                            and (truth or kind == "phone" or kind != "email" and refuted(kind, near[s[0]:s[2]])):
                        x.append(features(near, *s))
                        y.append(truth)
        for s in proposed_spans(text):
            if refuted(s[1], text[s[0]:s[2]]) and not any(s[0] < e and b < s[2] for b, _, e in strict):
                x.append(features(text, *s))
                y.append(0)
    if not x or not 0 < sum(y) < len(y):
        return SpanModel(None, {})
    x, y = np.array(x, float), np.array(y, float)
    kept = np.arange(len(y)) % 3 == 0
    trees = BoostedTrees().fit(x[~kept], y[~kept])
    scores, thresholds = trees.scores(x[kept]), {}
    for i, kind in enumerate(KINDS):
        own = x[kept][:, 0] == i
        order = np.argsort(-scores[own], kind="stable")
        right = np.cumsum(y[kept][own][order]) / np.arange(1, own.sum() + 1)
        if (good := np.flatnonzero(right >= precision)).size:
            thresholds[kind] = max(0.5, float(scores[own][order][good[-1]]))
    return SpanModel(trees, thresholds)


def _joined(spans: list[tuple[int, str, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in sorted(spans, key=lambda s: (s[0], KINDS.index(s[1]), s[2])))


def redacted(text: str, spans: str) -> str:
    """``text`` with every span replaced by its kind in brackets; overlapping spans
    are replaced together under the first one's kind."""
    out, at = [], 0
    for kind, start, end in (s.split(":") for s in spans.split(",") if s):
        if int(start) >= at:
            out += [text[at:int(start)], f"[{kind}]"]
        at = max(at, int(end))
    return "".join([*out, text[at:]])


def find_personal_data(docs: DataFrame, model: SpanModel, redact: bool = False) -> DataFrame:
    """``docs`` with ``strict_spans`` and ``spans``: ``kind:start:end`` by start, in code
    points, end exclusive, joined by commas.  ``spans`` adds what the model accepts.

    With ``redact`` the text is replaced by its redacted form.  A null text has no
    spans (and is redacted to an empty one).  Columns named like the new ones are
    replaced; all others are kept.
    """
    docs = docs.drop("strict_spans", "spans")
    names = docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in texts_of.slices(batch):
                strings = texts.to_pylist()
                strict = [strict_spans(t) for t in strings]
                spans = [_joined(s + shared.value.accepted(t, s)) for t, s in zip(strings, strict, strict=True)]
                columns = list(rows.columns)
                if redact:
                    columns[names.index("text")] = pa.array([redacted(t, s) for t, s in zip(strings, spans, strict=True)])
                yield pa.RecordBatch.from_arrays([*columns, pa.array([_joined(s) for s in strict], pa.string()),
                                                  pa.array(spans, pa.string())], [*names, "strict_spans", "spans"])

    schema = StructType([*docs.schema.fields, *(StructField(c, StringType()) for c in ("strict_spans", "spans"))])
    return docs.mapInArrow(searched, schema)


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of strict spans, and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, train(docs))
    number = lambda kind: F.regexp_count("strict_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, KINDS), F.sha2("strict_spans", 256).alias("base_sha256"), "spans")
