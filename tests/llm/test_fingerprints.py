"""Fingerprints: accuracy against exact shingle sets, and the order of neighbours."""

import hashlib
import random

import numpy as np

from loglens.llm import fingerprints


def shared(a: bytes, b: bytes) -> float:
    one, two = ({(bytes(7) + t)[i:i + 8] for i in range(len(t))} for t in (a, b))
    return len(one & two) / len(one | two)


def texts(n, seed=3):
    r = random.Random(seed)
    words = ["".join(r.choices("abcdefghijklmnopqrstuvwxyzäß", k=r.randint(2, 9))) for _ in range(3000)]
    return [" ".join(r.choices(words, k=r.choice([1, 3, 30, 300]))) for _ in range(n)]


def test_likeness_estimates_the_shared_shingles():
    a = texts(300)
    b = [fingerprints.edited(x, y) for x, y in zip(a, a[1:] + a[:1])]
    for bits in (4, 8):
        own, other = (fingerprints.fingerprints([t.encode() for t in x], bits=bits) for x in (a, b))
        error = fingerprints.likeness(own, other, bits) - [shared(x.encode(), y.encode()) for x, y in zip(a, b)]
        assert abs(error).mean() < 0.04 and abs(error.mean()) < 0.01
        assert (fingerprints.likeness(own, own, bits) == 1).all()


def test_empty_bins_take_the_value_of_filled_ones():
    minima = fingerprints.bin_minima([b"abc", b"", b"x" * 5000], 64)
    full = fingerprints.densified(minima)
    assert (full[1] == fingerprints._EMPTY).all()
    for sparse, filled in zip(minima[[0, 2]], full[[0, 2]]):
        assert (filled != fingerprints._EMPTY).all() and set(filled) == set(sparse) - {fingerprints._EMPTY}


def test_every_row_is_compared_with_the_next(spark):
    own = texts(60, 5)
    rows = [(i * 3, t) for i, t in enumerate([*own, None, "", own[4], "🙂é" * 7, "z" * 3_000_000])] + [(9, own[7]), (None, own[1])]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, place string, first int").repartition(5)
    got = fingerprints.compare_with_edits(docs).collect()
    assert len(got) == len(rows)
    unique = [r for r in rows if r[0] not in (9, None)]
    by_id = {r.doc_id: r for r in got}
    ordered = sorted(unique)
    for (i, text), (j, after) in zip(ordered, ordered[1:]):
        if 9 in range(i, j + 1):
            continue
        text, after = text or "", after or ""
        cut = len(text) // 4
        changed = (text[:len(text) - cut] + after[:cut]).encode()
        row = by_id[i]
        mine, other, follows = fingerprints.fingerprints([text.encode(), changed, after.encode()])
        assert (row.n_chars, row.edited_sha256, row.fingerprint, row.edited_fingerprint) == (
            len(text), hashlib.sha256(changed).hexdigest(), mine, other)
        assert np.allclose([row.near_edited, row.near_next], fingerprints.likeness([mine, mine], [other, follows]))
    assert fingerprints.compare_with_edits(docs.limit(0)).count() == 0
    assert fingerprints.compare_with_edits(docs.where("doc_id = 6")).first().near_next == 1


def test_fingerprint_column(spark):
    docs = spark.createDataFrame([(1, "one text"), (2, None), (3, "one text")], "fingerprint int, text string")
    got = fingerprints.with_fingerprints(docs).collect()
    assert [r.fingerprint for r in got] == fingerprints.fingerprints([b"one text", b"", b"one text"])
