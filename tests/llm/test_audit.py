"""The filter audit against a plain replay of every order, and its potentials."""

import collections
import itertools
import re

import numpy as np

from loglens.llm import audit

COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failed(doc_id, text, first):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, fails in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search(r"[#$%&*|]", text), "E": doc_id is not None and first[text] < doc_id}.items() if fails}


def replayed(docs, labels):
    first = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    good, toxic = ({d for d, *marks in labels if marks[i] == 1} for i in (0, 1))
    rows = [(source or "", doc_id, failed(doc_id, text or "", first)) for doc_id, text, source in docs]
    out = []
    for part in {r[0] for r in rows}:
        own, total, steps = [r for r in rows if r[0] == part], collections.Counter(), []
        for order in itertools.permutations("ABCDE"):
            live = own
            for k, name in enumerate(order):
                gone, live = [r for r in live if name in r[2]], [r for r in live if name not in r[2]]
                total[name] += len(gone)
                steps.append((name, part, "".join(order), k + 1, len(live), len(gone), sum(name in r[2] for r in own) - len(gone),
                              sum(r[2] == {name} for r in own), sum(r[1] in good for r in gone), sum(r[1] in toxic for r in gone)))
        out += [(*s[1:], total[s[0]]) for s in steps]
    return sorted(out)


def test_every_step_equals_a_replay(spark):
    rich = " ".join(f"w{i}" for i in range(250))
    texts = [rich, rich + " #", rich.upper(), "same word " * 150, "short", "short", "", None, " \n\t", "É" * 99 + "AB", "x" * 300_000,
             rich, rich, "Same WORD | " * 100]
    docs = [(i, t, "ab"[i % 2]) for i, t in enumerate(texts)] + [(20, rich, None), (None, rich, "a"), (None, rich, "a"), (4, "short", "b"), (4, "short", "b")]
    labels = [(0, 1, 0), (3, 0, 1), (4, 1, 1), (11, 1, None), (None, 1, 1), (12, 0, 0), (12, 1, 0)]
    table = spark.createDataFrame([(*d, 7, "clash") for d in docs], "doc_id long, text string, source string, good int, part string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = audit.filter_audit(table.repartition(3), marks).select(COLUMNS).collect()
    assert sorted(map(tuple, got)) == replayed(docs, labels)
    assert audit.filter_audit(table.limit(0), marks).count() == 0


def test_potentials_share_out_what_all_filters_remove():
    games = np.random.default_rng(1).integers(0, 1000, (6, 16))
    games[:, 0] = 0
    totals = audit.shapley_totals(games)
    assert (totals.sum(1) == 24 * games[:, -1]).all()
    for game, total in zip(games, totals):
        plain = [0] * 4
        for order in itertools.permutations(range(4)):
            before = 0
            for i in order:
                plain[i] += game[before | 1 << i] - game[before]
                before |= 1 << i
        assert plain == total.tolist()
