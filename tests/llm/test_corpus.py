"""Corpus operators on small made-up texts: against brute force, by round trip, and on
odd tables (nulls, repeated rows and ids, very long and empty texts, clashing columns)."""

import hashlib
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglens.llm import decontaminate, jaccard, lines, neighbours, packing, pages, personal, quality, replies, text, wavelet
from loglens.workspace import new_run_dir

DOCS = "doc_id long, text string, score string, n_lines string, spans string, _at int, source string"
WORDS = "the of river stone, Winter! light café naïve über 12.5 don't a%% b## <x>".split()


def sentence(r, n):
    return " ".join(r.choice(WORDS) for _ in range(n))


def documents(spark):
    r = random.Random(4)
    base = [sentence(r, r.randint(1, 60)) for _ in range(40)]
    near = [b.replace("river", "lake", 1) for b in base[:15]]
    texts = [*base, *near, *base[:5], None, "", " \n ", "one", "x" * 50_000, "word " * 30_000, "\n".join([base[0], base[1], base[0]])]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, base[3]), (3, base[9]), (None, base[2]), (None, None)]
    return spark.createDataFrame([(i, t, "s", "n", "p", 1, None) for i, t in rows], DOCS).repartition(3), rows


OPERATORS = {
    "personal": lambda d: personal.find_personal_data(d, personal.train(d), redact=True),
    "leaks": lambda d: decontaminate.contained_items(d, d.select(F.col("doc_id").alias("item_id"), "text")),
    "clean": lambda d: decontaminate.drop_contaminated(d, d.limit(3).select(F.col("doc_id").alias("item_id"), "text")),
    "packing": lambda d: packing.pack_documents(d, text.tokenizer_file()),
    "jaccard": jaccard.jaccard_components,
    "near copies": jaccard.drop_near_copies,
    "quality": lambda d: quality.score(d, quality.train(d, d.select("doc_id", F.lit(1).alias("quality")))),
    "lines": lines.dedup_lines,
}


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_odd_and_empty_tables(spark, name):
    docs, rows = documents(spark)
    out = OPERATORS[name](docs)
    if name in ("personal", "jaccard", "quality", "lines"):
        assert out.count() == len(rows)
    else:
        assert out.count() > 0
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_ids_match_the_tokenizer_and_return_from_the_shards(spark):
    docs, rows = documents(spark)
    tokenizer = Tokenizer.from_file(text.tokenizer_file())
    path = new_run_dir(spark, "test-shards")
    wavelet.write_shards(docs, path, text.tokenizer_file(), shard_tokens=700)
    got = wavelet.read_documents(spark, path).collect()
    at, want = 0, []
    for i, t in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((i, at, len(ids), zlib.crc32(ids)))
        at += len(ids)
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want
    assert wavelet.count_token(spark, path, 2).agg(F.sum("n")).first()[0] == len(rows)


def test_wavelet_matrix_answers_like_the_plain_ids():
    ids = np.random.default_rng(1).integers(0, 50, 3000).astype(np.uint16)
    m = wavelet.WaveletMatrix.build(ids, 6)
    assert (m.decode() == ids).all() and all(m.access(i) == ids[i] for i in (0, 511, 512, 2999))
    for token in (0, 7, 49, 63, 64):
        assert m.count(token) == (ids == token).sum() and m.count(token, 1000) == (ids[:1000] == token).sum()
        assert (m.positions(token) == np.flatnonzero(ids == token)).all()


def test_packing_covers_every_id_once_in_gapless_windows(spark):
    docs, rows = documents(spark)
    pieces = packing.pack_documents(docs, text.tokenizer_file()).collect()
    encoder = text.WordEncoder(text.tokenizer_file())
    assert sum(p.length for p in pieces) == sum(len(encoder.encode(pa.array([t or ""], pa.large_string()))[0]) + 1 for _, t in rows)
    windows = {}
    for p in pieces:
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length, p.window_tokens))
    for own in windows.values():
        own.sort()
        assert [o for o, _, _ in own] == list(np.cumsum([0, *(n for _, n, _ in own)]))[:-1]
        assert sum(n for _, n, _ in own) <= own[0][2] <= 2048
    assert sum(sum(n for _, n, _ in w) < w[0][2] for w in windows.values()) <= docs.rdd.getNumPartitions()


def test_packed_pieces_hold_the_ids_of_the_tokenizer(spark):
    from tokenizers import Tokenizer

    docs, rows = documents(spark)
    plain = Tokenizer.from_file(text.tokenizer_file())
    want = sorted(tuple([*plain.encode(t or "", add_special_tokens=False).ids, 1]) for _, t in rows)
    pieces = {}
    for p in packing.pack_documents(docs.withColumn("doc_id", F.monotonically_increasing_id()), text.tokenizer_file()).collect():
        pieces.setdefault(p.doc_id, []).append((p.start, p.length, p.ids_crc32, p.doc_tokens))

    def cut(ids, own):
        return [(s, n, zlib.crc32(np.array(ids[s:s + n], "<u4")), len(ids)) for s, n, _, _ in own]

    for own in map(sorted, pieces.values()):
        assert [s for s, _, _, _ in own] == list(np.cumsum([0, *(n for _, n, _, _ in own)]))[:-1]
        match = next(i for i, ids in enumerate(want) if len(ids) == own[0][3] and cut(ids, own) == own)
        want.pop(match)
    assert not want


def test_every_tier_gets_windows_and_fitting_documents_stay_whole():
    r = np.random.default_rng(3)
    packer, lengths = packing.Packer((8, 16, 32, 64), 0), [*r.integers(1, 60, 3000), *r.integers(64, 400, 400)]
    for i, n in enumerate(lengths):
        packer.add(i, np.arange(n, dtype=np.uint32))
    packer.pack(last=True)
    assert packer.held == 0 and all(packer.windows_out.values())
    pieces = {}
    for doc, start, n, _, total, _, _, _, _ in packer.out:
        pieces.setdefault(doc, []).append((start, n, total))
    assert all(sum(n for _, n, _ in own) == lengths[doc] for doc, own in pieces.items()) and len(pieces) == len(lengths)
    assert sum(len(own) > 1 for own in pieces.values() if own[0][2] <= 64) <= 30


def test_step_groups_are_even_over_small_partitions(spark):
    r = random.Random(7)
    docs = spark.createDataFrame([(i, sentence(r, 400)) for i in range(120)], "doc_id long, text string").repartition(12)
    pieces = packing.pack_documents(docs, text.tokenizer_file(), step_tokens=8192).where("offset = 0").collect()
    tokens = {}
    for p in pieces:
        own = tokens.setdefault(p.window_tokens, {})
        own[p.step_group] = own.get(p.step_group, 0) + p.window_tokens
    assert sum(map(len, tokens.values())) == len({p.step_group for p in pieces}) > 4
    assert all(n == 8192 for own in tokens.values() for _, n in sorted(own.items())[:-1])
    assert all(n <= 8192 for own in tokens.values() for n in own.values())
    assert sum(n < 8192 for own in tokens.values() for n in own.values()) <= len(tokens)


@pytest.mark.parametrize(("k", "t"), [(3, 0.9), (5, 0.8), (1, 0.5)])
@pytest.mark.parametrize("rare", [0, 4])
def test_jaccard_groups_match_all_pairs(spark, k, t, rare):
    r = random.Random(k)
    texts = [sentence(r, r.randint(1, 40)) for _ in range(60)]
    for _ in range(90):  # chains of copies with small edits
        words = r.choice(texts).split()
        words[r.randrange(len(words))] = r.choice(WORDS)
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {g.doc_id: g.component_id for g in jaccard.jaccard_components(docs, k, t, rare=rare, block=20).collect()}
    sets = []
    for x in texts:
        w = re.sub("[A-Z]", lambda m: m[0].lower(), x).split(" ")
        sets.append({tuple(w[i:i + k]) for i in range(max(1, len(w) - k + 1))})
    root = list(range(len(texts)))
    for _ in texts:
        before = root[:]
        for i, a in enumerate(sets):
            root[i] = min(root[j] for j, b in enumerate(sets) if len(a & b) >= t * len(a | b) - 1e-9)
        if root == before:
            break
    assert got == dict(enumerate(root))


def test_leaks_are_found_in_long_documents_only(spark):
    r = random.Random(8)
    vocabulary = [f"w{i}" for i in range(3000)]
    long = lambda n: [r.choice(vocabulary) for _ in range(n)]
    items = [long(n) for n in (5, 9, 30, 80)]
    docs = [long(4000) + items[i] + long(50) for i in range(4)] + [long(4000) for _ in range(4)] + [long(40) + items[3][:30]]
    frame = lambda rows, name: spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(rows)], f"{name} long, text string")
    found = decontaminate.contained_items(frame(docs, "doc_id"), frame(items, "item_id")).collect()
    assert {(f.doc_id, f.item_id) for f in found} == {(i, i) for i in range(4)}
    assert decontaminate.drop_contaminated(frame(docs, "doc_id"), frame(items, "item_id")).count() == 5


def test_line_dedup_keeps_lines_of_the_first_document(spark):
    docs, rows = documents(spark)
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line).strip(text.SPACES)
    place, owner = lambda i: 2**63 if i is None else i, {}
    for i, t in rows:
        for line in (t or "").split("\n"):
            owner[key(line)] = min(owner.get(key(line), 2**63), place(i))
    want = []
    for i, t in rows:
        kept = [x for x in (t or "").split("\n") if len(key(x)) < 10 or owner[key(x)] == place(i)]
        want.append((i, hashlib.md5("\n".join(kept).encode()).hexdigest()))
    got = [(r.doc_id, hashlib.md5(r.text.encode()).hexdigest()) for r in lines.dedup_lines(docs, fanout=2).collect()]
    order = lambda r: (place(r[0]), r[1])
    assert sorted(got, key=order) == sorted(want, key=order)


def test_strict_spans_match_plain_patterns():
    r = random.Random(3)
    for _ in range(5000):  # made-up strings of pieces that look like personal data
        t = "".join(r.choice(["a", "@", ".", "25", "+", "-", " ", "é", "4111 1111 1111 1111", "b.c"]) for _ in range(20))
        mail = [(m.start(), m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", t)]
        assert [(a, b) for a, kind, b in personal.strict_spans(t) if kind == "email"] == mail
    # a made-up card number, phone number and address
    t = "Pay 4111-1111-1111-1111, call +1 (017) 555-7713 or ask 10.0.0.256 and 10.0.0.1"
    assert [t[a:b] for a, _, b in personal.strict_spans(t)] == ["4111-1111-1111-1111", "+1 (017) 555-7713", "10.0.0.1"]
    assert len(personal.strict_spans("9" * 200_000 + "a" * 200_000)) == 0  # linear on long runs


def test_loosely_written_data_is_found_where_it_is_common(spark):
    r = random.Random(12)
    n = lambda k: "".join(r.choice("0123456789") for _ in range(k))

    def card():
        start = "4" + n(14)
        return next(start + d for d in "0123456789" if personal.passes_checksum(start + d))

    made, loose = [], {}
    for i in range(900):  # made-up addresses and numbers, two thirds of them in looser forms
        c = card()
        strict, free = [(f"ann{n(2)}@mail.example", f"bo{n(2)} (at) mail.example"), ("10.20.30." + str(r.randint(1, 255)), "10[.]20[.]30[.]7"),
                        (c, "/".join(c[j:j + 4] for j in range(0, 16, 4))), (f"+1 (5{n(2)}) 555-{n(4)}", f"(5{n(2)}) 555-{n(4)}")][i % 4]
        if i % 3:
            loose[i] = (personal.KINDS[i % 4], free)
        made.append((i, f"{sentence(r, 8)} {free if i % 3 else strict} {sentence(r, 8)} on 2024-05-{r.randint(10, 28)} 10:30"))
    docs = spark.createDataFrame(made, "doc_id long, text string")
    hits = dict.fromkeys(personal.KINDS, 0)
    for row in personal.find_personal_data(docs, personal.train(docs)).collect():
        spans = [(k, row.text[int(a):int(b)]) for k, a, b in (s.split(":") for s in row.spans.split(",") if s)]
        assert len(spans) <= 1
        if row.doc_id in loose:
            hits[loose[row.doc_id][0]] += loose[row.doc_id] in spans
    assert min(hits.values()) > 0.9 * len(loose) / 4


def test_quality_network_tells_noise_from_prose(spark):
    r = random.Random(5)
    made = [(i, sentence(r, 60) if i % 2 else "".join(r.choice("#$%&|0") for _ in range(300)), i % 2) for i in range(300)]
    docs = spark.createDataFrame(made, "doc_id long, text string, quality int")
    scored = quality.score(docs, quality.train(docs, docs)).withColumn("held_out", quality.held_out("doc_id")).collect()
    held = [(s.score >= 0.5) == s.quality for s in scored if s.held_out]
    assert len(held) > 60 and np.mean(held) > 0.95


def test_page_text_and_url_differencing(spark):
    frame = "<nav>menu</nav><div>Site name</div><p>{}</p><p>Write to us</p><form>send</form>"
    made = [(1, "http://h/a/1", frame.format("One &amp;  two")), (2, "http://h/a/2", frame.format("Three")),
            (3, "http://h/b", "<nav>x</nav><article><h1>T</h1><p>Write to us<div class=comments>c</div></article><footer>f"),
            (4, None, None), (5, "http://h/a/2", frame.format("Three"))]
    df = spark.createDataFrame([(*m, "x") for m in made], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in pages.main_text(df).collect()}
    assert got == {1: "One & two", 2: "Three", 3: "T\nWrite to us", 4: "", 5: "Three"}
    assert pages.main_text(df.limit(0)).count() == 0


def test_shared_blocks_decide_where_an_article_leaves_doubt(spark):
    page = ("<article><p>{0}</p><p>Said everywhere</p><div class='site-menu-hint'>Read our other pages</div>"
            "<div class='related-work'>Work on {0}</div></article>")
    made = [(1, "http://h/1", page.format("One")), (2, "http://h/2", page.format("Two")), (3, "http://z/1", page.format("Alone")),
            (4, "http://v/1", page.format("Same")), (5, "http://v/1?print", page.format("Same") + "<p>Printed today")]
    got = {r.page_id: (r.text, r.n_shared) for r in pages.main_text(spark.createDataFrame(made, "page_id long, url string, html string")).collect()}
    whole = "{0}\nSaid everywhere\nRead our other pages\nWork on {0}"
    assert got == {1: ("One\nSaid everywhere\nWork on One", 2), 2: ("Two\nSaid everywhere\nWork on Two", 2),
                   3: (whole.format("Alone"), 0), 4: (whole.format("Same"), 4), 5: (whole.format("Same"), 4)}


@pytest.mark.parametrize("page", [
    "<form action=x><nav>menu</nav><article><p>{}</article><label>Name</label><button>Send</button></form>",
    "<div class='layout has-sidebar'><article>{}</article><div class=sidebar><article>Teaser</article></div></div>",
    "<div class='page widget'><article>{}</article></div><footer>f</footer>",
    "<main><div class=widget-area><article>{}</article></div></main>",
    "<article><p class=notice>Note<p>{}</article>",
    "<article><ul><li class=share>Share<ul><li>x</ul><li>{}</ul></article>",
    "<article><div><p class=ad>Buy</div>{}</article>",
    "<main><p>{}</p><section id=comments><article>First!</article></section></main>"])
def test_furniture_takes_no_article_with_it(page):
    assert pages.blocks(page.format("A text to keep"))[0] == ["A text to keep"]


def test_forms_go_and_sections_with_telling_names_stay():
    page = """<article><p>A text</p><form><p>Subscribe to our letter</p></form><div class="social-history">One</div>
        <div class="related-work">Two</div><p id=menu-design>Three</p><div class="comment-list">Me too</div></article>"""
    assert pages.blocks(page) == (["A text", "One", "Two", "Three"], [])


@pytest.mark.parametrize("piece", ["<a ", '<a "', "<p class=x ", "<a '\" \"", "<", "<!-- ", "<script>", "<p " + "class=x " * 99])
def test_malformed_markup_takes_linear_time(piece):
    took = []
    for size in (300_000, 1_200_000):
        began = time.process_time()
        pages.blocks(piece * (size // len(piece)))
        took.append(time.process_time() - began)
    assert took[1] < 10 * took[0] + 0.5


def test_pages_without_article_keep_text_in_layout_elements():
    page = "<head><title>t</title><body><form><div class=no-sidebar><p>One<p class=ad>Buy<p>Two</div></form>"
    assert pages.blocks(page) == ([], ["One", "Two"])


@pytest.mark.parametrize("parts", [1, 3, 40])
def test_template_text_goes_wherever_a_host_is_cut(spark, parts):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        own = [i // 3 if i < 12 else i for i in range(30)]  # the first pages have copies
        made = [(i, f"http://h{i // 15}/{i:02}", f"<div>Site</div><p>Text {n}</p><p>Write to us</p>") for i, n in enumerate(own)]
        df = spark.createDataFrame([*made, (99, "http://z/", "<p>Alone")], "page_id long, url string, html string")
        got = {r.page_id: r.text for r in pages.main_text(df).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == {i: f"Text {n}" for i, n in enumerate(own)} | {99: "Alone"}


def test_common_lines_are_a_longest_common_subsequence():
    r = random.Random(2)
    for _ in range(300):
        a, b = ([r.choice("abcd") for _ in range(r.randint(0, 9))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        kept, rest = pages.common(a, b), iter(b)
        assert len(kept) == best[-1][-1] and all(a[i] in rest for i in sorted(kept))


def test_common_lines_of_large_tables(monkeypatch):
    r = random.Random(3)
    made = [[[r.choice("abcd") for _ in range(r.randint(0, 40))] for _ in range(2)] for _ in range(200)]
    lengths = [len(pages.common(a, b)) for a, b in made]
    monkeypatch.setattr(pages, "_MANY_PAIRS", 0)
    for (a, b), length in zip(made, lengths):
        kept, rest = pages.common(a, b), iter(b)
        assert len(kept) == length and all(a[i] in rest for i in sorted(kept))


def test_nearest_vectors_match_brute_force(spark):
    r = np.random.default_rng(6)
    vectors = [*r.standard_normal((1500, 24)).tolist(), [0.0] * 24]
    odd = [(9000, None), (None, vectors[1]), (9001, [float("nan")] * 24), (9002, [float("inf")] * 24), (9003, []), (9100, [1.0, 2.0])]
    rows = [*enumerate([*vectors, *[vectors[0]] * 30]), (0, vectors[0]), *odd]
    df = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<double>, key string")
    kept = np.array([v for _, v in rows[:1531]])
    units = neighbours.directions(kept)
    got = {}
    for row in neighbours.nearest(df, F.col("id") % 50 == 0, index_block=400).collect():
        got.setdefault(row.query_id, []).append((row["rank"], row.neighbour_id, row.similarity))
    assert set(got) == set(range(0, 1531, 50))  # the vector of another length has no neighbour
    hits = 0
    for q, found in got.items():
        similar = np.round(units @ units[q], 9)
        want = [i for i in np.lexsort((np.arange(len(similar)), -similar)) if i != q][:10]
        assert [n for n, _, _ in sorted(found)] == list(range(1, 11))
        assert all(abs(similar[i] - s) < 1e-8 for _, i, s in found)
        hits += len({i for _, i, _ in found} & set(want))
    assert hits >= 0.95 * 10 * len(got)
    assert sorted(i for _, i, _ in got[0]) == list(range(1501, 1511))  # copies, smallest ids first
    assert neighbours.nearest(df.limit(0), F.lit(True)).count() == 0


def test_segment_search_meets_every_code_within_its_limit():
    units = neighbours.directions(np.random.default_rng(2).standard_normal((20_000, 8)))
    index = neighbours.SegmentIndex(units, np.ones(len(units), np.int64))
    for q in range(0, 20_000, 2_500):
        at, distance, _ = index.search(index.codes[q], units[q], 10, 2.0)
        every = np.bitwise_count(index.codes ^ index.codes[q]).sum(axis=1)
        assert len(at) >= 10 and set(at) == set(np.flatnonzero(every <= distance.max()))
        assert (every[at] == distance).all()


def test_replies_are_linked_through_nested_quotes(spark):
    # a made-up discussion: 2 answers 0, 3 answers 2 and quotes 0 one level deeper
    made = [(1, 0, "user", "How are trees cut?"), (1, 1, "user", "Unrelated"), (1, 2, "assistant", "> how  are trees CUT?\nBy saw."),
            (1, 3, "user", ">> How are trees cut?\n> By saw.\nThanks"), (2, 0, "user", "> By saw.\nWhat?"), (None, 1, None, None)]
    df = spark.createDataFrame([(*m, 7) for m in made], "conv_id long, turn long, role string, text string, depth int")
    got = {(r.conv_id, r.turn): (r.thread, r.depth, r.reply_to, r.text) for r in replies.reply_threads(df).collect()}
    assert got == {(1, 0): (0, 0, None, "How are trees cut?"), (1, 1): (1, 0, None, "Unrelated"), (1, 2): (0, 1, 0, "By saw."),
                   (1, 3): (0, 2, 2, "Thanks"), (2, 0): (0, 0, None, "What?"), (None, 1): (1, 0, None, "")}
    assert replies.reply_threads(df.limit(0)).count() == 0


def test_signatures_and_repeated_lines_do_not_move_a_reply(spark):
    sign = "Thanks a lot to all of you!\nAnn of the gardening club"
    quote = lambda t: "".join(f"> {line}\n" for line in t.split("\n"))
    # a made-up discussion in which Ann signs every message
    texts = [f"Hello\n{sign}", f"Oaks?\n{sign}", f"Yes\nNo\n{sign}", f"No\nYes\n{sign}", quote(f"Oaks?\n{sign}") + "Old ones",
             quote("Yes\nNo") + "Which?", quote(f"Oaks?\n[...]\n{sign}") + "Young ones", quote(sign) + "Welcome", "> Never said\nWhat?"]
    df = spark.createDataFrame([(1, i, t) for i, t in enumerate(texts)], "conv_id long, turn long, text string")
    assert {r.turn: r.reply_to for r in replies.link_replies(df).collect()} == {4: 1, 5: 2, 6: 1, 7: 3}
