"""Mixing, shards, packing, nearest neighbours and page texts on small made-up rows."""

from __future__ import annotations

import os
import random
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from costlens.llm import mixing, packing, pages, shards, vptree
from costlens.llm.tokens import load_encoder, vocabulary_path

needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")
TEXTS = [None, "", "Hello  world\n\n", "<|endoftext|> é ü 漢字 🙂", "word " * 700, "x" * 3000, "don't 123 !!!", *["some text " * n for n in range(40)]]


def documents(spark):
    rows = [(i, t, "a" if i % 3 else None, "clash") for i, t in enumerate(TEXTS)] + [(None, "no id", "b", ""), (3, "again", "b", "")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, slot string")


@needs_vocabulary
def test_ids_equal_those_of_the_tokenizers_library():
    from tokenizers import Tokenizer

    theirs = Tokenizer.from_file(vocabulary_path())
    ours = load_encoder(vocabulary_path())
    for text in TEXTS:
        assert list(ours(text or "")) == theirs.encode(text or "", add_special_tokens=False).ids


@needs_vocabulary
def test_packing_covers_every_token_once_without_padding(spark):
    encode = load_encoder(vocabulary_path())
    rows = packing.pack_documents(documents(spark), vocabulary_path(), sequence_tokens=256, window_tokens=3000).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length
        pieces[r.doc_id].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        if i != 3:  # this id is repeated
            assert [t for _, ids in sorted(pieces[i]) for t in ids] == [*encode(text or ""), 0]
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == 256 or at.bit_count() == 1


@needs_vocabulary
def test_shards_hold_every_sequence_once_and_resume_anywhere(spark):
    encode = load_encoder(vocabulary_path())
    out = shards.training_shards(documents(spark), vocabulary_path(), key=5, sequence_tokens=64, sequences_per_shard=8).cache()
    rows = sorted(out.collect(), key=lambda r: r.shard_id)
    assert [r.first_slot for r in rows] == list(range(0, 8 * len(rows), 8))
    tokens = np.frombuffer(b"".join(bytes(r.data) for r in rows), "<u2").reshape(-1, 64)
    found = defaultdict(dict)
    for r in rows:
        for p in r.pieces:
            found[p.doc_id][p.start] = tokens[p.slot, p.offset : p.offset + p.length].tolist()
    for i, text in enumerate(TEXTS):
        if i != 3:
            assert [t for _, ids in sorted(found[i].items()) for t in ids] == [*encode(text or ""), 0]
    rest = shards.read_from(out, 11).orderBy("slot").collect()
    assert [r.slot for r in rest] == list(range(11, len(tokens)))
    assert bytes(rest[0].tokens) == tokens[11].tobytes()
    assert shards.training_shards(documents(spark).limit(0), vocabulary_path()).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 1000, 4097])
def test_the_keyed_order_is_a_permutation(n):
    assert sorted(shards.permute(np.arange(n), n, 1)) == list(range(n))


def test_every_source_stays_within_one_block_of_its_share(spark):
    shares = spark.createDataFrame([("a", 7), ("b", 2), (None, 1), ("c", 13)], "source string, q int")
    rows = mixing.cycle(shares).orderBy("slot").collect()
    total, done = 23, Counter()
    assert [r.slot for r in rows] == list(range(total))
    for t, r in enumerate(rows, 1):
        assert r.k == done[r.source]
        done[r.source] += 1
        assert all(abs(done[s.source] - t * s.q / total) < 1 for s in shares.collect())


def test_mixing_places_every_document(spark):
    docs = documents(spark)
    rows = mixing.mix_sources(docs, {"a": 3, None: 1}, block_bytes=500).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
    owner = defaultdict(set)
    for r in rows:
        assert r.block == r.position // 500
        owner[r.slot].add((r.source, r.block))
    assert all(len(v) == 1 for v in owner.values())
    mixed = mixing.in_mixed_order(docs)
    assert mixed.columns == docs.columns and mixed.count() == docs.count()
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_a_source_without_weight_takes_no_turn(spark):
    rows = [(i, "x" * 100, "a" if i % 2 else f"other {i}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs, {"a": 1.0}, block_bytes=100).collect()
    assert sorted(r.slot for r in got if r.source == "a") == list(range(150))
    assert len(got) == 300 and all(r.slot is None for r in got if r.source != "a")
    order = [r.source for r in mixing.in_mixed_order(docs, weights={"a": 1.0}).collect()]
    assert set(order[:150]) == {"a"}


def plain_nearest(ids, vectors, queries, k):
    norms = np.linalg.norm(vectors, axis=1)
    out = []
    for q in queries:
        scores = (vectors @ vectors[q] / (norms * norms[q])).round(12)
        order = sorted((j for j in range(len(ids)) if j != q), key=lambda j: (-scores[j], ids[j]))
        out += [(ids[q], n, ids[j]) for n, j in enumerate(order[:k], 1)]
    return out


def test_exact_search_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vptree, "VECTORS_PER_SHARD", 300)
    rng = np.random.default_rng(0)
    vectors = np.r_[rng.normal(size=(900, 8)), np.ones((60, 8)), rng.normal(size=(40, 8)).round()]
    vectors = vectors[(vectors != 0).any(axis=1)]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(9001, None, ""), (9002, [0.0] * 8, ""), (9003, [float("nan")] * 8, ""), (9004, [None] * 8, ""), (None, [1.0] * 8, ""), (9005, [1.0], ""), (9006, [], "")]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, rank string")
    got = vptree.nearest(table.where("vec_id % 50 = 0 or vec_id > 9000"), table, k=5).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in got] == plain_nearest(range(len(vectors)), vectors, range(0, len(vectors), 50), 5)
    assert vptree.nearest(table.limit(0), table.limit(0)).count() == 0


def test_of_many_equal_vectors_the_smallest_ids_rank_first(spark):
    rng = np.random.default_rng(5)
    same = rng.normal(size=33)
    vectors = [same if i % 3 else rng.normal(size=33) for i in range(900)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = vptree.nearest(table.where("vec_id % 50 = 1"), table, k=5).orderBy("query_id", "rank").collect()
    copies = [i for i in range(900) if i % 3]
    for q in range(1, 900, 50):
        if q % 3:
            assert [r.vec_id for r in got if r.query_id == q] == [i for i in copies if i != q][:5]


def test_search_broadcasts_neither_queries_nor_vectors(spark, monkeypatch):
    monkeypatch.setattr(vptree, "VECTORS_PER_SHARD", 100)
    monkeypatch.setattr(vptree, "QUERIES_PER_BLOCK", 20)
    vectors = np.random.default_rng(2).normal(size=(600, 4))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = vptree.nearest(table.where("vec_id % 10 = 0"), table, k=3)
    got = [(r.query_id, r.rank, r.vec_id) for r in sorted(found.collect())]
    assert got == plain_nearest(range(600), vectors, range(0, 600, 10), 3)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_page_text_is_the_article_of_the_host_template(spark):
    def page(body):
        return (
            '<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>'
            f'<div class="post-12"><h1>Head</h1>{body}<div class="comments"><p>Nice one, long comment here</p></div></div>'
            "<aside><p>Other things to read</p></aside><footer>&copy; host</footer></body></html>"
        )

    long = "".join(f"<p>Part {i} of a <b>lon</b>g&nbsp;text &amp; more.<br>Next</p>" for i in range(8))
    rows = [(i, "http://h.example/x", page(long)) for i in range(5)]
    rows += [(5, "http://h.example/y", page("<p><b>Short.<p>End")), (6, "http://h.example/z", None), (7, None, ""), (8, "?", "plain words"), (9, "", "<div"), (9, "", "a < b")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, host string")
    got = {r.page_id: r.text for r in pages.main_text(docs).collect()}
    assert got[0] == "Head " + " ".join(f"Part {i} of a long text & more. Next" for i in range(8))
    assert got[5] == "Head Short. End"
    assert (got[6], got[7], got[8]) == ("", "", "plain words")
    assert pages.main_text(docs).count() == len(rows)


LONG = "".join(f"<p>Part {i} of a long text.</p>" for i in range(9))
PLAIN = " ".join(f"Part {i} of a long text." for i in range(9))


@pytest.mark.parametrize(
    "page",
    [
        f'<body style="overflow-x:hidden"><article aria-hidden="false" data-role="menu">{LONG}</article></body>',
        f'<body><div class="content has-sidebar">{LONG}</div><div class="sidebar"><p>Other</p></div></body>',
        f'<body><form><div class="with-menu sidebar-layout"><article>{LONG}</article></div><div hidden><p>Other</p></div></form></body>',
        f'<body><div class="widget"><main>{LONG}</main></div><div class="comments"><article class="comment">{LONG * 3}</article></div></body>',
    ],
)
def test_wrappers_named_after_furniture_keep_their_article(page):
    assert pages.extract(page, [pages.vote(page)]) == PLAIN


@pytest.mark.parametrize("tag", ["article", "div"])
def test_an_article_in_several_containers_is_whole(tag):
    parts = f'<div class="intro"><p>Intro</p></div><div class="a">{LONG}</div><div class="b">{LONG}</div>'
    page = f"<body><div class=x>Ad</div><{tag}><header><h1>Head</h1></header>{parts}<figcaption>Caption</figcaption></{tag}></body>"
    assert pages.extract(page, [pages.vote(page)]) == f"Head Intro {PLAIN} {PLAIN} Caption"


def test_the_header_of_the_site_goes_and_that_of_the_article_stays():
    site = "<header><h1>Site name</h1><p>Tagline</p></header>"
    page = f"<body>{site}<article><header><h1>Head</h1></header>{LONG}</article></body>"
    assert pages.extract(page, [pages.vote(page)]) == f"Head {PLAIN}"
    alone = f"<body><div><header><h1>Head</h1></header>{LONG}</div></body>"
    assert pages.extract(alone, [pages.vote(alone)]) == f"Head {PLAIN}"


@pytest.mark.parametrize("kind", ["", ' class="teaser"'])
def test_teasers_beside_an_article_go(kind):
    teaser = f"<article{kind}><p>Part 1 of another text, in short.</p></article>"
    page = f"<body><main>{teaser}<article><h1>Head</h1>{LONG}</article>{teaser}</main></body>"
    assert pages.extract(page, [pages.vote(page)]) == f"Head {PLAIN}"


@pytest.mark.parametrize(
    "page",
    ["<div>a" * 50_000, "<span>a" * 50_000, "<p><b>a</i>" * 50_000, '<div class="x>a</div> ' * 50_000, '<div class="x ' * 50_000, "<script " * 50_000, "<!x" * 50_000],
)
def test_time_grows_with_the_length_of_broken_pages(page):
    def seconds(text):
        start = time.process_time()
        pages.extract(text, [pages.vote(text) or ""])
        return time.process_time() - start

    assert seconds(page) < 20 * max(seconds(page[: len(page) // 5]), 0.05)


def test_assignment_fills_every_sequence():
    rng = random.Random(0)
    lengths = np.array([rng.randint(1, 99) for _ in range(200)])
    placed = packing.assign(lengths, 100, 64)
    fill, parts = Counter(), Counter()
    for piece, _, length, sequence, _ in placed:
        fill[sequence] += length
        parts[piece] += length
    assert [parts[i] for i in range(200)] == lengths.tolist()
    assert all(n == 100 or n.bit_count() == 1 for n in fill.values())
