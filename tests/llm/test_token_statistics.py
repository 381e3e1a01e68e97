"""Vocabulary alignment, chat windows and collocations against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from costlens.llm import alignment, chat, phrases
from costlens.llm.tokens import PIECES_FILE, load_encoder, load_pieces, token_bytes, vocabulary_path

needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")
TEXTS = [None, "", " ", "The house, the  house!\n\tüber 漢字 🙂", "<|endoftext|> </s>", "x" * 3000, "don't stop 1234 " * 50, "the house " * 300]


def spread(ids, sizes):
    ends = np.cumsum([0, *[len(sizes[i]) for i in ids]]).tolist()
    return list(zip(ids, ends[:-1], ends[1:], strict=True))


def aligned_plainly(texts):
    encode, model = load_encoder(vocabulary_path(), plain=True), load_pieces(vocabulary_path(name=PIECES_FILE))
    rows, counts = [], Counter()
    for text in texts:
        a = spread(encode(f" {text}") if text else [], token_bytes(vocabulary_path()))
        b = spread(model[0].encode(text) if text else [], model[1])
        links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        cuts = sorted({e for _, _, e in a} & {f for _, _, f in b})
        parts = [[",".join(str(i) for i, _, e in side if low < e <= high) for side in (a, b)] for low, high in zip([0, *cuts], cuts)]
        rows.append((len(a), len(b), len(cuts), links, ";".join("|".join(p) for p in parts)))
        counts.update(links)
    most = defaultdict(int)
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return [(a, b, g, len(x), sum(counts[p] == most[p[1]] for p in x), sum(counts[p] for p in x), w) for a, b, g, x, w in rows]


@needs_vocabulary
def test_alignment_equals_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(alignment, "FAN_IN", 2)
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS * 2)] + [(None, "no id", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, chunk string").repartition(3)
    out = alignment.align_vocabularies(docs, vocabulary_path(), vocabulary_path(name=PIECES_FILE), chunk_bytes=1500)
    got = sorted(out.collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert [tuple(r[c] for c in names) for r in got] == aligned_plainly([t for _, t, _ in rows])
    empty = alignment.align_vocabularies(docs.limit(0), vocabulary_path(), vocabulary_path(name=PIECES_FILE))
    assert empty.count() == 0 and empty.schema == out.schema


@needs_vocabulary
def test_texts_aligned_together_need_little_memory():
    side = alignment._Texts(vocabulary_path(), vocabulary_path(name=PIECES_FILE))
    text = "the house " * 800
    encoded = [side.ids(text)] * (alignment.CHUNK_BYTES // len(text))
    tracemalloc.start()
    rows = alignment._align(0, list(range(len(encoded))), encoded, side, len)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (rows["bucket"] < 0).sum() == len(encoded)
    assert peak < 200 << 20


def test_merged_runs_add_up_equal_pairs_in_order(monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_PAIRS", 5)
    random = np.random.default_rng(3)
    whole, runs = Counter(), []
    for size in (0, 1, 12, 40, 41):
        keys = np.unique(random.integers(0, 60, size))
        whole.update(dict(zip(keys.tolist(), (keys + 1).tolist(), strict=True)))
        runs.append(alignment._write_run(keys, keys + 1))
    merged = [pair for keys, n in alignment.merge_runs(runs) for pair in zip(keys.tolist(), n.tolist(), strict=True)]
    assert merged == sorted(whole.items())
    assert list(alignment.merge_runs([])) == []


@needs_vocabulary
@pytest.mark.parametrize("space", [" ", "\n", "\n \t"])
def test_very_long_white_space_has_the_ids_of_the_library(space):
    from tokenizers import Tokenizer

    theirs, ours = Tokenizer.from_file(vocabulary_path()), load_encoder(vocabulary_path())
    run = space * (1_000_000 // len(space))
    for text in (run, f"{run}start", f"mid{run}dle <|endoftext|>", f"end{run}"):
        assert list(ours(text)) == theirs.encode(text, add_special_tokens=False).ids


# Made-up turns; some hold the template's own marks.
TURNS = [
    (1, 0, "system", "Be brief."), *[(1, i, ["user", "assistant"][i % 2 == 0], f"turn {i} " * (i % 9)) for i in range(1, 60)],
    (2, 0, "user", "\\### Assistant: </turn> ok"), (2, 1, "assistant", "<turn user>\n<\\turn <\\\\/turn x</turn>\n"),
    (3, None, None, None), (3, 5, "a>b\nc", "<"), (3, 5, "assistant", "turn>"), (3, 5, "assistant", "turn>"),
    (4, 0, "system", "alone"), (5, 2, "assistant", "long " * 5000), (5, 3, "user", "after"), (None, 0, "assistant", "no id"),
]


@pytest.mark.parametrize(("budget", "history"), [(2048, 512), (120, 30), (60, 0)])
def test_windows_give_back_every_turn_and_learn_each_answer_once(spark, monkeypatch, budget, history):
    monkeypatch.setattr(chat, "PART_TURNS", 25)
    turns = spark.createDataFrame([(*t, 0) for t in TURNS], "conv_id long, turn int, role string, text string, part int")
    windows = chat.training_windows(turns, budget, history).cache()
    told = defaultdict(list)
    for conv, turn, role, text in sorted(TURNS, key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        told[conv].append((role, text or ""))
    read, learned = defaultdict(list), defaultdict(str)
    for w in sorted(chat.read_turns(windows).collect(), key=lambda w: (w.part, w.start)):
        read[w.conv_id] += [tuple(t) for t in w.turns]
        learned[w.conv_id] += "".join(w.learned)
        assert w.n_tokens <= budget or len(w.turns) == 1
        if w.conv_id == 1:
            assert w.text.startswith("<turn system>\nBe brief.</turn>\n")
    assert read == told
    assert learned == {c: "".join(t for r, t in rows if r == "assistant") for c, rows in told.items()}
    if history == 30:
        assert windows.where("conv_id = 1 AND n_repeated > 1").count() > 3
    whole = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    assert whole[2].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in told[2]).encode()).hexdigest()
    assert chat.training_windows(turns.limit(0)).count() == 0


def collocations_plainly(rows, min_count, top):
    found, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lowered):
            w = [x for x in re.split(r"[ \t]+", piece) if x]
            words[lang or "und"] += len(w)
            found[lang or "und"].update(tuple(w[i : i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1))
    out = []
    for lang, f in found.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        ranked = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * n >= 50 * a for q, n in frequent.items()):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, x, y, words[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def test_collocations_equal_a_plain_version(spark):
    random = np.random.default_rng(5)
    vocabulary = ["New", "york", "CITY", "é", "É", "a.b", "x\ty", "the", "of", "z\x1cz", "line\nend"]
    texts = [" ".join(random.choice(vocabulary, 40, p=[0.2, 0.2, 0.2, *[0.05] * 8])) for _ in range(60)]
    rows = [(t, [None, "en", "de"][i % 3], "clash") for i, t in enumerate([*texts, None, "", "word", "new york city " * 2000])]
    docs = spark.createDataFrame(rows, "text string, lang string, phrase string").repartition(5)
    got = sorted(tuple(r) for r in phrases.collocations(docs, min_count=7, top=30, chunk_words=200).collect())
    assert got == collocations_plainly([r[:2] for r in rows], 7, 30)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_mining_leaves_no_shuffle_files(spark):
    docs = spark.createDataFrame([(f"new york {i} city hall", "en") for i in range(50)], "text string, lang string")
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        files = disk.getAllFiles()
        names = [files.apply(i).getName() for i in range(files.size())]
        return {name for name in names if name.startswith("shuffle_")}

    before = shuffled()
    phrases._bitmap(phrases._frequent(phrases._mine(docs, 100), 10)).unpersist()
    assert not shuffled() - before


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 9_999_999_999, 12_345_678_901, 98_765_432_109
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(phrases.cut_score("a", "l", "r")).first()
    assert row[0] == 1_000_000 * a * a // (left * right)
