"""Language, quality, pseudonyms, near duplicates and repeats against plain Python versions on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from costlens.llm import language, pseudonyms, quality, queries, simhash, suffixes

ODD_TEXTS = [None, "", " \t\n", "one", "two words", "é ü ñ " * 30, "12 34 !!", "a\x0bb\x0cc " * 20, "x" * 5000]


def frame(spark, texts, **more):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, version string")


def babble(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(1)
    words = {
        "en": "the house and water that think with morning street when".split(),
        "de": "der und nicht schön über straße haus zwischen morgen wasser".split(),
    }
    rows = [(babble(rng, w, rng.randint(5, 60)), lang) for lang, w in words.items() for _ in range(40)]
    learned = language.learn_profiles(spark.createDataFrame([*rows[::2], (None, "en"), ("x", None)], "text string, lang string"))
    asked = spark.createDataFrame([*rows[1::2], *[(t, "?") for t in ODD_TEXTS]], "text string, lang string")
    got = asked.select("text", "lang", language.language_of(F.col("text"), learned).alias("f")).select("text", "lang", "f.*").toPandas()
    known = asked.where("lang <> '?'").count()
    assert (got.iloc[:known, 1] == got.iloc[:known, 2]).mean() > 0.95
    assert got["score"].between(0, 1).all()
    none = [t for t in ODD_TEXTS if not t or not re.search(r"[^\W\d_]", t)]
    assert (got.iloc[known:, 2] == "und").sum() == len(none)


def test_signs_and_numbers_are_no_letters():
    assert not len(language.ngrams("½ ² 12 _ ..."))
    assert len(language.ngrams("½ a"))


def test_without_labels_the_language_is_unknown(spark):
    learned = language.learn_profiles(spark.createDataFrame([], "text string, lang string"))
    assert frame(spark, ["the house"]).select(language.language_of(F.col("text"), learned)["lang"]).first()[0] == "und"


def test_quality_counts_match_a_plain_count(spark):
    rng = random.Random(2)
    texts = [*ODD_TEXTS, "a b c a b c d", "In " * 60, "x y\nx y\n\n\n# z | <b>", *[babble(rng, list("abcdef"), n) for n in (3, 40, 400)]]
    docs = frame(spark, texts)
    got = {r.doc_id: r for r in quality.quality_rules(docs, docs.where("doc_id = 5")).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        again = {j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(k, k + 3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        r = got[i]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again), failed)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == want, text
        assert not (failed and r.kept)


def test_quality_prefers_texts_like_the_trusted_ones(spark):
    rng = random.Random(3)
    good, bad = [f"w{i}" for i in range(40)], [f"j{i}##" for i in range(40)]
    docs = frame(spark, [babble(rng, good if i % 2 else bad, 120) for i in range(60)])
    rows = quality.quality_rules(docs, docs.where("doc_id % 4 = 1"), buckets=256).collect()  # few texts, few buckets
    assert all(r.kept == (r.doc_id % 2 == 1) for r in rows)


def luhn(digits):
    odd = [int(c) for c in digits[::-1]]
    return (sum(odd[::2]) + sum(sum(divmod(2 * d, 10)) for d in odd[1::2])) % 10 == 0


def test_pseudonyms_keep_the_format_and_link_equal_values(spark):
    # All values are made up for the test.
    texts = [
        "card 4111111111111111, again 4111-1111-1111-1111 and UND.34@MAIL.EXAMPLE.COM",
        "4111111111111111 und.34@mail.example.com 10.0.0.255 2024-02-29 29.02.2024",
        "wrong 4111111111111112 2023-02-29 300.1.1.1 version 3.1.2",
        "+1 (017) 555-7713 token = \"" + "0af9" * 10 + '"',
        *ODD_TEXTS,
    ]
    docs = frame(spark, texts)
    out = pseudonyms.hide_personal_data(docs, "key")
    assert out.columns == docs.columns
    got = [r.text for r in out.orderBy("doc_id").collect()]
    assert got[2] == texts[2] and got[4:] == texts[4:]
    card = re.search(r"\d{16}", got[0])[0]
    assert card in got[1] and card != "4111111111111111" and luhn(card)
    assert "-".join(re.findall("....", card)) in got[0]
    assert re.search(r"\S+@\S+", got[0])[0].lower() == re.search(r"\S+@\S+", got[1])[0] != "und.34@mail.example.com"
    year, month, day = re.search(r"(\d{4})-(\d\d)-(\d\d)", got[1]).groups()
    assert f"{day}.{month}.{year}" in got[1] and "2024-02-29" not in got[1]
    assert re.fullmatch(r'\+1 \(\d{3}\) \d{3}-\d{4} token = "[0-9a-f]{40}"', got[3]) and "555-7713" not in got[3]


def test_more_forms_are_replaced_and_linked_across_spellings(spark):
    # All numbers, addresses and keys are made up for the test.
    texts = [
        "5551234567", "555 123-4567", "+15551234567", "+1 (555) 123 4567", "+44 20 7946 0958", "+442079460958", "3782 822463 10005", "378282246310005",
        "2001:db8::8a2e:370:7334", "2001:0db8:0000:0000:0000:8a2e:0370:7334", "GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432",
        "123 45 6789", "123-45-6789", "AKIA" + "Q7Z2" * 4, "ghp_" + "aB3d" * 9,
    ]
    got = [r.text for r in pseudonyms.hide_personal_data(frame(spark, texts), "key").orderBy("doc_id").collect()]
    for old, new in zip(texts, got, strict=True):
        assert new != old and re.sub("[0-9]", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", new))) == re.sub("[0-9]", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", old)))
    digits = [re.sub(r"\W", "", t) for t in got]
    assert digits[0] == digits[1] == digits[2][1:] == digits[3][1:]
    assert digits[4] == digits[5] and digits[4].startswith("44") and digits[6] == digits[7] and luhn(digits[6])
    assert digits[10] == digits[11] and digits[10].startswith("GB") and digits[12] == digits[13]
    moved = "".join(str(int(c, 36)) for c in digits[10][4:] + digits[10][:4])
    assert int(moved) % 97 == 1
    assert got[14].startswith("AKIA") and got[15].startswith("ghp_")
    plain = ["GB83 WEST 1234 5698 7654 32", "std::vector and a :: b", "at 10:20:30", "1699999999 s", "5 + 3 and +1 more", "sk-learn and xox-1"]
    assert [r.text for r in pseudonyms.hide_personal_data(frame(spark, plain), "key").orderBy("doc_id").collect()] == plain


def test_a_random_key_is_kept_for_later_runs(spark):
    with pytest.warns(UserWarning, match="random key"):
        first = queries.pseudonym_key(spark)
    with pytest.warns(UserWarning):
        assert queries.pseudonym_key(spark) == first and len(first) == 64


def test_dates_are_replaced_in_the_form_they_are_written_in(spark):
    # All dates are made up for the test.
    texts = ["1980-12-25T10:00:00Z", "12/25/1980", "25/12/1980", "25-12-1980", "1980/12/25", "3/4/1980", "1980-04-03", "31/06/1980", "13/13/1980"]
    got = [r.text for r in pseudonyms.hide_personal_data(frame(spark, texts), "key").orderBy("doc_id").collect()]
    year, month, day = re.fullmatch(r"(\d{4})-(\d\d)-(\d\d)T10:00:00Z", got[0]).groups()
    assert (year, month, day) != ("1980", "12", "25") and int(day) > 12
    assert got[1:5] == [f"{month}/{day}/{year}", f"{day}/{month}/{year}", f"{day}-{month}-{year}", f"{year}/{month}/{day}"]
    year, month, day = map(int, got[6].split("-"))
    assert got[5] == f"{day}/{month}/{year}" != texts[5]
    assert got[7:] == texts[7:]
    days = spark.range(3000).selectExpr("id AS doc_id", "date_format(date_add(DATE'1990-01-01', int(id)), 'MM/dd/yyyy') AS text")
    assert pseudonyms.hide_personal_data(days, "key").select("text").distinct().count() == 3000


def test_pseudonyms_are_one_to_one(spark):
    pairs = spark.range(900).select(pseudonyms.permute_numbers(F.floor(F.col("id") / 30), F.col("id") % 30, 30, "k").alias("p"))
    assert pairs.distinct().count() == 900
    texts = spark.range(1000).select(pseudonyms.permute_characters(F.lpad(F.col("id").cast("string"), 3, "0"), "k").alias("p"))
    assert texts.distinct().count() == 1000


def plain_fingerprint(text):
    words = [w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_all_pairs(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    texts = list(ODD_TEXTS)
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.randint(20, 400))]
        for _ in range(6):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
        texts.append(" ".join(base))
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(frame(spark, texts)).collect()}
    assert got == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group, strict=True))}
    kept = simhash.drop_near_duplicates(frame(spark, texts))
    assert kept.columns == ["doc_id", "text", "version"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_rows_without_or_with_repeated_ids_are_grouped_too(spark):
    rows = [(None, "a b c d"), (None, "a b c d"), (7, "q r s t u"), (7, "v w x y z 1 2"), (7, "v w x y z 1 2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 5
    assert simhash.drop_near_duplicates(docs).count() == 3
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("length", [20, 50])
def test_repeats_are_cut_as_a_plain_search_does(spark, monkeypatch, length):
    monkeypatch.setattr(suffixes, "_CHUNK", 3000)
    monkeypatch.setattr(suffixes, "_PART", 700)
    rng = random.Random(length)
    shared = [babble(rng, ["ab", "é", "cd e", "f"], n) for n in (10, 40, 300)]
    texts = [*ODD_TEXTS, *ODD_TEXTS]
    for _ in range(60):
        own = babble(rng, [f"{i}k" for i in range(200)], rng.randint(0, 60))
        texts.append(own + rng.choice(shared)[rng.randint(0, 30) :] + own[: rng.randint(0, 80)])
    seen, want = {}, {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        for p in range(len(data) - length + 1):
            seen.setdefault(data[p : p + length], i)
        gone = {q for p in range(len(data) - length + 1) if seen[data[p : p + length]] < i for q in range(p, p + length)}
        want[i] = bytes(b for p, b in enumerate(data) if p not in gone)
    found = suffixes.repeated_spans(frame(spark, texts), length, bucket_bytes=4000)
    assert found.count() > 0
    monkeypatch.setattr(suffixes, "repeated_spans", lambda docs, length: found)
    got = {r.doc_id: r for r in suffixes.without_repeats(frame(spark, texts), length).collect()}
    assert {i: bytes(r.rest) for i, r in got.items()} == want
    for i, r in got.items():
        assert r.n_bytes - sum(s.stop - s.start for s in r.spans) == len(want[i])


def test_an_empty_table_has_no_repeats(spark):
    assert suffixes.without_repeats(frame(spark, ["a"]).limit(0)).count() == 0
    same = spark.createDataFrame([(None, "z" * 99), (1, "z" * 99), (1, "z" * 99)], "doc_id long, text string")
    assert [len(r.rest) for r in suffixes.without_repeats(same).collect()] == [99, 99, 99]
