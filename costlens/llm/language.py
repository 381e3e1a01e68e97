"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent character n-grams (one to three letters,
words bounded by spaces) of a language in order of frequency. A document gets
the language whose profile is nearest to its own list by the out-of-place
distance: the sum, over the document's n-grams, of how many ranks apart the two
lists hold them, with the full list length for an n-gram the profile lacks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_LENGTH = 400
UNKNOWN = "und"
_BETWEEN = re.compile(r"[\W\d_]+")
# Characters counted together while learning, and n-grams a task holds before it passes them on.
_LEARN_CHARS = 1 << 20
_HELD_GRAMS = 1 << 20


def ngrams(text: str) -> np.ndarray:
    """Codes of the 1- to 3-grams of the letters in ``text`` (21 bits a character), empty without letters."""
    words = _BETWEEN.sub(" ", text.lower()).strip()
    if not any(map(str.isalpha, words)):  # signs such as a half count as parts of words, but are no letters
        return np.empty(0, dtype=np.uint64)
    c = np.frombuffer(f" {words} ".encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    two = c[:-1] << np.uint64(21) | c[1:]
    three = two[:-1] << np.uint64(21) | c[2:]
    return np.concatenate([c[c != 32], two, three])


def _ranked(text: str, length: int) -> np.ndarray:
    grams, counts = np.unique(ngrams(text), return_counts=True)
    return grams[np.argsort(-counts, kind="stable")[:length]]


def learn_profiles(labelled: DataFrame, length: int = PROFILE_LENGTH) -> dict[str, np.ndarray]:
    """The ranked n-grams of each value of ``lang``, counted over every row of (``text``, ``lang``).

    Rows with a NULL text or language are left out. N-grams of equal count
    rank by code. What reaches the driver is ``length`` rows a language.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, pd.Series] = {}

        def rows() -> Iterator[pd.DataFrame]:
            for lang, s in held.items():
                yield pd.DataFrame({"lang": lang, "gram": s.index.astype("int64"), "n": s.to_numpy("int64")})
            held.clear()

        def add(lang: str, texts: list[str]) -> None:
            grams, n = np.unique(np.concatenate([ngrams(t) for t in texts]), return_counts=True)
            s = pd.Series(n, index=grams.astype("int64"))
            held[lang] = held[lang].add(s, fill_value=0) if lang in held else s

        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                some, size = [], 0
                for t in texts:
                    some.append(t)
                    size += len(t)
                    if size >= _LEARN_CHARS:
                        add(lang, some)
                        some, size = [], 0
                if some:
                    add(lang, some)
            if sum(map(len, held.values())) > _HELD_GRAMS:
                yield from rows()
        yield from rows()

    known = labelled.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = known.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.select("lang", "gram", rank.alias("rank")).where(F.col("rank") <= length).toPandas()
    return {
        lang: rows.sort_values("rank")["gram"].to_numpy("uint64")
        for lang, rows in top.groupby("lang")
    }


def language_of(text: Column, profiles: dict[str, np.ndarray], length: int = PROFILE_LENGTH) -> Column:
    """A struct (``lang``, ``score``) for a text column.

    ``score`` is 1 minus the distance over the largest possible one, so 1 is a
    perfect match. Equal distances go to the language first in order. A NULL
    text, one without letters, and any text when there are no profiles get
    ``und`` and 0.
    """
    langs = sorted(profiles)
    known = np.unique(np.concatenate([profiles[x] for x in langs])) if langs else np.empty(0, np.uint64)
    ranks = np.full((len(langs), len(known) + 1), length, dtype=np.int32)  # last column: not in any profile
    for row, lang in enumerate(langs):
        ranks[row, np.searchsorted(known, profiles[lang])] = np.arange(len(profiles[lang]))

    def nearest(text: str | None) -> tuple[str, float]:
        grams = _ranked(text, length) if text and langs else ()
        if not len(grams):
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        at = np.where(known[at] == grams, at, len(known))
        theirs = ranks[:, at]
        apart = np.where(theirs == length, length, np.abs(theirs - np.arange(len(grams)))).sum(axis=1)
        best = int(apart.argmin())
        return langs[best], float(1 - apart[best] / (length * len(grams)))

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest(t) for t in texts], columns=["lang", "score"])

    return identify(text)
