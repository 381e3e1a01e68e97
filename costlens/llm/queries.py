"""The corpus operators applied to a folder of stored tables with production parameters.

Each function takes (spark, data_dir), reads whole tables and returns the full result.
"""

from __future__ import annotations

import hashlib
import secrets
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm import (
    alignment,
    language,
    mixing,
    packing,
    pages,
    phrases,
    pseudonyms,
    quality,
    shards,
    simhash,
    suffixes,
    vptree,
)
from costlens.llm.storage import shared_folder
from costlens.llm.tokens import PIECES_FILE, vocabulary_path

_KEY_SETTING = "costlens.llm.pseudonymKey"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def pseudonym_key(spark: SparkSession) -> str:
    """The secret behind the pseudonyms: the setting ``costlens.llm.pseudonymKey``, else a random one.

    A random key is stored in the shared folder, so later runs with the same folder use it again.
    """
    if key := spark.conf.get(_KEY_SETTING, None):
        return key
    path = f"{spark.conf.get('spark.checkpoint.dir', None) or shared_folder(spark)}/pseudonym-key"
    warnings.warn(f"{_KEY_SETTING} is not set; pseudonyms follow a random key in {path}", stacklevel=2)
    spark.createDataFrame([(secrets.token_hex(32),)], "value string").coalesce(1).write.mode("ignore").text(path)
    return spark.read.text(path).first()["value"]


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in an order that mixes sources by their size to the power 0.7."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fixed quarter of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    learned = language.learn_profiles(docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", language.language_of(F.col("text"), learned).alias("found"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences in a keyed global order, in shards of fixed stride."""
    return shards.training_shards(_table(spark, data_dir, "documents"), vocabulary_path())


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), vocabulary_path(), with_ids=False)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "fingerprint", "component_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return vptree.nearest(vectors.where(F.col("vec_id") % 50 == 0), vectors)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = pages.main_text(_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, score and verdict of every document; those labelled good are the trusted ones."""
    labels = _table(spark, data_dir, "labels").groupBy("doc_id").agg(F.min("quality").alias("q"))
    return quality.quality_rules(_table(spark, data_dir, "documents"), labels.where("q = 1"))


def documents_without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms, and how many values that were."""
    docs = _table(spark, data_dir, "documents")
    new = docs.select("doc_id", pseudonyms.pseudonymised(F.col("text"), pseudonym_key(spark)).alias("new"))
    return new.select("doc_id", "new.text", "new.n_replaced")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once text repeated from earlier ones is cut, as sizes and a digest."""
    left = suffixes.without_repeats(_table(spark, data_dir, "documents"))
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("rest")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("rest", 256).alias("kept_sha256"),
    )


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def vocabulary_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of the two vocabularies line up in every document, and how common its pairs are."""
    second = vocabulary_path(name=PIECES_FILE)
    aligned = alignment.align_vocabularies(_table(spark, data_dir, "documents"), vocabulary_path(), second, _digest)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most firmly."""
    return phrases.collocations(_table(spark, data_dir, "documents"))
