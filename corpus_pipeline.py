"""Raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is
written before the next stage reads it, so a failure repeats one stage only.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm import language, mixing, packing, pseudonyms, simhash
from costlens.llm.queries import held_out, pseudonym_key
from costlens.llm.storage import shared_folder
from costlens.llm.tokens import vocabulary_path


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is in a known language; those without letters go.

    Where no document tells its language, none can be recognised, and every text with letters stays.
    """
    learned = language.learn_profiles(docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))))
    if not learned:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.language_of(F.col("text"), learned)["lang"] != language.UNKNOWN)


def deduplicated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def pseudonymised(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The same documents with personal data replaced."""
    return pseudonyms.hide_personal_data(docs, pseudonym_key(spark))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The same documents in an order that mixes their sources."""
    return mixing.in_mixed_order(docs)


def in_written_order(docs: DataFrame) -> DataFrame:
    """Rows of stored files in the order they were written in; a scan alone takes large files first."""
    name = F.col("_metadata.file_name")
    number = F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("long")
    place = [number.alias("n"), name.alias("f"), F.col("_metadata.row_index").alias("i")]
    return docs.select("doc_id", "text", *place).orderBy("n", "f", "i").select("doc_id", "text")


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences, numbered in the order of the stored documents: the pieces of documents with their ids and places."""
    return packing.pack_documents(in_written_order(docs), vocabulary_path())


STAGES = [
    ("language", identified),
    ("near duplicates", deduplicated),
    ("personal data", pseudonymised),
    ("source mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; the results of stages lie in a new folder under the shared one."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
