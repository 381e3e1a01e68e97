"""The landing folder: how messages lie in it and which of them count.

Messages lie in the folder's own ``*.json`` files, as JSON objects. An object
may be alone in its file, over one line or several, or be followed by others,
each starting on a new line. Text between objects that is none itself is taken
line by line, so a broken line costs no other message.

A message's name (:func:`costlens.functions.columns.landing_key`) says which
message it replaces. The topic consumer writes each batch into a ``.json``
folder of its own and, before that, the names and offsets it brings into
``_versions``. Readers keep the message with a name's greatest offset, so
nothing has to be deleted or written again, and a batch that is repeated after
a crash takes the place of its first attempt. Files put there by others are
always read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens import schemas
from costlens.functions import columns as C
from costlens.sources.messages import decode_object, with_fields

# Messages in one file that the consumer writes, so that a file fits a row when it is read.
MESSAGES_PER_FILE = 10_000
_VERSIONS = "_versions"
_VERSION = "landing_key string, offset long, batch string"
_BETWEEN_OBJECTS = r"(?<=\})[ \t\r]*\n\s*(?=\{)"
_BATCH = r"/(batch-[^/]+)\.json/[^/]*$"


def top_level_json(folder: str) -> str:
    """Glob of the ``*.json`` files directly in ``folder`` (subfolders are not read)."""
    return f"{folder.rstrip('/')}/*.json"


def messages_in_files(files: DataFrame) -> DataFrame:
    """One row per message of whole files (``path``, ``body``): its own text, ``parsed`` and the five fields.

    Text that is not one JSON object has ``parsed`` false; blank text gives no row.
    """
    whitespace = F.lit(" \t\r\n")
    pieces = files.select("path", F.explode(F.split("body", _BETWEEN_OBJECTS)).alias("body"))
    pieces = pieces.withColumn("body", F.btrim("body", whitespace))
    is_one = ~F.contains("body", F.lit("\n")) | decode_object(F.col("body"))["valid"]
    lines = F.when(is_one, F.array("body")).otherwise(F.split("body", "\n"))
    each = pieces.select("path", F.explode(lines).alias("body")).where(F.btrim("body", whitespace) != "")
    return with_fields(each, F.col("body"), "path", "body", valid="parsed")


def _whole_files(reader, folder: str) -> DataFrame:
    raw = reader.option("wholetext", "true").load(top_level_json(folder))
    return raw.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))


def newest_versions(spark: SparkSession, folder: str) -> DataFrame | None:
    """(``landing_key``, ``offset``, ``batch``) of the message that counts for each name; None without a consumer."""
    try:
        written = spark.read.schema(_VERSION).parquet(f"{folder.rstrip('/')}/{_VERSIONS}/*")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return written.groupBy("landing_key").agg(F.max("offset").alias("offset"), F.max_by("batch", "offset").alias("batch"))


def without_replaced(messages: DataFrame, folder: str) -> DataFrame:
    """Messages read from ``folder`` but for those that a later one of the same name has replaced; adds ``offset``."""
    newest = newest_versions(messages.sparkSession, folder)
    if newest is None:
        return messages.withColumn("offset", F.lit(None).cast("long"))
    written = messages.withColumn("__batch", F.regexp_extract("path", _BATCH, 1))
    found = written.join(newest, C.landing_key("ResourceId", "UsageDate") == F.col("landing_key"), "left")
    by_consumer = F.col("__batch") != ""
    counts = ~by_consumer | (F.col("__batch") == F.col("batch"))
    return found.where(counts).select(*messages.columns, F.when(by_consumer, F.col("offset")).alias("offset"))


def read_versioned(spark: SparkSession, path: str) -> DataFrame:
    """:func:`read_inbound` with the ``offset`` of messages that the consumer wrote."""
    try:
        files = _whole_files(spark.read.format("text"), path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        files = spark.createDataFrame([], "path string, body string")
    return without_replaced(messages_in_files(files), path)


def read_inbound(spark: SparkSession, path: str) -> DataFrame:
    """The messages of the landing folder that count: ``path``, ``body``, ``parsed`` and the five fields.

    An empty or missing folder has none.
    """
    return read_versioned(spark, path).drop("offset")


def read_landing_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every message of the landing folder as its files appear; :func:`without_replaced` tells which count by then."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return messages_in_files(_whole_files(reader, path))


def land_messages(landed: DataFrame, folder: str, batch: str) -> None:
    """Write a batch's messages (``landing_key``, ``offset`` and the five fields; one per name) as JSON objects.

    The versions come first: a reader that looks in between misses a message
    for now, but never takes one that was replaced. Writing ``batch`` again replaces what it wrote before.
    """
    name, base = f"batch-{batch}", folder.rstrip("/")
    versions = landed.select("landing_key", "offset", F.lit(name).alias("batch"))
    versions.write.mode("overwrite").parquet(f"{base}/{_VERSIONS}/{name}")
    objects = landed.select(*schemas.MESSAGE_COLUMNS).write.mode("overwrite").option("ignoreNullFields", "false")
    objects.option("maxRecordsPerFile", MESSAGES_PER_FILE).json(f"{base}/{name}.json")
