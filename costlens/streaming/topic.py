"""The cost topic as a Structured Streaming source, and the consumer that lands it.

A run drains the backlog in bounded micro-batches (``availableNow``) and stops.
Offsets are committed in the checkpoint folder, so the next run resumes after
the last committed batch: nothing is skipped, and a replayed batch rewrites the
same records, which the landing read collapses by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens import schemas
from costlens.functions import columns as C
from costlens.operators.ingest import latest_per_landing_key
from costlens.sources.landing import land_messages, read_versioned
from costlens.sources.messages import decode_topic, encode_messages, with_landing_key

# Columns of a topic record as a Kafka source delivers them.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

LANDED = T.StructType(
    [T.StructField("landing_key", T.StringType()), T.StructField("offset", T.LongType())] + schemas.MESSAGE.fields
)


def read_topic(
    spark: SparkSession, servers: str, topic: str, max_offsets_per_trigger: int | None = None
) -> DataFrame:
    """Subscribe to the topic from the earliest offset (needs the Kafka connector)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def read_topic_segments(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a topic kept as Parquet segment files with the record columns, as a stream.

    Segments are picked up in modification order; each micro-batch takes at
    most ``max_files_per_trigger`` of them.
    """
    reader = spark.readStream.schema(TOPIC_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def publish_messages(messages: DataFrame, servers: str, topic: str) -> None:
    """Send each message row as one keyless JSON record (needs the Kafka connector)."""
    (
        encode_messages(messages)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def land_batch(batch: DataFrame, landing_path: str, quarantine_path: str | None = None, name: str = "0") -> None:
    """Land one micro-batch: decode it, keep the latest record per landing key, write the batch's own files.

    ``name`` tells the batch from all others that land in the folder. Records
    that cannot land go to the quarantine with their whole value. The topic has
    one partition, so a greater offset is a later message.
    """
    decoded = decode_topic(batch, "value")
    landed = latest_per_landing_key(with_landing_key(decoded)).persist()
    land_messages(landed, landing_path, name)
    landed.unpersist()
    if quarantine_path is not None:
        unlandable = decoded.where(
            ~F.col("valid") | F.col("UsageDate").isNull() | F.col("ResourceId").isNull()
        )
        value = F.base64("value").alias("value_base64")
        unlandable.select("offset", "timestamp", value).write.mode("overwrite").json(f"{quarantine_path}/batch={name}")


def drain_to_landing(
    records: DataFrame,
    landing_path: str,
    checkpoint: str,
    quarantine_path: str | None = None,
    every: str | None = None,
):
    """Run the consumer: drain the available backlog into the landing folder and stop.

    With ``every`` (for example ``"5 minutes"``) the query keeps running on
    that trigger and is returned to the caller, who stops it.
    """

    def land(batch: DataFrame, number: int) -> None:
        # The query keeps its id over restarts, and another consumer of the folder has another.
        consumer = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        land_batch(batch, landing_path, quarantine_path, f"{consumer}-{number}")

    writer = records.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    if every is not None:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return None


def read_landed(spark: SparkSession, landing_path: str) -> DataFrame:
    """What the consumer has landed: per landing key, the record with the greatest offset."""
    written = read_versioned(spark, landing_path).where(F.col("offset").isNotNull())
    return written.withColumn("landing_key", C.landing_key("ResourceId", "UsageDate")).select(*LANDED.names)


def archive_topic(records: DataFrame, path: str, checkpoint: str, run: int) -> None:
    """Copy the available topic records to Parquet, tagged with the run that delivered them.

    The copy resumes from the checkpoint, so across runs every record is
    stored exactly once.
    """
    query = (
        records.select("offset", "timestamp", "value", F.lit(run).cast("int").alias("run"))
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
