"""What each resource group costs per day, kept current straight from the topic.

Costs are day-to-date, so of a resource's messages of one day only the newest
counts. Every micro-batch adds each resource's newest message of a day to a log
partitioned by that day, and then writes the totals of just these days anew
from the log. As a maximum does not care about order or repeats, late and resent
messages, other batch sizes, and batches repeated after a crash all lead to the
same totals, and there is no time limit after which a message is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.functions import columns as C
from costlens.sources import files
from costlens.sources.messages import decode_topic

_LOG = "ResourceId string, newest struct<last_poll: timestamp, offset: bigint, ResourceGroup: string, PreTaxCost: double>, usage_day date"
_TOTALS = "ResourceGroup string, total_cost double, n_resources bigint, last_poll timestamp, usage_day date"
_DAY = "usage_day"


def newest_of_day(records: DataFrame) -> DataFrame:
    """Per resource and day, the newest usable message of topic records; of several for one minute, the last sent."""
    decoded = decode_topic(records).withColumn("last_poll", C.parse_minute("UsageDate"))
    usable = F.col("valid") & F.col("ResourceId").isNotNull() & F.col("PreTaxCost").isNotNull() & F.col("last_poll").isNotNull()
    newest = F.max(F.struct("last_poll", "offset", "ResourceGroup", "PreTaxCost")).alias("newest")
    return decoded.where(usable).groupBy("ResourceId", C.utc_day("last_poll").alias(_DAY)).agg(newest)


def group_totals(log: DataFrame) -> DataFrame:
    """Cost, resources and last poll per day and group of a log of newest messages, in which repeats count once."""
    standing = log.groupBy("ResourceId", _DAY).agg(F.max("newest").alias("newest")).select(_DAY, "newest.*")
    return standing.groupBy(_DAY, "ResourceGroup").agg(
        F.sum("PreTaxCost").alias("total_cost"), F.count(F.lit(1)).alias("n_resources"), F.max("last_poll").alias("last_poll")
    )


def update_totals(batch: DataFrame, folder: str) -> None:
    """Bring the stored totals up to date with one micro-batch of topic records."""
    spark = batch.sparkSession
    newest = newest_of_day(batch).persist()
    files.gathered(newest.select("ResourceId", "newest", _DAY), _DAY).write.mode("append").partitionBy(_DAY).parquet(f"{folder}/log")
    log = files.read_layer(spark, f"{folder}/log", _LOG)
    days = newest.select(_DAY).distinct()
    totals = group_totals(log.join(days, _DAY, "left_semi"))
    replaced = files.gathered(totals, _DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    replaced.partitionBy(_DAY).parquet(f"{folder}/totals")
    newest.unpersist()


def read_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The stored totals: one row per ``usage_day`` and ``ResourceGroup``, a NULL group included."""
    totals = files.read_layer(spark, f"{folder}/totals", _TOTALS)
    return totals.select(_DAY, "ResourceGroup", "total_cost", "n_resources", "last_poll")


def follow_group_costs(records: DataFrame, folder: str, checkpoint: str, every: str | None = None):
    """Keep the totals in ``folder`` current with a stream of topic records.

    By default the run takes the messages that are there and stops; the next
    one goes on from ``checkpoint``. With ``every`` (for example ``"1 minute"``)
    the query keeps running on that trigger and is returned to the caller, who stops it.
    """
    writer = records.writeStream.foreachBatch(lambda batch, _: update_totals(batch, folder)).option(
        "checkpointLocation", checkpoint
    )
    if every is not None:
        return writer.trigger(processingTime=every).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return None
