"""A forecast of each resource's next cost, kept current straight from the topic.

The straight line through a resource's snapshots follows from a few sums. They
are stored per resource and day, so a micro-batch works out anew only the days
that its messages touch, late and corrected ones included, and then adds the
days of each resource up. Of several messages for one minute the last sent
stands, whatever order they are read in; so batch sizes, restarts and repeated
batches make no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlens.functions import columns as C
from costlens.operators.forecast import HORIZON_S
from costlens.session import cut_lineage
from costlens.sources import files
from costlens.sources.messages import decode_topic

_DAY = "usage_day"
_LOG = "ResourceId string, last_poll timestamp, sent struct<offset: bigint, cost: double>, usage_day date"
# Of a resource's points of one day: their number, means, centred sums and last time, in seconds since midnight.
_SUMS = "ResourceId string, n bigint, x double, y double, xx double, xy double, last_x double, usage_day date"
_RESULT = "ResourceId string, n_points bigint, last_poll timestamp, PrevisaoProxima double, part int"
# Folders of the result, each replaced as a whole when a batch is done.
_PARTS = 16


def last_sent(records: DataFrame) -> DataFrame:
    """Per resource and poll minute, the usable topic record with the greatest offset."""
    decoded = decode_topic(records).withColumn("last_poll", C.parse_minute("UsageDate"))
    usable = F.col("valid") & F.col("ResourceId").isNotNull() & F.col("PreTaxCost").isNotNull() & F.col("last_poll").isNotNull()
    sent = F.max(F.struct("offset", F.col("PreTaxCost").alias("cost"))).alias("sent")
    return decoded.where(usable).groupBy("ResourceId", "last_poll").agg(sent).withColumn(_DAY, C.utc_day("last_poll"))


def day_sums(log: DataFrame) -> DataFrame:
    """What the line needs to know of each resource's points of a day; repeats in the log count once."""
    points = log.groupBy("ResourceId", _DAY, "last_poll").agg(F.max("sent")["cost"].alias("cost"))
    x, y = (F.unix_seconds("last_poll") % 86400).cast("double"), F.col("cost")
    sums = {"n": F.count(y), "x": F.avg(x), "y": F.avg(y), "xx": F.regr_sxx(y, x), "xy": F.regr_sxy(y, x), "last_x": F.max(x)}
    return points.groupBy("ResourceId", _DAY).agg(*[value.alias(name) for name, value in sums.items()])


def forecasts(days: DataFrame, horizon_s: int = HORIZON_S) -> DataFrame:
    """One row per resource: its points, its last poll and the cost ``horizon_s`` seconds later; NULL with one point.

    Times count from a resource's first day, which keeps them small and the sums exact.
    """
    first = F.min(_DAY).over(Window.partitionBy("ResourceId"))
    start = F.date_diff(_DAY, first) * F.lit(86400.0)
    placed = days.withColumn("x", start + F.col("x")).withColumn("last_x", start + F.col("last_x")).withColumn("first", first)
    n, x, y = F.col("n"), F.col("x"), F.col("y")
    total = placed.groupBy("ResourceId", "first").agg(
        F.sum(n).alias("n"),
        (F.sum(n * x) / F.sum(n)).alias("x"),
        (F.sum(n * y) / F.sum(n)).alias("y"),
        F.sum("xx").alias("xx"),
        F.sum("xy").alias("xy"),
        F.sum(n * x * x).alias("nxx"),
        F.sum(n * x * y).alias("nxy"),
        F.max("last_x").alias("last_x"),
    )
    # Within the days plus between them.
    slope = (F.col("xy") + F.col("nxy") - n * x * y) / (F.col("xx") + F.col("nxx") - n * x * x)
    last_poll = F.timestamp_seconds(F.unix_date("first") * F.lit(86400) + F.col("last_x").cast("long"))
    return total.select(
        "ResourceId",
        n.alias("n_points"),
        last_poll.alias("last_poll"),
        F.when(n > 1, y + slope * (F.col("last_x") + horizon_s - x)).alias("PrevisaoProxima"),
    )


def _replace(df: DataFrame, folder: str, by: str) -> None:
    files.gathered(df, by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(folder)


def update_forecasts(batch: DataFrame, folder: str) -> None:
    """Bring the stored forecasts up to date with one micro-batch of topic records."""
    spark = batch.sparkSession
    sent = last_sent(batch).persist()
    files.gathered(sent, _DAY).write.mode("append").partitionBy(_DAY).parquet(f"{folder}/log")
    log = files.read_layer(spark, f"{folder}/log", _LOG)
    touched = log.join(sent.select(_DAY).distinct(), _DAY, "left_semi")
    _replace(day_sums(touched), f"{folder}/days", _DAY)
    days = files.read_layer(spark, f"{folder}/days", _SUMS)
    changed = days.join(sent.select("ResourceId").distinct(), "ResourceId", "left_semi")
    part = F.pmod(F.xxhash64("ResourceId"), F.lit(_PARTS)).cast("int")
    fresh = forecasts(changed).withColumn("part", part)
    stored = files.read_layer(spark, f"{folder}/forecasts", _RESULT)
    others = stored.join(fresh.select("part").distinct(), "part", "left_semi").join(fresh, "ResourceId", "left_anti")
    _replace(cut_lineage(fresh.unionByName(others)), f"{folder}/forecasts", "part")
    sent.unpersist()


def read_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """The stored forecasts, one row per resource."""
    return files.read_layer(spark, f"{folder}/forecasts", _RESULT).drop("part")


def follow_forecasts(records: DataFrame, folder: str, checkpoint: str, every: str | None = None):
    """Keep the forecasts in ``folder`` current with a stream of topic records.

    By default the run takes the messages that are there and stops; the next
    one goes on from ``checkpoint``. With ``every`` the query keeps running on
    that trigger and is returned to the caller, who stops it.
    """
    writer = records.writeStream.foreachBatch(lambda batch, _: update_forecasts(batch, folder)).option(
        "checkpointLocation", checkpoint
    )
    if every is not None:
        return writer.trigger(processingTime=every).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return None
