"""Daily JSON-lines exports of a document store, one line per resource and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens import schemas
from costlens.functions import columns as C


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read export files with the declared archive schema plus the file each line came from."""
    return (
        spark.read.schema(schemas.ARCHIVE)
        .json(path)
        .withColumn("file_name", F.col("_metadata.file_name"))
    )


def archive_messages(lines: DataFrame) -> DataFrame:
    """Export lines as cost messages: the integer day becomes ``yyyy-MM-dd'T'00:00``.

    The object id is kept as ``oid``; an invalid day gives a NULL ``UsageDate``.
    """
    day = C.yyyymmdd_to_date("UsageDate")
    return lines.select(
        F.col("_id.$oid").alias("oid"),
        "PreTaxCost",
        F.date_format(day, "yyyy-MM-dd'T'00:00").alias("UsageDate"),
        "ResourceGroup",
        "ResourceId",
        "Currency",
    )


def file_day_mismatches(lines: DataFrame) -> DataFrame:
    """Lines whose usage day differs from the day named by their export file, or is NULL."""
    file_day = F.date_format(
        F.try_to_date(F.regexp_replace("file_name", r"\.json$", ""), "yyyy-MM-dd"), "yyyyMMdd"
    )
    usage = F.col("UsageDate").cast("string")
    return lines.where(F.col("UsageDate").isNull() | ~usage.eqNullSafe(file_day)).select(
        F.col("_id.$oid").alias("oid"), "file_name", "UsageDate"
    )


def daily_group_totals(lines: DataFrame) -> DataFrame:
    """Cost and resources per usage day and group, counting re-exported lines once."""
    distinct = lines.select(*schemas.MESSAGE_COLUMNS).distinct()
    return (
        distinct.withColumn("usage_day", C.yyyymmdd_to_date("UsageDate"))
        .groupBy("usage_day", "ResourceGroup")
        .agg(
            F.sum("PreTaxCost").alias("total_cost"),
            F.count_distinct("ResourceId").alias("n_resources"),
        )
    )
