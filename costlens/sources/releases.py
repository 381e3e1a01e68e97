"""Dimension and cost fact published together, as numbered releases.

The rows of all releases lie in two tables partitioned by release. The names
that reports use are views of the release that one more view, ``current_release``,
holds. A publish writes both tables first and then replaces that view, so
readers see either release whole: a failure on the way leaves the old one, and
a query over both names finds the number once. A job may publish what it has
computed from the current release, as no row that it reads is touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens import schemas
from costlens.sources.serving import COSTRESOURCES, RESOURCES, create_report_views

CURRENT = "current_release"
_LAYERS = {RESOURCES: "resources", COSTRESOURCES: "costresources"}


def current_release(spark: SparkSession, database: str) -> int:
    """The number of the release that readers see; 0 before the first."""
    if not spark.catalog.tableExists(f"`{database}`.`{CURRENT}`"):
        return 0
    return spark.table(f"`{database}`.`{CURRENT}`").first()[0]


def read_release(spark: SparkSession, database: str, release: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Dimension and cost fact of one release, by default the current one; empty before the first."""
    number = current_release(spark, database) if release is None else release
    if not number:
        return tuple(spark.createDataFrame([], schemas.LAYERS[layer]) for layer in _LAYERS.values())
    return tuple(
        spark.table(f"`{database}`.`{name}_releases`").where(f"release = {number}").drop("release") for name in _LAYERS
    )


def _prepare(spark: SparkSession, database: str, location: str | None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    for name, layer in _LAYERS.items():
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.LAYERS[layer].fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}_releases` ({columns}, release BIGINT) "
            "USING parquet PARTITIONED BY (release)"
        )


def _unused_number(spark: SparkSession, database: str) -> int:
    """A release that no attempt, also none that failed, has written to."""
    partitions = [spark.sql(f"SHOW PARTITIONS `{database}`.`{name}_releases`") for name in _LAYERS]
    numbers = partitions[0].unionByName(partitions[1]).select(F.regexp_extract("partition", r"\d+", 0).cast("long").alias("n"))
    return max(current_release(spark, database), numbers.agg(F.max("n")).first()[0] or 0) + 1


def publish_release(
    spark: SparkSession, dim: DataFrame, fact: DataFrame, database: str, location: str | None = None
) -> int:
    """Publish both tables and the report views over them as a new release; return its number.

    Errors propagate, and readers then keep the release they had. Earlier
    releases stay until their partitions are dropped. The names must not be
    taken by tables of :func:`costlens.sources.serving.publish_star`. One
    publish runs at a time.
    """
    _prepare(spark, database, location)
    release = _unused_number(spark, database)
    for df, (name, layer) in zip((dim, fact), _LAYERS.items(), strict=True):
        rows = schemas.conform(df, layer).withColumn("release", F.lit(release).cast("long"))
        rows.hint("rebalance").write.insertInto(f"`{database}`.`{name}_releases`")
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{CURRENT}` AS SELECT CAST({release} AS BIGINT) AS release")
    if not spark.catalog.tableExists(f"`{database}`.`{RESOURCES}`"):
        for name, layer in _LAYERS.items():
            columns = ", ".join(f"`{f.name}`" for f in schemas.LAYERS[layer].fields)
            spark.sql(
                f"CREATE VIEW IF NOT EXISTS `{database}`.`{name}` AS SELECT {columns} FROM `{database}`.`{name}_releases` "
                f"WHERE release = (SELECT release FROM `{database}`.`{CURRENT}`)"
            )
        create_report_views(spark, database)
    return release
