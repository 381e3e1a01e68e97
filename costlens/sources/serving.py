"""The serving database: the published star schema and its report views.

Tables live in the Spark catalog (or, with ``url``, in a JDBC database). A
publish replaces every row of a table in one write and keeps the table's
definition. The two tables are replaced one after the other and ids are
numbered anew, so reports should be read before or after a publish, not during it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens import schemas
from costlens.operators import reports

# Report view names and the serving table names the dashboard reads.
RESOURCES = "resources"
COSTRESOURCES = "costresources"
VIEW_COST_BY_DATE = "vw_cost_by_date"
VIEW_GROUP_TOTALS = "vw_resourcegroup_totais"
VIEW_NAME_TOTALS = "vw_resourcename_totais"
VIEW_INFORMATION = "vw_resource_information"


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


# What the report views return, as the functions of costlens.operators.reports do.
# A day's closing cost of a resource is that of its last poll, the greatest of several.
_TOTALS = """
SELECT d.{label} AS {name}, sum(c.cost) AS total_pretaxcost
FROM (SELECT Id, max(struct(UsageDate, PreTaxCost)).PreTaxCost AS cost FROM {facts} GROUP BY Id, to_date(UsageDate)) c
LEFT JOIN {resources} d ON c.Id = d.Id
GROUP BY d.{label}
"""
VIEW_SQL = {
    VIEW_COST_BY_DATE: """
SELECT to_date(UsageDate) AS usagedate, sum(PreTaxCost) AS pretaxcost_sum
FROM {facts}
WHERE UsageDate IN (SELECT max(UsageDate) FROM {facts} GROUP BY to_date(UsageDate))
GROUP BY to_date(UsageDate)
""",
    VIEW_GROUP_TOTALS: _TOTALS.replace("{label}", "ResourceGroup").replace("{name}", "resourcegroup"),
    VIEW_NAME_TOTALS: _TOTALS.replace("{label}", "ResourceName").replace("{name}", "resourcename"),
    VIEW_INFORMATION: """
SELECT d.ResourceName AS resourcename, d.StatusRecourse AS statusrecourse, f.Pct_Change AS pct_change,
       d.TendenciaCusto AS tendenciacusto, f.PrevisaoProxima AS previsaoproxima
FROM {resources} d
LEFT JOIN (
  SELECT c.* FROM {facts} c
  JOIN (SELECT Id, max(UsageDate) AS latest FROM {facts} GROUP BY Id) l ON c.Id = l.Id AND c.UsageDate = l.latest
) f ON d.Id = f.Id
""",
}


def create_report_views(spark: SparkSession, database: str) -> list[str]:
    """Create or replace the four report views in the serving database, for dashboards in any session."""
    tables = {"facts": f"`{database}`.`{COSTRESOURCES}`", "resources": f"`{database}`.`{RESOURCES}`"}
    for name, text in VIEW_SQL.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {text.format(**tables)}")
    return list(VIEW_SQL)


def read_report_views(spark: SparkSession, database: str) -> DataFrame:
    """Every row of the four report views as ``view_name``, ``item`` (day, group or name) and its ``value``."""
    shown = {
        VIEW_COST_BY_DATE: (F.date_format("usagedate", "yyyy-MM-dd"), "pretaxcost_sum"),
        VIEW_GROUP_TOTALS: (F.col("resourcegroup"), "total_pretaxcost"),
        VIEW_NAME_TOTALS: (F.col("resourcename"), "total_pretaxcost"),
        VIEW_INFORMATION: (F.col("resourcename"), "previsaoproxima"),
    }
    rows = [
        spark.table(f"`{database}`.`{view}`").select(F.lit(view).alias("view_name"), item.alias("item"), F.col(value).alias("value"))
        for view, (item, value) in shown.items()
    ]
    return reduce(DataFrame.unionByName, rows)


def ensure_serving_tables(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the serving database and both tables if they are missing.

    ``location`` places the database's files (a shared folder on a cluster);
    without it the catalog's warehouse folder is used. Tables are not bucketed:
    a fixed number of buckets would neither follow the data's size nor split a
    resource that holds a large share of all rows.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    for name, schema in ((RESOURCES, schemas.RESOURCES), (COSTRESOURCES, schemas.COSTRESOURCES)):
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({_ddl(schema)}) USING parquet")


def publish_table(df: DataFrame, table: str, url: str | None = None, properties: dict | None = None) -> None:
    """Replace all rows of a serving table in one write, keeping its definition.

    In the catalog this is an overwriting insert of evenly sized files, whose
    number follows the data's size; over JDBC the table is
    truncated rather than dropped, so its DDL survives. Errors propagate.
    """
    if url is None:
        df.hint("rebalance").write.insertInto(table, overwrite=True)
    else:
        df.write.option("truncate", "true").jdbc(url, table, mode="overwrite", properties=properties or {})


def read_serving(
    spark: SparkSession,
    table: str,
    url: str | None = None,
    properties: dict | None = None,
    id_bounds: tuple[int, int] | None = None,
    partitions: int = 16,
) -> DataFrame:
    """Read a whole serving table or view.

    Over JDBC, ``id_bounds`` (lowest and highest ``Id``) splits the read into
    ``partitions`` ranges of ``Id`` read in parallel; rows outside the bounds
    still land in the first or last range.
    """
    if url is None:
        return spark.table(table)
    if id_bounds is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    low, high = id_bounds
    return spark.read.jdbc(
        url, table, column="Id", lowerBound=low, upperBound=high, numPartitions=partitions, properties=properties or {}
    )


def publish_star(
    spark: SparkSession, dim: DataFrame, fact: DataFrame, database: str, location: str | None = None
) -> None:
    """Create the serving tables and report views if needed and replace the rows with the new star schema."""
    ensure_serving_tables(spark, database, location)
    publish_table(schemas.conform(dim, "resources"), f"`{database}`.`{RESOURCES}`")
    publish_table(schemas.conform(fact, "costresources"), f"`{database}`.`{COSTRESOURCES}`")
    create_report_views(spark, database)


def register_views(dim: DataFrame, fact: DataFrame) -> list[str]:
    """Expose the star schema and the four report views by name for ad-hoc SQL."""
    views = {
        RESOURCES: dim,
        COSTRESOURCES: fact,
        VIEW_COST_BY_DATE: reports.cost_by_date(fact),
        VIEW_GROUP_TOTALS: reports.resource_group_totals(dim, fact),
        VIEW_NAME_TOTALS: reports.resource_name_totals(dim, fact),
        VIEW_INFORMATION: reports.resource_information(dim, fact),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return list(views)
