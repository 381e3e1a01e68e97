"""Jobs that write: layer appends and overwrites, publishing, and the hourly run.

Each job reads its inputs, computes lazily with the stage functions, and
writes once. Where a job replaces a table it also reads, the result is first
checkpointed to the shared checkpoint folder so the write never races the read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens import schemas
from costlens.operators import ingest, series, star
from costlens.operators.keys import join_null_safe
from costlens.plans import stages
from costlens.session import checkpoint_dir, cut_lineage
from costlens.sources import files, releases, serving
from costlens.sources.landing import read_inbound
from costlens.streaming.topic import drain_to_landing


def _require_checkpoint(spark: SparkSession, job: str) -> None:
    if checkpoint_dir(spark) is None:
        raise RuntimeError(f"{job} writes a table it reads; set spark.checkpoint.dir to a shared folder")


def quarantine(bad: DataFrame, path: str | None) -> None:
    """Append rows that cannot be stored to a JSON quarantine folder for review."""
    if path is not None:
        bad.write.mode("append").json(path)


def ingest_bronze(
    spark: SparkSession,
    landed: DataFrame,
    bronze_path: str,
    on: str | dt.date | None = None,
    quarantine_path: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Append the decoded landing rows bronze does not hold yet; return the appended rows.

    ``landed`` has ``parsed`` and the five message fields (as from
    :func:`costlens.sources.landing.read_inbound`). Unparsed rows go to the
    quarantine. A missing bronze table is treated as empty, and a rerun with
    the same date and files appends nothing.
    """
    _require_checkpoint(spark, "ingest_bronze")
    quarantine(landed.where(~F.col("parsed")), quarantine_path)
    stored = files.read_layer(spark, bronze_path, schemas.BRONZE, fmt)
    new = cut_lineage(stages.bronze(landed.where(F.col("parsed")), stored, on))
    files.append_layer(new, bronze_path, fmt)
    return new


def topic_to_bronze(
    spark: SparkSession,
    records: DataFrame,
    landing_path: str,
    bronze_path: str,
    checkpoint: str,
    on: str | dt.date,
    quarantine_path: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Land the topic's backlog, then ingest the landing folder; return the rows appended to bronze.

    ``records`` streams the topic from its earliest offset. Bronze reads the
    folder once the whole backlog lies there, so a message that a later one
    replaced does not reach it. A run after a stop goes on from
    ``checkpoint``, and one without new messages appends nothing. Records that
    cannot land and files that cannot be read go to the quarantine whole.
    """
    places = {k: quarantine_path and f"{quarantine_path}/{k}" for k in ("topic", "landing")}
    drain_to_landing(records, landing_path, checkpoint, places["topic"])
    return ingest_bronze(spark, read_inbound(spark, landing_path), bronze_path, on, places["landing"], fmt)


def compact_bronze(spark: SparkSession, bronze_path: str, fmt: str = "parquet") -> None:
    """Rewrite bronze without exact duplicate rows, still partitioned by ingest date."""
    _require_checkpoint(spark, "compact_bronze")
    stored = files.read_layer(spark, bronze_path, schemas.BRONZE, fmt)
    files.overwrite_layer(cut_lineage(ingest.dedupe_exact(stored)), bronze_path, fmt)


def refine_silver(
    spark: SparkSession, bronze_path: str, silver_path: str, scope: str = "latest", fmt: str = "parquet"
) -> None:
    """Overwrite the whole silver table from bronze."""
    bronze_rows = files.read_layer(spark, bronze_path, schemas.BRONZE, fmt)
    files.overwrite_layer(stages.silver(bronze_rows, scope), silver_path, fmt)


def update_silver(
    spark: SparkSession, new: DataFrame, silver_path: str, messages_path: str, fmt: str = "parquet"
) -> int:
    """Bring silver up to date with one ingest date's bronze rows; return how many dates of it were written.

    ``messages_path`` keeps the bronze rows taken so far, so bronze itself is
    not read again. Of the resources that the new rows change, only what comes
    after the first change is refined anew; earlier rows at most get another
    status. Only the dates that hold such rows are written. The new messages
    are stored last: a run that stopped halfway is done again whole, and one
    with nothing new writes nothing.
    """
    _require_checkpoint(spark, "update_silver")
    taken = files.read_layer(spark, messages_path, schemas.BRONZE, fmt)
    added = cut_lineage(ingest.new_bronze_rows(new, taken))
    if added.isEmpty():
        return 0
    stored = files.read_layer(spark, silver_path, schemas.SILVER, fmt)
    changed = stages.changed_resources(taken, added)
    fresh = stages.silver_since(taken.unionByName(added), stored, changed)

    known = join_null_safe(stored, changed.withColumn("__changed", F.lit(True)), stages.NAME, "left")
    is_changed = F.col("__changed").isNotNull()
    status = F.when(is_changed, series.status_label("__active")).otherwise(F.col("StatusRecourse"))
    replaced = is_changed & stages.is_replaced()
    kept = known.where(~replaced).withColumn("StatusRecourse", status).select(*schemas.SILVER.names)
    seen = known.select("data_ref", (replaced | (status != F.col("StatusRecourse"))).alias("due"), (~replaced).alias("stays"))
    made = fresh.select("data_ref", F.lit(True).alias("due"), F.lit(True).alias("stays"))
    by_date = seen.unionByName(made).groupBy("data_ref").agg(F.max("due").alias("due"), F.max("stays").alias("stays")).collect()

    dates = [row.data_ref for row in by_date if row.due]
    if all(row.stays for row in by_date):
        due = F.col("data_ref").isin([d for d in dates if d is not None])
        if None in dates:
            due = F.col("data_ref").isNull() | due
        # The old files of a date are there until all new ones are written.
        files.replace_dates(files.gathered(kept.where(due).unionByName(fresh.where(due)), files.PARTITION), silver_path, fmt)
    else:  # a date has lost its last row, which only writing the whole table takes out
        files.overwrite_layer(cut_lineage(kept.unionByName(fresh)), silver_path, fmt)
    files.append_layer(added, messages_path, fmt)
    return len(dates)


def enrich_gold(
    spark: SparkSession, silver_path: str, gold_path: str, scope: str = "all", fmt: str = "parquet"
) -> None:
    """Overwrite the whole gold table from silver."""
    silver_rows = files.read_layer(spark, silver_path, schemas.SILVER, fmt)
    files.overwrite_layer(stages.gold(silver_rows, scope), gold_path, fmt)


def publish_serving(
    spark: SparkSession, gold_path: str, database: str, location: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Build the star schema from gold, publish both tables and register the report views.

    Returns one row per table with the rows it now holds.
    """
    gold_rows = files.read_layer(spark, gold_path, schemas.GOLD, fmt)
    dim, fact = stages.star_schema(gold_rows)
    serving.publish_star(spark, dim, fact, database, location)
    published_dim = spark.table(f"`{database}`.`{serving.RESOURCES}`")
    published_fact = spark.table(f"`{database}`.`{serving.COSTRESOURCES}`")
    serving.register_views(published_dim, published_fact)
    return published_counts(spark, database)


def update_serving(
    spark: SparkSession, gold_path: str, database: str, location: str | None = None, fmt: str = "parquet"
) -> int:
    """Bring the published star schema up to date with gold, as a new release; return its number.

    Resources keep their ids from run to run, and facts from before gold's
    first poll stay. Readers see the old release until both tables are written;
    a run without new messages publishes the same rows again.
    """
    gold_rows = files.read_layer(spark, gold_path, schemas.GOLD, fmt)
    dim, fact = releases.read_release(spark, database)
    after = star.greatest_id(dim, fact)
    merged = cut_lineage(star.merge_dimension(dim, star.latest_per_resource(gold_rows), after))
    facts, added = star.merge_fact(fact, merged, gold_rows)
    return releases.publish_release(spark, merged.unionByName(added), facts, database, location)


def published_counts(spark: SparkSession, database: str) -> DataFrame:
    """Rows held by each serving table."""
    counts = [
        spark.table(f"`{database}`.`{name}`").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows"
        )
        for name in (serving.RESOURCES, serving.COSTRESOURCES)
    ]
    return counts[0].unionByName(counts[1])


def hourly_batch_run(
    spark: SparkSession,
    landed: DataFrame,
    root: str,
    database: str,
    on: str | dt.date,
    objects: DataFrame,
    now: dt.datetime | str,
    silver_scope: str = "latest",
    fmt: str = "parquet",
    serving_location: str | None = None,
) -> DataFrame:
    """One run from landing rows to published tables and report views.

    ``landed`` is the decoded landing folder, ``root`` holds the bronze,
    silver, gold and quarantine folders, and ``objects`` is the landing
    folder's listing (``path``, ``modified_at``); ``serving_location`` places
    a newly created serving database. Returns a summary row per
    step: rows appended to bronze, rows now in silver and gold, rows
    published per serving table, and landing files old enough to delete.
    """
    base = root.rstrip("/")
    bronze_path, silver_path, gold_path = f"{base}/bronze", f"{base}/silver", f"{base}/gold"
    appended = ingest_bronze(spark, landed, bronze_path, on, f"{base}/quarantine/landing", fmt)
    refine_silver(spark, bronze_path, silver_path, silver_scope, fmt)
    enrich_gold(spark, silver_path, gold_path, "all", fmt)
    published = publish_serving(spark, gold_path, database, serving_location, fmt)
    expired = files.expired(objects, now)

    def step(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("step"), "n_rows")

    summary = [
        step("bronze_appended", appended),
        step("silver_rows", files.read_layer(spark, silver_path, schemas.SILVER, fmt)),
        step("gold_rows", files.read_layer(spark, gold_path, schemas.GOLD, fmt)),
        published.select(F.concat(F.lit("published_"), "table_name").alias("step"), "n_rows"),
        step("expired_files", expired),
    ]
    out = summary[0]
    for part in summary[1:]:
        out = out.unionByName(part)
    return out
