"""The pipeline stages as lazy DataFrame functions.

bronze  raw messages stamped with their ingest date, stored once
silver  typed, parsed, active/inactive status, closing rows, percent change
gold    trend label, epoch seconds and next-cost forecast per resource
star    resource dimension and cost fact keyed by a surrogate id
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens import schemas
from costlens.functions import columns as C
from costlens.operators import forecast as fc
from costlens.operators import ingest, series, star
from costlens.operators.keys import join_null_safe
from costlens.session import cut_lineage

NAME = ("ResourceName",)


def bronze(new: DataFrame, old: DataFrame | None = None, on: str | dt.date | None = None) -> DataFrame:
    """Stamp a batch of messages and keep the rows bronze does not hold yet.

    Only stored rows of the same ingest date can match, and that date is a
    constant, so a partitioned bronze table is pruned to one partition.
    """
    batch = ingest.stamp_ingest_date(new.select(*schemas.MESSAGE_COLUMNS), on)
    if old is None:
        return batch.select(*schemas.BRONZE_COLUMNS).distinct()
    same_day = old.where(F.col("data_ref") == ingest.ingest_day(on))
    return ingest.new_bronze_rows(batch, same_day)


def silver(bronze_rows: DataFrame, scope: str = "latest", key: Sequence[str] = NAME) -> DataFrame:
    """Refine bronze into silver.

    ``scope='latest'`` refines the greatest ingest date only; ``scope='all'``
    refines every date, keeping each message once under its greatest date.
    Names with a row at the scope's greatest poll time are active; every last
    row of an inactive name gets a zero-cost closing row at the next midnight.
    """
    if scope == "latest":
        rows = series.latest_partition(bronze_rows)
    elif scope == "all":
        rows = series.one_per_message(bronze_rows)
    else:
        raise ValueError(f"unknown scope {scope!r}")
    key = list(key)
    obs = series.typed_observations(rows)
    summary = series.activity(obs, key)
    closed = series.with_tombstones(obs, summary, key)
    labelled = series.resource_status(closed, summary, key)
    tie_break = [c for c in series.SILVER_TIE_BREAK + ["ResourceName"] if c not in key]
    # Each message is kept once over all dates, so only the latest scope can hold hot copies.
    changed = series.pct_change(labelled, key, tie_break, collapse_copies=scope == "latest")
    return schemas.conform(changed, "silver")


def gold(silver_rows: DataFrame, scope: str = "all", key: Sequence[str] = NAME) -> DataFrame:
    """Add trend, epoch seconds and the per-key forecast to silver rows.

    ``scope='latest'`` first keeps only silver's greatest ingest date.
    """
    rows = series.latest_partition(silver_rows) if scope == "latest" else silver_rows
    key = list(key)
    forecasts = fc.forecast_next(rows, key)
    enriched = fc.epoch_seconds(fc.cost_trend(rows))
    return schemas.conform(fc.attach_forecast(enriched, forecasts, key), "gold")


def star_schema(gold_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resource dimension and cost fact sharing one set of surrogate ids."""
    ids = star.surrogate_ids(gold_rows)
    return star.resource_dimension(gold_rows, ids), star.cost_fact(gold_rows, ids)


def changed_resources(messages: DataFrame, new: DataFrame) -> DataFrame:
    """The resources whose silver rows a batch of bronze rows changes, and from when on.

    ``messages`` are the bronze rows taken so far. A batch changes the
    resources it has messages of, and, where it brings a later poll, those that
    were active until then. Returns ``ResourceName``, its last poll ``__last``,
    whether it is ``__active``, and ``__from``: earlier rows keep their percent
    change, ingest date and place. NULL means that all its rows are to be refined.
    """
    both = messages.withColumn("__new", F.lit(False)).unionByName(new.withColumn("__new", F.lit(True)))
    is_new, time = F.col("__new"), C.parse_minute("UsageDate")
    polls = cut_lineage(
        both.groupBy(C.resource_name("ResourceId").alias("ResourceName")).agg(
            F.max(F.when(~is_new, time)).alias("__before"),
            F.max(time).alias("__last"),
            F.min(F.when(is_new, time)).alias("__first_new"),
            F.max(is_new).alias("__has_new"),
            F.max(is_new & time.isNull()).alias("__untimed"),
        )
    )
    before, latest = polls.agg(F.max("__before"), F.max("__last")).first()
    was_active, active = (
        F.coalesce(F.col(c) == F.lit(t).cast("timestamp"), F.lit(False)) for c, t in (("__before", before), ("__last", latest))
    )
    since = F.when(F.col("__before").isNotNull() & ~F.col("__untimed"), F.least("__before", "__first_new"))
    return polls.where(F.col("__has_new") | (was_active & ~active)).select(
        "ResourceName", "__last", active.alias("__active"), since.alias("__from")
    )


def silver_since(messages: DataFrame, stored: DataFrame, changed: DataFrame) -> DataFrame:
    """Silver rows of the ``changed`` resources from their ``__from`` on, as :func:`silver` makes them over all dates.

    ``stored`` is the silver table before the change; it gives the row that the first new one follows.
    """
    named = messages.withColumn("ResourceName", C.resource_name("ResourceId"))
    due = join_null_safe(named, changed, NAME).where(
        F.col("__from").isNull() | (C.parse_minute("UsageDate") >= F.col("__from"))
    )
    obs = series.parse_resource_id(series.cast_types(series.one_per_message(due, "__last", "__active")))
    closing = obs.where(~F.col("__active") & (F.col("UsageDate") == F.col("__last")))
    rows = obs.unionByName(series.tombstones(closing)).withColumn("StatusRecourse", series.status_label("__active"))

    earlier = join_null_safe(stored.select(*NAME, "UsageDate", "PreTaxCost"), changed, NAME).where(
        F.col("__from").isNotNull() & ~is_replaced()
    )
    # Rows that tie in time and cost have the same cost, so the rest of the order doesn't matter here.
    last = earlier.groupBy(*NAME).agg(F.max(F.struct("UsageDate", "PreTaxCost")).alias("row")).select(*NAME, "row.*")
    followed = rows.withColumn("__stored", F.lit(False)).unionByName(
        last.withColumn("__stored", F.lit(True)), allowMissingColumns=True
    )
    return schemas.conform(
        series.pct_change(followed, NAME, series.SILVER_TIE_BREAK, collapse_copies=False).where(~F.col("__stored")), "silver"
    )


def is_replaced() -> Column:
    """Whether a stored silver row of a changed resource lies where :func:`silver_since` makes new ones."""
    return F.col("__from").isNull() | F.coalesce(F.col("UsageDate") >= F.col("__from"), F.lit(False))
