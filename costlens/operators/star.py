"""Star-schema operators: surrogate ids, the resource dimension and the cost fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.functions import columns as C
from costlens.operators.keys import dense_ordinal, first_per_key, join_null_safe
from costlens.session import cut_lineage

TRIPLE = ["ResourceName", "SubscriptionId", "ResourceGroup"]


def surrogate_ids(rows: DataFrame) -> DataFrame:
    """Number the distinct (name, subscription, group) triples 1..N.

    The order is the triple joined with '_' (NULL parts skipped), compared by
    code points, then the three parts ascending with NULL first. Triples whose
    joined text collides still get distinct ids, and rows are later matched on
    the three columns, never on the text.
    """
    triples = rows.select(*TRIPLE).distinct()
    order = [C.joined_key(*TRIPLE).asc()] + [F.col(c).asc_nulls_first() for c in TRIPLE]
    return dense_ordinal(triples, order, "Id").select("Id", *TRIPLE)


def attach_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Look up the surrogate ``Id`` of each row's triple, NULL equal to NULL."""
    return join_null_safe(df, ids, TRIPLE, "left")


def latest_per_resource(gold: DataFrame) -> DataFrame:
    """Exactly one newest row per resource name.

    Newest by poll time (NULL last), then cost (NULL last), then subscription,
    group, provider and currency ascending (NULL first); rows still tied (two
    ids parsing to the same parts) prefer the larger change, then the later
    ingest date, so the choice never depends on task order.
    """
    return first_per_key(gold, ["ResourceName"], newest_first())


def newest_first() -> list[Column]:
    """The order of :func:`latest_per_resource`."""
    return [
        F.col("UsageDate").desc_nulls_last(),
        F.col("PreTaxCost").desc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in ["SubscriptionId", "ResourceGroup", "Provider", "Currency"]],
        F.col("Pct_Change").desc_nulls_last(),
        F.col("data_ref").desc_nulls_last(),
    ]


def resource_dimension(gold: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One dimension row per resource name with the attributes of its newest gold row."""
    ids = surrogate_ids(gold) if ids is None else ids
    newest = latest_per_resource(gold)
    return attach_ids(newest, ids).select(
        "Id",
        "ResourceName",
        "SubscriptionId",
        "ResourceGroup",
        "Provider",
        "StatusRecourse",
        "Currency",
        "TendenciaCusto",
    )


def cost_fact(gold: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One fact per gold row, keyed by the surrogate id of its triple."""
    ids = surrogate_ids(gold) if ids is None else ids
    return attach_ids(gold, ids).select("Id", "PreTaxCost", "Pct_Change", "PrevisaoProxima", "UsageDate")


def greatest_id(*tables: DataFrame) -> int:
    """The greatest ``Id`` in use; 0 where there is none."""
    return max(t.agg(F.max("Id")).first()[0] or 0 for t in tables)


def number_new(rows: DataFrame, after: int) -> DataFrame:
    """``rows`` with an ``Id`` per triple: the integers after ``after``, in the order of :func:`surrogate_ids`."""
    ids = surrogate_ids(rows).withColumn("Id", F.col("Id") + after)
    return attach_ids(rows.drop("Id"), ids)


def merge_dimension(published: DataFrame, incoming: DataFrame, after: int) -> DataFrame:
    """The published dimension brought up to date: lasting ids, new resources added.

    ``incoming`` has one row per triple. A published row of the same triple
    takes its other columns, NULLs included; published rows without one stay as
    they are; an incoming row without one is added under an id after ``after``.
    """
    columns = published.columns
    attributes = [c for c in columns if c not in ("Id", *TRIPLE)]
    fresh = incoming.select(*TRIPLE, F.struct(*attributes).alias("__new"))
    kept = join_null_safe(published, fresh, TRIPLE, "left").select(
        "Id",
        *TRIPLE,
        *[F.when(F.col("__new").isNotNull(), F.col(f"__new.{c}")).otherwise(F.col(c)).alias(c) for c in attributes],
    )
    unknown = join_null_safe(incoming, published.select(*TRIPLE), TRIPLE, "left_anti")
    return kept.select(*columns).unionByName(number_new(unknown, after).select(*columns))


def merge_fact(published: DataFrame, dimension: DataFrame, gold: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cost fact under the dimension's ids, and the dimension rows that its other triples need.

    Gold replaces what is published from its first to its last poll time;
    earlier and later facts stay. Facts without a time go, unless gold is empty.
    Of several dimension rows with one triple, the smallest ``Id`` counts.
    """
    ids = dimension.groupBy(*TRIPLE).agg(F.min("Id").alias("Id"))
    unknown = join_null_safe(gold.select(*TRIPLE).distinct(), ids, TRIPLE, "left_anti")
    numbered = cut_lineage(number_new(unknown, greatest_id(dimension, published)))
    loaded = attach_ids(gold.drop("Id"), ids.unionByName(numbered.select(*ids.columns))).select(*published.columns)
    first, last, n = gold.agg(F.min("UsageDate"), F.max("UsageDate"), F.count(F.lit(1))).first()
    outside = (F.col("UsageDate") < F.lit(first)) | (F.col("UsageDate") > F.lit(last)) if n else F.lit(True)
    newest = first_per_key(join_null_safe(gold, numbered, TRIPLE, "inner"), TRIPLE, newest_first())
    return published.where(outside).unionByName(loaded), newest.select(*dimension.columns)
