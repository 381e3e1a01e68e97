"""Laws and brute-force checks: percent change, skewed inputs, order invariance, totals."""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from costlens.operators import series
from costlens.plans import queries, stages
from tests.builders import bronze, message
from tests.compare import diff_rows
from tests.conftest import data_root

NAMES = ["vm-a", "vm-b", "db-c"]
TIMES = ["2025-07-11T23:00", "2025-07-11T23:55", "2025-07-12T00:05", "2025-07-12T01:05", "bad-time"]
COSTS = [None, 0.0, 1.0, 2.5, 10.0]


def brute_pct_change(rows):
    """Percent change by sorting each name's rows in Python (the rule, row by row)."""

    def key(r):
        t = None if r[1] == "bad-time" else r[1]
        return (t is not None, t or "", r[0] is not None, r[0] or 0.0, r[2], r[4], r[5])

    out = []
    by_name = {}
    for r in rows:
        by_name.setdefault(r[3].rsplit("/", 1)[-1], []).append(r)
    for name, group in by_name.items():
        prev = None
        for i, r in enumerate(sorted(group, key=key)):
            cost = r[0]
            if i == 0 or prev is None or prev == 0:
                pct = 0.0
            elif cost is None:
                pct = None
            else:
                pct = round_half_up((cost - prev) / prev * 100)
            out.append((name, r[0], pct))
            prev = cost
    return out


def round_half_up(x):
    from decimal import ROUND_HALF_UP, Decimal

    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


row_strategy = st.tuples(st.sampled_from(COSTS), st.sampled_from(TIMES), st.sampled_from(NAMES), st.sampled_from(["rg-1", "rg-2"]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row_strategy, min_size=1, max_size=14))
def test_pct_change_matches_brute_force(spark, picked):
    rows = [message(c, t, n, g, "2025-07-12") for c, t, n, g in picked]
    rows = rows + rows[: len(rows) // 3]
    got = series.pct_change(series.typed_observations(bronze(spark, rows))).select("ResourceName", "PreTaxCost", "Pct_Change")
    assert not diff_rows(got.collect(), brute_pct_change(rows))


def test_hot_resource_and_hot_copies_match_brute_force(spark):
    base = dt.datetime(2025, 7, 1)
    rows = []
    for k in range(600):
        when = (base + dt.timedelta(minutes=37 * k)).strftime("%Y-%m-%dT%H:%M")
        rows.append(message(float(k % 17), when, "hot", "rg-1", "2025-07-12"))
    copy = message(3.0, "2025-07-05T10:05", "hot", "rg-1", "2025-07-12")
    rows += [copy] * 400
    rows += [message(float(k), f"2025-07-0{1 + k % 9}T10:05", f"cold-{k % 50}", "rg-2", "2025-07-12") for k in range(200)]
    df = bronze(spark, rows).repartition(16)
    got = series.pct_change(series.typed_observations(df)).select("ResourceName", "PreTaxCost", "Pct_Change")
    assert not diff_rows(got.collect(), brute_pct_change(rows), limit=3)


def test_silver_does_not_depend_on_input_partitioning(spark):
    rows = [message(float(k % 5), f"2025-07-1{k % 3}T1{k % 4}:05", f"r{k % 6}", f"rg-{k % 2}", f"2025-07-1{k % 3}") for k in range(60)]
    one = stages.silver(bronze(spark, rows).coalesce(1), "all").collect()
    many = stages.silver(bronze(spark, list(reversed(rows))).repartition(9), "all").collect()
    assert not diff_rows(one, many)


def test_group_and_name_totals_agree_and_fact_matches_gold(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    groups = queries.resource_group_totals(spark, data_dir).agg({"total_pretaxcost": "sum"}).first()[0]
    names = queries.resource_name_totals(spark, data_dir).agg({"total_pretaxcost": "sum"}).first()[0]
    assert abs(groups - names) < 1e-6 * max(1.0, abs(groups))
    assert queries.cost_fact_build(spark, data_dir).count() == queries.enrich_gold(spark, data_dir).count()


def test_bronze_ingest_is_idempotent_on_stored_data(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    new = queries.ingest_bronze_batch(spark, data_dir)
    stored = queries._bronze(spark, data_dir).unionByName(new)
    assert stages.bronze(new.drop("data_ref"), stored, "2025-07-31").count() == 0


def test_prefix_aggregates_across_many_ranges_match_brute_force(spark):
    import random

    from pyspark.sql import functions as F

    from costlens.operators.keys import prefix_in_order

    rng = random.Random(7)
    rows = [("hot", k, float(rng.randint(-5, 9))) for k in range(900)]
    rows += [(f"k{j % 13}", k, float(rng.randint(0, 4))) for j, k in enumerate(range(900, 1100))]
    rows += [(None, k, 1.0) for k in range(5)]
    df = spark.createDataFrame(rows, "name string, t long, v double")
    measures = {"s": ("sum", F.col("v")), "lo": ("min", F.col("v")), "hi": ("max", F.col("v"))}
    got = prefix_in_order(df, ["name"], [F.col("t").asc()], measures, partitions=11).collect()
    expected = {}
    by_name = {}
    for name, t, v in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1])):
        seen = by_name.setdefault(name, [])
        expected[(name, t)] = (sum(seen) if seen else None, min(seen) if seen else None, max(seen) if seen else None)
        seen.append(v)
    assert len(got) == len(rows)
    for r in got:
        assert (r["__p_s"], r["__p_lo"], r["__p_hi"]) == expected[(r["name"], r["t"])]


def test_large_copy_groups_expand_exactly(spark):
    from costlens.operators.keys import COPY_CHUNK, expand_copies

    df = spark.createDataFrame([("hot", COPY_CHUNK * 2 + 17), ("one", 1), ("few", 3)], "k string, c long")
    out = expand_copies(df, "c", "i").groupBy("k").agg({"i": "max", "*": "count"}).collect()
    got = {r["k"]: (r["count(1)"], r["max(i)"]) for r in out}
    assert got == {"hot": (COPY_CHUNK * 2 + 17, COPY_CHUNK * 2 + 16), "one": (1, 0), "few": (3, 2)}


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]), st.integers(0, 10**6)), min_size=1, max_size=300, unique=True),
    st.integers(1, 17),
)
def test_previous_row_across_ranges_matches_brute_force(spark, rows, partitions):
    from pyspark.sql import functions as F

    from costlens.operators.keys import previous_in_order

    data = [(k, t, float(t % 97)) for k, t in rows]
    df = spark.createDataFrame(data, "k string, t long, v double")
    got = {(r.k, r.t): r["__prev"] for r in previous_in_order(df, ["k"], [F.col("t").asc()], "v", partitions).collect()}
    expected, last = {}, {}
    for k, t, v in sorted(data, key=lambda r: (r[0] is not None, r[0] or "", r[1])):
        expected[(k, t)] = last.get(k)
        last[k] = v
    assert got == expected
