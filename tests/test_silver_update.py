"""Silver kept up date by date equals a rebuild over all dates taken so far."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from costlens.plans import jobs, stages
from tests.builders import bronze, message

# By ingest date: b stops on the 11th and comes back late on the 13th, which also changes the row after it;
# a's message of the 11th is met again on the 12th, which leaves no row under the 11th but b's; the 14th brings old news only.
DAYS = {
    "2025-07-11": [message(1.0, "2025-07-11T10:05", "a", "g", "2025-07-11"), message(2.0, "2025-07-11T09:05", "b", "g", "2025-07-11")],
    "2025-07-12": [message(1.0, "2025-07-11T10:05", "a", "g", "2025-07-12"), message(3.0, "2025-07-12T10:05", "a", "g", "2025-07-12")],
    "2025-07-13": [message(4.0, "2025-07-12T10:05", "b", "g", "2025-07-13"), message(1.0, "2025-07-11T08:05", "b", "g", "2025-07-13"),
                   message(2.0, "2025-07-11T09:05", "b", "g", "2025-07-13"), message(None, "bad", "c", None, "2025-07-13")],
    "2025-07-14": [message(2.0, "2025-07-10T10:05", "a", "h", "2025-07-14"), (5.0, "2025-07-10T10:05", None, None, None, "2025-07-14")],
}


def run_by_date(spark, rows, dates, folder):
    taken = None
    for date in dates:
        new = rows.where(F.col("data_ref") == date)
        taken = new if taken is None else taken.unionByName(new)
        yield jobs.update_silver(spark, new, f"{folder}/silver", f"{folder}/messages"), taken


def test_rows_before_the_first_change_are_not_refined_again(spark):
    taken = bronze(spark, [message(float(h), f"2025-07-11T{h:02}:05", name, "g", "2025-07-11") for h in range(1, 20) for name in "ab"])
    new = bronze(spark, [message(38.0, "2025-07-12T01:05", "a", "g", "2025-07-12")])
    changed = stages.changed_resources(taken, new)
    rows = stages.silver_since(taken.unionByName(new), stages.silver(taken, "all"), changed).collect()
    # Of each resource its last known row, then a's new row, and the row that closes b.
    assert sorted((r.ResourceName, r.StatusRecourse, r.PreTaxCost, r.Pct_Change) for r in rows) == [
        ("a", "Ativo", 19.0, 5.56), ("a", "Ativo", 38.0, 100.0), ("b", "Inativo", 0.0, -100.0), ("b", "Inativo", 19.0, 5.56),
    ]
