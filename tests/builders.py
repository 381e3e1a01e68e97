"""Small hand-built inputs for tests. All ids, names and amounts are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from costlens import schemas


def resource_id(name: str, group: str, sub: str = "sub-0", provider: str = "vendor.p0") -> str:
    return f"/subscriptions/{sub}/resourcegroups/{group}/providers/{provider}/items/{name}"


def bronze(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Bronze rows: (cost, UsageDate text, group, resource id, currency, data_ref)."""
    return spark.createDataFrame(rows, schemas.BRONZE)


def message(cost, when: str, name: str, group: str, data_ref: str, currency: str = "BRL", sub: str = "sub-0"):
    return (cost, when, group, resource_id(name, group, sub), currency, data_ref)


def golden_bronze(spark: SparkSession) -> DataFrame:
    """Nine snapshots of four resources polled at 10:00, 10:05 and 10:10 on one day."""
    day = "2025-07-11"
    costs = {
        ("db-c", "rg-2"): [0.0, 3.0, 3.0],
        ("disk-b", "rg-1"): [5.0, 1.0, None],
        ("ip-d", "rg-2"): [None, None, 0.5],
        ("vm-a", "rg-1"): [1.0, 2.0, 4.0],
    }
    rows = []
    for (name, group), series in costs.items():
        for minute, cost in zip(["10:00", "10:05", "10:10"], series):
            if cost is not None:
                rows.append(message(cost, f"{day}T{minute}", name, group, day))
    return bronze(spark, rows)


def fact(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Cost facts: (Id, cost, pct, forecast, UsageDate datetime)."""
    return spark.createDataFrame(rows, schemas.COSTRESOURCES)


def dim(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.RESOURCES)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
