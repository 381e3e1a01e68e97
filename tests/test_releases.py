"""Lasting ids and publishes that switch both serving tables at once."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from costlens.operators import star
from costlens.sources import releases
from tests.builders import bronze, dim, fact, ts
from tests.compare import diff_rows


def both(spark, database):
    return [sorted(map(tuple, spark.table(f"{database}.{t}").collect()), key=repr) for t in ("resources", "costresources")]


def test_ties_and_null_parts_of_a_triple_match_exactly(spark):
    known = dim(spark, [(4, "a", None, "g", "p", "x", "c", "t"), (5, "a", "", "g", "p", "x", "c", "t"), (6, "a", None, "g", "q", "x", "c", "t")])
    new = dim(spark, [(0, "a", None, "g", None, "y", "c", "t"), (0, "A", None, "g", "p", "y", "c", "t")])
    got = {r.Id: (r.ResourceName, r.Provider, r.StatusRecourse) for r in star.merge_dimension(known, new, 6).collect()}
    assert got == {4: ("a", None, "y"), 5: ("a", "p", "x"), 6: ("a", None, "y"), 7: ("A", "p", "y")}


def test_readers_keep_the_old_release_when_a_publish_fails(spark, scratch_dir):
    database, place = "switch_test", os.path.join(scratch_dir, "db")
    one = dim(spark, [(1, "a", "s", "g", "p", "Ativo", "BRL", None)]), fact(spark, [(1, 1.0, 0.0, None, ts("2025-07-01T10:00"))])
    two = dim(spark, [(2, "b", "s", "h", "p", "Ativo", "BRL", None)]), fact(spark, [(2, 2.0, 0.0, None, ts("2025-07-01T10:00"))])
    releases.publish_release(spark, *one, database, place)
    before = both(spark, database)
    broken = two[1].withColumn("PreTaxCost", F.raise_error(F.lit("made to fail")).cast("double"))
    with pytest.raises(PySparkException):
        releases.publish_release(spark, two[0], broken, database, place)
    assert both(spark, database) == before
    releases.publish_release(spark, *two, database, place)
    assert both(spark, database) == [sorted(map(tuple, t.collect())) for t in two]
    totals = spark.table(f"{database}.vw_resourcegroup_totais").collect()
    assert not diff_rows(totals, [("h", 2.0)])
    assert [t.count() for t in releases.read_release(spark, database, 1)] == [1, 1]
