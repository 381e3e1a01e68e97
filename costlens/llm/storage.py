"""The shared folder that results are cut off into."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from costlens.session import checkpoint_dir


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder of the session; a new temporary one where none is set, for local runs."""
    folder = checkpoint_dir(spark)
    if folder is None:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="costlens-checkpoints-"))
        folder = checkpoint_dir(spark)
    return folder


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` stored reliably, so later steps neither repeat its work nor depend on lost executors."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries built and run in this block delete their shuffle files when they end, so passes don't pile up on disk."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
