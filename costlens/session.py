"""Session settings the jobs rely on, and lineage cutting through checkpoints."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes. Times are stored and reported in UTC; adaptive
# execution re-plans joins from runtime sizes (a side is broadcast only below
# the threshold), coalesces small shuffle partitions and splits skewed join
# partitions.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    # A JSON object that repeats a key has the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Target bytes per scan split and per shuffle partition.
PARTITION_BYTES = 128 << 20


def sized_conf(input_bytes: int, partition_bytes: int = PARTITION_BYTES) -> dict[str, str]:
    """Scan and shuffle settings for a job reading ``input_bytes``.

    The initial shuffle width gives each partition about ``partition_bytes``
    of input (at least 200 partitions); adaptive execution then
    coalesces partitions that turn out small, so the width is an upper bound.
    """
    width = max(200, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(width),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(width),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
    }


def build_session(master: str = "local[*]", app: str = "costlens", **conf: str) -> SparkSession:
    """Create or reuse a session configured for the cost jobs."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in {**JOB_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, the zone all cost times are kept in, and how repeated JSON keys are read."""
    for key in ("spark.sql.session.timeZone", "spark.sql.variant.allowDuplicateKeys"):
        spark.conf.set(key, JOB_CONF[key])


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when unset."""
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        spark.sparkContext.setCheckpointDir(named)
        return spark.sparkContext.getCheckpointDir()
    return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder.

    A reliable checkpoint survives lost executors, and everything read from it
    sees the same rows in the same partitions. Where no folder is configured,
    as in a local session, a new temporary one is used.
    """
    if checkpoint_dir(df.sparkSession) is None:
        df.sparkSession.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="costlens-checkpoints-"))
    return df.checkpoint(eager=True)
