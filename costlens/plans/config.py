"""Run parameters of the jobs.

Scheduled runs pass their clock through Spark conf keys so a replay of a past
period reproduces that period's results; the defaults are the clock of the
July 2025 cost feed the jobs are tested on.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Ingest date stamped on rows read by the hourly bronze job.
INGEST_DATE_KEY = "costlens.run.ingestDate"
DEFAULT_INGEST_DATE = "2025-07-31"

# Ingest date stamped on rows backfilled from the daily exports.
BACKFILL_DATE_KEY = "costlens.run.backfillDate"
DEFAULT_BACKFILL_DATE = "2025-08-01"

# "Now" of the landing-folder cleanup listing, UTC.
CLOCK_KEY = "costlens.run.clock"
DEFAULT_CLOCK = "2025-07-31 23:00:00"

# Landing folder the hourly batch reads, as named in object listings.
LANDING_FOLDER_KEY = "costlens.landing.folder"
DEFAULT_LANDING_FOLDER = "s3a://costlake/inbound/"

# Age after which a landing object may be deleted.
LANDING_TTL = "1 hour"


def ingest_date(spark: SparkSession) -> str:
    return spark.conf.get(INGEST_DATE_KEY, DEFAULT_INGEST_DATE)


def backfill_date(spark: SparkSession) -> str:
    return spark.conf.get(BACKFILL_DATE_KEY, DEFAULT_BACKFILL_DATE)


def clock(spark: SparkSession) -> str:
    return spark.conf.get(CLOCK_KEY, DEFAULT_CLOCK)


def landing_folder(spark: SparkSession) -> str:
    return spark.conf.get(LANDING_FOLDER_KEY, DEFAULT_LANDING_FOLDER)


# Day-over-day growth of a resource's closing cost that raises an alert.
SPIKE_FACTOR_KEY = "costlens.alerts.spikeFactor"
DEFAULT_SPIKE_FACTOR = "2.0"


def spike_factor(spark: SparkSession) -> float:
    return float(spark.conf.get(SPIKE_FACTOR_KEY, DEFAULT_SPIKE_FACTOR))
