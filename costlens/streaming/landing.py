"""Streaming bronze ingest from the landing folder.

New landing files are picked up as they appear (oldest first), decoded, and
each micro-batch appends only the rows bronze does not hold yet. The file
source records processed files in the checkpoint, so a restart neither repeats
nor skips a file, and a replayed batch appends nothing because its rows are
already stored. There is no watermark: late files are ingested like any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens import schemas
from costlens.plans import stages
from costlens.sources import files
from costlens.sources.landing import read_landing_stream, without_replaced


def ingest_batch(
    batch: DataFrame,
    inbound: str,
    bronze_path: str,
    on: str | dt.date,
    quarantine_path: str | None = None,
    fmt: str = "parquet",
) -> None:
    """Append one micro-batch's new rows to bronze; unparsed text goes to the quarantine.

    Messages replaced in the landing folder by now are left out.
    The stored rows are listed when the batch starts, so the append never
    reads its own output, and a replayed batch finds its rows already stored.
    """
    spark = batch.sparkSession
    if quarantine_path is not None:
        batch.where(~F.col("parsed")).select("path", "body").write.mode("append").json(quarantine_path)
    stored = files.read_layer(spark, bronze_path, schemas.BRONZE, fmt)
    counting = without_replaced(batch.where(F.col("parsed")), inbound)
    new = stages.bronze(counting, stored, on)
    files.append_layer(new, bronze_path, fmt)


def stream_bronze(
    spark: SparkSession,
    inbound: str,
    bronze_path: str,
    checkpoint: str,
    on: str | dt.date,
    quarantine_path: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
    every: str | None = None,
):
    """Ingest every landing file not processed yet.

    By default the run drains what is there and stops. With ``every`` (for
    example ``"5 minutes"``) the query keeps running on that trigger and is
    returned to the caller, who stops it; ``on`` is then fixed for its life.
    """
    stream = read_landing_stream(spark, inbound, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda batch, _: ingest_batch(batch, inbound, bronze_path, on, quarantine_path, fmt)
    ).option("checkpointLocation", checkpoint)
    if every is not None:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return None
