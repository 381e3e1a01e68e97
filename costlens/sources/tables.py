"""Reading the stored tables a data folder holds, one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` of ``data_dir``; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))
