"""Reading the Parquet tables of a zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under a zone root: ``<root>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Bind one Parquet table of a zone as query input.

    Reading is lazy: Catalyst prunes columns and pushes filters into the
    scan, so callers select only what they use.
    """
    return spark.read.parquet(table_path(data_dir, name))
