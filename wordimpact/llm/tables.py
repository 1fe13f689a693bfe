"""Small helpers shared by the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wordimpact.sinks.zones import work_dir


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared checkpoint folder and read it back.

    Later steps then share one computation, know its size, and survive lost
    executors without repeating it.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(model_path: str) -> str:
    """Content of a small model file on the machine that plans the job."""
    with open(model_path, encoding="utf-8") as file:
        return file.read()
