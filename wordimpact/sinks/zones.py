"""Writers for the raw, compressed and standardized zones.

Zone layout, under a zone root URI (any Hadoop-compatible file system):

* raw:         ``<root>/<dataset_key>.json/pages=<n>/part-*.json`` -- one JSON
  line per page, ``{"page": ..., "run_started": ..., "body": "<the page's JSON
  text>"}``, with 256 pages to a folder.
* compressed:  ``<root>/<dataset_key>.parquet/part-*.parquet`` -- typed
  records with ``page`` and ``position`` columns for document order.
* standardized: reports partitioned by year.  Every version is a catalog table
  of its own, and a view under the report's name shows one of them.

Replacing pages rewrites only the folders they lie in, and writing the same
data twice leaves the zone unchanged.

Paths passed in are never deleted; a job only overwrites the datasets it
writes.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordimpact.sources.zones import RAW_SCHEMA

#: Pages in one folder of the raw zone.
PAGES_PER_FOLDER = 256


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate tables, under the cluster's checkpoint folder.

    The checkpoint folder (``spark.checkpoint.dir``) is the shared location
    every executor can reach.  A local session that names none gets a
    temporary folder as checkpoint folder; on a cluster that is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="wordimpact-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        work_dir(spark, "checkpoint")


def zone_path(root: str, key: str, suffix: str) -> str:
    return f"{root.rstrip('/')}/{key}{suffix}"


def write_pages(df: DataFrame, path: str) -> None:
    """Put page bodies (``page, run_started, body``) into a raw dataset; of each page the latest run's body stays."""
    ensure_checkpoint_dir(df.sparkSession)
    pages = df.select("page", "run_started", "body").withColumn("pages", F.floor(F.col("page") / PAGES_PER_FOLDER))
    try:
        stored = df.sparkSession.read.schema(f"{RAW_SCHEMA}, pages BIGINT").json(path)
        pages = pages.unionByName(stored.join(pages.select("pages").distinct(), "pages", "left_semi"))
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
    latest = pages.groupBy("pages", "page").agg(F.max("run_started").alias("run_started"), F.max_by("body", "run_started").alias("body"))
    latest = latest.repartition("pages").checkpoint()
    latest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("pages").json(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, dynamic: bool = False) -> None:
    """Write Parquet, replacing the dataset (or, with ``dynamic``, only the partitions present)."""
    w = df.write.mode("overwrite")
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def publish_release(spark: SparkSession, df: DataFrame, name: str, path: str, partition_by: list[str]) -> str:
    """Write a new release of a report below ``path``, then show it under ``name``; returns the release.

    Readers see the release before until the new one is complete, also when
    its write fails.  Earlier releases stay; ``show_release`` restores one.
    """
    release = f"{name}_{dt.datetime.now(dt.timezone.utc):%Y%m%d_%H%M%S_%f}"
    df.write.format("parquet").partitionBy(*partition_by).option("path", f"{path.rstrip('/')}/{release}").saveAsTable(release)
    show_release(spark, name, release)
    return release


def show_release(spark: SparkSession, name: str, release: str) -> None:
    """Let ``name`` show one release, in a single change of the catalog."""
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` TBLPROPERTIES ('release' = '{release}') AS SELECT * FROM `{release}`")


def shown_release(spark: SparkSession, name: str) -> str:
    """The release that readers of ``name`` see."""
    return spark.sql(f"SHOW TBLPROPERTIES `{name}` ('release')").first()["value"]


def register_table(spark: SparkSession, df: DataFrame, name: str, path: str, partition_by: list[str]) -> DataFrame:
    """Publish a report as the catalog's ``name`` and return it read by that name."""
    publish_release(spark, df, name, path, partition_by)
    return spark.table(name)


def arrow_uri(uri: str) -> str:
    """A URI that pyarrow's file systems accept (``file:/x`` becomes ``file:///x``)."""
    if uri.startswith("file:/") and not uri.startswith("file:///"):
        return "file://" + uri[len("file:") :]
    if "://" not in uri:
        return "file://" + uri
    return uri


def _copy_partition(batches):
    import pyarrow.fs as pafs

    for pdf in batches:
        errors = []
        for src, dst in zip(pdf["path"], pdf["destination"]):
            try:
                src_fs, src_path = pafs.FileSystem.from_uri(arrow_uri(src))
                dst_fs, dst_path = pafs.FileSystem.from_uri(arrow_uri(dst))
                dst_fs.create_dir(dst_path.rsplit("/", 1)[0], recursive=True)
                pafs.copy_files(src_path, dst_path, source_filesystem=src_fs, destination_filesystem=dst_fs)
                errors.append(None)
            except Exception as err:
                errors.append(f"{type(err).__name__}: {err}")
        out = pdf[["path", "destination"]].copy()
        out["status"] = ["copied" if e is None else "failed" for e in errors]
        out["error"] = errors
        yield out


def copy_files(plan: DataFrame) -> DataFrame:
    """Copy each ``path`` to its ``destination`` on the executors; one status row per file.

    Files are spread over tasks by path, so copies run in parallel across
    the cluster.  A failed copy gives status ``failed`` with the error text
    and does not stop the others.  Copies overwrite their destination.
    """
    return plan.select("path", "destination").repartition("path").mapInPandas(
        _copy_partition, "path string, destination string, status string, error string"
    )
