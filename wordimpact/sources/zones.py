"""Reading zones back, listing their files and expanding load manifests.

A zone listing is a table of ``path, zone, length`` (plus ``modified``).
``list_files`` produces one for any folder with Spark's ``binaryFile``
source, reading only file metadata.  Dataset keys come from the path: the
segment right under ``/<zone>/`` up to its first dot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_SCHEMA = "page BIGINT, run_started TIMESTAMP, body STRING"


def list_files(spark: SparkSession, root: str, zone: str) -> DataFrame:
    """Files under ``root`` as a listing: ``path, zone, length, modified``.

    ``binaryFile`` with only metadata columns selected does not read file
    contents.  Zero-length files are not listed by this source.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", F.lit(zone).alias("zone"), "length", F.col("modificationTime").alias("modified"))
    )


def path_after_zone(path: str | Column, zone: str | Column) -> Column:
    """The path text after the first ``/<zone>/``; NULL when the path has none."""
    p = F.col(path) if isinstance(path, str) else path
    z = F.col(zone) if isinstance(zone, str) else zone
    marker = F.concat(F.lit("/"), z, F.lit("/"))
    at = F.instr(p, marker)
    return F.when(at > 0, F.substring(p, at + F.length(marker), F.lit(1 << 30)))


def dataset_stem(path: str | Column, zone: str | Column) -> Column:
    """Dataset key of a zone file: the segment right under ``/<zone>/``, up to its first dot."""
    segment = F.substring_index(path_after_zone(path, zone), "/", 1)
    return F.substring_index(segment, ".", 1)


def read_raw_bodies(spark: SparkSession, raw_root: str) -> DataFrame:
    """Page bodies of every dataset in a raw zone: ``dataset_key, page, run_started, body``.

    One scan over all ``<key>.json`` folders; the dataset key comes from each
    file's path.
    """
    df = spark.read.schema(RAW_SCHEMA).option("recursiveFileLookup", "true").json(f"{raw_root.rstrip('/')}/*.json")
    path = F.col("_metadata.file_path")
    return df.select(
        F.regexp_extract(path, r"/([^/]+)\.json/pages=[0-9]+/", 1).alias("dataset_key"),
        "page",
        "run_started",
        "body",
    )


def path_prefixes(path: str | Column) -> Column:
    """The path itself and every ancestor folder of it, as an array of strings.

    ``s3://b/a/x.json`` gives ``s3://b/a/x.json``, ``s3://b/a``, ``s3://b``
    and so on.  Matching a listed location against these turns a prefix
    match into an equi-join.
    """
    p = F.col(path) if isinstance(path, str) else path
    parts = F.split(p, "/")
    n = F.size(parts)
    return F.transform(
        F.sequence(F.lit(1), n),
        lambda k: F.array_join(F.slice(parts, 1, k), "/"),
    )


def manifest_entries(manifests: DataFrame) -> DataFrame:
    """One row per listed location: ``manifest_id, position, uri`` and the reader settings."""
    header = F.lower(F.btrim(F.col("containsheader"), F.lit(" \t\r\n"))) == "true"
    return manifests.select(
        "manifest_id",
        F.posexplode("uris").alias("position", "uri"),
        "format",
        "delimiter",
        "textqualifier",
        F.coalesce(header, F.lit(False)).alias("has_header"),
    ).select(
        "manifest_id",
        F.col("position").cast("int").alias("position"),
        "uri",
        "format",
        "delimiter",
        "textqualifier",
        "has_header",
    )


def manifest_files(manifests: DataFrame, listing: DataFrame) -> DataFrame:
    """Each listed location with how many non-empty files it holds.

    A file belongs to a location when its path equals the location or lies
    under it.  Files are expanded to their ancestor folders and joined on
    equality, so the join is a hash join, not a comparison of every file
    with every location.
    """
    entries = manifest_entries(manifests)
    files = listing.where(F.col("length") > 0).select(F.explode(path_prefixes("path")).alias("uri"))
    counts = files.join(entries.select("uri").distinct(), "uri", "left_semi").groupBy("uri").agg(
        F.count(F.lit(1)).alias("files")
    )
    return (
        entries.join(counts, "uri", "left")
        .select(
            "manifest_id",
            "position",
            "uri",
            "format",
            "delimiter",
            "textqualifier",
            "has_header",
            F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        )
        .withColumn("present", F.col("files") > 0)
    )


def load_manifest_entry(
    spark: SparkSession, uris: list[str], fmt: str, delimiter: str, quote: str, header: bool
) -> DataFrame:
    """Load listed files with a manifest's settings, adding each row's ``source_file``."""
    reader = spark.read.format(fmt.lower())
    if fmt.lower() == "csv":
        reader = reader.option("sep", delimiter).option("quote", quote).option("header", str(header).lower())
    elif fmt.lower() == "json":
        reader = reader.option("multiLine", "true")
    df = reader.load(uris)
    return df.withColumn("source_file", F.col("_metadata.file_path"))
