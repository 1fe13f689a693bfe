"""How far each configured source's data got on its way through the zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordimpact.plans.ingestion import _PAGES_SQL, configured_keys
from wordimpact.sources.payloads import OK, dataset_key, page_outcomes
from wordimpact.sources.tables import read_table
from wordimpact.sources.zones import path_after_zone

#: How a dataset's folder or file in each zone ends.
SUFFIXES = {"raw": ".json", "compressed": ".parquet"}


def coverage(payloads: DataFrame, sources: DataFrame, listing: DataFrame) -> DataFrame:
    """One row per configured source: its fetched and usable pages, its files in each zone, and the first step without any.

    ``listing`` holds ``path, zone, length``.  Empty files do not count.
    Files of earlier runs count even if no page was fetched.
    """
    ok_run = F.when(F.col("status") == OK, F.col("run_started"))
    pages = page_outcomes(payloads, sources).groupBy("source_name", "category", "page").agg(F.max(ok_run).alias("last_ok_run"))
    fetched = pages.groupBy(dataset_key().alias("dataset_key")).agg(
        F.count("*").alias("pages"), F.count("last_ok_run").alias("ok_pages"), F.max("last_ok_run").alias("last_ok_run")
    )
    folder = F.substring_index(path_after_zone("path", "zone"), "/", 1)
    key = F.coalesce(*[F.when((F.col("zone") == z) & folder.endswith(s), F.left(folder, F.length(folder) - len(s))) for z, s in SUFFIXES.items()])
    files = listing.where(F.col("length") > 0).select(key.alias("dataset_key"), "zone").where("dataset_key is not null")
    files = files.groupBy("dataset_key").agg(*[F.count_if(F.col("zone") == z).alias(f"{z}_files") for z in SUFFIXES])
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    every = configured_keys(sources).select("dataset_key").distinct().join(fetched, "dataset_key", "left").join(files, "dataset_key", "left")
    every = every.select("dataset_key", count("pages"), count("ok_pages"), "last_ok_run", count("raw_files"), count("compressed_files"))
    missing = F.when(F.col("ok_pages") == 0, "fetch").when(F.col("raw_files") == 0, "raw").when(F.col("compressed_files") == 0, "compressed")
    return every.withColumn("missing", missing)


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show where the data of each configured source stops."""
    return coverage(*[read_table(spark, data_dir, name) for name in ("feed_payloads", "feed_sources", "zone_files")])


SOURCE_COVERAGE_SQL = (
    "WITH " + _PAGES_SQL + """,
keys AS (SELECT DISTINCT name || '_' || category AS dataset_key FROM cfg),
fetched AS (
  SELECT source_name || '_' || category AS dataset_key, count(DISTINCT page) AS pages,
    count(DISTINCT page) FILTER (WHERE status = 'ok') AS ok_pages, max(run_started) FILTER (WHERE status = 'ok') AS last_ok_run
  FROM classified GROUP BY ALL),
counted AS (
  SELECT k.dataset_key, coalesce(f.pages, 0) AS pages, coalesce(f.ok_pages, 0) AS ok_pages, f.last_ok_run,
    (SELECT count(*) FROM zone_files z WHERE z.zone = 'raw' AND z.length > 0 AND strpos(z.path, '/raw/') > 0
       AND starts_with(substr(z.path, strpos(z.path, '/raw/') + 5) || '/', k.dataset_key || '.json/')) AS raw_files,
    (SELECT count(*) FROM zone_files z WHERE z.zone = 'compressed' AND z.length > 0 AND strpos(z.path, '/compressed/') > 0
       AND starts_with(substr(z.path, strpos(z.path, '/compressed/') + 12) || '/', k.dataset_key || '.parquet/')) AS compressed_files
  FROM keys k LEFT JOIN fetched f USING (dataset_key))
SELECT *, CASE WHEN ok_pages = 0 THEN 'fetch' WHEN raw_files = 0 THEN 'raw' WHEN compressed_files = 0 THEN 'compressed' END AS missing
FROM counted"""
)
