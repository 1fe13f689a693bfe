"""Keeping stored reports current, and the extracts dashboards read from them.

A word-impact report with the unknown year merged is a sum per ``(word,
year, class)``, so new declarations can be added to it: the report of the
new rows is added to the stored rows of the years they touch, and only
those year partitions are rewritten (dynamic partition overwrite).  Years
without new rows keep their files.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordimpact.operators.joins import null_safe_join
from wordimpact.operators.rank import top_k
from wordimpact.plans.feeds import GENERATION, REPORTED_FEEDS, Feed
from wordimpact.plans.reports import feed_report
from wordimpact.sinks.zones import ensure_checkpoint_dir, register_table, work_dir


def write_report(report: DataFrame, table: str, feed: Feed = GENERATION) -> None:
    """Store a report partitioned by year, replacing what was there."""
    report.write.mode("overwrite").partitionBy(feed.year).parquet(table)


def read_report(spark: SparkSession, table: str, feed: Feed = GENERATION) -> DataFrame:
    """A stored report with the year back in its place and type."""
    df = spark.read.parquet(table)
    return df.select("word", F.col(feed.year).cast("bigint").alias(feed.year), "tipo", *feed.fields)


def refresh_report(spark: SparkSession, table: str, new_rows: DataFrame, feed: Feed = GENERATION) -> list:
    """Add ``new_rows`` (declarations not yet in the report) to the stored report.

    Returns the years rewritten.  With no new rows nothing is read or
    written.  Each batch of new rows must be applied once.
    """
    ensure_checkpoint_dir(spark)
    delta = feed_report(new_rows, feed, merge_null_years=True)
    touched = delta.select(feed.year).distinct().checkpoint()
    years = [r[0] for r in touched.collect()]
    if not years:
        return []
    stored = null_safe_join(read_report(spark, table, feed), touched, [feed.year], "left_semi")
    merged = (
        stored.unionByName(delta)
        .groupBy("word", feed.year, "tipo")
        .agg(*[F.sum(c).alias(c) for c in feed.fields])
        .checkpoint()
    )
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(feed.year).parquet(table)
    return years


CUTOFF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def report_partition_refresh(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Store the generator report of declarations before ``cutoff``, then refresh it with the rest."""
    rows = GENERATION.read(spark, data_dir)
    bound = F.timestamp_seconds(F.lit(int(cutoff.timestamp())))
    table = os.path.join(work_dir(spark, "generator-report"), "report")
    write_report(feed_report(rows.where(F.col("datacadastro") < bound), GENERATION, merge_null_years=True), table)
    refresh_report(spark, table, rows.where(F.col("datacadastro") >= bound))
    return read_report(spark, table)


# ---------------------------------------------------------------- dashboard extracts

TOP_WORDS = 20


def dashboard_word_extract(report: DataFrame, dataset: str, feed: Feed, k: int = TOP_WORDS) -> DataFrame:
    """The ``k`` words with most quantity per year, class and text field of one report, long form; unreadable quantities are left out."""
    long = report.select(
        "word",
        F.col(feed.year).alias("year"),
        "tipo",
        F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("impact")) for c in feed.fields])).alias("_m"),
    ).select("word", "year", "tipo", "_m.field", "_m.impact").where((F.col("impact") != 0) & ~F.isnan(F.col("impact").cast("double")))
    ranked = top_k(long, ["year", "tipo", "field"], [F.col("impact").desc(), F.col("word")], k)
    return ranked.select(F.lit(dataset).alias("dataset"), "year", "tipo", "field", "rank", "word", "impact")


def publish_dashboard_extracts(spark: SparkSession, data_dir: str, workspace: str) -> DataFrame:
    """Catalogue the three reports and build the dashboards' top-word table from the catalogued copies.

    Each report becomes a year-partitioned table ``<dataset>_word_impact``;
    the extract reads those tables by name and is itself catalogued as
    ``dashboard_top_words``.
    """
    extracts = []
    for feed in REPORTED_FEEDS:
        name = f"{feed.dataset}_word_impact"
        stored = register_table(spark, feed_report(feed.read(spark, data_dir), feed), name, f"{workspace}/{name}", [feed.year])
        extracts.append(dashboard_word_extract(stored, feed.dataset, feed))
    combined = extracts[0]
    for e in extracts[1:]:
        combined = combined.unionByName(e)
    return register_table(spark, combined, "dashboard_top_words", f"{workspace}/dashboard_top_words", ["dataset"]).select(
        "dataset", "year", "tipo", "field", "rank", "word", "impact"
    )


def dashboard_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top words per dataset, year, class and text field, read from catalogued reports."""
    return publish_dashboard_extracts(spark, data_dir, work_dir(spark, "dashboards"))
