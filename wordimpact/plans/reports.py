"""Word-impact reports of the declaration feeds.

Each report lists, per word, year and class, the quantity declared behind
the word's occurrences in four text fields of the feed, one measure column
per field.  Every row counts, repeats too.  A word whose year is unknown
gets one row per field it occurs in (the per-field totals are matched on
``=``, which never matches NULL); the ``merged_null_years`` variant treats
the unknown year as one ordinary value instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordimpact.operators.impact import word_impact
from wordimpact.plans.feeds import DISPOSAL, GENERATION, STORAGE, TRANSPORT, Feed
from wordimpact.plans.sqltext import word_impact_sql


def feed_report(df: DataFrame, feed: Feed, merge_null_years: bool = False, dedupe_texts: bool = True) -> DataFrame:
    """Word-impact report of one feed's declarations."""
    prepared = feed.prepared(df)
    return word_impact(
        prepared,
        fields=list(feed.fields),
        keys=[feed.year, "tipo"],
        weight="_weight",
        merge_null_keys=merge_null_years,
        dedupe_texts=dedupe_texts,
    )


def generator_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word impact of generated waste by year and unit-and-hazard class."""
    return feed_report(GENERATION.read(spark, data_dir), GENERATION)


def storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word impact of stored waste sent on to final disposal, by year and unit class."""
    return feed_report(STORAGE.read(spark, data_dir), STORAGE)


def disposal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word impact of disposed waste, by year and unit class."""
    return feed_report(DISPOSAL.read(spark, data_dir), DISPOSAL)


def carrier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word impact of transported waste, by year and unit-and-hazard class."""
    return feed_report(TRANSPORT.read(spark, data_dir), TRANSPORT)


def generator_report_merged_null_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generator word impact with the unknown year as one ordinary year value."""
    return feed_report(GENERATION.read(spark, data_dir), GENERATION, merge_null_years=True)


GENERATOR_REPORT_SQL = word_impact_sql(GENERATION)
STORAGE_REPORT_SQL = word_impact_sql(STORAGE)
DISPOSAL_REPORT_SQL = word_impact_sql(DISPOSAL)
CARRIER_REPORT_SQL = word_impact_sql(TRANSPORT)
GENERATOR_REPORT_MERGED_NULL_YEARS_SQL = word_impact_sql(GENERATION, merge_null_years=True)
