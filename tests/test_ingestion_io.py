"""Steps that write zones: written data is read back and checked against the inputs."""

import json
import os
import tempfile
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from table_checks import data_dir
from wordimpact.plans.reports import feed_report
from wordimpact.sinks.zones import copy_files, publish_release, show_release, shown_release
from wordimpact.sources.tables import read_table


def _tables(spark, scale="odd"):
    d = data_dir(scale)
    return read_table(spark, d, "feed_payloads"), read_table(spark, d, "feed_sources")


def test_readers_see_whole_releases(spark):
    path = tempfile.mkdtemp(prefix="releases-")
    rows = lambda n: spark.range(n).select("id", (F.col("id") % 3).alias("year"))
    first = publish_release(spark, rows(9), "test_release", path, ["year"])
    broken = rows(900).repartition(9).withColumn("id", F.when(F.col("id") == 800, F.raise_error(F.lit("made up"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="made up"):
        publish_release(spark, broken, "test_release", path, ["year"])
    assert spark.table("test_release").count() == 9 and shown_release(spark, "test_release") == first
    publish_release(spark, rows(20), "test_release", path, ["year"])
    assert spark.table("test_release").count() == 20
    show_release(spark, "test_release", first)
    assert spark.table("test_release").count() == 9
