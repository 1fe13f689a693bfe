import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, data_dir
from wordimpact.plans import refresh as R
from wordimpact.plans import reports
from wordimpact.plans.feeds import GENERATION
from wordimpact.plans.reports import feed_report


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refresh_equals_report_over_all_rows(spark, scale):
    assert_same_rows(R.report_partition_refresh(spark, data_dir(scale)), reports.GENERATOR_REPORT_MERGED_NULL_YEARS_SQL, scale)


def _files(table):
    out = {}
    for root, _, names in os.walk(table):
        for n in names:
            p = os.path.join(root, n)
            out[p] = os.stat(p).st_mtime_ns
    return out


def test_refresh_rewrites_only_touched_years(spark):
    rows = GENERATION.read(spark, data_dir("odd"))
    table = os.path.join(tempfile.mkdtemp(prefix="refresh-"), "report")
    R.write_report(feed_report(rows.where(F.col("anogeracao") != 2015), GENERATION, merge_null_years=True), table)
    before = _files(table)
    assert R.refresh_report(spark, table, rows.where(F.col("anogeracao") == 2015)) == [2015]
    after = _files(table)
    untouched = {p: t for p, t in before.items() if "anogeracao=2015" not in p}
    assert all(after.get(p) == t for p, t in untouched.items())
    # no new rows: nothing changes
    assert R.refresh_report(spark, table, rows.where(F.lit(False))) == []
    assert _files(table) == after
    want = feed_report(rows.where(F.col("anogeracao").isNotNull()), GENERATION, merge_null_years=True)
    got = R.read_report(spark, table).where(F.col("anogeracao").isNotNull())
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_dashboard_extract_ranks_report_values(spark):
    ws = tempfile.mkdtemp(prefix="dash-")
    ext = R.publish_dashboard_extracts(spark, data_dir("odd"), ws)
    assert spark.catalog.tableExists("dashboard_top_words")
    assert ext.agg(F.max("rank")).first()[0] <= R.TOP_WORDS
    rep = spark.table("gerador_word_impact")
    top = ext.where((F.col("dataset") == "gerador") & (F.col("field") == "detalhe") & (F.col("rank") == 1))
    for r in top.limit(5).collect():
        best = rep.where(F.col("anogeracao").eqNullSafe(r.year) & (F.col("tipo") == r.tipo)).agg(F.max("detalhe")).first()[0]
        assert r.impact == best
