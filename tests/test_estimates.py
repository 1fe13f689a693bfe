"""Estimates, samples, anomalies and near duplicates against exact answers computed in DuckDB."""

import math
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from table_checks import data_dir, duck
from wordimpact.plans import estimates as E
from wordimpact.plans import sqltext as S
from wordimpact.plans.feeds import GENERATION, REPORTED_FEEDS

SCALES = ["sf0.01", "odd"]


def _key(row, n):
    return tuple(row[:n])


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_words_within_bounds(spark, scale):
    got = {(r.anogeracao, r.tipo): (r.rows, r.words) for r in E.approx_distinct_words(spark, data_dir(scale)).collect()}
    occ = f"WITH prepared AS ({S.prepared_sql(GENERATION)}) {S.occurrences_sql(GENERATION)}"
    words = dict(
        ((y, t), n) for y, t, n in duck(scale).execute(f"SELECT y, tipo, count(DISTINCT word) FROM ({occ}) GROUP BY ALL").fetchall()
    )
    rows = dict(
        ((y, t), n) for y, t, n in duck(scale).execute(f"SELECT y, tipo, count(*) FROM ({S.prepared_sql(GENERATION)}) GROUP BY ALL").fetchall()
    )
    assert set(got) == set(words)
    errors = [abs(got[k][1] - words[k]) / words[k] for k in words]
    assert all(got[k][0] == rows[k] for k in words)
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_quantiles_rank_bound(spark, scale):
    got = E.approx_quantity_quantiles(spark, data_dir(scale)).collect()
    con = duck(scale)
    for r in got:
        feed = next(f for f in REPORTED_FEEDS if f.dataset == r.dataset)
        ws = sorted(
            w
            for (w,) in con.execute(
                f"SELECT {S.weight_sql(feed.quantity)} FROM {feed.table} WHERE {S.readable_sql(feed.quantity)} "
                f"AND {S.tipo_sql(feed)} = '{r.tipo}'"
            ).fetchall()
        )
        assert len(ws) == r.n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(w < v for w in ws)
            hi = sum(w <= v for w in ws)
            assert lo - 0.01 * r.n <= q * r.n <= hi + 0.01 * r.n, (r, q)


@pytest.mark.parametrize("scale", SCALES)
def test_top_words_thresholds(spark, scale):
    got = {r.word: (r.occurrences, r.share) for r in E.approx_top_words(spark, data_dir(scale)).collect()}
    occ = f"WITH prepared AS ({S.prepared_sql(GENERATION)}) {S.occurrences_sql(GENERATION)}"
    exact = dict(duck(scale).execute(f"SELECT word, count(*) FROM ({occ}) WHERE f = 0 GROUP BY ALL").fetchall())
    total = sum(exact.values())
    for w, f in exact.items():
        if f >= 0.001 * total:
            assert w in got
        if f < 0.0005 * total:
            assert w not in got
    for w, (n, share) in got.items():
        assert abs(n - exact[w]) <= 0.0001 * total
        assert math.isclose(share, n / total)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_sample_is_reproducible_and_within_bounds(spark, scale):
    a = E.stratified_declaration_sample(spark, data_dir(scale), seed=7)
    b = E.stratified_declaration_sample(spark, data_dir(scale), seed=7)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    src = GENERATION.read(spark, data_dir(scale))
    assert a.exceptAll(src.select(*a.columns)).count() == 0
    strata = GENERATION.tipo().alias("tipo")
    n = {(r[0], r[1]): r[2] for r in src.groupBy("anogeracao", strata).count().collect()}
    kept = {(r[0], r[1]): r[2] for r in a.groupBy("anogeracao", strata).count().collect()}
    for k, total in n.items():
        assert abs(kept.get(k, 0) - 0.01 * total) <= 4 * math.sqrt(0.0099 * total) + 1, (k, total, kept.get(k))


def test_group_median_on_hot_group_split_over_tasks(spark):
    from wordimpact.operators.median import group_medians

    rows = [("hot", float(i % 97)) for i in range(5000)] + [("one", 3.0)] + [(None, 1.0), (None, 4.0)] + [("even", 1.0), ("even", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.median) for r in group_medians(df, ["g"], "v", partitions=16).collect()}
    hot = sorted(v for g, v in rows if g == "hot")
    assert got["hot"] == (5000, (hot[2499] + hot[2500]) / 2)
    assert got["one"] == (1, 3.0) and got[None] == (2, 2.5) and got["even"] == (2, 1.5)


def test_sample_decides_repeated_rows_independently(spark, tmp_path):
    path = str(tmp_path / "repeats")
    spark.range(20000).select(F.lit("same row").alias("text")).write.parquet(path)
    df = spark.read.parquet(path)
    identity = [F.col("text"), F.col("_metadata.file_path"), F.col("_metadata.row_index")]
    kept = E.bernoulli_sample(df, 0.01, 3, identity).count()
    assert abs(kept - 200) <= 4 * math.sqrt(0.0099 * 20000) + 1
    assert E.bernoulli_sample(df, 0.01, 3, identity).count() == kept


def test_sample_stays_when_the_tables_move(spark):
    moved = tempfile.mkdtemp(prefix="moved-")
    shutil.copytree(data_dir("sf0.001"), moved, dirs_exist_ok=True)
    here, there = (sorted(map(str, E.stratified_declaration_sample(spark, d).collect())) for d in (data_dir("sf0.001"), moved))
    assert here == there and here
