import pytest

from table_checks import assert_same_rows, data_dir
from wordimpact.plans import words as W

CASES = [
    ("word_frequency", "WORD_FREQUENCY_SQL"),
    ("relative_impact", "RELATIVE_IMPACT_SQL"),
    ("word_record_impact", "WORD_RECORD_IMPACT_SQL"),
    ("top_words_by_impact", "TOP_WORDS_BY_IMPACT_SQL"),
    ("word_impact_year_over_year", "WORD_IMPACT_YEAR_OVER_YEAR_SQL"),
    ("bigram_impact", "BIGRAM_IMPACT_SQL"),
    ("word_cooccurrence", "WORD_COOCCURRENCE_SQL"),
    ("company_word_profile", "COMPANY_WORD_PROFILE_SQL"),
]


@pytest.mark.parametrize("name,sql_name", CASES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, name, sql_name, scale):
    assert_same_rows(getattr(W, name)(spark, data_dir(scale)), getattr(W, sql_name), scale)


def test_top_words_plans_partial_group_limit(spark):
    plan = W.top_words_by_impact(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_company_words_take_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(W, "ROWS_OF_A_TASK", 10)
    rows = spark.read.parquet(data_dir("sf0.001") + "/waste_generation.parquet").count()
    plan = W.company_word_profile(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert f"ASC NULLS FIRST, {-(-rows // 10)})" in plan


def test_shares_sum_to_one(spark):
    from pyspark.sql import functions as F

    df = W.relative_impact(spark, data_dir("sf0.01"))
    sums = (
        df.where(F.col("share").isNotNull() & ~F.isnan("share"))
        .groupBy("dataset", "field", "year", "tipo")
        .agg(F.sum("share").alias("s"))
        .collect()
    )
    assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_word_pairs_are_counted_by_number(spark, scratch_dir):
    texts = ["lodo óleo 12", "óleo LODO lodo", "lodo óleo areia", "areia", None]
    rows = [(text, quantity) for text, quantity in zip(texts, ["1.5", "2", None, "4", "5"])]
    spark.createDataFrame(rows, "detalhe string, quantidadegerada string").write.parquet(f"{scratch_dir}/pairs/waste_generation.parquet")
    pairs = W.word_cooccurrence(spark, f"{scratch_dir}/pairs", min_records=2)
    assert "lambda" not in pairs._jdf.queryExecution().toString()
    assert [tuple(r) for r in pairs.collect()] == [("lodo", "óleo", 3, 3.5)]
    every = W.word_cooccurrence(spark, f"{scratch_dir}/pairs", min_records=1)
    assert {(r.word_a, r.word_b): r.records for r in every.collect()} == {("lodo", "óleo"): 3, ("areia", "lodo"): 1, ("areia", "óleo"): 1}
