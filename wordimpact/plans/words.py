"""Word-level views of the declaration texts: long-form counts, shares,
rankings, year-over-year change, bigrams, co-occurrence and sketches.

All of them start from the same tokenizer and weight rules as the reports.
Top-k selections use ``row_number() <= k`` so Spark plans a partial group
limit before the shuffle; shares divide by per-group totals that are joined
back from a tiny aggregate rather than computed with an unbounded window.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordimpact.functions.text import kept_tokens
from wordimpact.operators import impact
from wordimpact.operators.rank import top_k
from wordimpact.plans import sqltext as S
from wordimpact.plans.feeds import GENERATION, REPORTED_FEEDS, Feed
from wordimpact.plans.reports import feed_report
from wordimpact.sinks.zones import ensure_checkpoint_dir


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def _feed_keys(feed: Feed, df: DataFrame) -> DataFrame:
    """Prepared rows with the year renamed to ``year``."""
    return feed.prepared(df).withColumnRenamed(feed.year, "year")


def word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word occurrences and their summed quantity per dataset, field, word, year and class."""
    parts = []
    for feed in REPORTED_FEEDS:
        prepared = _feed_keys(feed, feed.read(spark, data_dir))
        long = impact.word_frequency(prepared, list(feed.fields), ["year", "tipo"], "_weight")
        parts.append(long.select(F.lit(feed.dataset).alias("dataset"), "*"))
    return _union(parts).select("dataset", "field", "word", "year", "tipo", "occurrences", "weight")


def _frequency_sql() -> str:
    parts = []
    for feed in REPORTED_FEEDS:
        names = "[" + ", ".join(S.sql_str(c) for c in feed.fields) + "]"
        parts.append(
            f"SELECT '{feed.dataset}' AS dataset, list_extract({names}, f + 1) AS field, word, y AS year, tipo, "
            f"count(*) AS occurrences, sum(w) AS weight FROM ("
            f"WITH prepared AS ({S.prepared_sql(feed)}) {S.occurrences_sql(feed)}) GROUP BY ALL"
        )
    return " UNION ALL ".join(parts)


WORD_FREQUENCY_SQL = _frequency_sql()


def relative_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word's share of the word-weighted quantity of its dataset, field, year and class."""
    freq = word_frequency(spark, data_dir)
    group = ["dataset", "field", "year", "tipo"]
    # One row per (dataset, field, year, class): bounded by the calendar, so
    # it is broadcast instead of shuffling the word rows a second time.
    totals = freq.groupBy(*group).agg(F.sum("weight").alias("_total"))
    totals = totals.select(*[F.col(c).alias(f"_g_{c}") for c in group], "_total")
    cond = [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in group]
    joined = freq.join(F.broadcast(totals), cond)
    share = F.when(F.col("_total") != 0, F.col("weight") / F.col("_total"))
    return joined.select("dataset", "field", "word", "year", "tipo", "weight", share.alias("share"))


RELATIVE_IMPACT_SQL = (
    f"WITH fr AS ({WORD_FREQUENCY_SQL}) SELECT dataset, field, word, year, tipo, weight, "
    "CASE WHEN sum(weight) OVER g = 0 THEN NULL ELSE weight / sum(weight) OVER g END AS share FROM fr "
    "WINDOW g AS (PARTITION BY dataset, field, year, tipo)"
)


def word_record_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word: declarations using it in any field and their quantity, each counted once."""
    parts = []
    for feed in REPORTED_FEEDS:
        prepared = _feed_keys(feed, feed.read(spark, data_dir))
        rec = impact.word_records(prepared, list(feed.fields), ["year", "tipo"], "_weight")
        parts.append(rec.select(F.lit(feed.dataset).alias("dataset"), "*"))
    return _union(parts).select("dataset", "word", "year", "tipo", "records", "weight")


def _record_sql() -> str:
    parts = []
    for feed in REPORTED_FEEDS:
        parts.append(
            f"SELECT '{feed.dataset}' AS dataset, word, y AS year, tipo, count(*) AS records, sum(w) AS weight FROM ("
            f"SELECT DISTINCT rid, word, y, tipo, w FROM (WITH prepared AS (SELECT row_number() OVER () AS rid, * FROM ("
            f"{S.prepared_sql(feed)})) "
            + " UNION ALL ".join(
                f"SELECT rid, y, tipo, w, unnest({S.tokens_sql(c)}) AS word FROM prepared WHERE {c} IS NOT NULL"
                for c in feed.fields
            )
            + f") WHERE {S.KEPT_WORD_SQL}) GROUP BY ALL"
        )
    return " UNION ALL ".join(parts)


WORD_RECORD_IMPACT_SQL = _record_sql()


def _detail_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged-null-year impact of the detail field alone: (word, anogeracao, tipo, detalhe)."""
    prepared = GENERATION.prepared(GENERATION.read(spark, data_dir))
    return impact.word_impact(prepared, ["detalhe"], ["anogeracao", "tipo"], "_weight", merge_null_keys=True)


def top_words_by_impact(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` words with most generated quantity behind their detail text, per year and class."""
    m = _detail_impact(spark, data_dir).where(~F.isnan("detalhe") & (F.col("detalhe") != 0))
    ranked = top_k(m, ["anogeracao", "tipo"], [F.desc("detalhe"), F.asc("word")], k)
    return ranked.select("anogeracao", "tipo", "rank", "word", "detalhe")


TOP_WORDS_BY_IMPACT_SQL = (
    f"WITH prepared AS ({S.prepared_sql(GENERATION)}), occ AS ({S.occurrences_sql(GENERATION)}), "
    "m AS (SELECT word, y AS anogeracao, tipo, sum(w) AS detalhe FROM occ WHERE f = 0 GROUP BY ALL) "
    "SELECT anogeracao, tipo, CAST(rank AS INTEGER) AS rank, word, detalhe FROM (SELECT *, row_number() OVER "
    "(PARTITION BY anogeracao, tipo ORDER BY detalhe DESC, word ASC) AS rank FROM m "
    "WHERE NOT isnan(detalhe) AND detalhe <> 0) WHERE rank <= 20"
)


def word_impact_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each word's detail impact from the previous year, per class.

    Each nonzero yearly value is emitted as the current value of its year
    and the previous value of the next year, then summed per (word, class,
    year): one aggregation instead of a self-join.
    """
    df = GENERATION.read(spark, data_dir)
    bounds = df.agg(F.min("anogeracao").alias("lo"), F.max("anogeracao").alias("hi")).first()
    m = _detail_impact(spark, data_dir).where(F.col("anogeracao").isNotNull() & (F.col("detalhe") != 0))
    shifted = m.select(
        "word",
        "tipo",
        F.explode(
            F.array(
                F.struct(F.col("anogeracao").alias("y"), F.col("detalhe").alias("c"), F.lit(0.0).alias("p")),
                F.struct((F.col("anogeracao") + 1).alias("y"), F.lit(0.0).alias("c"), F.col("detalhe").alias("p")),
            )
        ).alias("s"),
    ).select("word", "tipo", F.col("s.y").alias("anogeracao"), F.col("s.c").alias("c"), F.col("s.p").alias("p"))
    if bounds.lo is None:
        shifted = shifted.where(F.lit(False))
    else:
        shifted = shifted.where(F.col("anogeracao").between(int(bounds.lo), int(bounds.hi)))
    agg = shifted.groupBy("word", "tipo", "anogeracao").agg(F.sum("c").alias("current"), F.sum("p").alias("previous"))
    change = F.col("current") - F.col("previous")
    return agg.select(
        "word",
        "tipo",
        "anogeracao",
        "current",
        "previous",
        change.alias("change"),
        F.when(F.col("previous") != 0, change / F.col("previous")).alias("growth"),
    )


WORD_IMPACT_YEAR_OVER_YEAR_SQL = (
    f"WITH prepared AS ({S.prepared_sql(GENERATION)}), occ AS ({S.occurrences_sql(GENERATION)}), "
    "m AS (SELECT word, y, tipo, sum(w) AS v FROM occ WHERE f = 0 AND y IS NOT NULL GROUP BY ALL HAVING sum(w) <> 0 OR isnan(sum(w))), "
    "b AS (SELECT min(anogeracao) AS lo, max(anogeracao) AS hi FROM waste_generation), "
    "k AS (SELECT DISTINCT word, tipo, y FROM m UNION SELECT word, tipo, y + 1 FROM m) "
    "SELECT k.word, k.tipo, k.y AS anogeracao, coalesce(c.v, 0.0) AS current, coalesce(p.v, 0.0) AS previous, "
    "coalesce(c.v, 0.0) - coalesce(p.v, 0.0) AS change, "
    "CASE WHEN coalesce(p.v, 0.0) = 0 THEN NULL ELSE (coalesce(c.v, 0.0) - coalesce(p.v, 0.0)) / p.v END AS growth "
    "FROM k CROSS JOIN b LEFT JOIN m c ON c.word = k.word AND c.tipo = k.tipo AND c.y = k.y "
    "LEFT JOIN m p ON p.word = k.word AND p.tipo = k.tipo AND p.y = k.y - 1 WHERE k.y BETWEEN b.lo AND b.hi"
)


def bigram_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity behind each pair of adjacent words in generator detail texts."""
    prepared = GENERATION.prepared(GENERATION.read(spark, data_dir))
    return impact.bigram_impact(prepared, "detalhe", ["anogeracao", "tipo"], "_weight").select(
        "first", "second", "anogeracao", "tipo", "occurrences", "weight"
    )


BIGRAM_IMPACT_SQL = (
    f"WITH prepared AS ({S.prepared_sql(GENERATION)}), "
    "r AS (SELECT row_number() OVER () AS rid, y, tipo, w, detalhe FROM prepared WHERE detalhe IS NOT NULL), "
    f"t AS (SELECT rid, y, tipo, w, unnest({S.tokens_sql('detalhe')}) AS word, generate_subscripts({S.tokens_sql('detalhe')}, 1) AS pos FROM r), "
    f"k AS (SELECT rid, y, tipo, w, word, row_number() OVER (PARTITION BY rid ORDER BY pos) AS i FROM t WHERE {S.KEPT_WORD_SQL}) "
    "SELECT a.word AS first, b.word AS second, a.y AS anogeracao, a.tipo, count(*) AS occurrences, sum(a.w) AS weight "
    "FROM k a JOIN k b ON a.rid = b.rid AND b.i = a.i + 1 GROUP BY ALL"
)


def word_cooccurrence(spark: SparkSession, data_dir: str, min_records: int = 20) -> DataFrame:
    """Pairs of words sharing a generator detail text in at least ``min_records`` rows.

    Exact, with two reductions before any pair is formed: identical texts
    are collapsed into one weighted row, and a pair can only reach
    ``min_records`` if both of its words do, so each text keeps only words
    that occur in at least ``min_records`` rows.
    """
    ensure_checkpoint_dir(spark)
    df = GENERATION.read(spark, data_dir)
    texts = (
        df.where(F.col("detalhe").isNotNull())
        .groupBy("detalhe")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(GENERATION.weight()).alias("w"))
        .select(
            F.struct(F.xxhash64("detalhe").alias("h1"), F.hash("detalhe").alias("h2")).alias("tid"),
            "n",
            "w",
            F.array_distinct(kept_tokens("detalhe")).alias("ws"),
        )
        .where(F.size("ws") >= 2)
        .checkpoint()
    )
    # Words get numbers, so that pairs are cheap to form, send and count.
    # They are stored, as numbers given anew could differ.
    frequent = (
        texts.select("n", F.explode("ws").alias("word"))
        .groupBy("word")
        .agg(F.sum("n").alias("records"))
        .where(F.col("records") >= min_records)
        .select("word", F.monotonically_increasing_id().alias("id"))
        .checkpoint()
    )
    # Keep only frequent words in each text.  A text is identified by two
    # independent 32/64-bit hashes of its content, deterministic under task
    # retries; the row carries its count and weight, so no join back.
    kept = (
        texts.select("tid", "n", "w", F.explode("ws").alias("word"))
        .join(frequent, "word")
        .groupBy("tid")
        .agg(F.first("n").alias("n"), F.first("w").alias("w"), F.sort_array(F.collect_list("id")).alias("ids"))
        .where(F.size("ids") >= 2)
    )
    firsts = kept.select("n", "w", "ids", F.posexplode("ids").alias("i", "a"))
    pairs = firsts.select("n", "w", "a", F.explode(F.slice("ids", F.col("i") + 2, F.size("ids"))).alias("b"))
    counted = pairs.groupBy("a", "b").agg(F.sum("n").alias("records"), F.sum("w").alias("weight")).where(F.col("records") >= min_records)
    named = counted.join(frequent.select(F.col("id").alias("a"), F.col("word").alias("_a")), "a").join(
        frequent.select(F.col("id").alias("b"), F.col("word").alias("_b")), "b"
    )
    return named.select(F.least("_a", "_b").alias("word_a"), F.greatest("_a", "_b").alias("word_b"), "records", "weight")


WORD_COOCCURRENCE_SQL = (
    f"WITH r AS (SELECT row_number() OVER () AS rid, {S.weight_sql('quantidadegerada')} AS w, detalhe FROM waste_generation WHERE detalhe IS NOT NULL), "
    f"t AS (SELECT DISTINCT rid, w, word FROM (SELECT rid, w, unnest({S.tokens_sql('detalhe')}) AS word FROM r) WHERE {S.KEPT_WORD_SQL}), "
    "f AS (SELECT word FROM t GROUP BY word HAVING count(*) >= 20), "
    "tf AS (SELECT t.* FROM t SEMI JOIN f USING (word)) "
    "SELECT a.word AS word_a, b.word AS word_b, count(*) AS records, sum(a.w) AS weight FROM tf a JOIN tf b "
    "ON a.rid = b.rid AND a.word < b.word GROUP BY ALL HAVING count(*) >= 20"
)


#: Declarations whose words one task counts.
ROWS_OF_A_TASK = 100_000


def company_word_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and class, the words of its detail texts ranked by the quantity behind them.

    Texts are counted in tasks of ``ROWS_OF_A_TASK`` rows that lie together
    by company, so a task holds few words however many rows there are.  The
    rank window is partitioned by company and class, so one task holds one
    company's vocabulary (bounded by the language), never its rows.
    """
    df = GENERATION.read(spark, data_dir)
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(df.count() / ROWS_OF_A_TASK))
    prepared = df.select("cnpjgerador", "iddeclaracao", GENERATION.tipo().alias("tipo"), GENERATION.weight().alias("_weight"), "detalhe")
    prepared = prepared.where(F.col("detalhe").isNotNull()).repartitionByRange(tasks, "cnpjgerador", "iddeclaracao")
    freq = impact.word_frequency(prepared, ["detalhe"], ["cnpjgerador", "tipo"], "_weight", dedupe_texts=False)
    order = Window.partitionBy("cnpjgerador", "tipo").orderBy(
        F.isnan("weight").asc(), F.desc("weight"), F.asc("word")
    )
    return freq.select(
        "cnpjgerador", "word", "tipo", "occurrences", "weight", F.row_number().over(order).alias("rank")
    )


COMPANY_WORD_PROFILE_SQL = (
    f"WITH r AS (SELECT cnpjgerador, {S.tipo_sql(GENERATION)} AS tipo, {S.weight_sql('quantidadegerada')} AS w, "
    f"unnest({S.tokens_sql('detalhe')}) AS word FROM waste_generation WHERE detalhe IS NOT NULL), "
    f"g AS (SELECT cnpjgerador, word, tipo, count(*) AS occurrences, sum(w) AS weight FROM r WHERE {S.KEPT_WORD_SQL} GROUP BY ALL) "
    "SELECT *, CAST(row_number() OVER (PARTITION BY cnpjgerador, tipo ORDER BY isnan(weight) ASC, weight DESC, word ASC) AS INTEGER) AS rank FROM g"
)
