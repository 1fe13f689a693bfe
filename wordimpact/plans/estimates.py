"""Estimates and samples: vocabulary size, quantity quantiles, frequent words, review samples.

These jobs trade exactness for bounded memory where the exact answer would
need every value of a group in one place:

* distinct words use HyperLogLog++ (``approx_count_distinct``), a fixed-size
  sketch per group merged across tasks;
* quantiles use ``percentile_approx`` (a mergeable quantile summary) whose
  rank error is at most ``n / accuracy``;
* frequent words are counted with map-side partial aggregation, so a hot
  word sends one partial count per task; the result is exact, which is
  within any error bound;
* the review sample decides each row by a hash of the seed, the row and its
  place in its file, so it is reproducible whatever the partitioning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordimpact.functions.numeric import is_readable_number
from wordimpact.operators.impact import word_occurrences
from wordimpact.operators.joins import null_safe_equal
from wordimpact.plans.feeds import GENERATION, REPORTED_FEEDS
from wordimpact.plans.versions import GENERATION_COLUMNS
from wordimpact.sinks.zones import ensure_checkpoint_dir


def approx_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct words per year and class over the four generator text fields.

    ``rsd`` is the sketch's relative standard deviation; 0.01 keeps nearly
    every estimate within 3 % of the exact count.  ``rows`` is exact.
    """
    prepared = GENERATION.prepared(GENERATION.read(spark, data_dir))
    keys = [GENERATION.year, "tipo"]
    words = word_occurrences(prepared, list(GENERATION.fields), keys, "_weight").groupBy(*keys).agg(
        F.approx_count_distinct("word", rsd).alias("words")
    )
    rows = prepared.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    joined = words.join(rows, null_safe_equal(words, rows, keys)).select(
        words[GENERATION.year], words["tipo"], rows["rows"], words["words"].cast("bigint").alias("words")
    )
    return joined


def approx_quantity_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of readable quantities per dataset and class.

    The rank of each estimate is within ``n / accuracy`` of the exact rank.
    """
    parts = []
    for feed in REPORTED_FEEDS:
        df = feed.read(spark, data_dir)
        parts.append(
            df.where(is_readable_number(feed.quantity)).select(
                F.lit(feed.dataset).alias("dataset"), feed.tipo().alias("tipo"), feed.weight().alias("w")
            )
        )
    rows = reduce(lambda a, b: a.unionByName(b), parts)
    q = F.percentile_approx("w", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("dataset", "tipo").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "dataset", "tipo", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def word_counts(df: DataFrame, field: str) -> DataFrame:
    """Occurrences of each kept word of one text field: ``word, occurrences``.

    Texts are counted first and tokenized once per distinct text.
    """
    occ = word_occurrences(df, [field], [], F.lit(0.0), dedupe_texts=True, count_rows=True)
    return occ.groupBy("word").agg(F.sum("_n").alias("occurrences"))


def approx_top_words(spark: SparkSession, data_dir: str, support: float = 0.001) -> DataFrame:
    """Words of the generator detail texts that make up at least ``support`` of all occurrences.

    ``share`` divides by the total number of kept occurrences, a single
    number computed from the per-word counts.
    """
    ensure_checkpoint_dir(spark)
    # One pass over the table: the per-word counts (vocabulary-sized) are
    # materialized once, then both the total and the selection read them.
    counts = word_counts(GENERATION.read(spark, data_dir), "detalhe").checkpoint()
    total = counts.agg(F.sum("occurrences")).first()[0] or 0
    return counts.where(F.col("occurrences") >= F.lit(support * total)).select(
        "word", "occurrences", (F.col("occurrences") / F.lit(float(total) if total else None)).alias("share")
    )


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, identity: list) -> DataFrame:
    """Keep every row independently with probability ``fraction``, reproducibly.

    A row is kept when a 64-bit hash of the seed and its ``identity``
    columns falls below the fraction.  With the name of the row's file and
    its position there among the identity columns, repeated rows are decided
    independently and the same seed over the same files keeps the same
    rows, wherever the files lie and however they are split into tasks.  It is a filter in the scan stage: no
    shuffle, nothing gathered.
    """
    scale = 1 << 62
    draw = F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(scale))
    return df.where(draw < F.lit(int(fraction * scale)))


def stratified_declaration_sample(spark: SparkSession, data_dir: str, seed: int = 20240101) -> DataFrame:
    """A reproducible one-percent sample of generator declarations.

    Inclusion is per row at the same rate everywhere, so every year and
    class stratum is sampled at one percent.
    """
    df = GENERATION.read(spark, data_dir)
    identity = [F.col(c) for c in GENERATION_COLUMNS] + [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    return bernoulli_sample(df, 0.01, seed, identity).select(*GENERATION_COLUMNS)
