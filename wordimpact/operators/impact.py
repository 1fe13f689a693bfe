"""Word impact: the declared quantity that stands behind each word.

Every occurrence of a word in a record's text carries the record's whole
quantity, so a report answers "how much waste was declared in records that
use this word, in this year and class".  Summing a report across words does
not give total waste, and classes differ in unit, so totals are never added
across classes.

Plan, for any table and any number of text fields (one scan, no join):

1. keep the grouping keys, the weight and the text fields;
2. unpivot the fields into ``(field, text)`` rows with ``posexplode``;
3. optionally sum the weight per ``(keys, field, text)`` so that text that
   repeats (company names, waste codes) is tokenized once per group;
4. tokenize, ``explode`` the tokens (repeats kept);
5. group by word and keys with one conditional sum per field.

Both aggregations are algebraic, so Spark combines partial sums on the map
side before the shuffle; a hot word or a hot company sends at most one row
per map task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordimpact.functions.text import adjacent_pairs, kept_tokens

FIELD = "_field"
TEXT = "_text"
WEIGHT = "_w"


def field_texts(
    df: DataFrame,
    fields: Sequence[str],
    keys: Sequence[str],
    weight: str | Column,
    dedupe_texts: bool = True,
    count_rows: bool = False,
) -> DataFrame:
    """Unpivot text fields into ``(keys, _field, _text, _w)`` rows.

    ``_field`` is the 0-based position of the field in ``fields``.  NULL
    texts are dropped.  With ``dedupe_texts`` the weight is summed per
    distinct ``(keys, field, text)``, which makes the later tokenizing cost
    grow with the number of distinct texts rather than rows.  With
    ``count_rows`` a ``_n`` column carries the number of rows behind each
    text.
    """
    w = F.col(weight) if isinstance(weight, str) else weight
    packed = F.array(
        *[F.struct(F.lit(i).alias("f"), F.col(c).cast("string").alias("t")) for i, c in enumerate(fields)]
    )
    long = (
        df.select(*[F.col(k) for k in keys], w.alias(WEIGHT), F.explode(packed).alias("_ft"))
        .select(*keys, WEIGHT, F.col("_ft.f").alias(FIELD), F.col("_ft.t").alias(TEXT))
        .where(F.col(TEXT).isNotNull())
    )
    if count_rows:
        long = long.withColumn("_n", F.lit(1).cast("long"))
    if dedupe_texts:
        aggs = [F.sum(WEIGHT).alias(WEIGHT)]
        if count_rows:
            aggs.append(F.sum("_n").alias("_n"))
        long = long.groupBy(*keys, FIELD, TEXT).agg(*aggs)
    return long


def word_occurrences(
    df: DataFrame,
    fields: Sequence[str],
    keys: Sequence[str],
    weight: str | Column,
    dedupe_texts: bool = True,
    count_rows: bool = False,
) -> DataFrame:
    """One row per kept token occurrence: ``(keys, _field, word, _w[, _n])``.

    With ``dedupe_texts`` a row stands for all records sharing the text;
    ``_w`` is then their summed weight and ``_n`` their count.
    """
    texts = field_texts(df, fields, keys, weight, dedupe_texts, count_rows)
    cols = [*keys, FIELD, WEIGHT] + (["_n"] if count_rows else [])
    return texts.select(*cols, F.explode(kept_tokens(TEXT)).alias("word"))


def word_impact(
    df: DataFrame,
    fields: Sequence[str],
    keys: Sequence[str],
    weight: str | Column,
    merge_null_keys: bool = False,
    dedupe_texts: bool = True,
) -> DataFrame:
    """Wide word-impact report: ``word, *keys``, then one measure per field.

    Each measure sums the weight over the field's token occurrences, 0 when
    the word does not occur in that field.  By default a word whose key has
    a NULL gets one row per field it occurs in (NULL keys never match each
    other when per-field totals are outer-joined on ``=``); with
    ``merge_null_keys=True`` NULL is treated as an ordinary key value.
    """
    occ = word_occurrences(df, fields, keys, weight, dedupe_texts)
    group = ["word", *keys]
    if not merge_null_keys and keys:
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | F.col(k).isNull()
        occ = occ.withColumn("_split", F.when(any_null, F.col(FIELD)))
        group.append("_split")
    measures = [
        F.sum(F.when(F.col(FIELD) == i, F.col(WEIGHT)).otherwise(F.lit(0.0))).alias(name)
        for i, name in enumerate(fields)
    ]
    return occ.groupBy(*group).agg(*measures).select("word", *keys, *fields)


def word_frequency(
    df: DataFrame,
    fields: Sequence[str],
    keys: Sequence[str],
    weight: str | Column,
    dedupe_texts: bool = True,
) -> DataFrame:
    """Long form: ``(field, word, *keys, occurrences, weight)``.

    ``field`` is the field's column name; ``occurrences`` counts kept token
    occurrences and ``weight`` sums the record weight over them.  NULL keys
    form one group.
    """
    occ = word_occurrences(df, fields, keys, weight, dedupe_texts, count_rows=True)
    names = F.element_at(F.array(*[F.lit(f) for f in fields]), F.col(FIELD) + 1)
    return (
        occ.groupBy(FIELD, "word", *keys)
        .agg(F.sum("_n").alias("occurrences"), F.sum(WEIGHT).alias("weight"))
        .select(names.alias("field"), "word", *keys, "occurrences", "weight")
    )


def word_records(
    df: DataFrame,
    fields: Sequence[str],
    keys: Sequence[str],
    weight: str | Column,
) -> DataFrame:
    """Per word and keys: records using it in any field, and their total weight.

    A record counts once per word however often the word occurs in it.
    """
    w = F.col(weight) if isinstance(weight, str) else weight
    words = F.array_distinct(F.flatten(F.array(*[F.coalesce(kept_tokens(c), F.array().cast("array<string>")) for c in fields])))
    return (
        df.select(*keys, w.alias(WEIGHT), F.explode(words).alias("word"))
        .groupBy("word", *keys)
        .agg(F.count(F.lit(1)).alias("records"), F.sum(WEIGHT).alias("weight"))
    )


def bigram_impact(df: DataFrame, field: str, keys: Sequence[str], weight: str | Column) -> DataFrame:
    """Pairs of adjacent kept tokens: ``(first, second, *keys, occurrences, weight)``."""
    texts = field_texts(df, [field], keys, weight, dedupe_texts=True, count_rows=True)
    pairs = texts.select(*keys, WEIGHT, "_n", F.explode(adjacent_pairs(kept_tokens(TEXT))).alias("_p"))
    return pairs.groupBy(F.col("_p.first").alias("first"), F.col("_p.second").alias("second"), *keys).agg(
        F.sum("_n").alias("occurrences"), F.sum(WEIGHT).alias("weight")
    )


def weighted_word_sum(df: DataFrame, field: str, keys: Sequence[str], weight: str | Column) -> DataFrame:
    """Totals of one text field: ``word, *keys, <field>`` with the weight summed per occurrence.

    This is one field of ``word_impact`` on its own; ``full_outer_merge``
    of the fields' totals gives the whole report (with the NULL-key split),
    at the cost of one aggregation and one join per field.
    """
    occ = word_occurrences(df, [field], keys, weight)
    return occ.groupBy("word", *keys).agg(F.sum(WEIGHT).alias(field))


def full_outer_merge(frames: Sequence[DataFrame], keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Full outer joins of per-field totals on ``keys`` compared with ``=``, left to right.

    Each key is taken from the first side that has it, and a measure
    missing on a side is 0.  As with SQL equality, rows whose key has a
    NULL never match, so they stay separate rows.
    """
    merged = frames[0]
    for nxt in frames[1:]:
        left = merged.select(*[F.col(k).alias(f"_l_{k}") for k in keys], *[c for c in merged.columns if c not in keys])
        right = nxt.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in nxt.columns if c not in keys])
        cond = [F.col(f"_l_{k}") == F.col(f"_r_{k}") for k in keys]
        joined = left.join(right, cond, "full")
        merged = joined.select(
            *[F.coalesce(F.col(f"_l_{k}"), F.col(f"_r_{k}")).alias(k) for k in keys],
            *[c for c in joined.columns if not c.startswith(("_l_", "_r_"))],
        )
    # coalesce, not na.fill: na.fill would also turn a NaN total into 0.
    return merged.select(*keys, *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in measures])
