"""Joins whose keys may be NULL.

Report keys such as the year can be NULL, and an unknown year is still a
group of its own.  A plain equi-join drops those rows; these helpers match
NULL with NULL (``<=>``) while keeping the join an equi-join that Spark can
hash or sort-merge.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_equal(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition: every key equal, NULL matching NULL."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys`` with NULL matching NULL; the result keeps the left side's key columns."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
    out = left.join(renamed, cond, how)
    return out.drop(*[f"_r_{k}" for k in keys]) if how not in ("left_semi", "left_anti") else out
