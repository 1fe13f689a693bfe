"""Exact per-group medians without gathering a group in one task.

``percentile``/``median`` aggregates buffer every value of a group in one
task, so one hot group (a waste code with a third of all rows) would land
on one executor.  Here values are first counted per ``(group, value)``
(map-side combine), the distinct values are range-partitioned by
``(group, value)`` -- which splits a hot group over many tasks -- and each
value's rank comes from a running count within its task plus the counts of
the earlier tasks holding the same group.  Only the one or two values at
the middle ranks of each group are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordimpact.operators.joins import null_safe_join
from wordimpact.sinks.zones import ensure_checkpoint_dir


def group_medians(df: DataFrame, group: Sequence[str], value: str, partitions: int | None = None) -> DataFrame:
    """``group..., n, median`` per group; the median of an even count is the mean of the two middle values.

    NULL values are ignored; NULL group keys form their own group.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    # Stored with its task numbers: range bounds are sampled, so computing the
    # partitions a second time could place values in other tasks.
    ensure_checkpoint_dir(spark)
    ranged = counted.repartitionByRange(parts, *[F.col(g).asc_nulls_first() for g in group], F.col(value).asc()).withColumn(
        "_pid", F.spark_partition_id()
    ).checkpoint()
    # Rows of each (task, group) and, per group, the rows in earlier tasks.
    per_task = ranged.groupBy("_pid", *group).agg(F.sum("_c").alias("_task_rows"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    totals = Window.partitionBy(*group)
    offsets = per_task.select(
        "_pid",
        *group,
        F.coalesce(F.sum("_task_rows").over(before), F.lit(0)).alias("_offset"),
        F.sum("_task_rows").over(totals).alias("n"),
    )
    within = Window.partitionBy("_pid", *group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = null_safe_join(ranged, offsets, ["_pid", *group], "inner").withColumn(
        "_upto", F.col("_offset") + F.sum("_c").over(within)
    )
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.floor(F.col("n") / 2) + 1
    first = F.col("_upto") - F.col("_c") + 1
    hits = ranked.where(((first <= lo) & (lo <= F.col("_upto"))) | ((first <= hi) & (hi <= F.col("_upto"))))
    low_value = F.min_by(value, F.when((first <= lo) & (lo <= F.col("_upto")), F.col("_upto")))
    high_value = F.min_by(value, F.when((first <= hi) & (hi <= F.col("_upto")), F.col("_upto")))
    return hits.groupBy(*group).agg(
        F.first("n").alias("n"), ((low_value + high_value) / 2).alias("median")
    )
