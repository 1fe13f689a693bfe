"""Exact nearest vectors by inner product, without scoring every pair in full.

Vectors are scaled to integers, so scores and ties are exact.  Candidates
are dealt into blocks of bounded size and so are the queries; each pair of
blocks is one group, which Spark spreads over the cluster.  Within a group
the candidates are stored by dimension.  For each query the score grows a
few dimensions at a time, and what the rest of a candidate can still add is
bounded by the lengths of the two remaining parts.  Candidates that can no
longer reach the best ones are dropped after each step.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordimpact.sources.tables import read_table

#: Rows of a block; memory per task follows from these.
CANDIDATE_BLOCK = 8_192
QUERY_BLOCK = 8_192

#: Scores are held within the range of a long.
LARGEST = (1 << 63) - 1

#: Dimensions added to the scores in one step.
STEP = 16


def best_of_block(queries, query_ids, candidates, candidate_ids, k: int) -> list[tuple[int, int, int]]:
    """``query_id, vec_id, score`` of the ``k`` highest inner products per query; ties go to smaller ids.

    Both matrices hold whole numbers, one row per vector.  A query never
    finds a candidate with its own id.
    """
    import numpy as np

    order = np.argsort(candidate_ids, kind="stable")
    ids, columns = candidate_ids[order], np.ascontiguousarray(candidates[order].T)
    cuts = [*range(0, columns.shape[0], STEP), columns.shape[0]]
    remaining = lambda m: np.sqrt(np.array([(m[a:].astype(float) ** 2).sum(axis=0) for a in cuts])) * (1 + 1e-9)
    rests, query_rests = remaining(columns), remaining(queries.T)
    found = []
    for i, (query_id, query) in enumerate(zip(query_ids, queries)):
        alive = np.flatnonzero(ids != query_id)
        scores = np.zeros(len(alive), dtype=columns.dtype)
        for step, (a, b) in enumerate(zip(cuts, cuts[1:]), 1):
            part = columns[a:b] if len(alive) == columns.shape[1] else columns[a:b, alive]
            scores = scores + query[a:b] @ part
            spread = rests[step][alive] * query_rests[step][i]
            if len(alive) > k:
                sure = (scores - spread).astype(float)
                floor = np.partition(sure, len(sure) - k)[len(sure) - k]
                near = (scores + spread).astype(float) >= floor - 1e-6 * abs(floor)
                alive, scores = alive[near], scores[near]
        top = np.argsort(-scores, kind="stable")[:k]
        found += [(int(query_id), int(ids[alive[j]]), max(-LARGEST - 1, min(LARGEST, int(scores[j])))) for j in top]
    return found


def nearest_vectors(vectors: DataFrame, is_query, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition
    on its rows.  Components become ``floor(scale * x)``.  Rows without an
    id, and vectors that are null or hold null or non-finite components, take
    no part; vectors of different lengths are never compared.  Of rows with
    the same id and length, one counts: that with the smallest components in order.
    """
    spark = vectors.sparkSession
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
    usable = usable.select(F.col("vec_id").cast("long"), whole.alias("v"), F.coalesce(is_query, F.lit(False)).alias("query"))
    rows, queries = usable.agg(F.count("*"), F.count_if("query")).first()
    across, down = max(1, math.ceil(rows / CANDIDATE_BLOCK)), max(1, math.ceil(queries / QUERY_BLOCK))

    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = usable.select("vec_id", "v", F.lit(False).alias("query"), dealt(across).alias("c"), each(down).alias("q"))
    asked = usable.where("query").select("vec_id", "v", "query", each(across).alias("c"), dealt(down).alias("q"))
    blocks = candidates.unionByName(asked).withColumn("dimensions", F.size("v"))

    def search(block):
        import numpy as np
        import pandas as pd

        if block.duplicated(["vec_id", "query"]).any():
            block = block.assign(v=block["v"].map(tuple)).sort_values(["vec_id", "v"]).drop_duplicates(["vec_id", "query"])
        asks = block["query"].to_numpy(dtype=bool)
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        numbers = np.stack(block["v"].to_numpy()) if len(block["v"].iloc[0]) else np.zeros((len(block), 0))
        largest = np.abs(numbers).max(initial=0)
        if numbers.shape[1] * largest**2 >= 2**53:  # doubles would round: count with Python's integers
            numbers = np.array([[int(x) for x in row] for row in numbers], dtype=object)
        ids = block["vec_id"].to_numpy()
        return pd.DataFrame(
            best_of_block(numbers[asks], ids[asks], numbers[~asks], ids[~asks], k), columns=["query_id", "vec_id", "score"]
        )

    found = blocks.groupBy("c", "q", "dimensions").applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, among all others."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
