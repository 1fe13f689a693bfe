"""Nearest vectors equal a full scoring of all pairs."""

import math
import random

from pyspark.sql import functions as F

from wordimpact.llm import search


def brute(rows, k):
    good = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    want = set()
    for qi, q in good:
        if qi % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in good if i != qi and len(v) == len(q))
            want |= {(qi, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)}
    return want


def test_equals_full_scoring(spark, monkeypatch):
    random.seed(3)
    monkeypatch.setattr(search, "CANDIDATE_BLOCK", 90)
    monkeypatch.setattr(search, "QUERY_BLOCK", 12)
    rows = [(i, [random.gauss(0, 0.2) for _ in range(40)]) for i in range(300)]
    rows += [(1000 + i, rows[20][1]) for i in range(30)]  # many equal vectors
    rows += [(2000, None), (2010, [0.1, None]), (2020, [float("nan")] * 40), (2030, [float("inf")] * 40), (None, rows[0][1])]
    rows += [(3000, []), (3001, []), (3010, [1e7, -3.0]), (3011, [2e6, 1.0]), (3020, [0.5, 0.5])]
    data = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<double>, score int")
    got = search.nearest_vectors(data, F.col("vec_id") % 10 == 0, k=5).collect()
    assert {tuple(r) for r in got} == brute(rows, 5) and len(got) == len(set(got))
    assert search.nearest_vectors(data.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_repeated_rows_count_once(spark):
    random.seed(4)
    rows = [(i, [random.gauss(0, 0.2) for _ in range(8)]) for i in range(60)]
    larger = [(i, [v[0] + 1, *v[1:]]) for i, v in rows[:20]]
    data = spark.createDataFrame(rows + larger + rows, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in search.nearest_vectors(data, F.col("vec_id") % 10 == 0, k=5).collect()]
    assert set(got) == brute(rows, 5) and len(got) == 30
