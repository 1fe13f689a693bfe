"""Links and components equal a comparison of all pairs."""

import math
import random

import numpy as np
import pytest

from wordimpact.llm import neighbours


def brute(rows, threshold):
    good = lambda v, label: label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)
    unit = lambda v: np.array(v) / np.linalg.norm(v)
    units = [(i, label, unit(v) if good(v, label) else None) for i, v, label in rows]
    near = lambda a, b: a[2] is not None and b[2] is not None and a[1] == b[1] and len(a[2]) == len(b[2]) and a[2] @ b[2] >= threshold
    links = [[k for k, b in enumerate(units) if k != j and near(a, b)] for j, a in enumerate(units)]
    out = []
    for j, (i, _, _) in enumerate(units):
        seen, todo = {j}, [j]
        while todo:
            for k in links[todo.pop()]:
                if k not in seen:
                    seen.add(k)
                    todo.append(k)
        least = min((units[k][0] for k in seen if units[k][0] is not None), default=None)
        out.append((i, len(links[j]), least, i == least))
    return out


@pytest.mark.parametrize("cell, block", [(1024, 8192), (12, 40), (12, 7)])
def test_equals_all_pairs(spark, monkeypatch, cell, block):
    monkeypatch.setattr(neighbours, "CELL", cell)
    monkeypatch.setattr(neighbours, "BLOCK", block)
    random.seed(4)
    noisy = lambda v, s: [x + random.gauss(0, s) for x in v]
    rows = [(i, [random.gauss(0, 1) for _ in range(6)], i % 2) for i in range(300)]
    for start, spread in ((0, 0.03), (1, 0.08), (2, 0.15)):  # groups of near copies and chains of them
        rows += [(1000 + 100 * start + i, noisy(rows[start][1], spread), start % 2) for i in range(60)]
    rows += [(2000 + i, rows[5][1], 1) for i in range(50)] + [(2100 + i, [3 * x for x in rows[5][1]], 1) for i in range(9)]
    rows += [(2200, rows[5][1], 0), (2201, rows[5][1], None), (2202, rows[5][1], None), (None, rows[6][1], 0), (None, [1e200, 1.0], 5)]
    rows += [(2300, None, 1), (2301, [], 1), (2302, [0.0] * 6, 1), (2303, [0.0] * 6, 1), (2304, [math.nan] * 6, 1), (2305, [None] * 6, 1)]
    rows += [(2400, [0.1, 0.2], 1), (2401, [0.1, 0.2], 1), (2402, [1e-200, 2e-200], 1), (2403, [math.inf, 1.0], 1), rows[7]]
    data = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, label int, node int")
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(map(tuple, neighbours.near_copies(data).collect()), key=key) == sorted(brute(rows, 0.98), key=key)


def test_no_rows(spark):
    data = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    assert neighbours.near_copies(data.limit(0)).count() == 0
    assert [tuple(r) for r in neighbours.near_copies(data).collect()] == [(1, 0, 1, True)]
