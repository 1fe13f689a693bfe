"""Vector codes equal plain rounds over all parts and entries."""

import hashlib
import math
import random

import numpy as np

from wordimpact.llm import codes


def plain(rows, parts, entries, rounds):
    """The same codes by comparing every part with every entry, in Python's own integers."""
    cut = lambda v: [[math.floor(256 * x) for x in v[i * len(v) // parts : (i + 1) * len(v) // parts]] for i in range(parts)]
    vectors = [(i, label, cut(v)) for i, v, label in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1]))]
    vectors += [(i, label, cut(v)) for i, v, label in rows if i is None]
    books = [[vectors[e][2][p] for e in range(min(entries, len(vectors)))] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    closest = lambda part, book: min(range(len(book)), key=lambda e: (distance(part, book[e]), e))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for _, _, v in vectors:
                members.setdefault(closest(v[p], book), []).append(v[p])
            for e, group in members.items():
                book[e] = [sum(xs) // len(group) for xs in zip(*group)]
    out = []
    for i, label, v in vectors:
        code = [closest(v[p], books[p]) for p in range(parts)]
        out.append((i, label, bytes(code).hex(), sum(distance(v[p], books[p][c]) for p, c in enumerate(code))))
    flat = ",".join(str(x) for book in books for entry in book for x in entry)
    return out, hashlib.sha256(flat.encode()).hexdigest()


def check(spark, rows, odd=(), **settings):
    data = spark.createDataFrame([(*r, "x") for r in [*rows, *odd]], "vec_id long, embedding array<double>, label int, code string")
    got = codes.encoded_vectors(data.repartition(3), **settings)
    want, digest = plain(rows, settings.get("parts", 16), settings.get("entries", 64), settings.get("rounds", 2))
    found = got.collect()
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted((tuple(r)[:4] for r in found), key=key) == sorted(want, key=key)
    assert {r.codebooks_sha256 for r in found} == {digest}
    return got


def test_equals_plain_rounds(spark):
    random.seed(5)
    rows = [(i, [random.gauss(0, 0.2) for _ in range(32)], i % 3 or None) for i in range(700)]
    rows += [(1000 + i, rows[3][1], 1) for i in range(200)]  # equal vectors
    rows += [(2000 + i, [random.choice([0.0, 0.01, -0.5]) for _ in range(32)], 2) for i in range(200)]  # many ties
    rows += [(7, rows[7][1], 1), (None, rows[9][1], 1), (5000, [9e4] * 32, 4)]
    odd = [(1, None, 1), (2, [], 1), (3, [None] * 32, 1), (4, [math.nan] * 32, 1), (5, [math.inf] * 32, 1), (9000, [0.5] * 7, 1)]
    got = check(spark, rows, odd, parts=8)
    totals = {}
    for r in got.collect():
        totals[r.label] = totals.get(r.label, 0) + r.error
    summed = codes.with_label_errors(got).collect()
    assert len(summed) == len(rows) and all(r.label_error == totals[r.label] for r in summed)


def test_few_vectors_and_none(spark):
    rows = [(i, [0.1 * i, -0.2, 0.3, i * i / 7], None) for i in range(5)]
    check(spark, rows, parts=2, rounds=1)
    empty = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    assert codes.with_label_errors(codes.encoded_vectors(empty)).count() == 0


def test_whole_boxes_go_to_one_entry():
    rng = np.random.default_rng(2)
    points = np.concatenate([rng.integers(0, 50, (400, 4)), rng.integers(900, 950, (400, 4))])
    entries = np.array([[25] * 4, [925] * 4, [5000] * 4, [6000] * 4])
    start, stop, entry = codes.nearest_entries(points, codes.Boxes(points, codes.LEAF), entries)
    assert len(start) <= 4 and [(stop - start)[entry == e].sum() for e in range(4)] == [400, 400, 0, 0]
