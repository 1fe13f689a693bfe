"""Held-out texts are graded right; grades follow the number of rude words.  All texts are made up for the tests."""

import random

from wordimpact.llm import toxicity

RUDE = ["blorp", "snarg", "fleep"]


def made_up(n, seed):
    random.seed(seed)
    rows = []
    for i in range(n):
        words, bad = [f"w{chr(97 + random.randrange(26))}{chr(97 + random.randrange(26))}" for _ in range(random.choice([5, 60, 900]))], i % 5 == 0
        words += random.choices(RUDE, k=random.randint(2, 12)) if bad else []
        random.shuffle(words)
        rows.append((i, " ".join(words), int(bad)))
    return rows


def test_held_out_texts(spark):
    rows, new = made_up(1500, 6), made_up(600, 7)
    docs = spark.createDataFrame([r[:2] for r in rows] + [(9000 + i, "copied harmful words " + "zz " * i) for i in range(40)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(9000 + i, 1) for i in range(40)] + [(1, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train_on_labels(docs, labels)
    assert list(model.thresholds) == sorted(model.thresholds) and len(model.thresholds) == 3
    wrong = [t for _, t, bad in new if (model.severity(t) >= toxicity.REJECTED_FROM) != bool(bad)]
    assert len(wrong) <= 6
    assert model.severity("Blorp! blorp") < model.severity("blorp " * 4 + "SNARG " * 6)
    odd = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "blorp snarg fleep blorp", 5), (3, "blorp snarg fleep blorp", 5), (None, "fine", 5)], "doc_id long, text string, severity int")
    assert sorted((r.doc_id or 0) for r in toxicity.without_toxic(odd.unionByName(docs, True), labels).where("severity = 5").collect()) == [0, 1, 2]
    assert not any(r.toxic for r in toxicity.graded_documents(odd, labels.limit(0)).collect())
    assert toxicity.graded_documents(docs.limit(0), labels).count() == 0


def test_row_order_does_not_matter(spark):
    rows, new = made_up(1500, 6), made_up(200, 8)
    models = []
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
        models.append(toxicity.train_on_labels(docs, spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")))
    assert models[0] == models[1] == models[2]
    assert all((models[0].severity(t) >= toxicity.REJECTED_FROM) == bool(bad) for _, t, bad in new)
