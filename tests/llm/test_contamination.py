"""Copied benchmark items are found, with new numbers and names too; other texts are left alone."""

import time

from pyspark.sql import functions as F

from wordimpact.llm import contamination

ITEM = "A train leaves with Maria at 40 km per hour and returns at 40 km after 3 hours, how far did she go?"
COLUMNS = "doc_id long, text string, item_id long"


def test_reworded_items(spark):
    items = [(1, ITEM), (2, "Short question about rivers?"), (3, None), (4, ""), (5, "1 2 3 4"), (1, ITEM)]
    changed = ITEM.replace("40", "65").replace("Maria", "Ahmed").replace("3 hours", "7 minutes")
    texts = {
        1: f"some words before. {ITEM} And more.",
        2: f"xx {changed} yy",
        3: f"xx {ITEM.replace('40', '65', 1)} yy",  # one of two equal numbers changed: another question
        4: "intro SHORT question, about rivers! end",
        5: "1 2 3 4 5 6 7 8 9",
        6: None,
        7: "",
        8: "A train leaves with many people on board every day",
        9: "word " * 20_000 + ITEM,
        10: ITEM,
        11: ITEM.split("with ")[1],
    }
    docs = spark.createDataFrame([(*r, 0) for r in texts.items()] + [(1, texts[1], 0), (None, ITEM, 0)], COLUMNS)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = sorted((r.doc_id, r.item_id) for r in contamination.contaminated(docs, benchmark).collect())
    assert got == [(1, 1), (2, 1), (4, 2), (9, 1), (10, 1), (11, 1)]
    clean = contamination.without_benchmark(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {None, 3, 5, 6, 7, 8}
    assert contamination.contaminated(docs, benchmark.limit(0)).count() == 0
    assert contamination.contaminated(docs.limit(0), benchmark).count() == 0


def test_slots_are_compared_where_words_match(spark):
    fruit = "Ann puts 3 apples and 5 pears into a basket and carries all of them home, how many fruits are there?"
    numbered = ITEM.replace("40", "65")
    texts = {
        1: ITEM.replace("returns", "then returns"),
        2: ITEM.replace("and returns", "returns"),
        3: fruit.replace("3", "4").replace("5", "4"),  # different values may become equal
        4: f"{ITEM} {numbered}",  # each copy has numbers of its own
        5: ITEM.replace("40", "65", 1) + " " + ITEM.replace("40", "65", 1),
    }
    docs = spark.createDataFrame([(*r, 0) for r in texts.items()], COLUMNS)
    benchmark = spark.createDataFrame([(1, ITEM), (2, fruit)], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id) for r in contamination.contaminated(docs, benchmark).collect())
    assert got == [(1, 1), (2, 1), (3, 2), (4, 1)]


def test_names_at_the_start_of_sentences(spark):
    item = "Weng earns 12 dollars an hour. Weng works 5 days a week."
    texts = {
        1: item.replace("Weng", "Maria"),
        2: item.replace("Weng", "Maria", 1).replace("Weng", "Omar"),  # two people instead of one: another question
        3: f"We know that {item.replace('Weng', 'Omar')}",
        4: "Explain tides. Learn how plants grow.",
    }
    docs = spark.createDataFrame([(*r, 0) for r in texts.items()], COLUMNS)
    benchmark = spark.createDataFrame([(1, item), (2, "Explain how plants grow.")], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id) for r in contamination.contaminated(docs, benchmark).collect())
    assert got == [(1, 1), (3, 1)]


def test_windows_are_hashed_in_time_that_grows_with_the_text(spark):
    words = [f"w{i % 50_000}" for i in range(100_000)]
    texts = spark.createDataFrame([(1, words), (2, words[:8]), (3, words[:7]), (4, [])], "doc_id long, words array<string>")
    start = time.monotonic()
    rows = contamination.windows(texts, ["doc_id"], [8], {"words": []}).groupBy("doc_id").agg(F.count("*"), F.count_distinct("h")).collect()
    assert sorted(map(tuple, rows)) == [(1, 99_993, 50_000), (2, 1, 1)]
    assert time.monotonic() - start < 30
