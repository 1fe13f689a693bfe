"""Documents that give away benchmark items, reworded by other numbers or names or not.

A question copied with new numbers, names or units keeps its wording.  So
texts become templates: numbers, names and units turn into typed slots, all
other words stay, in lower case.  Windows of a document's template are
joined by hash with those of the items.  A document holds an item when at
least half of the item's windows are found in places whose slots agree:
where the item repeats a value, the document repeats its own.  Slots are
compared only inside the windows found, so words put in or left out between
them do no harm.

A capital at the start of a sentence may belong to a name or not.  So each
text has two templates, one with such words as words and one with them as
names, and an item is held when one of its own two is.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordimpact.llm.tables import kept
from wordimpact.sources.tables import read_table

#: Measures that count as a slot when they follow a number.
UNITS = (
    "mm cm m km g kg t mg l ml inch inches foot feet yard yards mile miles ounce ounces pound pounds ton tons "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "dollar dollars euro euros cent cents percent degree degrees watt watts volt volts"
).split()

NUMBER, NAME, UNIT = "#number", "#name", "#unit"

#: Words of a window; shorter items are compared whole.
WINDOW = 8

#: Share of an item's windows that a document must hold.
LEAST_SHARE = 0.5

#: Other words that a window needs before the start of a sentence counts as a name in it; "Explain #name" would be found everywhere.
LEAST_WORDS = 4


def marked_words(text: Column) -> Column:
    """Words and numbers of a text.

    Words with a capital inside a sentence get a ``#`` in front, others with
    a capital a ``^`` unless they are common words such as "The".
    """
    common = "|".join(w.capitalize() for w in StopWordsRemover.loadDefaultStopWords("english") if w.isalpha())
    text = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?<=[\p{L}\p{N},;] )(?=\p{Lu}\p{Ll})", "#")
    text = F.regexp_replace(text, rf"(?<![\p{{L}}\p{{M}}\p{{N}}#])(?=\p{{Lu}}\p{{Ll}})(?!(?:{common})(?![\p{{L}}\p{{M}}]))", "^")
    return F.regexp_extract_all(text, F.lit(r"(?:#|\^(?=\p{Lu}\p{Ll}))?[\p{L}\p{M}]+|\p{N}+(?:[.,]\p{N}+)*"), F.lit(0))


def template(words: Column) -> Column:
    """Marked words with numbers, names and units as slots; those marked ``^`` keep their mark."""
    number = lambda x: F.substring(x, 1, 1).between("0", "9")

    def slot(x: Column, i: Column) -> Column:
        measured = F.lower(x).isin(UNITS) & (i > 0) & F.coalesce(number(F.get(words, i - 1)), F.lit(False))
        return F.when(x.startswith("#"), F.lit(NAME)).when(number(x), F.lit(NUMBER)).when(measured, F.lit(UNIT)).otherwise(F.lower(x))

    return F.transform(words, slot)


def both_templates(texts: DataFrame) -> DataFrame:
    """A column ``raw`` of marked words gets ``words`` and ``named``, its templates without and with names at the start of sentences, and ``starts``, where they differ."""
    texts = texts.withColumn("_marked", template(F.col("raw"))).withColumn("starts", F.transform("_marked", lambda x: x.startswith("^")))
    words = F.transform("_marked", lambda x: F.when(x.startswith("^"), F.substr(x, F.lit(2))).otherwise(x))
    named = F.transform("_marked", lambda x: F.when(x.startswith("^"), F.lit(NAME)).otherwise(x))
    return texts.withColumn("words", words).withColumn("named", named).drop("_marked")


def with_window_hashes(texts: DataFrame, name: str, size: int) -> DataFrame:
    """A column ``name_hashes``: a hash of every window of ``size`` words of the array ``name``.

    Two overlapping windows together make a longer one, so the work grows
    with the text and hardly with the window.
    """
    out, covered = f"{name}_hashes", 1
    texts = texts.withColumn(out, F.transform(name, lambda x: F.xxhash64(x)))
    while covered < size:
        step = min(covered, size - covered)
        left = F.greatest(F.size(out) - step, F.lit(0))
        texts = texts.withColumn(out, F.zip_with(F.slice(out, 1, left), F.slice(out, step + 1, left), lambda x, y: F.xxhash64(x, y)))
        covered += step
    return texts


def windows(texts: DataFrame, keys: list[str], sizes: list[int], templates: dict[str, list[str]]) -> DataFrame:
    """``keys, size, at, h``: every window of the templates, as a hash.

    Other arrays listed for a template are cut alike.  Of ``named``, only
    windows that differ from those of ``words`` are given.
    """

    def cut(name: str) -> Column:
        hashes = F.transform(f"{name}_hashes", lambda h, i: F.struct((i + 1).alias("at"), h.alias("h")))
        if name == "named":
            hashes = F.filter(hashes, lambda x: x["h"] != F.get("words_hashes", x["at"] - 1))
        if not templates[name]:
            return hashes
        part = lambda x: [F.slice(column, x["at"], size).alias(f"part{k}") for k, column in enumerate(templates[name])]
        return F.transform(hashes, lambda x: F.struct(x["at"], x["h"], *part(x)))

    parts = []
    for size in sizes:
        hashed = texts
        for name in templates:
            hashed = with_window_hashes(hashed, name, size)
        parts.append(hashed.select(*keys, F.lit(size).alias("size"), F.explode(F.concat(*map(cut, templates))).alias("x")).select(*keys, "size", "x.*"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def slot_values(raw: Column, words: Column) -> Column:
    """What fills each slot of a template, in lower case; null for other words."""
    return F.zip_with(raw, words, lambda x, form: F.when(form.startswith("#"), F.lower(F.ltrim(x, F.lit("#^")))))


def agreeing(hits: DataFrame) -> DataFrame:
    """Those of the windows found that lie in places whose slots agree.

    ``hits`` has ``doc_id, item_id, form, at, item_at, h`` and the slots' values on
    both sides, ``asked`` and ``given``.  A window that stands several times
    in the item counts where most others have the same distance.  A place
    goes on while the item's windows follow in their order, so each copy in
    a document is judged by itself.
    """
    pair = ["doc_id", "item_id", "form"]
    line = Window.partitionBy(*pair, F.col("at") - F.col("item_at"))
    best = Window.partitionBy(*pair, "at").orderBy(F.desc("beside"), "item_at")
    order = Window.partitionBy(*pair).orderBy("at")
    one = hits.withColumn("beside", F.count("*").over(line)).withColumn("rank", F.row_number().over(best)).where("rank = 1")
    back = F.coalesce((F.col("item_at") <= F.lag("item_at").over(order)).cast("int"), F.lit(0))
    one = one.withColumn("back", back).withColumn("place", F.sum("back").over(order))
    values = one.select(*pair, "place", F.explode(F.arrays_zip("asked", "given")).alias("x")).where("x.asked is not null")
    unlike = values.groupBy(*pair, "place", "x.asked").agg(F.min("x.given").alias("a"), F.max("x.given").alias("b")).where("a != b")
    return one.join(unlike.select(*pair, "place").distinct(), [*pair, "place"], "left_anti")


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, share`` for every document that holds a benchmark item.

    ``share`` is the part of the item's windows found.  Null and empty
    texts, and items made of slots only, match nothing; an item or document
    given several times gives one row per pair of ids; rows without an id
    are left out.
    """
    items = both_templates(benchmark.select("item_id", marked_words(F.col("text")).alias("raw")).dropna().distinct())
    items = items.where(F.exists("words", lambda x: ~x.startswith("#")))
    second = items.where(F.array_contains("starts", True)).withColumn("words", F.col("named")).withColumn("form", F.lit(2))
    items = items.withColumn("form", F.lit(1)).withColumn("starts", F.transform("starts", lambda x: F.lit(False))).unionByName(second)
    items = kept(items.select("item_id", "form", "words", "starts", slot_values(F.col("raw"), F.col("words")).alias("values")), "benchmark-items")
    sizes = [r[0] for r in items.select(F.least(F.size("words"), F.lit(WINDOW))).distinct().collect()]  # at most WINDOW numbers
    if not sizes:
        sizes = [WINDOW]
    item = ["item_id", "form"]
    own = items.select(*item, F.least(F.size("words"), F.lit(WINDOW)).alias("size")).distinct()
    cut = windows(items, item, sizes, {"words": ["words", "starts", "values"]}).join(own, [*item, "size"])
    telling = ~F.array_contains("part1", True) | (F.size(F.filter("part0", lambda x: ~x.startswith("#"))) >= LEAST_WORDS)
    cut = kept(cut.select(*item, "size", F.col("at").alias("item_at"), "h", F.col("part2").alias("asked"), telling.alias("telling")), "benchmark-windows")
    totals = cut.groupBy(*item).agg(F.countDistinct("h").alias("total"))
    cut = cut.where("telling").drop("telling")
    searched = kept(cut.select(*item, "size", "h").distinct(), "benchmark-hashes")

    def shares(hits: DataFrame) -> DataFrame:
        found = hits.groupBy("doc_id", *item).agg(F.count_distinct("h").alias("found")).join(totals, item)
        return found.withColumn("share", F.col("found") / F.col("total")).where(F.col("share") >= LEAST_SHARE).select("doc_id", *item, "share")

    def marked(texts: DataFrame) -> DataFrame:
        return both_templates(texts.select("doc_id", marked_words(F.col("text")).alias("raw")))

    texts = marked(documents.where("doc_id is not null"))
    shared = kept(shares(windows(texts, ["doc_id"], sizes, {"words": [], "named": []}).join(searched, ["size", "h"])), "shared-items")

    filled = items.where(F.exists("values", lambda x: x.isNotNull())).select(*item).distinct()
    judged = shared.join(filled, item, "left_semi").select("doc_id", *item)
    there = marked(documents.join(judged.select("doc_id").distinct(), "doc_id", "left_semi"))  # only these are cut into words again
    there = there.withColumn("inside", slot_values(F.col("raw"), F.col("words"))).withColumn("all", slot_values(F.col("raw"), F.col("named")))
    given = windows(there, ["doc_id"], sizes, {"words": ["inside"], "named": ["all"]}).withColumnRenamed("part0", "given")
    agreed = shares(agreeing(given.join(cut, ["size", "h"]).join(judged, ["doc_id", *item], "left_semi")))
    held = shared.join(filled, item, "left_anti").select("doc_id", *item, "share").unionByName(agreed)
    return held.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    return documents.join(contaminated(documents, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(documents.columns)


def contaminated_documents_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold a benchmark item."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
