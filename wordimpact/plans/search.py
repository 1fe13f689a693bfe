"""Searching declarations by plain words, best matches first.

An inverted index lists, for every word, the declarations that use it, how
often, and how long their texts are.  It is stored in folders by a hash of
the word, so a search reads only the folders of its own words.  A word
weighs more the fewer declarations use it, and less in long texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordimpact.functions.udf import nfd
from wordimpact.operators.rank import top_k
from wordimpact.plans.feeds import GENERATION
from wordimpact.plans.versions import latest_versions
from wordimpact.sinks.zones import work_dir, write_parquet

#: Folders of an index.
FOLDERS = 64

#: How soon more occurrences of a word stop counting, and how much the text's length matters.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def search_words(text: str | Column) -> Column:
    """Runs of letters and digits, without accents and in lower case."""
    plain = F.lower(F.regexp_replace(nfd(text), r"\p{M}", ""))
    return F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))


def folder(word: str) -> Column:
    return F.pmod(F.crc32(word), F.lit(FOLDERS)).cast("int")


def word_uses(words: Column) -> Column:
    """Each different word of a sorted array with how often it stands there: ``word, uses``."""
    places = F.when(F.size(words) > 0, F.sequence(F.lit(0), F.size(words) - 1))
    starts = F.filter(places, lambda i: (i == 0) | (F.get(words, i) != F.get(words, i - 1)))
    ends = F.concat(F.slice(starts, F.lit(2), F.size(starts)), F.array(F.size(words)))
    return F.zip_with(starts, ends, lambda i, end: F.struct(F.get(words, i).alias("word"), (end - i).alias("uses")))


def write_index(texts: DataFrame, path: str) -> None:
    """Index ``iddeclaracao, text`` below ``path``; one row per id is expected.

    A text's words are counted where it is read, and only sent once, to their
    folder.  ``first`` marks one word of each declaration.
    """
    words = texts.select("iddeclaracao", F.sort_array(search_words("text")).alias("words"))
    uses = words.select("iddeclaracao", F.size("words").alias("length"), F.posexplode(word_uses(F.col("words"))).alias("at", "x"))
    uses = uses.select("x.word", "iddeclaracao", F.col("x.uses").cast("long").alias("uses"), "length", (F.col("at") == 0).alias("first"))
    uses = uses.withColumn("folder", folder("word")).repartition("folder", F.pmod("iddeclaracao", F.lit(16))).sortWithinPartitions("folder", "word")
    write_parquet(uses, f"{path}/words", partition_by=["folder"])
    declarations = texts.sparkSession.read.parquet(f"{path}/words").where("first")
    write_parquet(declarations.agg(F.count("*").alias("declarations"), F.avg("length").alias("mean_length")), f"{path}/totals")


def search(spark: SparkSession, path: str, queries: Sequence[str], k: int = 20) -> DataFrame:
    """The ``k`` best declarations of an index for each query: ``query, position, iddeclaracao, score``."""
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    asked = asked.select("query", F.explode(F.array_distinct(search_words("query"))).alias("word")).withColumn("folder", folder("word"))
    wanted = asked.select("word", "folder").distinct().collect()
    totals = spark.read.parquet(f"{path}/totals").first()
    uses = spark.read.parquet(f"{path}/words").where(F.col("folder").isin([r.folder for r in wanted]) & F.col("word").isin([r.word for r in wanted]))
    spread = uses.groupBy("word").agg(F.count("*").alias("n"))
    rarity = F.log(1 + (totals.declarations - F.col("n") + 0.5) / (F.col("n") + 0.5))
    length = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(totals.mean_length)
    weight = rarity * (SATURATION + 1) * F.col("uses") / (F.col("uses") + SATURATION * length)
    found = uses.join(spread, "word").join(asked.drop("folder"), "word").groupBy("query", "iddeclaracao").agg(F.round(F.sum(weight), 6).alias("score"))
    return top_k(found, ["query"], [F.desc("score"), F.col("iddeclaracao")], k, "position").select("query", "position", "iddeclaracao", "score")


#: Searches that the job answers.
EXAMPLE_QUERIES = ("óleo usado", "lodo contaminado", "lampada fluorescente", "BATERIA chumbo")


def declaration_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best generator declarations, in their latest version, for a few searches."""
    latest = latest_versions(GENERATION.read(spark, data_dir).select("iddeclaracao", "datacadastro", "detalhe", "tiporesiduo"))
    blank = F.lit("")
    path = work_dir(spark, "declaration-index")
    write_index(latest.select("iddeclaracao", F.concat(F.coalesce("detalhe", blank), F.lit(" "), F.coalesce("tiporesiduo", blank)).alias("text")), path)
    return search(spark, path, EXAMPLE_QUERIES)


DECLARATION_SEARCH_SQL = r"""
WITH latest AS (
  SELECT iddeclaracao, arg_max(coalesce(detalhe, '') || ' ' || coalesce(tiporesiduo, ''), datacadastro) AS text FROM waste_generation GROUP BY ALL),
words AS (SELECT iddeclaracao, regexp_extract_all(lower(strip_accents(text)), '[\p{L}\p{Nd}]+') AS w FROM latest),
totals AS (SELECT count(*) AS n_all, avg(len(w)) AS mean_length FROM words WHERE len(w) > 0),
uses AS (SELECT iddeclaracao, word, count(*) AS f, any_value(length) AS length FROM (SELECT iddeclaracao, unnest(w) AS word, len(w) AS length FROM words) GROUP BY ALL),
asked AS (
  SELECT DISTINCT query, unnest(regexp_extract_all(lower(strip_accents(query)), '[\p{L}\p{Nd}]+')) AS word
  FROM (VALUES ('óleo usado'), ('lodo contaminado'), ('lampada fluorescente'), ('BATERIA chumbo')) q(query)),
spread AS (SELECT word, count(*) AS n FROM uses GROUP BY ALL),
scored AS (
  SELECT a.query, u.iddeclaracao, round(sum(ln(1 + (n_all - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean_length)), 6) AS score
  FROM asked a JOIN uses u USING (word) JOIN spread USING (word), totals GROUP BY ALL)
SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY score DESC, iddeclaracao) AS INTEGER) AS position, iddeclaracao, score
FROM scored QUALIFY position <= 20"""
