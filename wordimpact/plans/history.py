"""What was declared when: totals as they stood at every year-end, and years that companies left out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordimpact.functions.classify import HAZARD_LABELS
from wordimpact.functions.numeric import strip_space
from wordimpact.functions.timeutil import utc_year
from wordimpact.operators.infer import DECIMAL_TEXT
from wordimpact.plans.feeds import GENERATION

# Unit labels in lower case, with the common unit they are counted in and how much of it they stand for.
COMMON_UNITS = {
    "kilogramas": ("kg", 1),
    "tonelada": ("kg", 1000),
    "litro": ("L", 1),
    "litro (l)": ("L", 1),
    "metro cúbico": ("L", 1000),
    "unidade": ("un", 1),
}


def declared_amount(quantity: str | Column) -> Column:
    """A quantity as typed, with a comma or a dot as decimal mark; NULL if it is no number."""
    text = strip_space(quantity)
    text = F.when(F.contains(text, F.lit(",")), F.translate(F.translate(text, ".", ""), ",", ".")).otherwise(text)
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def total_history(declarations: DataFrame) -> DataFrame:
    """Totals per reference year, unit and hazard as they stood at the end of each calendar year.

    Each version of a declaration counts from the year it came in until the
    year before the next one.  Versions are added up by these spans first, so
    only a few sums are spread over the years, however many versions there are.
    """
    versions = declarations.dropDuplicates(["iddeclaracao", "datacadastro"]).withColumn("since", utc_year("datacadastro"))
    newest = declarations.select(utc_year(F.max("datacadastro"))).first()[0]
    following = F.lead("since").over(Window.partitionBy("iddeclaracao").orderBy("datacadastro"))
    unit = strip_space(F.lower("unidade"))
    pick = lambda i: F.coalesce(*[F.when(unit == label, F.lit(common[i])) for label, common in COMMON_UNITS.items()])
    hazard = F.when(F.col("classificacaoresiduo").isin([label for label, _ in HAZARD_LABELS]), F.col("classificacaoresiduo"))
    amount = declared_amount("quantidadegerada")
    spans = versions.select("since", (F.coalesce(following, F.lit(newest) + 1) - 1).alias("until"), "anogeracao", pick(0).alias("unit"), hazard.alias("hazard"), amount.alias("amount"), pick(1).alias("factor"))
    spans = spans.where("since <= until").groupBy("since", "until", "anogeracao", "unit", "hazard")
    spans = spans.agg(F.count("*").alias("n"), F.count_if(F.col("amount").isNull()).alias("unread"), F.sum(F.col("amount") * F.col("factor")).alias("amount"))
    years = spans.withColumn("as_of", F.explode(F.sequence("since", "until"))).groupBy("as_of", "anogeracao", "unit", "hazard")
    totals = years.agg(F.sum("n").alias("declarations"), F.sum("unread").alias("unreadable"), F.sum("amount").alias("total"))
    return totals.withColumn("total", F.when(F.col("unit").isNotNull(), F.coalesce("total", F.lit(0.0))))


def published_total_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's generated waste as reported at every later year-end."""
    return total_history(GENERATION.read(spark, data_dir))


PUBLISHED_TOTAL_HISTORY_SQL = r"""
WITH years AS (SELECT unnest(generate_series(min(year(datacadastro)), max(year(datacadastro)))) AS as_of FROM waste_generation),
standing AS (
  SELECT y.as_of, g.iddeclaracao, max(g.datacadastro) AS datacadastro
  FROM years y JOIN waste_generation g ON year(g.datacadastro) <= y.as_of GROUP BY ALL),
read AS (
  SELECT DISTINCT s.as_of, s.iddeclaracao, g.anogeracao, lower(trim(g.unidade)) AS label,
    CASE WHEN g.classificacaoresiduo IN ('Perigoso', 'Não Perigoso') THEN g.classificacaoresiduo END AS hazard,
    CASE WHEN contains(g.quantidadegerada, ',') THEN replace(replace(trim(g.quantidadegerada), '.', ''), ',', '.') ELSE trim(g.quantidadegerada) END AS t
  FROM standing s JOIN waste_generation g USING (iddeclaracao, datacadastro)),
amounts AS (
  SELECT *, CASE WHEN label IN ('kilogramas', 'tonelada') THEN 'kg' WHEN label IN ('litro', 'litro (l)', 'metro cúbico') THEN 'L' WHEN label = 'unidade' THEN 'un' END AS unit,
    CASE WHEN label IN ('tonelada', 'metro cúbico') THEN 1000 ELSE 1 END AS factor,
    CASE WHEN regexp_matches(t, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(t AS DOUBLE) END AS amount
  FROM read)
SELECT CAST(as_of AS INTEGER) AS as_of, anogeracao, unit, hazard, count(*) AS declarations, count(*) - count(amount) AS unreadable,
  CASE WHEN unit IS NOT NULL THEN coalesce(sum(amount * factor), 0) END AS total
FROM amounts GROUP BY as_of, anogeracao, unit, hazard"""


def missing_years(declarations: DataFrame) -> DataFrame:
    """Runs of years that companies did not declare, after their first year and up to the newest of all."""
    company = F.regexp_replace("cnpjgerador", "[^0-9]", "")
    rows = declarations.select(company.alias("company"), F.col("anogeracao").alias("year"), "iddeclaracao").where("company <> '' AND year IS NOT NULL")
    newest = declarations.agg(F.max("anogeracao")).first()[0]
    declared = rows.groupBy("company", "year").agg(F.countDistinct("iddeclaracao").alias("declarations_before"))
    following = F.lead("year").over(Window.partitionBy("company").orderBy("year"))
    gaps = declared.select("company", (F.col("year") + 1).alias("gap_start"), (F.coalesce(following, F.lit(newest) + 1) - 1).alias("gap_end"), "declarations_before")
    return gaps.where("gap_start <= gap_end").select(
        "company", "gap_start", "gap_end", (F.col("gap_end") - F.col("gap_start") + 1).alias("years"), (F.col("gap_end") == newest).alias("still_open"), "declarations_before"
    )


def declaration_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies that stopped declaring or skipped years."""
    return missing_years(GENERATION.read(spark, data_dir))


DECLARATION_GAPS_SQL = r"""
WITH d AS (
  SELECT regexp_replace(cnpjgerador, '[^0-9]', '', 'g') AS company, anogeracao AS year, count(DISTINCT iddeclaracao) AS n
  FROM waste_generation WHERE anogeracao IS NOT NULL AND regexp_matches(cnpjgerador, '[0-9]') GROUP BY ALL),
newest AS (SELECT max(anogeracao) AS y FROM waste_generation),
missing AS (
  SELECT f.company, u.year FROM (SELECT company, min(year) AS first FROM d GROUP BY ALL) f, newest, unnest(generate_series(f.first, newest.y)) u(year)
  WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.company = f.company AND d.year = u.year)),
runs AS (SELECT company, year, year - row_number() OVER (PARTITION BY company ORDER BY year) AS run FROM missing)
SELECT g.company, gap_start, gap_end, years, gap_end = y AS still_open, d.n AS declarations_before
FROM (SELECT company, min(year) AS gap_start, max(year) AS gap_end, count(*) AS years FROM runs GROUP BY company, run) g
JOIN d ON d.company = g.company AND d.year = g.gap_start - 1, newest"""
