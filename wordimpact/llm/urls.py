"""Allow and block rules for URLs, by host and path.

A rule fits its host and all subdomains when the URL's path starts with the
rule's path, and the longest fitting rule decides.  Written with the host's
labels reversed, ``www.example.com`` + ``/en/`` becomes
``com.example.www`` + ``/`` + ``/en/``; everything a rule fits at one host
then lies between two neighbouring keys.  Each URL looks for rules at its
host and at every parent domain.  Rules and URLs of a domain are sorted
together and swept once: a running count gives how many rules are open, and
the rule opened last at that depth is the innermost one, as on a stack.

A domain can hold most of all URLs, so its URLs are dealt over ``splits``
groups, each with its own copy of the domain's rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordimpact.sources.tables import read_table

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Rules for the crawl's pages: commercial sites pass except the example sites' English pages.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def domain(host: Column) -> Column:
    """A host with its labels reversed."""
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", splits: int = 32) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``.

    ``rules`` has ``host, path, verdict``.  ``rule`` is the deciding rule's
    host and path, null where none fits; then ``default`` decides.  Of rules
    given twice, the smaller verdict counts (``allow`` before ``block``).  A
    null URL has an empty host and path.  Columns of ``pages`` with these
    four names are replaced; repeated rows stay.
    """
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    rules = rules.select(F.translate("host", CAPITALS, SMALL).alias("host"), "path", "verdict").dropna()
    rules = rules.groupBy("host", "path").agg(F.min("verdict").alias("verdict"))

    key = F.concat("domain", F.lit("/"), "path").cast("binary")
    rules = rules.withColumn("domain", domain(F.col("host"))).select(
        "domain",
        F.explode(F.sequence(F.lit(0), F.lit(splits - 1))).alias("split"),
        key.alias("key"),
        F.struct(F.length(F.concat("host", "path")).alias("length"), F.concat("host", "path").alias("rule"), "verdict").alias("opened"),
    )
    # A byte that no text holds ends the range of keys that a rule begins.
    opens = rules.withColumns({"step": F.lit(1), "url_host": F.lit(None).cast("string"), "url_path": F.lit(None).cast("string")})
    closes = opens.withColumns({"key": F.concat("key", F.lit(b"\xff")), "step": F.lit(-1), "opened": F.lit(None).cast(rules.schema["opened"].dataType)})

    labels = F.reverse(F.split("host", r"\."))
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, 1, n), "."))
    urls = pages.select("host", "path").distinct().withColumn("domain", F.explode(parents))
    urls = urls.join(rules.select("domain").distinct(), "domain", "left_semi").select(
        "domain",
        F.pmod(F.xxhash64("host", "path"), F.lit(splits)).cast("int").alias("split"),
        key.alias("key"),
        F.lit(None).cast(rules.schema["opened"].dataType).alias("opened"),
        F.lit(0).alias("step"),
        F.col("host").alias("url_host"),
        F.col("path").alias("url_path"),
    )
    so_far = lambda *by: Window.partitionBy(*by).orderBy("key", F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    swept = opens.unionByName(closes).unionByName(urls).withColumn("depth", F.sum("step").over(so_far("domain", "split")))
    swept = swept.withColumn("best", F.last("opened", ignorenulls=True).over(so_far("domain", "split", "depth")))
    found = swept.where((F.col("step") == 0) & (F.col("depth") > 0)).groupBy("url_host", "url_path").agg(F.max("best").alias("best"))

    fits = (pages["host"] == found["url_host"]) & (pages["path"] == found["url_path"])
    judged = pages.join(found, fits, "left")
    return judged.select(*pages.columns, F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def judged_pages_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL judged by the crawl's rules."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")
