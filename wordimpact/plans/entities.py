"""Companies as entities and as a network.

* ``company_entity_resolution`` links every company id to the normalized
  names declared with it in all four feeds; ids and names that are
  connected form one entity.
* ``flow_network_rank`` ranks companies by PageRank in the network of
  waste handed from producers to disposal operators.

Names are normalized once per distinct (id, name) pair, after a grouped
count, so the Python normalization cost follows the number of spellings,
not rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordimpact.functions.names import norm_name
from wordimpact.operators.graph import connected_components, weighted_pagerank
from wordimpact.plans.feeds import ALL_FEEDS, DISPOSAL, GENERATION

ID_PREFIX, NAME_PREFIX = "id:", "name:"


def id_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``(company_id, norm)`` pairs from every feed; ``norm`` NULL where the name is."""
    parts = [
        f.read(spark, data_dir).select(F.col(f.company).alias("company_id"), F.col(f.company_name).alias("name")).distinct()
        for f in ALL_FEEDS
    ]
    pairs = reduce(lambda a, b: a.unionByName(b), parts).distinct()
    return pairs.select("company_id", norm_name("name").alias("norm")).distinct()


def resolve_entities(pairs: DataFrame) -> DataFrame:
    """Connected components of the id-name graph: ``company_id, entity, ids, names``.

    ``entity`` is the smallest id of the component in binary string order.
    """
    ids = pairs.select(F.concat(F.lit(ID_PREFIX), "company_id").alias("node"), F.col("company_id").alias("seed")).distinct()
    names = pairs.where(F.col("norm").isNotNull()).select(
        F.concat(F.lit(NAME_PREFIX), "norm").alias("node"), F.lit(None).cast("string").alias("seed")
    ).distinct()
    edges = pairs.where(F.col("norm").isNotNull()).select(
        F.concat(F.lit(ID_PREFIX), "company_id").alias("src"), F.concat(F.lit(NAME_PREFIX), "norm").alias("dst")
    ).distinct()
    labels = connected_components(ids.unionByName(names), edges)
    is_id = F.col("node").startswith(ID_PREFIX)
    sizes = labels.groupBy("label").agg(F.count_if(is_id).alias("ids"), F.count_if(~is_id).alias("names"))
    return (
        labels.where(is_id)
        .join(sizes, "label")
        .select(
            F.substring(F.col("node"), len(ID_PREFIX) + 1, 1 << 30).alias("company_id"),
            F.col("label").alias("entity"),
            "ids",
            "names",
        )
    )


def company_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company ids grouped into entities through the names declared with them."""
    return resolve_entities(id_name_pairs(spark, data_dir))


def flow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer -> disposal operator edges with the number of declarations: ``src, dst, w``."""
    df = DISPOSAL.read(spark, data_dir)
    pairs = df.where(F.col("razaoSocialGeradorResiduo").isNotNull() & F.col("razaoSocialDestinador").isNotNull()).groupBy(
        "razaoSocialGeradorResiduo", "razaoSocialDestinador"
    ).agg(F.count(F.lit(1)).alias("w"))
    return pairs.select(
        norm_name("razaoSocialGeradorResiduo").alias("src"), norm_name("razaoSocialDestinador").alias("dst"), "w"
    )


def flow_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of companies in the producer-to-disposal network, with their flow weights."""
    ranked = weighted_pagerank(flow_edges(spark, data_dir))
    return ranked.select(F.col("node").alias("name"), "rank", "out_weight", "in_weight")


def entity_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated quantity per resolved company entity, year and class.

    Declarations are first summed per company id, year and class (partial
    sums before the shuffle, so the busiest id costs one row per task), and
    only that aggregate is joined to the entity of each id.
    """
    df = GENERATION.read(spark, data_dir)
    per_id = df.groupBy(F.col("cnpjgerador").alias("company_id"), "anogeracao", GENERATION.tipo().alias("tipo")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(GENERATION.weight()).alias("total")
    )
    entities = company_entity_resolution(spark, data_dir).select("company_id", "entity")
    return (
        per_id.join(entities, "company_id")
        .groupBy("entity", "anogeracao", "tipo")
        .agg(
            F.countDistinct("company_id").alias("ids"),
            F.sum("rows").alias("rows"),
            F.sum("total").alias("total"),
        )
    )
