"""Graph algorithms as iterated DataFrame joins.

Both algorithms exchange messages along edges with a join and a grouped
aggregation per round, so a round costs two shuffles whatever the graph's
shape, and a high-degree node's messages are combined on the map side.
Tables are checkpointed to the cluster's
checkpoint folder (every round for components, every tenth round for
PageRank, whose rounds are cached in between): that cuts the lineage,
which would otherwise grow with every round, and lets a lost executor be
recovered from a recent round instead of from the start.  The loop stops
on a convergence number computed by an aggregate; only that number reaches
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordimpact.sinks.zones import ensure_checkpoint_dir


def _stars(edges: DataFrame, small: bool) -> DataFrame:
    """Connect each node's neighbours to the smallest node around it instead.

    ``edges`` has ``u > v``.  The small star moves a node's smaller
    neighbours, the large star its larger ones; both keep every component
    connected.
    """
    around = edges if small else edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = around.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    moved = around.join(least, "u")
    if small:
        moved = moved.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u != v")
    else:
        moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.distinct().checkpoint()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest seed label of its connected component.

    ``nodes`` has ``node`` and ``seed`` (the node's own candidate label, or
    NULL for nodes that may not name a component); ``edges`` has ``src`` and
    ``dst`` and is taken as undirected.  Returns ``node, label``; a
    component without any seed gets a NULL label.  Large and small stars
    alternate until every node points at its component's smallest node,
    which takes a number of rounds that grows with the logarithm of the
    component's size, whatever its shape.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    links = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).where("u != v").distinct().checkpoint()
    before = None
    while True:
        links = _stars(_stars(links, small=False), small=True)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    rooted = nodes.join(links.withColumnRenamed("u", "node"), "node", "left").select("node", "seed", F.coalesce("v", "node").alias("root"))
    labels = rooted.groupBy("root").agg(F.min("seed").alias("label"))
    return rooted.join(labels, "root").select("node", "label")


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_rounds: int = 200) -> DataFrame:
    """PageRank over weighted directed edges ``src, dst, w``; ranks sum to 1.

    ``r(v) = (1 - d)/N + d * (sum_u r(u) w(u, v) / W(u) + D / N)`` where
    ``W(u)`` is ``u``'s out-weight and ``D`` the total rank of nodes without
    out-edges, spread evenly.  Iterates until the L1 change is below
    ``tol``.  Returns ``node, rank, out_weight, in_weight``.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = edges.groupBy("src", "dst").agg(F.sum("w").alias("w")).checkpoint()
    out_w = e.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("out_weight"))
    in_w = e.groupBy(F.col("dst").alias("node")).agg(F.sum("w").alias("in_weight"))
    nodes = e.select(F.col("src").alias("node")).unionByName(e.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.join(out_w, "node", "left").join(in_w, "node", "left").select(
        "node",
        F.coalesce("out_weight", F.lit(0)).cast("bigint").alias("out_weight"),
        F.coalesce("in_weight", F.lit(0)).cast("bigint").alias("in_weight"),
    ).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double")).select("node", "rank", "out_weight", "in_weight")
    share = e.join(out_w.withColumnRenamed("node", "src"), "src").select(
        "src", "dst", (F.col("w") / F.col("out_weight")).alias("p"), F.lit(False).alias("self")
    )
    # Every node also sends itself a marker row carrying its old rank and
    # out-weight, so a round reads the previous ranks once: its plan grows
    # linearly, and rounds can stay in memory between checkpoints.
    selves = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p"), F.lit(True).alias("self"))
    edges_plus = share.unionByName(selves).checkpoint()
    ranks = nodes.select("node", "out_weight", F.lit(1.0 / n).alias("rank")).checkpoint()
    dangling = ranks.where(F.col("out_weight") == 0).agg(F.sum("rank")).first()[0] or 0.0
    held = ranks
    for round_no in range(1, max_rounds + 1):
        base = (1.0 - damping) / n + damping * dangling / n
        msgs = edges_plus.join(ranks.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"),
            (F.col("rank") * F.col("p")).alias("_c"),
            F.when(F.col("self"), F.col("rank")).alias("_o"),
            F.when(F.col("self"), F.col("out_weight")).alias("_ow"),
        )
        new = msgs.groupBy("node").agg(
            F.max("_ow").alias("out_weight"),
            (F.lit(base) + F.lit(damping) * F.sum("_c")).alias("rank"),
            F.max("_o").alias("_old"),
        )
        # Rounds stay in memory; every tenth is written to the checkpoint
        # folder, so lineage stays short and a lost executor costs at most
        # ten rounds.
        new = new.checkpoint() if round_no % 10 == 0 else new.cache()
        delta, dangling = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))), F.sum(F.when(F.col("out_weight") == 0, F.col("rank")))
        ).first()
        dangling = dangling or 0.0
        held.unpersist()
        held, ranks = new, new.drop("_old")
        if delta < tol:
            break
    ranks = ranks.checkpoint()
    held.unpersist()
    return ranks.join(nodes.select("node", "in_weight"), "node").select("node", "rank", "out_weight", "in_weight")
