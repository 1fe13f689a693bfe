"""Near copies among embeddings: every pair of one label whose cosine reaches a threshold.

Between unit vectors a cosine is a distance, so this is a range join in a
metric space.  Equal vectors take part once, with their number.  The vectors
of a large label are dealt to the nearest of a few pivots.  Two vectors in
range of each other lie in different cells only if both are close to the
border between them, by the triangle inequality; so a vector also visits the
later cells whose border is in range, and each cell can be joined alone.

Cells are joined in blocks of bounded size, which spread over the cluster.  A
pair of blocks gives back numbers of links and one edge per linked vector to
its group's first member, never the pairs themselves.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordimpact.llm.tables import kept
from wordimpact.operators.graph import connected_components
from wordimpact.sources.tables import read_table

#: A label of n vectors gets sqrt(n / CELL) pivots: more of them cut the comparisons, but add visits.
CELL = 1_024

#: Most pivots of all labels together, as every task receives them.
PIVOTS = 4_096

#: Vectors in a block; memory per task follows from it.
BLOCK = 8_192

#: Room for rounding where vectors are dealt to cells.
SLACK = 1e-6


def unit_rows(vectors):
    """Arrays of one length as a matrix of doubles whose rows have length one."""
    import numpy as np

    rows = np.stack(list(vectors)).astype(float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps the squares of extreme components in range
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def cells_of(rows, pivots, reach: float):
    """Where unit vectors go: arrays ``row, cell, home``.

    Home is the cell of the nearest pivot; a later cell is visited if the
    plane between both pivots is at most ``reach`` away.
    """
    import numpy as np

    everyone = np.arange(len(rows))
    near = rows @ pivots.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))
    close = near[everyone, home][:, None] - near <= reach * apart[home] + SLACK
    row, cell = np.nonzero(close & (np.arange(len(pivots)) > home[:, None]))
    return np.concatenate([everyone, row]), np.concatenate([home, cell]), np.repeat([True, False], [len(rows), len(row)])


def links_between(a, b, a_copies, b_copies, threshold: float):
    """For the rows of ``a``, then those of ``b``: how many vectors of the other side each is linked to, and its group.

    A group's number is the place of its first member.  Without ``b``, the
    rows of ``a`` are compared with each other.
    """
    import numpy as np

    others, copies, shift = (a, a_copies, 0) if b is None else (b, b_copies, len(a))
    links, group = np.zeros(shift + len(others), dtype=np.int64), np.arange(shift + len(others))
    for start in range(0, len(a), 1024):
        near = a[start : start + 1024] @ others.T >= threshold
        if b is None:
            near[np.arange(len(near)), start + np.arange(len(near))] = False
        for i in np.flatnonzero(near.any(axis=1)):
            found = np.flatnonzero(near[i])
            links[start + i] += copies[found].sum()
            if b is not None:
                links[shift + found] += a_copies[start + i]
            groups = np.unique(group[np.append(shift + found, start + i)])
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
    return links, group


def pivots_by_label(vectors: DataFrame) -> dict:
    """Unit vectors to deal each large label's vectors by; which ones they are does not change the links."""
    kind = ["label", "dimensions"]
    large = vectors.groupBy(*kind).count().where(F.col("count") > CELL).orderBy(F.desc("count"), *kind).limit(PIVOTS // 4).collect()
    total = sum(r["count"] for r in large)
    wanted = [(r.label, r.dimensions, max(2, min(math.ceil(math.sqrt(r["count"] / CELL)), PIVOTS * r["count"] // (2 * total)))) for r in large]
    if not wanted:
        return {}
    schema = StructType([vectors.schema["label"], vectors.schema["dimensions"]]).add("pivots", "long")
    drawn = vectors.join(vectors.sparkSession.createDataFrame(wanted, schema), kind)
    drawn = drawn.groupBy(*kind, F.pmod(F.xxhash64("node"), "pivots").alias("pivot")).agg(F.min_by("vector", "node").alias("vector"))
    found = {}
    for r in drawn.collect():
        found.setdefault((r.label, r.dimensions), []).append(r.vector)
    return {k: unit_rows(v) for k, v in found.items()}


def range_join(vectors: DataFrame, threshold: float) -> DataFrame:
    """Links between different vectors of one label and length: ``node, links, other``.

    ``vectors`` has ``node``, ``label``, ``dimensions``, ``vector`` and how
    many ``copies`` it stands for.  A linked node has one row or more; its
    ``links`` add up, and the edges to ``other`` connect its component.
    """
    spark = vectors.sparkSession
    reach = math.sqrt(max(0.0, 2 - 2 * threshold))
    pivots = spark.sparkContext.broadcast(pivots_by_label(vectors))

    def deal(batches):
        for batch in batches:
            for key, part in batch.groupby(["label", "dimensions"], sort=False):
                if key in pivots.value:
                    row, cell, home = cells_of(unit_rows(part["vector"]), pivots.value[key], reach)
                    yield part.iloc[row].assign(cell=cell, home=home)
                else:
                    yield part.assign(cell=0, home=True)

    dealt = kept(vectors.mapInPandas(deal, StructType([*vectors.schema]).add("cell", "integer").add("home", "boolean")), "cells")
    # Blocks of a cell's own vectors meet each other once, and each meets all blocks of visitors.
    cell = ["label", "dimensions", "cell"]
    blocks = lambda rows: F.ceil(F.count_if(rows) / BLOCK).cast("int")
    placed = dealt.join(dealt.groupBy(*cell).agg(blocks(F.col("home")).alias("own"), blocks(~F.col("home")).alias("guests")), cell)
    place = F.pmod(F.xxhash64("node"), F.when(F.col("home"), F.col("own")).otherwise(F.col("guests"))).cast("int")
    place = F.when(F.col("home"), place).otherwise(F.col("own") + place)
    pairs = lambda first, stop, pair: F.transform(F.filter(F.sequence(first, F.greatest(first, stop)), lambda i: i < stop), pair)
    pair = lambda a, b, side: F.struct(a.alias("a"), b.alias("b"), F.lit(side).alias("first"))
    as_first = F.when(F.col("home"), pairs(F.col("place"), F.col("own") + F.col("guests"), lambda i: pair(F.col("place"), i, True)))
    as_second = pairs(F.lit(0), F.least("place", "own"), lambda i: pair(i, F.col("place"), False))
    met = F.explode(F.when(F.col("home"), F.concat(as_first, as_second)).otherwise(as_second))
    grouped = placed.withColumn("place", place).select(*cell, "node", "vector", "copies", met.alias("pair")).select("*", "pair.*")

    def join(block):
        import numpy as np
        import pandas as pd

        block = block.sort_values("first", ascending=False, kind="stable")
        rows, copies, size = unit_rows(block["vector"]), block["copies"].to_numpy(), int(block["first"].sum())
        alone = block["a"].iloc[0] == block["b"].iloc[0]
        if not size or (size == len(rows) and not alone):
            return pd.DataFrame({"node": [], "links": [], "other": []}, dtype="int64")
        links, group = links_between(rows[:size], None if alone else rows[size:], copies[:size], copies[size:], threshold)
        node, found = block["node"].to_numpy(), np.flatnonzero(links)
        return pd.DataFrame({"node": node[found], "links": links[found], "other": node[group[found]]})

    return grouped.groupBy(*cell, "a", "b").applyInPandas(join, "node long, links long, other long")


def near_copies(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding, label``.

    ``n_links`` counts the other rows of the same label with a cosine of at
    least ``threshold``; ``component_id`` is the smallest id that links lead
    to, and ``kept`` marks the row that stands for its component.

    Rows link with nothing if the label is null or the vector is null, empty,
    zero or holds null or non-finite components; vectors of different lengths
    never link.  Repeated rows count one by one.  Rows without an id link like
    others but give no ``component_id``; if nothing else does, it is null and
    the row is kept.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", "label", F.when(usable, F.col("embedding")).alias("vector"))
    distinct = rows.where(F.col("vector").isNotNull()).groupBy("label", "vector").agg(F.min("vec_id").alias("seed"), F.count("*").alias("copies"))
    distinct = kept(distinct.select(F.monotonically_increasing_id().alias("node"), F.size("vector").alias("dimensions"), "*"), "distinct_vectors")

    links = kept(range_join(distinct, threshold), "links")
    totals = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked = distinct.join(totals, "node", "left")
    nodes = linked.where(F.col("links").isNotNull()).select("node", "seed")
    components = connected_components(nodes, links.select(F.col("node").alias("src"), F.col("other").alias("dst")))
    components = components.withColumnRenamed("label", "smallest")
    linked = linked.join(components, "node", "left").select(
        "label",
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.when(F.col("links").isNull(), F.col("seed")).otherwise(F.col("smallest")).alias("component_id"),
    )
    found = rows.join(linked, ["label", "vector"], "left")
    found = found.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_copies_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings."""
    return near_copies(read_table(spark, data_dir, "embeddings"))
