"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Vectors are cut into equal parts, and every part position has a codebook of
its own, learned by Lloyd's rounds: assign each part to its nearest entry,
then move each entry to the mean of its parts.  Components are whole numbers
throughout, so codes do not depend on how Spark deals out the rows.

A task puts the parts of a batch into a tree of boxes, and the entries into
another.  Both trees are walked down together.  An entry box that is further
from a part box than some other entry box can be at most is dropped; a part
box with a single entry left goes to it as a whole, its sum read off running
sums.  Only the parts of the last boxes are compared with the entries left,
one by one.  Tasks return one sum per codebook component, whatever the size
of the table.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wordimpact.llm.tables import kept
from wordimpact.sources.tables import read_table

#: Parts in the last boxes of a tree.
LEAF = 8

#: Whole numbers are held within this, so that squared distances fit 64 bits.
LARGEST = 1 << 26


class Boxes:
    """Points halved again and again along the longest side of their box.

    ``order`` lists the points so that every box holds a stretch of them;
    ``levels`` gives, from the whole to the last boxes, where the stretches
    begin and end and the corners of each box.
    """

    def __init__(self, points, leaf: int):
        import numpy as np

        count = len(points)
        self.order, self.levels = np.arange(count), []
        depth = int(math.log2(max(1, count // leaf)))
        for level in range(depth + 1):
            cuts = (np.arange((1 << level) + 1) * count) >> level
            placed = points[self.order]
            low, high = np.minimum.reduceat(placed, cuts[:-1]), np.maximum.reduceat(placed, cuts[:-1])
            self.levels.append((cuts, low, high))
            if level < depth:
                box = np.repeat(np.arange(1 << level), np.diff(cuts))
                along = placed[np.arange(count), (high - low).argmax(axis=1)[box]]
                self.order = self.order[np.lexsort((along, box))]


def nearest_entries(points, boxes: Boxes, entries) -> tuple:
    """Stretches of the tree's order with their nearest entry: ``start, stop, entry`` arrays.

    Distances are squared Euclidean; of equally near entries the lower number
    wins.  The stretches cover every point once.
    """
    import numpy as np

    # Entries are repeated up to a power of two, so that each last box holds one.
    number = np.arange(1 << math.ceil(math.log2(len(entries)))) % len(entries)
    others = Boxes(entries[number], 1)
    number = number[others.order]
    found = []
    a = b = np.zeros(1, dtype=int)
    for step in range(max(len(boxes.levels), len(others.levels))):
        if step:
            if step < len(others.levels):
                a, b = np.repeat(a, 2), np.repeat(2 * b, 2) + np.tile([0, 1], len(b))
            if step < len(boxes.levels):
                a, b = np.concatenate([2 * a, 2 * a + 1]), np.tile(b, 2)
                sort = np.argsort(a, kind="stable")
                a, b = a[sort], b[sort]
        cuts, low, high = boxes.levels[min(step, len(boxes.levels) - 1)]
        _, other_low, other_high = others.levels[min(step, len(others.levels) - 1)]
        apart = np.maximum(0, np.maximum(low[a] - other_high[b], other_low[b] - high[a]))
        across = np.maximum(other_high[b] - low[a], high[a] - other_low[b])
        first = np.flatnonzero(np.diff(a, prepend=-1))
        within = np.minimum.reduceat((across**2).sum(axis=1), first)
        near = (apart**2).sum(axis=1) <= np.repeat(within, np.diff(first, append=len(a)))
        a, b = a[near], b[near]
        if step >= len(others.levels) - 1:
            _, first, left = np.unique(a, return_index=True, return_counts=True)
            alone = first[left == 1]
            found.append((cuts[a[alone]], cuts[a[alone] + 1], number[b[alone]]))
            unsure = np.repeat(left > 1, left)
            a, b = a[unsure], b[unsure]
            if not len(a):
                break
    if len(a):
        sizes = np.diff(cuts)[a]
        place = np.repeat(cuts[a] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        entry = np.repeat(number[b], sizes)
        distance = ((points[boxes.order[place]] - entries[entry]) ** 2).sum(axis=1)
        best = np.lexsort((entry, distance, place))
        best = best[np.diff(place[best], prepend=-1) > 0]
        found.append((place[best], place[best] + 1, entry[best]))
    return tuple(np.concatenate(column) for column in zip(*found))


def whole_parts(batch, parts: int, scale: int):
    """The vectors of an Arrow batch as whole numbers: rows by parts by components."""
    import numpy as np

    numbers = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(float)
    numbers = np.clip(np.floor(numbers * scale), -LARGEST, LARGEST).astype(np.int64).reshape(batch.num_rows, -1)
    missing = -numbers.shape[1] % parts
    return np.pad(numbers, ((0, 0), (0, missing))).reshape(batch.num_rows, parts, -1)


def encoded_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> DataFrame:
    """``vec_id, label, code, error, codebooks_sha256`` for every usable vector.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Components
    become ``floor(scale * x)``.  Each codebook starts as the parts of the
    vectors with the smallest ids (at most 256) and is moved ``rounds``
    times; an entry without parts stays.  ``code`` has two hex digits a part,
    ``error`` is the squared distance between a vector and its entries, and
    the digest covers all codebooks.

    Left out are vectors that are null, empty or hold null or non-finite
    components, and those of another length than the vector with the smallest
    id.  Components beyond 2**26 after scaling count as 2**26, and a length
    that the parts do not divide is filled up with zeros.  Repeated rows are
    coded one by one; rows without an id are coded but start no codebook.
    """
    import numpy as np

    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    usable = vectors.where(F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0))
    usable = kept(usable.select("vec_id", "label", F.col("embedding").alias("vector")), "vectors")
    schema = StructType([usable.schema["vec_id"], usable.schema["label"], StructField("code", StringType()), StructField("error", LongType())])
    by_id = usable.orderBy(F.asc_nulls_last("vec_id"), "vector")
    first = by_id.first()
    if first is None:
        return spark.createDataFrame([], schema).withColumn("codebooks_sha256", F.lit(None).cast("string"))
    usable = usable.where(F.size("vector") == len(first.vector))
    seeds = by_id.where((F.size("vector") == len(first.vector)) & (F.col("vec_id").isNotNull() | F.lit(first.vec_id is None)))
    start = seeds.select("vector").limit(entries).toArrow()
    books = whole_parts(start.combine_chunks().to_batches()[0], parts, scale).transpose(1, 0, 2).copy()

    def sums(batches):
        import pyarrow as pa

        total, members = np.zeros_like(books), np.zeros(books.shape[:2], dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                for position, points in enumerate(whole_parts(batch, parts, scale).transpose(1, 0, 2)):
                    boxes = Boxes(points, LEAF)
                    begin, end, entry = nearest_entries(points, boxes, books[position])
                    running = np.concatenate([np.zeros_like(points[:1]), points[boxes.order].cumsum(axis=0)])
                    np.add.at(total[position], entry, running[end] - running[begin])
                    np.add.at(members[position], entry, end - begin)
        each = np.repeat(members.ravel(), books.shape[2])
        used = np.flatnonzero(each)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used]), pa.array(each[used])], ["component", "total", "members"])

    for _ in range(rounds):
        moved = usable.mapInArrow(sums, "component long, total long, members long").groupBy("component")
        for component, total, members in moved.agg(F.sum("total"), F.sum("members")).collect():
            books.reshape(-1)[component] = total // members

    def codes(batches):
        import pyarrow as pa

        for batch in batches:
            if batch.num_rows:
                numbers = whole_parts(batch, parts, scale)
                code, error = np.zeros(numbers.shape[:2], dtype=np.uint8), np.zeros(len(numbers), dtype=np.int64)
                for position, points in enumerate(numbers.transpose(1, 0, 2)):
                    boxes = Boxes(points, LEAF)
                    begin, end, entry = nearest_entries(points, boxes, books[position])
                    in_order = np.argsort(begin)
                    code[boxes.order, position] = np.repeat(entry[in_order], (end - begin)[in_order])
                    error += ((points - books[position][code[:, position]]) ** 2).sum(axis=1)
                texts = pa.array([row.tobytes().hex() for row in code])
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), texts, pa.array(error)], schema.names)

    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return kept(usable.mapInArrow(codes, schema), "codes").withColumn("codebooks_sha256", F.lit(digest))


def with_label_errors(coded: DataFrame) -> DataFrame:
    """Add ``label_error``: the errors of all vectors with the same label, those without one taken together."""
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")


def encoded_vectors_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, with each label's total error."""
    coded = with_label_errors(encoded_vectors(read_table(spark, data_dir, "embeddings")))
    return coded.select("vec_id", "code", "error", "label_error", "codebooks_sha256")
