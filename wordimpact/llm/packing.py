"""Packing documents into fixed-length training sequences.

Only the number of documents of each length matters for how well they fit,
and there are at most as many lengths as a sequence has places.  So Spark
counts the lengths, a plan over those counts says which lengths share a
sequence and how often, and Spark deals the documents out to the planned
places by their rank among documents of the same length.  The plan has the
same size for a thousand documents and for a trillion.

The plan first fixes small sets that no better solution can do without
(dominance after Martello and Toth): a length that nothing fits beside, a
pair that fills a sequence exactly, and the largest partner of a length
that has room for only one more.  What remains is packed best-fit, longest
documents first.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordimpact.llm.tables import kept, text_of
from wordimpact.llm.tokens import encoded, tokenizer_file
from wordimpact.sources.tables import read_table

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

#: Documents of one length are ranked in this many independent groups.
RANK_GROUPS = 1024


def cut_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token pieces of every document: ``doc_id, piece, start, length, ids_crc32``.

    A document's ids are those of its whole text plus ``end_id``; a null
    text counts as empty.  Documents longer than ``capacity`` are cut into
    full pieces and a rest.  Repeated rows give repeated pieces.
    """
    model = text_of(tokenizer_path)

    def cut(batches) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded(model, (x.as_py() for x in batch["text"]), end_id)):
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ("doc_id", "piece", "start", "length", "ids_crc32")
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(cut, PIECES)


def fixed_sets(counts: Counter, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Sets of one or two lengths that dominate every alternative; takes them out of ``counts``.

    Goes on until nothing more can be fixed, as each set taken out can make
    another one dominant.
    """
    fixed, before = [], None
    while before != (before := counts.total()):
        sizes = sorted(counts)
        for size in reversed(sizes):
            while (n := counts[size]) > 0:
                room = capacity - size
                free = lambda x: counts[x] - (x == size)
                smallest = list(islice((x for x in sizes for _ in range(min(2, free(x)))), 2))
                if not smallest or smallest[0] > room:
                    fixed.append(((size,), n))
                    counts[size] = 0
                    continue
                if free(room) > 0:
                    partner = room
                elif len(smallest) < 2 or sum(smallest) > room:
                    partner = next(x for x in reversed(sizes) if x <= room and free(x) > 0)
                else:
                    break
                many = n // 2 if partner == size else min(n, counts[partner])
                fixed.append(((size, partner), many))
                counts[size] -= many
                counts[partner] -= many
        for size in sizes:
            if not counts[size]:
                del counts[size]
    return fixed


def best_fit(counts: Counter, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit packing, longest first, of many documents of equal length at a time."""
    closed: list[tuple[tuple[int, ...], int]] = []
    rooms: list[int] = []
    open_sets: dict[int, list[tuple[tuple[int, ...], int]]] = {}

    def put(content: tuple[int, ...], many: int) -> None:
        room = capacity - sum(content)
        if room not in open_sets:
            insort(rooms, room)
            open_sets[room] = []
        open_sets[room].append((content, many))

    for size in sorted(counts, reverse=True):
        n = counts[size]
        while n:
            at = bisect_left(rooms, size)
            if at == len(rooms):
                content, many = (), n
            else:
                room = rooms[at]
                content, many = open_sets[room].pop()
                if not open_sets[room]:
                    del open_sets[room], rooms[at]
            each = (capacity - sum(content)) // size
            if full := min(many, n // each):
                put(content + (size,) * each, full)
                n -= full * each
                many -= full
            if n and many:
                put(content + (size,) * n, 1)
                n, many = 0, many - 1
            if many and content:
                put(content, many)
    for sets in open_sets.values():
        closed.extend(sets)
    return closed


def plan_sequences(lengths: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths share a sequence, and how many sequences repeat that choice."""
    counts = Counter({size: n for size, n in lengths.items() if n})
    return fixed_sets(counts, capacity) + best_fit(counts, capacity)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of ``length`` tokens (1 to ``capacity``).

    ``pieces`` has ``doc_id, piece, length`` and any other columns and is
    read three times, so it should be a stored table.  Every piece gets a
    place; sequences have no gaps between their pieces.
    """
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    places, taken, sequence = [], Counter(), 0
    for content, many in plan_sequences(lengths, capacity):
        offset = 0
        for size in content:
            places.append((size, taken[size], sequence, offset))
            taken[size] += many
            offset += size
        sequence += many
    places.sort()

    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS)).alias("_group")
    grouped = pieces.select("*", group)
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = grouped.groupBy("length", "_group").count().select(
        "length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first")
    )
    order = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    ranked = grouped.join(firsts, ["length", "_group"]).withColumn("_rank", F.col("_first") + F.row_number().over(order) - 1)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, rank):
        import numpy as np
        import pandas as pd

        table = np.array(places, dtype=np.int64).reshape(-1, 4)
        shift = np.int64(1) << 48
        at = np.searchsorted(table[:, 0] * shift + table[:, 1], length.to_numpy() * shift + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": table[at, 2] + rank.to_numpy() - table[at, 1], "offset": table[at, 3]})

    return ranked.withColumn("_place", place("length", "_rank")).select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Place of every document piece in the packed training sequences.

    Columns: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``.  An empty table gives an empty result.
    """
    return pack_pieces(kept(cut_documents(documents, tokenizer_path, capacity, end_id), "pieces"), capacity)


def packed_documents_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
