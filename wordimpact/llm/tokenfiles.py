"""Token files: every document compressed on its own, readable one at a time.

Short documents compress badly alone, so all share one zstandard dictionary
trained on token ids.  A file is a Parquet table of blocks in ascending
``doc_id`` order, and each block is binary:

* ``TIDS``, a version byte, a byte with the width of an id (2 or 4 bytes);
* 32 bytes: SHA-256 of the dictionary the block was written with;
* the number of documents (unsigned 32 bit);
* the index, one array after the other: has an id (byte), doc_id (64 bit),
  number of tokens (64 bit), and one more offset than documents (64 bit);
* the documents' zstandard frames, one after the other.

A reader finds a document's frame in the index and decompresses only that.
All numbers are little-endian.  Spark writes the table, so a lost executor
leaves no half-written file behind, and any file system Spark knows will do.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordimpact.llm.tables import text_of
from wordimpact.llm.tokens import TextEncoder, encoded, tokenizer_file
from wordimpact.sinks.zones import work_dir
from wordimpact.sources.tables import read_table

BLOCKS = "shard int, block int, first_doc long, last_doc long, n_docs long, n_ids long, content binary"
HEAD = "<4sBB32sI"

#: The dictionary is trained on at most this many documents of at most this many characters.
SAMPLE_DOCUMENTS = 500
SAMPLE_CHARACTERS = 20_000
DICTIONARY_BYTES = 64_000

#: A block ends when its documents hold this many ids, or are this many.
BLOCK_IDS = 1_000_000
BLOCK_DOCUMENTS = 10_000


def train_dictionary(documents: DataFrame, tokenizer_path: str, end_id: int, width: int) -> bytes:
    """A compression dictionary from a bounded sample, chosen by a hash of the id; empty if there is no text."""
    import zstandard

    order = F.xxhash64("doc_id")
    last = documents.select(order.alias("h")).distinct().orderBy("h").limit(SAMPLE_DOCUMENTS).agg(F.max("h")).first()[0]
    sample = documents.where((order <= last) & F.length("text").between(1, SAMPLE_CHARACTERS)) if last is not None else documents.limit(0)
    texts = [r["text"] for r in sample.select("text").orderBy("text").limit(SAMPLE_DOCUMENTS).collect()]
    encode, end = TextEncoder(text_of(tokenizer_path)).encode, end_id.to_bytes(4, "little")
    arrays = [narrow(encode(text) + end, width) for text in texts]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few or too uniform samples to train on: use them as they are
        return b"".join(arrays)[:DICTIONARY_BYTES]


def narrow(ids: bytes, width: int) -> bytes:
    import numpy as np

    return ids if width == 4 else np.frombuffer(ids, "<u4").astype("<u2").tobytes()


def pack_block(documents: list[tuple[int | None, int, bytes]], dictionary: bytes, width: int) -> bytes:
    """One block from ``(doc_id, number of ids, frame)`` in order."""
    import numpy as np

    ids, lengths, frames = zip(*documents)
    return b"".join(
        [
            struct.pack(HEAD, b"TIDS", 1, width, hashlib.sha256(dictionary).digest(), len(ids)),
            bytes(x is not None for x in ids),
            np.array([x or 0 for x in ids], "<i8").tobytes(),
            np.array(lengths, "<i8").tobytes(),
            np.cumsum([0, *map(len, frames)]).astype("<i8").tobytes(),
            *frames,
        ]
    )


def block_documents(content: bytes, dictionary: bytes, wanted=None) -> Iterator[tuple[int | None, int, int, bytes]]:
    """``doc_id, ids before it in the block, number of ids, ids`` of the wanted documents, or of all."""
    import numpy as np
    import zstandard

    magic, version, width, digest, n = struct.unpack_from(HEAD, content)
    if (magic, version) != (b"TIDS", 1) or digest != hashlib.sha256(dictionary).digest():
        raise ValueError("not a token block of this dictionary")
    at = struct.calcsize(HEAD)
    known = np.frombuffer(content, "u1", n, at)
    ids, lengths = np.frombuffer(content, "<i8", 2 * n, at + n).reshape(2, n)
    offsets = np.frombuffer(content, "<i8", n + 1, at + 17 * n) + at + 17 * n + 8 * (n + 1)
    starts = np.cumsum(lengths) - lengths
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else zstandard.ZstdDecompressor()
    for i in range(n):
        doc_id = int(ids[i]) if known[i] else None
        if wanted is None or doc_id in wanted:
            raw = reader.decompress(content[offsets[i] : offsets[i + 1]])
            wide = np.frombuffer(raw, f"<u{width}").astype("<u4").tobytes()
            yield doc_id, int(starts[i]), int(lengths[i]), wide


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int = 2) -> None:
    """Encode every whole text, append ``end_id``, and write blocks in ascending ``doc_id`` order under ``path``.

    A null text counts as empty; repeated rows are written as often as they
    come; documents without an id come first.
    """
    from tokenizers import Tokenizer

    spark, model = documents.sparkSession, text_of(tokenizer_path)
    width = 2 if max(Tokenizer.from_str(model).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    dictionary = train_dictionary(documents, tokenizer_path, end_id, width)
    spark.createDataFrame([(hashlib.sha256(dictionary).hexdigest(), dictionary)], "sha256 string, content binary").coalesce(1).write.parquet(
        f"{path}/dictionary"
    )

    def write(batches) -> Iterator:
        import pyarrow as pa
        import zstandard
        from pyspark import TaskContext

        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)
        shard, block, held, size = TaskContext.get().partitionId(), 0, [], 0

        def full():
            row = (shard, block, held[0][0], held[-1][0], len(held), size, pack_block(held, dictionary, width))
            types = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            names = [x.split()[0] for x in BLOCKS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], names=names)

        for batch in batches:
            ids_of = encoded(model, (x.as_py() for x in batch["text"]), end_id)
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), ids_of):
                held.append((doc_id, len(ids) // 4, packer.compress(narrow(ids, width))))
                size += len(ids) // 4
                if size >= BLOCK_IDS or len(held) >= BLOCK_DOCUMENTS:
                    yield full()
                    block, held, size = block + 1, [], 0
        if held:
            yield full()

    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of token files: ``doc_id, start, n_tokens, ids`` (ids as little-endian unsigned 32-bit integers).

    ``start`` counts the ids of all documents before it.  With ``doc_ids``,
    only blocks that can hold them are read, and only their frames.
    """
    dictionary = bytes(spark.read.parquet(f"{path}/dictionary").first()["content"])
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    earlier = lambda *by: Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))  # one row per written partition
    shards = shards.select("shard", F.coalesce(F.sum("n").over(earlier("shard")), F.lit(0)).alias("_shard_start"))
    starts = blocks.select("shard", "block", F.coalesce(F.sum("n_ids").over(earlier("shard", "block")), F.lit(0)).alias("_block_start"))
    starts = starts.join(shards, "shard").select("shard", "block", (F.col("_shard_start") + F.col("_block_start")).alias("start"))
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        ids = F.array(*map(F.lit, sorted(wanted))).cast("array<long>")
        first = F.coalesce("first_doc", F.lit(-(1 << 63)))
        blocks = blocks.where(F.exists(ids, lambda x: x.between(first, F.col("last_doc"))))

    def read(batches) -> Iterator:
        import pyarrow as pa

        names = ("shard", "block", "doc_id", "_before", "n_tokens", "ids")
        types = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        for batch in batches:
            for shard, block, content in zip(*(batch[x] for x in ("shard", "block", "content"))):
                rows = [(shard.as_py(), block.as_py(), *x) for x in block_documents(content.as_py(), dictionary, wanted)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    found = blocks.select("shard", "block", "content").mapInArrow(
        read, "shard int, block int, doc_id long, _before long, n_tokens long, ids binary"
    )
    return found.join(starts, ["shard", "block"]).select("doc_id", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "ids")


def token_files_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written to token files, then read back: where each lies and the checksum of its ids."""
    path = work_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
