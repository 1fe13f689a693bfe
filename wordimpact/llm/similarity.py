"""Exact Jaccard join of documents by their word n-grams, on a prefix tree.

Two documents link when their sets of n-grams are at least 80 % alike.

1. Each text becomes a set of 64-bit n-gram hashes in one global order, the
   rarest n-grams first.  Rarity comes from a table of counts of fixed size,
   in which n-grams share places.  Equal sets are joined to one.
2. Two sets that link share several of the first quarter of their n-grams.
   Documents that share fewer with all others are left out from here on.
3. Near copies mostly differ from one text in a few words each.  So every
   document is compared with the one around it that has the fewest n-grams of
   its own, and a group of copies joins without yielding all its pairs.
4. What is still apart is narrowed down by whole sets: a document stays only
   while enough of its n-grams are found in other components.  This is
   repeated, as each one left out may take others with it.
5. Of the few that stay, all pairs that share one of their rarest common
   n-grams are compared, so no link is lost.
6. Pairs are compared on a prefix tree: the candidates of a document are
   sorted, what two neighbours have in common is counted once, and a branch
   ends where too few n-grams remain for a link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordimpact.llm.tables import kept
from wordimpact.operators.graph import connected_components
from wordimpact.sources.tables import read_table

#: Places of the table that n-grams are counted in; every task receives it (4 MB).
PLACES = 1 << 20

#: N-grams counted together.
COUNTED_TOGETHER = 2_000_000

#: Times that documents without enough n-grams in other components are left out; more only save comparisons.
ROUNDS = 3

#: Words whose hashes a task remembers at a time.
WORDS_REMEMBERED = 500_000

#: Sets compared with one document at a time; more are compared in several groups.
SETS_TOGETHER = 64


class WordHashes(dict):
    """Hashes of words, each computed once while it is remembered."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= WORDS_REMEMBERED:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


word_hashes = WordHashes()


def ngram_set(text: str | None, n: int = 5):
    """Sorted 64-bit hashes of a text's n-grams; of all its words if they are fewer.

    Words are what stands between ASCII white space; A-Z count as a-z.
    """
    import numpy as np

    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    mixed = np.fromiter(map(word_hashes.__getitem__, words), np.uint64, len(words))
    size = min(n, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        out = (out ^ mixed[i : i + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def places_of(grams):
    """Each hash's place in the table of counts."""
    import numpy as np

    return (grams >> np.uint64(20) & np.uint64(PLACES - 1)).astype(np.int64)


def ngram_counts(documents: DataFrame):
    """How many n-grams of all documents fall on each place.

    A place's count is an upper bound for each of its n-grams, so those in many
    documents stand out at any size of the table.  Only the order of comparison
    depends on them, never the result.
    """
    import numpy as np

    slices = 16

    def count(batches) -> Iterator:
        import pyarrow as pa

        total, held, size = np.zeros(PLACES, np.int64), [], 0
        for batch in batches:
            for text in batch["text"]:
                held.append(places_of(ngram_set(text.as_py())))
                size += len(held[-1])
                if size >= COUNTED_TOGETHER:
                    total += np.bincount(np.concatenate(held), minlength=PLACES)
                    held, size = [], 0
        if held:
            total += np.bincount(np.concatenate(held), minlength=PLACES)
        parts = [part.astype(np.uint32).tobytes() for part in np.split(total, slices)]
        yield pa.RecordBatch.from_arrays([pa.array(range(slices), pa.int32()), pa.array(parts, pa.binary())], names=["slice", "counts"])

    def add(batches) -> Iterator:
        import pyarrow as pa

        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, counts in zip(batch["slice"].to_pylist(), batch["counts"]):
                sums[number] = sums.get(number, 0) + np.frombuffer(counts.as_py(), np.uint32).astype(np.int64)
        parts = [np.minimum(part, 0xFFFFFFFF).astype(np.uint32).tobytes() for part in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(parts, pa.binary())], names=["slice", "counts"])

    schema = "slice int, counts binary"
    rows = documents.select("text").mapInArrow(count, schema).repartition(slices, "slice").mapInArrow(add, schema).collect()
    counts = np.zeros((slices, PLACES // slices), np.uint32)
    for row in rows:
        counts[row["slice"]] = np.frombuffer(row["counts"], np.uint32)
    return counts.ravel()


def prefixes(documents: DataFrame, counts) -> DataFrame:
    """``doc_id, n, digest, first``: facts of each set, and its first n-grams, of which a linked set shares more than ``n / 25``."""

    shared = documents.sparkSession.sparkContext.broadcast(counts)

    def cut(batches) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            sizes, digests, firsts = [], [], []
            for text in batch["text"]:
                grams = ngram_set(text.as_py())
                rarest = np.argsort(shared.value[places_of(grams)], kind="stable")
                first = grams[rarest[: len(grams) - -(-4 * len(grams) // 5) + 1 + len(grams) // 20]]
                sizes.append(len(grams))
                digests.append(hashlib.md5(grams.tobytes()).digest())
                firsts.append(first.view(np.int64))
            columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(firsts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=["doc_id", "n", "digest", "first"])

    schema = "doc_id long, n long, digest binary, first array<long>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def linked_sets(probe, sets: list) -> list[int]:
    """Positions of the sorted ``sets`` that are at least 80 % like ``probe``.

    The sets, in ascending order, are the leaves of a prefix tree.  What the
    probe shares with a branch is kept for the next leaf on it.
    """
    import numpy as np

    order = sorted(range(len(sets)), key=lambda i: sets[i].byteswap().tobytes())
    found, before, shared, passed = [], np.empty(0, np.uint64), np.zeros(1, np.int64), np.zeros(1, np.int64)
    for i in order:
        grams = sets[i]
        both = min(len(before), len(grams), len(shared) - 1)
        apart = np.flatnonzero(before[:both] != grams[:both])
        depth = int(apart[0]) if len(apart) else both
        need = -(-4 * (len(probe) + len(grams)) // 9)  # overlap that makes 80 %
        shared, passed = shared[: depth + 1], passed[: depth + 1]
        while depth < len(grams):
            if shared[-1] + min(len(grams) - depth, len(probe) - passed[-1]) < need:
                break  # no leaf below can link either, unless it is shorter; that one is looked at by itself
            part = grams[depth : depth + 64]
            at = np.searchsorted(probe, part)
            same = probe[np.minimum(at, len(probe) - 1)] == part
            shared = np.concatenate([shared, shared[-1] + np.cumsum(same)])
            passed = np.concatenate([passed, at + same])
            depth += len(part)
        if depth == len(grams) and shared[-1] >= need:
            found.append(i)
        before = grams
    return found


def whole_sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``wanted`` with ``grams``, the n-grams of the text of their ``doc_id``."""

    columns = wanted.columns

    def hashed(batches) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            grams = pa.array([ngram_set(t.as_py()).view("int64") for t in batch["text"]], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), grams], names=[*columns, "grams"])

    texts = documents.select(F.col("doc_id").cast("long"), "text").where("text is not null").join(wanted, "doc_id")
    schema = ", ".join(f"{name} {kind}" for name, kind in wanted.dtypes)
    return texts.select(*columns, "text").mapInArrow(hashed, f"{schema}, grams array<bigint>").where("size(grams) > 0")


def in_other_components(grams: DataFrame) -> DataFrame:
    """Those rows ``h, doc_id, n, part`` whose n-gram a document of another ``part`` and similar size may hold.

    Adds ``holders``, the rows with that n-gram, and ``low``, a lower bound
    for the size of a linked set with it.
    """
    same, beside = Window.partitionBy("h"), Window.partitionBy("h").orderBy("n", "doc_id")
    near = (F.lag("n").over(beside) * 5 >= F.col("n") * 4) | (F.col("n") * 5 >= F.lead("n").over(beside) * 4)
    found = grams.withColumn("near", near).withColumn("apart", F.min("part").over(same) < F.max("part").over(same))
    found = found.withColumn("holders", F.count("*").over(same)).withColumn("low", F.greatest(F.min("n").over(same), F.expr("(n * 4 + 4) div 5")))
    return found.where("near and apart").drop("near", "apart")


def still_possible(grams: DataFrame) -> DataFrame:
    """Rows of documents with enough n-grams in other components for a link.

    Sets of sizes ``n`` and ``m`` link when they share 4/9 of ``n + m``.
    ``least`` is the smallest ``m`` for which enough n-grams are there.
    """
    own = Window.partitionBy("doc_id", "n")
    found = in_other_components(grams).withColumn("at", F.row_number().over(own.orderBy("low")))
    return found.withColumn("least", F.min(F.expr("if(at * 9 >= (n + low) * 4, low, null)")).over(own)).where("least is not null").drop("at", "low")


def verified(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Those of the stored pairs ``a, b`` whose sets link."""

    def compare(batches) -> Iterator:
        from itertools import groupby

        import numpy as np
        import pyarrow as pa

        rows = (row for batch in batches for row in zip(*(batch[c] for c in ("a", "part", "doc_id", "grams"))))
        for (a, _), group in groupby(rows, key=lambda row: (row[0].as_py(), row[1].as_py())):
            probes, ids, sets = [], [], []
            for _, _, doc_id, grams in group:
                grams = grams.values.to_numpy().view(np.uint64)
                if doc_id.as_py() == a:
                    probes.append(grams)
                else:
                    ids.append(doc_id.as_py())
                    sets.append(grams)
            found = sorted({ids[i] for probe in probes for i in linked_sets(probe, sets)})
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([a] * len(found), pa.int64()), pa.array(found, pa.int64())], names=["a", "b"])

    part = F.floor(F.row_number().over(Window.partitionBy("a").orderBy("b")) / SETS_TOGETHER)
    members = pairs.select("a", part.alias("part"), "b").select("a", "part", F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = whole_sets(documents, members).repartition("a", "part").sortWithinPartitions("a", "part")
    return sets.mapInArrow(compare, "a long, b long")


def similar_documents(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row, by five-word n-grams and a similarity of 80 % or more.

    ``component_id`` is the smallest ``doc_id`` reachable by links.  Texts
    without words link with nothing.  Repeated rows stay; several texts with
    one id are one document with the links of each.  Rows without an id keep
    their size and have no component.
    """
    facts = kept(prefixes(documents, ngram_counts(documents)), "ngram-prefixes")
    whole = facts.where("n > 0 and doc_id is not null")
    classes = kept(whole.groupBy("digest").agg(F.min("doc_id").alias("rep")), "equal-sets")
    copies = kept(whole.select("doc_id", "digest").join(classes, "digest").where("doc_id > rep").distinct(), "equal-copies")
    singles = whole.join(copies, ["doc_id", "digest"], "left_anti")
    ids = whole.select("doc_id").distinct()
    several = whole.groupBy("doc_id").agg(F.min("digest").alias("least"), F.max("digest").alias("most")).where("least != most")
    links = kept(copies.join(several, "doc_id", "left_semi").select(F.col("doc_id").alias("a"), F.col("rep").alias("b")), "links")
    parts = kept(components(ids, links), "components")

    grams = singles.select(F.explode("first").alias("h"), "doc_id", "n", F.col("doc_id").alias("part"))
    shared = in_other_components(grams).select("h", "doc_id", "n", F.count("*").over(Window.partitionBy("doc_id", "n")).alias("held"))
    shared = kept(shared.where("held > n div 25"), "shared-ngrams")
    around = Window.partitionBy("h", F.floor(F.log("n") * 5))
    centre = F.max(F.struct(F.col("held") / F.col("n"), "doc_id")).over(around)["doc_id"]
    pairs = shared.select(centre.alias("a"), F.col("doc_id").alias("b")).where("a != b").groupBy("a", "b").count()
    pairs = pairs.groupBy("b").agg(F.max_by("a", F.struct("count", "a")).alias("a"))
    links = links.unionByName(kept(verified(kept(pairs, "near-pairs"), documents), "links"))
    parts = kept(components(ids, links), "components")

    apart = in_other_components(shared.select("h", "doc_id", "n").join(parts, "doc_id")).groupBy("doc_id", "n", "part").count()
    wanted = kept(apart.where("count > n div 25").select("doc_id", "part").distinct(), "documents-apart")
    grams = whole_sets(documents, wanted).select(F.explode("grams").alias("h"), "doc_id", F.size("grams").cast("long").alias("n"), "part")
    for _ in range(ROUNDS):
        grams = kept(still_possible(grams).select("h", "doc_id", "n", "part", "holders", "least"), "common-ngrams")
    # Two linked sets share so many n-grams that one of them is among the rarest of both.
    own = Window.partitionBy("doc_id", "n")
    grams = grams.withColumn("at", F.row_number().over(own.orderBy("holders", "h"))).withColumn("held", F.count("*").over(own))
    grams = grams.where("(held - at + 1) * 9 >= (n + least) * 4")
    left, right = (grams.select("h", *[F.col(c).alias(f"{side}_{c}") for c in ("doc_id", "n", "part")]) for side in "ab")
    near = (F.col("a_part") < F.col("b_part")) & F.expr("least(a_n, b_n) * 5 >= greatest(a_n, b_n) * 4")
    pairs = left.join(right, "h").where(near).select(F.col("a_doc_id").alias("a"), F.col("b_doc_id").alias("b")).distinct()
    last = kept(verified(kept(pairs, "near-pairs"), documents), "links")
    if not last.isEmpty():
        parts = kept(components(ids, links.unionByName(last)), "components")

    named = classes.join(parts, F.col("rep") == F.col("doc_id")).select("digest", F.col("part").alias("component_id"))
    alone = (F.col("n") == 0) | F.col("doc_id").isNull()
    found = facts.where(~alone).select("doc_id", "n", "digest").join(named, "digest").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return found.unionByName(facts.where(alone).select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id")))


def components(members: DataFrame, links: DataFrame) -> DataFrame:
    """``doc_id, part`` for the documents under the links found so far."""
    nodes = members.select(F.col("doc_id").alias("node"), F.col("doc_id").alias("seed"))
    labels = connected_components(nodes, links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    return labels.select(F.col("node").alias("doc_id"), F.col("label").alias("part"))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents without near copies: of each component, the one with the smallest ``doc_id`` stays.

    Of rows with the same id and text, or the same text and no id, one stays.
    """
    others = similar_documents(documents).where("component_id < doc_id").select("doc_id").distinct()
    key = F.concat_ws(" ", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.coalesce(F.md5(F.col("text").cast("binary")), F.lit("-")))
    own = "_key"
    while own in map(str.lower, documents.columns):
        own += "_"
    rest = documents.join(others, "doc_id", "left_anti").withColumn(own, key)
    # Only repeated rows are moved to find one of each; all others stay where they are.
    repeated = kept(rest.groupBy(own).agg(F.count("*").alias("copies")).where("copies > 1").select(own), "repeated-rows")
    once = rest.join(repeated, own, "left_semi").dropDuplicates([own])
    return rest.join(repeated, own, "left_anti").unionByName(once).select(documents.columns)


def similar_documents_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of all documents."""
    return similar_documents(read_table(spark, data_dir, "documents"))
