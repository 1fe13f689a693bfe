"""Packing: every piece placed once without gaps, near the least number of sequences."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from wordimpact.llm import packing
from wordimpact.llm.tokens import tokenizer_file

FILE = tokenizer_file("word_bpe_49k.json")


def least_sequences(sizes, capacity):
    """Exact answer for a few documents, by trying every set for the largest one."""
    if not sizes:
        return 0
    first, rest = sizes[0], sizes[1:]
    return 1 + min(
        least_sequences([x for i, x in enumerate(rest) if i not in chosen], capacity)
        for n in range(len(rest) + 1)
        for chosen in combinations(range(len(rest)), n)
        if first + sum(rest[i] for i in chosen) <= capacity
    )


def lower_bound(lengths, capacity):
    """No packing needs fewer: long documents stand alone, middle ones lend only the room beside them."""
    best = 0
    for small in range(0, capacity // 2 + 1, 8):
        alone = sum(n for x, n in lengths.items() if x > capacity - small)
        middle = sum(n for x, n in lengths.items() if capacity // 2 < x <= capacity - small)
        room = sum(n * (capacity - x) for x, n in lengths.items() if capacity // 2 < x <= capacity - small)
        rest = sum(n * x for x, n in lengths.items() if small <= x <= capacity // 2)
        best = max(best, alone + middle + max(0, math.ceil((rest - room) / capacity)))
    return best


def test_fixed_sets_never_cost_a_sequence():
    random.seed(1)
    for _ in range(60):
        sizes = sorted((random.randint(1, 20) for _ in range(7)), reverse=True)
        counts = Counter(sizes)
        fixed = packing.fixed_sets(counts, 20)
        left = sorted(counts.elements(), reverse=True)
        assert sum(n for _, n in fixed) + least_sequences(left, 20) == least_sequences(sizes, 20), sizes


def test_plan_places_every_length_and_is_nearly_full():
    random.seed(2)
    lengths = {n: random.randint(1, 400) for n in range(1, 2049) if random.random() < 0.7}
    plan = packing.plan_sequences(lengths, 2048)
    placed = Counter()
    for content, many in plan:
        assert many > 0 and sum(content) <= 2048
        for size in content:
            placed[size] += many
    assert placed == Counter(lengths)
    assert sum(many for _, many in plan) <= 1.01 * lower_bound(lengths, 2048) + 1


def test_documents_are_packed_whole(spark):
    texts = ["one two three", "", None, "word " * 500, "a.b,c <|endoftext|> it's", "a.b,c <|endoftext|> it's", "é" * 50, "x\x1cy"]
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(3, texts[3], "extra"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string")
    got = packing.pack_documents(docs, FILE, capacity=64).collect()
    tokenizer = Tokenizer.from_file(FILE)
    want = Counter()
    for doc_id, text, _ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        for piece, at in enumerate(range(0, len(ids), 64)):
            part = ids[at : at + 64]
            want[doc_id, piece, at, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack_documents(docs.limit(0), FILE).count() == 0
