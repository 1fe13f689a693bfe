"""Spelling variants: words one edit apart, and the common word that each rare one stands for.

Every word's edits are generated and looked up in Bloom filters of the
vocabulary, one for each word length.  Each filter is made of small blocks;
an edit is looked up in one block.  Nearly all edits are no words and end
there.  Those found are joined with the vocabulary, which removes the few
that the filters let through by chance.

The filters have a fixed largest size.  A vocabulary beyond it costs more
chance hits in the join, never a missed word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordimpact.llm.tables import kept

#: Latin letters with and without accents.
LETTERS = r"[A-Za-zÀ-ÿ]+"

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Filter bits for a word, bits it sets in its block of 64, and most blocks of all filters together (64 MB).
BITS_PER_WORD = 24
BITS_SET = 5
BLOCKS = 1 << 23

#: Edits looked up at once.
AT_ONCE = 1 << 19

#: Odd factor of the words' hashes, and its inverse for 64-bit numbers.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def word_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for every run of letters in a text, A to Z in lower case; a null text has none."""
    text = F.translate("text", CAPITALS, CAPITALS.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))


def powers(length: int):
    """Factors of a word's places in its hash."""
    import numpy as np

    return np.cumprod(np.array([1] + [FACTOR] * length, dtype=np.uint64))


def letters_of(words: list[str]):
    """Words of one length as a matrix of code points."""
    import numpy as np

    return np.array(words).view(np.uint32).reshape(len(words), -1).astype(np.uint64)


def blocks_and_bits(hashes, blocks: int):
    """Each hash's block of a filter, and the bits it sets there."""
    import numpy as np

    mixed = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    bits = np.zeros_like(mixed)
    for i in range(BITS_SET):
        bits |= np.uint64(1) << ((mixed >> np.uint64(6 * i)) & np.uint64(63))
    return (mixed >> np.uint64(6 * BITS_SET)) % np.uint64(blocks), bits


def edits_found(words: list[str], alphabet, filters: dict):
    """Pairs of a word and one of its edits that the filters hold, in batches.

    A pair of near words is looked up from one side only: a letter is left
    out, or replaced by one further on in the alphabet.
    """
    import numpy as np

    letters = letters_of(words)
    length = letters.shape[1]
    power = powers(length)
    terms = letters * power[:length]
    before = np.cumsum(terms, axis=1) - terms
    whole = terms.sum(axis=1)

    def held(hashes, filter_of_length):
        block, bits = blocks_and_bits(hashes, len(filter_of_length))
        return filter_of_length[block] & bits == bits

    if length - 1 in filters:
        shorter = before + (whole[:, None] - before - terms) * np.uint64(INVERSE)
        once = np.concatenate([np.ones((len(words), 1), dtype=bool), letters[:, 1:] != letters[:, :-1]], axis=1)
        yield [(words[w], words[w][:i] + words[w][i + 1 :]) for w, i in zip(*np.nonzero(held(shorter, filters[length - 1]) & once))]
    step = max(1, AT_ONCE // (len(words) * len(alphabet)))
    for start in range(0, length, step):
        now = letters[:, start : start + step, None]
        replaced = whole[:, None, None] + (alphabet - now) * power[start : start + now.shape[1], None]
        yield [
            (words[w], words[w][: start + i] + chr(alphabet[x]) + words[w][start + i + 1 :])
            for w, i, x in zip(*np.nonzero(held(replaced, filters[length]) & (alphabet > now)))
        ]


def by_length(words) -> list[list[str]]:
    """Words grouped by length, in groups whose edits can be looked up at once."""
    found: dict[int, list[str]] = {}
    for word in words:
        found.setdefault(len(word), []).append(word)
    size = lambda length: max(1, AT_ONCE // (128 * length))
    return [group[i : i + size(n)] for n, group in found.items() for i in range(0, len(group), size(n))]


def vocabulary_filters(vocabulary: DataFrame) -> dict:
    """A Bloom filter for each word length, as arrays of 64-bit blocks."""
    import numpy as np

    counts = {r.length: r["count"] for r in vocabulary.groupBy(F.length("word").alias("length")).count().collect()}
    share = min(1.0, BLOCKS * 64 / BITS_PER_WORD / max(1, sum(counts.values())))
    blocks = {length: int(n * share * BITS_PER_WORD / 64) + 1 for length, n in counts.items()}

    def fill(batches):
        import pandas as pd

        for batch in batches:
            for words in by_length(batch["word"]):
                letters = letters_of(words)
                hashes = (letters * powers(letters.shape[1])[:-1]).sum(axis=1)
                block, bits = blocks_and_bits(hashes, blocks[letters.shape[1]])
                yield pd.DataFrame({"length": letters.shape[1], "block": block.astype("int64"), "bits": bits.view("int64")})

    filled = vocabulary.select("word").mapInPandas(fill, "length int, block long, bits long")
    filled = filled.groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    filters = {length: np.zeros(n, dtype=np.uint64) for length, n in blocks.items()}
    lengths, block, bits = (filled.column(c).to_numpy() for c in ("length", "block", "bits"))
    for length, held in filters.items():
        here = lengths == length
        held[block[here]] = bits[here].view(np.uint64)
    return filters


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Both directions of every pair of words one edit apart: ``word, near, near_n``, from ``word, n``."""
    import numpy as np

    letters = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).distinct().collect()
    alphabet = np.array(sorted(ord(r.letter) for r in letters if r.letter), dtype=np.uint64)
    filters = vocabulary.sparkSession.sparkContext.broadcast(vocabulary_filters(vocabulary))

    def look_up(batches):
        import pandas as pd

        for batch in batches:
            for words in by_length(batch["word"]):
                for pairs in edits_found(words, alphabet, filters.value):
                    yield pd.DataFrame(pairs, columns=["word", "near"], dtype="object")

    found = vocabulary.select("word").mapInPandas(look_up, "word string, near string")
    found = found.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").join(vocabulary, "word")
    each = F.explode(F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return found.select(each.alias("pair")).select("pair.*")


def spelling_variants(words: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every frequent word of a column ``word`` of occurrences.

    Words of at least ``shortest`` letters that occur ``least`` times count.
    ``n_near`` is the number of words that differ by one letter inserted,
    left out or replaced.  ``form`` is the most frequent of them (the first in
    code-point order of equally frequent ones), if it occurs at least twice as
    often, and ``root`` is where following forms ends.  Null words are left out.
    """
    vocabulary = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    vocabulary = kept(vocabulary, "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best)
    common = -F.col("best.n") >= 2 * F.col("n")
    found = vocabulary.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, -F.col("best.n")).alias("form_n")
    )
    found = kept(found, "forms")
    # Each turn doubles how far a word has followed its forms, which at least double n each time.
    steps = kept(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = kept(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        steps = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    return found.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
