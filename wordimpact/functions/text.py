"""Tokenizer for declaration texts, as Spark column expressions.

A word is a maximal run of characters from an explicit alphabet: ASCII
letters and digits, the Portuguese and Spanish accented vowels, a few
consonants with diacritics and the degree and ordinal signs.  Every other
character (punctuation, ``ª``, ``_``, combining accents, emoji, no-break
spaces) separates words.  Words are lower-cased *after* they are cut out of
the text, and tokens made only of digits are dropped.  There is no stop-word
list, stemming or accent folding.

Everything here is a built-in expression, so it runs inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that belong to words: ASCII letters and digits; a e i o u with
# acute, grave, diaeresis and circumflex in both cases; a n o with tilde and
# c with cedilla in both cases; the degree sign and the masculine ordinal.
WORD_ALPHABET = "a-zA-Z0-9áéíóúÁÉÍÓÚàèìòùÀÈÌÒÙäëïöüÄËÏÖÜâêîôûÂÊÎÔÛãñõÃÑÕçÇ°º"

# A run of word characters.
WORD_PATTERN = f"[{WORD_ALPHABET}]+"

# One character outside the alphabet.
NON_WORD_PATTERN = f"[^{WORD_ALPHABET}]"

# Tokens that are plain numbers: an integer or a decimal with ',' or '.'.
NUMERIC_TOKEN_PATTERN = r"^[0-9]+([,.][0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Replace every character outside the word alphabet with one space."""
    return F.regexp_replace(_col(c), NON_WORD_PATTERN, " ")


def lowercase_text(c: str | Column) -> Column:
    """Lower-case, keeping accents."""
    return F.lower(_col(c))


def split_words(c: str | Column) -> Column:
    """Split on single spaces, keeping empty strings and repeats."""
    return F.split(_col(c), " ")


def is_numeric_token(word: str | Column) -> Column:
    """True for tokens that are a plain integer or decimal number."""
    return _col(word).rlike(NUMERIC_TOKEN_PATTERN)


def is_kept_token(word: str | Column) -> Column:
    """True for tokens that count as words: non-empty and not a number."""
    w = _col(word)
    return (w != "") & ~is_numeric_token(w)


def raw_tokens(c: str | Column) -> Column:
    """Clean, lower-case and split a text, the three steps in that order.

    The result keeps the empty strings that adjacent separators leave; NULL
    text gives a NULL array.
    """
    return split_words(lowercase_text(clean_text(c)))


def kept_tokens(c: str | Column) -> Column:
    """Words of a text, in text order, repeats kept, numbers and empties dropped.

    Cutting out runs of the alphabet is the same as cleaning and splitting
    followed by dropping empty tokens, but avoids building the cleaned
    string.  Each run is lower-cased on its own, after it has been cut out,
    so characters outside the alphabet never turn into word characters.
    NULL text gives a NULL array.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(WORD_PATTERN), 0)
    return F.filter(F.transform(runs, F.lower), lambda w: ~w.rlike("^[0-9]+$"))


def distinct_kept_tokens(c: str | Column) -> Column:
    """The set of kept tokens of a text, as a sorted array."""
    return F.array_sort(F.array_distinct(kept_tokens(c)))


def adjacent_pairs(tokens: str | Column) -> Column:
    """Pairs of neighbouring tokens, as an array of ``(first, second)`` structs.

    Fewer than two tokens give an empty array.
    """
    t = _col(tokens)
    pairs = F.zip_with(t, F.slice(t, F.lit(2), F.size(t)), lambda a, b: F.struct(a.alias("first"), b.alias("second")))
    return F.filter(pairs, lambda p: p["second"].isNotNull())
