"""Token ids of whole texts, encoded inside Arrow batches.

Tokenizers with word-end marks drop white space and never join two words,
so a text's ids are the ids of its words in order.  Each Python worker then
encodes a word once and looks it up afterwards, which gives the same ids as
encoding the text at a fraction of the time.  Other tokenizers encode each
text as a whole.
"""

from __future__ import annotations

import json
import os
import re
import struct
import sys
from collections.abc import Iterable, Iterator
from types import ModuleType

#: Words a worker remembers (about 120 MB); it starts afresh beyond that.
REMEMBERED_WORDS = 600_000

#: str.split() parts text at these separators, the tokenizers' \s does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")

#: Western letters, which lower-case and normalize one by one, between ASCII
#: marks.  Apostrophes (contractions) and bars (special tokens) need the tokenizer.
_PLAIN_WORD = re.compile(
    r"([!-&(-/:-@\[-`{}~]*)([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([!-&(-/:-@\[-`{}~]*)"
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordIds(dict):
    """Ids of each word met so far, as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer) -> None:
        from tokenizers.pre_tokenizers import ByteLevel

        spelled = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {c: spelled(chr(c))[0][0] for c in range(0xDF, 0x100) if chr(c).isalpha()}
        self.tokenizer, self.merge = tokenizer, tokenizer.model.tokenize
        self.parts: dict[str, bytes] = {"": b""}

    def __missing__(self, word: str) -> bytes:
        """Plain letters go straight to the merge rules, anything else through the whole tokenizer."""
        if plain := _PLAIN_WORD.fullmatch(word):
            before, stem, after = plain.groups()
            parts, stem = self.parts, stem.lower()
            if (ids := parts.get(stem)) is None:
                found = self.merge(stem if stem.isascii() else stem.translate(self.letters))
                ids = parts[stem] = struct.pack(f"<{len(found)}I", *[x.id for x in found])
            for mark in (before, after):
                if mark not in parts:
                    parts[mark] = whole_text_ids(self.tokenizer, mark)
            ids = parts[before] + ids + parts[after]
        else:
            ids = whole_text_ids(self.tokenizer, word)
        self[word] = ids
        return ids


def whole_text_ids(tokenizer, text: str) -> bytes:
    ids = tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, model: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        by_word = json.loads(model)["model"].get("end_of_word_suffix")
        self.words = WordIds(self.tokenizer) if by_word else None

    def encode(self, text: str) -> bytes:
        """Ids of one whole text, without any special ids at its ends."""
        if self.words is None or _SEPARATORS.search(text):
            return whole_text_ids(self.tokenizer, text)
        if len(self.words) > REMEMBERED_WORDS:
            self.words = WordIds(self.tokenizer)
        return b"".join(map(self.words.__getitem__, text.split()))


def encoder(model: str) -> TextEncoder:
    """The worker's encoder for a tokenizer's JSON text, loaded once per worker.

    Spark ships this package's functions with each task, so their module
    variables start afresh every time; a module entry of its own lasts.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    loaded = sys.modules.setdefault("wordimpact_encoders", ModuleType("wordimpact_encoders")).__dict__
    if model not in loaded:
        loaded[model] = TextEncoder(model)
    return loaded[model]


def encoded(model: str, texts: Iterable[str | None], end_id: int) -> Iterator[bytes]:
    """Ids of each text with ``end_id`` appended; a null text counts as empty."""
    encode, end = encoder(model).encode, end_id.to_bytes(4, "little")
    for text in texts:
        yield encode(text or "") + end
