"""Token files give back every document's ids, all together or one at a time."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from wordimpact.llm import tokenfiles
from wordimpact.llm.tokens import tokenizer_file


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_round_trip(spark, tmp_path, name):
    texts = ["one two three", "", None, "word " * 3000, "a.b,c <|endoftext|> it's", "É́ ΑΣ İ", "x\x1cy z", "same", "same"]
    rows = [(3 * i - 9, t, "extra") for i, t in enumerate(texts)] + [(None, "no id", None)]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string, start string")
    path = f"file://{tmp_path}/tokens"
    tokenfiles.write_token_files(docs, path, tokenizer_file(name))
    got = {r.doc_id: (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in tokenfiles.read_token_files(spark, path).collect()}
    tokenizer, start, want = Tokenizer.from_file(tokenizer_file(name)), 0, {}
    for doc_id, text, _ in [rows[-1], *rows[:-1]]:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        want[doc_id] = (start, len(ids), ids)
        start += len(ids)
    assert got == want
    some = tokenfiles.read_token_files(spark, path, [-9, 0, 1]).collect()
    assert {r.doc_id: r.start for r in some} == {x: want[x][0] for x in (-9, 0)}


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = f"file://{tmp_path}/tokens"
    tokenfiles.write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"))
    assert tokenfiles.read_token_files(spark, path).count() == 0


def test_blocks_refuse_another_dictionary():
    import zstandard

    block = tokenfiles.pack_block([(1, 1, zstandard.compress(b"\x05\x00"))], b"", 2)
    assert list(tokenfiles.block_documents(block, b"")) == [(1, 0, 1, b"\x05\x00\x00\x00")]
    with pytest.raises(ValueError):
        list(tokenfiles.block_documents(block, b"other"))
