"""Near words and their forms equal a comparison of all words."""

import random
from collections import Counter

import pytest

from wordimpact.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute(occurrences):
    n = {w: c for w, c in Counter(w for w in occurrences if w is not None).items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    def root(w):
        return root(form[w]) if form[w] else w
    return sorted((w, form[w] or "", root(w), n[w], len(near[w]), n.get(form[w]) or 0) for w in n)


@pytest.mark.parametrize("blocks, at_once", [(1 << 23, 1 << 19), (4, 700)])
def test_equals_all_pairs(spark, monkeypatch, blocks, at_once):
    monkeypatch.setattr(spelling, "BLOCKS", blocks)  # far too few blocks: many chance hits, the same result
    monkeypatch.setattr(spelling, "AT_ONCE", at_once)
    random.seed(6)
    words = ["".join(random.choice("abcé\U0001F600") for _ in range(random.choice([4, 5, 6, 7, 12]))) for _ in range(400)]
    words += ["aaaaaa", "aaaaa", "aaaaaaa", "x" * 3000, "x" * 2999, None]
    chain = ["chains", "chainz", "chaimz", "cheimz", "theimz", "thermz"]
    occurrences = [w for w in words for _ in range(random.choice([1, 3, 4, 9, 30]))] + [w for i, w in enumerate(chain) for _ in range(3 * 2**i)]
    got = spelling.spelling_variants(spark.createDataFrame([(w, 1) for w in occurrences], "word string, n int")).collect()
    assert sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in got) == brute(occurrences)
    assert {r.root for r in got if r.word == "chains"} == {"thermz"}


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "ÉCLAIR's it's×NaïVE-x9Y"), (2, None), (3, ""), (None, "Z")], "doc_id long, text string")
    got = [tuple(r) for r in spelling.word_runs(docs).collect()]
    assert got == [(1, w) for w in ("ÉclaiR".lower().replace("é", "É"), "s", "it", "s×naïve", "x", "y")] + [(None, "z")]


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([("abc",)], "word string")).count() == 0
