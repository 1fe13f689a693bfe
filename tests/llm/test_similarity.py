"""Groups of near copies equal those from comparing all pairs."""

import random
import re

from wordimpact.llm import similarity


def direct(rows):
    sets, parent = {}, {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0d]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
        parent[i] = i

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {(i, len(sets[i]), root(i)) for i in ids}


def test_equals_all_pairs(spark):
    random.seed(8)
    word = lambda: random.choice("abcdefgh") + random.choice("xyzé")
    passage = " ".join(word() for _ in range(60))
    texts = [None, "", " \n", "one", "ONE", "Öl one", "öl one", "a b c d", "a\x1cb c", "a\x1cb  c", "same " * 300, "same " * 9]
    for _ in range(40):  # chains of ever more changes
        words = [word() for _ in range(random.choice([6, 30, 100, 400]))]
        for _ in range(random.randint(1, 7)):
            texts.append(" ".join(words))
            for _ in range(random.randint(0, 1 + len(words) // 40)):
                words[random.randrange(len(words))] = word()
    texts += [f"{' '.join(word() for _ in range(25))} {passage}" for _ in range(60)]
    texts += texts[30:40]
    random.shuffle(texts)
    rows = [(3 * i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_shingles int")
    want = direct(rows)
    got = similarity.similar_documents(docs).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(rows)
    odd = docs.unionByName(docs.limit(5)).unionByName(spark.createDataFrame([(None, "one", 1)], docs.schema))
    stay = similarity.one_of_each_group(odd)
    assert {r.doc_id for r in stay.collect()} == {None} | {c for _, _, c in want} and stay.columns == docs.columns
    assert similarity.similar_documents(docs.limit(0)).count() == 0


def test_repeated_rows_stay_once(spark):
    rows = [(1, "a b c"), (1, "a b c"), (1, "d e f"), (2, "a b c"), (3, None), (3, None), (4, ""), (None, "a b c"), (None, "a b c"), (None, "g")]
    named = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, _KEY int")
    stay = similarity.one_of_each_group(named)
    assert stay.columns == named.columns and {r._KEY for r in stay.collect()} == {7}
    stay = stay.drop("_KEY").collect()
    assert sorted(map(str, map(tuple, stay))) == sorted(map(str, set(rows) - {(2, "a b c")}))


def test_group_of_near_copies_is_not_compared_in_pairs(spark, monkeypatch):
    random.seed(3)
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join(base)]
    for i in range(150):  # each links with the first text, few with each other
        words = list(base)
        for at in random.sample(range(0, 200, 12), 4):
            words[at] = f"own{i}x{at}"
        texts.append(" ".join(words))
    compared = []
    verified = similarity.verified
    monkeypatch.setattr(similarity, "verified", lambda pairs, documents: compared.append(pairs.count()) or verified(pairs, documents))
    rows = list(enumerate(texts))
    got = similarity.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in got} == direct(rows)
    assert {r.component_id for r in got} == {0}
    assert sum(compared) <= 2 * len(texts)
