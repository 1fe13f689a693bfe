"""Fixed forms equal a direct search; patterns find further identifiers.  All names and numbers are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from wordimpact.llm import personal


def luhn(value):
    digits = [int(c) for c in re.sub("[^0-9]", "", value)][::-1]
    return 12 <= len(digits) <= 19 and sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(digits)) % 10 == 0


FORMS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(re.sub("[^0-9]", "", v)) <= 15),
}


def direct(text):
    spans = [(m.start(), i, m.end(), k) for i, (k, (p, ok)) in enumerate(FORMS.items()) for m in re.finditer(p, text or "") if ok(m[0])]
    return ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(spans))


def test_fixed_forms_equal_direct_search(spark):
    random.seed(5)
    parts = ["a.b@c.d", "_x@y-z.e.f", "@", ".", "1.2.3.4", "300.1.1.1", "0001.02.3.255", "4111 1111-1111 1111", "41111111111111111", "+1 (555) 010-9999", "+", " ", "é😀", "9", "\n", "12", "-"]
    texts = ["".join(random.choices(parts, k=random.randint(1, 14))) for _ in range(600)]
    texts += [None, "", "1" * 5_000, "a" * 5_000 + "@", "+1" * 2000, "x@y." * 3000, "4111111111111111 " * 700]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = personal.find_personal_data(docs, ["doc_id"]).select("doc_id", personal.listed(F.col("base")).alias("base"))
    got = {r.doc_id: r.base for r in found.collect()}
    for i, text in enumerate(texts):
        assert got[i] == direct(text), text[:200]
    assert personal.find_personal_data(docs.limit(0), ["doc_id"]).count() == 0


def test_patterns_find_other_forms(spark):
    texts = [f"Please call me: +1 (555) 010-{i}999 soon. The number of 12345678{i} is high" for i in range(8)]
    texts += ["Just call  me 555.0199 x", "call me 555.0199 x", "The number of 99999999 days", "plain words only"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts + texts[-1:])], "doc_id long, text string, n_chars long")
    masked = {r.doc_id: r for r in personal.mask_personal_data(docs).collect()}
    assert masked[8].text == "Just call  me [PHONE] x" and masked[9].text == "call me [PHONE] x"
    assert masked[0].text == "Please call me: [PHONE] soon. The number of 123456780 is high"
    assert [masked[i].text for i in (10, 11, 12)] == texts[-2:] + texts[-1:]
    assert all(r.n_chars == len(r.text) for r in masked.values())


def masked_texts(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    return [r.text for r in personal.mask_personal_data(docs).orderBy("doc_id").collect()]


def test_more_unknown_than_known_values(spark):
    # Made-up numbers: few of the fixed form, more of another, one text many times, and a pattern that mostly stands before words.
    texts = [f"call me +1 (555) 010-{i}999 or write to +1 (555) 010-{i}999" for i in range(4)] + [f"call me 555.01{i}" for i in range(10, 19)]
    texts += ["call me later"] * 30 + ["write to 555.0177"] + [f"write to the office {w}" for w in ("a", "b", "c")]
    got = masked_texts(spark, texts)
    assert got[4:13] == ["call me [PHONE]"] * 9
    assert got[13:] == texts[13:]


def test_found_values_lead_to_further_patterns(spark):
    # Made-up numbers: only "call me" stands before the fixed form; "reach me" shares its other numbers, "text me" those of "reach me".
    texts = [f"call me +1 (555) 010-{i}999" for i in range(4)] + [f"call me 555.010{i}" for i in range(4)]
    texts += [f"reach me 555.010{i}" for i in range(8)] + [f"text me 555.010{i}" for i in range(4, 12)] + [f"section number 2024.{i}" for i in range(8)]
    got = masked_texts(spark, texts)
    assert got[8:16] == ["reach me [PHONE]"] * 8 and got[16:24] == ["text me [PHONE]"] * 8
    assert got[24:] == texts[24:]


def test_columns_of_any_name_stay(spark):
    docs = spark.createDataFrame([(1, "a@b.cd x", "s", "b", "k"), (1, "a@b.cd x", "s", "b", "k"), (None, None, None, None, None)], "doc_id long, text string, spans string, base string, _key string")
    got = personal.mask_personal_data(docs)
    assert got.columns == docs.columns
    assert sorted(got.collect(), key=str) == sorted([(1, "[EMAIL] x", "s", "b", "k")] * 2 + [(None,) * 5], key=str)


def test_many_matches_in_one_text(spark):
    # Made-up addresses and numbers; spans overlap, and there are more than a block holds.
    text = "".join(f"é user{i}@mail.example, card 4111 1111 1111 1111 ref 1{i}22.5 id{i}99887 +1 (555) 010-9999@x.yz;" for i in range(3 * personal.BLOCK))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    want, at = [], 0
    spans = sorted((m.start(), i, m.end(), k) for i, (k, (p, ok)) in enumerate(FORMS.items()) for m in re.finditer(p, text) if ok(m[0]))
    for start, _, end, kind in spans:
        if start >= at:
            want += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    assert personal.mask_personal_data(docs).first().text == "".join(want) + text[at:]


def test_tokens_apart_from_spans(spark):
    random.seed(8)
    rows = []
    for _ in range(300):
        cuts = sorted(random.sample(range(200), 12))
        rows.append(([(a, b, "v", "w") for a, b in zip(cuts[::2], cuts[1::2])], [(a, a + random.randint(1, 30)) for a in random.sample(range(200), random.randint(0, 4))]))
    data = spark.createDataFrame(rows, f"tokens array<{personal.SPAN}>, base array<struct<start: int, stop: int>>")
    for row in data.select("*", personal.apart(F.col("tokens"), F.col("base")).alias("got")).collect():
        assert row.got == [t for t in row.tokens if not any(b.start < t.stop and b.stop > t.start for b in row.base)]
