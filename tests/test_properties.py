"""Properties of the word-impact operator on generated rows (odd text and quantities included)."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wordimpact.functions.text import WORD_ALPHABET
from wordimpact.operators.impact import word_impact

WORD = re.compile(f"[{WORD_ALPHABET}]+")
PIECES = ["Óleo", "óleo", "usado", "Pilha", "9V", "1,5", "123", "ªb", "lodo", "Ção", "İ", " ", "\t", " ", "-", "°C", "n/d", "Q"]

texts = st.one_of(st.none(), st.lists(st.sampled_from(PIECES), max_size=8).map("".join))
rows = st.lists(
    st.tuples(st.sampled_from([2020, 2021, None]), st.integers(min_value=-5, max_value=50), texts, texts),
    min_size=1,
    max_size=25,
)


def _tokens(text):
    if text is None:
        return []
    return [w.lower() for w in WORD.findall(text) if not w.isdigit()]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_measures_total_weight_times_kept_tokens(spark, data):
    df = spark.createDataFrame(data, "y bigint, w long, a string, b string").selectExpr("y", "cast(w as double) AS w", "a", "b")
    for dedupe in (True, False):
        report = word_impact(df, ["a", "b"], ["y"], "w", merge_null_keys=True, dedupe_texts=dedupe).collect()
        for i, field in enumerate(["a", "b"]):
            want = sum(w * len(_tokens(r[2 + i])) for r in data for w in [float(r[1])])
            got = sum(r[field] for r in report)
            assert math.isclose(got, want, abs_tol=1e-9)
    again = word_impact(df.repartition(7), ["a", "b"], ["y"], "w").collect()
    once = word_impact(df.coalesce(1), ["a", "b"], ["y"], "w").collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, once), key=str)
