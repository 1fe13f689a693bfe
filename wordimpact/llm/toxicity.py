"""Grading how toxic texts are, by cumulative-link ordinal regression.

Grades run from 0 (harmless) upwards.  One weight per word is shared by all
grades, and each grade has a threshold of its own: the chance of a grade
above ``j`` is ``sigmoid(score - threshold[j])``.  The sum of these chances
is the expected severity.

The model is fitted on a bounded sample of labelled documents.  Only words
whose share of toxic texts differs clearly from the average become features,
so the many harmless words of a long text cannot add up to a grade.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordimpact.llm.tables import kept
from wordimpact.sources.tables import read_table

#: The model is fitted on at most this many labelled documents, chosen by a hash of their id.
TRAINING_DOCUMENTS = 10_000

#: Grades that toxic training texts are divided into.
TOXIC_GRADES = 3

#: Standard deviations by which a feature's toxic share must exceed or miss the average.
LEAST_DEVIATION = 6.0

#: Texts with at least this expected severity are rejected.
REJECTED_FROM = 0.5

WORD = re.compile(r"[^\W\d_]+")

#: Letters of a word's beginning, which words of one stem share.
STEM = 5


def word_counts(text: str | None) -> Counter:
    """How often a text has each word, and each beginning of longer words, written with a ``*``."""
    words = Counter(WORD.findall((text or "").lower()))
    for word, n in list(words.items()):
        if len(word) > STEM:
            words[word[:STEM] + "*"] += n
    return words


@dataclass(frozen=True)
class SeverityModel:
    """Weights by word and one threshold per grade above 0, in ascending order."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def severity(self, text: str | None) -> float:
        """Expected grade of a text."""
        weights = self.weights
        score = sum(weights[w] * math.log2(1 + n) for w, n in word_counts(text).items() if w in weights)
        return sum(1 / (1 + math.exp(min(700.0, t - score))) for t in self.thresholds)


def telling_words(texts: DataFrame, share: float) -> dict[str, float]:
    """Words with how many standard deviations their number of toxic texts is off the expected one.

    ``texts`` has each text's ``words`` and whether it is ``toxic``; ``share`` of them are.
    """
    words = texts.select("toxic", F.explode("words").alias("word", "times")).groupBy("word")
    words = words.agg(F.count("*").alias("n"), F.count_if("toxic").alias("bad")).where("n >= 5")
    off = (F.col("bad") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    return {r.word: r.off for r in words.select("word", off.alias("off")).where(F.abs("off") >= LEAST_DEVIATION).collect()}


def severity_grades(texts: list[Counter], toxic: list[bool], words: dict[str, float]) -> list[int]:
    """Grades for texts labelled only toxic or not.

    Toxic texts are divided into equal parts by how many words typical of
    toxic texts they hold, repeated ones counting less, as in the score; the
    others have grade 0.
    """
    amounts = [sum(math.log2(1 + n) for w, n in t.items() if words.get(w, 0) > 0 and not w.endswith("*")) for t in texts]
    ordered = sorted(a for a, is_toxic in zip(amounts, toxic) if is_toxic)
    cuts = [ordered[len(ordered) * i // TOXIC_GRADES] for i in range(1, TOXIC_GRADES)] if ordered else []
    return [1 + sum(a >= c for c in cuts) if is_toxic else 0 for a, is_toxic in zip(amounts, toxic)]


def highest_point(value_and_slope, start, tolerance: float = 1e-6, steps: int = 1000):
    """Where a concave function is highest, by the limited-memory BFGS method.

    ``value_and_slope`` may return a value of minus infinity outside its range.
    """
    import numpy as np

    point, (value, slope), moves = start, value_and_slope(start), []
    for _ in range(steps):
        if np.abs(slope).max() < tolerance:
            break
        direction, used = slope.copy(), []
        for move, bend in reversed(moves):
            used.append(move @ direction / (move @ bend))
            direction -= used[-1] * bend
        if moves:
            direction *= moves[-1][0] @ moves[-1][1] / (moves[-1][1] @ moves[-1][1])
        for (move, bend), along in zip(moves, reversed(used)):
            direction += (along - bend @ direction / (move @ bend)) * move
        length = 1.0
        while (found := value_and_slope(point + length * direction))[0] < value + 1e-4 * length * (slope @ direction):
            length /= 2
            if length < 1e-12:
                return point
        move, bend = length * direction, slope - found[1]
        if move @ bend > 1e-12 * (bend @ bend):
            moves = [*moves[-9:], (move, bend)]
        point, (value, slope) = point + move, found
    return point


def fit_severity(texts: list[Counter], grades: list[int], features: Iterable[str], penalty: float = 1e-4) -> SeverityModel:
    """The most likely weights and thresholds for graded texts, with a small penalty on weights."""
    import numpy as np

    place = {w: i for i, w in enumerate(sorted(features))}
    if not texts or not max(grades):
        return SeverityModel({}, (1e9,))
    found = [(row, place[w], n) for row, t in enumerate(texts) for w, n in sorted(t.items()) if w in place]
    rows, columns, counts = np.array(found, dtype=np.int64).reshape(-1, 3).T
    values, at, every = np.log2(1 + counts), np.array(grades), np.arange(len(texts))

    def likelihood(point):
        weights, thresholds = point[: len(place)], point[len(place) :]
        if (np.diff(thresholds) <= 0).any():
            return -np.inf, point
        score = np.bincount(rows, values * weights[columns], len(texts))
        chance = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -500, 500)))
        # A grade's likelihood is the difference of neighbouring chances.
        chance = np.hstack([np.ones((len(texts), 1)), chance, np.zeros((len(texts), 1))])
        grade = np.maximum(chance[every, at] - chance[every, at + 1], 1e-300)
        slope = chance * (1 - chance)
        lower, upper = slope[every, at] / grade, slope[every, at + 1] / grade
        by_weight = np.bincount(columns, values * (lower - upper)[rows], len(place)) / len(texts) - penalty * weights
        by_threshold = (np.bincount(at + 1, upper, len(thresholds) + 2) - np.bincount(at, lower, len(thresholds) + 2))[1:-1] / len(texts)
        return np.log(grade).mean() - penalty / 2 * (weights @ weights), np.concatenate([by_weight, by_threshold])

    point = highest_point(likelihood, np.concatenate([np.zeros(len(place)), np.arange(1.0, max(grades) + 1)]))
    return SeverityModel({w: float(point[i]) for w, i in place.items()}, tuple(map(float, point[len(place) :])))


def train_on_labels(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> SeverityModel:
    """A model from documents labelled ``toxic`` 0 or 1; without toxic ones it finds every text harmless.

    Of texts with the same set of words, as copies have, only one is used, so
    no often repeated text passes for a rule.  Only the telling words of each
    text reach the driver, in an order that does not depend on Spark.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = documents.select("doc_id", "text").join(chosen, "doc_id")

    def count(batches):
        import hashlib

        import pyarrow as pa

        for batch in batches:
            words = [word_counts(text.as_py()) for text in batch["text"]]
            same = [hashlib.md5(" ".join(sorted(w)).encode()).hexdigest() for w in words]
            counts = pa.array([list(w.items()) for w in words], pa.map_(pa.string(), pa.int32()))
            yield pa.RecordBatch.from_arrays([counts, pa.array(same, pa.string()), batch["digest"], batch["toxic"]], ["words", "same", "digest", "toxic"])

    counted = texts.select("text", F.sha2("text", 256).alias("digest"), (F.col("toxic") > 0).alias("toxic"))
    counted = counted.mapInArrow(count, "words map<string,int>, same string, digest string, toxic boolean").groupBy("same")
    counted = kept(counted.agg(F.max_by("words", F.struct("toxic", "digest")).alias("words"), F.max("toxic").alias("toxic")), "labelled_texts")
    number, bad = counted.agg(F.count("*"), F.count_if("toxic")).first()
    telling = telling_words(counted, bad / number) if 0 < bad < number else {}
    rows = counted.select("toxic", F.map_filter("words", lambda word, _: word.isin(*telling)).alias("words")).orderBy("same").collect()
    words, toxic = [Counter(r.words) for r in rows], [r.toxic for r in rows]
    return fit_severity(words, severity_grades(words, toxic, telling), telling)


def severity(text: Column, model: SeverityModel) -> Column:
    """Expected severity of each text; a null text counts as empty."""

    @F.pandas_udf("double")
    def grade(texts):
        return texts.map(model.severity)

    return grade(F.coalesce(text, F.lit("")))


def graded_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, severity, toxic`` of every row; ``toxic`` says whether it is rejected.

    Repeated rows and rows without an id are graded one by one, and a null
    text like an empty one.  Without labels of both kinds every text is
    harmless; without documents there are no rows.
    """
    graded = documents.select("doc_id", severity(F.col("text"), train_on_labels(documents, labels)).alias("severity"))
    return graded.withColumn("toxic", F.col("severity") >= REJECTED_FROM)


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose expected severity is low, with all their columns; odd rows count as in ``graded_documents``."""
    return documents.where(severity(F.col("text"), train_on_labels(documents, labels)) < REJECTED_FROM)


def graded_documents_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of all documents."""
    return graded_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
