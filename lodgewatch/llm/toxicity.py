"""Toxicity: a cumulative-link model of severity grades.

A text's features are the words in it and how they begin. One set of weights places
the text on a line; ordered thresholds cut the line into grades. The result is the
expected grade.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgewatch.llm.common import bounded_sample, lowest_label, spare_name, stored

# Lengths of word beginnings, in characters: insults also occur inflected.
STEMS = (4, 5, 6, 7)
MAX_FEATURES = 4000
# A feature needs this many toxic rows and this share of all toxic rows, as rare words
# meet in toxic rows by chance where there are many; most of its own rows must be toxic.
MIN_ROWS = 3
MIN_SHARE_OF_TOXIC = 1 / 400
MIN_TOXIC_SHARE = 0.5
# Labelled rows that the model is fitted on, at most about.
SAMPLE_ROWS = 20_000
# Features that a task counts before it hands its counts on.
FEATURES_HELD = 50_000
PENALTY = 1e-4
TOXIC_FROM = 0.5
_MARKS = ".,;:!?\"'()[]{}#*$%&|<>-_~`/\\"


def words_of(text: str | None) -> set[str]:
    return {w.strip(_MARKS) for w in set((text or "").lower().split())} - {""}


def features_of(words: set[str]) -> set[str]:
    """Whole words are marked with a full stop at their end."""
    return {w[:n] for n in STEMS for w in words if len(w) > n} | {w + "." for w in words}


@dataclass
class SeverityModel:
    """Weight of each feature, and the thresholds between grades in ascending order."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def expected(self, texts: Iterator[str | None]) -> np.ndarray:
        """Expected grade of each text: the sum of the chances to be above each threshold."""
        weight = self.weights
        place = np.array([sum(weight[f] for f in features_of(words_of(t)) & weight.keys()) for t in texts], float)
        return (1 / (1 + np.exp(self.thresholds[None, :] - place[:, None]))).sum(1)


def thresholds_of(steps: np.ndarray) -> np.ndarray:
    """Ascending thresholds: the first, then each by the exponential of its step above the last."""
    return steps[0] + np.concatenate([[0.0], np.cumsum(np.exp(steps[1:]))])


def link_loss(
    values: np.ndarray, rows: np.ndarray, features: np.ndarray, grades: np.ndarray, size: int
) -> tuple[float, np.ndarray]:
    """Mean negative log-likelihood of the grades with its penalty, and its slope.

    ``values`` has a weight for each of ``size`` features, then the thresholds' steps;
    ``rows`` and ``features`` list what occurs where. A grade's likelihood is the chance
    to be at most there less the chance to be at most one grade lower.
    """
    weights, steps, n = values[:size], values[size:], len(grades)
    place = np.bincount(rows, weights[features], n)
    at_most = np.zeros((n, len(steps) + 2))
    at_most[:, 1:-1] = 1 / (1 + np.exp(np.clip(place[:, None] - thresholds_of(steps), -500, 500)))
    at_most[:, -1] = 1
    every = np.arange(n)
    upper, lower = at_most[every, grades + 1], at_most[every, grades]
    chance = np.maximum(upper - lower, 1e-12)
    loss = -np.log(chance).mean() + PENALTY / 2 * (weights**2).sum()
    of_weights = np.bincount(features, (1 - upper - lower)[rows], size) / n + PENALTY * weights
    levels = len(steps) + 1
    of_thresholds = (
        np.bincount(grades, lower * (1 - lower) / chance, levels)[1:]
        - np.bincount(grades, upper * (1 - upper) / chance, levels)[:-1]
    ) / n
    # A step moves its threshold and all above it.
    of_steps = np.cumsum(of_thresholds[::-1])[::-1] * np.concatenate([[1.0], np.exp(steps[1:])])
    return loss, np.concatenate([of_weights, of_steps])


def _fit_links(rows: np.ndarray, features: np.ndarray, grades: np.ndarray, size: int, rounds: int = 600):
    """Weights and ascending thresholds by gradient steps."""
    at_most = (grades[:, None] <= np.arange(grades.max())).mean(0).clip(1e-4, 1 - 1e-4)
    start = np.log(at_most / (1 - at_most))
    values = np.concatenate([np.zeros(size), start[:1], np.log(np.diff(start).clip(1e-3))])
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):
        _, slope = link_loss(values, rows, features, grades, size)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        values = values - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return values[:size], thresholds_of(values[size:])


def fit_severity(labelled: DataFrame) -> SeverityModel:
    """Fit on rows with doc_id, text and toxic (0 or 1), all of which are used.

    Labels only tell toxic rows from others, so grades are made of them: 0 for the
    others; toxic rows with up to the median number of telling features get 1, those
    with more 2. Without toxic rows every text is expected at grade 0.
    """
    sample = stored(labelled.select("doc_id", "text", "toxic"), "toxicity-sample")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        toxic, all_rows = Counter(), Counter()

        def counts() -> pd.DataFrame:
            # What this part never saw in a toxic row may still count against a feature.
            pairs = [(f, toxic[f], n) for f, n in all_rows.items()]
            toxic.clear()
            all_rows.clear()
            return pd.DataFrame(pairs, columns=["feature", "toxic", "n"])

        for batch in batches:
            for text, is_toxic in zip(batch["text"], batch["toxic"]):
                found = features_of(words_of(text))
                all_rows.update(found)
                if is_toxic:
                    toxic.update(found)
                if len(all_rows) > FEATURES_HELD:
                    yield counts()
        yield counts()

    all_toxic = sample.agg(F.sum("toxic")).first()[0] or 0
    telling = (
        sample.mapInPandas(count, "feature string, toxic long, n long")
        .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
        .filter((F.col("toxic") >= max(MIN_ROWS, MIN_SHARE_OF_TOXIC * all_toxic)) & (F.col("toxic") >= MIN_TOXIC_SHARE * F.col("n")))
        .orderBy(F.desc(F.col("toxic") * F.col("toxic") / F.col("n")), "feature").limit(MAX_FEATURES)
    )
    number = {r["feature"]: i for i, r in enumerate(telling.collect())}
    if not number:
        return SeverityModel({}, np.array([50.0]))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [sorted(number[f] for f in features_of(words_of(t)) & number.keys()) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "found": found})

    id_type = sample.schema["doc_id"].dataType.simpleString()
    rows = sample.mapInPandas(find, f"doc_id {id_type}, toxic long, found array<int>").toPandas().sort_values("doc_id")
    sizes = rows["found"].map(len).to_numpy()
    toxic = rows["toxic"].to_numpy() == 1
    grades = np.where(toxic, 1 + (sizes > np.median(sizes[toxic])), 0)
    at = np.repeat(np.arange(len(rows)), sizes)
    features = np.concatenate([np.asarray(f, np.int64) for f in rows["found"]])
    weights, thresholds = _fit_links(at, features, grades, len(number))
    return SeverityModel({f: float(weights[i]) for f, i in number.items()}, thresholds)


def severities(docs: DataFrame, model: SeverityModel, name: str = "severity") -> DataFrame:
    """``docs`` with a column ``name``: the expected grade of its whole text."""

    def each(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.expected(texts))

    return docs.withColumn(name, F.pandas_udf(each, "double")("text"))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of about ``SAMPLE_ROWS`` labelled documents. Of different labels of a document the lowest holds."""
    return docs.select("doc_id", "text").join(bounded_sample(lowest_label(labels, "toxic"), SAMPLE_ROWS), "doc_id")


def toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, severity (expected grade, 0 or more) and toxic (severity
    of ``TOXIC_FROM`` or more). Null and empty texts have no features and are not toxic.
    Rows that repeat an id are judged one by one; an empty table gives an empty result."""
    model = fit_severity(labelled_texts(docs, labels))
    scored = severities(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", "severity", (F.col("severity") >= TOXIC_FROM).alias("toxic"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not toxic, all columns as they were.

    Each row is judged by its text alone, also where ids are null or repeated.
    """
    model = fit_severity(labelled_texts(docs, labels))
    name = spare_name(docs, "_severity")
    return severities(docs, model, name).filter(F.col(name) < TOXIC_FROM).drop(name)
