"""Quality rules: fixed limits, then an isolation forest on the same statistics.

Random splits isolate unusual documents after few steps. The forest's trees are
grown on good documents, with splits drawn from the range that all labelled
documents take, so what lies where no good document does is soon alone. The score
above which a document is dropped is the one that best tells labelled good and bad
documents apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgewatch.llm.common import bounded_sample, lowest_label, stored
from lodgewatch.llm.text_stats import document_counts, shares

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
FEATURES = ["symbol_share", "capital_share", "exclaim_share", "repeat_share", "dup_line_share", "distinct_share", "word_length"]
TREES = 200
DOCUMENTS_PER_TREE = 256
# Scores are compared to so many places when the threshold is set.
SCORE_PLACES = 5
# Good labelled documents that the forest may drop where none is labelled bad.
GOOD_LOST = 0.005


def _average_path(n: float) -> float:
    """Expected depth at which n values are told apart by random splits."""
    return 0.0 if n <= 1 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


@dataclass
class IsolationForest:
    """Trees as arrays: a node's feature (-1: leaf), split value, children and path length."""

    feature: np.ndarray
    split: np.ndarray
    left: np.ndarray
    right: np.ndarray
    path: np.ndarray
    roots: list[int]
    expected: float
    depth: int

    @classmethod
    def grow(
        cls, values: np.ndarray, lowest: np.ndarray, highest: np.ndarray, trees: int, per_tree: int, seed: int = 0
    ) -> IsolationForest:
        """Trees on draws of ``per_tree`` rows, split between lowest and highest."""
        rng = np.random.default_rng(seed)
        per_tree = min(per_tree, len(values))
        depth = int(np.ceil(np.log2(max(per_tree, 2))))
        nodes: list[list[float]] = []

        def add(rows: np.ndarray, low: np.ndarray, high: np.ndarray, level: int) -> int:
            at = len(nodes)
            nodes.append([-1, 0.0, at, at, level + _average_path(len(rows))])
            open_ = np.flatnonzero(high > low)
            if level < depth and len(open_) and len(rows) > 1:
                f = int(rng.choice(open_))
                split = rng.uniform(low[f], high[f])
                goes_left = rows[:, f] <= split
                nodes[at][:2] = [f, split]
                inner = np.arange(len(low)) == f
                nodes[at][2] = add(rows[goes_left], low, np.where(inner, split, high), level + 1)
                nodes[at][3] = add(rows[~goes_left], np.where(inner, split, low), high, level + 1)
            return at

        roots = [add(values[rng.choice(len(values), per_tree, replace=False)], lowest, highest, 0) for _ in range(trees)]
        table = np.array(nodes)
        whole = [table[:, i].astype(np.int32) for i in (0, 2, 3)]
        return cls(whole[0], table[:, 1], whole[1], whole[2], table[:, 4], roots, max(_average_path(per_tree), 1e-9), depth)

    def score(self, values: np.ndarray) -> np.ndarray:
        """0 to 1 per row; the shorter the average path, the higher."""
        total, rows = np.zeros(len(values)), np.arange(len(values))
        for root in self.roots:
            at = np.full(len(values), root)
            for _ in range(self.depth):
                f = self.feature[at]
                down = np.where(values[rows, f] <= self.split[at], self.left[at], self.right[at])
                at = np.where(f >= 0, down, at)
            total += self.path[at]
        return 2.0 ** (-total / len(self.roots) / self.expected)


def best_threshold(scores: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The score above which rows are dropped: the one with the best balanced accuracy.

    ``good`` and ``bad`` count the rows with each score; scores ascend. The threshold lies
    halfway between two scores that occur. Without bad rows it is the score that
    ``GOOD_LOST`` of the good ones exceed.
    """
    good_kept = np.cumsum(good) / good.sum()
    if not bad.any():
        return float(scores[np.searchsorted(good_kept, 1 - GOOD_LOST)])
    best = int(np.argmax(good_kept - np.cumsum(bad) / bad.sum()))
    return float(scores[best : best + 2].mean())


def fit_forest(labelled: DataFrame) -> tuple[IsolationForest, float] | None:
    """The forest and its threshold, from rows with ``FEATURES`` and quality (1 good, 0 not).

    Each tree is grown on its own draw of good rows, as the method has it. The range of
    the splits and the threshold come from all rows. None if no row is labelled good: then
    there is nothing to hold documents against.
    """
    drawn = bounded_sample(labelled.filter("quality = 1"), TREES * DOCUMENTS_PER_TREE)
    values = drawn.select("doc_id", *FEATURES).toPandas().sort_values(["doc_id", *FEATURES])[FEATURES].to_numpy(float)
    if not len(values):
        return None
    # Without the outermost values, which would leave most splits between a few rows.
    # Rounded, they have a bounded number of values to count.
    ranges = labelled.agg(*[F.percentile(F.round(F.col(f).cast("double"), 5), [0.005, 0.995]) for f in FEATURES]).first()
    lowest, highest = np.array(ranges, float).T
    forest = IsolationForest.grow(values, lowest, highest, TREES, DOCUMENTS_PER_TREE)

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            score = forest.score(batch[FEATURES].to_numpy(float)).round(SCORE_PLACES)
            yield pd.DataFrame({"score": score, "good": batch["quality"] == 1})

    scored = labelled.select("quality", *FEATURES).mapInPandas(each, "score double, good boolean")
    # One row per rounded score, however many rows are labelled.
    counts = scored.groupBy("score").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    table = counts.toPandas().sort_values("score")
    return forest, best_threshold(*[table[c].to_numpy() for c in ("score", "good", "bad")])


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document its counts, base_failed and kept.

    base_failed: fewer than ``MIN_WORDS`` words, or more than
    ``MAX_REPEAT_PERCENT`` percent of them in repeated windows. Other documents
    are kept unless the forest's score is above the threshold. Null texts have no
    words and fail. Without labelled good documents the base rules decide alone.
    Rows that repeat an id are judged one by one.
    """
    counts = stored(document_counts(docs), "document-counts")
    measured = counts.withColumns(shares())
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    labelled = lowest_label(labels, "quality")
    fitted = fit_forest(stored(measured.filter(~base_failed).join(labelled, "doc_id").select("doc_id", "quality", *FEATURES), "labelled-counts"))
    judged = measured.withColumn("base_failed", base_failed).drop(*(set(shares()) - set(FEATURES)))
    if fitted is None:
        return judged.drop(*FEATURES).withColumns({"anomaly": F.lit(None).cast("double"), "kept": ~F.col("base_failed")})
    forest, threshold = fitted

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            score = forest.score(batch[FEATURES].to_numpy(float))
            yield batch.drop(columns=FEATURES).assign(anomaly=score, kept=~batch["base_failed"] & (score <= threshold))

    fields = [f"{f.name} {f.dataType.simpleString()}" for f in judged.drop(*FEATURES).schema]
    return judged.mapInPandas(each, ", ".join([*fields, "anomaly double", "kept boolean"]))
