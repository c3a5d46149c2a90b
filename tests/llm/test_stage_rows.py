"""Pipeline stages on rows that are hard to tell apart, made up for the test."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgewatch.llm import exact_dedup, simhash, source_mix, toxicity
from lodgewatch.llm.common import lowest_label
from tests.llm.brute import documents, prose

HELPERS = ["_row_key", "_Severity", "_copies", "_copy", "_source", "_part"]


@pytest.fixture()
def docs(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, 60), None, "a") for i in range(20)]
    return documents(spark, [*rows, rows[0], (None, prose(rng, 60)), (None, prose(rng, 60)), (None, None), (5, prose(rng, 60), None, "a"), (5, None, None, "a")])


def stages(labels):
    return {
        "toxic": lambda d: toxicity.drop_toxic(d, labels),
        "exact": exact_dedup.drop_exact_duplicates,
        "near": lambda d: simhash.drop_near_duplicates(d, 4, 4),
        "mix": lambda d: source_mix.mix_documents(d, [1], 1.0),
    }


def test_columns_named_like_helpers_stay_as_they_are(spark, docs):
    labels = spark.createDataFrame([(i, int(i < 4)) for i in range(12)], "doc_id long, toxic int")
    named = docs.withColumns({name: F.concat(F.lit(name), F.coalesce(F.col("text"), F.lit(""))) for name in HELPERS})
    for name, stage in stages(labels).items():
        found = stage(named)
        assert found.columns == named.columns, name
        rows = found.collect()
        assert rows and all(r[h] == h + (r["text"] or "") for r in rows for h in HELPERS), name
        assert stage(named.limit(0)).count() == 0, name


def test_rows_without_words_go_and_repeated_ids_are_mixed_one_by_one(docs):
    found = Counter((r["doc_id"], r["text"]) for r in source_mix.mix_documents(docs, [1], 2.0).collect())
    given = Counter((r["doc_id"], r["text"]) for r in docs.collect() if r["text"])
    assert found == {row: 2 * n for row, n in given.items()}


def test_lowest_of_different_labels_holds(spark):
    rows = [(1, 1), (1, 0), (2, 1), (2, 1), (3, None), (None, 1), (4, None), (4, 1)]
    labels = spark.createDataFrame(rows, "doc_id long, toxic int")
    assert {tuple(r) for r in lowest_label(labels, "toxic").collect()} == {(1, 0), (2, 1), (4, 1)}


def test_slope_of_the_severity_fit_equals_a_numeric_one():
    rng = np.random.default_rng(8)
    rows, features = np.repeat(np.arange(40), 3), rng.integers(0, 6, 120)
    grades = rng.integers(0, 4, 40)
    values = rng.normal(size=6 + 3)
    _, slope = toxicity.link_loss(values, rows, features, grades, 6)
    for i in range(len(values)):
        step = np.zeros_like(values)
        step[i] = 1e-5
        above, below = (toxicity.link_loss(values + s, rows, features, grades, 6)[0] for s in (step, -step))
        assert slope[i] == pytest.approx((above - below) / 2e-5, abs=1e-6)
    assert (np.diff(toxicity.thresholds_of(values[6:])) > 0).all()
