import random

import pytest

from lodgewatch.llm import source_mix
from tests.llm.brute import documents, prose

WEIGHTS = [5, 2, 1]


def plain_targets(sizes, share, epochs):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(order)}
    total, full = share * sum(sizes.values()), set()
    while True:
        rest = total - sum(epochs * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in sizes if s not in full)
        target = {s: epochs * sizes[s] if s in full else rest * weight[s] / open_weight for s in sizes}
        over = {s for s in sizes if s not in full and target[s] > epochs * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.fixture()
def docs(spark):
    rng = random.Random(11)
    rows = [(i, prose(rng, rng.randint(0, 400)), None, rng.choice(["a", "a", "a", "b", "ü", None, "c"])) for i in range(300)]
    return documents(spark, [*rows, (900, None, None, "b"), (901, " ", None, "only empty"), (902, prose(rng, 9000), None, "c")])


def test_targets_are_met_and_reruns_agree(docs):
    sizes = source_mix.word_counts(docs)
    per_source = {r[0]: r[1] for r in sizes.groupBy("source").sum("size").collect()}
    targets = plain_targets(per_source, 1.5, 2)
    mix, per_document = source_mix.mix_sources(sizes, WEIGHTS, 1.5)
    rows = per_document.collect()
    assert len(rows) == 303
    for r in rows:
        assert r["target"] == pytest.approx(targets[r["source"]])
        assert 0 <= r["taken"] <= 2 * r["size"]
    for source, target in targets.items():
        assert abs(sum(r["taken"] for r in rows if r["source"] == source) - target) <= 1
    again = source_mix.mix_sources(sizes.repartition(5), WEIGHTS, 1.5)[1].collect()
    assert sorted((r["doc_id"], r["taken"]) for r in again) == sorted((r["doc_id"], r["taken"]) for r in rows)


def test_every_stretch_of_the_schedule_has_the_target_shares(spark):
    rows = [(i, "s" + str(i % 3), 1000) for i in range(600)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mix, per_document = source_mix.mix_sources(sizes, [4, 2, 1], 0.7, block_words=100)
    source = {i: s for i, s, _ in rows}
    shares = {r["source"]: r["target"] / (0.7 * 600_000) for r in per_document.collect()}
    found = mix.collect()
    for start in range(0, 4000, 800):
        part = [r for r in found if start <= r["slot"] < start + 800]
        words = sum(r["to_word"] - r["from_word"] for r in part)
        for s, share in shares.items():
            own = sum(r["to_word"] - r["from_word"] for r in part if source[r["doc_id"]] == s)
            assert own / words == pytest.approx(share, abs=0.02)


def test_documents_repeat_as_the_mix_takes_them(spark, docs):
    mixed = source_mix.mix_documents(docs, WEIGHTS, 1.5)
    assert mixed.columns == docs.columns
    assert 300 < mixed.count() <= 600
    empty = documents(spark, [])
    assert source_mix.mix_documents(empty, WEIGHTS, 1.5).count() == 0
    assert source_mix.mix_documents(documents(spark, [(1, None), (2, "")]), WEIGHTS, 1.5).count() == 0
