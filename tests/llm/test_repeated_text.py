import random

import numpy as np
import pytest

from lodgewatch.llm import repeated_text, suffix_arrays
from tests.llm.brute import documents, prose


@pytest.mark.parametrize("text", [b"a", b"banana", b"abab" * 100, b"\0\0\0a\0", bytes(random.Random(1).choices(b"ab", k=3000))])
def test_suffix_order_and_prefixes(text):
    order = suffix_arrays.suffix_order(np.frombuffer(text, np.uint8))
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    shared = suffix_arrays.common_prefixes(np.frombuffer(text, np.uint8), order, 50)
    for k in range(1, len(text)):
        a, b = text[order[k - 1] :], text[order[k] :]
        n = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        assert min(shared[k], 50) == min(n, 50)


def plain_removal(texts, width):
    seen, again = set(), set()
    for t in texts:
        for p in range(len(t) - width + 1):
            (again if t[p : p + width] in seen else seen).add(t[p : p + width])
    results = []
    for t in texts:
        gone = [False] * len(t)
        for p in range(len(t) - width + 1):
            if t[p : p + width] in again:
                gone[p : p + width] = [True] * width
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        results.append((len(t), sum(gone), runs, bytes(b for b, g in zip(t, gone) if not g)))
    return results


@pytest.mark.parametrize("shard", [repeated_text.SHARD_BYTES, 2000])
def test_equals_brute_force(spark, monkeypatch, shard):
    # The small shards split common anchors, so their strings are merged across shards.
    monkeypatch.setattr(repeated_text, "SHARD_BYTES", shard)
    rng = random.Random(2)
    shared = [prose(rng, n) for n in (40, 60, 200)]
    texts = [prose(rng, 30) + rng.choice(shared) + prose(rng, 40) + rng.choice(["", *shared]) for _ in range(60)]
    texts += [None, "", "x" * 199, "x" * 200, "é" * 150, "ab" * 300, texts[0], texts[0], prose(rng, 20_000)]
    rows = [(i % 67, t) for i, t in enumerate(texts)]
    found = repeated_text.remove_repeated(documents(spark, rows)).collect()
    expected = plain_removal([(t or "").encode() for _, t in rows], repeated_text.WIDTH)
    found = sorted((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found)
    assert found == sorted((i, *e) for (i, _), e in zip(rows, expected))


def test_empty_table(spark):
    assert repeated_text.remove_repeated(documents(spark, [])).count() == 0
