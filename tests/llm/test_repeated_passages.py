import random

import pytest

from lodgewatch.llm import repeated_passages
from tests.llm.brute import documents, prose


def plain_removal(rows, width=13):
    last = 1 << 63
    texts = [((last if i is None else i), (t or "").encode().split()) for i, t in rows]
    least = {}
    for i, words in texts:
        for p in range(len(words) - width + 1):
            window = tuple(words[p : p + width])
            least[window] = min(i, least.get(window, i))
    result = []
    for (doc_id, _), (i, words) in zip(rows, texts):
        gone = [False] * len(words)
        for p in range(len(words) - width + 1):
            if least[tuple(words[p : p + width])] < i:
                gone[p : p + width] = [True] * width
        result.append((doc_id, len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode()))
    return sorted(result, key=str)


@pytest.mark.parametrize("block, subtree", [(500_000, 2_000_000), (40, 900)])
def test_equals_brute_force(spark, monkeypatch, block, subtree):
    # Small blocks cut texts; small subtrees make common prefixes longer.
    monkeypatch.setattr(repeated_passages, "BLOCK_WORDS", block)
    monkeypatch.setattr(repeated_passages, "SUBTREE_BYTES", subtree)
    rng = random.Random(6)
    shared = [prose(rng, n) for n in (12, 13, 14, 30, 90)]
    texts = [" ".join([prose(rng, rng.randrange(30)), rng.choice(shared), prose(rng, 9), rng.choice(["", *shared])]) for _ in range(80)]
    texts += [None, "", "a " * 12, "a " * 40, "a\t" * 60 + "b", "Über\n" * 20, texts[0], texts[0], prose(rng, 9_000)]
    rows = [(i % 83 if i % 17 else None, t) for i, t in enumerate(rng.sample(texts, len(texts)))]
    found = repeated_passages.remove_repeated_passages(documents(spark, rows)).collect()
    assert sorted(map(tuple, found), key=str) == plain_removal(rows)


def test_empty_table(spark):
    assert repeated_passages.remove_repeated_passages(documents(spark, [])).count() == 0
