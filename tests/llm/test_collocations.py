import random
import re
from collections import Counter

import numpy as np
import pytest

from lodgewatch.llm import collocations, frequent_hashes
from tests.llm.brute import documents, prose


def plain_collocations(rows, top, least):
    words, counts = Counter(), {}
    for _, text, lang, _ in rows:
        lang = lang or "und"
        small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for n in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(tuple(found[i : i + n]) for i in range(len(found) - n + 1))
    result = []
    for lang, f in counts.items():
        kept = []
        for p, a in f.items():
            if len(p) == 1 or a < least:
                continue
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and b >= least and 100 * b >= 50 * a for q, b in f.items()):
                continue
            cuts = [(10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return sorted(result)


def odd_rows(rng):
    vocabulary = prose(rng, 25).split() + ["Été", "é t", "New", "York", "City", "a\x00b"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\t", ", ", ".\n", "  "]) for _ in range(n))
    rows = [(i, text(rng.randrange(60)) + rng.choice(["", "New York City!", "new york"]), rng.choice(["en", "fr", None]), None) for i in range(90)]
    return [*rows, (1, None, "en", None), (2, "", "de", None), (3, "x " * 5_000, "en", None), (3, "...", None, None)]


@pytest.mark.parametrize("block, part", [(1_000_000, 8_000_000), (37, 500)])
def test_equals_plain_counting(spark, monkeypatch, block, part):
    # Small blocks cut texts, small parts make several summaries.
    monkeypatch.setattr(collocations, "BLOCK_WORDS", block)
    monkeypatch.setattr(frequent_hashes, "PART_VALUES", part)
    rows = odd_rows(random.Random(4))
    found = collocations.collocations(documents(spark, rows), 15, 4)
    expected = plain_collocations(rows, 15, 4)
    assert len(expected) > 20
    assert sorted(map(tuple, found.collect())) == expected


def test_summary_keeps_every_frequent_name(monkeypatch):
    monkeypatch.setattr(frequent_hashes, "MERGE_AT", 50)
    rng = np.random.default_rng(1)
    names = np.concatenate([rng.integers(0, 100_000, 5_000), np.repeat(np.arange(40), 10)]).astype(np.uint32)
    rng.shuffle(names)
    parts = [np.unique(part, return_counts=True) for part in np.array_split(names, 90)]
    kept = frequent_hashes.survivors(iter(parts), len(names), 10)
    assert set(range(40)) <= set(kept.tolist())
    assert len(kept) <= 2 * len(names) // 10


def test_scores_of_huge_counts_are_exact(spark):
    a, l, r = 10**14 + 7, 3 * 10**15 + 1, 10**16 - 9
    found = spark.createDataFrame([(a, l, r)], "a long, l long, r long").select(collocations.cut_score()).first()[0]
    assert found == 10**6 * a * a // (l * r)


def test_empty_table(spark):
    assert collocations.collocations(documents(spark, []), 10).count() == 0
