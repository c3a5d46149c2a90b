import random

import pytest
import xxhash

from lodgewatch.llm import simhash
from tests.llm.brute import by_id, documents, prose


def plain_fingerprint(text, k=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\x0b", " ")
    words = [w for w in words.replace("\t", " ").replace("\n", " ").replace("\r", " ").replace("\x0c", " ").split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + k]).encode(), 42) for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits):
    """Smallest id reachable over all pairs within max_bits."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def odd_rows():
    rng = random.Random(5)
    rows = []
    for i in range(12):
        words = prose(rng, 300).split()
        for j in range(8):
            if j:
                words[rng.randrange(300)] = prose(rng, 1)
            rows.append((100 - i * 8 - j, " ".join(words)))
    return [*rows, (200, None), (201, ""), (202, "One two"), (203, "one\ttwo"), (204, prose(rng, 70_000)), (205, "É é A")]


def test_equals_all_pairs_in_python(spark):
    rows = odd_rows()
    found = by_id(simhash.near_duplicates(documents(spark, rows), 4, 4))
    prints = {i: plain_fingerprint(t) for i, t in rows}
    assert {i: int(r["fingerprint"], 16) for i, r in found.items()} == prints
    assert {i: r["component_id"] for i, r in found.items()} == plain_components(prints, 4)


def test_keys_grow_with_the_table():
    assert [simhash.agreeing_blocks(n, 4) for n in (0, 1 << 24, 1 << 25, 1 << 31)] == [2, 2, 3, 4]


@pytest.mark.parametrize("agree", [None, 3, 4])
def test_split_buckets_lose_no_link(spark, monkeypatch, agree):
    rng = random.Random(7)
    base = rng.getrandbits(64)
    values = {base} | {base ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(60)}
    values |= {rng.getrandbits(64) for _ in range(60)}
    monkeypatch.setattr(simhash, "BUCKET_PART", 9)
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint long"), 4, agree).collect()
    prints = {v[0]: v[0] % (1 << 64) for v in signed}
    group = {v: v for v in prints}
    for _ in range(len(group)):
        for a, b in links:
            assert (prints[a] ^ prints[b]).bit_count() <= 4
            group[a] = group[b] = min(group[a], group[b])
    assert group == plain_components(prints, 4)


def test_filter_keeps_one_document_of_each_group(spark):
    docs = documents(spark, odd_rows())
    kept = simhash.drop_near_duplicates(docs, 4, 4)
    assert kept.columns == docs.columns
    groups = {r["component_id"] for r in simhash.near_duplicates(docs, 4, 4).collect()}
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(groups)
    assert simhash.near_duplicates(documents(spark, []), 4, 4).count() == 0


def test_filter_keeps_one_document_where_ids_are_null_or_repeated(spark):
    rng = random.Random(9)
    rows = []
    for ids in ([None, None, None], [7, 7, 7], [None, 8, 8], [7], [None]):
        words = prose(rng, 400).split()
        rows += [(i, " ".join([*words[:-1], "end" * (n + 1)])) for n, i in enumerate(ids)]
    rows.append(rows[0])
    docs = documents(spark, rows)
    first_word = lambda text: text.split()[0]
    kept = [(first_word(r["text"]), r["doc_id"]) for r in simhash.drop_near_duplicates(docs, 4, 12).collect()]
    assert len({first_word(t) for _, t in rows}) == 5
    assert sorted(kept, key=str) == sorted(zip(dict.fromkeys(first_word(t) for _, t in rows), [None, 7, 8, 7, None]), key=str)
