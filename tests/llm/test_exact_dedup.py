import hashlib
import random
import re

import pytest

from lodgewatch.llm import exact_dedup
from tests.llm.brute import by_id, documents, prose


@pytest.fixture()
def rows():
    rng = random.Random(3)
    texts = [prose(rng, n) for n in (0, 1, 5, 30, 4000)]
    made = [(i, rng.choice(texts).replace(" ", rng.choice([" ", "  ", "\n", "\t"]))) for i in range(200)]
    return [*made, (300, None), (301, " \r\x0b\x0c"), (302, "a b"), (303, "ab"), (None, "alone"), (304, "alone")]


def test_equals_grouping_in_python(spark, rows):
    bare = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    found = by_id(exact_dedup.exact_duplicates(documents(spark, rows)))
    for doc_id, text in rows:
        same = [(-len(t or ""), i is None, i or 0) for i, t in rows if bare(t) == bare(text)]
        best = min(same)
        row = found[doc_id]
        assert row["keep_id"] == (None if best[1] else best[2])
        assert row["group_size"] == len(same)
        assert row["kept"] == (row["keep_id"] == doc_id)
        assert row["text_sha256"] == hashlib.sha256(bare(text).encode()).hexdigest()


def test_one_row_of_each_text_stays_with_all_columns(spark, rows):
    docs = documents(spark, rows + rows[:50])
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    texts = [re.sub(r"[\x20\x09-\x0D]", "", r["text"] or "") for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len({re.sub(r"[\x20\x09-\x0D]", "", t or "") for _, t in rows})


def test_empty_table_and_plan_without_python(spark):
    empty = documents(spark, [])
    assert exact_dedup.exact_duplicates(empty).count() == 0
    assert exact_dedup.drop_exact_duplicates(empty).count() == 0
    plan = exact_dedup.merge_runs(exact_dedup.text_digests(empty))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan
