import os

from lodgewatch.llm.token_rollups import TokenRollups

SCHEMA = "doc_id long, source string, lang string, tokenizer string, tokens long"


def test_signed_batches_add_up_and_count_once(spark, scratch):
    rollups = TokenRollups(spark, os.path.join(scratch, "rollups"))
    totals = lambda: {tuple(r) for r in rollups.totals().collect()}
    assert totals() == set()
    first = [(1, "a", "en", "v1", 10), (2, "a", None, "v1", 5), (3, "b", "en", "v1", 7), (3, "b", "en", "v1", 7), (None, None, None, "v1", 1), (1, "a", "en", "v2", 9)]
    rollups.commit("one/1", spark.createDataFrame(first, SCHEMA))
    expected = {("a", "en", "v1", 1, 10), ("a", None, "v1", 1, 5), ("b", "en", "v1", 1, 7), (None, None, "v1", 1, 1), ("a", "en", "v2", 1, 9)}
    assert totals() == expected
    # Document 1 grows and moves, 2 is deleted, an unknown one too; committing again changes nothing.
    second = spark.createDataFrame([(1, "b", "en", "v1", 12), (2, None, None, "v1", None), (99, "a", "en", "v1", None)], SCHEMA)
    for _ in range(2):
        rollups.commit("two", second)
        assert totals() == {("b", "en", "v1", 2, 19), (None, None, "v1", 1, 1), ("a", "en", "v2", 1, 9)}
    # Totals read the sums of each batch, not what it stored per document.
    assert all("/sums/" in path for path in rollups.totals().inputFiles())
    rollups.commit("three", second.limit(0))
    assert len(rollups.batches()) == 3
