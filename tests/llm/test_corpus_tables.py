"""The corpus jobs on the test tables equal plain Python."""

import hashlib

import pytest

from lodgewatch.llm import queries, toxicity
from tests.conftest import data_dir
from tests.llm.test_collocations import plain_collocations
from tests.llm.test_repeated_passages import plain_removal


@pytest.fixture(params=["odd", "sf0.001"])
def tables(request):
    return data_dir(request.param)


def rows(spark, tables, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select(*columns).collect()]


def test_phrase_collocations(spark, tables):
    found = queries.phrase_collocations(spark, tables)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = plain_collocations(rows(spark, tables, "doc_id", "text", "lang", "source"), 2000, 10)
    assert sorted(map(tuple, found.collect())) == expected


def test_documents_without_repeated_passages(spark, tables):
    found = sorted(map(tuple, queries.documents_without_repeated_passages(spark, tables).collect()), key=str)
    expected = plain_removal(rows(spark, tables, "doc_id", "text"))
    assert found == sorted(((*r[:3], hashlib.sha256(r[3].encode()).hexdigest()) for r in expected), key=str)
    assert any(r[2] for r in found)


def test_toxicity_does_not_depend_on_how_features_are_counted(spark, monkeypatch):
    found = []
    for held in (10**9, 100):
        monkeypatch.setattr(toxicity, "FEATURES_HELD", held)
        found.append(sorted(map(tuple, queries.document_toxicity(spark, data_dir("odd")).collect()), key=str))
    assert found[0] == found[1] and found[0]
