import corpus_pipeline
from lodgewatch.llm.common import read
from tests.conftest import data_dir


def test_stages_feed_each_other(spark):
    tables = data_dir("sf0.001")
    docs = read(spark, tables, "documents")
    assert [name for name, _ in corpus_pipeline.STAGES][0] == "toxicity"
    ids = {r["doc_id"] for r in docs.select("doc_id").collect()}
    found = corpus_pipeline.run(spark, tables).collect()
    assert found and {r["doc_id"] for r in found} < ids
    text = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert all(r["text"] == text[r["doc_id"]] and len(r["token_ids"]) == 4 * r["n_tokens"] for r in found)
