"""One entry point per corpus operator, taking (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.llm import (
    byte_bpe,
    collocations,
    exact_dedup,
    language_id,
    quality_rules,
    repeated_passages,
    repeated_text,
    rule_ensemble,
    simhash,
    source_mix,
    text_stats,
    toxicity,
)
from lodgewatch.llm.common import id_remainder, lowest_label, read, stored

TOKENIZER_FILE = "byte_bpe_multi_50k.tiktoken"
SHINGLE_WORDS = 4
FINGERPRINT_BITS = 4
SOURCE_WEIGHTS = [5, 2, 1]
MIX_SHARE = 1.5
# Score from which on a document counts as good.
GOOD_FROM = 0.7
# Phrases listed for each language.
PHRASES_PER_LANGUAGE = 2000


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints link them."""
    return simhash.near_duplicates(read(spark, tables_dir, "documents"), SHINGLE_WORDS, FINGERPRINT_BITS)


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document that stays for each text, white space aside."""
    return exact_dedup.exact_duplicates(read(spark, tables_dir, "documents")).drop("as_is")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    sizes = stored(source_mix.word_counts(read(spark, tables_dir, "documents")), "document-sizes")
    _, per_document = source_mix.mix_sources(sizes, SOURCE_WEIGHTS, MIX_SHARE)
    return per_document.select("doc_id", "size", "source_size", "target", "taken", "source")


def tokenizer_path(folder: str | None = None) -> str:
    """The rank file in a folder of tokenizers, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of what they decode to."""
    coded = byte_bpe.encode_documents(read(spark, tables_dir, "documents"), byte_bpe.read_ranks(tokenizer_path()))
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of them; the rest is held out."""
    docs = read(spark, tables_dir, "documents")
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    found = language_id.identify_languages(docs, language_id.fit_languages(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "sure")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    found = quality_rules.quality_verdicts(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly"
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected toxicity grade of every document."""
    return toxicity.toxic_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document by rules learnt from three quarters of the labels."""
    counts = stored(text_stats.document_counts(read(spark, tables_dir, "documents")), "document-counts")
    measured = counts.select("doc_id", *[c.alias(name) for name, c in text_stats.shares().items()])
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    labels = lowest_label(read(spark, tables_dir, "labels"), "quality")
    rules = rule_ensemble.fit_rules(measured.join(labels.filter(~held_out), "doc_id"))
    score = rules.score()
    return measured.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_FROM).cast("int")
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps once passages that occur elsewhere too are removed."""
    found = repeated_text.remove_repeated(read(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The firmest phrases of two and three words in each language."""
    return collocations.collocations(read(spark, tables_dir, "documents"), PHRASES_PER_LANGUAGE)


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps once passages that an earlier one has are removed."""
    found = repeated_passages.remove_repeated_passages(read(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
