"""Language identification by the nearest of several centroids per language.

A text is a vector of byte n-grams, hashed to ``SIZE`` places and weighed by TF-IDF.
The labelled texts of a language form a few clusters; a text has the language of the
cluster centre it has the highest cosine with, and is marked unsure if it is farther
from it than nearly all labelled texts are from theirs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZE = 4096
CENTROIDS = 4
# Labelled texts that clusters are formed of, about: as many of each language, or all
# that it has. Where there are many languages, each still has LANGUAGE_ROWS.
SAMPLE_ROWS = 4000
LANGUAGE_ROWS = 50
# Labelled texts that may be farther off than what counts as sure.
UNSURE_SHARE = 0.005
_BLANKED = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def ngram_counts(text: str | None) -> np.ndarray:
    """Counts of 1- to 3-byte sequences of the lower-cased words, by hashed place."""
    words = b" ".join((text or "").lower().encode().translate(_BLANKED).split())
    b = np.frombuffer(b" " + words + b" ", np.uint8).astype(np.uint32)
    pairs = b[:-1] * 251 + b[1:]
    threes = pairs[:-1] * 251 + b[2:]
    hashed = [(x * np.uint32(2654435761)) >> np.uint32(20) for x in (b, pairs + 70_000, threes + 900_000)]
    return np.bincount(np.concatenate(hashed), minlength=SIZE)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-9)


@dataclass
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    sure_from: float = 0.0

    def vectors(self, texts: pd.Series) -> np.ndarray:
        counts = np.array([ngram_counts(t) for t in texts], np.float32).reshape(-1, SIZE)
        return _unit(np.log1p(counts) * self.idf)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each vector's nearest centroid, and the cosine with it."""
        cosine = vectors @ self.centroids.T
        best = cosine.argmax(1)
        return self.languages[best], cosine[np.arange(len(best)), best].clip(0, 1)


def _clusters(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    centres = vectors[rng.choice(len(vectors), min(CENTROIDS, len(vectors)), replace=False)]
    for _ in range(15):
        near = (vectors @ centres.T).argmax(1)
        centres = _unit(np.array([vectors[near == i].mean(0) if (near == i).any() else c for i, c in enumerate(centres)]))
    return centres


def fit_languages(labelled: DataFrame) -> LanguageModel | None:
    """Learn from rows with doc_id, text and lang; None if no row has a lang and a letter.

    Document frequencies are taken over all these rows, clusters over a sample of each
    language, however rare it is.
    """

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, n, lettered = np.zeros(SIZE, np.int64), 0, Counter()
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                found += ngram_counts(text) > 0
                n += 1
                lettered[lang] += has_letter(text)
        yield pd.DataFrame({"n": [n], "found": [found.tobytes()], "lettered": [dict(lettered)]})

    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    parts = usable.select("text", "lang").mapInPandas(frequencies, "n long, found binary, lettered map<string, long>")
    total, found, lettered = 0, np.zeros(SIZE, np.int64), Counter()
    for part in parts.toLocalIterator():
        total, found = total + part["n"], found + np.frombuffer(part["found"], np.int64)
        lettered.update(part["lettered"])
    lettered = +lettered
    if not lettered:
        return None
    model = LanguageModel(np.log((1 + total) / (1 + found)).astype(np.float32) + 0.1, np.empty(0), np.empty(0))

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[batch["text"].map(has_letter).astype(bool)]
            rows = [v.tobytes() for v in model.vectors(batch["text"]).astype(np.float32)]
            yield pd.DataFrame({"key": batch["doc_id"].astype(str), "lang": batch["lang"], "vector": rows})

    size, slots = max(SAMPLE_ROWS // len(lettered), LANGUAGE_ROWS), 1 << 30
    shares = [(lang, int(min(1.0, size / n) * slots)) for lang, n in lettered.items()]
    below = F.broadcast(labelled.sparkSession.createDataFrame(shares, "lang string, below long"))
    slot = F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots))
    chosen = usable.select("doc_id", "text", "lang").join(below, "lang").filter(slot < F.col("below")).drop("below")
    sample = chosen.mapInPandas(vectors, "key string, lang string, vector binary").toPandas().sort_values("key")
    rng = np.random.default_rng(0)
    rows = np.stack([np.frombuffer(v, np.float32) for v in sample["vector"]])
    centres = {lang: _clusters(rows[(sample["lang"] == lang).to_numpy()], rng) for lang in sorted(sample["lang"].unique())}
    model.centroids = np.concatenate(list(centres.values())).astype(np.float32)
    model.languages = np.array([lang for lang, c in centres.items() for _ in c], object)
    # Each text stands for as many as its language has to one in the sample.
    weights = sample["lang"].map(lettered) / sample["lang"].map(sample["lang"].value_counts())
    cosine = model.nearest(rows)[1]
    model.sure_from = float(np.quantile(cosine, UNSURE_SHARE, weights=weights.to_numpy(float), method="inverted_cdf"))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Per document: doc_id, lang_pred, score (cosine with the nearest centroid, 0 to 1)
    and sure.

    Null texts and texts without a letter are ``und`` with score 0, as is every text
    if the model is None. Rows that repeat an id are judged one by one.
    """

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                known = part["text"].map(has_letter).to_numpy(bool) & (model is not None)
                lang, score = np.full(len(part), "und", object), np.zeros(len(part))
                if known.any():
                    lang[known], score[known] = model.nearest(model.vectors(part["text"][known]))
                sure = known & (score >= (model.sure_from if model else 0))
                yield pd.DataFrame({"doc_id": part["doc_id"], "lang_pred": lang, "score": score, "sure": sure})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(each, f"doc_id {id_type}, lang_pred string, score double, sure boolean")
