"""Language identification: averaged embeddings of hashed subwords and a linear softmax.

A text's subwords are the 2, 3 and 4 byte runs of its lower-cased UTF-8 text. Their embeddings are
averaged and a linear layer scores the languages. The model is fitted in numpy by stochastic
gradient descent on a bounded sample of labelled documents. A held-back part of the sample sets the
softmax temperature, so that scores are honest probabilities, and the score below which a
prediction is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exemeta.llm.common import documents, ship

BUCKETS = 1 << 15
SIZES = (2, 3, 4)
UNKNOWN = "und"

#: Bytes hashed at a time, a bound on memory; neighbouring blocks overlap, so no subword is lost.
BLOCK = 1 << 20


def _subwords(text: str):
    """Arrays of subword buckets that together hold every subword of the text."""
    raw = np.frombuffer(b" " + " ".join(text.lower().split()).encode("utf-8", "replace") + b" ", np.uint8)
    for size in SIZES:
        for i in range(0, max(len(raw) - size + 1, 0), BLOCK):
            part = raw[i:i + BLOCK + size - 1].astype(np.uint32)
            n = len(part) - size + 1
            h = np.full(n, size, np.uint32)
            for k in range(size):
                h = (h ^ part[k:k + n]) * np.uint32(0x01000193)
            yield (h ^ (h >> np.uint32(15))) & np.uint32(BUCKETS - 1)


@dataclass
class LanguageModel:
    """Scores of each subword bucket for each language, already multiplied through."""

    languages: list[str]
    scores: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def predict(self, text: str) -> tuple[str, float]:
        total, n = np.zeros(len(self.languages)), 0
        for found in _subwords(text):
            total += self.scores[found].sum(0, dtype=np.float64)
            n += len(found)
        shares = _softmax(total / max(n, 1) / self.temperature)
        best = int(shares.argmax())
        return self.languages[best], float(min(shares[best], 1.0))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit(texts: list[str], languages: list[str], width: int = 16, epochs: int = 6, rate: float = 2.0,
        accuracy: float = 0.99, seed: int = 7) -> LanguageModel:
    """Train on four fifths of the rows and calibrate on the rest.

    ``accuracy`` is what accepted predictions must reach on the calibration rows.
    """
    names = sorted(set(languages))
    y = np.array([names.index(x) for x in languages])
    rng = np.random.default_rng(seed)
    table = (rng.random((BUCKETS, width), np.float32) - 0.5) / width
    weights = np.zeros((width, len(names)), np.float32)
    counted = []
    for text in texts:
        found, n = np.unique(np.concatenate([*_subwords(text), np.zeros(0, np.uint32)]), return_counts=True)
        counted.append((found, (n / max(n.sum(), 1)).astype(np.float32)))
    order = rng.permutation(len(texts))
    tuning, training = order[::5], np.delete(order, np.s_[::5])
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(training):
            found, share = counted[i]
            hidden = share @ table[found]
            error = _softmax(hidden @ weights)
            error[y[i]] -= 1
            back = weights @ error
            weights -= step * np.outer(hidden, error)
            table[found] -= step * np.outer(share, back)
    model = LanguageModel(names, table @ weights)
    raw = np.array([counted[i][1] @ model.scores[counted[i][0]] for i in tuning]).reshape(len(tuning), len(names))
    truth = y[tuning]

    def loss(t: float) -> float:
        return -np.log(np.maximum(_softmax(raw / t)[np.arange(len(truth)), truth], 1e-12)).mean()
    if len(tuning):
        model.temperature = min(np.geomspace(0.05, 20, 60), key=loss)
        shares = _softmax(raw / model.temperature)
        best = np.argsort(-shares.max(1))
        right = (shares.argmax(1) == truth)[best].cumsum() / np.arange(1, len(best) + 1)
        enough = np.flatnonzero(right >= accuracy)
        model.least_score = float(shares.max(1)[best][enough[-1]]) if len(enough) else 1.0
    return model


def train_language_model(labelled: DataFrame, per_language: int = 500) -> LanguageModel | None:
    """Fit on at most ``per_language`` rows (doc_id, text, lang) of each language.

    The sample takes the smallest hashes of doc_id, so it doesn't depend on how rows are stored.
    Spark ranks them before the shuffle, which a frequent language doesn't enlarge. Without a
    labelled row there is no model.
    """
    rows = labelled.where("lang is not null and text is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ranked = rows.select("doc_id", "lang", F.row_number().over(order).alias("place")).where(F.col("place") <= per_language)
    sample = rows.join(F.broadcast(ranked.select("doc_id").distinct()), "doc_id").select("text", "lang")
    found = sample.toPandas()
    return fit(found["text"].tolist(), found["lang"].tolist()) if len(found) else None


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict_language(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``(id, lang_pred, score, accepted)`` per row, from the whole text alone.

    A null text and one without a letter are ``und`` with score 0, as is every text without a
    model. ``accepted`` is false below the calibrated score. Repeated rows stay.
    """
    spark = docs.sparkSession
    ship(spark)
    shared = spark.sparkContext.broadcast(model)  # BUCKETS numbers a language

    def predict(batches):
        known = shared.value
        for batch in batches:
            found = [known.predict(t) if ok and known else (UNKNOWN, 0.0)
                     for t, ok in zip((t.as_py() for t in batch.column(1)), batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64()),
                 pa.array([f[0] != UNKNOWN and f[1] >= known.least_score for f in found], pa.bool_())],
                ["id", "lang_pred", "score", "accepted"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), has_letter(F.col(text_col)).alias("ok"))
    return rows.mapInArrow(predict, "id long, lang_pred string, score double, accepted boolean")


def held_out() -> Column:
    """A third of the documents, chosen by their id, whose language the model never sees."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learnt from two thirds of them."""
    docs = documents(spark, folder)
    model = train_language_model(docs.where(~held_out()))
    found = predict_language(docs, model).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
