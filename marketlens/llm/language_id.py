"""Language identification with averaged hashed subword embeddings.

A text is the average of the embeddings of its hashed letter runs (two to four
bytes, word ends included), put through a linear softmax. The model is small
and trained in numpy by stochastic gradient descent on a bounded sample of
labelled documents: at most ``PER_LANGUAGE`` of each language, at most
``MAX_TRAINING_BYTES`` of each, whole texts and short cuts of them alike. A part of
the sample stays out of training and sets the temperature that turns scores
into probabilities. A text is rejected when its best language is, by that
probability, likelier wrong than right.

Prediction covers every document and whole texts, and only reads.

Defined cases: a null text and one without any letter are undetermined
(``und``, score 0) and rejected. With no labelled documents at all, every text
is undetermined. Repeated rows each get their own, equal result; columns other
than the id, text and label are never read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.row_keys import ROW_KEY, with_row_key
from marketlens.llm.words import text_slices, training_cut

PER_LANGUAGE = 500
MAX_TRAINING_BYTES = 20_000
BUCKETS = 1 << 13
WIDTH = 16
STEPS = 1500
#: The calibrated probability that a kept text needs.
LEAST_CONFIDENCE = 0.5
UNDETERMINED = "und"

#: Lower-cased letters as they are, other ASCII as one word end.
_LETTERS = np.zeros(256, dtype=np.uint32)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def subwords(text: bytes) -> np.ndarray:
    """How often each bucket is hit by the text's runs of two to four bytes, as shares."""
    codes = _LETTERS[np.frombuffer(b" " + text + b" ", dtype=np.uint8)]
    runs, counts = codes, np.zeros(BUCKETS)
    for size in (2, 3, 4):
        runs = (runs[:-1] * np.uint32(0x01000193)) ^ codes[size - 1:]
        if not len(runs):
            break
        counts += np.bincount((runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - 13), minlength=BUCKETS)
    return (counts / max(1.0, counts.sum())).astype(np.float32)


@dataclass
class LanguageModel:
    """Languages, the weights of each bucket (embedding times output layer), and the calibration."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _softmax((features @ self.weights + self.bias) / self.temperature)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _cuts(texts: list[bytes], rng: np.random.Generator) -> list[bytes]:
    """Each text whole, and two short cuts of it."""
    out = []
    for t in texts:
        out.append(t)
        for size in rng.integers(15, 200, 2):
            at = int(rng.integers(0, max(1, len(t) - size)))
            out.append(t[at:at + size])
    return out


def train(texts: list[bytes], labels: list[str], steps: int = STEPS, seed: int = 7) -> LanguageModel:
    """Fit embeddings and output layer; every fifth text serves calibration only."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    parts = []
    for chosen in (order[len(order) // 5:], order[:len(order) // 5]):
        features = np.array([subwords(t) for t in _cuts([texts[i] for i in chosen], rng)], dtype=np.float32).reshape(-1, BUCKETS)
        parts.append((features, np.repeat([languages.index(labels[i]) for i in chosen], 3).astype(int)))
    (x, y), (held_x, held_y) = parts

    embeddings = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    output = rng.normal(0, 0.1, (WIDTH, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    for step in range(steps):
        rows = rng.integers(0, len(x), 64)
        averaged = x[rows] @ embeddings
        error = _softmax(averaged @ output + bias)
        error[np.arange(64), y[rows]] -= 1
        rate = (1 - step / steps) / 64
        back = x[rows].T @ (error @ output.T)
        output -= 2 * rate * averaged.T @ error
        bias -= 0.1 * rate * error.sum(axis=0)
        embeddings -= 200 * rate * back
    model = LanguageModel(languages, embeddings @ output, bias)
    if len(held_x):
        model.temperature = min(np.geomspace(0.05, 5, 60), key=lambda t: _loss(model, held_x, held_y, t))
    return model


def _loss(model: LanguageModel, x: np.ndarray, y: np.ndarray, temperature: float) -> float:
    p = _softmax((x @ model.weights + model.bias) / temperature)
    return float(-np.log(p[np.arange(len(y)), y] + 1e-12).mean())


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
        per_language: int = PER_LANGUAGE, seed: int = 7) -> LanguageModel:
    """Train on at most ``per_language`` documents of each language, picked by a hash of their ids."""
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("label")) \
        .where(F.col("label").isNotNull() & (F.octet_length("text") > 0))
    first = Window.partitionBy("label").orderBy("long", F.xxhash64("id"), "id")
    picked = rows.select("id", "label", (F.octet_length("text") > MAX_TRAINING_BYTES).alias("long")) \
        .withColumn("place", F.row_number().over(first)).where(F.col("place") <= per_language).select("id").distinct()
    sample = rows.join(F.broadcast(picked), "id", "left_semi") \
        .select("id", "label", training_cut(F.col("text"), F.col("id"), MAX_TRAINING_BYTES).alias("text")).collect()
    sample.sort(key=lambda r: (r["id"], r["label"]))
    if not sample:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32))
    return train([r["text"].encode() for r in sample], [r["label"] for r in sample], seed=seed)


def _predictor(model: LanguageModel) -> Callable:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            languages, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            if model.languages:
                for at in range(0, len(texts), 256):
                    p = model.probabilities(np.array([subwords(t) for t in texts[at:at + 256]]))
                    languages[at:at + 256] = [model.languages[i] for i in p.argmax(axis=1)]
                    scores[at:at + 256] = p.max(axis=1)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(languages), pa.array(scores), rows.column(2)],
                                             names=["doc_id", "language", "score", "lettered"])
    return predict


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
             least_confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """Per document: ``language``, its probability ``score``, and whether the model rejects the text."""
    text: Column = F.col(text_col)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"),
                        F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    found = texts.mapInArrow(_predictor(model), "doc_id long, language string, score double, lettered boolean")
    known = F.col("lettered") & (F.col("language") != UNDETERMINED)
    return found.select(
        "doc_id", F.when(known, F.col("language")).otherwise(UNDETERMINED).alias("language"),
        F.when(known, F.col("score")).otherwise(0.0).alias("score"),
        (~known | (F.col("score") < least_confidence)).alias("rejected"))


def keep_identified(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents whose language the model recognises."""
    rows = with_row_key(docs, id_col, text_col)
    rejected = identify(rows, model, ROW_KEY, text_col).where("rejected").select(F.col("doc_id").alias(ROW_KEY)).distinct()
    return rows.join(rejected, ROW_KEY, "left_anti").select(*docs.columns)


def set_aside(id_col: str, parts: int, part: int) -> Column:
    """Whether a document belongs to the share that training never sees, by a checksum of its id."""
    return F.crc32(F.col(id_col).cast("string")) % parts == part


def language_id_at(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of all documents of a landing folder; a quarter is held out from training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit(docs.where(~set_aside("doc_id", 4, 2)))
    return identify(docs, model).select("doc_id", set_aside("doc_id", 4, 2).alias("held_out"),
                                        F.col("language").alias("lang_pred"), "score", "rejected")
