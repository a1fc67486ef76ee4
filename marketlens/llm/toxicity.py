"""Toxicity scores from a small bidirectional recurrent network.

A word enters as two embeddings, one of the whole word and one averaged over
its runs of four characters, so that unseen forms of a known stem still count.
Gated recurrent units read a window of words in both directions, and attention
pools their states into one score. Every text is scored in overlapping windows
that cover it whole; the highest window decides.

The network is trained in numpy on a bounded sample of labelled documents: at
most ``PER_CLASS`` of each label, and at most ``MAX_TRAINING_BYTES`` of each. Labels
hold for documents, not windows, so the error of a document is passed to its
windows in proportion to how much each speaks for toxicity.

Defined cases: a null or empty text, or one without words, scores what the
bias alone gives, which is low; without labels of both kinds every text scores
0; repeated rows get equal scores; an empty table gives an empty result. Only
ids, texts and, for training, labels are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.words import ALPHANUMERIC, LOWER, Words, text_slices, training_cut

PER_CLASS = 2500
MAX_TRAINING_BYTES = 6000
WINDOW, STRIDE = 24, 16
WORD_BITS, CHAR_BITS = 13, 13
WIDTH, HIDDEN = 8, 8
EPOCHS, BATCH, RATE = 4, 32, 0.01

Weights = dict[str, np.ndarray]


def new_weights(rng: np.random.Generator) -> Weights:
    def normal(*shape: int, scale: float) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    return {"words": normal(1 << WORD_BITS, WIDTH, scale=0.1), "chars": normal(1 << CHAR_BITS, WIDTH, scale=0.3),
            "enter": normal(2 * WIDTH, 6 * HIDDEN, scale=0.3), "enter_bias": np.zeros(6 * HIDDEN, np.float32),
            "recur": normal(2, HIDDEN, 3 * HIDDEN, scale=0.3), "look": normal(2 * HIDDEN, scale=0.3),
            "out": normal(2 * HIDDEN, scale=0.3), "out_bias": np.full(1, -1, np.float32)}


class WordFeatures:
    """The distinct words of a batch with their embedding rows, and where each word of the texts finds its own."""

    def __init__(self, words: Words):
        _, first, self.place = np.unique(words.hashes, return_index=True, return_inverse=True)
        self.word = (words.hashes[first] >> np.uint64(64 - WORD_BITS)).astype(np.int64)
        data = np.frombuffer(b"  " + words.blob + b"  ", dtype=np.uint8)
        codes = np.where(ALPHANUMERIC[data], LOWER[data], 0).astype(np.uint32)
        starts, sizes = words.starts[first], words.ends[first] - words.starts[first]
        self.begin = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(starts - self.begin[:-1], sizes) + np.arange(self.begin[-1]) + 1
        runs = np.zeros(len(at), dtype=np.uint32)
        for k in range(4):
            runs = runs * np.uint32(0x01000193) ^ codes[at + k]
        self.runs = (runs * np.uint32(0x9E3779B1) >> np.uint32(32 - CHAR_BITS)).astype(np.int64)
        self.sizes = sizes

    def embedded(self, weights: Weights) -> np.ndarray:
        """One row per distinct word, and a last one for places beyond the end of a text."""
        out = np.zeros((len(self.word) + 1, 2 * WIDTH), dtype=np.float32)
        if len(self.word):
            out[:-1, :WIDTH] = weights["words"][self.word]
            out[:-1, WIDTH:] = np.add.reduceat(weights["chars"][self.runs], self.begin[:-1]) / self.sizes[:, None]
        return out

    def passed_back(self, error: np.ndarray) -> Weights:
        error = error[:-1]
        per_run = np.repeat(error[:, WIDTH:] / self.sizes[:, None], self.sizes, axis=0)
        return {"words": _summed(self.word, error[:, :WIDTH], 1 << WORD_BITS), "chars": _summed(self.runs, per_run, 1 << CHAR_BITS)}


def _summed(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(rows, weights=v, minlength=n) for v in values.T], axis=1).astype(np.float32)


def windows_of(words: Words, place: np.ndarray, none: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The overlapping windows of all texts as word places (``none`` beyond the end), how
    many words each holds, and the text it belongs to. A text without words has one empty window."""
    counts = np.diff(words.first)
    n = np.maximum(1, -(-(counts - WINDOW) // STRIDE) + 1)
    text = np.repeat(np.arange(len(counts)), n)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * STRIDE
    start = np.minimum(start, np.maximum(0, counts[text] - WINDOW))
    at = start[:, None] + np.arange(WINDOW)
    held = at < counts[text][:, None]
    places = np.full(at.shape, none)
    places[held] = place[(at + words.first[:-1][text][:, None])[held]]
    return places, held.sum(axis=1), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """One pass of windows through the network; keeps what the way back needs if ``learn``."""

    def __init__(self, weights: Weights, embedded: np.ndarray, places: np.ndarray, filled: np.ndarray, learn: bool = False):
        self.weights, self.embedded, self.places = weights, embedded, places
        gates = embedded @ weights["enter"] + weights["enter_bias"]
        gates = np.stack([gates[:, :3 * HIDDEN], gates[:, 3 * HIDDEN:]])
        self.states = np.zeros((WINDOW, 2, len(places), HIDDEN), dtype=np.float32)
        self.steps = []
        state = np.zeros((2, len(places), HIDDEN), dtype=np.float32)
        for t in range(WINDOW):
            x = np.stack([gates[0][places[:, t]], gates[1][places[:, WINDOW - 1 - t]]])
            r = np.matmul(state, weights["recur"])
            keep_reset = _sigmoid(x[..., :2 * HIDDEN] + r[..., :2 * HIDDEN])
            keep, reset = keep_reset[..., :HIDDEN], keep_reset[..., HIDDEN:]
            fresh = np.tanh(x[..., 2 * HIDDEN:] + reset * r[..., 2 * HIDDEN:])
            before, state = state, fresh + keep * (state - fresh)
            self.states[t, 0], self.states[WINDOW - 1 - t, 1] = state[0], state[1]
            if learn:
                self.steps.append((before, keep, reset, fresh, r[..., 2 * HIDDEN:]))
        both = self.weights["look"].reshape(2, 1, HIDDEN)
        look = (self.states * both).sum(axis=(1, 3))
        look[np.arange(WINDOW)[:, None] >= np.maximum(1, filled)] = -np.inf
        look = np.exp(look - look.max(axis=0))
        self.attention = look / look.sum(axis=0)
        self.pooled = (self.states * self.attention[:, None, :, None]).sum(axis=0)
        self.scores = (self.pooled * weights["out"].reshape(2, 1, HIDDEN)).sum(axis=(0, 2)) + weights["out_bias"]

    def passed_back(self, error: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Gradients of the weights and of the embedded words, from those of the scores."""
        w, out = self.weights, self.weights["out"].reshape(2, 1, HIDDEN)
        grads = {"out": (self.pooled * error[None, :, None]).sum(axis=1).ravel(), "out_bias": error.sum(keepdims=True)}
        pooled = error[None, :, None] * out
        along = (self.states * pooled).sum(axis=(1, 3))
        look = self.attention * (along - (self.attention * along).sum(axis=0))
        grads["look"] = (self.states * look[:, None, :, None]).sum(axis=(0, 2)).ravel()
        states = self.attention[:, None, :, None] * pooled + look[:, None, :, None] * w["look"].reshape(2, 1, HIDDEN)
        grads["recur"] = np.zeros_like(w["recur"])
        words = np.zeros((len(self.embedded), 6 * HIDDEN), dtype=np.float32)
        back = np.zeros((2, len(self.places), HIDDEN), dtype=np.float32)
        spread, rows = [], []
        for t in reversed(range(WINDOW)):
            before, keep, reset, fresh, recurred = self.steps[t]
            state = back + np.stack([states[t, 0], states[WINDOW - 1 - t, 1]])
            d_fresh = state * (1 - keep) * (1 - fresh ** 2)
            d_keep = state * (before - fresh) * keep * (1 - keep)
            d_reset = d_fresh * recurred * reset * (1 - reset)
            entered = np.concatenate([d_keep, d_reset, d_fresh], axis=2)
            recur = np.concatenate([d_keep, d_reset, d_fresh * reset], axis=2)
            grads["recur"] += np.matmul(before.transpose(0, 2, 1), recur)
            back = state * keep + np.matmul(recur, w["recur"].transpose(0, 2, 1))
            spread.append(entered)
            rows.append(np.stack([self.places[:, t], self.places[:, WINDOW - 1 - t]]))
        entered, rows = np.concatenate(spread, axis=1), np.concatenate(rows, axis=1)
        for d in (0, 1):
            words[:, d * 3 * HIDDEN:(d + 1) * 3 * HIDDEN] = _summed(rows[d], entered[d], len(words))
        grads["enter"], grads["enter_bias"] = self.embedded.T @ words, words.sum(axis=0)
        return grads, words @ w["enter"].T


def train(texts: list[bytes], labels: list[int], epochs: int = EPOCHS, seed: int = 3) -> Weights:
    """Fit the network with Adam; each step takes as many toxic as other documents."""
    rng = np.random.default_rng(seed)
    weights = new_weights(rng)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    classes = [[i for i, label in enumerate(labels) if label == c] for c in (0, 1)]
    per_epoch = -(-2 * max(map(len, classes)) // BATCH)
    for step in range(1, epochs * per_epoch + 1):
        chosen = np.concatenate([rng.choice(c, BATCH // 2) for c in classes])
        words = Words([texts[i] for i in chosen], ALPHANUMERIC)
        features = WordFeatures(words)
        places, filled, text = windows_of(words, features.place, len(features.word))
        network = Network(weights, features.embedded(weights), places, filled, learn=True)
        share = np.exp(network.scores - network.scores.max())
        share /= np.bincount(text, weights=share)[text] + 1e-30
        highest = np.full(len(chosen), -np.inf)
        np.maximum.at(highest, text, network.scores)
        error = _sigmoid(highest) - np.repeat([0, 1], BATCH // 2)
        grads, embedded = network.passed_back((error[text] * share / BATCH).astype(np.float32))
        grads |= features.passed_back(embedded)
        rate = RATE * (1 - step / (epochs * per_epoch + 1))
        for k, g in grads.items():
            mean, square = moments[k]
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            weights[k] -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-7)
    return weights


def scores(weights: Weights, texts: list[bytes]) -> np.ndarray:
    """The probability of the highest window of each text."""
    words = Words(texts, ALPHANUMERIC)
    features = WordFeatures(words)
    embedded = features.embedded(weights)
    places, filled, text = windows_of(words, features.place, len(features.word))
    highest = np.full(len(texts), -np.inf)
    for at in range(0, len(places), 2048):
        part = slice(at, at + 2048)
        np.maximum.at(highest, text[part], Network(weights, embedded, places[part], filled[part]).scores)
    return _sigmoid(highest)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        per_class: int = PER_CLASS, seed: int = 3) -> Weights | None:
    """Train on at most ``per_class`` documents of each label, picked by a hash of their ids; None if a label is missing."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)") \
        .groupBy("id").agg(F.max("label").alias("label"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.octet_length("text") > 0)
    # Short texts first: of a long one only a stretch is used, which may not be what its label is about.
    ranked = texts.select("id", (F.octet_length("text") > MAX_TRAINING_BYTES).alias("long")).join(known, "id")
    picked = [ranked.where(F.col("label") == label).orderBy("long", F.xxhash64("id"), "id").limit(per_class) for label in (0, 1)]
    chosen = texts.join(F.broadcast(picked[0].union(picked[1]).select("id", "label").distinct()), "id")
    sample = chosen.select("id", "label", training_cut(F.col("text"), F.col("id"), MAX_TRAINING_BYTES).alias("text")) \
        .orderBy(F.xxhash64("id"), "id", "text").limit(2 * per_class).collect()
    sample.sort(key=lambda r: (r["id"], r["text"]))
    if len({r["label"] for r in sample}) < 2:
        return None
    return train([r["text"].encode() for r in sample], [r["label"] for r in sample], seed=seed)


def _scorer(weights: Weights | None) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            found = np.zeros(len(texts)) if weights is None else scores(weights, texts)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found, pa.float64())], names=["doc_id", "score"])
    return run


def toxicity_scores(docs: DataFrame, weights: Weights | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``score``, the probability that it is toxic."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(_scorer(weights), "doc_id long, score double")


def toxicity_at(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents of a landing folder; a fifth is held out from training."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out: Column = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    weights = fit(docs.where(~held_out), labels.where(~held_out))
    return toxicity_scores(docs, weights).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
