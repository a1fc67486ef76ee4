"""How likely a text is, by a language model over a lattice of subwords.

The subwords are those of an existing tokenizer, and so are their first scores.
A word can be cut into subwords in many ways; its probability is the sum over
all of them, found by a forward recursion in log space. One pass of the same
recursion over all distinct training words, in which each counts once, weighs
the subwords anew; ``ROUNDS`` such passes are made.

A text is a series of words and an end. What training documents hold gives each
known word its share of all words, less a discount; the lattice spreads what
the discounts leave over every possible word, known or not. So the
probabilities of all texts add up to one, and a new word costs what its parts
suggest.

Every distinct word is counted and scored once, in a table that grows with the
documents. The at most ``COMMON`` words that make up at least that share of all
training words are sent to every task; occurrences of the others are joined to
the table, so neither a frequent word nor a large vocabulary fills one task.

Words are separated by white space, and A-Z are lower-cased first. Defined
cases: a text without words (null, empty) is an end only. Without any training
words, the tokenizer's own scores decide alone. Rows that share id and text get
equal scores. Empty tables give an empty result. Only the id, the text and the
column that marks training documents are read.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.row_keys import ROW_KEY, with_row_key
from marketlens.llm.words import LOWER, mix, text_slices
from marketlens.session import ensure_checkpoint_dir

ROUNDS = 2
COMMON = 1 << 17
#: So many subwords are taken as drawn by the tokenizer's own scores before training words are seen.
PRIOR = 1000.0
_SPAN = 4096
_CELLS = 1 << 17
_HELD_WORDS = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_LOWER = bytes(LOWER)


@dataclass
class Lattice:
    """Subwords as bytes, a leading space standing for the start of a word, and
    their log probabilities. Every single byte is a subword too."""

    pieces: list[bytes]
    logs: np.ndarray

    @classmethod
    def read(cls, path: str | None = None) -> Lattice:
        """The vocabulary of a sentencepiece model whose scores are ranks: the
        probability of a subword falls with its rank by Zipf's law. By default
        the multilingual vocabulary in the folder TOKENIZER_DIR."""
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        ranks = {model.id_to_piece(i).replace("▁", " ").encode(): -model.get_score(i) for i in ids}
        # Texts are lower-cased, and a space can only begin a subword.
        ranks = {p: rank for p, rank in ranks.items() if p == p.translate(_LOWER) and b" " not in p[1:]}
        return cls.of({p: 1 / (2 + rank) for p, rank in ranks.items()}, rarest=1 / (2 + len(ids)))

    @classmethod
    def of(cls, weights: dict[bytes, float], rarest: float) -> Lattice:
        weights = {bytes([b]): rarest for b in range(256)} | weights
        pieces = sorted(weights)
        shares = np.array([weights[p] for p in pieces])
        return cls(pieces, np.log(shares / shares.sum()))

    def __post_init__(self):
        self.longest = max(map(len, self.pieces))
        codes = np.array([self._code(p) for p in self.pieces], dtype=np.uint64)
        self.order = np.argsort(codes)
        self.codes = codes[self.order]
        self.likely = np.zeros(1 << 20, dtype=bool)
        self.likely[(self.codes >> np.uint64(44)).astype(np.int64)] = True

    @staticmethod
    def _code(piece: bytes) -> int:
        code = 0
        for byte in piece:
            code = (code * _BASE + byte + 1) % (1 << 64)
        return int(mix(np.array([code], dtype=np.uint64))[0])

    def _ending(self, data: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """For each place after the first ``reach`` bytes: which subword of one, two, ... bytes ends there (or -1), and its log probability."""
        n = data.shape[1] - reach
        ids = np.full((len(data), n, reach), -1, dtype=np.int32)
        code, power, letters = np.zeros((len(data), n), dtype=np.uint64), 1, data.astype(np.uint64) + np.uint64(1)
        for size in range(1, reach + 1):
            code = code + letters[:, reach + 1 - size:reach + 1 - size + n] * np.uint64(power)
            power = power * _BASE % (1 << 64)
            mixed = mix(code)
            at = np.nonzero(self.likely[(mixed >> np.uint64(44)).astype(np.int64)])
            wanted = mixed[at]
            found = np.minimum(np.searchsorted(self.codes, wanted), len(self.codes) - 1)
            ids[(*at, size - 1)] = np.where(self.codes[found] == wanted, self.order[found], -1)
        return ids, np.where(ids >= 0, self.logs[ids], -np.inf)

    def _forward(self, data: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The log probability of all ways to reach each place, the subwords that
        end there, and the share of the ways that each of them brings."""
        reach = before.shape[1]
        ids, logs = self._ending(data, reach)
        ways = np.concatenate([before, np.empty((len(data), ids.shape[1]))], axis=1)
        for k in range(ids.shape[1]):
            through = logs[:, k] + ways[:, k:k + reach][:, ::-1]
            most = through.max(axis=1, keepdims=True)
            np.exp(through - most, out=through)
            total = through.sum(axis=1, keepdims=True)
            ways[:, reach + k] = (most + np.log(total))[:, 0]
            logs[:, k] = through / total
        return ways, ids, logs

    def _batches(self, words: list[bytes], cut: int) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
        """Words of one length as a matrix, with room before them, and the state before the first byte."""
        lengths = defaultdict(list)
        for i, word in enumerate(words):
            lengths[len(word)].append(i)
        for length, rows in lengths.items():
            reach = min(self.longest, length)
            step = max(1, _CELLS // (min(length, cut) * reach))
            for at in range(0, len(rows), step):
                some = rows[at:at + step]
                data = np.zeros((len(some), reach + length), dtype=np.uint8)
                data[:, reach:] = np.frombuffer(b"".join([words[i] for i in some]), dtype=np.uint8).reshape(len(some), length)
                before = np.full((len(some), reach), -np.inf)
                before[:, -1] = 0
                yield some, data, before

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        """The natural log of each word's probability over all its segmentations."""
        out = np.empty(len(words))
        for rows, data, ways in self._batches([b" " + w for w in words], _SPAN):
            reach = ways.shape[1]
            for at in range(0, data.shape[1] - reach, _SPAN):
                ways = self._forward(data[:, at:at + reach + _SPAN], ways)[0][:, -reach:]
            out[rows] = ways[:, -1]
        return out

    def expected_counts(self, words: list[bytes]) -> np.ndarray:
        """How often each subword is expected in the words. Very long words are taken in parts."""
        counts = np.zeros(len(self.pieces))
        parts = [w[at:at + _SPAN] for w in (b" " + w for w in words) for at in range(0, len(w), _SPAN)]
        for _, data, before in self._batches(parts, _SPAN):
            reach = before.shape[1]
            _, ids, shares = self._forward(data, before)
            visits = np.zeros(data.shape)
            visits[:, -1] = 1
            for k in range(ids.shape[1] - 1, -1, -1):
                shares[:, k] *= visits[:, reach + k, None]
                visits[:, k:reach + k] += shares[:, k, ::-1]
            used = ids >= 0
            counts += np.bincount(ids[used], weights=shares[used], minlength=len(counts))
        return counts

    def reweighted(self, counts: np.ndarray, first: Lattice) -> Lattice:
        shares = counts + PRIOR * np.exp(first.logs)
        return replace(self, logs=np.log(shares / shares.sum()))


@dataclass
class Tokens:
    """What the training documents hold: words, distinct words, those seen once and twice, and ends."""

    words: int
    distinct: int
    once: int
    twice: int
    ends: int

    @property
    def total(self) -> int:
        return self.words + self.ends

    def base(self, counts: np.ndarray) -> np.ndarray:
        """The log10 probability of tokens by their counts alone, each count raised by a half."""
        distinct = self.distinct + (self.ends > 0)
        return np.log10((counts + 0.5) / (self.total + 0.5 * (distinct + 1)))

    @property
    def end(self) -> float:
        """The probability that a text ends here."""
        return (self.ends + 0.5) / (self.total + 1)

    def mixed(self, counts: np.ndarray, lattice_logs: np.ndarray) -> np.ndarray:
        """The log10 probability of words, given their counts and their log probabilities in the lattice."""
        if not self.words:
            return np.log10(1 - self.end) + lattice_logs / np.log(10)
        discount = min(0.9, max(0.1, self.once / max(1, self.once + 2 * self.twice)))
        with np.errstate(divide="ignore"):
            own = np.log(np.maximum(counts - discount, 0) / self.words)
        return np.log10(1 - self.end) + np.logaddexp(own, np.log(discount * self.distinct / self.words) + lattice_logs) / np.log(10)


def _words(text: bytes) -> list[bytes]:
    return text.translate(_LOWER).split()  # bytes split at ASCII white space only


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their number in training documents (0 for words of others), added up over many documents."""
    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    counts: Counter = Counter()
    for batch, texts in text_slices(batches, 0):
        for text, training in zip(texts, batch.column(1).to_pylist()):
            found = _words(text)
            counts.update(found if training else dict.fromkeys(found, 0))
        if len(counts) > _HELD_WORDS:
            yield rows(counts)
            counts = Counter()
    yield rows(counts)


def _expect(lattice: Lattice) -> Callable:
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(lattice.pieces))
        for _, words in text_slices(batches, 0):
            counts += lattice.expected_counts(words)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["piece", "n"])
    return expect


def _score(lattice: Lattice, tokens: Tokens) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in text_slices(batches, 0):
            counts = rows.column(1).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array(tokens.base(counts)), pa.array(tokens.mixed(counts, lattice.log_probabilities(words)))],
                names=["word", "n", "base", "score"])
    return score


_SPREAD = f"doc_id long, {ROW_KEY} long, word string, times long, own struct<n_tokens:long,n_known:long,base:double,score:double>"


def _spread(common: dict[bytes, tuple[float, float]], tokens: Tokens) -> Callable:
    """One row per document with the sums over its common words and its end, and one per other word in it."""
    end = 1, int(tokens.ends > 0), float(tokens.base(np.array([tokens.ends]))[0]), float(np.log10(tokens.end))
    kind = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("score", pa.float64())])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            doc, words, times, own = [], [], [], []
            for i, text in enumerate(texts):
                found = _words(text)
                known, base, score = end[1:]
                rare = 0
                for word, n in Counter(found).items():
                    values = common.get(word)
                    if values:
                        known += n
                        base += n * values[0]
                        score += n * values[1]
                    else:
                        words.append(word)
                        times.append(n)
                        rare += 1
                doc += [i] * (rare + 1)
                own += [None] * rare
                # No word holds a space, so this row meets none in the join, and such rows are spread evenly.
                words.append(b" %d" % (rows.column(2)[i].as_py()))
                times.append(1)
                own.append({"n_tokens": len(found) + 1, "n_known": known, "base": base, "score": score})
            at = pa.array(doc, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(at), rows.column(2).take(at), pa.array(words, pa.binary()).cast(pa.string()), pa.array(times, pa.int64()), pa.array(own, kind)],
                names=["doc_id", ROW_KEY, "word", "times", "own"])
    return spread


def lattice_scores(docs: DataFrame, training: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
                   lattice: Lattice | None = None, rounds: int = ROUNDS, common: int = COMMON) -> DataFrame:
    """Per document: ``n_tokens`` (words and one end), how many of them training
    documents hold (``n_known``), the number of all training tokens, the log10
    probability by counts alone (``base_score``) and that of the model
    (``score``). The model learns where ``training`` is true, by default everywhere."""
    ensure_checkpoint_dir(docs.sparkSession)
    chosen = F.lit(True) if training is None else F.coalesce(training, F.lit(False))
    table = docs.select(F.col(text_col).alias("text"), chosen.alias("training")).mapInArrow(_count, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    found = table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.expr("count_if(n > 0)"), F.expr("count_if(n = 1)"), F.expr("count_if(n = 2)")).first()
    tokens = Tokens(*found, docs.where(chosen).count())

    first = fitted = lattice or Lattice.read()
    for _ in range(rounds if tokens.words else 0):
        counts = np.zeros(len(first.pieces))
        for piece, n in table.where("n > 0").select("word").mapInArrow(_expect(fitted), "piece long, n double").groupBy("piece").agg(F.sum("n")).collect():
            counts[piece] = n
        fitted = fitted.reweighted(counts, first)

    values = table.mapInArrow(_score(fitted, tokens), "word string, n long, base double, score double").checkpoint()
    frequent = F.col("n") * common >= max(1, tokens.words)
    sent = {w.encode(): (base, score) for w, _, base, score in values.where(frequent & (F.col("n") > 0)).collect()}
    texts = with_row_key(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), "doc_id", "text")
    spread = texts.mapInArrow(_spread(sent, tokens), _SPREAD)
    rest = values.where(~frequent | (F.col("n") == 0)).select("word", F.col("n").alias("seen"), "base", "score")
    # Rows that share id and text are summed together, shared out again and given out as often as there are rows.
    total = lambda own, word: F.expr(f"(coalesce(sum(own.{own}), 0) + coalesce(sum({word}), 0)) / count(own)")
    return spread.join(rest, "word", "left").groupBy("doc_id", ROW_KEY).agg(
        F.expr("sum(own.n_tokens) div count(own)").alias("n_tokens"),
        total("n_known", "if(seen > 0, times, 0)").cast("long").alias("n_known"), F.lit(tokens.total).cast("long").alias("train_tokens"),
        total("base", "times * base").alias("base_score"), total("score", "times * score").alias("score"),
        F.expr("explode(sequence(1, count(own)))").alias("copy")).drop(ROW_KEY, "copy")


def lattice_scores_at(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents of a landing folder; a fifth is held out from learning."""
    held_out = F.expr("crc32(cast(doc_id as string)) % 5 = 1")
    scores = lattice_scores(spark.read.parquet(f"{folder}/documents.parquet"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
