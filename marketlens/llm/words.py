"""Vectorised word hashing over batches of texts.

Words are found and hashed on the UTF-8 bytes of many texts at once: one
lookup table lower-cases A-Z, another tells word bytes from separators. Bytes
of non-ASCII characters always belong to words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Word bytes when only white space separates words.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Word bytes when everything but letters, digits and non-ASCII separates words.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_BASE = 0x9E3779B97F4A7C15
_CHUNK = 1 << 16


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS = [_powers(_BASE, _CHUNK), _powers(pow(_BASE, -1, 1 << 64), _CHUNK)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any part of them can be used."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Words:
    """The words of several texts: byte ranges in ``blob``, hashes, and for
    each text its first word and the one after its last (``first[i]`` to
    ``first[i + 1]``)."""

    def __init__(self, texts: list[bytes], word_bytes: np.ndarray):
        self.blob = b" ".join(texts) + b" "
        data = np.frombuffer(self.blob, dtype=np.uint8)
        inside = np.concatenate([[False], word_bytes[data]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[0::2], edges[1::2]
        after = np.cumsum([len(t) + 1 for t in texts])
        self.first = np.concatenate([[0], np.searchsorted(self.starts, after)])
        self.hashes = self._hashes(data)

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        out = np.empty(len(self.starts), dtype=np.uint64)
        at = 0
        while at < len(out):
            begin = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.ends, begin + _CHUNK, side="right")))
            stop = self.ends[to - 1]
            powers = _POWERS
            if stop - begin > _CHUNK:
                powers = [_powers(b, stop - begin) for b in (_BASE, pow(_BASE, -1, 1 << 64))]
            sums = np.zeros(stop - begin + 1, dtype=np.uint64)
            np.cumsum((LOWER[data[begin:stop]].astype(np.uint64) + np.uint64(1)) * powers[0][:stop - begin], out=sums[1:])
            s, e = self.starts[at:to] - begin, self.ends[at:to] - begin
            out[at:to] = (sums[e] - sums[s]) * powers[1][s]
            at = to
        return mix(out)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words within a text, and the first word of each."""
        total = len(self.hashes) - size + 1
        if total <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        h = np.zeros(total, dtype=np.uint64)
        for k in range(size):
            h *= np.uint64(_BASE)
            h += self.hashes[k:k + total]
        fits = np.ones(total, dtype=bool)
        for end in self.first[1:-1]:
            fits[max(0, end - size + 1):end] = False
        at = np.flatnonzero(fits)
        return mix(h[at]), at


def text_slices(batches: Iterable[pa.RecordBatch], column: int = 1,
                max_bytes: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches into runs of rows whose texts add up to about
    ``max_bytes`` (a longer text stands alone), each with its texts as UTF-8; null is empty."""
    for batch in batches:
        texts = [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]
        at = size = 0
        for i, t in enumerate(texts):
            if i > at and size + len(t) > max_bytes:
                yield batch.slice(at, i - at), texts[at:i]
                at, size = i, 0
            size += len(t)
        if texts:
            yield batch.slice(at), texts[at:]


def training_cut(text: Column, key: Column, max_bytes: int) -> Column:
    """A text of at most ``max_bytes`` whole; of a longer one, a stretch whose place follows from a hash of ``key``."""
    size = max_bytes // 4  # characters of at most four bytes
    start = F.pmod(F.xxhash64(key), F.greatest(F.lit(1), F.length(text) - size)) + 1
    return F.when(F.octet_length(text) <= max_bytes, text).otherwise(F.substring(text, start.cast("int"), F.lit(size)))
