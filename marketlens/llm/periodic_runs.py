"""Periodic runs: stretches of a text in which the same few words come round again.

A run is a stretch of consecutive words that repeats itself with a smallest
period ``q``, holds at least ``least_words`` words and ``repeats`` periods, and
cannot be extended by a neighbouring word. Looping model output, copied table
rows and stuck templates look like this.

Each text is first split by frequency. A word that occurs fewer than
``repeats`` times in a segment cannot belong to a run there, so it splits the
segment; the parts are looked at again until none splits any more. Only the
segments that survive are scanned lag by lag for words that equal the word so
many places before. A run is too long to slip between two probes of its lag,
so a scan looks at a few places per lag and extends those that match, word by
word. Time grows a little faster than the length of a text, whatever it holds.

Documents are read once and never shuffled. Words are told apart by case.

Defined cases: a null or empty text, or one of white space only, has no words,
no runs and an empty collapsed text. Repeated rows each get their own, equal
result. Empty tables give no rows. Only the id and text columns are read.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import mix, text_slices

LEAST_WORDS = 12
REPEATS = 2

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def segments(words: list, least_words: int = LEAST_WORDS, repeats: int = REPEATS) -> list[tuple[int, int]]:
    """The parts of ``words`` in which every word occurs at least ``repeats``
    times. After a split only the smaller parts are counted anew; the largest
    keeps the old counts less theirs, so no word is counted often."""
    places = defaultdict(list)
    for i, word in enumerate(words):
        places[word].append(i)
    counts = {word: len(at) for word, at in places.items()}
    found, waiting = [], [(0, len(words), counts, list(counts))]
    while waiting:
        begin, end, counts, suspects = waiting.pop()
        breaks = []
        for word in suspects:
            if 0 < counts[word] < repeats:
                first = bisect_left(places[word], begin)
                breaks += places[word][first:first + counts[word]]
        if not breaks:
            found.append((begin, end))
            continue
        breaks.sort()
        parts = [(b, e) for b, e in zip([begin, *(i + 1 for i in breaks)], [*breaks, end]) if e > b]
        largest = max(parts, key=lambda p: p[1] - p[0], default=(0, 0))
        if largest[1] - largest[0] < least_words:
            continue
        gone = Counter(words[i] for i in breaks)
        for b, e in parts:
            if (b, e) != largest:
                own = Counter(words[b:e])
                gone.update(own)
                if e - b >= least_words:
                    waiting.append((b, e, own, list(own)))
        for word, n in gone.items():
            counts[word] -= n
        waiting.append((*largest, counts, list(gone)))
    return sorted((b, e) for b, e in found if e - b >= least_words)


class LagScan:
    """The runs of one segment, given as word numbers."""

    def __init__(self, words: np.ndarray, least_words: int = LEAST_WORDS, repeats: int = REPEATS):
        self.words, self.least, self.repeats = words, least_words, repeats
        self.runs: dict[tuple[int, int], int] = {}
        n = len(words)
        # At its lag, every run has at least so many equal words in a row; probes compare that many at once.
        self.gram = min(self._equal(q) for q in range(1, max(1, least_words) + 1))
        self.codes = np.zeros(n - self.gram + 1, dtype=np.uint64)
        for k in range(self.gram):
            self.codes = self.codes * np.uint64(0x9E3779B97F4A7C15) + mix(words[k:k + len(self.codes)].astype(np.uint64) + np.uint64(1))
        # The shortest period known to run through each word, and where that run ends.
        self.period, self.reach = np.ones(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
        longest = n // repeats
        few = min(longest, int(n ** 0.5) + 1)
        for lag in range(1, few + 1):
            step = self._equal(lag) - self.gram + 1
            hits = np.flatnonzero(self.codes[:len(self.codes) - lag:step] == self.codes[lag::step]) * step
            self._settle(hits, np.full(len(hits), lag))
        lags = np.arange(few + 1, longest + 1)
        steps = np.maximum(least_words - lags, (repeats - 1) * lags) - self.gram + 1
        probe = 0
        while len(lags):
            at = probe * steps
            inside = at + lags < len(self.codes)
            lags, steps, at = lags[inside], steps[inside], at[inside]
            hit = self.codes[at] == self.codes[at + lags]
            self._settle(at[hit], lags[hit])
            probe += 1

    def _equal(self, lag: int) -> int:
        return max(self.least - lag, (self.repeats - 1) * lag)

    def _settle(self, places: np.ndarray, lags: np.ndarray) -> None:
        """Extend matching probes to whole runs, but for those inside a run known by a shorter period."""
        if not len(places):
            return
        new = (places + lags + self.gram > self.reach[places]) | (lags % self.period[places] != 0)
        for at, lag in zip(places[new].tolist(), lags[new].tolist()):
            if at + lag + self.gram <= self.reach[at] and lag % self.period[at] == 0:
                continue
            begin, end = self._extend(at, lag)
            if end - begin >= max(self.least, self.repeats * lag):
                # A stretch also repeats at multiples of its period; the smallest counts.
                self.runs[begin, end] = min(lag, self.runs.get((begin, end), lag))
                longer = self.reach[begin:end] < end
                self.period[begin:end][longer], self.reach[begin:end][longer] = lag, end

    def _extend(self, at: int, lag: int) -> tuple[int, int]:
        w, end, size = self.words, at + lag, 64
        while end < len(w):
            upto = min(len(w), end + size)
            differs = w[end:upto] != w[end - lag:upto - lag]
            if differs.any():
                end += int(differs.argmax())
                break
            end, size = upto, size * 2
        begin, size = at, 64
        while begin > 0:
            down = max(0, begin - size)
            differs = (w[down:begin] != w[down + lag:begin + lag])[::-1]
            if differs.any():
                begin -= int(differs.argmax())
                break
            begin, size = down, size * 2
        return begin, end


def find_runs(words: list, least_words: int = LEAST_WORDS, repeats: int = REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and then period."""
    if repeats < 2:
        raise ValueError("a run needs at least two periods")
    if len(words) < max(least_words, repeats):
        return []
    runs = []
    for begin, end in segments(words, least_words, repeats):
        numbers: dict = {}
        part = np.array([numbers.setdefault(w, len(numbers)) for w in words[begin:end]], dtype=np.int64)
        runs += [(begin + b, e - b, period) for (b, e), period in LagScan(part, least_words, repeats).runs.items()]
    return sorted(runs, key=lambda r: (r[0], r[2]))


def first_periods(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that a run only repeats after its first period."""
    kept, at = [], 0
    for begin, end in sorted((start + period, start + length) for start, length, period in runs):
        if end > at:
            kept += words[at:max(at, begin)]
            at = end
    return kept + words[at:]


def _finder(least_words: int, repeats: int) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            found, collapsed, sizes = [], [], []
            for text in texts:
                words = text.split()  # bytes split at ASCII white space only
                runs = find_runs(words, least_words, repeats)
                found.append([{"start": s, "length": n, "period": q} for s, n, q in runs])
                collapsed.append(b" ".join(first_periods(words, runs) if runs else words))
                sizes.append(len(words))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(sizes, pa.int64()), pa.array(found, _RUNS), pa.array(collapsed, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "runs", "collapsed"])
    return find


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  least_words: int = LEAST_WORDS, repeats: int = REPEATS) -> DataFrame:
    """Per document: its number of words, its ``runs`` (start, length and period
    in words, from zero), and the ``collapsed`` text that keeps only the first
    period of each run, its words joined by one space."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_finder(least_words, repeats),
                            "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_report(found: DataFrame) -> DataFrame:
    """Per document: its number of runs, the longest one (the first of equals),
    and digests of all runs and of the collapsed text."""
    # Of structs, array_max takes the one with the greatest first field; equal ones are told apart by the next.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")).selectExpr(
        "doc_id", "n_runs", "-longest.start as start", "longest.length as length", "-longest.period as period",
        "1000 * longest.length div -longest.period as exponent_milli", "runs_sha256", "collapsed_sha256")
