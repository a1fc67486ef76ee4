"""Benchmark decontamination: find test-set passages in training documents.

The word windows of the benchmark items form a hash set that is sent to all
tasks; each task scans every window of its documents, looks it up, and checks
each hit against the item's own words. Documents are only read, never shuffled.

The set sent out is bounded: items are taken in blocks of at most
``BLOCK_BYTES`` of text (an item never spans blocks), each block scans all
documents, and the findings of the blocks are combined per id and text. A
benchmark of any size is so handled whole, and each row of the documents gives
one row, whatever the number of blocks.

Defined cases: a document or item without words (null, empty, only signs) has
no windows and hits nothing; an item shorter than a window is one window of
its own length; repeated items count by their distinct ids. Empty tables give
no hits. Only the id and text columns are read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.row_keys import ROW_KEY, with_row_key
from marketlens.llm.words import ALPHANUMERIC, LOWER, Words, text_slices

WINDOW = 10
BLOCK_BYTES = 4 << 20
_LOWER = bytes(LOWER)
_FILTER_BITS = 20

_FOUND = "doc_id long, row_key long, n_words long, spans array<struct<start:long,end:long>>, items array<string>"


class WindowSet:
    """The windows of some items, by window length: sorted hashes, and where
    in the items' words each one stands."""

    def __init__(self, items: list[tuple[str, bytes]], window: int = WINDOW):
        words = Words([t for _, t in items], ALPHANUMERIC)
        self.words = [words.blob[s:e].translate(_LOWER) for s, e in zip(words.starts, words.ends)]
        self.ids = [i for i, _ in items]
        counts = np.diff(words.first)
        self.item = np.repeat(np.arange(len(items)), counts)
        self.sizes = {}
        for size in sorted({min(window, int(c)) for c in counts if c}):
            hashes, at = words.windows(size)
            own = np.minimum(counts[self.item[at]], window) == size
            hashes, at = hashes[own], at[own]
            order = np.argsort(hashes, kind="stable")
            likely = np.zeros(1 << _FILTER_BITS, dtype=bool)
            likely[(hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
            self.sizes[size] = hashes[order], at[order], likely

    def hits(self, words: Words) -> Iterator[tuple[int, int, set[int]]]:
        """(first word, one past the last, items) of every window found in ``words``."""
        for size, (known, where, likely) in self.sizes.items():
            hashes, at = words.windows(size)
            maybe = np.flatnonzero(likely[(hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
            lo = np.searchsorted(known, hashes[maybe], side="left")
            hi = np.searchsorted(known, hashes[maybe], side="right")
            for k in np.flatnonzero(hi > lo):
                begin = int(at[maybe[k]])
                own = [words.blob[s:e].translate(_LOWER)
                       for s, e in zip(words.starts[begin:begin + size], words.ends[begin:begin + size])]
                found = {int(self.item[w]) for w in where[lo[k]:hi[k]] if self.words[w:w + size] == own}
                if found:
                    yield begin, begin + size, found


def _scanner(windows: WindowSet) -> Callable:
    schema = pa.schema([
        ("doc_id", pa.int64()), ("row_key", pa.int64()), ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string()))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            words = Words(texts, ALPHANUMERIC)
            spans: dict[int, list] = defaultdict(list)
            items: dict[int, set] = defaultdict(set)
            for begin, end, found in sorted(windows.hits(words), key=lambda hit: hit[:2]):
                doc = int(np.searchsorted(words.first, begin, side="right")) - 1
                begin, end = begin - int(words.first[doc]), end - int(words.first[doc])
                items[doc] |= found
                if spans[doc] and begin <= spans[doc][-1]["end"]:
                    spans[doc][-1]["end"] = max(end, spans[doc][-1]["end"])
                else:
                    spans[doc].append({"start": begin, "end": end})
            n = range(len(texts))
            yield pa.RecordBatch.from_arrays([
                rows.column(0), rows.column(2), pa.array(np.diff(words.first)), pa.array([spans.get(i, []) for i in n], schema.field("spans").type),
                pa.array([sorted(windows.ids[k] for k in items.get(i, ())) for i in n], schema.field("items").type)], schema=schema)

    return scan


def _item_blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str, bytes]]]:
    block, size = [], 0
    rows = benchmark.select(F.col(id_col).cast("string"), F.col(text_col)).where(F.col(text_col).isNotNull())
    for item_id, text in rows.toLocalIterator():
        data = text.encode()
        if block and size + len(data) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((item_id or "", data))
        size += len(data)
    yield block


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_id: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Per document: its number of words, the word ranges that repeat benchmark
    windows (``spans``, from zero, end exclusive, merged) and the items found."""
    texts = with_row_key(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), "doc_id", "text")
    found = [texts.mapInArrow(_scanner(WindowSet(block, window)), _FOUND)
             for block in _item_blocks(benchmark, item_id, item_text)]
    if len(found) == 1:
        return found[0].drop("row_key").withColumn("items", F.array_sort(F.array_distinct("items")))
    parts = found[0]
    for more in found[1:]:
        parts = parts.unionByName(more)
    merged = """aggregate(array_sort(flatten(collect_set(spans))), cast(array() as array<struct<start:bigint,end:bigint>>),
        (done, s) -> if(size(done) > 0 and s.start <= element_at(done, -1).end,
            concat(slice(done, 1, size(done) - 1),
                   array(named_struct('start', element_at(done, -1).start, 'end', greatest(s.end, element_at(done, -1).end)))),
            concat(done, array(s))))"""
    # Rows of one id and text have equal findings: they are merged once and given out as often as there are rows.
    return parts.groupBy("doc_id", "row_key").agg(
        F.max("n_words").alias("n_words"), F.expr(merged).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        F.expr(f"explode(sequence(1, count(*) div {len(found)}))").alias("copy")).drop("row_key", "copy")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents in which no benchmark window occurs."""
    rows = with_row_key(docs, id_col, text_col)
    hit = benchmark_hits(rows, benchmark, ROW_KEY, text_col).where(F.size("spans") > 0) \
        .select(F.col("doc_id").alias(ROW_KEY)).distinct()
    return rows.join(hit, ROW_KEY, "left_anti").select(*docs.columns)


def cut_spans(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """The documents without the words that repeat benchmark windows, and
    without the signs between those words; other documents stay as they are."""
    @F.pandas_udf("string")
    def cut(texts, spans):
        return texts.combine(spans, _without)

    rows = with_row_key(docs, id_col, text_col)
    hits = benchmark_hits(rows, benchmark, ROW_KEY, text_col, window=window).where(F.size("spans") > 0) \
        .groupBy(F.col("doc_id").alias(ROW_KEY)).agg(F.first("spans").alias("_hit_spans"))  # equal for rows that share a key
    columns = [F.when(F.col("_hit_spans").isNull(), F.col(c)).otherwise(cut(c, "_hit_spans")).alias(c)
               if c == text_col else F.col(c) for c in docs.columns]
    return rows.join(hits, ROW_KEY, "left").select(*columns)


def _without(text: str | None, spans) -> str | None:
    if not text or spans is None or not len(spans):
        return text
    data = text.encode()
    words, kept, at = Words([data], ALPHANUMERIC), [], 0
    for span in spans:
        kept.append(data[at:words.starts[span["start"]]])
        at = words.ends[span["end"] - 1]
    return b"".join([*kept, data[at:]]).decode()


def decontamination_at(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark hits of all documents of a landing folder, as counts and a digest of the items."""
    hits = benchmark_hits(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return hits.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
