"""Incremental removal of lines that many documents share.

An exact table counts for each line key in how many documents it occurs.
Sharded cuckoo filters hold the keys that reached the limit. Adding documents
raises counts, deleting documents lowers them; keys that cross the limit are
inserted into, or deleted from, the filter of their shard, so an index that
has seen documents come and go equals one built from those that are left.

Documents are cleaned with the filters alone. A filter may also hit on a key it
doesn't hold, so every key of the exact table below the limit is tried once
and the few false hits are listed; with that list the filters are exact for
all lines counted. Filters go to the tasks in blocks of at most
``BLOCK_BYTES``, so the memory needed doesn't follow the corpus.

A key is the line without white space at its ends and with A-Z in lower case.
Defined cases: an empty key is never counted or dropped; a null or empty text
is one empty line; repeated rows count as documents of their own; an empty
table gives an empty result. Only the id and text columns are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.words import mix
from marketlens.session import ensure_checkpoint_dir

LEAST_DOCUMENTS = 10
KEYS_PER_SHARD = 100_000
BLOCK_BYTES = 64 << 20
SLOTS = 4
MAX_MOVES = 500

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class CuckooFilter:
    """A set of 128-bit keys as 32-bit fingerprints, each in one of two buckets.
    When a table is full, another joins it; lookups and deletions try all."""

    def __init__(self, tables: list[np.ndarray]):
        self.tables = tables

    @staticmethod
    def empty_table(keys: int) -> np.ndarray:
        buckets = 1 << max(2, int(np.ceil(np.log2(max(1, keys) / SLOTS / 0.8))))
        return np.zeros((buckets, SLOTS), dtype=np.uint32)

    @staticmethod
    def _places(table: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mask = np.uint64(len(table) - 1)
        prints = np.maximum((b >> np.uint64(32)).astype(np.uint32), np.uint32(1))
        first = mix(a) & mask
        return prints, first.astype(np.int64), (first ^ (mix(prints.astype(np.uint64)) & mask)).astype(np.int64)

    def contains(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        found = np.zeros(len(a), dtype=bool)
        for table in self.tables:
            prints, first, second = self._places(table, a, b)
            found |= ((table[first] == prints[:, None]) | (table[second] == prints[:, None])).any(axis=1)
        return found

    def insert(self, a: np.ndarray, b: np.ndarray) -> None:
        for k in range(len(a)):
            if not self.tables or not self._put(self.tables[-1], a[k:k + 1], b[k:k + 1]):
                self.tables.append(self.empty_table(len(a) - k))
                self._put(self.tables[-1], a[k:k + 1], b[k:k + 1])

    def _put(self, table: np.ndarray, a: np.ndarray, b: np.ndarray) -> bool:
        prints, first, second = self._places(table, a, b)
        mark, at = prints[0], int(first[0])
        moved = []
        for bucket in (at, int(second[0])):
            free = np.flatnonzero(table[bucket] == 0)
            if len(free):
                table[bucket, free[0]] = mark
                return True
        for move in range(MAX_MOVES):
            slot = move % SLOTS
            moved.append((at, slot, table[at, slot]))
            table[at, slot], mark = mark, table[at, slot]
            at ^= int(mix(np.array([mark], dtype=np.uint64))[0]) & (len(table) - 1)
            free = np.flatnonzero(table[at] == 0)
            if len(free):
                table[at, free[0]] = mark
                return True
        for bucket, slot, before in reversed(moved):
            table[bucket, slot] = before
        return False

    def delete(self, a: np.ndarray, b: np.ndarray) -> None:
        """Remove keys that were inserted."""
        for k in range(len(a)):
            for table in reversed(self.tables):
                prints, first, second = self._places(table, a[k:k + 1], b[k:k + 1])
                held = [(bucket, slot) for bucket in (int(first[0]), int(second[0]))
                        for slot in np.flatnonzero(table[bucket] == prints[0])]
                if held:
                    table[held[0]] = 0
                    break


def line_keys(text: Column) -> Column:
    """Two 64-bit hashes for each line, null for an empty key."""
    lines = F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), "\n", -1)
    return F.transform(F.transform(lines, lambda line: F.trim(line, F.lit(" \t\n\x0b\x0c\r"))), lambda key: F.when(
        key != "", F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))))


def line_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """In how many documents (``n``) each line key (``a``, ``b``) occurs."""
    return docs.select(F.explode(F.array_distinct(line_keys(F.col(text_col)))).alias("key")) \
        .where("key is not null").groupBy("key.a", "key.b").agg(F.count("*").alias("n"))


def _shard(shards: int) -> Column:
    return F.pmod(F.col("a"), F.lit(shards)).cast("int")


def _updated(key: tuple, changes: pa.Table, tables: pa.Table) -> pa.Table:
    filter = CuckooFilter([np.frombuffer(t, dtype=np.uint32).reshape(-1, SLOTS).copy() for t in tables["slots"].to_pylist()])
    a, b, enters = (changes[c].to_numpy() for c in ("a", "b", "enters"))
    a, b = a.view(np.uint64), b.view(np.uint64)
    filter.delete(a[~enters], b[~enters])
    filter.insert(a[enters], b[enters])
    return pa.table({"shard": pa.array([key[0].as_py()] * len(filter.tables), pa.int32()),
                     "slots": pa.array([t.tobytes() for t in filter.tables], pa.binary())})


def _filters(blocks: list) -> dict[int, CuckooFilter]:
    tables: dict[int, list] = {}
    for shard, slots in blocks:
        tables.setdefault(shard, []).append(np.frombuffer(slots, dtype=np.uint32).reshape(-1, SLOTS))
    return {shard: CuckooFilter(t) for shard, t in tables.items()}


def _hits(filters: dict[int, CuckooFilter], shards: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    found, shard = np.zeros(len(a), dtype=bool), a % shards
    order = np.argsort(shard, kind="stable")
    ends = np.searchsorted(shard[order], np.arange(shards + 1))
    for s, filter in filters.items():
        own = order[ends[s]:ends[s + 1]]
        found[own] = filter.contains(a[own].view(np.uint64), b[own].view(np.uint64))
    return found


def _hit_keys(blocks: list, shards: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = _filters(blocks)
        for batch in batches:
            yield batch.filter(pa.array(_hits(filters, shards, batch.column(0).to_numpy(), batch.column(1).to_numpy())))
    return run


def _hit_lines(blocks: list, shards: int, false_hits: list) -> Callable:
    """The positions of the lines to drop, for each document that has any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters, false = _filters(blocks), set(false_hits)
        for batch in batches:
            lines = batch.column(2)
            keys = lines.flatten()
            a, b = (keys.field(i).fill_null(0).to_numpy(zero_copy_only=False) for i in (0, 1))
            found = _hits(filters, shards, a, b) & keys.is_valid().to_numpy(zero_copy_only=False)
            at = np.flatnonzero(found)
            if false:
                at = np.array([k for k in at if (a[k], b[k]) not in false], dtype=np.int64)
            first = np.concatenate([[0], np.cumsum(lines.value_lengths().to_numpy(zero_copy_only=False))])
            row = np.searchsorted(first, at, side="right") - 1
            own, starts = np.unique(row, return_index=True)
            places = pa.ListArray.from_arrays(pa.array(np.append(starts, len(at)), pa.int32()), pa.array(at - first[row], pa.int32()))
            rows = batch.select([0, 1]).take(pa.array(own, pa.int64()))
            yield pa.RecordBatch.from_arrays([*rows.columns, places], names=["doc_id", "check", "places"])
    return run


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts = [], []
        for text, places in zip(batch.column(1).to_pylist(), batch.column(2)):
            lines = (text or "").split("\n")
            dropped = set() if places.values is None else set(places.values.to_numpy().tolist())
            texts.append("\n".join([line for k, line in enumerate(lines) if k not in dropped]) if dropped else text or "")
            counts.append((len(lines), len(dropped)))
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(texts, pa.string()), *(pa.array([c[i] for c in counts], pa.int64()) for i in (0, 1))],
            names=["doc_id", "text", "n_lines", "n_dropped"])


@dataclass
class LineIndex:
    """The exact counts and the filters, as tables that can be written and read back."""

    counts: DataFrame
    filters: DataFrame
    shards: int
    least: int

    @classmethod
    def of(cls, docs: DataFrame, text_col: str = "text", least: int = LEAST_DOCUMENTS) -> LineIndex:
        """An index of these documents."""
        spark = docs.sparkSession
        ensure_checkpoint_dir(spark)
        counts = line_counts(docs, text_col).checkpoint()
        shards = counts.where(F.col("n") >= least).count() // KEYS_PER_SHARD + 1
        index = cls(counts, spark.createDataFrame([], "shard int, slots binary"), shards, least)
        return index._refiltered(counts.select("a", "b", F.lit(0).alias("before"), F.col("n").alias("after")))

    def added(self, docs: DataFrame, text_col: str = "text") -> LineIndex:
        """The index with more documents."""
        return self._changed(line_counts(docs, text_col))

    def deleted(self, docs: DataFrame, text_col: str = "text") -> LineIndex:
        """The index without these documents, which it must have seen."""
        return self._changed(line_counts(docs, text_col).withColumn("n", -F.col("n")))

    def _changed(self, by: DataFrame) -> LineIndex:
        both = self.counts.select("a", "b", F.col("n").alias("before"), F.lit(0).cast("long").alias("change")) \
            .union(by.select("a", "b", F.lit(0).cast("long"), "n")).groupBy("a", "b") \
            .agg(F.sum("before").alias("before"), F.sum(F.col("before") + F.col("change")).alias("after")).checkpoint()
        counts = both.where("after > 0").select("a", "b", F.col("after").alias("n"))
        return LineIndex(counts, self.filters, self.shards, self.least)._refiltered(both)

    def _refiltered(self, changes: DataFrame) -> LineIndex:
        reached, was = F.col("after") >= self.least, F.col("before") >= self.least
        crossed = changes.where(reached != was).select(_shard(self.shards).alias("shard"), "a", "b", reached.alias("enters"))
        filters = crossed.groupBy("shard").cogroup(self.filters.groupBy("shard")) \
            .applyInArrow(_updated, "shard int, slots binary").checkpoint()
        return LineIndex(self.counts, filters, self.shards, self.least)

    def _blocks(self) -> Iterator[list]:
        block, size = [], 0
        for row in self.filters.toLocalIterator():
            if block and size + len(row["slots"]) > BLOCK_BYTES:
                yield block
                block, size = [], 0
            block.append((row["shard"], bytes(row["slots"])))
            size += len(row["slots"])
        yield block

    def cleaned(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Per document: ``text`` without the lines that reached the limit, ``n_lines`` before and ``n_dropped``.
        The documents must be among those that the index has seen."""
        docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        check = F.xxhash64("text")
        keys = docs.select("doc_id", check.alias("check"), line_keys(F.col("text")).alias("keys")).checkpoint()
        hits = None
        for block in self._blocks():
            below = self.counts.where(F.col("n") < self.least).select("a", "b")
            false = [tuple(r) for r in below.mapInArrow(_hit_keys(block, self.shards), "a long, b long").toLocalIterator()]
            found = keys.mapInArrow(_hit_lines(block, self.shards, false), "doc_id long, check long, places array<int>")
            hits = found if hits is None else hits.union(found)
        places = hits.groupBy("doc_id", "check").agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places")) \
            .withColumnRenamed("doc_id", "id").withColumnRenamed("check", "text_check")
        return docs.join(places, docs["doc_id"].eqNullSafe(places["id"]) & (check == F.col("text_check")), "left") \
            .select("doc_id", "text", "places").mapInArrow(_without_lines, "doc_id long, text string, n_lines long, n_dropped long")


def line_dedup_at(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from all documents of a landing folder, and a digest of what each keeps."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return LineIndex.of(docs).cleaned(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
