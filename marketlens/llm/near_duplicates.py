"""Near duplicates: documents whose sets of word shingles overlap enough.

Two documents link when the Jaccard similarity of their distinct five-word
shingles reaches the threshold. The join runs on ever fewer, ever larger data:

1. Each document becomes a set size, a digest of its set, a bitmap of hashed
   shingles whose width follows the size band, and the addresses of the tiles
   it belongs to. Documents with equal sets are one class from here on.
2. A tile gathers classes that agree on four minima of hashed shingles; a pair
   at the threshold misses all ``TILES`` tiles once in 10^9 and more similar
   pairs yet more rarely. Common lines and passages open no tile of their own.
3. Within a tile, sizes and the bits of the two bitmaps bound the overlap from
   above; only pairs that could still reach the threshold have their sorted
   shingle arrays intersected, which decides.

A tile may hold a third of all documents, so its pairs are never all made.
First each class is compared with one lead per tile and the links found are
joined into components. Then only pairs of classes that share a tile but not a
component remain. Shingles that only one of these classes has bound its overlap
with every other at once, so most are settled without a partner; all pairs left
are compared. So no link that joins two components is left out.

Defined cases: a text of fewer than five words is one shingle; a null or empty
text, or one of white space only, has none and links with nothing; repeated
rows form one class; an empty table gives an empty result. Only the id and text
columns are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.components import components
from marketlens.llm.row_keys import ROW_KEY
from marketlens.llm.words import SPACED, Words, mix, text_slices
from marketlens.session import ensure_checkpoint_dir

SHINGLE = 5
#: Least similarity in percent.
PERCENT = 80
TILES, MINIMA = 40, 4
#: Bitmaps of one component that are compared together, and what a class counts besides its bitmap.
BLOCK_BYTES, CLASS_BYTES = 1 << 14, 128

_RNG = np.random.default_rng(20)
_FACTORS = _RNG.integers(0, 1 << 32, TILES * MINIMA, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RNG.integers(0, 1 << 32, TILES * MINIMA, dtype=np.uint32)


def shingle_sets(texts: list[bytes], size: int = SHINGLE) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = Words(texts, SPACED)
    hashes, at = words.windows(size)
    cut = np.searchsorted(at, words.first)
    out = []
    for i in range(len(texts)):
        few = words.hashes[words.first[i]:words.first[i + 1]]
        if 0 < len(few) < size:
            whole = np.uint64(len(few))
            for h in few:
                whole = mix(np.array([whole ^ h]))[0]
            out.append(np.array([whole]))
        else:
            out.append(np.unique(hashes[cut[i]:cut[i + 1]]))
    return out


def tile_addresses(shingles: np.ndarray) -> np.ndarray:
    """One address per tile from the minima of ``MINIMA`` hash functions each."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(TILES * MINIMA, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(least, (short[at:at + 2048] * _FACTORS[:, None] + _SHIFTS[:, None]).min(axis=1), out=least)
    address = np.arange(TILES, dtype=np.uint64)
    for column in least.reshape(TILES, MINIMA).T:
        address = mix(address ^ column)
    return address


def bitmap(shingles: np.ndarray) -> bytes:
    """Hashed shingles as bits; at least eight bits for each shingle, in a width that doubles from band to band."""
    width = max(64, 8 << int(len(shingles) - 1).bit_length())
    bits = np.zeros(width, dtype=bool)
    bits[(shingles & np.uint64(width - 1)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def folded(bits: bytes, width: int) -> np.ndarray:
    """The bitmap as it would be with fewer bytes."""
    return np.bitwise_or.reduce(np.frombuffer(bits, dtype=np.uint8).reshape(-1, width), axis=0)


def most_shared(n: int, bits: bytes, other_bits: bytes) -> int:
    """The most shingles that a set of ``n`` can share with another: each of its bits that the other lacks is one less.
    ``bits`` may leave bits out, and ``other_bits`` may have too many; the narrower width holds."""
    width = min(len(bits), len(other_bits))
    return n - int(np.bitwise_count(folded(bits, width) & ~folded(other_bits, width)).sum())


def similar(shared: int, n_a: int, n_b: int, percent: int) -> bool:
    return 100 * shared >= percent * (n_a + n_b - shared)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_slices(batches):
        sets = shingle_sets(texts)
        filled = [s if len(s) else None for s in sets]
        yield pa.RecordBatch.from_arrays([
            rows.column(0), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
            pa.array([int(mix(s ^ np.uint64(1)).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
            pa.array([None if s is None else bitmap(s) for s in filled], pa.binary()),
            pa.array([None if s is None else tile_addresses(s).view(np.int64) for s in filled], pa.list_(pa.int64())),
        ], names=["doc_id", "n", "sum_a", "sum_b", "bits", "tiles"])


def _arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_slices(batches):
        sets = pa.array([s.view(np.int64) for s in shingle_sets(texts)], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([rows.column(0), sets], names=["id", "shingles"])


def _within_bound(percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, n_a, n_b, bits_a, bits_b = (c.to_pylist() for c in batch.columns)
            keep = [similar(min(most_shared(n, x, y), most_shared(m, y, x)), n, m, percent)
                    for x, n, y, m in zip(bits_a, n_a, bits_b, n_b)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _pairs_within_bound(percent: int) -> Callable:
    """All pairs between two blocks of classes that can still reach the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty((0, 2), dtype=np.int64)]
            for block, other in zip(*(c.to_pylist() for c in batch.columns)):
                width = min(len(c["bits"]) for c in block + other)
                maps, others = (np.array([folded(c["bits"], width) for c in side]) for side in (block, other))
                n, m = np.array([[c["n"]] for c in block]), np.array([c["n"] for c in other])
                shared = np.array([np.minimum(k - np.bitwise_count(x & ~others).sum(axis=1), m - np.bitwise_count(others & ~x).sum(axis=1))
                                   for k, x in zip(n, maps)])
                i, j = np.nonzero(similar(shared, n, m, percent))
                ids, other_ids = (np.array([c["id"] for c in side]) for side in (block, other))
                found.append(np.stack([ids[i], other_ids[j]], axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found).T.copy()], names=["a", "b"])
    return run


def _linked(percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                shared = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                keep.append(similar(shared, len(x), len(y), percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


class _Join:
    """The classes of one corpus with what is needed to compare them."""

    def __init__(self, docs: DataFrame, percent: int):
        self.percent = percent
        self.most_own = (100 - percent) / percent + 1e-9
        sets = docs.mapInArrow(_describe, "doc_id long, n long, sum_a long, sum_b long, bits binary, tiles array<long>").checkpoint()
        classes = sets.where("n > 0").groupBy("n", "sum_a", "sum_b").agg(F.min("doc_id").alias("id"))
        self.members = sets.select("doc_id", "n", "sum_a", "sum_b").join(classes, ["n", "sum_a", "sum_b"], "left") \
            .select("doc_id", "n", F.coalesce("id", "doc_id").alias("id")).checkpoint()
        first = sets.join(classes.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
        self.bits = first.select(F.col("doc_id").alias("id"), "n", "bits")
        entries = first.select(F.explode("tiles").alias("tile"), F.col("doc_id").alias("id"), "n")
        shared = entries.groupBy("tile").agg(F.count("*").alias("crowd")).where("crowd > 1")
        self.entries = entries.join(shared, "tile").checkpoint()
        self.company = self.entries.groupBy("id").agg(F.sum("crowd").alias("company"))
        wanted = self.entries.select("id").distinct()
        self.arrays = docs.withColumnRenamed("doc_id", "id").join(wanted, "id", "left_semi").dropDuplicates(["id"]) \
            .select("id", "text").mapInArrow(_arrays, "id long, shingles array<long>").checkpoint()

    def within_bound(self, pairs: DataFrame) -> DataFrame:
        """Those of the pairs ``a``, ``b`` that can reach the threshold by their sizes and bits."""
        bits = {s: self.bits.select(F.col("id").alias(s), F.col("n").alias(f"n_{s}"), F.col("bits").alias(f"bits_{s}")) for s in "ab"}
        return pairs.distinct().join(bits["a"], "a").join(bits["b"], "b").select("a", "b", "n_a", "n_b", "bits_a", "bits_b") \
            .mapInArrow(_within_bound(self.percent), "a long, b long")

    def links(self, near: DataFrame) -> DataFrame:
        """Those of the pairs ``a``, ``b`` that reach the threshold."""
        sets = {s: self.arrays.select(F.col("id").alias(s), F.col("shingles").alias(f"set_{s}")) for s in "ab"}
        return near.join(sets["b"], "b").join(sets["a"], "a").select("a", "b", "set_a", "set_b") \
            .mapInArrow(_linked(self.percent), "a long, b long")

    def sizes_fit(self, most_a: str, least_b: str, most_b: str, least_a: str):
        """Whether sets of these sizes can be similar enough at all."""
        return (F.col(most_a) * 100 >= F.col(least_b) * self.percent) & (F.col(most_b) * 100 >= F.col(least_a) * self.percent)

    def lead_pairs(self) -> DataFrame:
        """Each class with one lead of every tile it is in: the class with the most
        company in all its tiles, the likely original of a group of copies."""
        entries = self.entries.join(self.company, "id")
        leads = entries.groupBy("tile").agg(F.min(F.struct(-F.col("company"), "id", "n")).alias("lead"))
        return entries.join(leads, "tile").where("id <> lead.id").withColumn("m", F.col("lead.n")) \
            .where(self.sizes_fit("n", "m", "m", "n")).select(F.col("lead.id").alias("a"), F.col("id").alias("b"))

    def own_shares(self, entries: DataFrame) -> DataFrame:
        """The entries of classes that can link at all, with ``own``: the shingles
        that no other class of the entries has, over those it shares.

        Own shingles are lost to any overlap. So two classes can only be similar
        enough if their shares add up to ``most_own`` at most, and of two
        classes above half of that none is ever compared with the other.
        """
        shingles = self.arrays.join(entries.select("id").distinct(), "id", "left_semi").select("id", F.explode("shingles").alias("shingle"))
        alone = shingles.groupBy("shingle").agg(F.count("*").alias("holders"), F.min("id").alias("id")).where("holders = 1") \
            .groupBy("id").agg(F.count("*").alias("alone"))
        return entries.join(alone, "id", "left").withColumn("alone", F.coalesce("alone", F.lit(0))).where("alone < n") \
            .withColumn("own", F.col("alone") / (F.col("n") - F.col("alone"))).where(F.col("own") <= self.most_own)

    def blocks(self, entries: DataFrame) -> DataFrame:
        """The components in blocks of classes with like shares of own shingles,
        each with about ``BLOCK_BYTES`` of bitmaps."""
        classes = entries.select("id", "component", "own", F.floor(F.col("own") * 8 / self.most_own).alias("band")).distinct() \
            .join(self.bits, "id").withColumn("size", F.octet_length("bits") + F.lit(CLASS_BYTES))
        sizes = classes.groupBy("component", "band").agg(F.ceil(F.sum("size") / BLOCK_BYTES).alias("parts"))
        return classes.join(sizes, ["component", "band"]).groupBy("component", "band", F.pmod(F.xxhash64("id"), "parts").alias("part")) \
            .agg(F.min("id").alias("block"), F.min("own").alias("own"), F.min("n").alias("least"), F.max("n").alias("most"), F.collect_list(F.struct("id", "n", "bits")).alias("classes")) \
            .select("component", "block", "own", "least", "most", "classes")

    def other_pairs(self, joined: DataFrame) -> DataFrame:
        """All pairs of classes whose components differ and meet in a tile, but
        for those that their own shingles or the bits of their blocks rule out."""
        entries = self.entries.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
        mixed = entries.groupBy("tile").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        entries = self.own_shares(entries.join(mixed.select("tile"), "tile")).checkpoint()
        parts = entries.groupBy("tile", "component").agg(F.min("own").alias("own"))
        a, b = (parts.select("tile", F.col("component").alias(f"component_{s}"), F.col("own").alias(f"own_{s}")) for s in "ab")
        half = self.most_own / 2
        meeting = a.where(F.col("own_a") <= half).join(b, "tile") \
            .where((F.col("own_a") + F.col("own_b") <= self.most_own) & F.when(F.col("own_b") <= half, F.col("component_a") < F.col("component_b"))
                   .otherwise(F.col("component_a") != F.col("component_b"))) \
            .select(F.least("component_a", "component_b").alias("component_a"), F.greatest("component_a", "component_b").alias("component_b")).distinct()
        blocks = self.blocks(entries).checkpoint()
        for s in "ab":
            meeting = meeting.join(blocks.select(*[F.col(c).alias(f"{c}_{s}") for c in blocks.columns if c != "classes"]), f"component_{s}")
        pairs = meeting.where(self.sizes_fit("most_a", "least_b", "most_b", "least_a") & (F.col("own_a") + F.col("own_b") <= self.most_own))
        for s in "ab":
            pairs = pairs.join(blocks.select(F.col("block").alias(f"block_{s}"), F.col("classes").alias(f"classes_{s}")), f"block_{s}")
        return pairs.select("classes_a", "classes_b").mapInArrow(_pairs_within_bound(self.percent), "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """Per document: the size of its shingle set and ``component_id``, the
    smallest document id that links lead to."""
    ensure_checkpoint_dir(docs.sparkSession)
    join = _Join(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), percent)
    led = components(join.links(join.within_bound(join.lead_pairs())))
    joined = components(join.links(join.other_pairs(led)).union(led.select("id", "component")))
    found = joined.withColumnRenamed("component", "component_id")
    return join.members.join(found, "id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest
    id. A document without an id stays only if none of its group has one; rows
    without an id that have the same text count as repeated rows."""
    own = F.coalesce(F.col(id_col).cast("long"), F.shiftrightunsigned(F.xxhash64(text_col), 2).bitwiseOR(F.lit(1 << 62)))
    rows = docs.withColumn(ROW_KEY, own)
    dropped = near_duplicate_groups(rows, ROW_KEY, text_col, percent).where("doc_id <> component_id") \
        .select(F.col("doc_id").alias(ROW_KEY)).distinct()
    return rows.join(dropped, ROW_KEY, "left_anti").select(*docs.columns)


def near_duplicates_at(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents of a landing folder."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
