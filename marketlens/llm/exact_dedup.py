"""Exact deduplication by a tree-merge of sorted digest runs.

Each input partition sorts its text digests into a run that holds every
digest once, with its smallest document id and number of copies. Runs then
meet in binomial rounds: in each round a group of runs exchanges pieces by the
next bits of the digest, and each receiver merges the pieces it gets into one
sorted run. After the last round every digest lies in exactly one run. A text
that a third of all documents share arrives at a merge once per run, never
once per copy, so no task grows with the size of a group.

Only digests travel; texts are read once. Two texts count as equal when their
SHA-256, their length and an independent 64-bit hash all agree.

Defined cases: null counts as the empty text, and all empty texts are copies
of each other. Repeated rows are counted as copies; a row without an id only
stays if all its copies lack one; an empty table gives an empty result. Other columns are never looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import ensure_checkpoint_dir

#: Each round settles so many bits of the run number: 32 runs meet in a merge.
ROUND_BITS = 5
ROUNDS = 3

_RUN = "run int, digest binary, n_bytes long, check long, keep_id long, n long"
_KEY = ["run", "digest", "n_bytes", "check"]


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def merge_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge neighbours with equal digests in sorted rows: the first, smallest
    id stays and the counts add up. Holds one batch at a time."""
    held: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]).combine_chunks() if held is not None else rows
        starts = np.zeros(rows.num_rows, dtype=bool)
        starts[0] = True
        for name in _KEY:
            column = rows[name].combine_chunks()
            starts[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        at = np.flatnonzero(starts)
        merged = rows.take(pa.array(at)).set_column(
            5, rows.schema.field("n"), pa.array(np.add.reduceat(rows["n"].to_numpy(), at)))
        held = merged.slice(len(at) - 1)
        yield from merged.slice(0, len(at) - 1).to_batches()
    if held is not None:
        yield from held.to_batches()


def _merged(rows: DataFrame) -> DataFrame:
    return rows.sortWithinPartitions(*_KEY, F.col("keep_id").asc_nulls_last()).mapInArrow(merge_run, _RUN)


def smallest_ids(digests: DataFrame) -> DataFrame:
    """One row per digest with ``keep_id`` and the number of copies ``n``."""
    bits = ROUND_BITS * ROUNDS
    home = F.conv(F.substring(F.hex("digest"), 1, 8), 16, 10).cast("long").bitwiseAND((1 << bits) - 1)
    runs = _merged(digests.select(
        (F.spark_partition_id() % (1 << bits)).alias("run"), "digest", "n_bytes", "check",
        F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("n")))
    for k in range(ROUNDS):
        digit = ((1 << ROUND_BITS) - 1) << (k * ROUND_BITS)
        partner = F.col("run").bitwiseAND(~digit).bitwiseOR(home.bitwiseAND(digit).cast("int"))
        runs = _merged(runs.withColumn("run", partner).repartition("run"))
    return runs.drop("run")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: the id that stays (``keep_id``), the size of its group of
    equal texts, whether it is the one kept, and the text digest."""
    ensure_checkpoint_dir(docs.sparkSession)
    text = normalised(F.col(text_col))
    digests = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text")).select(
        "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"),
        F.octet_length("text").cast("long").alias("n_bytes"), F.xxhash64("text").alias("check")).checkpoint()
    groups = smallest_ids(digests)
    return digests.join(groups, ["digest", "n_bytes", "check"]).select(
        "doc_id", "keep_id", F.col("n").alias("group_size"), F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without exact copies: of equal texts the smallest id stays, once."""
    kept = copy_groups(docs, id_col, text_col).where("kept").select(F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_text")).distinct()
    marked = docs.withColumn("_text_sha256", F.sha2(normalised(F.col(text_col)), 256))
    same = F.col(id_col).cast("long").eqNullSafe(F.col("_kept_id")) & (F.col("_text_sha256") == F.col("_kept_text"))
    return marked.join(kept, same, "left_semi").dropDuplicates([id_col, "_text_sha256"]).select(*docs.columns)


def exact_dedup_at(spark: SparkSession, folder: str) -> DataFrame:
    """Copy groups of all documents of a landing folder."""
    return copy_groups(spark.read.parquet(f"{folder}/documents.parquet"))
