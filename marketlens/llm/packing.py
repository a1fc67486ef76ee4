"""Best-fit packing of documents into training sequences of several lengths.

A document takes one token per UTF-8 byte and one that ends it. Documents
longer than the longest sequence are cut into pieces, none are dropped.
Pieces are dealt by hash into shards of about ``PIECES_PER_SHARD`` and each
shard is packed on its own, longest piece first: a piece goes to the open
sequence with the least room that still holds it, else it opens a new one.

The permitted lengths are chosen jointly. A sequence costs its tokens plus a
share that grows with the square of its length, as attention does. Opening
short sequences wastes room that later pieces could use, opening long ones
costs more each; every smallest opening length is tried, each sequence is then
cut down to the shortest permitted length that holds its contents, and the
cheapest outcome of the shard stays.

Defined cases: a null or empty text is packed as its end token alone, repeated
rows are packed as often as they occur, an empty table gives no sequence.
Columns other than the id and text are never read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import ensure_checkpoint_dir

LENGTHS = (2048, 4096, 8192, 16384)
#: The length at which attention costs as much as everything else.
ATTENTION_LENGTH = 32768
PIECES_PER_SHARD = 20_000

_PACKED = "sequence_id long, length int, used int, doc_ids array<long>, starts array<long>, sizes array<int>"


def cost(length: int) -> float:
    """What a sequence of a permitted length costs to train on."""
    return length * (1 + length / ATTENTION_LENGTH)


def pack(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS) -> list[tuple[int, list[int]]]:
    """(permitted length, indexes of its pieces) for each sequence; every size must fit the longest length."""
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    outcomes = []
    for least in sorted(lengths):
        packed = [(min(c for c in lengths if c >= used), pieces)
                  for used, pieces in _best_fit(order, sizes, [c for c in sorted(lengths) if c >= least])]
        outcomes.append((sum(cost(c) for c, _ in packed), packed))
    return min(outcomes, key=lambda outcome: outcome[0])[1]


def _best_fit(order: Sequence[int], sizes: Sequence[int], opening: Sequence[int]) -> list[tuple[int, list[int]]]:
    """Bit r of ``rooms`` is set while a sequence with room r is open, so the best fit is the lowest bit from the size up."""
    rooms, with_room = 0, defaultdict(list)
    packed: list[list] = []
    for i in order:
        size = sizes[i]
        above = rooms >> size
        if above:
            room = size + (above & -above).bit_length() - 1
            k = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, k = min((c for c in opening if c >= size), key=cost), len(packed)
            packed.append([0, []])
        packed[k][0] += size
        packed[k][1].append(i)
        if room > size:
            with_room[room - size].append(k)
            rooms |= 1 << (room - size)
    return [(used, pieces) for used, pieces in packed]


def _shard_packer(lengths: Sequence[int]) -> Callable:
    def run(key, pieces):
        pieces = pieces.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        ids, starts, sizes = (pieces[c].to_pylist() for c in ("doc_id", "start", "size"))
        packed = pack(sizes, lengths)
        first = key[0].as_py() << 32
        return pa.table({
            "sequence_id": pa.array([first + k for k in range(len(packed))], pa.int64()),
            "length": pa.array([c for c, _ in packed], pa.int32()),
            "used": pa.array([sum(sizes[i] for i in own) for _, own in packed], pa.int32()),
            "doc_ids": pa.array([[ids[i] for i in own] for _, own in packed], pa.list_(pa.int64())),
            "starts": pa.array([[starts[i] for i in own] for _, own in packed], pa.list_(pa.int64())),
            "sizes": pa.array([[sizes[i] for i in own] for _, own in packed], pa.list_(pa.int32()))})
    return run


def packed_sequences(docs: DataFrame, lengths: Sequence[int] = LENGTHS,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per training sequence: its permitted ``length``, the tokens
    ``used``, and its pieces as three lists: document, first token, tokens."""
    ensure_checkpoint_dir(docs.sparkSession)
    longest = max(lengths)
    sized = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        (F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1).alias("tokens"))
    pieces = sized.select("doc_id", "tokens", F.explode(F.expr(f"sequence(0L, tokens - 1, {longest}L)")).alias("start")) \
        .select("doc_id", "start", F.least(F.col("tokens") - F.col("start"), F.lit(longest)).cast("int").alias("size")) \
        .checkpoint()
    shards = -(-pieces.count() // PIECES_PER_SHARD) or 1
    return pieces.groupBy(F.pmod(F.xxhash64("doc_id", "start"), F.lit(shards)).alias("shard")) \
        .applyInArrow(_shard_packer(tuple(lengths)), _PACKED)


def packing_at(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences over all documents of a landing folder."""
    return packed_sequences(spark.read.parquet(f"{folder}/documents.parquet"))
