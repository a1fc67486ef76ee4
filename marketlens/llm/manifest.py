"""A Merkle manifest of a dataset: one digest that vouches for every row.

Each row is a leaf, the digest of its fields. The leaves of a group (such as a
language) stand in the order of their ids; two neighbours become one node,
level by level, until one is left, and the groups' own digests become the
dataset's root in the same way. Each row gets its proof: the siblings that lead
from its leaf to the root.

The tree is persistent. A changed row does not alter it but makes a version of
it, which copies the ancestors of that leaf and shares all other nodes. The
version's root tells whether the change would go unnoticed.

Nodes are handled in aligned blocks of ``BLOCK`` neighbours, each a subtree of
its own. The tops of the blocks are the nodes of the next tier, so each tier is
smaller by that factor, and no task holds more than one block, whatever the
size of a group. On the way back each block receives the path above its top,
and the versions of its leaves go on along it. Rows carry digests, never texts.

Defined cases: a null field counts as ``-``, others as their length in bytes
and their value, so that null, empty and neighbouring fields never look alike.
Rows without a group form the first group; rows without an id come first in
theirs; rows that share an id stand in the order of their digests. Repeated
rows are leaves of their own. An empty table gives an empty result. Only the
fields, id and group are read.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import ensure_checkpoint_dir

LEVELS = 12
BLOCK = 1 << LEVELS

_NODE = "grp string, place long, n long, node string, doc_id long, changed string"
_PATH = "grp string, place long, n long, node string, doc_id long, steps array<string>, top string, root string, changed_root string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def climb(node: str, steps: Sequence[str]) -> Iterator[str]:
    """The ancestors of a node, given the siblings on its way: ``<digest`` for
    one on the left, ``>digest`` for one on the right, empty for none."""
    for step in steps:
        node = digest(step[1:], node) if step.startswith("<") else digest(node, step[1:])
        yield node


class Tree:
    """The subtree over a block of neighbours, ``levels`` high."""

    def __init__(self, nodes: list[str], levels: int):
        self.levels = [nodes]
        for _ in range(levels):
            below = self.levels[-1]
            self.levels.append([digest(*below[i:i + 2]) for i in range(0, len(below), 2)])

    @property
    def top(self) -> str:
        return self.levels[-1][0]

    def steps(self, place: int) -> list[str]:
        """The siblings from a leaf to the top."""
        out = []
        for nodes in self.levels[:-1]:
            beside = place ^ 1
            out.append("" if beside >= len(nodes) else "<>"[beside > place] + nodes[beside])
            place >>= 1
        return out

    def version(self, place: int, leaf: str) -> list[str]:
        """The nodes that a version with another leaf copies, up to its own top; it shares all others."""
        return [leaf, *climb(leaf, self.steps(place))]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[dict], Tree]]:
    """Rows block by block, each with the tree over those that are nodes."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, block in groupby(rows, key=lambda r: (r["grp"], r["block"])):
        block = list(block)
        nodes = [r for r in block if r["place"] >= 0]
        yield block, Tree([r["node"] for r in nodes], min(LEVELS, (nodes[0]["n"] - 1).bit_length()))


def _batch(rows: list[dict], names: Sequence[str]) -> pa.RecordBatch:
    kinds = {"place": pa.int64(), "n": pa.int64(), "doc_id": pa.int64(), "steps": pa.list_(pa.string())}
    return pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], kinds.get(c, pa.string())) for c in names], names=list(names))


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, tree in _blocks(batches):
        first = block[0]
        yield _batch([{"grp": first["grp"], "place": first["block"], "n": -(-first["n"] // BLOCK), "node": tree.top,
                       "doc_id": None, "changed": None}], ["grp", "place", "n", "node", "doc_id", "changed"])


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (above, *nodes), tree in _blocks(batches):
        for i, row in enumerate(nodes):
            row["steps"] = tree.steps(i) + above["steps"]
            row["top"], row["root"] = above["top"], above["root"]
            row["changed_root"] = None
            if row["changed"] is not None:
                own_top = tree.version(i, row["changed"])[-1]
                row["changed_root"] = [own_top, *climb(own_top, above["steps"])][-1]
        yield _batch(nodes, ["grp", "place", "n", "node", "doc_id", "steps", "top", "root", "changed_root"])


def _in_blocks(rows: DataFrame) -> DataFrame:
    return rows.repartition("grp", "block").sortWithinPartitions("grp", "block", "place")


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, the tops of their blocks, the tops of theirs, and so on to one per group."""
    tiers, most = [nodes], nodes.agg(F.max("n")).first()[0] or 0
    while len(tiers) == 1 or most > 1:
        blocks = _in_blocks(tiers[-1].withColumn("block", F.expr(f"place div {BLOCK}")))
        tiers.append(blocks.mapInArrow(_tops, _NODE).checkpoint())
        most = -(-most // BLOCK)
    return tiers


def _descend(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Carry the paths above the last tier down to the nodes of the first."""
    for nodes in reversed(tiers[:-1]):
        paths = above.select("grp", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), "steps", "top", "root")
        rows = nodes.withColumn("block", F.expr(f"place div {BLOCK}")).unionByName(paths, allowMissingColumns=True)
        above = _in_blocks(rows).mapInArrow(_paths, _PATH)
    return above


def _placed(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Rows with their ``place`` in their group (from zero) and its size ``n``.
    Only the counts per sorted partition are added up, never rows."""
    keys = [F.col(c).asc_nulls_first() for c in ("grp", *order)]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).checkpoint() \
        .withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id())
    parts = ordered.groupBy("grp", "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_size"))
    group = Window.partitionBy("grp")
    before = F.coalesce(F.sum("_size").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select("grp", "_part", (F.col("_first") - before).alias("_shift"), F.sum("_size").over(group).alias("n"))
    return ordered.join(starts, ["grp", "_part"]).withColumn("place", F.col("_row") - F.col("_shift")).drop("_part", "_row", "_shift")


def leaf(fields: Sequence[Column]) -> Column:
    """The digest of a row's fields."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def manifest(docs: DataFrame, fields: Sequence[str], id_col: str = "doc_id", group_col: str = "lang",
             changed: Mapping[str, Column] | None = None) -> DataFrame:
    """Per row: ``leaf``, its group's ``subroot``, the dataset's ``root`` and its
    ``proof`` (see ``climb``). ``changed`` gives the values that some fields hold
    in another copy of the row; ``version_root`` is the root of the version that
    this copy makes, null where the row is the same."""
    ensure_checkpoint_dir(docs.sparkSession)
    own = leaf([F.col(f) for f in fields])
    other = [(changed or {}).get(f, F.col(f)) for f in fields]
    differs = F.lit(False)
    for f, value in (changed or {}).items():
        differs = differs | ~value.eqNullSafe(F.col(f))
    group = F.col(group_col).cast("string")
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("grp"), F.col(id_col).cast("long").alias("doc_id"),
        own.alias("node"), F.when(differs, leaf(other)).alias("changed")).checkpoint()

    tiers = _tiers(_placed(leaves, ["doc_id", "node"]).select("grp", "place", "n", "node", "doc_id", "changed").checkpoint())
    # The groups' tops are the leaves of one more tree. Its nodes keep the group's name until they are placed.
    tops = _placed(tiers[-1].select(F.lit("").alias("grp"), F.col("grp").alias("name"), "node"), ["name"]).checkpoint()
    upper = _tiers(tops.select("grp", "place", "n", "node", F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("changed")))
    root = upper[-1].select("grp", "place", F.array().cast("array<string>").alias("steps"), "node", F.col("node").alias("top"), F.col("node").alias("root"))
    above = _descend(upper, root).select("place", "steps", "root").join(tops.select("place", "name", "node"), "place").select(
        F.col("name").alias("grp"), F.lit(0).cast("long").alias("place"), "steps", F.col("node").alias("top"), "root")
    return _descend(tiers, above).select(
        "doc_id", F.col("node").alias("leaf"), F.col("top").alias("subroot"), "root", F.col("steps").alias("proof"),
        F.col("changed_root").alias("version_root"))


def proof_report(found: DataFrame) -> DataFrame:
    """The manifest with each proof as one digest of its siblings, and whether
    the row, or the changed copy of it, still leads to the root."""
    folded = F.coalesce("version_root", "root")
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.translate(F.array_join("proof", ""), "<>", ""), 256).alias("proof_sha256"),
        folded.alias("folded_root"), (folded == F.col("root")).alias("verified"))
