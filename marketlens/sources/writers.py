"""Table writers: append, replace, restate a date window, update by key.

Tables are Parquet folders, day-partitioned where they hold daily facts.
Parquet has no UPDATE or DELETE, so every rewrite is "compute the new rows,
stage them, then overwrite": staging goes to a fresh folder under the
session's checkpoint folder (a shared folder on a cluster), which lets a job
read the very table it rewrites. A daily reload replaces only the partitions
of its days. A day that held rows and gets none is overwritten with an empty
file, so it costs as little as any other. Other days are never read.

Event tables only grow: ``append_new`` adds the rows that their days do not
hold yet, so late rows reach their own day and a replay adds nothing.

Writers remove nothing but the staging folders they created themselves; old
files go when Spark overwrites their partition.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.session import scratch_path

# At most about as many rows of an event table go to one task, so that it can
# sort them in memory however large the load is, and to one file.
ROWS_PER_FILE = 1_000_000


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def _new_stage(spark: SparkSession) -> str:
    return scratch_path(spark, f"stage-{uuid.uuid4().hex}")


def _drop_stage(spark: SparkSession, stage: str) -> None:
    fs, p = _fs_path(spark, stage)
    if fs.exists(p):
        fs.delete(p, True)


def require_filled(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Fail the write when a required column holds NULL."""
    if not required:
        return df
    bad = None
    for c in required:
        cond = F.col(c).isNull()
        bad = cond if bad is None else bad | cond
    message = F.lit("NULL in a required column of: " + ", ".join(required))
    # A filter, not a dropped column, so the check cannot be pruned away.
    return df.where(F.coalesce(F.when(bad, F.raise_error(message)).cast("boolean"), F.lit(True)))


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                required: Sequence[str] = ()) -> int:
    """Append rows; empty input writes nothing. Returns the rows appended."""
    df = require_filled(df, required)
    n = df.count()
    if n == 0:
        return 0
    df.write.mode("append").partitionBy(*partition_by).parquet(path)
    return n


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` computed once and read back from a staging folder, so that it can
    be counted and written, also over a table that it was read from."""
    spark = df.sparkSession
    stage = _new_stage(spark)
    try:
        df.write.parquet(stage)
        yield spark.read.schema(df.schema).parquet(stage)
    finally:
        _drop_stage(spark, stage)


def _write(rows: DataFrame, path: str, partition_by: Sequence[str], mode: str = "overwrite",
           dynamic: bool = False, cluster_by: Sequence[str] = (), dealt: bool = False) -> None:
    if partition_by and not dealt:
        # Few files per partition; adaptive execution splits the large ones.
        rows = rows.hint("rebalance", *[F.col(c) for c in partition_by])
    if cluster_by:
        # Sorted files let readers skip row groups when they filter by these columns.
        rows = rows.sortWithinPartitions(*partition_by, *cluster_by)
    rows.write.mode(mode).option("partitionOverwriteMode", "dynamic" if dynamic else "static") \
        .partitionBy(*partition_by).parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  required: Sequence[str] = (), cluster_by: Sequence[str] = ()) -> int:
    """Replace all rows. An empty input keeps the old rows."""
    with staged(require_filled(df, required)) as rows:
        n = rows.count()
        if n:
            _write(rows, path, partition_by, cluster_by=cluster_by)
    return n


def _scope_match(scope: Mapping[str, object] | None) -> Column:
    cond = F.lit(True)
    for c, v in (scope or {}).items():
        cond = cond & (F.col(c) == F.lit(v))
    return cond


def restate_window(df: DataFrame, path: str, date_col: str, start: dt.date, end: dt.date,
                   scope: Mapping[str, object] | None = None,
                   required: Sequence[str] = ()) -> tuple[int, DataFrame]:
    """Replace the rows of ``[start, end]`` (narrowed by ``scope`` column
    equalities) with ``df``; other days and other scopes are kept. Rows of
    ``df`` outside the window or scope are rejected and returned, never
    written. An empty input changes nothing; rerunning the same input gives
    the same table. Returns (rows written, rejected rows)."""
    in_window = F.col(date_col).between(F.lit(start), F.lit(end))
    wanted = in_window & _scope_match(scope)
    rejects = df.where(~F.coalesce(wanted, F.lit(False)))
    with staged(require_filled(df.where(wanted), required)) as new:
        n = new.count()
        if n and scope and table_exists(df.sparkSession, path):
            others = stored(df.sparkSession, path, df).where(in_window & ~F.coalesce(_scope_match(scope), F.lit(False)))
            with staged(others.unionByName(new)) as rows:
                replace_days(rows, path, date_col, in_window)
        elif n:
            replace_days(new, path, date_col, in_window)
        return n, rejects


def replace_partitions(rows: DataFrame, path: str, column: str, values: Iterable[object],
                       cluster_by: Sequence[str] = ()) -> None:
    """Make staged ``rows`` the whole content of the partitions ``values`` of a
    table; each is overwritten on its own, with nothing where no row is left."""
    spark = rows.sparkSession
    filled = {r[0] for r in rows.select(column).distinct().collect()}  # one per partition
    if filled:
        _write(rows, path, [column], dynamic=True, cluster_by=cluster_by)
    nothing = spark.createDataFrame([], rows.drop(column).schema)
    for value in set(values) - filled:
        partition = f"{path}/{column}={value}"
        if table_exists(spark, partition):
            nothing.write.mode("overwrite").parquet(partition)


def replace_days(rows: DataFrame, path: str, date_col: str, in_window: Column,
                 cluster_by: Sequence[str] = ()) -> None:
    """Make staged ``rows`` the whole content of a window of days."""
    spark = rows.sparkSession
    held = [r[0] for r in stored(spark, path, rows).where(in_window).select(date_col).distinct().collect()]
    replace_partitions(rows, path, date_col, held, cluster_by)


def deal_by_day(rows: DataFrame, date_col: str, key: Sequence[str], rows_per_task: int) -> DataFrame:
    """``rows`` in a single shuffle that serves both a grouping by day and
    ``key`` and a write by day, with their task's number in ``_task``.

    The tasks get equal shares of the rows in the order of their days: small
    days share a task, and a large day is split by key over several. Grouping by
    the day, the key and ``_task`` needs no further shuffle."""
    spark = rows.sparkSession
    days = sorted(rows.groupBy(date_col).count().collect(), key=lambda r: (r[0] is not None, r[0]))  # a row per day
    before = [0, *accumulate(n for _, n in days)]
    total = before[-1]
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(total / rows_per_task))
    sizes = spark.createDataFrame([(day, n, b) for (day, n), b in zip(days, before)],
                                  StructType().add("_day", rows.schema[date_col].dataType).add("_rows", "long").add("_before", "long"))
    # A row's place among all rows, with copies at the same place.
    place = F.col("_before") + F.pmod(F.hash(*key), F.col("_rows"))
    return rows.join(F.broadcast(sizes), F.col(date_col).eqNullSafe(F.col("_day"))) \
        .withColumn("_task", F.floor(place * tasks / max(total, 1)).cast("int")) \
        .select(*rows.columns, "_task").repartitionById(tasks, "_task")


def append_new(df: DataFrame, path: str, date_col: str, key: str, hex_key: bool = False) -> int:
    """Append the rows whose ``key`` their day does not hold yet, one per key:
    rows of a day that share it are copies. Keys that are digests in lower-case
    hex digits (``hex_key``) are shuffled as bytes, which take half the space.

    One shuffle brings copies together and lays out the files per day, and the
    sort behind it serves both the removal of copies and the write."""
    spark = df.sparkSession

    def write(rows: DataFrame) -> None:
        if hex_key:
            rows = rows.withColumn(key, F.unhex(key))
        once = deal_by_day(rows, date_col, [key], ROWS_PER_FILE).dropDuplicates([date_col, "_task", key]).select(*df.columns)
        if hex_key:
            once = once.withColumn(key, F.lower(F.hex(key)))
        # The keys are hex digits, which zstd stores in half the space.
        once.write.mode("append").option("compression", "zstd").partitionBy(date_col).parquet(path)

    if not table_exists(spark, path):
        write(df)
        return stored(spark, path, df).count()
    held = stored(spark, path, df)
    before = held.count()
    with staged(df) as rows:
        days = F.broadcast(rows.select(date_col).distinct())  # a row per day at most
        known = held.select(date_col, key).join(days, date_col, "left_semi")
        write(rows.join(known, [date_col, key], "left_anti"))
    return stored(spark, path, df).count() - before


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh place under the checkpoint folder for a table that was given none."""
    return scratch_path(spark, f"tables-{uuid.uuid4().hex}/{name}")


def store_days(df: DataFrame, path: str, date_col: str, start: dt.date | None = None,
               end: dt.date | None = None, per: str | None = None, cluster_by: Sequence[str] = (),
               dealt: bool = False) -> DataFrame:
    """Restate the days from ``start`` to ``end`` (default: the days that ``df``
    spans) and return the stored table with the columns of ``df``.

    With ``per``, each value of that column found in ``df`` restates its own
    days only, and the rows of all other values stay. An empty ``df`` changes
    nothing. Rows that come from ``deal_by_day`` (``dealt``) enter a new table
    without another shuffle."""
    spark = df.sparkSession
    first, last = [F.lit(d).cast("date") for d in (start, end)]
    day = F.col(date_col)
    df = df.where((F.coalesce(first, day) <= day) & (day <= F.coalesce(last, day)))
    if not table_exists(spark, path):
        _write(df, path, [date_col], cluster_by=cluster_by, dealt=dealt)
        return stored(spark, path, df)
    with staged(df) as rows:
        spans = rows.groupBy(*([per] if per else [])).agg(
            F.coalesce(first, F.min(date_col)).alias("_first"), F.coalesce(last, F.max(date_col)).alias("_last")).where("_first <= _last")
        begin, until, any_row = spans.agg(F.min("_first"), F.max("_last"), F.lit(not rows.isEmpty())).first()
        if not any_row:
            return stored(spark, path, df)
        in_window = day.between(F.lit(begin), F.lit(until))
        if per is None:
            replace_days(rows, path, date_col, in_window, cluster_by)
        else:
            restated = F.coalesce(day.between(F.col("_first"), F.col("_last")), F.lit(False))
            others = stored(spark, path, df).where(in_window).join(spans, per, "left").where(~restated).select(*df.columns)
            with staged(others.unionByName(rows)) as merged:
                replace_days(merged, path, date_col, in_window, cluster_by)
    return stored(spark, path, df)


def store_whole(df: DataFrame, path: str, cluster_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table and return it; an empty ``df`` keeps the old rows."""
    replace_table(df, path, cluster_by=cluster_by)
    return stored(df.sparkSession, path, df)


def stored(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The table at ``path`` with the columns of ``like``; empty while nothing was stored."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], like.schema)
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def update_by_key(path: str, changes: DataFrame, key: Sequence[str],
                  partition_by: Sequence[str] = ()) -> DataFrame:
    """Set the columns of ``changes`` on the rows with the same key; unknown
    keys are ignored. One left join instead of one UPDATE per row."""
    spark = changes.sparkSession
    table = spark.read.parquet(path)
    return apply_changes(table, changes, key)


def apply_changes(table: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """``table`` with the non-key columns of ``changes`` set where keys match."""
    set_cols = [c for c in changes.columns if c not in key]
    renamed = changes.select(*key, *[F.col(c).alias(f"_new_{c}") for c in set_cols]) \
        .withColumn("_matched", F.lit(True))
    joined = table.join(renamed, list(key), "left")
    out = [
        (F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
         if c in set_cols else F.col(c))
        for c in table.columns
    ]
    return joined.select(*out)


def write_updates(path: str, changes: DataFrame, key: Sequence[str],
                  partition_by: Sequence[str] = ()) -> None:
    """Apply ``changes`` by key and write the table back (staged)."""
    updated = update_by_key(path, changes, key, partition_by)
    with staged(updated) as rows:
        _write(rows, path, partition_by)
