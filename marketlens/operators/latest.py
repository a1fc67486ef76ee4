"""Latest row per key.

Extracts are pulled again while their numbers settle, so most tables keep,
per business key, the row of the newest pull. This is written as a grouped
``max_by`` over a struct of the wanted columns instead of a ``row_number``
window: the aggregate combines map-side before the shuffle, so a key that
holds a large share of the rows (repeated pulls, exact copies) is reduced
to one row per input partition before anything moves, where a window would
send every copy of that key to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``order`` items are column names or SQL expressions (or Columns);
    ``columns`` limits the carried columns (default: all but the keys). Rows
    tied on the whole order tuple must be alike in the carried columns.
    """
    carried = [c for c in (columns or df.columns) if c not in keys]
    if all(isinstance(o, str) for o in order):
        value = ", ".join(f"`{c}`" for c in carried)
        ordering = ", ".join(f"{o} AS _o{i}" for i, o in enumerate(order))
        picked = F.expr(f"max_by(struct({value}), struct({ordering}))").alias("_row")
    else:
        order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
        ordering_col = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)])
        picked = F.max_by(F.struct(*[F.col(c) for c in carried]), ordering_col).alias("_row")
    return df.groupBy(*keys).agg(picked).selectExpr(*[f"`{k}`" for k in keys], "_row.*")
