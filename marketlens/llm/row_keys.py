"""Keys by which a decision about a document finds its way back to its rows.

Ids may be null or repeated with other texts, so a decision holds for an id
together with its text. Rows that agree in both share a key and a decision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_KEY = "_row_key"


def with_row_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The documents with a 64-bit hash of id and text, which is never null."""
    return docs.withColumn(ROW_KEY, F.xxhash64(F.col(id_col), F.col(text_col)))
