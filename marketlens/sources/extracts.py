"""Reader for landed extracts.

An ``Extracts`` object names a folder holding one Parquet dataset per extract
(``<folder>/<name>.parquet``) or wraps DataFrames supplied directly, which is
how tests feed hand-built rows through the same jobs.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.schemas import EXTRACT_SCHEMAS


class Extracts:
    """Access to the raw extracts of one landing folder."""

    def __init__(self, spark: SparkSession, path: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        if path is None and frames is None:
            raise ValueError("give a folder or a mapping of DataFrames")
        self.spark = spark
        self.path = path
        self._frames = dict(frames or {})
        self._memo: dict[str, object] = {}

    def location(self, name: str) -> str:
        if self.path is None:
            raise KeyError(name)
        return os.path.join(self.path, f"{name}.parquet")

    def raw(self, name: str) -> DataFrame:
        """The extract as landed, read with its declared schema."""
        if name in self._frames:
            return self._frames[name]
        schema = EXTRACT_SCHEMAS.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.location(name))

    def memo(self, key: str, build):
        """Build a derived frame once per ``Extracts`` so one plan reuses it."""
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]
