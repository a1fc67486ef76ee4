"""Corpus preparation from raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and is written as
Parquet before the next one reads it, so a lost executor costs at most the work
of one stage. All stages but the last return the columns of the documents.

    python corpus_pipeline.py FOLDER OUTPUT

reads FOLDER/documents.parquet and FOLDER/benchmark.parquet and writes the
packed sequences to OUTPUT.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm import decontaminate, exact_dedup, language_id, near_duplicates, packing
from marketlens.session import apply_required_conf, scratch_path


def recognised_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents whose language the identifier recognises; it learns from their own labels."""
    return language_id.keep_identified(docs, language_id.fit(docs))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group with the same text."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group whose word shingles mostly agree."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that repeat no passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs all documents into training sequences."""
    return packing.packed_sequences(docs)


STAGES = [
    ("language", recognised_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of a landing folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-{uuid.uuid4().hex}-{k}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    apply_required_conf(session)
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
