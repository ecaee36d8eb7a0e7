"""Turns a table of documents into packed training sequences.

Each stage takes the documents that the stage before kept, as (spark, docs,
folder); ``folder`` holds the tables ``labels`` and ``benchmark``. All stages but
the last return documents with their columns unchanged. ``run`` writes the result
of each stage to the shared work folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm import decontamination, exact_dedup, near_dedup, packing, quality
from riskloom.llm.common import stored
from riskloom.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return quality.drop_low_quality(docs, read_table(spark, folder, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold benchmark passages."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Gives each document its place in the training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_quality),
    ("exact duplicates", keep_one_copy),
    ("near duplicates", keep_one_version),
    ("benchmark passages", keep_unseen),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
