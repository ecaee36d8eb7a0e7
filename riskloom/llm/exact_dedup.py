"""Exact de-duplication by sorting the corpus by content.

Sampled splitters range-partition the texts without their white space; inside
a partition an external sort places equal texts next to each other, and full
comparisons of neighbours find the groups. The sort key ends in a row number,
so copies of one text may spread over several partitions and no partition has
to hold them all. Such a group touches partition edges only, so at most two
groups of each partition have to be put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import retain, row_key, stored
from riskloom.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
ROUTE_CHARS = 64
_GROUPS = "key string, doc_id long, points long, text_sha256 string, head boolean, size long, keep_id long, keep_points long, part long, edge boolean"
_GROUPS_ARROW = pa.schema(
    [
        ("key", pa.string()), ("doc_id", pa.int64()), ("points", pa.int64()), ("text_sha256", pa.string()),
        ("head", pa.bool_()), ("size", pa.int64()), ("keep_id", pa.int64()), ("keep_points", pa.int64()),
        ("part", pa.int64()), ("edge", pa.bool_()),
    ]
)


def _emit(digest: str, rows: list[tuple], part: int, edge: bool) -> pa.RecordBatch:
    """The rows of one group inside a partition; the first is the one to keep."""
    size, (_, keep_id, keep_points) = len(rows), rows[0]
    keys, ids, points = map(list, zip(*rows, strict=True))
    columns = [
        keys, ids, points, [digest] * size, [True] + [False] * (size - 1), [size] * size,
        [keep_id] * size, [keep_points] * size, [part] * size, [edge] * size,
    ]
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _GROUPS_ARROW, strict=True)], schema=_GROUPS_ARROW)


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, text, rows, first, small = TaskContext.get().partitionId(), None, [], True, []
    for batch in batches:
        for content, key, doc_id, points in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if rows and content != text:
                small.append(_emit(hashlib.sha256(text).hexdigest(), rows, part, first))
                rows, first = [], False
            text = content
            rows.append((key, doc_id, points))
        if small:
            yield from pa.Table.from_batches(small).combine_chunks().to_batches()
            small = []
    if rows:
        yield _emit(hashlib.sha256(text).hexdigest(), rows, part, True)


def group_copies(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text) with its group of equal texts.

    Texts are equal if they are identical without ASCII white space; null
    counts as empty. Of a group, the row with the most code points stays, then
    the one with the smallest doc_id (null last), then any one of rows that are
    repeated. Returns key (see ``row_key``), doc_id, keep_id, group_size, kept
    and text_sha256. Other columns of ``docs`` play no part.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.regexp_replace(text, WHITE_SPACE, "").alias("content"),
        row_key().alias("key"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.length(text).cast("long").alias("points"),
        F.monotonically_increasing_id().alias("row"),
    )
    # Splitters are sampled from short keys: the start of the text, its hash, the row.
    rows = rows.select("*", F.left("content", F.lit(ROUTE_CHARS)).alias("start"), F.xxhash64("content").alias("hash"))
    ranged = rows.repartitionByRange("start", "hash", "row")
    in_order = ranged.sortWithinPartitions("start", "hash", "content", F.desc("points"), F.asc_nulls_last("doc_id"))
    found = in_order.select(F.col("content").cast("binary"), "key", "doc_id", "points")
    groups = stored(found.mapInArrow(_compare_neighbours, _GROUPS), "content-groups")

    best = F.struct(-F.col("keep_points"), F.col("keep_id").isNull(), F.col("keep_id"), F.col("part"))
    across = groups.where("edge and head").groupBy("text_sha256").agg(
        F.sum("size").alias("all_size"), F.min(best).alias("best")
    )
    # At most two groups of a partition touch its edges.
    joined = groups.join(F.broadcast(across), "text_sha256", "left")
    return joined.select(
        "key",
        "doc_id",
        F.when(F.col("best").isNull(), F.col("keep_id")).otherwise(F.col("best.keep_id")).alias("keep_id"),
        F.coalesce("all_size", "size").alias("group_size"),
        (F.col("head") & (F.col("best").isNull() | (F.col("best.part") == F.col("part")))).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    return retain(docs, group_copies(docs).where("kept"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stands for its text."""
    groups = group_copies(read_table(spark, folder, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
