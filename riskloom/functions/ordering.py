"""Consecutive positions in a global sort order without a single-task window.

``row_number()`` over a window with no partition moves every row into one
task. Here the rows are range-partitioned on the sort keys and sorted inside
each partition; each row's index inside its partition comes from
``monotonically_increasing_id`` (partition id in the upper bits, running index
in the lower 33 bits). The sorted rows are stored once, because a second range
partitioning would sample other boundaries. A small table of per-partition counts — one row per
partition — then gives each partition its starting offset. The sort keys must end
in a unique column so the order, and hence the positions, are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.session import materialize


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """``df`` with a 1-based BIGINT ``name`` following ``order``; the result is
    globally sorted by it (range partitions in order, sorted within)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("__p", F.spark_partition_id())
        .withColumn("__local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
    )
    counts = {r["__p"]: r["n"] for r in ranged.groupBy("__p").agg(F.count("*").alias("n")).collect()}
    offsets, running = [], 0
    for p in range(max(counts, default=-1) + 1):
        offsets.append((p, running))
        running += counts.get(p, 0)
    schema = T.StructType([T.StructField("__p", T.IntegerType()), T.StructField("__off", T.LongType())])
    # One row per partition: a bounded table, safe to broadcast.
    offset_df = spark.createDataFrame(offsets, schema)
    out = ranged.join(F.broadcast(offset_df), "__p", "left")
    out = out.withColumn(name, (F.coalesce(F.col("__off"), F.lit(0)) + F.col("__local") + F.lit(1)).cast("bigint"))
    return out.drop("__p", "__local", "__off").sortWithinPartitions(name)
