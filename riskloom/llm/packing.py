"""Best-fit packing of documents into sequences of fixed length.

A sequence (bin) takes documents while they fit. It may not hold two documents
of one duplicate cluster, nor more than a few of one source. Open bins are
ordered by the room they have left and carry bitmaps of their sources and
clusters; for each document the search starts at the tightest bin that has
room and goes on to the next until one is compatible.

Documents are dealt at random into groups of bounded size that are packed
independently. A document longer than a bin fills whole bins of its own, and
its rest is packed like a short document; nothing is dropped.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.tables import read_table

CAPACITY = 16_384
SAME_SOURCE = 4
GROUP_ROWS = 10_000
_PIECES = "doc_id long, piece int, start long, length long, bin_id string, position int, bin_used long"


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int, same_source: int) -> list[int]:
    """The bin of each item; items come in falling size. ``sources`` and
    ``clusters`` are bit numbers, -1 for none."""
    order: list[tuple[int, int]] = []  # (room left, bin)
    held_clusters: list[int] = []
    held_sources: list[list[int]] = []  # bitmap k: the sources with more than k items
    placed, last, resume = [], None, (0, -1)
    for size, source, cluster in zip(sizes, sources, clusters, strict=True):
        cluster_bit, source_bit = (1 << cluster if cluster >= 0 else 0), (1 << source if source >= 0 else 0)
        # An item like the one before can't use a bin that was passed over for that one.
        at = bisect_left(order, resume if last == (size, source, cluster) else (size, -1))
        while at < len(order):
            number = order[at][1]
            if not (held_clusters[number] & cluster_bit or held_sources[number][-1] & source_bit):
                break
            at += 1
        if at < len(order):
            resume = order[at]
            room, number = order.pop(at)
        else:
            resume = (capacity + 1, -1)
            room, number = capacity, len(held_clusters)
            held_clusters.append(0)
            held_sources.append([0] * same_source)
        last = (size, source, cluster) if cluster_bit else None
        held_clusters[number] |= cluster_bit
        for k, bitmap in enumerate(held_sources[number]):
            if not bitmap & source_bit:
                held_sources[number][k] |= source_bit
                break
        if room > size:
            insort(order, (room - size, number))
        placed.append(number)
    return placed


def _pack_group(capacity: int, same_source: int):
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        group = int(rows["group"].iloc[0])
        rows = rows.sort_values(["rest", "cluster", "doc_id"], ascending=[False, True, True], na_position="last")
        repeated = rows["cluster"].duplicated(keep=False) & rows["cluster"].notna()
        clusters = pd.factorize(rows["cluster"].where(repeated))[0].tolist()
        rows["bin"] = best_fit(
            rows["rest"].tolist(), pd.factorize(rows["source"])[0].tolist(), clusters, capacity, same_source
        )
        out = pd.DataFrame(
            {"doc_id": rows["doc_id"], "piece": rows["whole"], "start": rows["whole"] * capacity, "length": rows["rest"]}
        )
        out["bin_id"] = f"{group}-" + rows["bin"].astype(str)
        out["position"] = rows.groupby("bin").cumcount()
        out["bin_used"] = rows.groupby("bin")["rest"].transform("sum")
        return out.astype({"doc_id": "Int64"})

    return pack


def pack(docs: DataFrame, capacity: int = CAPACITY, same_source: int = SAME_SOURCE, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Where each document goes: one row for each piece of a document.

    ``docs`` has doc_id, text and source, and may have a duplicate cluster in
    ``cluster`` (of any type); without it, documents with equal text are one
    cluster. Lengths are UTF-8 bytes. Null texts and empty texts are pieces of
    length 0. Documents without a source don't conflict with any source.

    Returns doc_id, piece (0, 1, ...), start and length of the piece in the
    document, bin_id, position in the bin and bin_used, the bytes used in it.
    """
    cluster = F.xxhash64("cluster") if "cluster" in docs.columns else F.xxhash64("text")
    given = F.col("cluster") if "cluster" in docs.columns else F.col("text")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size"),
        F.col("source").cast("string").alias("source"),
        F.when(given.isNotNull() & (F.octet_length("text") > 0), cluster).cast("string").alias("cluster"),
        F.monotonically_increasing_id().alias("row"),
    )
    groups = max(1, -(-docs.count() // group_rows))
    rows = rows.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
    # What fills bins of its own: all but a rest of 1 to capacity bytes.
    whole = F.when(F.col("size") > 0, F.floor((F.col("size") - 1) / capacity)).otherwise(0)
    rows = rows.withColumn("whole", whole.cast("int")).withColumn("rest", F.col("size") - F.col("whole") * capacity)
    rests = rows.select("group", "doc_id", "source", "cluster", "whole", "rest")
    packed = rests.groupBy("group").applyInPandas(_pack_group(capacity, same_source), _PIECES)
    full = rows.where("whole > 0").select(
        "doc_id", "row", F.explode(F.sequence(F.lit(0), F.col("whole") - 1)).alias("piece")
    )
    full = full.select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        F.lit(capacity).cast("long").alias("length"),
        F.concat_ws("-", F.lit("full"), "row", "piece").alias("bin_id"),
        F.lit(0).alias("position"),
        F.lit(capacity).cast("long").alias("bin_used"),
    )
    return packed.unionByName(full)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in training sequences."""
    return pack(read_table(spark, folder, "documents"))
