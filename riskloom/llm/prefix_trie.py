"""The trie of all beginnings that conversations share.

Each conversation becomes rows of ``WIDTH`` positional turn-id columns, and one
ROLLUP over these columns counts the conversations behind every beginning at once.
A longer conversation has further rows, whose key also holds the node that the row
before ended at. A turn's id is a 96-bit number drawn from its position, role and
text, and a node's id is the sum of those of its turns, so that the rows of a long
conversation don't wait for one another, and a parent's id is a subtraction away.

Sums over subtrees take a second ROLLUP. Every node belongs to the smallest
conversation through it, so a subtree holds what its conversations own, less what
the smallest of them owns further up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.common import stored

WIDTH = 8
TURNS = [f"t{k}" for k in range(1, WIDTH + 1)]
LISTED_IDS = 50_000  # conversation ids that are joined into one piece of text


def turn_id(position: Column, role: Column, text: Column) -> Column:
    """A number from 1 to 2**96 that stands for the turn at its position."""
    digest = F.sha2(F.concat_ws(":", position.cast("string"), F.length(role).cast("string"), F.concat(role, text)), 256)
    high, low = (F.conv(F.substring(digest, at, 12), 16, 10).cast("decimal(15,0)") for at in (1, 13))
    return (high * F.lit(2**48).cast("decimal(15,0)") + low + 1).cast("decimal(30,0)")


def turn_columns(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Rows (conv_id, block, prior, t1 ...) of up to ``WIDTH`` turns in order, each with
    its id and size; ``prior`` is the node before them."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    turns = turns.withColumn("place", F.row_number().over(in_order) - 1)
    turns = turns.select("conv_id", "place", turn_id(F.col("place"), F.col("role"), F.col("text")).alias("id"), F.octet_length("text").cast("long").alias("bytes"))
    before = F.sum("id").over(Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    turns = turns.select("conv_id", "place", F.struct("id", "bytes").alias("turn"), F.coalesce(before, F.lit(0)).cast("decimal(38,0)").alias("before"))
    if conversations is not None:
        also = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).alias("place"))
        turns = turns.unionByName(also.withColumn("before", F.lit(0).cast("decimal(38,0)")), allowMissingColumns=True)
    block = F.floor(F.col("place") / WIDTH).cast("long").alias("block")
    filled = [F.max(F.when(F.col("place") % WIDTH == k, F.col("turn"))).alias(name) for k, name in enumerate(TURNS)]
    return turns.groupBy("conv_id", block).agg(F.min("before").alias("prior"), *filled)


def end_node() -> Column:
    """The node after all turns of a row."""
    return sum((F.coalesce(F.col(f"{t}.id"), F.lit(0)) for t in TURNS), F.col("prior")).cast("decimal(38,0)")


def roll_up(blocks: DataFrame, *sums: str) -> DataFrame:
    """Every node (node, depth, parent, bytes of its last turn) with sums over its conversations."""
    columns = ", ".join(TURNS)
    nodes = blocks.sparkSession.sql(
        f"SELECT block, prior, {columns}, {', '.join(sums)}, {WIDTH} - bit_count(grouping_id()) AS level "
        f"FROM {{blocks}} GROUP BY block, prior, ROLLUP({columns})",
        blocks=blocks,
    )
    # Null where a conversation ends before this level.
    last = F.get(F.array(*TURNS), F.col("level") - 1)
    nodes = nodes.withColumn("last", last).where("last is not null or level = 0 and block = 0")
    return nodes.select(
        end_node().alias("node"),
        (F.col("block") * WIDTH + F.col("level")).alias("depth"),
        (end_node() - F.col("last.id")).cast("decimal(38,0)").alias("parent"),
        F.coalesce("last.bytes", F.lit(0)).alias("bytes"),
        *[s.split(" AS ")[1] for s in sums],
    )


def hash_ids(ends: DataFrame, listed: int) -> DataFrame:
    """SHA-256 of the sorted, comma-joined conversation ids of each node (node, conv_id).

    Tasks join ranges of the sorted ids into pieces of text, so that a node where
    very many conversations end is only hashed piece by piece, never held."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, ids = batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()
            rows = []
            for node, places in groupby(range(len(ids)), nodes.__getitem__):
                own = [ids[k] for k in places]
                rows += [(node, own[k], ",".join(map(str, own[k : k + listed]))) for k in range(0, len(own), listed)]
            yield pa.record_batch([pa.array(c) for c in zip(*rows)] if rows else [[], [], []], schema=pieces)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for node, text in zip(batch.column("node").to_pylist(), batch.column("ids"), strict=True):
                if node == now:
                    state.update(b",")
                else:
                    if now is not None:
                        done.append((now, state.hexdigest()))
                    now, state = node, hashlib.sha256()
                state.update(text.as_py().encode())
            yield pa.record_batch([[d[0] for d in done], [d[1] for d in done]], schema=hashes)
        if now is not None:
            yield pa.record_batch([[now], [state.hexdigest()]], schema=hashes)

    pieces = pa.schema([("node", pa.string()), ("first", pa.int64()), ("ids", pa.string())])
    hashes = pa.schema([("node", pa.string()), ("ends_sha256", pa.string())])
    ends = ends.select(F.col("node").cast("string").alias("node"), "conv_id")
    ends = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    joined = ends.mapInArrow(join, "node string, first long, ids string")
    joined = joined.repartition("node").sortWithinPartitions("node", "first")
    return joined.mapInArrow(digest, "node string, ends_sha256 string").withColumn("node", F.col("node").cast("decimal(38,0)"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of ``turns`` (conv_id, turn, role, text).

    A node is a distinct sequence of the first turns of some conversations, its
    members; the root has none. ``conversations`` (conv_id) may name
    conversations without turns: they end at the root. Turns are ordered by turn,
    null first, then by role and text; a repeated row is one more turn; null roles
    and texts are empty; rows without conv_id are left out. Without any
    conversation there are no nodes.

    Returns conv_id, the smallest member; depth; parent_conv_id; n_convs, the
    members; n_children; n_leaves, the nodes without children in the subtree;
    saved_tokens, the bytes in the subtree that needn't be read again for each
    further member; ends_sha256 of the sorted ids of members that end here.
    """
    blocks = stored(turn_columns(turns, conversations), "turns")
    nodes = stored(roll_up(blocks, "count(*) AS n_convs", "min(conv_id) AS conv_id"), "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").na.fill(0, ["n_children"])
    own = {"leaves": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("bytes")}
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    nodes = nodes.select("*", *[F.coalesce(F.sum(v).over(above), F.lit(0)).alias(f"{k}_above") for k, v in own.items()], *[v.alias(k) for k, v in own.items()])
    nodes = stored(nodes, "owned")

    owned = nodes.groupBy("conv_id").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    below = roll_up(blocks.join(owned, "conv_id"), "sum(leaves) AS all_leaves", "sum(saved) AS all_saved").select("node", "all_leaves", "all_saved")
    ends = blocks.groupBy("conv_id").agg(F.max(end_node()).alias("node"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(below, "node").join(hash_ids(ends, LISTED_IDS), "node", "left").join(parents, "parent", "left")
    return found.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        (F.col("all_leaves") - F.col("leaves_above")).alias("n_leaves"),
        (F.col("all_saved") - F.col("saved_above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
