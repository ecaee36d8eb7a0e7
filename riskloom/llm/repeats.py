"""Removal of long repeated passages by prefix-free parsing.

A rolling hash picks trigger points from the text alone, which cut every
document into phrases; a repeated passage is cut in the same way wherever it
stands. Instead of sorting all suffixes of the corpus, only the dictionary (the
distinct phrases) and the parse (the windows that begin in each phrase) are
compared, in two steps. No suffix array is built; fingerprints stand for the text:

1. Phrases, and phrases with the text that follows them, are sorted over the
   whole corpus. A phrase that occurs once rules out all windows around it;
   a phrase that occurs again with all that follows settles all its windows.
2. The windows that are left, near the ends of repeated passages, are sorted
   with those of one copy of each repeated phrase.

The order is that of 64-bit fingerprints, in which equal suffix prefixes are
neighbours as they are in byte order. Each block of documents sends a
fingerprint once, whatever its number of copies, and gets two bits back.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import Fingerprints, blocks, stored, utf8
from riskloom.session import new_job_dir
from riskloom.sources.tables import read_table

WIDTH = 200
TRIGGER_BYTES, TRIGGER_BITS = 16, 5  # one place in 32 is a trigger
BLOCK_BYTES = 2 << 20
RANGE_BYTES = 32 << 20  # text for each range of fingerprints
MAX_BUCKETS = 50_000  # Spark allows 100,000
_REPEATED, _FIRST = 1, 2


class Parse:
    """Phrases and windows of a block of documents."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, width: int):
        self.data, self.offsets, self.width = data, offsets, width
        self.prints = Fingerprints(data)
        trigger = np.flatnonzero(self.prints.windows(TRIGGER_BYTES) >> np.uint64(64 - TRIGGER_BITS) == 0)
        row = np.searchsorted(offsets, trigger, "right") - 1
        inside = trigger + TRIGGER_BYTES <= offsets[row + 1]
        trigger, row = trigger[inside], row[inside]
        # A phrase runs from one trigger to the end of the next.
        same = row[1:] == row[:-1]
        self.phrase = trigger[:-1][same], trigger[1:][same] + TRIGGER_BYTES
        self.phrase_row = row[1:][same]
        # A piece holds the windows that begin after one trigger and up to the next.
        last = offsets[1:] - width
        long = np.flatnonzero(last >= offsets[:-1])
        cut = trigger < last[row]
        begin = np.concatenate([offsets[:-1][long], trigger[cut] + 1])
        owner = np.concatenate([long, row[cut]])
        order = np.argsort(begin, kind="stable")
        begin, owner = begin[order], owner[order]
        end = last[owner] + 1
        following = np.flatnonzero(owner[1:] == owner[:-1])
        end[following] = begin[following + 1]
        self.piece = begin[end > begin], end[end > begin]

    def marks(self) -> np.ndarray:
        """Fingerprints of the phrases, then of the pieces with all their windows."""
        begin, end = self.piece
        pieces = self.prints.ranges(begin, end - 1 + self.width)
        return np.concatenate([self.prints.ranges(*self.phrase) ^ np.uint64(0x5A5A5A5A5A5A5A5A), pieces])

    def _fill(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        size = len(self.data) + 1
        return np.cumsum(np.bincount(begin, minlength=size) - np.bincount(end, minlength=size))[:-1] > 0

    def settle(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """From the replies to ``marks``: the windows known to be repeated, and
        the places of those to compare one by one."""
        n, (begin, end) = len(self.phrase[0]), self.piece
        start, stop = self.phrase
        once = (found[:n] & _REPEATED == 0) & (stop - start <= self.width)
        low = np.maximum(stop[once] - self.width, self.offsets[self.phrase_row[once]])
        ruled_out = self._fill(low, start[once] + 1)
        repeated, first = found[n:] & _REPEATED > 0, found[n:] & _FIRST > 0
        known = self._fill(begin[repeated], end[repeated])
        one_copy = self._fill(begin[repeated & first], end[repeated & first])
        open_ = self._fill(begin[~repeated], end[~repeated]) & ~ruled_out
        return known, np.flatnonzero(open_ | one_copy)

    def windows(self, places: np.ndarray) -> np.ndarray:
        return self.prints.ranges(places, places + self.width)

    def covered(self, repeated: np.ndarray) -> np.ndarray:
        """The bytes in any of the windows that begin at the marked places."""
        places = np.flatnonzero(repeated)
        return self._fill(places, places + self.width)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Puts documents together in blocks."""
    number = TaskContext.get().partitionId() << 33
    for batch in batches:
        _, offsets = utf8(batch.column("text"))
        for low, high in blocks(offsets, BLOCK_BYTES):
            rows = batch.slice(low, high - low)
            lists = [pa.ListArray.from_arrays(pa.array([0, high - low], pa.int32()), rows.column(i)) for i in (0, 1)]
            yield pa.record_batch([pa.array([number]), *lists], names=["block", "ids", "texts"])
            number += 1


def _order(values: np.ndarray) -> bytes:
    """Sorted fingerprints as differences, byte plane by byte plane: the high planes compress to nothing."""
    return np.diff(values, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _read(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def _spread(replies: list[dict] | None, values: np.ndarray) -> np.ndarray:
    """The reply to each value from the replies to the sorted distinct ones."""
    if not len(values):
        return np.zeros(0, np.uint8)
    _, index, inverse, counts = np.unique(values, return_index=True, return_inverse=True, return_counts=True)
    found = np.concatenate([np.frombuffer(r["bits"], np.uint8) for r in sorted(replies, key=lambda r: r["part"])])
    out = (found | _REPEATED * (counts > 1).astype(np.uint8))[inverse]
    # Of copies inside the block only the first stands for them.
    others = np.ones(len(values), bool)
    others[index] = False
    out[others] &= ~np.uint8(_FIRST)
    return out


def _rows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[dict, Parse]]:
    for batch in batches:
        for i in range(len(batch)):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            texts = row["texts"].values
            yield {k: v if k == "texts" else v.as_py() for k, v in row.items()}, Parse(*utf8(texts), width)


def _compare(table: DataFrame, marks: Callable[[dict, Parse], np.ndarray], width: int, parts: int) -> DataFrame:
    """Which of the marks of each block occur again, and which block has them first."""
    edges = (np.arange(1, parts, dtype=object) * 2**64 // parts).astype(np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, parse in _rows(batches, width):
            values = np.unique(marks(row, parse))
            split = np.split(values, np.searchsorted(values, edges))
            filled = [k for k, part in enumerate(split) if len(part)]
            yield pa.record_batch(
                [pa.array(filled, pa.int32()), pa.array([row["block"]] * len(filled), pa.int64()), pa.array([_order(split[k]) for k in filled], pa.binary())],
                names=["part", "block", "data"],
            )

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("block")
        lists = [_read(data) for data in rows.column("data").to_pylist()]
        values = np.concatenate(lists)
        order = np.argsort(values, kind="stable")
        equal = values[order][1:] == values[order][:-1]
        bits = np.zeros(len(values), np.uint8)
        bits[order] = _REPEATED * (np.append(equal, False) | np.insert(equal, 0, False)) + _FIRST * ~np.insert(equal, 0, False)
        replies = [part.tobytes() for part in np.split(bits, np.cumsum([len(part) for part in lists])[:-1])]
        return pa.table({"block": rows.column("block"), "part": rows.column("part"), "bits": pa.array(replies, pa.binary())})

    sent = table.mapInArrow(send, "part int, block long, data binary")
    replies = sent.groupBy("part").applyInArrow(compare, "block long, part int, bits binary")
    return stored(replies.groupBy("block").agg(F.collect_list(F.struct("part", "bits")).alias("replies")), "replies")


def find_repeats(docs: DataFrame, width: int = WIDTH, texts: bool = False) -> DataFrame:
    """What is left of each row of ``docs`` (doc_id, text) without repeated passages.

    A passage is repeated if its ``width`` bytes also start anywhere else, in
    the same document or another; all bytes of such passages go. Returns
    doc_id, n_bytes, n_removed, n_spans (removed runs), kept_sha256 (of the
    remaining bytes) and, with ``texts``, spans (start and length of each run,
    in bytes) and kept, the remaining bytes. Null counts as empty; a document
    shorter than ``width`` stays whole; of rows that are repeated, all go.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(12, -(-size // RANGE_BYTES))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    packed = rows.mapInArrow(_pack, "block long, ids array<long>, texts array<string>")
    # A bucketed table: the replies are joined to the blocks without moving any text.
    name = f"text_blocks_{uuid.uuid4().hex}"
    packed.write.bucketBy(min(parts, MAX_BUCKETS), "block").option("path", new_job_dir(spark, "text-blocks")).saveAsTable(name)
    table = spark.table(name)

    first = _compare(table, lambda row, parse: parse.marks(), width, parts)
    settled = table.join(first.withColumnRenamed("replies", "first"), "block", "left")

    def open_windows(row: dict, parse: Parse) -> np.ndarray:
        return parse.windows(parse.settle(_spread(row["first"], parse.marks()))[1])

    second = _compare(settled, open_windows, width, parts)
    complete = settled.join(second.withColumnRenamed("replies", "second"), "block", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, parse in _rows(batches, width):
            repeated, places = parse.settle(_spread(row["first"], parse.marks()))
            found = _spread(row["second"], parse.windows(places))
            repeated[places[found & _REPEATED > 0]] = True
            gone = parse.covered(repeated)
            out = []
            for doc_id, low, high in zip(row["ids"], parse.offsets[:-1], parse.offsets[1:], strict=True):
                mask = gone[low:high]
                kept = parse.data[low:high][~mask].tobytes()
                step = np.diff(np.concatenate([[0], mask.view(np.int8), [0]]))
                starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
                out.append((doc_id, high - low, int(mask.sum()), len(starts), hashlib.sha256(kept).hexdigest()))
                if texts:
                    spans = [{"start": int(a), "length": int(b - a)} for a, b in zip(starts, ends, strict=True)]
                    out[-1] += (spans, kept)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=False)], names=names)

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans", "kept"][: 7 if texts else 5]
    span = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
    kinds = [pa.int64()] * 4 + [pa.string(), span, pa.binary()]
    found = complete.mapInArrow(cut, schema + ", spans array<struct<start: long, length: long>>, kept binary" * texts)
    try:
        return stored(found, "repeats")
    finally:
        spark.sql(f"DROP TABLE {name}")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats other text."""
    return find_repeats(read_table(spark, folder, "documents"))
