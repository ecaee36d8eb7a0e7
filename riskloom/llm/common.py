"""Helpers shared by the corpus operators.

Texts reach Python as Arrow batches, and the operators work on the UTF-8 bytes
of many documents at once. Ranges of bytes are compared by 64-bit fingerprints
taken from one running sum, so the fingerprint of any range costs two lookups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import new_job_dir

BLOCK_BYTES = 1 << 20
_FACTOR = 0x9E3779B97F4A7C15
_PLACES = np.random.default_rng(21).integers(0, 2**64, 64 * 256, dtype=np.uint64)
_powers: list[np.ndarray] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the cluster's shared folder and read it
    back: it is computed once, and a lost executor re-reads it."""
    path = new_job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its rows; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows with up to ``limit`` bytes; a longer row stands alone."""
    low, rows = 0, len(offsets) - 1
    while low < rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        yield low, min(high, rows)
        low = min(high, rows)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Fingerprints:
    """64-bit fingerprints of ranges of ``CONTEXT`` or more bytes, equal for equal
    bytes wherever they stand.

    Each place adds a mixed number of the bytes that follow it. The bytes alone
    would not do: sums of their powers can't tell some regular texts apart."""

    CONTEXT = 8

    def __init__(self, data: np.ndarray):
        size = max(len(data) - self.CONTEXT + 1, 0)
        if not _powers or len(_powers[0]) <= size:
            length = 1 << max(20, size.bit_length())
            _powers[:] = [self._series(_FACTOR, length), self._series(pow(_FACTOR, -1, 2**64), length)]
        self.sums = np.zeros(size + 1, np.uint64)
        following = np.ndarray(size, "<u8", np.ascontiguousarray(data), 0, (1,))
        for low in range(0, size, BLOCK_BYTES):
            high = min(low + BLOCK_BYTES, size)
            self.sums[low + 1 : high + 1] = mix(following[low:high] + np.uint64(1)) * _powers[0][low:high]
        np.cumsum(self.sums, out=self.sums)

    @staticmethod
    def _series(factor: int, length: int) -> np.ndarray:
        series = np.full(length, factor, np.uint64)
        series[0] = 1
        return np.multiply.accumulate(series)

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends - self.CONTEXT + 1] - self.sums[starts]) * _powers[1][starts]

    def windows(self, width: int) -> np.ndarray:
        """The fingerprint of every range of ``width`` bytes, by its start."""
        step = width - self.CONTEXT + 1
        if len(self.sums) <= step:
            return np.zeros(0, np.uint64)
        return (self.sums[step:] - self.sums[:-step]) * _powers[1][: len(self.sums) - step]


def words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs of bytes marked in ``is_word``) of all
    rows, and for each row the number of words before it."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = is_word[data]
    step = np.diff(inside)
    starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    # A run that crosses the border between two rows is a word in each.
    borders = np.unique(offsets[1:-1])
    borders = borders[(borders > 0) & (borders < len(data))]
    borders = borders[(inside[borders] == 1) & (inside[borders + 1] == 1)]
    if len(borders):
        starts, ends = np.sort(np.concatenate([starts, borders])), np.sort(np.concatenate([ends, borders]))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each word. Every byte at every place in a word adds a
    random number of its own, so regular words don't collide either."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.zeros(len(data), np.int32)
    place[starts] = starts
    place = np.arange(len(data), dtype=np.int32) - np.maximum.accumulate(place)
    values = np.append(_PLACES.take((place & 63) << 8 | data), np.uint64(0))
    if (ends - starts).max() > 64:
        far = np.flatnonzero(place > 63)
        values[far] = mix(values[far] + (place[far] >> 6).astype(np.uint64))
    return mix(np.add.reduceat(values, np.stack([starts, ends], 1).ravel())[::2])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z to a-z; all other bytes stay."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def row_key(doc_id: str = "doc_id", text: str = "text"):
    """A key that only rows with the same id and the same text share."""
    digest = F.hex(F.xxhash64(F.coalesce(F.col(text), F.lit(""))))
    return F.concat_ws(":", F.coalesce(F.col(doc_id).cast("string"), F.lit("null")), digest)


def retain(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose row key is in ``kept`` (a column ``key``),
    one row for each key, with all columns as they are."""
    from pyspark.sql import Window

    rows = docs.select(row_key().alias("key"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    joined = rows.join(kept.select("key"), "key", "left_semi")
    numbered = joined.withColumn("copy", F.row_number().over(Window.partitionBy("key").orderBy("key")))
    return numbered.where("copy = 1").select("row.*")


def sample_labelled(
    spark: SparkSession, docs: DataFrame, labels: DataFrame, label: str, per_class: int, modulus: int, held_out: int
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Texts, labels and class weights for fitting a classifier.

    Takes up to ``per_class`` labelled documents of each class, in hash order,
    from those whose crc32 of the id is not ``held_out`` modulo ``modulus``.
    A document with contradictory labels is left out. The weights give the
    sample the class shares of all labelled rows.
    """
    rows = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    rows = rows.where(F.crc32(F.col("doc_id").cast("string")) % modulus != held_out)
    rows = rows.groupBy("doc_id").agg(F.min(label).alias("y"), F.max(label).alias("most")).where("y = most")
    counts = {r["y"]: r["count"] for r in rows.groupBy("y").count().collect()}
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = [rows.where(F.col("y") == y).orderBy(*order).limit(per_class).select("doc_id", "y") for y in (0, 1)]
    # At most 2 * per_class short rows, so the broadcast is bounded.
    picked = F.broadcast(chosen[0].unionByName(chosen[1]))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(picked, "doc_id")
    texts = texts.groupBy("doc_id", "y").agg(F.min("text").alias("text")).orderBy("doc_id").collect()
    y = np.array([r["y"] for r in texts], np.float64)
    sizes = {k: max(1, int((y == k).sum())) for k in (0, 1)}
    weights = np.array([counts[int(k)] / sizes[int(k)] for k in y])
    return [r["text"] for r in texts], y, weights / weights.mean() if len(y) else weights
