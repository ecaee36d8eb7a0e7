"""Benchmark decontamination with suffix arrays.

The corpus is cut into shards of whole documents. For each shard a suffix array
over its words is built by prefix doubling, and every test passage is found in
it by binary search, which gives all places of verbatim matches. Overlapping
matches of one test item join to the longest stretch that it covers in a document.

The test set is searched in blocks of bounded size; each block is sent to all
tasks. Documents stay where they are: nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import blocks, lower_ascii, stored, utf8, word_hashes, words
from riskloom.sources.tables import read_table

WINDOW = 13
SHARD_BYTES = 4 << 20
BLOCK_CHARS = 16_000_000
# Words are runs of digits, letters and all characters beyond ASCII.
_IS_WORD = np.array([48 <= b < 58 or 97 <= b < 123 or b > 127 for b in range(256)], np.int8)


def word_ids(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each lower-cased word, and the words before each row."""
    data = lower_ascii(data)
    starts, ends, rows = words(data, offsets, _IS_WORD)
    return word_hashes(data, starts, ends), rows


class TestSet:
    """The windows of the test items: runs of ``width`` words, or a whole shorter item."""

    __test__ = False

    def __init__(self, items: list[tuple[str | None, str | None]], width: int):
        texts = pa.array([text for _, text in items], pa.string())
        ids, rows = word_ids(*utf8(texts))
        self.names, self.width = [name for name, _ in items], width
        self.vocabulary = np.unique(ids)
        ranks, sizes = np.searchsorted(self.vocabulary, ids), np.diff(rows)
        counts = np.where(sizes > 0, np.maximum(sizes - width + 1, 1), 0)
        item = np.repeat(np.arange(len(sizes)), counts)
        starts = np.repeat(rows[:-1] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        lengths = np.minimum(sizes[item], width)
        windows = np.full((len(item), width), -1, np.int32)
        for k in range(width):
            long = np.flatnonzero(lengths > k)
            windows[long, k] = ranks[starts[long] + k]
        # Equal windows of several items are searched once.
        order = np.lexsort(windows.T[::-1])
        new = np.ones(len(order), bool)
        new[1:] = (windows[order[1:]] != windows[order[:-1]]).any(axis=1)
        self.windows, self.lengths = windows[order[new]], lengths[order[new]]
        window, self.owner = np.unique(np.stack([np.cumsum(new) - 1, item[order]]), axis=1)
        self.owners = np.searchsorted(window, np.arange(len(self.windows) + 1))

    def by_item(self, starts: np.ndarray, windows: np.ndarray) -> list[tuple[int, int, int]]:
        """The longest stretches (item, start, length) that matches of single items cover,
        from the starts of matched windows in one document."""
        counts = np.diff(self.owners)[windows]
        item = self.owner[np.repeat(self.owners[windows] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        # With a gap between the items, stretches of two never meet.
        apart = int(starts.max()) + self.width + 1
        spans = merge_spans(np.repeat(starts, counts) + item * apart, np.repeat(self.lengths[windows], counts))
        return [(start // apart, start % apart, length) for start, length in spans]


def suffix_array(tokens: np.ndarray, depth: int) -> np.ndarray:
    """Positions ordered by the ``depth`` or more tokens that follow them; the
    order is built by doubling the compared length. Token -1 ends a suffix:
    suffixes that start with it are left out."""
    rank, length = tokens + 1, 1
    positions = np.flatnonzero(tokens >= 0)
    while length < depth and len(positions):
        after = np.zeros(len(rank), np.int64)
        after[:-length] = rank[length:]
        pair = rank * (int(after.max()) + 1) + after
        values, dense = np.unique(pair[positions], return_inverse=True)
        rank = np.zeros(len(rank), np.int64)
        rank[positions] = dense + 1
        length *= 2
    return positions[np.argsort(rank[positions], kind="stable")]


def search(tokens: np.ndarray, order: np.ndarray, windows: np.ndarray, lengths: np.ndarray, upper: bool) -> np.ndarray:
    """For each window, the number of suffixes that come before it, or with
    ``upper`` before or with it; all windows are searched at once."""
    low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(order), np.int64)
    padded = np.concatenate([tokens, np.full(windows.shape[1], -1, np.int64)])
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        sign = np.zeros(len(open_), np.int8)
        for k in range(windows.shape[1]):
            same = np.flatnonzero((sign == 0) & (lengths[open_] > k))
            if not len(same):
                break
            sign[same] = np.sign(padded[order[middle[same]] + k] - windows[open_[same], k])
        right = (sign < 0) | (upper & (sign == 0))
        low[open_[right]] = middle[right] + 1
        high[open_[~right]] = middle[~right]
    return low


def match_shard(data: np.ndarray, offsets: np.ndarray, tests: TestSet) -> tuple[np.ndarray, dict[int, list[tuple[int, int, int]]]]:
    """The words of each row, and for rows with matches the longest ones: item, start and length in words."""
    ids, rows = word_ids(data, offsets)
    found: dict[int, list[tuple[int, int, int]]] = {}
    if not len(ids) or not len(tests.windows):
        return np.diff(rows), found
    ranks = np.searchsorted(tests.vocabulary, ids)
    ranks[ranks == len(tests.vocabulary)] = 0
    # Words that no test item has, and the borders between rows, end every match.
    known = np.where(tests.vocabulary[ranks] == ids, ranks, -1)
    tokens = np.full(len(ids) + len(rows), -1, np.int64)
    owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    tokens[np.arange(len(ids)) + owner] = known
    order = suffix_array(tokens, tests.width)
    low = search(tokens, order, tests.windows, tests.lengths, False)
    high = search(tokens, order, tests.windows, tests.lengths, True)
    hit = np.flatnonzero(high > low)
    if not len(hit):
        return np.diff(rows), found
    counts = (high - low)[hit]
    window = np.repeat(hit, counts)
    at = np.repeat(low[hit] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    places = order[at]
    row = np.searchsorted(rows[:-1] + np.arange(len(rows) - 1), places, "right") - 1
    by_row = np.argsort(row, kind="stable")
    row, places, window = row[by_row], places[by_row], window[by_row]
    for part in np.split(np.arange(len(row)), np.flatnonzero(np.diff(row)) + 1):
        r = int(row[part[0]])
        found[r] = tests.by_item(places[part] - rows[r] - r, window[part])
    return np.diff(rows), found


def merge_spans(starts: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int]]:
    """The longest stretches (start, length) that the given ones cover."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate((starts + lengths)[order])
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > ends[:-1]]))
    return list(zip(starts[new].tolist(), (ends[np.append(new[1:], len(starts)) - 1] - starts[new]).tolist(), strict=True))


_SPAN = pa.list_(pa.struct([("item", pa.string()), ("start", pa.int64()), ("length", pa.int64())]))
_SPANS = "array<struct<item: string, start: long, length: long>>"


def _search_block(tests, text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(text))
            n_words = np.zeros(len(batch), np.int64)
            n_hit, spans = batch.column("n_hit").to_numpy().copy(), batch.column("spans").to_pylist()
            for low, high in blocks(offsets, SHARD_BYTES):
                part = offsets[low : high + 1] - offsets[low]
                n_words[low:high], found = match_shard(data[offsets[low] : offsets[high]], part, tests.value)
                for row, matches in found.items():
                    known = [(s["start"], s["length"], s["item"]) for s in spans[low + row]]
                    known += [(start, length, tests.value.names[item]) for item, start, length in matches]
                    known = sorted(set(known), key=lambda s: (s[0], s[1], s[2] is not None, s[2]))
                    spans[low + row] = [{"item": item, "start": start, "length": length} for start, length, item in known]
                    starts, lengths = (np.array([s[k] for s in known], np.int64) for k in (0, 1))
                    n_hit[low + row] = sum(length for _, length in merge_spans(starts, lengths))
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns |= {"n_words": pa.array(n_words), "n_hit": pa.array(n_hit), "spans": pa.array(spans, _SPAN)}
            yield pa.record_batch(list(columns.values()), names=list(columns))

    return run


def find_matches(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW, keep_rows: bool = False) -> DataFrame:
    """Verbatim matches of ``benchmark`` (item_id, text) in ``docs`` (doc_id, text).

    Returns for each row of ``docs`` doc_id (or with ``keep_rows`` the whole
    row as a struct ``row``), n_words, n_hit (the words in any match), spans (the
    longest stretches that matches of one item cover: item, start and length in words)
    and items (the sorted ids of items with a match). Texts that are null or
    without words match nothing; matches of items without an id have a null item.
    The width of a window is ``width`` words; a shorter item is one window.
    """
    spark = docs.sparkSession
    keep = F.struct(*[docs[c] for c in docs.columns]).alias("row") if keep_rows else docs["doc_id"].alias("doc_id")
    found = docs.select(
        keep, docs["text"].alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.lit(0).cast("long").alias("n_hit"), F.array().cast(_SPANS).alias("spans"),
    )
    tests = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    tests = tests.where("text is not null").dropDuplicates()
    chars = tests.agg(F.sum(F.length("text"))).first()[0] or 0
    # Each block holds about BLOCK_CHARS characters and is searched by itself.
    count = max(1, -(-chars // BLOCK_CHARS))
    for block in range(count):
        part = tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block)
        items = sorted((r["item_id"], r["text"]) for r in part.fillna("\0", "item_id").collect())
        items = [(None if name == "\0" else name, text) for name, text in items]
        sent = spark.sparkContext.broadcast(TestSet(items, width))
        found = found.mapInArrow(_search_block(sent, "text"), found.schema)
        if block < count - 1:
            # Executors hold one block of tests at a time.
            found = stored(found, "matches")
            sent.destroy()
    items = F.array_sort(F.array_distinct(F.array_compact("spans.item")))
    return found.select("row" if keep_rows else "doc_id", "n_words", "n_hit", "spans", items.alias("items"))


#: A document is contaminated if at least one word in twenty is part of a match.
CONTAMINATED = "n_hit > 0 and 20 * n_hit >= n_words"


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated ones, all columns unchanged."""
    return find_matches(docs, benchmark, keep_rows=True).where(f"not ({CONTAMINATED})").select("row.*")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark."""
    found = find_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), F.expr(CONTAMINATED).alias("contaminated"),
    )
