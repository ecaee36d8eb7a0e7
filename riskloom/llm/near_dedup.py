"""Near-duplicate groups of documents by HyperMinHash.

Each document's set of word shingles is compressed to registers: a shingle's
hash picks a bucket, and the bucket keeps the smallest hash as its count of
leading zeros and a few mantissa bits. Bands of registers bring similar
documents together, the registers estimate the Jaccard similarity of a pair,
corrected for chance collisions, and the full sets confirm each link.

Documents with equal sets count as one. Of the rest, first each is compared
with the smallest document that shares its bands, which joins large groups with
few comparisons. Only documents that share a band and still lie in different
groups are then compared with each other, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import blocks, lower_ascii, mix, retain, row_key, stored, utf8, word_hashes, words
from riskloom.sources.tables import read_table

SHINGLE = 4
#: Links need 100 * intersection >= PERCENT * union.
PERCENT = 80
# At a similarity of 0.8, 42 bands of 6 registers miss 3 pairs in a million.
BANDS, ROWS = 42, 6
BUCKET_BITS, MANTISSA_BITS = 8, 10
# Six standard deviations of an estimate: pairs further below the threshold need no full comparison.
MARGIN = 0.16
BLOCK_ROWS = 1_000
_USED = BANDS * ROWS
_IS_WORD = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)], np.int8)
# The order in which each bucket looks for another to copy if it is empty.
_DONORS = np.argsort(np.random.default_rng(5).random((1 << BUCKET_BITS, 1 << BUCKET_BITS)), axis=1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each row; with fewer words than
    ``size`` all words are one shingle, without words there is none."""
    data = lower_ascii(data)
    starts, ends, rows = words(data, offsets, _IS_WORD)
    ids = word_hashes(data, starts, ends)
    count, factor = max(len(ids) - size + 1, 0), np.uint64(0x9E3779B97F4A7C15)
    value = np.zeros(count, np.uint64)
    for k in range(size):
        value = value * factor + ids[k : k + count]
    value, found = mix(value), []
    for low, high in zip(rows[:-1], rows[1:], strict=True):
        if high - low >= size:
            found.append(np.unique(value[low : high - size + 1]))
        elif high > low:
            short = np.uint64(high - low)
            for word in ids[low:high]:
                short = np.uint64((int(short) * int(factor) + int(word)) % 2**64)
            found.append(mix(np.array([short])))
        else:
            found.append(np.zeros(0, np.uint64))
    return found


def registers(shingles: np.ndarray) -> np.ndarray:
    """The registers of a sorted, non-empty set: 16 bits each, leading zeros
    and mantissa. An empty bucket copies another one, chosen by its number."""
    edges = np.arange(1 << BUCKET_BITS, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS)
    place = np.searchsorted(shingles, edges)
    smallest = shingles[np.minimum(place, len(shingles) - 1)]
    filled = (smallest >> np.uint64(64 - BUCKET_BITS)) == np.arange(1 << BUCKET_BITS, dtype=np.uint64)
    filled &= place < len(shingles)
    value = (smallest << np.uint64(BUCKET_BITS)) >> np.uint64(BUCKET_BITS)
    exponent = np.frexp(value.astype(np.float64))[1]
    zeros = np.clip(64 - BUCKET_BITS - exponent, 0, 63)
    aligned = value << (zeros + BUCKET_BITS + 1).astype(np.uint64)  # without the leading one
    packed = (zeros.astype(np.uint64) << np.uint64(MANTISSA_BITS)) | (aligned >> np.uint64(64 - MANTISSA_BITS))
    empty = np.flatnonzero(~filled)
    if len(empty):
        donors = _DONORS[empty]
        packed[empty] = packed[donors[np.arange(len(empty)), filled[donors].argmax(axis=1)]]
    return packed[:_USED].astype(np.uint16)


def zero_shares(sizes: np.ndarray) -> np.ndarray:
    """For sets of these sizes, how often a register has each count of leading zeros."""
    zeros = np.arange(40)
    rate = np.maximum(np.asarray(sizes, float)[:, None] / (1 << BUCKET_BITS), 1.0)
    return np.exp(-rate * 0.5 ** (zeros + 1)) - np.exp(-rate * 0.5**zeros)


def estimate(equal: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The Jaccard similarity from the share of equal registers. Unrelated sets
    agree by chance if their leading zeros (``left`` and ``right`` from
    ``zero_shares``) and their mantissas do; that share is taken out."""
    chance = (right @ left) / (1 << MANTISSA_BITS)
    return (equal - chance) / (1 - chance)


_SKETCH = "key string, doc_id long, n_shingles long, set_hash binary, sketch binary"


def _sketch(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            sizes, hashes, sketches = [], [], []
            for low, high in blocks(offsets):
                for found in shingle_sets(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low], shingle):
                    sizes.append(len(found))
                    # Two sums over the set tell equal sets apart from others.
                    hashes.append(np.array([mix(found).sum(), mix(found ^ np.uint64(0x5555555555555555)).sum()]).tobytes())
                    sketches.append(registers(found).tobytes() if len(found) else None)
            columns = [batch.column("key"), batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(hashes, pa.binary())]
            yield pa.record_batch([*columns, pa.array(sketches, pa.binary())], names=[f.split()[0] for f in _SKETCH.split(", ")])

    return run


def _confirm(shingle: int, percent: int):
    """Keeps the pairs whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple[int | None, np.ndarray] = None, np.zeros(0, np.uint64)
        for batch in batches:
            kept = []
            columns = [batch.column(i).to_pylist() for i in range(4)]
            sketches = [np.frombuffer(b"".join(c.to_pylist()), np.uint16).reshape(-1, _USED) for c in batch.columns[4:6]]
            shares = [zero_shares(c.to_numpy()) for c in batch.columns[6:8]]
            for i, (a, b, left, right) in enumerate(zip(*columns, strict=True)):
                equal = (sketches[0][i] == sketches[1][i]).mean()
                if estimate(equal, shares[0][i], shares[1][i]) < percent / 100 - MARGIN:
                    continue
                if last[0] != a:
                    last = a, shingle_sets(*utf8(pa.array([left])), shingle)[0]
                other = shingle_sets(*utf8(pa.array([right])), shingle)[0]
                common = len(np.intersect1d(last[1], other, assume_unique=True))
                if 100 * common >= percent * (len(last[1]) + len(other) - common):
                    kept.append((a, b))
            a, b = zip(*kept, strict=True) if kept else ((), ())
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return run


def _near(rows: pd.DataFrame, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For the rows of a bucket's two blocks, those in other groups whose
    registers are similar. A pair counts in the first band that it shares only."""
    sketches = np.stack([np.frombuffer(s, np.uint16) for s in rows["sketch"]])
    ids, roots, side, nth = (rows[c].to_numpy() for c in ("id", "root", "side", "nth"))
    shares, right = zero_shares(rows["n_shingles"].to_numpy()), np.flatnonzero(side >= 0)
    for i in np.flatnonzero(side <= 0):
        other = right[(roots[right] != roots[i]) & ((ids[right] > ids[i]) | (side[i] < 0))]
        equal = sketches[other] == sketches[i]
        near = estimate(equal.mean(axis=1), shares[i], shares[other]) >= percent / 100 - MARGIN
        other, equal = other[near], equal[near].reshape(-1, BANDS, ROWS)
        other = other[equal.all(axis=2).argmax(axis=1) == nth[i]]
        if len(other):
            yield i, other


_PLACE = "band long, x int, y int, id long"


def _find_near(percent: int):
    """The rows that have a similar one in another group."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = np.zeros(len(rows), bool)
        for i, other in _near(rows, percent):
            found[i] = found[other] = True
        return rows.loc[found, ["band", "x", "y", "id"]]

    return run


def _link_groups(shingle: int, percent: int):
    """Compares the full sets of similar rows and links groups that aren't linked yet."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [shingle_sets(*utf8(pa.array([text])), shingle)[0] for text in rows["text"]]
        sizes = np.array([len(s) for s in sets])
        places = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum(sizes)[:-1])
        member = np.zeros(sum(sizes), bool)
        ids, group, links = rows["id"].to_numpy(), rows["root"].to_numpy().copy(), []
        for i, other in _near(rows, percent):
            other = other[group[other] != group[i]]
            if not len(other):
                continue
            member[places[i]] = True
            starts = np.cumsum(sizes[other]) - sizes[other]
            common = np.add.reduceat(member[np.concatenate([places[j] for j in other])], starts, dtype=np.int64)
            member[places[i]] = False
            for j in other[100 * common >= percent * (sizes[i] + sizes[other] - common)]:
                if group[j] != group[i]:
                    links.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return run


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each id of ``links`` (a, b) reaches: id, root.

    Alternately, every node hands its larger and then its smaller neighbours to
    the smallest one it knows, until each group is a star around its root.
    """
    edges = stored(links.selectExpr("greatest(a, b) a", "least(a, b) b").where("a != b").distinct(), "edges")
    while True:
        both = edges.unionByName(edges.selectExpr("b a", "a b"))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) m")
        large = both.where("b > a").join(nearest, "a").selectExpr("b a", "m b").distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(smallest, "a")
        small = joined.where("b != m").selectExpr("b a", "m b").unionByName(smallest.selectExpr("a", "m b")).distinct()
        after = stored(small, "edges")
        # It ends when no edge is new: both tables then hold the same stars.
        tables = [t.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first() for t in (edges, after)]
        edges = after
        if tables[0] == tables[1]:
            roots = edges.select("b").distinct().selectExpr("b id", "b root")
            return edges.selectExpr("a id", "b root").unionByName(roots)


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text) with its group of near duplicates.

    A document's set holds its distinct shingles of ``shingle`` lower-cased
    words; with fewer words all of them are one shingle. Two documents are
    linked if their sets have ``percent`` of their union in common. Returns key
    (see ``row_key``), doc_id, n_shingles, component_id (the smallest doc_id
    reached over links) and kept (whether it is the doc_id itself). Documents
    without words are linked with nothing. A row without a doc_id takes part in
    no link and is kept; rows that share a doc_id count as linked.
    """
    texts = docs.select(row_key().alias("key"), F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    sketches = stored(texts.mapInArrow(_sketch(shingle), _SKETCH), "sketches")
    usable = sketches.where("n_shingles > 0 and doc_id is not null")

    # Equal sets are one class, which its smallest document stands for.
    classes = usable.groupBy("set_hash", "n_shingles").agg(
        F.min(F.struct("doc_id", "key")).alias("least"), F.min("sketch").alias("sketch")
    )
    classes = stored(classes.select("least.key", F.col("least.doc_id").alias("id"), "set_hash", "n_shingles", "sketch"), "classes")
    band = [F.xxhash64(F.lit(i), F.substring("sketch", 2 * ROWS * i + 1, 2 * ROWS)) for i in range(BANDS)]
    banded = classes.select("id", F.posexplode(F.array(*band)).alias("nth", "band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last")
    members = stored(banded.join(shared.select("band", "first"), "band"), "bands")

    # The smallest document among those that share enough bands to be similar, else the one that shares most.
    options = members.where("id != first").groupBy("id", "first").count()
    enough = F.struct(F.least("count", F.lit(4)), -F.col("first"))
    closest = options.groupBy("id").agg(F.max_by("first", enough).alias("first"))
    # Only the texts of documents that share a band are compared.
    candidates = classes.join(members.select("id").distinct(), "id").select("key", "id", "n_shingles", "sketch")
    compared = stored(texts.select("key", "text").join(candidates, "key").dropDuplicates(["key"]), "compared")

    left = compared.selectExpr("id a", "text text_a", "sketch sketch_a", "n_shingles size_a")
    right = compared.selectExpr("id b", "text text_b", "sketch sketch_b", "n_shingles size_b")
    pairs = closest.selectExpr("first a", "id b").join(right, "b").join(left, "a")
    pairs = pairs.select("a", "b", "text_a", "text_b", "sketch_a", "sketch_b", "size_a", "size_b")
    links = stored(pairs.mapInArrow(_confirm(shingle, percent), "a long, b long"), "links")
    roots = connected_components(links)

    # Buckets that still hold several groups: compare their members across groups.
    grouped = members.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    mixed = grouped.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("size"))
    mixed = mixed.where("low != high").withColumn("parts", F.ceil(F.col("size") / BLOCK_ROWS).cast("int"))
    rows = grouped.join(mixed.select("band", "parts"), "band").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    rows = rows.join(classes.select("id", "n_shingles", "sketch"), "id")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    rows = rows.select("*", other.alias("other")).select(
        "band", "nth", "id", "root", "n_shingles", "sketch",
        F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"), F.signum(F.col("part") - F.col("other")).cast("int").alias("side"),
    )
    near = rows.groupBy("band", "x", "y").applyInPandas(_find_near(percent), _PLACE)
    compare = rows.join(near, ["band", "x", "y", "id"]).join(compared.select("id", "text"), "id")
    across = compare.groupBy("band", "x", "y").applyInPandas(_link_groups(shingle, percent), "a long, b long")
    links = links.unionByName(stored(across, "links"))

    roots = connected_components(links)
    named = classes.select("set_hash", "n_shingles", "id").join(roots, "id", "left")
    named = named.select("set_hash", "n_shingles", F.coalesce("root", "id").alias("root"))
    joined = sketches.select("key", "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("set_hash")).alias("set_hash"))
    joined = joined.join(named, ["set_hash", "n_shingles"], "left")
    component = F.coalesce("root", "doc_id")
    return joined.select(
        "key", "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns unchanged."""
    return retain(docs, near_duplicate_groups(docs).where("kept"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest one of its group."""
    return near_duplicate_groups(read_table(spark, folder, "documents")).drop("key")
