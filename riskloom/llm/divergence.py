"""Audit of how the words of each source differ from those of its language.

``bytes.translate`` lowers letters and blanks separators in one pass,
``bytes.split`` gives the terms, and a counter for each document gives their
frequencies. Tasks add these up for each language and source, so only sums are
shuffled. All shares are whole billionths, computed in whole numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.common import stored
from riskloom.sources.tables import read_table

MIN_DOCUMENTS = 3  # a term counts if so many documents of its language hold it
TOP_TERMS = 200
HELD_TERMS = 300_000  # counters that a task holds before it passes them on
BLOCK_CELLS = 1_000_000  # terms times sources that one task compares at once
_SCALE = 1_000_000_000
_TERMS = bytes(b + 32 if 65 <= b < 91 else b if 97 <= b < 123 or b > 127 else 32 for b in range(256))


def count_terms(docs: DataFrame, held_terms: int = HELD_TERMS) -> DataFrame:
    """Partial sums (lang, source, term, n, docs): how often a term occurs, and in
    how many documents. Null texts have no terms."""

    def flush(held: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, documents) in held.items():
            terms = list(uses)
            for low in range(0, len(terms), 50_000):
                part = terms[low : low + 50_000]
                yield pa.record_batch(
                    [
                        pa.array([lang] * len(part), pa.string()),
                        pa.array([source] * len(part), pa.string()),
                        pa.array(part, pa.binary()).cast(pa.string()),
                        pa.array([uses[t] for t in part], pa.int64()),
                        pa.array([documents[t] for t in part], pa.int64()),
                    ],
                    names=["lang", "source", "term", "n", "docs"],
                )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        size = 0
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2), strict=True):
                counts = Counter((text.as_py() or b"").translate(_TERMS).split())
                uses, documents = held.setdefault((lang, source), (Counter(), Counter()))
                size -= len(uses)
                uses.update(counts)
                documents.update(counts.keys())
                size += len(uses)
                if size > held_terms:
                    yield from flush(held)
                    held, size = {}, 0
        yield from flush(held)

    return docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(run, "lang string, source string, term string, n long, docs long")


def share(n: str, total: str, terms: str) -> Column:
    """Billionths of a term among all uses, where each term counts once more."""
    above, below = F.col(n).cast("decimal(20,0)") + 1, F.col(total).cast("decimal(20,0)") + F.col(terms)
    scaled = (above * F.lit(_SCALE).cast("decimal(10,0)")).cast("decimal(38,0)")
    return F.call_function("div", scaled, below.cast("decimal(38,0)")) + 1


def excess(p: Column, q: Column) -> Column:
    """Squared difference of two shares, by the second."""
    return F.call_function("div", (p - q) * (p - q), q)


def _compare(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """For each two sources of a language, the excess summed over a block of terms."""
    names = sources.column("source").to_pylist()
    place = {name: k for k, name in enumerate(names)}
    counts = np.zeros((len(names), len(terms)), np.int64)
    used = terms.column("uses").combine_chunks()
    owner = np.repeat(np.arange(len(terms)), used.value_lengths())
    used = used.flatten()
    counts[[place[s] for s in used.field("source").to_pylist()], owner] = used.field("n")
    shares = np.empty_like(counts)
    for k, (total, kept) in enumerate(zip(sources.column("total").to_pylist(), sources.column("terms").to_pylist(), strict=True)):
        if counts[k].max(initial=0) < 9_000_000_000:
            shares[k] = (counts[k] + 1) * _SCALE // (total + kept) + 1
        else:  # beyond 64 bits
            shares[k] = [(int(n) + 1) * _SCALE // (total + kept) + 1 for n in counts[k]]
    sums = []
    for p in shares:
        sums += [int((((p - q) ** 2) // q).sum()) for q in shares]
    lang = sources.column("lang")[0].as_py()
    first, second = np.repeat(np.arange(len(names)), len(names)), np.tile(np.arange(len(names)), len(names))
    other = np.flatnonzero(first != second)
    return pa.table(
        [[lang] * len(other), [names[k] for k in first[other]], [names[k] for k in second[other]], [sums[k] for k in other]],
        schema=_PAIR_SCHEMA,
    )


_PAIR_SCHEMA = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How each source of ``docs`` (lang, source, text) differs from others.

    Terms are runs of letters, A-Z in lower case, that at least
    ``min_documents`` documents of the language hold. Returns lang, source, part,
    item, value and rank. Part ``pair`` compares the source with each other one of
    its language over all terms (0 if there are none); part ``term`` names the
    ``top_terms`` terms that it uses more than the language does. Null languages,
    sources and texts count as empty, repeated rows count each time, and a
    language with one source has no pairs.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = count_terms(docs).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = counts.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("all_n"), F.collect_list(F.struct("source", "n")).alias("uses")
    )
    # A term has at most one entry for each source.
    terms = stored(terms.where(F.col("docs") >= min_documents).drop("docs"), "terms")

    uses = terms.select("lang", "term", "all_n", F.explode("uses").alias("use")).select("lang", "term", "all_n", "use.*")
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all_n").alias("lang_total"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = stored(groups.na.fill(0), "groups")

    p, q = share("n", "total", "terms"), share("all_n", "lang_total", "terms")
    more = uses.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
    more = more.where("p > q").select("lang", "source", "item", excess(F.col("p"), F.col("q")).alias("value"))
    ranked = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    more = more.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms)

    # Blocks of terms meet all sources of their language; a block's size is bounded by terms times sources.
    blocks = groups.groupBy("lang").agg(F.max("terms").alias("terms"), F.count("*").alias("sources"))
    blocks = blocks.select("lang", (F.floor(F.col("terms") * F.col("sources") / BLOCK_CELLS) + 1).alias("blocks"))
    dealt = terms.join(blocks, "lang").withColumn("block", F.pmod(F.xxhash64("term"), F.col("blocks")))
    met = groups.join(blocks, "lang").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    sums = dealt.select("lang", "block", "uses").groupBy("lang", "block").cogroup(met.groupBy("lang", "block"))
    sums = sums.applyInArrow(_compare, "lang string, source string, item string, value long")
    pairs = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.withColumn("rank", F.row_number().over(ranked))

    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).unionAll(more.withColumn("part", F.lit("term")).select(columns))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents."""
    return audit_sources(read_table(spark, folder, "documents"))
