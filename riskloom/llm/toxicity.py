"""Toxicity scores from a linear classifier over character n-grams.

A feature is the presence of an n-gram in the lower-cased text, scaled by its
naive Bayes log-count ratio: how much more often toxic documents have it than
others. A logistic regression over the scaled features gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import blocks, lower_ascii, sample_labelled, utf8
from riskloom.sources.tables import read_table

SIZES = (3, 4, 5)
TABLE_BITS = 18
#: Documents of each class to fit on; more labels don't change the cost of fitting.
PER_CLASS = 1_500
HELD_OUT = (5, 0)  # rows whose crc32(doc_id) has this remainder are never learned from
MIN_Z = 3.5


def grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The table slot of the n-gram at each byte, for each size; where the
    n-gram would run past the end of its row the slot is the unused last one."""
    data = lower_ascii(data).astype(np.uint32)
    value = data
    for size in range(2, max(SIZES) + 1):
        value = value[:-1] * np.uint32(0x01000193) + data[size - 1 :] if len(value) else value
        if size in SIZES:
            mixed = (value ^ (value >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            slots = (mixed >> np.uint32(32 - TABLE_BITS)).astype(np.int64)
            for back in range(1, size):
                ends = offsets[1:] - back
                slots[ends[(ends >= 0) & (ends < len(slots))]] = 1 << TABLE_BITS
            yield slots


def present(text: str) -> np.ndarray:
    """The distinct slots of one text."""
    data = np.frombuffer(text.encode(), np.uint8)
    seen = np.zeros((1 << TABLE_BITS) + 1, bool)
    for slots in grams(data, np.array([0, len(data)])):
        seen[slots] = True
    return np.flatnonzero(seen[:-1])


def fit_logistic(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, y: np.ndarray, weights: np.ndarray, width: int, ridge: float = 1.0) -> np.ndarray:
    """Weighted logistic regression on a sparse matrix, by Newton steps that a
    conjugate-gradient loop solves. The last coefficient is the intercept."""
    coef = np.zeros(width + 1)

    def forward(v: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * v[columns], len(y)) + v[-1]

    def backward(u: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(columns, values * u[rows], width), u.sum())

    penalty = np.append(np.full(width, ridge), 1e-6)
    for _ in range(12):
        p = 1 / (1 + np.exp(-forward(coef)))
        gradient = backward(weights * (p - y)) + penalty * coef
        curvature = weights * np.maximum(p * (1 - p), 1e-6)
        step, residual = np.zeros_like(coef), -gradient
        direction, norm = residual.copy(), residual @ residual
        for _ in range(25):
            if norm < 1e-10:
                break
            image = backward(curvature * forward(direction)) + penalty * direction
            rate = norm / (direction @ image)
            step += rate * direction
            residual -= rate * image
            norm, old = residual @ residual, norm
            direction = residual + norm / old * direction
        coef += step / max(1.0, np.abs(step).max() / 5)
        if np.abs(step).max() < 1e-4:
            break
    return coef


def fit(texts: list[str], y: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, float]:
    """The weight of each slot and the intercept."""
    table = np.zeros((1 << TABLE_BITS) + 1, np.float32)
    if not len(y) or y.min() == y.max():
        # Without both classes every text gets the share of toxic labels.
        return table, 20.0 if len(y) and y[0] == 1 else -20.0
    slots = [present(text) for text in texts]
    columns, rows = np.concatenate(slots), np.repeat(np.arange(len(slots)), [len(s) for s in slots])
    toxic, clean = (np.bincount(columns[y[rows] == k], minlength=1 << TABLE_BITS) for k in (1, 0))
    n_toxic, n_clean = (y == 1).sum(), (y == 0).sum()
    ratio = np.log((toxic + 1) / (n_toxic + 2)) - np.log((clean + 1) / (n_clean + 2))
    share = (toxic + clean) / len(y)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / n_toxic + 1 / n_clean))
    # N-grams that are as common in both classes only add noise to long texts.
    chosen = np.flatnonzero(np.abs(toxic / n_toxic - clean / n_clean) > MIN_Z * spread)
    place = np.full(1 << TABLE_BITS, -1)
    place[chosen] = np.arange(len(chosen))
    kept = place[columns] >= 0
    coef = fit_logistic(rows[kept], place[columns[kept]], ratio[columns[kept]], y, weights, len(chosen))
    table[chosen] = coef[:-1] * ratio[chosen]
    return table, float(coef[-1])


def score_texts(data: np.ndarray, offsets: np.ndarray, table: np.ndarray, intercept: float) -> np.ndarray:
    """The score of each row from all of its bytes."""
    found = []
    for slots in grams(data, offsets):
        at = np.flatnonzero(table[slots])
        row = np.searchsorted(offsets, at, "right") - 1
        found.append(np.unique((row << (TABLE_BITS + 1)) | slots[at]))
    keys = np.unique(np.concatenate(found))
    total = np.bincount(keys >> (TABLE_BITS + 1), table[keys & ((1 << TABLE_BITS + 1) - 1)], len(offsets) - 1)
    return 1 / (1 + np.exp(-np.clip(total + intercept, -50, 50)))


def score_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id and score, from 0 to 1.

    Learns from ``labels`` (doc_id, toxic) outside the held-out rows. Null
    texts count as empty and get the score of a text without features. If the
    labels have one class only, all scores are near that class; without labels
    they are near 0.
    """
    sample = sample_labelled(docs.sparkSession, docs, labels, "toxic", per_class, *HELD_OUT)
    model = docs.sparkSession.sparkContext.broadcast(fit(*sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            scores = [
                score_texts(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], *model.value)
                for a, b in blocks(offsets)
            ]
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.concatenate([*scores, np.zeros(0)]))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document."""
    scores = score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT[0] == HELD_OUT[1]
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
