"""Quality scores from a small convolutional network over bytes, in numpy.

Overlapping chunks cover the whole document. In each chunk every learned filter
slides over the bytes and its strongest response is kept (max-pooling). The
chunks' pooled responses, as their mean and their maximum over the document,
combine into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import blocks, sample_labelled, utf8
from riskloom.sources.tables import read_table

FILTERS, WIDTH = 16, 6
CHUNK, STEP = 256, 224  # chunks overlap by more than a filter's width
#: Documents of each class to fit on, and rounds over them.
PER_CLASS, EPOCHS = 700, 10
HELD_OUT = (4, 2)  # rows whose crc32(doc_id) has this remainder are never learned from
KEEP = 0.7
BLOCK = 1 << 17
STEP_CHUNKS = 1_000  # pooled at once when predicting


class ByteNetwork:
    """``kernel[j, b, f]`` is what byte b at place j adds to filter f."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.kernel = rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.bias = np.zeros(FILTERS, np.float32)
        self.dense = rng.normal(0, 0.1, 2 * FILTERS).astype(np.float32)
        self.intercept = np.zeros(1, np.float32)

    def pool(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The bytes with room between rows, the chunk starts and lengths, and
        the first chunk of each row, for rows padded with zero bytes."""
        sizes = np.diff(offsets)
        padded = np.insert(data, np.repeat(offsets[1:], WIDTH), 0)
        starts = offsets[:-1] + WIDTH * np.arange(len(sizes))
        counts = np.maximum(1, -(-(sizes - (CHUNK - STEP)) // STEP))
        first = np.cumsum(counts) - counts
        nth = np.arange(counts.sum()) - np.repeat(first, counts)
        chunk = np.repeat(starts, counts) + nth * STEP
        length = np.minimum(np.repeat(starts + sizes, counts) + 1 - chunk, CHUNK)
        return padded, chunk, length, first

    def respond(self, padded: np.ndarray, chunk: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All filter responses and their maximum in each chunk."""
        count = len(padded) - WIDTH + 1
        response = self.kernel[0][padded[:count]]
        for j in range(1, WIDTH):
            response += self.kernel[j][padded[j : count + j]]
        bounds = np.stack([chunk, np.minimum(chunk + length, count - 1)], 1).ravel()
        return response, np.maximum.reduceat(response, bounds, axis=0)[::2]

    def features(self, pooled: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        active = np.maximum(pooled + self.bias, 0)
        counts = np.diff(np.append(first, len(pooled)))
        mean = np.add.reduceat(active, first, axis=0) / counts[:, None]
        return active, np.concatenate([mean, np.maximum.reduceat(active, first, axis=0)], 1)

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        padded, chunk, length, first = self.pool(data, offsets)
        # Chunks don't depend on one another, so a long text is pooled in steps.
        pooled = []
        for low in range(0, len(chunk), STEP_CHUNKS):
            part = slice(low, low + STEP_CHUNKS)
            begin, end = chunk[low], (chunk[part] + length[part]).max() + WIDTH
            pooled.append(self.respond(padded[begin:end], chunk[part] - begin, length[part])[1])
        pooled = np.concatenate(pooled)
        logit = self.features(pooled, first)[1] @ self.dense + self.intercept
        return 1 / (1 + np.exp(-np.clip(logit.astype(np.float64), -50, 50)))

    def gradients(self, data: np.ndarray, offsets: np.ndarray, y: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
        """Of the weighted log loss; a pooled filter passes its gradient to the
        bytes of its strongest place."""
        padded, chunk, length, first = self.pool(data, offsets)
        response, pooled = self.respond(padded, chunk, length)
        active, features = self.features(pooled, first)
        error = weights * (1 / (1 + np.exp(-(features @ self.dense + self.intercept))) - y) / len(y)
        counts = np.diff(np.append(first, len(pooled)))
        owner = np.repeat(np.arange(len(y)), counts)
        of_mean = error[owner, None] * self.dense[:FILTERS] / counts[owner, None]
        top = active == features[owner, FILTERS:]
        of_top = error[owner, None] * self.dense[FILTERS:] * top
        flow = ((of_mean + of_top) * (active > 0)).astype(np.float32)
        # The places of a chunk; a shorter one repeats its last place.
        places = chunk[:, None] + np.minimum(np.arange(CHUNK), length[:, None] - 1)
        strongest = chunk[:, None] + np.stack([response[:, f][places].argmax(axis=1) for f in range(FILTERS)], 1)
        c, f = np.nonzero(flow)
        found = padded[strongest[c, f][:, None] + np.arange(WIDTH)]
        slots = (np.arange(WIDTH) * 256 + found) * FILTERS + f[:, None]
        kernel = np.bincount(slots.ravel(), np.repeat(flow[c, f], WIDTH), self.kernel.size).reshape(self.kernel.shape)
        return [kernel.astype(np.float32), flow.sum(0), features.T @ error, np.array([error.sum()])]


def fit(texts: list[str], y: np.ndarray, weights: np.ndarray, epochs: int = EPOCHS) -> ByteNetwork:
    """Trains with Adam on small batches of whole documents."""
    model, rng = ByteNetwork(), np.random.default_rng(11)
    if not len(y) or y.min() == y.max():
        # Without both classes every text gets a score near that of the one class.
        model.dense[:] = 0
        model.intercept[:] = -20.0 if len(y) and y[0] == 0 else 20.0
        return model
    encoded = [np.frombuffer(text.encode(), np.uint8) for text in texts]
    parameters = [model.kernel, model.bias, model.dense, model.intercept]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    step, batch, total = 0, 16, epochs * -(-len(y) // 16)
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for part in np.split(order, range(batch, len(order), batch)):
            step += 1
            offsets = np.cumsum([0, *(len(encoded[i]) for i in part)])
            rate = 0.02 * (1 - (step - 1) / total)
            found = model.gradients(np.concatenate([encoded[i] for i in part]), offsets, y[part], weights[part])
            for p, g, (mean, square) in zip(parameters, found, moments, strict=True):
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                p -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return model


def add_quality(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> DataFrame:
    """The rows of ``docs`` as a struct ``row`` with their ``score``, 0 to 1.

    Learns from ``labels`` (doc_id, quality) outside the held-out rows. Null
    texts count as empty; empty texts are scored like others. If the labels
    have one class only, all scores are near that class; without labels they
    are near 1, so that a filter keeps all documents.
    """
    sample = sample_labelled(docs.sparkSession, docs, labels, "quality", per_class, *HELD_OUT)
    model = docs.sparkSession.sparkContext.broadcast(fit(*sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            scores = [
                model.value.predict(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                for a, b in blocks(offsets, BLOCK)
            ]
            yield pa.record_batch([batch.column("row"), pa.array(np.concatenate([*scores, np.zeros(0)]))], names=["row", "score"])

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["text"].alias("text"))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, score double")


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = KEEP) -> DataFrame:
    """``docs`` without those that score under ``threshold``, all columns unchanged."""
    return add_quality(docs, labels).where(F.col("score") >= threshold).select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scores = add_quality(docs, read_table(spark, folder, "labels")).select("row.doc_id", "score")
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT[0] == HELD_OUT[1]
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP).cast("int").alias("predicted"))
