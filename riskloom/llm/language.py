"""Language identification of mixed-language text.

Each word is scored for each language by its character n-grams. The script of
its letters narrows the languages that come into question. A Viterbi pass over
the words of a document, with a penalty for each switch, labels spans of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import blocks, lower_ascii, utf8, words
from riskloom.sources.tables import read_table

HELD_OUT = (4, 2)  # rows whose crc32(doc_id) has this remainder are never learned from
PER_LANGUAGE = 400  # documents to learn a language from, about
SWITCH_PENALTY = 12.0
TABLE_BITS = 16
SIZES = (2, 3, 4)
UNDETERMINED = "und"
# First code points of the ranges of Unicode's larger scripts; 0 stands for Latin and signs.
SCRIPT_STARTS = [
    (0x0000, 0), (0x0370, 1), (0x0400, 2), (0x0530, 3), (0x0590, 4), (0x0600, 5), (0x0900, 6), (0x0980, 7),
    (0x0E00, 8), (0x0E80, 9), (0x10A0, 10), (0x1100, 11), (0x1200, 12), (0x1E00, 0), (0x1F00, 1), (0x2000, 0),
    (0x3040, 13), (0x3400, 14), (0xA000, 0), (0xAC00, 11), (0xD7B0, 0), (0x20000, 14),
]
_STARTS, _SCRIPTS = np.array(SCRIPT_STARTS).T
_IS_LETTER = np.array([97 <= b < 123 or b > 127 for b in range(256)], np.int8)


def word_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, Iterator[np.ndarray]]:
    """Word starts and ends, the words before each row, and for each size the
    table slots of the n-grams at each place. Words stand between blanks."""
    plain = lower_ascii(data)
    plain = np.where(_IS_LETTER[plain], plain, 32).astype(np.uint8)
    plain = np.insert(plain, offsets, 32)
    offsets = offsets + np.arange(len(offsets))
    starts, ends, rows = words(plain, offsets, _IS_LETTER)

    def slots() -> Iterator[np.ndarray]:
        value = wide = np.concatenate([plain, np.full(max(SIZES), 32)]).astype(np.uint32)
        for size in range(2, max(SIZES) + 1):
            value = value[:-1] * np.uint32(0x01000193) + wide[size - 1 :]
            if size in SIZES:
                mixed = (value ^ (value >> np.uint32(15))) * np.uint32(0x85EBCA6B)
                yield (mixed[: len(plain)] >> np.uint32(32 - TABLE_BITS)).astype(np.int64)

    return starts, ends, rows, slots()


def word_scripts(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The script of each word: that of its letters beyond Latin, if any."""
    found = np.zeros(len(starts), np.int64)
    lead = np.flatnonzero(data >= 0xCD)  # what begins below is Latin
    if not len(lead):
        return found
    b = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int64)
    b0, b1, b2, b3 = b[lead], b[lead + 1] & 63, b[lead + 2] & 63, b[lead + 3] & 63
    two, three = (b0 & 31) << 6 | b1, (b0 & 15) << 12 | b1 << 6 | b2
    point = np.where(b0 < 0xE0, two, np.where(b0 < 0xF0, three, (b0 & 7) << 18 | b1 << 12 | b2 << 6 | b3))
    script = _SCRIPTS[np.searchsorted(_STARTS, point, "right") - 1]
    lead, script = lead[script > 0], script[script > 0]
    place = lead + np.searchsorted(offsets, lead, "right")  # rows are a blank apart
    np.maximum.at(found, np.searchsorted(starts, place, "right") - 1, script)
    return found


class LanguageModel:
    """Log-probabilities of n-grams, and the scripts, of each language."""

    def __init__(self, texts: dict[str, list[str]]):
        self.languages = sorted(texts)
        size = 1 << TABLE_BITS
        self.table = np.zeros((size, len(self.languages)), np.float32)
        self.uses = np.zeros((int(_SCRIPTS.max()) + 1, len(self.languages)), bool)
        for k, name in enumerate(self.languages):
            counts = np.full(size, 0.5)
            data, offsets = utf8(pa.array(texts[name], pa.string()))
            scripts = np.zeros(len(self.uses))
            for low, high in blocks(offsets):
                part, local = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
                starts, _, _, slots = word_grams(part, local)
                for found in slots:
                    counts += np.bincount(found, minlength=size)
                scripts += np.bincount(word_scripts(part, local, starts), minlength=len(scripts))
            self.table[:, k] = np.log(counts / counts.sum())
            self.uses[:, k] = scripts > 0.02 * scripts.sum()
        if self.languages:
            self.table -= self.table.mean(axis=1, keepdims=True)

    def word_scores(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and scores of the words, and the words before each row."""
        starts, ends, rows, slots = word_grams(data, offsets)
        scores = np.zeros((len(starts), len(self.languages)), np.float32)
        if len(starts):
            # From the blank before a word to its last letter.
            bounds = np.stack([starts - 1, ends], 1).ravel()
            for found in slots:
                scores += np.add.reduceat(self.table[found], bounds, axis=0)[::2]
            uses = self.uses[word_scripts(data, offsets, starts)]
            scores -= 100 * (~uses & uses.any(axis=1, keepdims=True))
        shift = np.searchsorted(offsets + np.arange(len(offsets)), starts, "right")
        return starts - shift, ends - shift, scores, rows


def viterbi(scores: np.ndarray, rows: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of each word; one step handles a word of every document."""
    sizes = np.diff(rows)
    order = np.argsort(-sizes, kind="stable")
    order = order[: np.count_nonzero(sizes)]
    labels = np.zeros(len(scores), np.int64)
    if not len(order):
        return labels
    begin, longest = rows[:-1][order], int(sizes[order[0]])
    active = np.searchsorted(-sizes[order], -np.arange(longest), "left")
    best = scores[begin].copy()
    stay, source = np.ones(scores.shape, bool), np.zeros(len(scores), np.int16)
    for t in range(1, longest):
        a = active[t]
        at, before = begin[:a] + t, best[:a]
        source[at] = before.argmax(axis=1)
        switch = before.max(axis=1, keepdims=True) - penalty
        stay[at] = before >= switch
        best[:a] = np.maximum(before, switch) + scores[at]
    label = best.argmax(axis=1)
    labels[begin + sizes[order] - 1] = label
    for t in range(longest - 1, 0, -1):
        at = begin[: active[t]] + t
        now = labels[at]
        labels[at - 1] = np.where(stay[at, now], now, source[at])
    return labels


def _fit(docs: DataFrame, per_language: int) -> LanguageModel:
    learn = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT[0] != HELD_OUT[1]
    rows = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & F.col("text").isNotNull() & learn)
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    # Hash order picks about per_language documents of each language.
    share = F.coalesce(*[F.when(F.col("lang") == k, F.lit(min(1.0, per_language / n))) for k, n in counts.items()], F.lit(0.0))
    picked = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    texts: dict[str, list[str]] = {}
    for row in picked.select("lang", "text").collect():
        texts.setdefault(row["lang"], []).append(row["text"])
    return LanguageModel(texts)


_SPANS = "array<struct<start: long, end: long, lang: string>>"


def _spans(starts: np.ndarray, ends: np.ndarray, labels: np.ndarray, names: list[str]) -> list[dict]:
    if not len(labels):
        return []
    new = np.flatnonzero(np.concatenate([[True], labels[1:] != labels[:-1]]))
    last = np.append(new[1:], len(labels)) - 1
    return [{"start": int(starts[a]), "end": int(ends[b]), "lang": names[labels[a]]} for a, b in zip(new, last, strict=True)]


def label_languages(docs: DataFrame, per_language: int = PER_LANGUAGE, penalty: float = SWITCH_PENALTY, spans: bool = True) -> DataFrame:
    """The language of each row of ``docs`` (doc_id, text, lang).

    Learns from the known ``lang`` of rows that aren't held out. Returns doc_id,
    lang_pred, the language of most letters; score, its share of the letters;
    and, with ``spans``, the labelled spans as byte offsets. Texts that are null
    or have no letter, and all texts if there is nothing to learn from, are
    ``und`` with score 0 and no spans.
    """
    model = docs.sparkSession.sparkContext.broadcast(_fit(docs, per_language))
    schema = f"doc_id long, lang_pred string, score double{', spans ' + _SPANS if spans else ''}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = model.value.languages
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            size = len(batch)
            predicted, scores, found = [UNDETERMINED] * size, np.zeros(size), [[] for _ in range(size)]
            # A document lies in one block, so memory is bounded by a block or the longest document.
            for first, last in blocks(offsets) if names else ():
                part, local = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
                starts, ends, word_scores, rows = model.value.word_scores(part, local)
                labels = viterbi(word_scores, rows, penalty)
                owner = np.repeat(np.arange(last - first), np.diff(rows))
                letters = np.bincount(owner * len(names) + labels, ends - starts, (last - first) * len(names))
                letters = letters.reshape(last - first, -1)
                total = letters.sum(axis=1)
                ascii_letters = np.concatenate([[0], np.cumsum(_IS_LETTER[lower_ascii(part)] & (part < 128))])
                for row in np.flatnonzero(total):
                    low, high = local[row], local[row + 1]
                    # Signs beyond ASCII are no letters.
                    if ascii_letters[high] == ascii_letters[low] and not any(map(str.isalpha, part[low:high].tobytes().decode())):
                        continue
                    best = int(letters[row].argmax())
                    predicted[first + row], scores[first + row] = names[best], letters[row, best] / total[row]
                    if spans:
                        own = slice(rows[row], rows[row + 1])
                        found[first + row] = _spans(starts[own] - low, ends[own] - low, labels[own], names)
            columns = [batch.column("doc_id"), pa.array(predicted), pa.array(scores)]
            if spans:
                kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))
                columns.append(pa.array(found, kind))
            yield pa.record_batch(columns, names=["doc_id", "lang_pred", "score", "spans"][: len(columns)])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    found = label_languages(read_table(spark, folder, "documents"), spans=False)
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT[0] == HELD_OUT[1]
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
