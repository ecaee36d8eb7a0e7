"""Classifiers by held-out accuracy on made-up text, decontamination against
brute force, and packing by its constraints."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.llm import decontamination, language, packing, quality, toxicity
from riskloom.llm.common import utf8
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def labelled(spark):
    """Every fifth text insults, with an invented word; every fourth is full of signs."""
    rows, draw = [], random.Random(1)
    for i in range(400):
        words = prose(i + 10, 80).split()
        if i % 5 == 0:
            words[draw.randrange(80)] = "blorkhead"
        if i % 4 == 0:
            words = [w + "%%%" for w in words]
        rows.append((i, " ".join(words), int(i % 5 == 0), int(i % 4 != 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int").cache()
    return table.select("doc_id", "text"), table.select("doc_id", "toxic", "quality")


def held_out(found, labels, label, modulus, remainder):
    rows = found.join(labels, "doc_id").where(F.crc32(F.col("doc_id").cast("string")) % modulus == remainder)
    return [(r["score"], r[label]) for r in rows.collect()]


def test_toxic_words_are_found(labelled):
    found = held_out(toxicity.score_toxicity(*labelled), labelled[1], "toxic", 5, 0)
    assert len(found) > 40 and all((score >= 0.5) == (label == 1) for score, label in found)


def test_quality_is_learned(labelled):
    scores = quality.add_quality(*labelled).select("row.doc_id", "score")
    found = held_out(scores, labelled[1], "quality", 4, 2)
    assert sum((score >= 0.7) == (label == 1) for score, label in found) >= 0.97 * len(found)


def test_classifiers_on_odd_rows(docs, no_docs, labelled):
    none = labelled[1].where("false")
    for labels in (labelled[1], none, labelled[1].where("toxic = 0 and quality = 1")):
        scores = toxicity.score_toxicity(docs, labels).collect()
        assert len(scores) == docs.count() and all(0 <= r["score"] <= 1 for r in scores)
        assert all(0 <= r["score"] <= 1 for r in quality.add_quality(docs, labels).collect())
    assert quality.drop_low_quality(docs, none).columns == docs.columns
    assert quality.drop_low_quality(docs, none).count() == docs.count()
    assert toxicity.score_toxicity(no_docs, none).count() == 0


def test_a_score_depends_on_its_own_text_only():
    y = np.array([1.0] * 9 + [0.0] * 9)
    model = toxicity.fit(["a blorkhead"] * 9 + ["b clean word"] * 9, y, np.ones(18))
    alone = toxicity.score_texts(*utf8(pa.array(["blorkhead"])), *model)
    among = toxicity.score_texts(*utf8(pa.array(["x", "blorkhead", None, "ab"])), *model)
    assert alone[0] == among[1] > 0.5


def test_languages_and_their_spans(spark):
    words = {"aa": "kelo timu savo", "bb": "strund grech plompf", "ru": "слово река город"}
    draw, rows = random.Random(2), []
    for i in range(240):
        name = sorted(words)[i % 3]
        rows.append((i, " ".join(draw.choice(words[name].split()) for _ in range(30)), name))
    mixed = "kelo timu savo " * 10 + "strund grech plompf " * 6 + "слово река город"
    rows += [(1000, mixed, None), (1001, None, None), (1002, "… 12 !", None), (None, "город", None)]
    out = language.label_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    known = {r[0]: r[2] for r in rows if r[2]}
    assert all(r["lang_pred"] == known[r["doc_id"]] for r in out if r["doc_id"] in known)
    by_id = {r["doc_id"]: r for r in out}
    assert by_id[1000]["lang_pred"] == "aa" and [s["lang"] for s in by_id[1000]["spans"]] == ["aa", "bb", "ru"]
    assert mixed.encode()[by_id[1000]["spans"][2]["start"] :].decode() == "слово река город"
    assert by_id[1001]["lang_pred"] == by_id[1002]["lang_pred"] == "und" and by_id[None]["lang_pred"] == "ru"


def test_languages_without_anything_to_learn(docs, no_docs):
    unknown = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r["lang_pred"] for r in language.label_languages(unknown).collect()} == {"und"}
    assert language.label_languages(no_docs).count() == 0


def words_of(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))


@pytest.mark.parametrize("block_chars", [decontamination.BLOCK_CHARS, 60])
def test_benchmark_matches_equal_brute_force(spark, docs, texts, monkeypatch, block_chars):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    tests = [("b", " ".join(prose(2, 80).split()[10:40])), ("a", "SHORT, text"), ("c", ""), ("d", None), ("e", "unseen words"), (None, "One")]
    found = decontamination.find_matches(docs, spark.createDataFrame(tests, "item_id string, text string")).collect()
    want = []
    for doc_id, text in texts:
        words, hit, items = words_of(text), set(), set()
        for name, item in tests:
            item = words_of(item)
            for k in range(max(1, len(item) - 12) if item else 0):
                window = item[k : k + 13]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        items |= {name} - {None}
        want.append((doc_id, len(words), len(hit), sorted(items)))
    assert sorted(((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in found), key=str) == sorted(want, key=str)


def test_matches_of_two_items_stay_apart(spark):
    words = prose(4, 60).split()
    tests = [("a", " ".join(words[:30])), ("b", " ".join(words[20:50])), ("again", " ".join(words[20:50])), (None, " ".join(words[45:]))]
    rows = spark.createDataFrame([(1, "before " + " ".join(words)), (2, None)], "doc_id long, text string")
    out = {r["doc_id"]: r for r in decontamination.find_matches(rows, spark.createDataFrame(tests, "item_id string, text string")).collect()}
    assert [tuple(s) for s in out[1]["spans"]] == [("a", 1, 30), ("again", 21, 30), ("b", 21, 30), (None, 46, 15)]
    assert (out[1]["n_words"], out[1]["n_hit"], out[1]["items"]) == (61, 60, ["a", "again", "b"])
    assert (out[2]["n_words"], out[2]["n_hit"], out[2]["spans"], out[2]["items"]) == (0, 0, [], [])


def test_contaminated_documents_go(spark, docs, no_docs):
    tests = spark.createDataFrame([(1, prose(2, 80))], "item_id long, text string")
    kept = decontamination.drop_contaminated(docs, tests)
    assert kept.columns == docs.columns and {4, 5}.isdisjoint(r["doc_id"] for r in kept.collect())
    assert kept.count() == docs.count() - 2
    assert decontamination.drop_contaminated(no_docs, tests).count() == 0
    assert decontamination.drop_contaminated(docs, tests.where("false")).count() == docs.count()


def test_packing_keeps_its_constraints(docs, texts, no_docs):
    out = packing.pack(docs, capacity=1000, same_source=2, group_rows=8).collect()
    assert sum(r["length"] for r in out) == sum(len((t or "").encode()) for _, t in texts)
    cluster, source = {i: t for i, t in texts}, {r["doc_id"]: r["source"] for r in docs.collect()}
    bins: dict[str, list] = {}
    for r in out:
        bins.setdefault(r["bin_id"], []).append(r)
    for members in bins.values():
        assert sum(r["length"] for r in members) == members[0]["bin_used"] <= 1000
        held = [cluster[r["doc_id"]] for r in members if r["length"]]
        assert len(held) == len(set(held))
        named = [source[r["doc_id"]] for r in members if source[r["doc_id"]]]
        assert all(named.count(s) <= 2 for s in named)
    assert packing.pack(no_docs).count() == 0


def test_the_tightest_compatible_bin_is_taken():
    # Sizes fall; item 3 would fit bin 0 best, but its cluster is there already.
    assert packing.best_fit([7, 6, 4, 3, 3], [-1] * 5, [0, -1, -1, 0, -1], 10, 4) == [0, 1, 1, 2, 0]
    assert packing.best_fit([5, 5, 5], [0, 0, 0], [-1] * 3, 20, 2) == [0, 0, 1]


def test_long_texts_are_pooled_in_steps(monkeypatch):
    model = quality.ByteNetwork()
    data, offsets = utf8(pa.array([prose(1, 3000), "", "short", None, prose(2, 900), "x"]))
    whole = model.predict(data, offsets)
    monkeypatch.setattr(quality, "STEP_CHUNKS", 3)
    assert (model.predict(data, offsets) == whole).all()
