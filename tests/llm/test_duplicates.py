"""De-duplication operators against brute force over all rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np

from riskloom.llm import decontamination, exact_dedup, near_dedup, repeats
from tests.llm.conftest import prose


def removed_by_brute_force(texts, width):
    encoded = [(i, (t or "").encode()) for i, t in texts]
    counts = Counter(b[k : k + width] for _, b in encoded for k in range(len(b) - width + 1))
    out = []
    for i, b in encoded:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - width + 1):
            if counts[b[k : k + width]] > 1:
                gone[k : k + width] = True
        spans = int((np.diff(np.concatenate([[0], gone.view(np.int8)])) == 1).sum())
        kept = np.frombuffer(b, np.uint8)[~gone].tobytes()
        out.append((i, len(b), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def test_repeated_passages_match_brute_force(docs, texts):
    for width in (200, 64):
        found = sorted((tuple(r) for r in repeats.find_repeats(docs, width).collect()), key=str)
        assert found == removed_by_brute_force(texts, width)


def test_repeats_return_spans_and_remaining_text(spark):
    passage = prose(9, 60)
    rows = spark.createDataFrame([(1, "left " + passage), (2, passage + " right")], "doc_id long, text string")
    out = {r["doc_id"]: r for r in repeats.find_repeats(rows, texts=True).collect()}
    assert bytes(out[1]["kept"]) == b"left " and bytes(out[2]["kept"]) == b" right"
    assert out[1]["spans"][0]["start"] == 5 and out[1]["spans"][0]["length"] == len(passage)


def test_exact_copies_match_brute_force(docs, texts):
    found = exact_dedup.group_copies(docs).collect()
    assert len(found) == len(texts)
    groups: dict[str, list] = {}
    for doc_id, text in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    by_digest = {hashlib.sha256(k.encode()).hexdigest(): v for k, v in groups.items()}
    for row in found:
        members = by_digest[row["text_sha256"]]
        assert (row["group_size"], row["keep_id"]) == (len(members), min(members)[3])
    assert sum(r["kept"] for r in found) == len(groups)


def test_kept_rows_keep_their_columns(docs, no_docs):
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == exact_dedup.group_copies(docs).where("kept").count()
    assert exact_dedup.drop_copies(no_docs).count() == 0


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return {tuple(words[k : k + 4]) for k in range(len(words) - 3)} or ({tuple(words)} if words else set())


def test_near_duplicates_match_brute_force(spark):
    base = prose(1, 60).split()
    texts = [(0, " ".join(base)), (1, None), (2, ""), (3, "One two"), (4, "one  TWO"), (5, "one two three")]
    for k in range(60):
        # A chain of versions: neighbours are similar, the ends are not.
        base[(7 * k) % 60] = f"v{k}"
        texts.append((100 - k, " ".join(base)))
    texts += [texts[0], (None, texts[0][1])]
    sets = {i: shingles(t) for i, t in texts if i is not None}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_dedup.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert len(found) == len(texts)
    for row in found:
        if row["doc_id"] is None:
            assert row["kept"] and row["component_id"] is None
        else:
            assert (row["component_id"], row["n_shingles"]) == (root[row["doc_id"]], len(sets[row["doc_id"]]))


def test_near_duplicates_of_odd_rows(docs, no_docs):
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} >= {0, 4, 5, 10, 11, None} and kept.where("doc_id in (1, 2, 3)").count() == 0
    assert near_dedup.near_duplicate_groups(no_docs).count() == 0


def test_registers_estimate_similarity():
    rng = np.random.default_rng(3)
    left = np.unique(rng.integers(0, 2**64, 1000, dtype=np.uint64))
    right = np.unique(np.concatenate([left[:900], rng.integers(0, 2**64, 100, dtype=np.uint64)]))
    equal = (near_dedup.registers(left) == near_dedup.registers(right)).mean()
    shares = near_dedup.zero_shares(np.array([len(left), len(right)]))
    assert abs(near_dedup.estimate(equal, shares[0], shares[1]) - 900 / 1100) < 0.1


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).selectExpr("id a", "id + 1 b").unionByName(spark.createDataFrame([(500, 501)], "a long, b long"))
    roots = {r["id"]: r["root"] for r in near_dedup.connected_components(links).collect()}
    assert roots == {i: 1 for i in range(1, 201)} | {500: 500, 501: 500}


def test_regular_words_stay_apart(spark):
    # A Thue-Morse word and its complement: many polynomial hashes can't tell them apart.
    word = "a"
    while len(word) < 2048:
        word += word.translate(str.maketrans("ab", "ba"))
    other = word.translate(str.maketrans("ab", "ba"))
    docs = spark.createDataFrame([(1, word), (2, other), (3, word), (4, "x" * 64 + "y"), (5, "x" * 65 + "y")], "doc_id long, text string")
    groups = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicate_groups(docs).collect()}
    assert groups == {1: 1, 2: 2, 3: 1, 4: 4, 5: 5}
    tests = docs.where("doc_id = 1").selectExpr("doc_id item_id", "text")
    assert {r["doc_id"] for r in decontamination.find_matches(docs, tests).where("n_hit > 0").collect()} == {1, 3}


def test_regular_texts_are_no_repeats(spark):
    word = "a"
    while len(word) < 4096:
        word += word.translate(str.maketrans("ab", "ba"))
    # The text and its complement have all short strings in common, but no long ones.
    texts = [(1, word[:2048]), (2, prose(31, 80)), (3, word[2048:4096])]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    assert sorted((tuple(r) for r in repeats.find_repeats(rows, 1500).collect()), key=str) == removed_by_brute_force(texts, 1500)
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("text_blocks")]
