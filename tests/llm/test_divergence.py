"""The audit of sources against the same sums in plain Python. Texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from riskloom.llm import divergence

SCALE = 1_000_000_000


def audited(rows, least, top):
    uses, documents, sources, found = defaultdict(Counter), defaultdict(Counter), defaultdict(set), []
    for lang, source, text in (tuple(v or "" for v in r) for r in rows):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        counts = Counter("".join(c.lower() if c.isascii() else c for c in t) for t in terms)
        sources[lang].add(source)
        uses[lang, source].update(counts)
        documents[lang].update(counts.keys())
    for lang, names in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + SCALE * (counts[t] + 1) // total for t in kept}

        everything = shares(sum((uses[lang, s] for s in names), Counter()))
        own = {s: shares(uses[lang, s]) for s in names}
        for s in names:
            excess = {o: sum((own[s][t] - own[o][t]) ** 2 // own[o][t] for t in kept) for o in names if o != s}
            more = {t: (own[s][t] - q) ** 2 // q for t, q in everything.items() if own[s][t] > q and uses[lang, s][t]}
            for part, values, limit in (("pair", excess, None), ("term", more, top)):
                order = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:limit]
                found += [(lang, s, part, item, value, k + 1) for k, (item, value) in enumerate(order)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    words = ["Apple", "bee", "BEE", "été", "Été", "x1y", "don't", "слово", "中文", "𝒳", "a b", "z\x00z"]
    made = [(draw.choice(["en", "fr", None]), draw.choice(["s1", "s2", "é", None]), " ".join(draw.choices(words, k=draw.randint(0, 40)))) for _ in range(120)]
    return made + [("en", "s1", None), ("xx", "only", "one text"), ("yy", "a", "1 2"), ("yy", "b", ""), ("", "s1", "bee " * 5000), made[0], made[0]]


@pytest.mark.parametrize("cells", [1_000_000, 20])
def test_audit_matches_plain_sums(spark, rows, monkeypatch, cells):
    monkeypatch.setattr(divergence, "BLOCK_CELLS", cells)
    docs = spark.createDataFrame([r + (k,) for k, r in enumerate(rows)], "lang string, source string, text string, n long")
    for least, top in ((3, 200), (1, 4)):
        found = divergence.audit_sources(docs, least, top)
        assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
        assert sorted(map(tuple, found.collect())) == audited(rows, least, top)
    assert divergence.audit_sources(docs.where("false")).collect() == []


def test_tasks_pass_counts_on_when_they_hold_many(spark, rows):
    found = divergence.count_terms(spark.createDataFrame(rows[:50], "lang string, source string, text string"), held_terms=3).collect()
    total = Counter()
    for r in found:
        total[r["term"]] += r["n"]
    expected = Counter()
    for _, _, text in rows[:50]:
        expected.update(text.encode().translate(divergence._TERMS).decode().split(" "))
    del expected[""]
    assert total == expected


def test_counts_beyond_64_bits(spark):
    row = spark.range(1).selectExpr("40000000000L n", "90000000000L total", "7L terms").select(divergence.share("n", "total", "terms").alias("p")).first()
    assert row["p"] == 1 + SCALE * 40_000_000_001 // 90_000_000_007
