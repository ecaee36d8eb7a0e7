"""Address rules against a check of every rule. Addresses are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from riskloom.llm import url_filter


def judged(url, rules):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = match.groups() if match else ("", "")
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in rules if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0]), len(r[1]), r[2]), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_verdicts_match_a_check_of_every_rule(spark, partitions):
    draw, names = random.Random(3), ["a", "b", "ab", "net", "org", "é", "x-y"]
    hosts = [".".join(draw.choices(names, k=draw.randint(1, 4))) for _ in range(60)]
    paths = ["", "/", "/a", "/a/", "/a/b", "/ab", "/é"]
    rules = {(draw.choice(hosts), draw.choice(paths), draw.choice(["allow", "block"])) for _ in range(50)}
    urls = [f"http://{draw.choice(['', 'm.', 'W.'])}{draw.choice(hosts)}{draw.choice(paths)}{draw.choice(['', 'c', '?q=/a', '#/a'])}" for _ in range(400)]
    urls += [None, "", "no address", "://", "http://", "https://NET/a", "x://ab.net?u=http://b.org/a", "http://net./a", "http://.net/\n"]
    urls += [urls[0]] * 100
    pages = spark.createDataFrame([(i % 300, u, "r") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = url_filter.judge_urls(pages, spark.createDataFrame(sorted(rules), "host string, path string, verdict string")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(repr, map(tuple, found))) == sorted(repr((i % 300, *judged(u, rules))) for i, u in enumerate(urls))


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x"), (None, None)], "page_id long, url string")
    rules = spark.createDataFrame(url_filter.PAGE_RULES, "host string, path string, verdict string")
    assert url_filter.judge_urls(pages.where("false"), rules).collect() == []
    assert {tuple(r) for r in url_filter.judge_urls(pages, rules.where("false")).collect()} == {(1, "a.net", "/x", None, "allow"), (None, "", "", None, "allow")}
