"""Judges web addresses by rules for hosts and paths.

A host written label by label from its end, such as ``net.example.``, begins the
keys of all its subdomains, so a rule covers an interval of the sorted keys, and
two intervals are either nested or apart. A sweep over the sorted intervals and
addresses keeps a stack of the open ones. The stack lies in columns: an address's
level is the number of open intervals, and the one on a level is the last that
was opened there. Each range of keys is swept by a task of its own; what is open
at its start comes from a summary of the ranges before it.

One sweep finds the hosts with rules above each address, a second one the longest
path rule of each such host. Only SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.common import stored
from riskloom.sources.tables import read_table

# Rules of the page filter: host (with all subdomains), start of the path, verdict.
PAGE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The path without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 2), F.lit(""))


def host_key(host: Column) -> Column:
    return F.concat(F.concat_ws(".", F.reverse(F.split(host, r"\."))), F.lit("."))


def open_intervals(points: DataFrame, intervals: DataFrame, innermost: bool) -> DataFrame:
    """Adds to each row of ``points`` (key, id, item) the ``rule`` of the intervals
    (key, rule) that its key lies in: those whose own key it begins with.

    Gives a row for each such interval, or only for the ``innermost``, and one
    with a null rule where there is none. Keys of intervals must be distinct.
    """
    nothing, no_rule = F.lit(None).cast(points.schema["item"].dataType), F.lit(None).cast(intervals.schema["rule"].dataType)
    key, ends = F.col("key").cast("binary"), F.lit(bytearray(b"\xff"))  # no text holds this byte
    events = points.select(key.alias("key"), F.lit(0).alias("step"), "id", "item", no_rule.alias("rule"))
    for start, step in ((key, 1), (F.concat(key, ends), -1)):
        rule = F.col("rule") if step == 1 else no_rule
        events = events.unionAll(
            intervals.select(start.alias("key"), F.lit(step).alias("step"), F.lit(0).cast("long").alias("id"), nothing.alias("item"), rule.alias("rule"))
        )
    order = [F.col("key"), F.col("step").desc(), F.col("id")]
    # Stored, so that all steps below see the same ranges.
    events = stored(events.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "sweep")

    # Levels at the start of each range; these tables have a row for each range, or each of its levels.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = events.groupBy("part").agg(F.sum("step").alias("opened"))
    ranges = ranges.select("part", F.coalesce(F.sum("opened").over(before), F.lit(0)).alias("base"), F.max("part").over(Window.partitionBy()).alias("last"))
    local = F.sum("step").over(Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    level = (F.col("base") + F.col("local")).alias("level")
    opened = events.where("step != 0").withColumn("local", local).join(ranges, "part").where("step = 1")
    opened = opened.select("part", "last", level, "key", "rule").groupBy("part", "last", "level").agg(F.max_by("rule", "key").alias("open"))
    until = F.coalesce(F.lead("part").over(Window.partitionBy("level").orderBy("part")), F.col("last"))
    carried = opened.select("level", "open", (F.col("part") + 1).alias("next"), until.alias("until")).where("next <= until")
    carried = carried.select("level", "open", F.explode(F.sequence("next", "until")).alias("part"))

    rows = events.withColumn("local", local).join(ranges, "part").select("part", "key", "step", "id", "item", "rule", level)
    if not innermost:
        levels = F.when((F.col("step") == 0) & (F.col("level") > 1), F.sequence(F.lit(1).cast("long"), "level"))
        rows = rows.withColumn("level", F.explode(F.coalesce(levels, F.array("level"))))
    on_level = Window.partitionBy("part", "level").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("rule", F.last("rule", ignorenulls=True).over(on_level)).where("step = 0")
    found = F.when(F.col("level") > 0, F.coalesce("rule", "open"))
    return rows.join(carried, ["part", "level"], "left").select("id", "item", found.alias("rule"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The verdict on each row of ``pages`` (page_id, url) by ``rules`` (host, path, verdict).

    A rule fits its host and all subdomains, where the path starts with the
    rule's. Of those that fit, the one with the longest host counts, then the one
    with the longest path; of contradictory rules, the verdict that sorts last
    (``block``). Returns page_id, host, path, rule (host and path joined) and
    verdict, one row for each page. Ports and user names count as part of the
    host. An address that is null or has no ``://`` has an empty host and path,
    and like all that no rule fits, a null rule and the ``default`` verdict.
    """
    url = F.col("url").cast("string")
    pages = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    pages = pages.select(host_key(F.col("host")).alias("key"), F.monotonically_increasing_id().alias("id"), F.struct("page_id", "host", "path").alias("item"))
    rules = rules.select(F.translate("host", _UPPER, _LOWER).alias("host"), "path", "verdict").dropna()
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    hosts = rules.select(host_key(F.col("host")).alias("key"), F.col("host").alias("rule")).distinct()
    above = open_intervals(pages, hosts, innermost=False)

    own = F.concat(host_key(F.coalesce("rule", "item.host")), F.col("item.path"))
    strength = F.struct(F.length("host"), F.length("path"), "host", "path", "verdict")
    paths = rules.select(F.concat(host_key(F.col("host")), F.col("path")).alias("key"), strength.alias("rule"))
    fitting = open_intervals(above.select(own.alias("key"), "id", "item"), paths, innermost=True)
    best = fitting.groupBy("id", "item").agg(F.max("rule").alias("rule"))
    return best.select(
        "item.*",
        F.concat("rule.host", "rule.path").alias("rule"),
        F.coalesce("rule.verdict", F.lit(default)).alias("verdict"),
    )


def filtered_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of ``PAGE_RULES`` on every page."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages"), rules)
