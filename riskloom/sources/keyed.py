"""Tables that jobs update in place, part by part.

A table holds one data folder for each update, and its versions. A version names,
for each part, the update whose folder has the part's rows. An update writes only
the parts that it changes, to a folder of its own, and then puts the next version
in place in one step. Readers see all of an update or nothing of it, an update that
crashes leaves nothing that stands in the way of the next, and of two updates at
once the second one fails without a trace in the table.

Data folders stay when no version needs them any more.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.session import join_path
from riskloom.sources.folders import read_folders
from riskloom.sources.runlog import _fs, path_exists

PARTS = 64


class ConcurrentUpdateError(RuntimeError):
    """Another update changed the table in the meantime."""


@dataclass(frozen=True)
class Version:
    """The state of a table after an update; number 0 is the table before the first."""

    number: int = 0
    column: str = ""
    schema: T.StructType = field(default_factory=T.StructType)
    parts: dict[str, str] = field(default_factory=dict)


def latest(spark: SparkSession, path: str) -> Version:
    folder = join_path(path, "versions")
    if not path_exists(spark, folder):
        return Version()
    fs, hpath = _fs(spark, folder)
    numbers = [int(m[1]) for m in (re.fullmatch(r"(\d+)\.json", s.getPath().getName()) for s in fs.listStatus(hpath)) if m]
    if not numbers:
        return Version()
    text = spark.read.text(join_path(folder, f"{max(numbers):08d}.json"), wholetext=True).first()[0]
    state = json.loads(text)
    return Version(max(numbers), state["column"], T.StructType.fromJson(state["schema"]), state["parts"])


def _commit(spark: SparkSession, path: str, version: Version) -> None:
    """Create the version's file with its content; fails if it exists."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    text = json.dumps({"column": version.column, "schema": version.schema.jsonValue(), "parts": version.parts})
    fs, draft = _fs(spark, join_path(path, "drafts", uuid.uuid4().hex))
    stream = fs.create(draft, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    target = fs.makeQualified(jvm.org.apache.hadoop.fs.Path(join_path(path, "versions", f"{version.number:08d}.json")))
    fs.mkdirs(target.getParent())
    # Renaming fails if the target is there, also when two updates do it at once.
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        files.rename(fs.makeQualified(draft), target, options)
    except Exception as error:
        if fs.exists(target):
            raise ConcurrentUpdateError(f"another update changed the table: {path}") from error
        raise


def read_version(spark: SparkSession, path: str, version: Version, parts: Collection[str] | None = None) -> DataFrame:
    """The rows of all or some parts of a version."""
    updates: dict[str, list[str]] = {}
    for part, update in sorted(version.parts.items()):
        if parts is None or part in parts:
            updates.setdefault(update, []).append(f"{version.column}={part}")
    out = spark.createDataFrame([], version.schema)
    for update, folders in updates.items():
        out = out.unionByName(read_folders(spark, join_path(path, "data", update), folders, version.schema))
    return out


def replace_parts(spark: SparkSession, path: str, rows: DataFrame, column: str, replaced: Collection[str], base: Version) -> DataFrame:
    """Put ``rows`` in the place of the ``replaced`` parts of version ``base``, those
    that get no rows too, and return the table. Parts are the values of ``column``."""
    update = uuid.uuid4().hex
    folder = join_path(path, "data", update)
    rows.hint("rebalance", column).write.partitionBy(column).parquet(folder)
    fs, hpath = _fs(spark, folder)
    written = {s.getPath().getName().partition("=")[2] for s in fs.listStatus(hpath) if s.isDirectory()}
    if not written <= set(replaced):
        raise ValueError(f"rows outside of the replaced parts: {sorted(written - set(replaced))[:5]}")
    parts = {part: old for part, old in base.parts.items() if part not in replaced} | dict.fromkeys(written, update)
    version = Version(base.number + 1, column, rows.schema, parts)
    _commit(spark, path, version)
    return read_version(spark, path, version)


def upsert(spark: SparkSession, path: str, arrived: DataFrame, by: Sequence[str],
           merge: Callable[[DataFrame | None, DataFrame], DataFrame], parts: int = PARTS) -> DataFrame:
    """Merge ``arrived`` into the table and return it.

    Rows are dealt to ``parts`` parts by a hash of the columns ``by``. Only parts
    with arrived rows are read, merged by ``merge(current, arrived)`` and written;
    it must leave the columns ``by`` of each row as they are, and gets None as
    ``current`` before the first update.
    """
    base = latest(spark, path)
    part = F.pmod(F.xxhash64(*by), F.lit(parts)).cast("int")
    touched = {str(r["part"]) for r in arrived.select(part.alias("part")).distinct().collect()}
    current = read_version(spark, path, base, touched).drop("part") if base.number else None
    merged = merge(current, arrived).withColumn("part", part)
    return replace_parts(spark, path, merged, "part", touched, base).drop("part")
