"""Landing the raw behaviour log as a clean event table.

One row per event id (identical redeliveries collapse), properties either
null or a JSON object; anything else is quarantined. The table is partitioned
by the UTC event date so later jobs prune by date.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.sources import schemas

EVENT_COLUMNS = [
    "event_id", "user_id", "event_time", "event_name", "event_detail", "event_properties", "ingested_at",
]


LANDED = T.StructType(
    [f for f in schemas.BEHAVIOR_LOGS.fields if f.name in EVENT_COLUMNS]
    + [T.StructField("quality", T.StringType()), T.StructField("event_date", T.DateType())]
)


def properties_ok(props: str = "event_properties") -> Column:
    """True when the properties are null or parse as a JSON object (the keys
    of the outermost object are null for any other text, valid or not)."""
    c = F.col(props)
    return c.isNull() | F.json_object_keys(c).isNotNull()


ROWS_PER_TASK = 250_000


def tasks_for(events: DataFrame) -> int:
    """How many tasks share the events, so that none gets more as the log grows."""
    return max(events.sparkSession.sparkContext.defaultParallelism, math.ceil(events.count() / ROWS_PER_TASK))


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per event id. Redeliveries are identical copies, so a plain
    ``distinct`` (a hash aggregate on the whole row) removes them; the shuffle
    hashes whole rows, so a busy account's events spread over all tasks. The
    rows are counted first, as each task holds its distinct rows in memory."""
    return events.repartition(tasks_for(events), *events.columns).distinct()


CLEAN, QUARANTINE = "clean", "quarantine"


def with_quality(events: DataFrame) -> DataFrame:
    """Events with ``quality`` ('clean' or 'quarantine') and ``event_date``
    (UTC date of the event time)."""
    return events.withColumns(
        {
            "quality": F.when(properties_ok(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE)),
            "event_date": F.to_date("event_time"),
        }
    )


def land_events(events: DataFrame) -> DataFrame:
    """One row per event id with its quality and date: written once,
    partitioned by quality and date, so the clean table and the quarantine
    are separate folders filled by a single pass. Rows are rebalanced by folder:
    small days meet in one task and large days are split, so the number of files
    follows the volume."""
    landed = with_quality(dedupe_events(events.select(*EVENT_COLUMNS)))
    return landed.hint("rebalance", "quality", "event_date")


FILES_PER_FOLDER = 4


def by_folder(events: DataFrame, tasks: int, largest: int) -> DataFrame:
    """Stream rows dealt out to ``tasks`` by their target folder. A micro-batch adds at
    most ``FILES_PER_FOLDER`` files to each folder that it touches, or more if its
    ``largest`` date has over ``ROWS_PER_TASK`` rows for each of them."""
    files = max(FILES_PER_FOLDER, math.ceil(largest / ROWS_PER_TASK))
    return events.repartition(tasks, "quality", "event_date", F.pmod(F.xxhash64("event_id"), F.lit(files)))


def split_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean events with ``event_date``, quarantined events), one row per id."""
    landed = land_events(events)
    clean = landed.filter(F.col("quality") == CLEAN).drop("quality")
    quarantine = landed.filter(F.col("quality") == QUARANTINE).drop("quality", "event_date")
    return clean, quarantine
