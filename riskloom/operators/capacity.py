"""When reviewers with a fixed daily capacity get to each case of a queue.

Every day the first waiting cases in queue order are reviewed. So a case gets the
first day since its arrival that cases ahead of it leave free, and only their
number on each day matters for that, not which cases they are. The queue is
therefore cut into blocks of consecutive cases, and each block is scheduled in a
task of its own, from its cases and the daily arrivals ahead of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.ordering import with_position

BLOCK_CASES = 50_000


def backlog(arrivals: np.ndarray, capacity: int) -> np.ndarray:
    """Cases that wait overnight after each day, if each day takes all it can."""
    surplus = np.cumsum(arrivals - capacity)
    return surplus - np.minimum(np.minimum.accumulate(surplus), 0)


def first_free_days(arrived: np.ndarray, ahead: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The review day of each case, in queue order, and its place among that day's reviews.

    ``arrived`` holds the days on which the cases arrive, ``ahead`` the number of
    cases ahead of them that arrive on each day; days count from 0.
    """
    days = len(ahead)
    waiting = backlog(ahead, capacity)
    taken = (ahead - np.diff(waiting, prepend=0)).tolist()
    later = int(waiting[-1])  # reviews after the last arrival follow each other without a gap
    # From each day, a day on the way to the next one with a free place; ``days`` stands for all later ones.
    onward = [day + (n >= capacity) for day, n in enumerate(taken)] + [days]
    reviewed, places = np.empty(len(arrived), np.int64), np.empty(len(arrived), np.int64)
    for case, day in enumerate(arrived.tolist()):
        while onward[day] != day:
            onward[day] = onward[onward[day]]
            day = onward[day]
        if day == days:
            reviewed[case], places[case] = days + later // capacity, later % capacity + 1
            later += 1
        else:
            taken[day] += 1
            reviewed[case], places[case] = day, taken[day]
            if taken[day] == capacity:
                onward[day] = day + 1
    return reviewed, places


def review_schedule(cases: DataFrame, order: list[Column], arrival: Column, capacity: int, block_cases: int = BLOCK_CASES) -> DataFrame:
    """``cases`` with arrival_date, review_date, day_position (from 1) and waiting_days.

    ``order`` is the queue's order and must end in a unique column; ``arrival`` is
    the date on which a case arrives. A case without one is never reviewed and has
    nulls in all four columns.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    cases = cases.withColumn("arrival_date", arrival)
    queue = with_position(cases.where("arrival_date is not null"), order, "__rank")
    queue = queue.withColumn("__block", F.floor((F.col("__rank") - 1) / block_cases)).withColumn("__day", F.unix_date("arrival_date"))

    # Arrivals ahead of each block: a row for each block and day, unless it is 0.
    counts = queue.groupBy("__day", "__block").agg(F.count("*").alias("n"))
    by_block = Window.partitionBy("__day").orderBy("__block")
    last = F.lit(queue.agg(F.max("__block")).first()[0]).cast("long")
    ahead = counts.select("__day", F.sum("n").over(by_block).alias("ahead"), (F.col("__block") + 1).alias("from"), F.lead("__block").over(by_block).alias("to"))
    ahead = ahead.withColumn("to", F.coalesce("to", last)).where(F.col("from") <= F.col("to"))
    ahead = ahead.select(F.explode(F.sequence("from", "to")).alias("__block"), F.col("__day").alias("day"), "ahead")

    def schedule(block: pd.DataFrame, ahead: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("__rank")
        days = np.concatenate([block["__day"], ahead["day"]]).astype(np.int64)
        first = days.min()
        arrivals = np.zeros(days.max() - first + 1, np.int64)
        arrivals[ahead["day"].to_numpy(np.int64) - first] = ahead["ahead"]
        reviewed, places = first_free_days(block["__day"].to_numpy(np.int64) - first, arrivals, capacity)
        return pd.DataFrame({"__rank": block["__rank"].to_numpy(), "review_day": reviewed + first, "day_position": places})

    blocks = queue.select("__block", "__rank", "__day").groupBy("__block").cogroup(ahead.groupBy("__block"))
    planned = blocks.applyInPandas(schedule, "__rank long, review_day int, day_position int")
    reviewed = queue.join(planned, "__rank").select(
        *cases.columns,
        F.date_from_unix_date("review_day").alias("review_date"),
        "day_position",
        (F.col("review_day") - F.col("__day")).alias("waiting_days"),
    )
    return reviewed.unionByName(cases.where("arrival_date is null"), allowMissingColumns=True)
