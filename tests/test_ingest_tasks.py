"""Landing events: the work is cut into more tasks and files as the log grows."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskloom.operators import ingest
from riskloom.sources import schemas
from riskloom.streaming.jobs import land_event_batches


def _events(spark, n: int):
    known = {
        "event_id": F.concat(F.lit("e"), F.col("id") % n), "user_id": F.lit("a"),
        "event_time": F.lit("2026-03-05 12:00:00").cast("timestamp"), "event_name": F.lit("login"),
    }
    columns = [known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.BEHAVIOR_LOGS]
    return spark.range(2 * n).select(*columns)  # each event twice


def test_more_events_are_compared_in_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "ROWS_PER_TASK", 10)
    _events(spark, 200).write.parquet(f"{tmp_path}/in")
    unique = ingest.dedupe_events(spark.read.parquet(f"{tmp_path}/in"))
    assert unique.count() == 200
    assert unique.rdd.getNumPartitions() == 40


def test_a_large_date_of_a_stream_is_written_by_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "ROWS_PER_TASK", 10)
    _events(spark, 200).write.parquet(f"{tmp_path}/in")
    arriving = spark.readStream.schema(schemas.BEHAVIOR_LOGS).parquet(f"{tmp_path}/in")
    land_event_batches(arriving, f"{tmp_path}/events", f"{tmp_path}/checkpoint")
    landed = spark.read.parquet(f"{tmp_path}/events")
    assert landed.count() == 200
    assert landed.select(F.input_file_name()).distinct().count() > ingest.FILES_PER_FOLDER
