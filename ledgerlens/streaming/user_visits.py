"""Visits of each user, from a stream of events.

A visit is a run of a user's events without a pause longer than ``pause``. It is
final, and written, once the latest event seen is ``lateness`` beyond the time at
which the visit would have ended; events that come later than that are dropped.
Only open visits and recently seen events are kept in state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

PAUSE = "30 minutes"
LATENESS = "2 hours"
EVENT_COLUMNS = ["event_id", "user_id", "ts"]
EVENT_SCHEMA = "event_id long, user_id long, ts timestamp"
VISIT_SCHEMA = "user_id long, started_at timestamp, ended_at timestamp, n_events long"


def user_visits(events: DataFrame, pause: str = PAUSE, lateness: str = LATENESS) -> DataFrame:
    """One row per visit with its first and last event time and its number of events.

    ``events`` may be a stream or a table; a table gives all visits, open ones too.
    An event that was delivered again counts once. Events without a user or a
    time belong to no visit.
    """
    known = events.select(*EVENT_COLUMNS).where("user_id IS NOT NULL AND ts IS NOT NULL")
    if events.isStreaming:
        once = known.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(EVENT_COLUMNS)
    else:
        once = known.dropDuplicates(EVENT_COLUMNS)
    visits = once.groupBy("user_id", F.session_window("ts", pause)).agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count("*").alias("n_events"))
    return visits.drop("session_window")


def event_stream(spark: SparkSession, incoming_dir: str) -> DataFrame:
    """Events in the Parquet files that arrive under ``incoming_dir``."""
    return spark.readStream.schema(EVENT_SCHEMA).parquet(incoming_dir)


def start_user_visits(events: DataFrame, out_path: str, checkpoint: str, pause: str = PAUSE, lateness: str = LATENESS) -> StreamingQuery:
    """Append finished visits to ``out_path`` for all events that have arrived, then stop.

    The next start with the same ``checkpoint`` goes on from there.
    """
    writer = user_visits(events, pause, lateness).writeStream.format("parquet").option("path", out_path)
    return writer.option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start()
