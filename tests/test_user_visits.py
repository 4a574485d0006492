"""Visits from a table, and from a stream that stops, restarts and gets late and repeated events."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from ledgerlens.streaming import user_visits as uv

START = dt.datetime(2024, 1, 1)
PAUSE = dt.timedelta(minutes=30)


def events(spark, rows):
    """Made-up events: number, user and minutes after the start."""
    timed = [(number, user, None if minute is None else START + dt.timedelta(minutes=minute)) for number, user, minute in rows]
    return spark.createDataFrame(timed, uv.EVENT_SCHEMA)


def visits(df):
    def minutes(t):
        return (t - START).total_seconds() / 60

    return sorted((r.user_id, minutes(r.started_at), minutes(r.ended_at), r.n_events) for r in df.collect())


def test_visits_of_a_table(spark):
    rows = [(1, 7, 0), (2, 7, 29), (3, 7, 58), (4, 7, 88), (10, 7, 119), (5, 8, 10), (5, 8, 10), (6, 8, 10), (7, None, 5), (8, 9, None)]
    # A pause of exactly 30 minutes doesn't end the visit, a longer one does.
    assert visits(uv.user_visits(events(spark, rows))) == [(7, 0, 88, 4), (7, 119, 119, 1), (8, 10, 10, 2)]
    assert visits(uv.user_visits(events(spark, []))) == []


def test_stream_writes_each_finished_visit_once(spark, scratch):
    def arrive(rows):
        events(spark, rows).write.mode("append").parquet(f"{scratch}/incoming")
        uv.start_user_visits(uv.event_stream(spark, f"{scratch}/incoming"), f"{scratch}/visits", f"{scratch}/progress").awaitTermination()
        return visits(spark.read.schema(uv.VISIT_SCHEMA).parquet(f"{scratch}/visits"))

    assert arrive([(1, 7, 0), (2, 7, 20), (3, 8, 100)]) == []
    # The visit goes on after a restart; event 2 is delivered again.
    assert arrive([(2, 7, 20), (4, 7, 45), (5, 8, 180)]) == []
    assert arrive([(6, 8, 400)]) == [(7, 0, 45, 3), (8, 100, 100, 1), (8, 180, 180, 1)]
    # Too late: the visit it belonged to is closed.
    assert arrive([(7, 7, 50), (8, 9, 900)]) == [(7, 0, 45, 3), (8, 100, 100, 1), (8, 180, 180, 1), (8, 400, 400, 1)]


def test_visits_equal_a_plain_walk_over_each_users_events(spark, data_root):
    table = spark.read.parquet(f"{data_root}/odd/events.parquet").selectExpr("event_id", "user_id", "CAST(ts AS timestamp) AS ts")
    times = defaultdict(list)
    for _, user, ts in {tuple(r) for r in table.collect() if r.user_id is not None and r.ts is not None}:
        times[user].append(ts)
    want = []
    for user, known in times.items():
        for ts in sorted(known):
            if want and want[-1][0] == user and ts - want[-1][2] <= PAUSE:
                want[-1] = (user, want[-1][1], ts, want[-1][3] + 1)
            else:
                want.append((user, ts, ts, 1))
    assert sorted(tuple(r) for r in uv.user_visits(table).collect()) == sorted(want)
