"""Sessions, latest marks and neighbours across time blocks, against plain Python.  All events are made up."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from flatlog.operators import timeline

MIDNIGHT = datetime(2026, 3, 2)
MINUTE = timedelta(minutes=1)


def random_times(seed, count, minutes):
    chosen = random.Random(seed)
    return sorted({MIDNIGHT + MINUTE * chosen.randrange(minutes) for _ in range(count)})


@pytest.mark.parametrize("times, expected", [
    ([MIDNIGHT - 10 * MINUTE, MIDNIGHT + 20 * MINUTE], 1),  # exactly 30 minutes, over midnight
    ([MIDNIGHT - 10 * MINUTE, MIDNIGHT + 20 * MINUTE + timedelta(milliseconds=1)], 2),
    ([MIDNIGHT + 25 * MINUTE * i for i in range(60)], 1),  # over several blocks
    ([MIDNIGHT, MIDNIGHT + timedelta(days=9)], 2),
    ([datetime(1969, 12, 31, 23, 50), datetime(1970, 1, 1, 0, 10)], 1),
])
def test_sessions_end_after_thirty_minutes(spark, times, expected):
    moments = spark.createDataFrame([("a", t, 2) for t in times], "who string, at timestamp_ntz, events bigint")
    found = timeline.sessions(moments, "who", "at", ["events"], 30).orderBy("session_no").collect()
    assert [row.session_no for row in found] == list(range(1, expected + 1))
    assert sum(row.events for row in found) == 2 * len(times)
    assert (found[0].started_at, found[-1].ended_at) == (times[0], times[-1])


def test_sessions_match_a_walk_through_all_events(spark):
    rows, expected = [], []
    for who in ("", "a", "b", "c"):
        times = random_times(who, 150, 4000)
        rows += [(who, t, 1) for t in times]
        walk = []
        for t in times:
            if not walk or t - walk[-1][-1] > 30 * MINUTE:
                walk.append([])
            walk[-1].append(t)
        expected += [(who, n, s[0], s[-1], len(s)) for n, s in enumerate(walk, 1)]
    moments = spark.createDataFrame(rows, "who string, at timestamp_ntz, events bigint")
    assert sorted(map(tuple, timeline.sessions(moments, "who", "at", ["events"], 30).collect())) == expected


@pytest.mark.parametrize("hours", [1, 24, 31])
def test_latest_mark_matches_a_search_among_all(spark, hours):
    chosen = random.Random(hours)
    marks = [(chosen.choice("ab"), t, chosen.choice("xyzé")) for t in random_times(1, 40, 9000) for _ in range(2)]
    marks.append(("a", MIDNIGHT, "edge"))
    events = [(chosen.choice("abc"), t, n) for n, t in enumerate(random_times(2, 300, 9000))]
    events += [("a", MIDNIGHT + timedelta(hours=hours), 1000), ("b", marks[0][1], 1001), ("b", marks[0][1], 1002)]

    def latest(who, at):
        reach = [(t, ad.encode(), ad) for key, t, ad in marks if key == who and timedelta(0) <= at - t <= timedelta(hours=hours)]
        return max(reach)[2] if reach else None

    found = timeline.with_latest_mark(
        spark.createDataFrame(events, "who string, at timestamp_ntz, n int"),
        spark.createDataFrame(marks, "who string, at timestamp_ntz, ad string"), "who", "at", "ad", hours,
    )
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {row.n: row.ad for row in found.collect()} == {n: latest(who, at) for who, at, n in events}


def test_neighbours_are_found_across_blocks(spark):
    rows = [(who, t, i) for who in "ab" for i, t in enumerate(random_times(who, 30, 20_000))]
    found = timeline.with_neighbours(spark.createDataFrame(rows, "who string, at timestamp_ntz, n int"), "who", "at")
    last = {who: max(n for key, _, n in rows if key == who) for who in "ab"}
    for row in found.select("*", F.col("previous.n").alias("p"), F.col("next.n").alias("q")).collect():
        assert (row.p, row.q) == (row.n - 1 if row.n else None, row.n + 1 if row.n < last[row.who] else None)
