"""Re-sent lines and silent zones on a stream: equal to plain loops however the feed is cut, stopped and repeated."""

from __future__ import annotations

import os
import random
import uuid
from datetime import datetime, timedelta, timezone

import pytest

from kpiflow.operators import feed
from kpiflow.streaming import feed_watch
from kpiflow.streaming.feed_stream import read_batches

START = datetime(2021, 3, 1, tzinfo=timezone.utc)
KIND = "line_id bigint, arrived_at timestamp, fmt string, line string"


@pytest.fixture
def work(scratch):
    return os.path.join(scratch, "watch", uuid.uuid4().hex)


def run(spark, job, read, rows: list[tuple], cuts: list[int], work: str):
    """Lands the rows in files cut at the given places; the job stops and starts again after each."""
    for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        spark.createDataFrame(rows[a:b], KIND).coalesce(1).write.parquet(f"{work}/landing/slice_{i}")
        job(spark, f"{work}/landing/slice_*", f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return sorted(tuple(r) for r in read(spark, f"{work}/out").collect())


def repeated_lines() -> list[tuple]:
    """Made-up lines of a few texts, some at the same moment, some exactly a day apart."""
    draw = random.Random(2)
    minutes = sorted(draw.choice([0, 1, 60, 1440, 2880, draw.randrange(9000)]) for _ in range(120))
    return [(draw.randrange(10**6) * 1000 + i, START + timedelta(minutes=m), draw.choice(["csv", "json"]), draw.choice("abcd")) for i, m in enumerate(minutes)]


@pytest.mark.parametrize("cuts", [[], [40, 41, 90]])
def test_delays_equal_a_plain_loop(spark, work, cuts):
    rows, want, last = repeated_lines(), [], {}
    for line_id, at, fmt, line in sorted(rows, key=lambda r: (r[1], r[0])):
        if (fmt, line) in last and at - last[fmt, line][1] <= timedelta(days=1):
            want.append((line_id, last[fmt, line][0], (at - last[fmt, line][1]).total_seconds()))
        last[fmt, line] = (line_id, at)
    assert run(spark, feed_watch.resend_delays, feed_watch.read_resend_delays, rows, cuts, work) == sorted(want)


def test_late_lines_correct_the_next_copy_or_are_counted(spark, work):
    def row(i, hours):
        return i, START + timedelta(hours=hours), "csv", "a"

    rows = [row(1, 0), row(2, 20), row(3, 10), row(4, 80), row(5, 30)]  # read in this order; the last one is over a day late
    got = run(spark, feed_watch.resend_delays, feed_watch.read_resend_delays, rows, [2, 3, 4], work)
    assert got == [(2, 3, 36000.0), (3, 1, 36000.0)]
    assert sum(r.late_lines for r in read_batches(spark, f"{work}/out_late").collect()) == 1


@pytest.mark.parametrize("cuts", [[], [3, 4, 7], [1, 2, 3, 4, 5, 6, 7, 8]])
def test_each_silence_gives_one_alert(spark, work, cuts):
    def row(i, days, zone):
        return i, START + timedelta(days=days), "csv", f",,,,,{zone},,,,,,," if zone else "cut off"

    rows = [row(0, 0, 7), row(1, 0, 8), row(2, 7, 7), row(3, 14.5, None), row(4, 15, 7), row(5, 15, 9), row(6, 21.9, 8), row(7, 22, None), row(8, 29, 8)]
    got = run(spark, feed_watch.silent_zone_alerts, feed_watch.read_silent_zone_alerts, rows, cuts, work)
    silent = [(7, 7), (7, 15), (8, 0), (8, 21.9), (9, 15)]
    assert [(z, at.astimezone(timezone.utc)) for z, at, _ in got] == [(z, START + timedelta(days=d)) for z, d in silent]
    assert all(alert - last == timedelta(days=7) for _, last, alert in got)


def test_an_alert_comes_while_the_zone_is_silent(spark, work):
    rows = [(0, START, "csv", ",,,,,7,,,,,,,"), (1, START + timedelta(days=8), "csv", "cut off")]
    assert len(run(spark, feed_watch.silent_zone_alerts, feed_watch.read_silent_zone_alerts, rows, [1], work)) == 1


def test_a_quiet_feed_gives_no_rows(spark, work):
    rows = [(0, START, "csv", "a")]
    assert run(spark, feed_watch.resend_delays, feed_watch.read_resend_delays, rows, [], f"{work}/a") == []
    assert run(spark, feed_watch.silent_zone_alerts, feed_watch.read_silent_zone_alerts, rows, [], f"{work}/b") == []


def test_silence_needs_no_trip_times(spark, work, monkeypatch):
    def fail(text):
        raise AssertionError("a time was converted that the job doesn't need")

    monkeypatch.setattr(feed, "parse_utc_time", fail)
    # made-up lines: zone 1 falls silent, zone 2 sends again ten days later
    rows = [(i, START + timedelta(days=d), "json", f'{{"PULocationID": {zone}}}') for i, (d, zone) in enumerate([(0, 1), (1, 2), (11, 2)])]
    found = run(spark, feed_watch.silent_zone_alerts, feed_watch.read_silent_zone_alerts, rows, [], work)
    assert [r[0] for r in found] == [1, 2]
