"""Feed parsing checked against a plain-Python parser over whole feed tables."""

from __future__ import annotations

import csv
import json
import math
import os
import re
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from frames import diff_rows, spark_rows
from kpiflow.operators import feed as feed_ops
from kpiflow.plans import catalog, tables

FIELDS = [("trip_id", "long"), ("hvfhs_license_num", "str"), ("request_datetime", "ts"),
          ("pickup_datetime", "ts"), ("dropoff_datetime", "ts"), ("PULocationID", "long"),
          ("DOLocationID", "long"), ("trip_miles", "double"), ("trip_time", "long"),
          ("base_passenger_fare", "double"), ("driver_pay", "double"), ("shared_request_flag", "str"),
          ("shared_match_flag", "str")]
TIME = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?\d*Z?$")


def _num(raw):
    try:
        return float(raw)
    except (TypeError, ValueError):
        return None


def _convert(raw, kind):
    if raw is None:
        return None
    if kind == "str":
        return raw if isinstance(raw, str) else json.dumps(raw)
    if isinstance(raw, bool):
        return None
    text = raw if isinstance(raw, str) else repr(raw)
    if kind == "double":
        return _num(text.strip())
    if kind == "long":
        v = _num(text.strip())
        if v is None or math.isnan(v) or math.isinf(v) or v != math.floor(v):
            return None
        return int(v)
    m = TIME.match(text.strip())
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return datetime(int(y), int(mo), int(d), int(h), int(mi), int(s),
                        int((frac or "0").ljust(6, "0")), tzinfo=timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def python_parse(fmt, line):
    """(parse_ok, raw values) by the documented line rules."""
    if fmt == "json":
        try:
            obj = json.loads(line)
        except ValueError:
            return False, None
        if not isinstance(obj, dict):
            return False, None
        return True, [obj.get(n) for n, _ in FIELDS]
    if fmt == "csv":
        rows = list(csv.reader([line]))
        if len(rows) != 1 or len(rows[0]) != len(FIELDS):
            return False, None
        return True, [v if v != "" else None for v in rows[0]]
    return False, None


def expected_rows(path):
    t = pq.read_table(path, columns=["line_id", "fmt", "line"]).to_pylist()
    out = []
    for r in t:
        ok, raw = python_parse(r["fmt"], r["line"])
        vals = [_convert(v, k) for v, (_, k) in zip(raw, FIELDS)] if ok else [None] * len(FIELDS)
        out.append((r["line_id"], ok, *vals))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_python_parser(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    got = spark_rows(catalog.parse_trip_feed(spark, base))
    from frames import _sort_key
    want = sorted(expected_rows(os.path.join(base, "trip_feed.parquet")), key=_sort_key)
    problems = diff_rows(got, want)
    assert not problems, "\n".join(problems)


def test_odd_lines(spark):
    # Made-up feed lines covering each rule.
    lines = [
        (1, "json", '{"trip_id": 5, "trip_miles": "12.50", "driver_pay": "n/a", "note": "x"}'),
        (2, "json", '{"trip_id": 6, "hvfhs_license_num": "FX"'),
        (3, "json", '[{"trip_id": 7}]'),
        (4, "csv", '8,"FX, Inc.",2021-01-01T10:00:00Z,2021-01-01 10:05:00.5,01/01/2021 10:20,1,2,,600,10,7,Y,N'),
        (5, "csv", '9,FX,2021-01-01 10:00:00'),
        (6, "json", '{"trip_id": 10, "pickup_datetime": "2021-02-30 10:00:00"}'),
    ]
    df = spark.createDataFrame(lines, "line_id bigint, fmt string, line string")
    p = {r.line_id: r for r in feed_ops.parse_feed(df).collect()}
    assert p[1].parse_ok and p[1].trip_miles == 12.5 and p[1].driver_pay is None and p[1].bad_value
    assert not p[2].parse_ok and p[2].trip_id is None
    assert not p[3].parse_ok
    assert p[4].parse_ok and p[4].hvfhs_license_num == "FX, Inc." and p[4].trip_miles is None
    assert p[4].request_datetime == datetime(2021, 1, 1, 10, 0, 0)
    assert p[4].pickup_datetime == datetime(2021, 1, 1, 10, 5, 0, 500000)
    assert p[4].dropoff_datetime is None and p[4].bad_value
    assert not p[5].parse_ok
    assert p[6].parse_ok and p[6].pickup_datetime is None and p[6].bad_value
    q = {r.line_id: r.reason for r in feed_ops.feed_quarantine(df).collect()}
    assert q == {1: "bad_value", 2: "malformed", 3: "malformed", 4: "bad_value", 5: "malformed", 6: "bad_value"}


def test_merge_is_batch_invariant(spark, sf001):
    feed = catalog.tables.trip_feed(spark, sf001)
    recs = feed_ops.feed_records(feed)
    one = feed_ops.merge_output(feed_ops.upsert_feed(None, recs))
    cut = "2021-01-01"
    first = feed_ops.upsert_feed(None, recs.filter(recs.arrived_at < cut))
    second = feed_ops.upsert_feed(first, recs.filter(recs.arrived_at >= cut))
    again = feed_ops.upsert_feed(second, recs.filter(recs.arrived_at >= cut))
    assert not diff_rows(spark_rows(feed_ops.merge_output(again)), spark_rows(one))


def test_times_with_odd_ends(spark):
    # Made-up times: whatever follows the microseconds doesn't change them.
    good = {"2021-03-14 02:30:00": 0, "2021-03-14T02:30:00Z": 0, "2021-03-14 02:30:00.5Z": 500000, "2021-03-14 02:30:00.1234567": 123456,
            "2021-03-14T02:30:00.1234567891Z": 123456, "2021-03-14 02:30:00Z\n": 0}
    bad = ["2021-03-14 24:00:00", "2021-03-14 02:30:60", "2021-03-14 02:30:00.", "2021-03-14 02:30:00+01:00", "2021-03-14 02:30:00 ", "2021-03-14", ""]
    rows = spark.createDataFrame([(t,) for t in [*good, *bad]], "t string").select("t", feed_ops.parse_utc_time(F.col("t")).alias("time"))
    want = {t: datetime(2021, 3, 14, 2, 30, 0, micros) for t, micros in good.items()} | dict.fromkeys(bad)
    assert {r.t: r.time for r in rows.collect()} == want


def test_named_fields_are_those_of_the_whole_line(spark, sf001):
    feed = tables.trip_feed(spark, sf001)
    few = feed_ops.parse_feed(feed, fields=["trip_miles", "PULocationID"])
    assert few.columns == ["line_id", "parse_ok", "PULocationID", "trip_miles"]
    assert not diff_rows(spark_rows(few), spark_rows(feed_ops.parse_feed(feed).select(few.columns)))
