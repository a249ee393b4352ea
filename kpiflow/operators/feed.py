"""Raw trip feed: parse CSV and JSON text lines into typed trip records.

Parsing is done with Spark's own JSON and CSV expression parsers
(``from_json`` / ``from_csv``), so it runs inside the JVM, batch or streaming.
Every field is first read as text and then converted with ``try_cast``-style
rules, which lets a number arrive as a JSON number or as text, and turns
unconvertible values into NULL plus a ``bad_value`` mark instead of an error.

Line rules:
* json: one JSON object; anything else (cut-off text, an array, a scalar) is malformed.
* csv: exactly the 13 fields in the documented order, RFC-4180 double-quote
  quoting, an empty field is NULL.
* times: ``YYYY-MM-DD HH:MM:SS`` with optional fraction, optional ``T`` and an
  optional trailing ``Z``, always UTC. Other layouts give NULL.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiflow.sources.schemas import FEED_FIELDS

FIELD_NAMES = [f.name for f in FEED_FIELDS.fields]
_CORRUPT = "_corrupt_line"
_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in FIELD_NAMES]
                            + [T.StructField(_CORRUPT, T.StringType())])
_CSV_DDL = ", ".join(f"`{n}` STRING" for n in FIELD_NAMES)
# A UTC time: date, blank or T, time, optional fraction (microseconds kept), optional Z.
_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):([0-5]\d(?:\.\d+)?)Z?$"
# What may follow the digits of an accepted time: its Z, and the line end that $ lets pass.
_TIME_END = "Z\r\n\u0085\u2028\u2029"
# What \s matches.
_BLANKS = " \t\n\x0b\f\r"
# A double-quoted CSV field, with "" as an escaped quote inside it. Written as an
# unrolled loop (no alternation under a repetition) so long fields cannot exhaust the regex stack.
_QUOTED_FIELD = r'"[^"]*(?:""[^"]*)*"'

# Text holding a number: decimal, with an optional exponent, or one of the special values.
_NUMBER = r"^\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|NaN|Infinity)\s*$"

REASON_MALFORMED = "malformed"
REASON_BAD_VALUE = "bad_value"


def parse_utc_time(text: Column) -> Column:
    """UTC timestamp from the accepted layouts; NULL for anything else (never raises).

    One regular expression validates the layout; the first 26 characters hold the time up to its microseconds.
    """
    digits = F.rtrim(F.substring(text, 1, 26), F.lit(_TIME_END))
    return F.when(text.rlike(_TIME_PATTERN), F.concat(digits, F.lit("Z")).try_cast("timestamp"))


def _to_double(text: Column) -> Column:
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def _to_long(text: Column) -> Column:
    as_double = _to_double(text)
    integral = (as_double == F.floor(as_double)) & (F.abs(as_double) < 9.0e18)
    return F.coalesce(F.when(text.rlike(_NUMBER), text.try_cast("bigint")), F.when(integral, as_double.cast("bigint")))


def _convert(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.LongType):
        return _to_long(text)
    if isinstance(dtype, T.DoubleType):
        return _to_double(text)
    if isinstance(dtype, T.TimestampType):
        return parse_utc_time(text)
    raise TypeError(f"no conversion for {dtype}")


def parse_feed(feed: DataFrame, keep_raw: bool = False, fields: Collection[str] | None = None) -> DataFrame:
    """One row per feed line: ``line_id``, ``parse_ok``, the 13 typed fields and ``bad_value``.

    ``bad_value`` is true when a parsed line has a present, non-empty value that
    does not convert to its type. With ``keep_raw`` the input columns stay too.
    A job that needs only a few ``fields`` names them: the others are not converted and
    left out, as is ``bad_value``, which depends on all of them.

    The work is split into successive projections so that each parser runs once
    per line (only the parser of the line's format), each field is converted
    once, and the checks read the converted columns instead of converting again.
    The result leaves through a generator, so filters on parsed fields (such as
    the quarantine's) run after the parse rather than duplicating it.
    """
    fmt, line = F.col("fmt"), F.col("line")
    is_json, is_csv = fmt == F.lit("json"), fmt == F.lit("csv")
    keep = list(feed.columns) if keep_raw else ["line_id"]
    wanted = [f for f in FEED_FIELDS.fields if fields is None or f.name in fields]
    names = [f.name for f in wanted]
    parsed = feed.select(
        *feed.columns,
        F.when(is_json, F.from_json(line, _TEXT_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
                                                        "allowSingleQuotes": "false"})).alias("_j"),
        F.when(is_csv, F.from_csv(line, _CSV_DDL, {"escape": '"', "quote": '"', "mode": "PERMISSIVE"})).alias("_c"),
        F.when(is_csv, F.regexp_replace(line, _QUOTED_FIELD, "")).alias("_u"),
        # the JSON parser stops at the end of the first object; inside an array, more text is an error
        F.when(is_json, F.json_array_length(F.concat(F.lit("["), line, F.lit("]")))).alias("_o"),
        F.when(is_json, F.trim(line, F.lit(_BLANKS))).alias("_t"),
    )
    json_ok = (F.col("_j").isNotNull() & F.col(f"_j.{_CORRUPT}").isNull()
               & (F.col("_o") == 1) & F.col("_t").startswith("{") & F.col("_t").endswith("}"))
    # what is left of a field that begins with a quote was never closed
    csv_ok = (F.size(F.split("_u", ",", -1)) == len(FIELD_NAMES)) & ~F.col("_u").rlike(r'(^|,)\s*"')
    ok = F.coalesce((is_json & json_ok) | (is_csv & csv_ok), F.lit(False))
    texts = parsed.select(
        *feed.columns, ok.alias("parse_ok"),
        *[F.coalesce(F.col(f"_j.{n}"), F.when(F.col(f"_c.{n}") != F.lit(""), F.col(f"_c.{n}"))).alias(f"_t_{n}")
          for n in names])
    typed = texts.select(
        *feed.columns, "parse_ok", *[f"_t_{n}" for n in names],
        *[F.when(F.col("parse_ok"), _convert(F.col(f"_t_{f.name}"), f.dataType)).cast(f.dataType).alias(f.name)
          for f in wanted])
    bad = F.lit(False)
    for f in wanted:
        if not isinstance(f.dataType, T.StringType):
            txt = F.col(f"_t_{f.name}")
            bad = bad | (txt.isNotNull() & (txt != F.lit("")) & F.col(f.name).isNull())
    marks = [(F.col("parse_ok") & F.coalesce(bad, F.lit(False))).alias("bad_value")] if fields is None else []
    record = F.struct(F.col("parse_ok"), *[F.col(n) for n in names], *marks)
    # A one-element inline is a generator: later filters on the parsed fields stay
    # above it instead of being pushed below, where they would repeat the parse.
    return typed.select(*keep, F.inline(F.array(record)))


def parsed_trip_fields(parsed: DataFrame) -> DataFrame:
    """The published columns of ``parse_feed``: line id, parse flag and the typed fields."""
    return parsed.select("line_id", "parse_ok", *FIELD_NAMES)


def quarantine_reason() -> Column:
    return (F.when(~F.col("parse_ok"), F.lit(REASON_MALFORMED))
            .when(F.col("bad_value"), F.lit(REASON_BAD_VALUE)))


def feed_quarantine(feed: DataFrame) -> DataFrame:
    """Lines that are malformed or carry an unconvertible value, with the reason."""
    p = parse_feed(feed, keep_raw=True)
    return (p.withColumn("reason", quarantine_reason()).filter(F.col("reason").isNotNull())
            .select("line_id", "fmt", "line", "reason"))


def feed_validation_split(feed: DataFrame) -> DataFrame:
    """Valid, rejected or unclassified status for every parsed line."""
    from kpiflow.operators.quality import status
    p = parse_feed(feed).filter(F.col("parse_ok"))
    return p.select("line_id", "trip_id", status().alias("status"))


def dedupe_resent_lines(feed: DataFrame) -> DataFrame:
    """One row per distinct (fmt, line): earliest arrival (ties by smaller id) and the copy count.

    ``min(struct(...))`` is partially aggregated, so a line resent many times
    costs one row per task in the shuffle.
    """
    g = feed.groupBy("fmt", "line").agg(
        F.min(F.struct("arrived_at", "line_id")).alias("_first"), F.count(F.lit(1)).alias("copies"))
    return g.select(F.col("_first.line_id").alias("line_id"), F.col("_first.arrived_at").alias("arrived_at"),
                    "fmt", "line", "copies")


def latest_by_key(records: DataFrame, key: str = "trip_id",
                  order: tuple[str, ...] = ("arrived_at", "line_id")) -> DataFrame:
    """Keeps, per key, the record with the largest ``order`` tuple (latest arrival wins).

    Implemented as ``max(struct(order..., record...))``: associative and partially
    aggregated, so applying batches one after another gives the same table as
    one batch, and a hot key never gathers its rows in one task.
    """
    rest = [c for c in records.columns if c != key and c not in order]
    g = records.groupBy(key).agg(F.max(F.struct(*order, *rest)).alias("_r"))
    return g.select(key, *[F.col(f"_r.{c}").alias(c) for c in (*order, *rest)]).select(*records.columns)


def feed_records(feed: DataFrame) -> DataFrame:
    """Parsed lines usable as trip records: parse ok and a trip id present."""
    p = parse_feed(feed, keep_raw=True)
    return p.filter(F.col("parse_ok") & F.col("trip_id").isNotNull()).select(
        "trip_id", *[n for n in FIELD_NAMES if n != "trip_id"], "line_id", "arrived_at")


def upsert_feed(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merges a batch of feed records into a trip table keyed by ``trip_id``; latest arrival wins.

    Both sides carry ``arrived_at`` and ``line_id``. Re-applying a batch changes nothing.
    """
    merged = batch if target is None else target.unionByName(batch)
    return latest_by_key(merged, "trip_id", ("arrived_at", "line_id"))


def merge_output(table: DataFrame) -> DataFrame:
    """Public columns of the merged trip table."""
    return table.select("trip_id", *[n for n in FIELD_NAMES if n != "trip_id"], "line_id")
