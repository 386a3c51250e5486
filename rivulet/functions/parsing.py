"""Parsers for the raw record feeds.

Each parser turns a frame of text lines into typed rows and a quarantine of
the lines it could not read. Both halves come from one projection, so a job
that writes both reads its input once per output it writes, and a caller can
persist the parsed frame to read it only once.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import jvm_trim, parse_double, parse_long, split_fields


class Parsed(NamedTuple):
    """Typed rows of the good lines and the quarantined bad lines."""

    good: DataFrame
    bad: DataFrame


_OK = "_ok"


def sensor_columns(value: Column, trim_ts: bool = True) -> dict[str, Column]:
    """``id,ts_ms,temperature``: id untouched, numbers trimmed, extra fields ignored."""
    fields = split_fields(value)
    ts_text = F.get(fields, 1)
    if trim_ts:
        ts_text = jvm_trim(ts_text)
    return {
        "id": F.get(fields, 0),
        "ts_ms": parse_long(ts_text),
        "temperature": parse_double(jvm_trim(F.get(fields, 2))),
        _OK: F.size(fields) >= 3,
    }


def people_columns(value: Column) -> dict[str, Column]:
    """``id,name,score``: id and score trimmed, name untouched, extra fields ignored."""
    fields = split_fields(value)
    return {
        "id": parse_long(jvm_trim(F.get(fields, 0))),
        "name": F.get(fields, 1),
        "score": parse_double(jvm_trim(F.get(fields, 2))),
        _OK: F.size(fields) >= 3,
    }


def parse_sensor_lines(
    lines: DataFrame,
    value: str = "value",
    keep: tuple[str, ...] = ("seq",),
    trim_ts: bool = True,
) -> Parsed:
    """Sensor lines to ``(keep..., id, ts_ms, temperature)`` plus a quarantine.

    A good line has at least three comma-separated fields once trailing empty
    fields are dropped, a 64-bit integer time and a decimal temperature.
    ``trim_ts=False`` reads the time field untrimmed, as one of the jobs does.
    """
    cols = sensor_columns(F.col(value), trim_ts=trim_ts)
    parsed = lines.select(*keep, F.col(value).alias("_value"), *[e.alias(n) for n, e in cols.items()])
    ok = F.col(_OK) & F.col("ts_ms").isNotNull() & F.col("temperature").isNotNull()
    good = parsed.where(ok).select(keep[0], "id", "ts_ms", "temperature", *keep[1:])
    bad = parsed.where(~ok).select(*keep, F.col("_value").alias(value))
    return Parsed(good, bad)


def parse_people_lines(
    lines: DataFrame,
    value: str = "value",
    keep: tuple[str, ...] = ("seq",),
) -> Parsed:
    """People lines to ``(keep..., id, name, score)`` plus a quarantine."""
    cols = people_columns(F.col(value))
    parsed = lines.select(*keep, F.col(value).alias("_value"), *[e.alias(n) for n, e in cols.items()])
    ok = F.col(_OK) & F.col("id").isNotNull() & F.col("score").isNotNull()
    good = parsed.where(ok).select(keep[0], "id", "name", "score", *keep[1:])
    bad = parsed.where(~ok).select(*keep, F.col("_value").alias(value))
    return Parsed(good, bad)


# A people message: the text People( ... ) around exactly three fields.
PEOPLE_MESSAGE_PATTERN = r"(?s)^People\((.*)\)\z"


def parse_people_message(
    records: DataFrame, text: str = "value_text", keep: tuple[str, ...] = ("partition", "offset")
) -> Parsed:
    """``People(id,name,score)`` messages to typed rows plus a quarantine.

    The id and score are read untrimmed; the name is kept as it is.
    """
    inner = F.regexp_extract(F.col(text), PEOPLE_MESSAGE_PATTERN, 1)
    fields = F.split(inner, ",", -1)
    parsed = records.select(
        *keep,
        F.col(text).alias("_value"),
        parse_long(F.get(fields, 0)).alias("id"),
        F.get(fields, 1).alias("name"),
        parse_double(F.get(fields, 2)).alias("score"),
        (F.col(text).rlike(PEOPLE_MESSAGE_PATTERN) & (F.size(fields) == 3)).alias(_OK),
    )
    ok = F.coalesce(F.col(_OK), F.lit(False)) & F.col("id").isNotNull() & F.col("score").isNotNull()
    good = parsed.where(ok).select(*keep, "id", "name", "score")
    bad = parsed.where(~ok).select(*keep, F.col("_value").alias(text))
    return Parsed(good, bad)
