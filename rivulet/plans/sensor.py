"""Queries over sensor readings: windows, alerts, routing, deduplication."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.parsing import parse_sensor_lines
from rivulet.functions.text import epoch_ms
from rivulet.operators import alerts, dedup, routing, windows
from rivulet.operators.reduce import Columns, Merge, reduce_windows
from rivulet.operators.udfs import RowFunction, emit_with
from rivulet.sinks.quarantine import quarantined
from rivulet.sources.tables import read_table


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_readings")


def window_tumbling_max(spark: SparkSession, folder: str, size_ms: int = 8000) -> DataFrame:
    """Maximum temperature per sensor per tumbling event-time window (late rows count)."""
    return windows.window_max(readings(spark, folder), "id", "ts_ms", "temperature", size_ms)


def hotter(left: pa.RecordBatch, right: pa.RecordBatch) -> Columns:
    """Merge pairs of records: the larger temperature, NaN if either is NaN, and the sum of the counts."""
    return {
        "max_temperature": np.maximum(left["max_temperature"], right["max_temperature"]),
        "cnt": pc.add(left["cnt"], right["cnt"]),
    }


def window_user_reduce(spark: SparkSession, folder: str, merge: Merge = hotter, size_ms: int = 10_000) -> DataFrame:
    """Readings of each sensor and arrival-time window reduced to one record by ``merge``."""
    rows = readings(spark, folder).where("temperature is not null").select(
        "id", epoch_ms(F.col("arrival_time")).alias("t"), F.col("temperature").alias("max_temperature"), F.lit(1).cast("long").alias("cnt"))
    return reduce_windows(rows, "id", "t", size_ms, merge)


def window_tumbling_count(spark: SparkSession, folder: str, size_ms: int = 5000) -> DataFrame:
    """Readings per sensor per tumbling window of arrival time."""
    rows = readings(spark, folder).select("id", epoch_ms(F.col("arrival_time")).alias("t"))
    return windows.window_count(rows, "id", "t", size_ms)


def window_sliding_max_count(
    spark: SparkSession, folder: str, size_ms: int = 5000, slide_ms: int = 3000
) -> DataFrame:
    """Running count per sensor, then its maximum per sliding arrival-time window."""
    rows = readings(spark, folder).select("id", "seq", epoch_ms(F.col("arrival_time")).alias("t"))
    return windows.sliding_max_running_count(rows, "id", "seq", "t", size_ms, slide_ms)


def window_late_drop(
    spark: SparkSession, folder: str, size_ms: int = 8000, bound_ms: int = 1000
) -> DataFrame:
    """Window maximum with a bounded-out-of-order watermark, with kept, dropped
    and out-of-order counts per window."""
    return windows.late_drop_window_max(
        readings(spark, folder), "id", "seq", "ts_ms", "temperature", size_ms, bound_ms
    )


def jump_alert(spark: SparkSession, folder: str, threshold: float = 10.0) -> DataFrame:
    """Readings that differ from the sensor's previous reading by more than ``threshold``."""
    return alerts.jump_alert(readings(spark, folder), threshold=threshold)


def jump_alert_zero_seed(spark: SparkSession, folder: str, threshold: float = 10.0) -> DataFrame:
    """The jump alert with the stored reading starting at 0.0."""
    return alerts.jump_alert(readings(spark, folder), threshold=threshold, initial=0.0)


def rise_alert_latched(spark: SparkSession, folder: str, delay_ms: int = 1000) -> DataFrame:
    """Rise-then-no-fall alerts that stay silent after firing until the next fall."""
    return alerts.rise_alert(readings(spark, folder), delay_ms, rearm=False)


def rise_alert_rearming(spark: SparkSession, folder: str, delay_ms: int = 5000) -> DataFrame:
    """Rise-then-no-fall alerts whose timer re-arms after each alert."""
    return alerts.rise_alert(readings(spark, folder), delay_ms, rearm=True)


class TemperatureRoutes(RowFunction):
    """Known temperatures to ``cold`` below 30 degrees, else to ``main``; those below 0 to ``frost`` as well."""

    output = "seq long, id string, temperature double"

    def emit(self, row: dict[str, Any]) -> Iterator[tuple[str, tuple]]:
        value = row["temperature"]
        if value is None or math.isnan(value):
            return
        record = (row["seq"], row["id"], value)
        yield "cold" if value < 30 else "main", record
        if value < 0:
            yield "frost", record


def reading_user_function(spark: SparkSession, folder: str, function: RowFunction | None = None) -> DataFrame:
    """Each reading passed through a caller's function, which names the output of every record that it emits."""
    found = emit_with(readings(spark, folder), function or TemperatureRoutes())
    return found if function else found.select("seq", "output", "id", "temperature")


def side_output_cold(spark: SparkSession, folder: str, threshold: float = 30.0) -> DataFrame:
    """Every reading tagged ``cold`` (below the threshold) or ``main``."""
    routed = routing.route_by_threshold(readings(spark, folder), "temperature", threshold)
    return routed.select("seq", "route", "id", "ts_ms", "temperature")


def sensor_readings_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with redeliveries removed, keeping each reading's first arrival."""
    return dedup.first_arrival(readings(spark, folder), ["id", "ts_ms", "temperature"], "seq")


def parse_sensor(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed readings parsed from the raw sensor lines; bad lines are quarantined."""
    return quarantined(parse_sensor_lines(read_table(spark, folder, "sensor_lines")), "sensor-lines", out)


def sensor_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The raw sensor lines the parser rejects, with their seq."""
    return parse_sensor_lines(read_table(spark, folder, "sensor_lines")).bad
