"""Tumbling and sliding time windows over epoch-millisecond columns.

Windows are half-open ``[start, start + size)`` and aligned to epoch 0, with
negative times rounding down. The window columns are plain longs, so a
grouping on (key, window_start_ms) is an ordinary hash aggregate with a
map-side partial step: a hot key is combined on every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.scan import DEFAULT_BLOCK_SPAN, keyed_scan, task_count


def window_start(t: Column, size_ms: int) -> Column:
    """Start of the tumbling window of ``size_ms`` that holds ``t``."""
    return F.try_subtract(t, F.pmod(t, F.lit(size_ms)))


def with_tumbling_window(df: DataFrame, time_ms: str, size_ms: int) -> DataFrame:
    """Add ``window_start_ms`` and ``window_end_ms`` for a tumbling window.

    A start or end beyond the range of 64 bits is null.
    """
    start = window_start(F.col(time_ms), size_ms)
    return df.withColumns(
        {"window_start_ms": start, "window_end_ms": F.try_add(start, F.lit(size_ms))}
    )


def sliding_starts(t: Column, size_ms: int, slide_ms: int) -> Column:
    """Starts of every window of ``size_ms`` starting at multiples of
    ``slide_ms`` that hold ``t`` (one or more, never none when size >= slide)."""
    last = t - F.pmod(t, F.lit(slide_ms))
    # The earliest start s with s > t - size, on the slide grid.
    low = t - F.lit(size_ms)
    first = low - F.pmod(low, F.lit(slide_ms)) + F.lit(slide_ms)
    return F.sequence(first, last, F.lit(slide_ms))


def with_sliding_windows(df: DataFrame, time_ms: str, size_ms: int, slide_ms: int) -> DataFrame:
    """One row per (input row, sliding window holding it)."""
    start = F.explode(sliding_starts(F.col(time_ms), size_ms, slide_ms))
    out = df.select("*", start.alias("window_start_ms"))
    return out.withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))


def window_max(
    df: DataFrame,
    key: str,
    time_ms: str,
    value: str,
    size_ms: int,
    out: str = "max_temperature",
) -> DataFrame:
    """Largest ``value`` per key per tumbling window; NaN if any value is NaN.

    Rows with a null time or value do not count.
    """
    rows = df.where(F.col(time_ms).isNotNull() & F.col(value).isNotNull()).select(key, time_ms, value)
    rows = with_tumbling_window(rows, time_ms, size_ms)
    return rows.groupBy(key, "window_start_ms", "window_end_ms").agg(F.max(value).alias(out))


def window_count(df: DataFrame, key: str, time_ms: str, size_ms: int, out: str = "cnt") -> DataFrame:
    """Number of rows per key per tumbling window."""
    rows = with_tumbling_window(df.select(key, time_ms), time_ms, size_ms)
    return rows.groupBy(key, "window_start_ms", "window_end_ms").agg(F.count(F.lit(1)).alias(out))


def sliding_max_running_count(
    df: DataFrame,
    key: str,
    order: str,
    time_ms: str,
    size_ms: int,
    slide_ms: int,
    block_span: int = DEFAULT_BLOCK_SPAN,
) -> DataFrame:
    """Running count per key in ``order``, then its maximum per sliding window.

    The result is cumulative: a window reports how many rows its key had seen
    by the last row of the window, not how many fell inside it.
    """
    counted = keyed_scan(
        df.select(key, order, time_ms),
        [key],
        [order],
        running={"running_count": ("count", F.lit(1))},
        block_span=block_span,
    )
    rows = with_sliding_windows(counted, time_ms, size_ms, slide_ms)
    return rows.groupBy(key, "window_start_ms", "window_end_ms").agg(
        F.max("running_count").alias("max_count")
    )


def with_lateness(
    df: DataFrame,
    order: str,
    time_ms: str,
    size_ms: int,
    bound_ms: int,
    block_span: int | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Flag rows that arrive after their window closed.

    Rows are taken in ``order`` (arrival). Before each row the watermark is
    the largest ``time_ms`` of all earlier rows minus ``bound_ms``; the row is
    ``late`` when its window's last millisecond is at or below it, and
    ``out_of_order`` when it is kept although an earlier row had a larger time.
    The largest earlier time is a scan over the whole table, run by blocks of
    ``order`` so that no task holds more than one block.
    """
    scanned = keyed_scan(
        df,
        [],
        [order],
        running={"_max_before": ("max", F.col(time_ms))},
        exclusive=["_max_before"],
        block_span=block_span,
        tasks=tasks,
    )
    scanned = with_tumbling_window(scanned, time_ms, size_ms)
    watermark = F.col("_max_before") - F.lit(bound_ms)
    late = F.coalesce(F.col("window_end_ms") - 1 <= watermark, F.lit(False))
    ooo = ~late & F.coalesce(F.col(time_ms) < F.col("_max_before"), F.lit(False))
    return scanned.withColumns({"late": late, "out_of_order": ooo}).drop("_max_before")


def late_drop_window_max(
    df: DataFrame,
    key: str,
    order: str,
    time_ms: str,
    value: str,
    size_ms: int,
    bound_ms: int,
    block_span: int | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Window maximum with late rows dropped, and counts of what happened.

    One row per (key, window) that received a row: the maximum over kept rows
    (null if none was kept), and the kept, dropped and out-of-order counts.
    ``tasks`` is the number of partitions to work in, by default ``task_count`` of the rows.
    """
    rows = df.where(F.col(time_ms).isNotNull() & F.col(value).isNotNull()).select(
        key, order, time_ms, value
    )
    tasks = tasks or task_count(rows)
    flagged = with_lateness(rows, order, time_ms, size_ms, bound_ms, block_span, tasks)
    # Most windows hold a row or two, so there is one group for nearly every row: tasks grow in number, not in size.
    flagged = flagged.repartition(tasks, key, "window_start_ms")
    kept = ~F.col("late")
    return flagged.groupBy(key, "window_start_ms", "window_end_ms").agg(
        F.max(F.when(kept, F.col(value))).alias("max_temperature"),
        F.count(F.when(kept, F.lit(1))).alias("kept"),
        F.count(F.when(F.col("late"), F.lit(1))).alias("dropped"),
        F.count(F.when(F.col("out_of_order"), F.lit(1))).alias("out_of_order"),
    )


def watermarked_window_max(
    df: DataFrame,
    key: str,
    order: str,
    time_ms: str,
    value: str,
    size_ms: int,
    bound_ms: int,
    block_span: int | None = None,
) -> DataFrame:
    """Window maximum over the rows a bounded-out-of-order watermark keeps."""
    rows = df.where(F.col(time_ms).isNotNull() & F.col(value).isNotNull()).select(
        key, order, time_ms, value
    )
    flagged = with_lateness(rows, order, time_ms, size_ms, bound_ms, block_span)
    return (
        flagged.where(~F.col("late"))
        .groupBy(key, "window_start_ms", "window_end_ms")
        .agg(F.max(value).alias("max_temperature"))
    )
