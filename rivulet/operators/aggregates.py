"""Running aggregates that emit one row per input row.

A keyed stream job that sums a field emits the updated sum for every record,
not one final row per key. These functions give that output on a table, in an
explicit arrival order, with the skew-safe scans of ``rivulet.operators.scan``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.scan import DEFAULT_BLOCK_SPAN, keyed_scan


def floor_int(score: Column) -> Column:
    """A double rounded down to a long; null for null, NaN and infinities."""
    finite = score.isNotNull() & ~F.isnan(score) & (F.abs(score) != F.lit(float("inf")))
    return F.when(finite, F.floor(score).cast("long"))


def keyed_running_sum(
    df: DataFrame,
    key: str = "id",
    order: str = "seq",
    value: str = "score",
    first_of_key: tuple[str, ...] = ("name",),
    out: str = "score_sum",
    block_span: int = DEFAULT_BLOCK_SPAN,
) -> DataFrame:
    """Running sum of ``value`` per key, other fields taken from the key's first row.

    The sum skips nulls, is null until a value is seen and NaN once a NaN is
    included. Output: ``order, key, first_of_key..., out``.
    """
    scanned = keyed_scan(
        df.select(order, key, value, *first_of_key),
        [key],
        [order],
        running={out: ("sum", F.col(value))},
        first={f"_first_{c}": F.col(c) for c in first_of_key},
        block_span=block_span,
    )
    return scanned.select(
        order, key, *[F.col(f"_first_{c}").alias(c) for c in first_of_key], out
    )


def global_running_sum(
    df: DataFrame,
    order: str = "seq",
    value: Column | None = None,
    out: str = "running_sum",
    block_span: int | None = None,
) -> DataFrame:
    """Running sum over the whole table in ``order``, one row per input row.

    Runs by blocks of ``order``: each block sums its rows, and a scan over the
    per-block totals (one row per block) carries the offset into each block.
    """
    value = F.col("b") if value is None else value
    rows = df.select(order, value.alias("_v"))
    scanned = keyed_scan(rows, [], [order], running={out: ("sum", F.col("_v"))}, block_span=block_span)
    return scanned.select(order, out)


def running_reduce_concat(
    df: DataFrame,
    key: str = "a",
    order: str = "seq",
    value: str = "b",
    text_prefix: str = "hello",
    block_span: int = DEFAULT_BLOCK_SPAN,
) -> DataFrame:
    """Fold rows per key with a reducer that concatenates key text and sums values.

    Every intermediate result is emitted. The key text of every row of a key
    is the same (``text_prefix`` followed by the key), so the concatenation
    after n rows is that text repeated n times; it is returned as
    ``key_text`` and ``repeats`` rather than spelled out, which keeps the
    output linear in the input instead of quadratic per key.
    Output: ``order, key, key_text, repeats, value_sum``.
    """
    rows = df.select(order, key, value)
    scanned = keyed_scan(
        rows,
        [key],
        [order],
        running={"repeats": ("count", F.lit(1)), "value_sum": ("sum", F.col(value))},
        block_span=block_span,
    )
    return scanned.select(
        order,
        key,
        F.concat(F.lit(text_prefix), F.col(key).cast("string")).alias("key_text"),
        "repeats",
        "value_sum",
    )


def spelled_concat(key_text: Column, repeats: Column) -> Column:
    """The concatenated key text itself, for callers that need it spelled out."""
    return F.repeat(key_text, repeats.cast("int"))
