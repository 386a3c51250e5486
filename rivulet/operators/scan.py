"""Ordered per-key scans that stay parallel when one key is hot.

Running sums, running counts, "previous reading" and "first record" all follow
an order within a key. The direct Spark form, a window partitioned by the key,
sends every row of a key to one task; when one sensor or one word carries a
third of the data that task holds a third of the data.

Here the order column is cut into blocks of ``block_span`` consecutive order
values. The window runs per (key, block), so a hot key is spread over as many
tasks as it has blocks. A second, much smaller pass aggregates each
(key, block) to one row, scans those rows per key to find what earlier blocks
carry into each block, and joins that back on (key, block) -- the same columns
the first window is already partitioned by, so the big side is not shuffled
again.

Blocks are dealt over as many partitions as the rows fill (``task_count``), so
that a task sorts about as many rows of a large table as of a small one.

The block table has one row per (key, block) that holds rows, so its size is
at most the row count and, for a hot key, the number of its blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of one block, in units of the first order column. Large enough that
# the (key, block) table stays far smaller than the input when keys are many,
# small enough that one block of one key fits a task.
DEFAULT_BLOCK_SPAN = 1 << 24

# Width used when the whole table is one group. Its carry table has one row
# per block however many keys there are, so blocks can be finer, and they are
# what gives the scan its parallelism.
GLOBAL_BLOCK_SPAN = 1 << 20

# Rows that one task of a scan sorts and holds, about.
ROWS_PER_TASK = 1 << 19

_BLK = "_scan_block"

_RUNNING = ("sum", "count", "max", "min")


def task_count(df: DataFrame, rows: int | None = None) -> int:
    """Partitions for a scan of ``df``: one per ``ROWS_PER_TASK`` rows, and enough for every core.

    This counts the rows, unless their number is given as ``rows``. A stated number of partitions is kept, whereas adaptive
    execution would merge others until there are about as many as cores.
    """
    rows = df.count() if rows is None else rows
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def _block_of(col: Column, span: int) -> Column:
    # Never null, so a join on it infers no extra filter that would keep the
    # two uses of the same shuffle from being reused.
    return F.coalesce(F.floor(col / F.lit(span)).cast("long"), F.lit(-1))


def _agg(fn: str, col: Column) -> Column:
    if fn == "sum":
        return F.sum(col)
    if fn == "count":
        return F.count(col)
    if fn == "max":
        return F.max(col)
    if fn == "min":
        return F.min(col)
    raise ValueError(f"unknown running aggregate {fn!r}")


def _merge(fn: str, carried: Column, local: Column) -> Column:
    if fn == "sum":
        return (
            F.when(carried.isNull(), local)
            .when(local.isNull(), carried)
            .otherwise(carried + local)
        )
    if fn == "count":
        return F.coalesce(carried, F.lit(0)) + local
    if fn == "max":
        return F.greatest(carried, local)
    return F.least(carried, local)


def keyed_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    running: dict[str, tuple[str, Column]] | None = None,
    previous: dict[str, Column] | None = None,
    first: dict[str, Column] | None = None,
    exclusive: Sequence[str] = (),
    block_span: int | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add ordered per-key columns to ``df``.

    keys      grouping columns (may be empty: the whole table is one group);
              they must not be null.
    order     columns giving a total order within a key; the first one must
              be integral and is the one cut into blocks.
    running   name -> (fn, expr): running ``sum``/``count``/``max``/``min`` of
              ``expr`` over the key's rows up to this row. Null handling is
              Spark's: nulls are skipped, a sum of nothing is null.
    exclusive names from ``running`` that should cover earlier rows only.
    block_span width of a block of the first order column; by default
              ``DEFAULT_BLOCK_SPAN`` with keys and ``GLOBAL_BLOCK_SPAN`` without.
    tasks     number of partitions to scan in; by default ``task_count(df)``.
    previous  name -> expr: ``expr`` on the key's previous row (null on the
              first row); ``_has_prev_<name>`` tells the two nulls apart.
    first     name -> expr: ``expr`` on the key's first row, null included.
    """
    if block_span is None:
        block_span = DEFAULT_BLOCK_SPAN if keys else GLOBAL_BLOCK_SPAN
    running = dict(running or {})
    previous = dict(previous or {})
    first = dict(first or {})
    keys = list(keys)
    order = list(order)
    # A single order column is used as is, which keeps max_by/min_by in a hash
    # aggregate; several are compared as a struct.
    ordering = F.col(order[0]) if len(order) == 1 else F.struct(*[F.col(c) for c in order])

    part = [*keys, _BLK]
    rows = df.withColumn(_BLK, _block_of(F.col(order[0]), block_span))
    data = rows.repartition(tasks or task_count(df), *part)
    w_rows = Window.partitionBy(*part).orderBy(*order)

    local_cols: dict[str, Column] = {}
    for name, (fn, expr) in running.items():
        if fn not in _RUNNING:
            raise ValueError(f"unknown running aggregate {fn!r}")
        upto = -1 if name in exclusive else Window.currentRow
        frame = w_rows.rowsBetween(Window.unboundedPreceding, upto)
        local_cols[f"_l_{name}"] = _agg(fn, expr).over(frame)
    for name, expr in previous.items():
        local_cols[f"_l_{name}"] = F.lag(expr, 1).over(w_rows)
    if previous:
        local_cols["_l_first_in_block"] = F.row_number().over(w_rows) == 1
    data = data.withColumns(local_cols) if local_cols else data

    block_aggs: list[Column] = []
    for name, (fn, expr) in running.items():
        block_aggs.append(_agg(fn, expr).alias(f"_t_{name}"))
    for name, expr in previous.items():
        block_aggs.append(F.max_by(expr, ordering).alias(f"_t_{name}"))
    for name, expr in first.items():
        block_aggs.append(F.min_by(expr, ordering).alias(f"_t_{name}"))
    # From the rows as they come, so that each task combines its own before the shuffle.
    blocks = rows.groupBy(*part).agg(*block_aggs)

    w_blocks = Window.partitionBy(*keys).orderBy(_BLK) if keys else Window.orderBy(_BLK)
    earlier = w_blocks.rowsBetween(Window.unboundedPreceding, -1)
    whole = w_blocks.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry_cols = [F.col(c) for c in part]
    for name, (fn, _) in running.items():
        combine = "sum" if fn == "count" else fn
        carry_cols.append(_agg(combine, F.col(f"_t_{name}")).over(earlier).alias(f"_c_{name}"))
    for name in previous:
        carry_cols.append(F.lag(F.col(f"_t_{name}"), 1).over(w_blocks).alias(f"_c_{name}"))
        carry_cols.append(
            F.lag(F.col(_BLK), 1).over(w_blocks).isNotNull().alias(f"_ch_{name}")
        )
    for name in first:
        carry_cols.append(F.first(F.col(f"_t_{name}")).over(whole).alias(f"_c_{name}"))
    carry = blocks.select(*carry_cols)

    out = data.join(carry, on=part, how="inner")
    final: dict[str, Column] = {}
    for name, (fn, _) in running.items():
        final[name] = _merge(fn, F.col(f"_c_{name}"), F.col(f"_l_{name}"))
    for name in previous:
        first_row = F.col("_l_first_in_block")
        final[name] = F.when(first_row, F.col(f"_c_{name}")).otherwise(F.col(f"_l_{name}"))
        final[f"_has_prev_{name}"] = F.when(first_row, F.col(f"_ch_{name}")).otherwise(F.lit(True))
    for name in first:
        final[name] = F.col(f"_c_{name}")
    out = out.withColumns(final)
    helper = [c for c in out.columns if c.startswith(("_l_", "_c_", "_ch_")) or c == _BLK]
    return out.drop(*helper)
