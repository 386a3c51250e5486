"""Reduction of groups by a function that the caller supplies.

The function merges two records of a group into one. It gets many pairs at once:
two record batches of equal length, whose rows with the same number belong
together, so it can work on whole columns. Records are merged pairwise on each
task first, then among the tasks that share a number modulo ``STAGE``, and only
what is left of that meets in one place. So a group is never gathered whole,
even if it holds most rows of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.windows import with_tumbling_window

Columns = dict[str, object]
#: Merges the rows of two batches pair by pair; returns the columns of the merged records, as arrays.
Merge = Callable[[pa.RecordBatch, pa.RecordBatch], Columns]
#: Tasks whose partial results of one group meet before the last step, as a share: one in so many.
STAGE = 32
#: Partial results that a task holds before it passes them on.
HELD = 200_000


def pair_by_pair(merge: Callable[[dict, dict], dict]) -> Merge:
    """A function of two records, as dictionaries, in the form that ``reduce_groups`` takes; slower than one on columns."""

    def columns(left: pa.RecordBatch, right: pa.RecordBatch) -> Columns:
        merged = [merge(a, b) for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True)]
        return {f.name: pa.array([row[f.name] for row in merged], f.type) for f in left.schema}

    return columns


def _group_numbers(rows: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """A number per row, equal for rows with equal keys; null keys are equal."""
    numbers = np.zeros(rows.num_rows, np.int64)
    for key in keys:
        coded = rows.column(key).dictionary_encode(null_encoding="encode")
        numbers = np.unique(numbers * len(coded.dictionary) + coded.indices.to_numpy(), return_inverse=True)[1]
    return numbers


def fold(rows: pa.RecordBatch, keys: list[str], merge: Merge) -> pa.RecordBatch:
    """One row per group, merging neighbours pair by pair until none are left; groups keep the order of their first rows."""
    numbers = _group_numbers(rows, keys)
    order = np.argsort(numbers, kind="stable")
    numbers, rows = numbers[order], rows.take(pa.array(order))
    place = order
    values = [f.name for f in rows.schema if f.name not in keys]
    while (same := numbers[1:] == numbers[:-1]).any():
        starts = np.flatnonzero(np.r_[True, ~same])
        nth = np.arange(numbers.size) - np.repeat(starts, np.diff(np.r_[starts, numbers.size]))
        left = np.flatnonzero((nth % 2 == 0) & np.r_[same, False])
        merged = merge(*(rows.select(values).take(pa.array(side)) for side in (left, left + 1)))
        alone = np.flatnonzero((nth % 2 == 0) & ~np.r_[same, False])
        kept = rows.take(pa.array(np.r_[left, alone]))
        columns = []
        for field in rows.schema:
            column = kept.column(field.name)
            if field.name in values:
                column = pa.concat_arrays([pa.array(merged[field.name]).cast(field.type), column.slice(left.size)])
            columns.append(column)
        back = np.argsort(np.r_[left, alone])
        rows = pa.RecordBatch.from_arrays(columns, schema=rows.schema).take(pa.array(back))
        numbers, place = numbers[np.r_[left, alone]][back], place[np.r_[left, alone]][back]
    return rows.take(pa.array(np.argsort(place)))


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(parts).combine_chunks().to_batches()[0]


def _partly(keys: list[str], merge: Merge) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Merges what a task finds together; a group may come out more than once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if batch.num_rows:
                held = fold(_joined([held, batch]) if held else batch, keys, merge)
                if held.num_rows > HELD:
                    yield held
                    held = None
        if held:
            yield held

    return run


def _fully(keys: list[str], merge: Merge) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Merges rows that are sorted by key; only the last group of a batch waits for the next one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if batch.num_rows:
                found = fold(_joined([last, batch]) if last else batch, keys, merge)
                yield found.slice(0, found.num_rows - 1)
                last = found.slice(found.num_rows - 1)
        if last:
            yield last

    return run


def reduce_groups(df: DataFrame, keys: list[str], merge: Merge) -> DataFrame:
    """One row per different ``keys``, merged from all of its rows by ``merge``.

    The order of merging is open, so ``merge`` must not depend on it. A lone row
    stays as it is. The result has the columns of ``df``.
    """
    partly = df.mapInArrow(_partly(keys, merge), df.schema)
    stage = "_stage"
    met = partly.withColumn(stage, F.spark_partition_id() % STAGE).repartition(*keys, stage).drop(stage)
    met = met.mapInArrow(_partly(keys, merge), df.schema)
    return met.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_fully(keys, merge), df.schema)


def reduce_windows(df: DataFrame, key: str, time_ms: str, size_ms: int, merge: Merge) -> DataFrame:
    """One record per ``key`` and tumbling window of ``size_ms``, merged by ``merge`` from the other columns.

    Rows without a time are left out.
    """
    rows = with_tumbling_window(df.where(F.col(time_ms).isNotNull()), time_ms, size_ms).drop(time_ms)
    others = [c for c in df.columns if c not in (key, time_ms)]
    return reduce_groups(rows.select(key, "window_start_ms", "window_end_ms", *others), [key, "window_start_ms", "window_end_ms"], merge)
