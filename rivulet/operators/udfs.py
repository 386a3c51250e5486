"""Extension points for logic the built-in expressions cannot state.

``map_with_setup`` runs a user function over whole batches with per-task setup and
teardown (a connection, a model), ``emit_with`` runs one that emits any number of
records per row to outputs that it names, and ``filter_with`` in
``rivulet.operators.routing`` keeps rows by a vectorised predicate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType


def map_with_setup(
    df: DataFrame,
    fn: Callable[[pd.DataFrame, object, int], pd.DataFrame],
    schema: str,
    setup: Callable[[int], object] | None = None,
    teardown: Callable[[object], None] | None = None,
) -> DataFrame:
    """Apply ``fn(batch, resource, partition)`` to every Arrow batch of each task.

    ``setup(partition)`` makes the task's resource once; ``teardown`` releases
    it when the task ends, also on failure.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        resource = setup(part) if setup else None
        try:
            for batch in batches:
                yield fn(batch, resource, part)
        finally:
            if teardown:
                teardown(resource)

    return df.mapInPandas(run, schema)


class RowFunction:
    """A caller's function that takes one row and emits any number of records, each to an output that it names.

    Subclass it and give ``output``, the schema of its records. ``open`` and ``close``
    are called once per task, ``close`` also after a failure.
    """

    output: str

    def open(self, partition: int) -> None:
        pass

    def emit(self, row: dict[str, Any]) -> Iterable[tuple[str, tuple]]:
        """(output name, record) pairs for one row."""
        raise NotImplementedError

    def close(self) -> None:
        pass


def emit_with(df: DataFrame, function: RowFunction) -> DataFrame:
    """What ``function`` emits for the rows of ``df``: the name of the ``output``, then the record's columns."""
    schema = StructType([StructField("output", StringType(), False), *StructType.fromDDL(function.output)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function.open(TaskContext.get().partitionId())
        try:
            for batch in batches:
                records = [(name, *record) for row in batch.to_pylist() for name, record in function.emit(row)]
                columns = zip(*records, strict=True) if records else [[]] * len(arrow)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)
        finally:
            function.close()

    return df.mapInArrow(run, schema)
