"""Small inline inputs: values given in code, numbered by position."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def from_values(spark: SparkSession, values: Iterable[tuple], schema: str, order: str = "seq") -> DataFrame:
    """A frame of ``values`` with their 1-based position as ``order``."""
    rows = [(i + 1, *v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"{order} long, {schema}")
