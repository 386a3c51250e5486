"""Removing redelivered records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_arrival(df: DataFrame, identity: Sequence[str], order: str = "seq") -> DataFrame:
    """One row per identity: the row with the smallest ``order``, columns unchanged.

    Identity columns compare with null equal to null and NaN equal to NaN.
    The pick is a ``min`` of a struct led by ``order``, a combinable aggregate,
    so a reading delivered many times is reduced on each task before the
    shuffle. The original columns are carried in the struct, so values such
    as -0.0 come back exactly as they arrived.
    """
    cols = df.columns
    rest = [c for c in cols if c != order]
    picked = df.groupBy(*identity).agg(F.min(F.struct(order, *rest)).alias("_first"))
    return picked.select(*[F.col(f"_first.{c}").alias(c) for c in cols])


def distinct_records(df: DataFrame, identity: Sequence[str]) -> DataFrame:
    """One row per identity for inputs whose rows with equal identity are copies."""
    return df.dropDuplicates(list(identity))
