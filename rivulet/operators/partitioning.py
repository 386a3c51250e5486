"""Explicit row layouts across partitions.

Each function returns the rows unchanged plus ``part``, the partition the row
was placed in, read back with ``spark_partition_id()``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import jvm_string_hash


def _tag(df: DataFrame) -> DataFrame:
    return df.withColumn("part", F.spark_partition_id())


def by_key(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Hash layout: rows with equal keys share a partition."""
    return _tag(df.repartition(n, *keys))


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Round-robin layout: partition sizes differ by at most one per source task."""
    return _tag(df.repartition(n))


def rescale(df: DataFrame, n: int | None = None) -> DataFrame:
    """Neighbour layout: each source partition deals its rows in turn to its own stretch of targets.

    With S source partitions, partition i owns the targets from i*n/S up to
    (i+1)*n/S; where that stretch is empty, neighbours share a target. The rule
    is the same for growing and shrinking. ``n`` defaults to 2*S.
    """
    sources = df.rdd.getNumPartitions()
    n = n or max(1, 2 * sources)
    source, nth = F.spark_partition_id().cast("long"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    first = F.floor(source * n / sources)
    width = F.greatest(F.floor((source + 1) * n / sources) - first, F.lit(1))
    placed = df.withColumn("_target", (first + F.pmod(nth, width)).cast("int"))
    return _tag(placed.repartitionById(n, "_target").drop("_target"))


def shuffle(df: DataFrame, n: int, order: str = "seq", seed: int = 42) -> DataFrame:
    """Random layout that is the same on every retry: a seeded hash of ``order``."""
    target = F.pmod(F.xxhash64(F.col(order), F.lit(seed)), F.lit(n)).cast("int")
    return _tag(df.repartitionById(n, target))


def custom(df: DataFrame, n: int, partition_of: Column) -> DataFrame:
    """Place each row in the partition a user expression names (taken modulo n)."""
    return _tag(df.repartitionById(n, F.pmod(partition_of, F.lit(n)).cast("int")))


def string_hash_partition(value: Column, n: int) -> Column:
    """The JVM string hash of ``value`` modulo n, taken non-negative."""
    return F.pmod(jvm_string_hash(value).cast("long"), F.lit(n)).cast("int")
