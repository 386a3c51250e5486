"""Explicit partition layouts applied to the raw sensor lines and the people stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import partitioning
from rivulet.sources.tables import read_table


def partition_by_key(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    """People rows laid out so all rows of an id share a partition."""
    rows = read_table(spark, folder, "people_events").select("seq", "id")
    return partitioning.by_key(rows, n, "id").select("seq", "id", "part")


def partition_custom_hash(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    """Raw lines placed by the JVM string hash of the line modulo ``n``."""
    rows = read_table(spark, folder, "sensor_lines").select("seq", "value")
    target = partitioning.string_hash_partition(F.col("value"), n)
    return partitioning.custom(rows, n, target).select("seq", "part")


def partition_rebalance(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    """Raw lines spread round robin."""
    rows = read_table(spark, folder, "sensor_lines").select("seq", "value")
    return partitioning.rebalance(rows, n).select("seq", "part")


def partition_rescale(spark: SparkSession, folder: str, n: int | None = None) -> DataFrame:
    """Raw lines dealt among neighbouring partitions, twice as many as the input has by default."""
    rows = read_table(spark, folder, "sensor_lines").select("seq", "value")
    return partitioning.rescale(rows, n).select("seq", "part")


def partition_shuffle(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    """Raw lines sent to seeded random partitions."""
    rows = read_table(spark, folder, "sensor_lines").select("seq", "value")
    return partitioning.shuffle(rows, n).select("seq", "part")
