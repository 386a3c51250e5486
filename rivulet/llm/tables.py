"""Intermediate tables that survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import run_folder


def written(frame: DataFrame, job: str) -> DataFrame:
    """Write ``frame`` below the shared checkpoint folder and read it back.

    This computes the frame once, cuts its lineage and gives the planner the
    table's true size. Every executor can read the files.
    """
    path = run_folder(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def split_common(totals: DataFrame, rows: str) -> tuple[DataFrame, DataFrame]:
    """Common and rare keys of a written table with one row per key, which counts in ``rows`` what has that key.

    A common key has at least one in 65,536 of all those rows, so common keys are
    at most 65,536 and may be broadcast. No rare key makes a large group.
    """
    total = totals.agg(F.sum(rows)).first()[0] or 0
    common = F.col(rows) >= total / 65_536
    return totals.where(common), totals.where(~common)


def mark_listed(rows: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """Add a column ``listed``, false only for rows whose long ``key`` is surely not in ``listed``.

    A one-hash Bloom filter of 2**22 bits: what is broadcast is at most 65,536
    words, however long the list is. Rows that are surely not listed can skip
    a join and its shuffle.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(1 << 22))
    bit = (slot % 64).cast("int")
    words = listed.groupBy(F.floor(slot / 64).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    found = rows.withColumn("word", F.floor(slot / 64)).join(F.broadcast(words), "word", "left")
    return found.withColumn("listed", F.coalesce(F.getbit("bits", bit) == 1, F.lit(False))).drop("word", "bits")
