"""Which records of a topic were read, as ranges of offsets per partition.

A consumer that reads on without gaps needs one range per partition, however long
the topic is. Ranges tell which records of a new batch were read before, and what
is missing in an archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.scan import keyed_scan

PARTITION = ["topic", "partition"]
#: Offsets that are looked at together for gaps.
STRETCH = 4096


def offset_ranges(records: DataFrame) -> DataFrame:
    """The offsets of some records as ranges ``topic, partition, first, last``: one for each stretch without a gap, else one per offset."""
    stretch = F.floor(F.col("offset") / STRETCH).alias("stretch")
    found = records.groupBy(*PARTITION, stretch).agg(
        F.min("offset").alias("first"), F.max("offset").alias("last"), F.collect_set("offset").alias("offsets"))
    whole = F.size("offsets") == F.col("last") - F.col("first") + 1
    single = F.transform("offsets", lambda x: F.struct(x.alias("first"), x.alias("last")))
    return found.select(*PARTITION, F.inline(F.when(whole, F.array(F.struct("first", "last"))).otherwise(single)))


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """The same offsets in as few ranges as possible; ranges that overlap or touch become one."""
    longest = ranges.groupBy(*PARTITION, "first").agg(F.max("last").alias("last"))
    w = Window.partitionBy(*PARTITION).orderBy("first")
    reach = F.max("last").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = longest.withColumn("starts", F.coalesce(F.col("first") > reach + 1, F.lit(True)).cast("long"))
    runs = starts.withColumn("run", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return runs.groupBy(*PARTITION, "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def unread(records: DataFrame, read: DataFrame) -> DataFrame:
    """Records whose offset lies in none of the merged ranges ``read``.

    Most records of a new batch lie behind all that was read; they are passed on by
    the last offset of their partition, which is one row per partition. Only the
    others are compared with the ranges.
    """
    ends = read.groupBy(*PARTITION).agg(F.max("last").alias("_end"))
    known = records.join(F.broadcast(ends), PARTITION, "left")
    new = F.coalesce(F.col("offset") > F.col("_end"), F.lit(True))
    behind = known.where(~new).withColumn("_kind", F.lit(1))
    ranges = read.select(*PARTITION, F.col("first").alias("offset"), F.col("last").alias("_last"), F.lit(0).alias("_kind"))
    compared = keyed_scan(behind.unionByName(ranges, allowMissingColumns=True), PARTITION, ["offset", "_kind"], running={"_reach": ("max", F.col("_last"))})
    missed = compared.where((F.col("_kind") == 1) & F.coalesce(F.col("_reach") < F.col("offset"), F.lit(True)))
    return known.where(new).select(*records.columns).unionByName(missed.select(*records.columns))


def delivery_audit(archive: DataFrame) -> DataFrame:
    """Per partition: its first and last offset, and how many records were read, read again or are missing between them."""
    counted = archive.groupBy(*PARTITION).agg(F.count("*").alias("_rows"))
    ranges = merged_ranges(offset_ranges(archive)).groupBy(*PARTITION).agg(
        F.min("first").alias("first_offset"), F.max("last").alias("last_offset"), F.sum(F.col("last") - F.col("first") + 1).alias("records"))
    return ranges.join(counted, PARTITION).select(
        *PARTITION, "first_offset", "last_offset", "records", (F.col("_rows") - F.col("records")).alias("repeats"),
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"))
