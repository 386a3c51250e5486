"""Message-log records: reading a topic live, or an archive of its frames.

A topic archive holds what a log reader frames: ``topic, partition, offset,
timestamp, timestampType, key, value``. (topic, partition, offset) is a
record's identity; an archive may hold a record more than once when a reader
restarted and read a range again.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import utf8_text
from rivulet.operators.dedup import distinct_records

IDENTITY = ("topic", "partition", "offset")


def read_topic_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    group_prefix: str,
    starting: str | Mapping[int, int] = "earliest",
    starting_timestamp_ms: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """A live topic as a streaming frame (needs the Kafka connector on the classpath).

    ``starting`` is ``"earliest"``, ``"latest"`` or a mapping partition ->
    offset; ``starting_timestamp_ms`` starts every partition at its first
    record at or after that time instead. The start applies to a new query
    only; a restarted one resumes from its checkpoint.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("groupIdPrefix", group_prefix)
    )
    if starting_timestamp_ms is not None:
        reader = reader.option("startingTimestamp", str(int(starting_timestamp_ms)))
    elif isinstance(starting, Mapping):
        offsets = {topic: {str(int(p)): int(o) for p, o in starting.items()}}
        reader = reader.option("startingOffsets", json.dumps(offsets))
    else:
        reader = reader.option("startingOffsets", starting)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def topic_records(archive: DataFrame, topic: str | None = None) -> DataFrame:
    """One row per record identity, optionally of one topic."""
    if topic is not None:
        archive = archive.where(F.col("topic") == F.lit(topic))
    return distinct_records(archive, IDENTITY)


def decoded(records: DataFrame) -> DataFrame:
    """Add ``value_text``: the value as UTF-8, each invalid byte replaced by U+FFFD."""
    return records.withColumn("value_text", utf8_text(F.col("value")))


def from_start(
    archive: DataFrame,
    topic: str,
    start: str | int | Mapping[int, int] = "earliest",
) -> DataFrame:
    """Records of ``topic`` a reader starting at ``start`` would see.

    ``"earliest"``: every record. ``"latest"``: none, since nothing arrives
    later. An int: a timestamp in epoch ms; per partition, every record from
    the first offset whose timestamp is at or after it, later records with
    smaller timestamps included. A mapping partition -> offset: records at or
    after the offset in the listed partitions only.
    """
    recs = topic_records(archive, topic)
    if start == "earliest":
        return recs
    if start == "latest":
        return recs.where(F.lit(False))
    if isinstance(start, Mapping):
        if not start:
            return recs.where(F.lit(False))
        cond = None
        for p, off in start.items():
            c = (F.col("partition") == F.lit(int(p))) & (F.col("offset") >= F.lit(int(off)))
            cond = c if cond is None else cond | c
        return recs.where(cond)
    ts_ms = int(start)
    firsts = (
        recs.where(F.unix_millis(F.col("timestamp")) >= F.lit(ts_ms))
        .groupBy("partition")
        .agg(F.min("offset").alias("_from"))
    )
    # One row per topic partition: bounded by the topic's partition count, so
    # it is broadcast rather than shuffling every record by partition.
    out = recs.join(F.broadcast(firsts), on="partition", how="inner")
    return out.where(F.col("offset") >= F.col("_from")).select(*recs.columns)
