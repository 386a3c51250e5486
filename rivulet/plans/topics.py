"""Queries over a message-log archive: decoding, start positions, relays."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.parsing import Parsed, parse_people_message, parse_sensor_lines
from rivulet.functions.text import parse_long
from rivulet.operators import windows
from rivulet.sinks.quarantine import quarantined, stored
from rivulet.sources import offsets, topics
from rivulet.sources.tables import read_table

SENSOR_TOPIC = "sensor-source"
PEOPLE_TOPIC = "people-source"


def archive(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_records")


def sensor_records(archive_df: DataFrame, topic: str = SENSOR_TOPIC) -> Parsed:
    """Typed readings of a sensor topic, one per record identity, and the quarantine.

    Good rows: ``partition, offset, timestamp, id, ts_ms, temperature``.
    Records with a null value or an unparsable line are quarantined.
    """
    recs = topics.decoded(topics.topic_records(archive_df, topic))
    parsed = parse_sensor_lines(
        recs.where(F.col("value_text").isNotNull()),
        value="value_text",
        keep=("partition", "offset", "timestamp"),
    )
    good = parsed.good.select("partition", "offset", "timestamp", "id", "ts_ms", "temperature")
    nulls = recs.where(F.col("value_text").isNull()).select(
        "partition", "offset", "timestamp", "value_text"
    )
    return Parsed(good, parsed.bad.unionByName(nulls))


def kafka_sensor_readings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Sensor topic decoded into a typed table, one reading per record identity, with a quarantine beside it."""
    return stored(sensor_records(archive(spark, folder)), "sensor-readings", out)


def people_records(archive_df: DataFrame, topic: str = PEOPLE_TOPIC) -> Parsed:
    """Typed people of a topic, one per record identity, and the records that can't be decoded, with their raw bytes."""
    recs = topics.decoded(topics.topic_records(archive_df, topic))
    parsed = parse_people_message(recs, keep=("partition", "offset", "timestamp", "value"))
    return Parsed(parsed.good.drop("timestamp", "value"), parsed.bad.select("partition", "offset", "timestamp", "value"))


def kafka_people_decode(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Decoded ``People(id,name,score)`` messages, one per record identity; the others are quarantined."""
    return quarantined(people_records(archive(spark, folder)), "people-messages", out)


def kafka_sensor_window_max(spark: SparkSession, folder: str, size_ms: int = 8000, out: str | None = None) -> DataFrame:
    """Maximum temperature per sensor per event-time window over the decoded topic."""
    good = quarantined(sensor_records(archive(spark, folder)), "topic-windows", out)
    return windows.window_max(good, "id", "ts_ms", "temperature", size_ms)


# The start time the archive query is run with: 4 May 2023, 00:00 UTC.
DEFAULT_START = datetime(2023, 5, 4, tzinfo=timezone.utc)


def kafka_start_offsets(
    spark: SparkSession, folder: str, topic: str = SENSOR_TOPIC, start=None
) -> DataFrame:
    """Records of a topic from a start position (default: a timestamp)."""
    if start is None:
        start = int(DEFAULT_START.timestamp() * 1000)
    recs = topics.from_start(archive(spark, folder), topic, start)
    return recs.select("topic", "partition", "offset", "timestamp", "value")


def kafka_consume(spark: SparkSession, folder: str, topic: str = SENSOR_TOPIC) -> DataFrame:
    """Each record of a topic once, with its value as text."""
    recs = topics.decoded(topics.topic_records(archive(spark, folder), topic))
    return recs.select("topic", "partition", "offset", "timestamp", "value_text")


def relay_frame(archive_df: DataFrame, topic: str = SENSOR_TOPIC, sink_topic: str = "sink-topic") -> Parsed:
    """Records to relay unchanged, with event time from the second comma field.

    Good rows: ``topic, source_partition, source_offset, value, event_ms``; a
    record without a readable event time is quarantined.
    """
    recs = topics.decoded(topics.topic_records(archive_df, topic))
    event_ms = parse_long(F.get(F.split(F.col("value_text"), ",", -1), 1))
    framed = recs.select(
        F.lit(sink_topic).alias("topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        "value",
        event_ms.alias("event_ms"),
    )
    ok = F.col("value").isNotNull() & F.col("event_ms").isNotNull()
    return Parsed(framed.where(ok), framed.where(~ok))


def kafka_relay(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor-topic records as published once each to the sink topic."""
    return relay_frame(archive(spark, folder)).good


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Readings from the typed table, the parsed lines and the decoded topic, merged."""
    from rivulet.operators.routing import union_tagged

    cols = ["id", "ts_ms", "temperature"]
    return union_tagged(
        {
            "readings": read_table(spark, folder, "sensor_readings"),
            "lines": parse_sensor_lines(read_table(spark, folder, "sensor_lines")).good,
            "topic": sensor_records(archive(spark, folder)).good,
        },
        cols,
    )


def kafka_sensor_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor-topic records that cannot be read as a reading: null values and bad lines."""
    return sensor_records(archive(spark, folder)).bad.select("partition", "offset", "timestamp", "value_text")


def kafka_people_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """People-topic records that cannot be decoded, with their raw bytes, one per record identity."""
    return people_records(archive(spark, folder)).bad


def topic_delivery_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """What each partition of the archive delivered, delivered again or lost."""
    return offsets.delivery_audit(archive(spark, folder))
