"""Continuous parsing of a raw line feed into a typed table and a quarantine.

Each micro-batch is parsed once (the parsed frame is kept for the two
writes) and written to ``typed/batch=<id>`` and ``quarantine/batch=<id>``
with overwrite, so a batch replayed after a failure replaces its own output
and every line lands exactly once in exactly one of the two tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.functions.parsing import parse_people_lines, parse_sensor_lines
from rivulet.streaming.runner import replay

PARSERS = {
    "sensor": parse_sensor_lines,
    "people": parse_people_lines,
}


def ingest_batches(kind: str, out: str):
    """foreachBatch step that parses one micro-batch of lines of ``kind``."""
    parse = PARSERS[kind]

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = batch.persist()
        parsed = parse(lines, keep=("seq", "arrival_time"))
        parsed.good.write.mode("overwrite").parquet(f"{out}/typed/batch={batch_id}")
        parsed.bad.write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
        lines.unpersist()

    return process


def ingest_stream(stream: DataFrame, kind: str, out: str):
    """The ingest writer for a stream of ``seq, value, arrival_time`` lines."""
    return stream.writeStream.foreachBatch(ingest_batches(kind, out))


def ingest_lines(spark: SparkSession, lines: DataFrame, kind: str, chunks: int = 3) -> DataFrame:
    """Backfill the ingest job from a table of lines; returns the typed table."""
    base = replay(spark, lines, "seq", lambda s, out: ingest_stream(s, kind, out), f"ingest_{kind}", chunks)
    return spark.read.parquet(f"{base}/out/typed").drop("batch")


def quarantine_of(spark: SparkSession, run: str) -> DataFrame:
    """The quarantine table of an ingest run folder."""
    return spark.read.parquet(f"{run}/out/quarantine").drop("batch")
