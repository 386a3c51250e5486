"""Jobs that watch a live sensor feed: silent sensors, outages, and one log of all events.

Each ``..._writer`` function takes any stream of lines with a ``value`` column and
returns an unstarted writer; ``rivulet.streaming.runner.start_live`` starts it and
saves state and position every 60 seconds. Lines without ``seq`` or
``arrival_time`` get both as they come in. The functions of (spark, folder) run
the same writers over an archived feed, with stops and restarts between its parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rivulet.functions.parsing import parse_sensor_lines
from rivulet.operators.scan import keyed_scan
from rivulet.sources.tables import read_table
from rivulet.streaming.batches import _write_batch
from rivulet.streaming.buckets import BucketTable
from rivulet.streaming.process import Key, KeyedFunction, first_at, process_batches
from rivulet.streaming.runner import replay

CHUNKS = 3
#: Lines that one micro-batch of a live feed can number before it would meet the next one's numbers.
BATCH_LINES = 1 << 40


def numbered(lines: DataFrame, batch_id: int) -> DataFrame:
    """Lines of a micro-batch with ``seq`` and ``arrival_time``, which a bare line source lacks."""
    if "arrival_time" not in lines.columns:
        lines = lines.withColumn("arrival_time", F.current_timestamp())
    if "seq" not in lines.columns:
        lines = lines.withColumn("seq", F.when(F.col("value").isNotNull(), F.monotonically_increasing_id() + batch_id * BATCH_LINES))
    return lines.select("seq", "arrival_time", "value")


def sensor_batches(out: str, step: Callable[[DataFrame, DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """foreachBatch step that reads and parses a micro-batch once, for the quarantine and for ``step(readings, bad, batch_id)``.

    ``readings`` has all lines; those that aren't readings have a null id.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = numbered(batch, batch_id).persist()
        good, bad = parse_sensor_lines(lines.where("value is not null"), keep=("seq", "arrival_time"))
        good, bad = good.persist(), bad.persist()
        _write_batch(bad, f"{out}/quarantine", batch_id)
        others = bad.select("seq", "arrival_time").unionByName(lines.where("value is null").select("seq", "arrival_time"))
        step(good.unionByName(others, allowMissingColumns=True), bad, batch_id)
        for frame in (good, bad, lines):
            frame.unpersist()

    return process


class SilentRise(KeyedFunction):
    """Reports a sensor whose temperature rose and did not fall for ``delay_ms``; then the next rise counts again."""

    output = "id string, alert_ms long"

    def __init__(self, delay_ms: int = 5000):
        self.delay_ms = delay_ms

    def on_row(self, key: Key, row: dict[str, Any]) -> Iterator[tuple]:
        last, value = 0.0 if key.state is None else key.state, row["temperature"]
        if value > last and not key.timers:
            key.set_timer(key.now + self.delay_ms)
        elif value < last or last == 0.0:
            key.clear_timers()
        key.state = value
        yield from ()

    def on_timer(self, key: Key, at: int) -> Iterator[tuple]:
        yield key.name, at


class Outage(KeyedFunction):
    """Reports a sensor that sent nothing for ``silence_ms``, and again when it is back."""

    output = "id string, last_seq long, silent_from_ms long, back_seq long, back_ms long"

    def __init__(self, silence_ms: int = 6 * 3600 * 1000):
        self.silence_ms = silence_ms

    def on_row(self, key: Key, row: dict[str, Any]) -> Iterator[tuple]:
        if key.state and key.state["silent"]:
            yield key.name, key.state["seq"], key.state["ms"], row["seq"], key.now
        key.state = {"seq": row["seq"], "ms": key.now, "silent": False}
        key.clear_timers()
        key.set_timer(key.now + self.silence_ms)

    def on_timer(self, key: Key, at: int) -> Iterator[tuple]:
        key.state = key.state | {"silent": True}
        yield key.name, key.state["seq"], key.state["ms"], None, None


def keyed_writer(stream: DataFrame, out: str, function: KeyedFunction,
                 emit: Callable[[DataFrame, DataFrame, int], None] | None = None) -> DataStreamWriter:
    """Run any keyed function over the readings of a line feed; what it emits goes to ``out/result``."""
    write = emit or (lambda rows, clock, batch_id: _write_batch(rows, f"{out}/result", batch_id))
    step = process_batches(function, ["ts_ms", "temperature"], write, f"{out}/state")
    return stream.writeStream.foreachBatch(sensor_batches(out, lambda rows, bad, batch_id: step(rows, batch_id)))


def silent_alert_writer(stream: DataFrame, out: str, delay_ms: int = 5000) -> DataStreamWriter:
    """Alerts for sensors whose temperature rose and did not fall for ``delay_ms``, with the line that made each fire."""

    def emit(rows: DataFrame, clock: DataFrame, batch_id: int) -> None:
        _write_batch(first_at(rows, "alert_ms", clock).withColumnRenamed("reached_seq", "fired_seq"), f"{out}/result", batch_id)

    return keyed_writer(stream, out, SilentRise(delay_ms), emit)


def silent_sensor_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rise alerts by the clock of the whole feed, so that a sensor that has gone silent alerts too."""
    lines = read_table(spark, folder, "sensor_lines")
    base = replay(spark, lines, "seq", silent_alert_writer, "silent_sensor_alert_job", CHUNKS, close_with_time="arrival_time")
    return spark.read.parquet(f"{base}/out/result").drop("batch")


def sensor_outage_job(spark: SparkSession, folder: str, silence_ms: int = 6 * 3600 * 1000) -> DataFrame:
    """Silences of at least ``silence_ms`` per sensor, with the reading that ended each, if any."""
    lines = read_table(spark, folder, "sensor_lines")
    base = replay(spark, lines, "seq", lambda stream, out: keyed_writer(stream, out, Outage(silence_ms)), "sensor_outage_job", CHUNKS)
    found = spark.read.parquet(f"{base}/out/result")
    return found.groupBy("id", "last_seq", "silent_from_ms").agg(F.max("back_seq").alias("back_seq"), F.max("back_ms").alias("back_ms"))


def monitor_writer(stream: DataFrame, out: str, cold_below: float = 30.0, jump: float = 10.0) -> DataStreamWriter:
    """One log of bad lines, cold readings and jumps, from a single read of the feed.

    The last temperature of each sensor is kept in buckets, so a batch rewrites only
    those of the sensors that it holds.
    """
    last = BucketTable(f"{out}/state/last", ["id"], "id string, temperature double")

    def step(rows: DataFrame, bad: DataFrame, batch_id: int) -> None:
        rows = rows.where("id is not null").select("seq", "id", "temperature")
        prior = last.read(rows.sparkSession, batch_id).join(rows.select("id").distinct(), "id", "left_semi")
        first = rows.agg(F.min("seq")).first()[0] or 0
        both = rows.unionByName(prior.withColumn("seq", F.lit(first - 1).cast("long")))
        compared = keyed_scan(both, ["id"], ["seq"], previous={"prev_temperature": F.col("temperature")}).where(F.col("seq") >= first)
        compared = compared.select("seq", "id", "prev_temperature", "temperature").persist()
        difference = F.abs(F.col("temperature") - F.col("prev_temperature"))
        log = [
            bad.select("seq", F.lit("bad").alias("kind"), "value"),
            compared.where(F.col("temperature") < cold_below).select("seq", F.lit("cold").alias("kind"), "id", "temperature"),
            compared.where((difference > jump) & ~F.isnan(difference)).select("seq", F.lit("jump").alias("kind"), "id", "prev_temperature", "temperature"),
        ]
        events = log[2].unionByName(log[1], allowMissingColumns=True).unionByName(log[0], allowMissingColumns=True)
        _write_batch(events.select("seq", "kind", "id", "prev_temperature", "temperature", "value"), f"{out}/result", batch_id)
        last.write(compared.groupBy("id").agg(F.max_by("temperature", "seq").alias("temperature")), batch_id)
        compared.unpersist()

    return stream.writeStream.foreachBatch(sensor_batches(out, step))


def sensor_monitor_job(spark: SparkSession, folder: str) -> DataFrame:
    """The event log of the archived sensor feed."""
    lines = read_table(spark, folder, "sensor_lines")
    base = replay(spark, lines, "seq", monitor_writer, "sensor_monitor_job", CHUNKS)
    return spark.read.parquet(f"{base}/out/result").drop("batch")
