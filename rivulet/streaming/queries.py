"""Streaming forms of the operators, each backfilled from a table.

Every function takes (spark, folder), streams the named table through the
job in arrival-order chunks -- stopping and restarting the job from its
checkpoint between chunks -- and returns the job's final output. The result
does not depend on where the chunks are cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import epoch_ms, split_words
from rivulet.operators.aggregates import floor_int
from rivulet.operators.tables import select_filter
from rivulet.sources.tables import read_table
from rivulet.streaming import batches, keyed, late
from rivulet.streaming.runner import replay

CHUNKS = 3


def _read(spark: SparkSession, base: str, sub: str = "out") -> DataFrame:
    """The stream's output; a stream that wrote no rows gives an empty table with its columns."""
    schema = spark.read.parquet(f"{base}/{sub}-columns").schema
    return spark.read.schema(schema).parquet(f"{base}/{sub}")


def _parquet_sink(df: DataFrame, out: str, mode: str = "append"):
    df.sparkSession.createDataFrame([], df.schema).write.mode("ignore").parquet(f"{out}-columns")
    return df.writeStream.outputMode(mode).format("parquet").option("path", out)


def _replay_keyed(spark: SparkSession, table: DataFrame, name: str, rows_of, step_of, chunks: int,
                  close_with_time: str | None = None) -> DataFrame:
    """Output of the keyed step ``step_of(emit, state)`` over the stream ``rows_of(source)``."""

    def build(stream: DataFrame, out: str):
        state = out.rsplit("/", 1)[0] + "/state"
        return rows_of(stream).writeStream.foreachBatch(step_of(batches.update_batches(out), state))

    base = replay(spark, table, "seq", build, name, chunks, close_with_time=close_with_time)
    return spark.read.parquet(f"{base}/out").drop("batch")


def stream_window_max_late_counts(spark: SparkSession, folder: str, size_ms: int = 8000, bound_ms: int = 1000) -> DataFrame:
    """Window maxima with counts of kept, dropped and out-of-order readings, corrected when a late reading is dropped."""

    def build(stream: DataFrame, out: str):
        return stream.writeStream.foreachBatch(late.late_count_batches(f"{out}/result", f"{out}/state", size_ms, bound_ms))

    base = replay(spark, read_table(spark, folder, "sensor_readings"), "seq", build, "stream_window_max_late_counts", CHUNKS,
                  close_with_time="arrival_time")
    return late.last_emitted(spark.read.parquet(f"{base}/out/result"))


def stream_table_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append stream of the people rows with a score above 80."""
    table = read_table(spark, folder, "people_events")
    base = replay(
        spark, table, "seq", lambda s, out: _parquet_sink(select_filter(s), out), "table_append", CHUNKS
    )
    return _read(spark, base)


def stream_jump_alert(spark: SparkSession, folder: str, threshold: float = 10.0) -> DataFrame:
    """Jump alerts with the previous reading kept as keyed state."""
    table = read_table(spark, folder, "sensor_readings")
    return _replay_keyed(spark, table, "stream_jump_alert", lambda s: s.select("seq", "id", "temperature"),
                         lambda emit, state: keyed.jump_alert_batches(emit, state, threshold), CHUNKS)


def _stream_rise(spark: SparkSession, folder: str, delay_ms: int, rearm: bool, name: str) -> DataFrame:
    table = read_table(spark, folder, "sensor_readings")
    return _replay_keyed(spark, table, name, lambda s: s.select("seq", "id", "ts_ms", "temperature", "arrival_time"),
                         lambda emit, state: keyed.rise_alert_batches(emit, state, delay_ms, rearm), CHUNKS,
                         close_with_time="arrival_time")


def stream_rise_alert_latched(spark: SparkSession, folder: str, delay_ms: int = 1000) -> DataFrame:
    """Latched rise alerts with per-key timers; silent keys fire at end of input."""
    return _stream_rise(spark, folder, delay_ms, False, "stream_rise_latched")


def stream_rise_alert_rearming(spark: SparkSession, folder: str, delay_ms: int = 5000) -> DataFrame:
    """Re-arming rise alerts with per-key timers; silent keys fire at end of input."""
    return _stream_rise(spark, folder, delay_ms, True, "stream_rise_rearming")


def _keyed_running_sum(spark: SparkSession, folder: str, name: str, chunks: int) -> DataFrame:
    table = read_table(spark, folder, "people_events")
    return _replay_keyed(spark, table, name, lambda s: s.select("seq", "id", "name", "score"), keyed.running_sum_batches, chunks)


def checkpoint_resume_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed running score sum run as an incremental job over several stops and restarts."""
    return _keyed_running_sum(spark, folder, "checkpoint_resume", CHUNKS)


def stream_people_count_retract(spark: SparkSession, folder: str) -> DataFrame:
    """Retract changelog of the per-id count of people rows above 80, as a stream."""
    table = read_table(spark, folder, "people_events")
    return _replay_keyed(spark, table, "stream_count_retract", lambda s: select_filter(s).select("seq", "id"),
                         keyed.retract_count_batches, CHUNKS)


def stream_readings_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """First arrival of each reading, with the seen readings kept in the state store."""
    table = read_table(spark, folder, "sensor_readings")
    holder: dict[str, str] = {}

    def build(stream: DataFrame, out: str):
        holder["out"] = out
        firsts = batches.first_arrivals(stream, ["id", "ts_ms", "temperature"], "seq")
        return firsts.writeStream.outputMode("update").foreachBatch(batches.new_first_arrivals(out))

    replay(spark, table, "seq", build, "stream_dedup", CHUNKS)
    return spark.read.parquet(holder["out"]).drop("batch")


def stream_sliding_max_count(
    spark: SparkSession, folder: str, size_ms: int = 5000, slide_ms: int = 3000
) -> DataFrame:
    """Running count per sensor chained into sliding-window maxima.

    Each micro-batch emits, per sensor, the largest running count per window
    among its rows; the output is the maximum of those partial maxima.
    """
    table = read_table(spark, folder, "sensor_readings")

    partials = _replay_keyed(
        spark, table, "stream_sliding_max", lambda s: s.select("seq", "id", epoch_ms(F.col("arrival_time")).alias("t")),
        lambda emit, state: keyed.sliding_count_batches(emit, state, size_ms, slide_ms), CHUNKS)
    return partials.groupBy("id", "window_start_ms", "window_end_ms").agg(F.max("max_count").alias("max_count"))


def stream_window_arrival_count(spark: SparkSession, folder: str, size_ms: int = 5000) -> DataFrame:
    """Readings per sensor per arrival-time window, each window appended once closed."""
    table = read_table(spark, folder, "sensor_readings")

    def build(stream: DataFrame, out: str):
        counted = (
            stream.withWatermark("arrival_time", "1 second")
            .groupBy("id", F.window("arrival_time", f"{size_ms} milliseconds"))
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select(
                "id",
                F.unix_millis(F.col("window.start")).alias("window_start_ms"),
                F.unix_millis(F.col("window.end")).alias("window_end_ms"),
                "cnt",
            )
        )
        return _parquet_sink(counted, out)

    base = replay(spark, table, "seq", build, "stream_arrival_count", CHUNKS, close_with_time="arrival_time")
    # The end-of-input record's own window has no key. Dropping it inside the
    # stream would let the optimizer push the filter into the scan, and the
    # record would never move the watermark.
    return _read(spark, base).where(F.col("id").isNotNull())


def stream_window_tumbling_max(
    spark: SparkSession, folder: str, size_ms: int = 8000, bound_ms: int = 1000
) -> DataFrame:
    """Window maximum under a per-row watermark, closed windows appended once."""
    table = read_table(spark, folder, "sensor_readings")
    holder: dict[str, str] = {}

    def build(stream: DataFrame, out: str):
        state = out.rsplit("/", 1)[0] + "/state"
        holder["out"] = out
        step = batches.watermark_window_batches(out, state, size_ms=size_ms, bound_ms=bound_ms)
        return stream.writeStream.foreachBatch(step)

    replay(spark, table, "seq", build, "stream_window_max", CHUNKS, close_with_time="arrival_time")
    return spark.read.parquet(holder["out"]).drop("batch")


def stream_running_sum_global(spark: SparkSession, folder: str) -> DataFrame:
    """Running sum of the rounded-down score over the whole stream, across restarts."""
    table = read_table(spark, folder, "people_events")
    holder: dict[str, str] = {}

    def build(stream: DataFrame, out: str):
        holder["out"] = out
        state = out.rsplit("/", 1)[0] + "/state"
        rows = stream.select("seq", floor_int(F.col("score")).alias("b"))
        return rows.writeStream.foreachBatch(batches.running_total_batches(out, state))

    replay(spark, table, "seq", build, "stream_running_sum", CHUNKS)
    return spark.read.parquet(holder["out"]).drop("batch")


def stream_wordcount_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Word totals kept in the state store; each micro-batch writes the words it changed."""
    table = read_table(spark, folder, "text_lines")
    holder: dict[str, str] = {}

    def build(stream: DataFrame, out: str):
        holder["out"] = out
        counts = (
            stream.select(F.explode(split_words(F.col("value"))).alias("word"))
            .groupBy("word")
            .agg(F.count(F.lit(1)).alias("cnt"))
        )
        return counts.writeStream.outputMode("update").foreachBatch(batches.update_batches(out))

    replay(spark, table, "line_id", build, "stream_wordcount", CHUNKS)
    updates = spark.read.parquet(holder["out"])
    return updates.groupBy("word").agg(F.max_by("cnt", "batch").alias("cnt"))
