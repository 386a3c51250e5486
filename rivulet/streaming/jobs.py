"""The feed jobs as Structured Streaming queries.

Each job reads its feed as a stream, parses it, sends unparsable lines to a
quarantine, runs its operator -- with state per key where the job keeps
state -- and writes its result and a labelled text copy per
micro-batch id, so a retried batch replaces its own output. The functions of
(spark, folder) backfill the job from the feed's archive table in chunks,
stopping and restarting it between chunks, and return the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.parsing import parse_people_lines, parse_sensor_lines, sensor_columns
from rivulet.operators import routing
from rivulet.operators.tables import select_filter
from rivulet.plans import topics as topic_plans
from rivulet.sinks import text
from rivulet.sinks import topics as topic_sink
from rivulet.sources import offsets
from rivulet.sources import topics as topic_source
from rivulet.sources.tables import read_table
from rivulet.streaming import batches, keyed
from rivulet.streaming import sinks as keyed_sinks
from rivulet.streaming.runner import replay, replay_sources

CHUNKS = 3


def _file_sink(df: DataFrame, path: str):
    return df.writeStream.outputMode("append").format("parquet").option("path", path)


def result_batches(out: str, label: str, columns: list[str] | None = None, text_of=None):
    """foreachBatch step writing ``out/result`` and a labelled text copy per batch id."""

    def process(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        kept.write.mode("overwrite").parquet(f"{out}/result/batch={batch_id}")
        lines = text_of(kept) if text_of else text.labelled(kept, label, columns)
        lines.write.mode("overwrite").text(f"{out}/labelled/batch={batch_id}")
        kept.unpersist()

    return process


def _result(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/out/result").drop("batch")


def _sensor_lines(spark: SparkSession, src: str) -> DataFrame:
    return read_table(spark, src, "sensor_lines")


def jump_alert_job(spark: SparkSession, src: str) -> DataFrame:
    """Sensor feed -> jump alerts, the previous reading kept as keyed state."""

    def build(stream: DataFrame, out: str):
        parsed = parse_sensor_lines(stream, keep=("seq", "arrival_time"))
        step = keyed.jump_alert_batches(result_batches(out, "alert"), f"{out}/state")
        return {
            "alerts": parsed.good.select("seq", "id", "temperature").writeStream.foreachBatch(step),
            "quarantine": _file_sink(parsed.bad, f"{out}/quarantine"),
        }

    return _result(spark, replay(spark, _sensor_lines(spark, src), "seq", build, "jump_alert_job", CHUNKS))


def _rise_job(spark: SparkSession, src: str, delay_ms: int, rearm: bool, name: str) -> DataFrame:
    def build(stream: DataFrame, out: str):
        cols = sensor_columns(F.col("value"))
        ok = cols["_ok"] & cols["ts_ms"].isNotNull() & cols["temperature"].isNotNull()
        # Bad lines stay in the stream under a null key, which the step skips:
        # a filter here would hide the end-of-input record from it.
        rows = stream.select(
            "seq", F.when(ok, cols["id"]).alias("id"), cols["ts_ms"].alias("ts_ms"),
            cols["temperature"].alias("temperature"), "arrival_time",
        )
        step = keyed.rise_alert_batches(result_batches(out, "alert"), f"{out}/state", delay_ms, rearm)
        bad = parse_sensor_lines(stream, keep=("seq", "arrival_time")).bad
        return {
            "alerts": rows.writeStream.foreachBatch(step),
            "quarantine": _file_sink(bad, f"{out}/quarantine"),
        }

    base = replay(spark, _sensor_lines(spark, src), "seq", build, name, CHUNKS, close_with_time="arrival_time")
    return _result(spark, base)


def rise_alert_latched_job(spark: SparkSession, src: str) -> DataFrame:
    """Sensor feed -> latched rise alerts (1 s), state and timers kept per key."""
    return _rise_job(spark, src, 1000, False, "rise_alert_latched_job")


def rise_alert_rearming_job(spark: SparkSession, src: str) -> DataFrame:
    """Sensor feed -> re-arming rise alerts (5 s), state and timers kept per key."""
    return _rise_job(spark, src, 5000, True, "rise_alert_rearming_job")


def cold_side_output_job(spark: SparkSession, src: str) -> DataFrame:
    """Sensor feed -> main output of warm readings, side output of cold ones, quarantine."""

    def process_for(out: str):
        def process(batch: DataFrame, batch_id: int) -> None:
            routed = batch.persist()
            routed.write.mode("overwrite").parquet(f"{out}/result/batch={batch_id}")
            for route, part in (("cold", "side"), ("main", "main")):
                text.labelled(routing.side_output(routed, route), route).write.mode("overwrite").text(f"{out}/{part}/batch={batch_id}")
            routed.unpersist()

        return process

    def build(stream: DataFrame, out: str):
        parsed = parse_sensor_lines(stream, keep=("seq", "arrival_time"))
        routed = routing.route_by_threshold(parsed.good).select("seq", "route", "id", "ts_ms", "temperature")
        return {
            "routes": routed.writeStream.foreachBatch(process_for(out)),
            "quarantine": _file_sink(parsed.bad, f"{out}/quarantine"),
        }

    return _result(spark, replay(spark, _sensor_lines(spark, src), "seq", build, "cold_side_output_job", CHUNKS))


def sensor_window_max_job(spark: SparkSession, src: str) -> DataFrame:
    """Sensor feed (time field untrimmed) -> maximum per sensor per 8 s window,
    1 s out-of-order bound judged per row in arrival order; closed windows
    are written once, the rest when the feed ends."""

    def process_for(out: str):
        windows_out = f"{out}/result"
        step = batches.watermark_window_batches(windows_out, f"{out}/state", size_ms=8000, bound_ms=1000)

        def process(batch: DataFrame, batch_id: int) -> None:
            lines = batch.persist()
            parsed = parse_sensor_lines(lines, keep=("seq", "arrival_time"), trim_ts=False)
            parsed.bad.write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
            ends = lines.where(F.col("value").isNull() & F.col("arrival_time").isNotNull()).select(
                "seq", F.lit(None).cast("string").alias("id"), F.lit(None).cast("long").alias("ts_ms"),
                F.lit(None).cast("double").alias("temperature"), "arrival_time",
            )
            step(parsed.good.unionByName(ends), batch_id)
            closed = lines.sparkSession.read.parquet(f"{windows_out}/batch={batch_id}")
            text.labelled(closed, "window").write.mode("overwrite").text(f"{out}/labelled/batch={batch_id}")
            lines.unpersist()

        return process

    def build(stream: DataFrame, out: str):
        return stream.writeStream.foreachBatch(process_for(out))

    base = replay(spark, _sensor_lines(spark, src), "seq", build, "sensor_window_max_job", CHUNKS,
                  close_with_time="arrival_time")
    return _result(spark, base)


def _native_window(stream: DataFrame, key, value, agg, size_ms: int) -> DataFrame:
    return (
        stream.withWatermark("arrival_time", "1 second")
        .select(key.alias("k"), value.alias("v"), "arrival_time")
        .groupBy("k", F.window("arrival_time", f"{size_ms} milliseconds"))
        .agg(agg(F.col("v")).alias("v"))
        .select(
            "k",
            F.unix_millis(F.col("window.start")).alias("window_start_ms"),
            F.unix_millis(F.col("window.end")).alias("window_end_ms"),
            "v",
        )
    )


def sensor_arrival_window_max_job(spark: SparkSession, src: str) -> DataFrame:
    """Sensor feed stamped with arrival time -> maximum per sensor per 10 s window,
    each window appended once it closes."""

    def build(stream: DataFrame, out: str):
        cols = sensor_columns(F.col("value"))
        ok = cols["_ok"] & cols["ts_ms"].isNotNull() & cols["temperature"].isNotNull()
        # Bad lines group under a null key rather than being filtered, so no
        # filter can be pushed below the watermark and hide the end-of-input record.
        windows = _native_window(stream, F.when(ok, cols["id"]), F.when(ok, cols["temperature"]), F.max, 10000)
        windows = windows.withColumnsRenamed({"k": "id", "v": "max_temperature"})
        bad = parse_sensor_lines(stream, keep=("seq", "arrival_time")).bad
        write = result_batches(out, "window")
        return {
            "windows": windows.writeStream.foreachBatch(lambda closed, batch_id: write(closed.where("id is not null"), batch_id)),
            "quarantine": _file_sink(bad, f"{out}/quarantine"),
        }

    base = replay(spark, _sensor_lines(spark, src), "seq", build, "sensor_arrival_window_max_job", CHUNKS,
                  close_with_time="arrival_time")
    return _result(spark, base)


def char_window_count_job(spark: SparkSession, src: str) -> DataFrame:
    """Every character of every arriving line counted per 5 s arrival-time window."""

    def build(stream: DataFrame, out: str):
        chars = stream.withWatermark("arrival_time", "1 second").select(
            F.explode(F.regexp_extract_all(F.col("value"), F.lit("(?s)."), 0)).alias("ch"), "arrival_time"
        )
        counts = (
            chars.groupBy("ch", F.window("arrival_time", "5 seconds"))
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select(
                "ch",
                F.unix_millis(F.col("window.start")).alias("window_start_ms"),
                F.unix_millis(F.col("window.end")).alias("window_end_ms"),
                "cnt",
            )
        )
        return counts.writeStream.foreachBatch(result_batches(out, "count"))

    base = replay(spark, _sensor_lines(spark, src), "seq", build, "char_window_count_job", CHUNKS,
                  close_with_time="arrival_time")
    return _result(spark, base)


def table_sql_job(spark: SparkSession, src: str) -> DataFrame:
    """People feed as a table: append output of scores above 80 and the
    per-id count as a retract changelog, both as streams."""
    lines = read_table(spark, src, "people_lines")

    def build(stream: DataFrame, out: str):
        parsed = parse_people_lines(stream, keep=("seq", "arrival_time"))
        kept = select_filter(parsed.good)
        changes = keyed.retract_count_batches(result_batches(out, "retract", ["is_add", "id", "cnt"]), f"{out}/state")

        def append(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(f"{out}/append/batch={batch_id}")
            text.labelled(batch.select("id", "name", "score"), "append").write.mode("overwrite").text(
                f"{out}/append_text/batch={batch_id}"
            )

        return {
            "append": kept.writeStream.foreachBatch(append),
            "retract": kept.select("seq", "id").writeStream.foreachBatch(changes),
            "quarantine": _file_sink(parsed.bad, f"{out}/quarantine"),
        }

    return _result(spark, replay(spark, lines, "seq", build, "table_sql_job", CHUNKS))


def keyed_running_sum_job(spark: SparkSession, src: str) -> DataFrame:
    """People stream keyed by id -> running score sum per record, printed as it goes."""
    people = read_table(spark, src, "people_events")

    def build(stream: DataFrame, out: str):
        step = keyed.running_sum_batches(result_batches(out, "sum", ["id", "name", "score_sum"]), f"{out}/state")
        return stream.select("seq", "id", "name", "score").writeStream.foreachBatch(step)

    return _result(spark, replay(spark, people, "seq", build, "keyed_running_sum_job", CHUNKS))


def split_select_job(spark: SparkSession, src: str) -> DataFrame:
    """People stream labelled high or low by id; both routes selected and printed."""
    people = read_table(spark, src, "people_events")

    def process_for(out: str):
        def process(batch: DataFrame, batch_id: int) -> None:
            routed = batch.persist()
            routed.write.mode("overwrite").parquet(f"{out}/result/batch={batch_id}")
            for route in ("high", "low"):
                chosen = routing.select_routes(routed, [route]).select("id", "name", "score")
                text.labelled(chosen, route).write.mode("overwrite").text(f"{out}/{route}/batch={batch_id}")
            routed.unpersist()

        return process

    def build(stream: DataFrame, out: str):
        labelled = routing.label_routes(stream, {"high": F.col("id") > F.lit(8), "low": ~(F.col("id") > F.lit(8))})
        routed = labelled.select("seq", F.element_at("labels", 1).alias("route"), "id", "name", "score", "labels")
        return routed.writeStream.foreachBatch(process_for(out))

    return _result(spark, replay(spark, people, "seq", build, "split_select_job", CHUNKS)).drop("labels")


def filter_function_job(spark: SparkSession, src: str, above: int = 5) -> DataFrame:
    """Integer records (people ids) kept by a user predicate, as a stream."""
    people = read_table(spark, src, "people_events")

    def build(stream: DataFrame, out: str):
        kept = routing.filter_with(stream.select("seq", "id"), lambda s: s > above, "id")
        return kept.writeStream.foreachBatch(result_batches(out, "kept", ["id"]))

    return _result(spark, replay(spark, people, "seq", build, "filter_function_job", CHUNKS))


def _archive(spark: SparkSession, src: str) -> DataFrame:
    return topic_plans.archive(spark, src)


def read_once(step, state: str):
    """foreachBatch step that passes on each record of a topic once, however often it is delivered.

    What was read is kept as ranges of offsets, a few rows per partition.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        read = batches._carried(batch.sparkSession, state, batch_id)
        records = topic_source.topic_records(batch)
        records = (records if read is None else offsets.unread(records, read)).persist()
        step(records, batch_id)
        new = offsets.offset_ranges(records)
        batches._write_batch(offsets.merged_ranges(new if read is None else new.unionByName(read)).coalesce(1), state, batch_id)
        records.unpersist()

    return process


def relay_writer(stream: DataFrame, out: str, topic: str = topic_plans.SENSOR_TOPIC, sink_topic: str = "sink-topic", servers: str | None = None):
    """Publish every record of ``topic`` unchanged and once; the source position goes into record headers.

    ``stream`` is a live topic or any stream of its frames. Records without an event
    time are quarantined. With ``servers`` the records also go to that broker.
    """

    def process(records: DataFrame, batch_id: int) -> None:
        good, bad = topic_plans.relay_frame(records, topic, sink_topic)
        batches._write_batch(good, f"{out}/result", batch_id)
        headers = {"source_partition": "source_partition", "source_offset": "source_offset"}
        sent = topic_sink.outgoing(good, sink_topic, headers=headers)
        batches._write_batch(sent, f"{out}/{sink_topic}", batch_id)
        if servers:
            topic_sink.publish(sent, servers=servers)
        batches._write_batch(bad, f"{out}/quarantine", batch_id)

    return stream.where(F.col("topic") == topic).writeStream.foreachBatch(read_once(process, f"{out}/offsets"))


def kafka_relay_job(spark: SparkSession, src: str) -> DataFrame:
    """Sensor topic from the earliest offsets -> every record once to the sink topic."""
    return _result(spark, replay(spark, _archive(spark, src), "offset", relay_writer, "kafka_relay_job", CHUNKS))


def consume_writer(stream: DataFrame, out: str, topic: str = topic_plans.SENSOR_TOPIC):
    """Each record's value as text, once per record; ``stream`` is a live topic or any stream of its frames."""
    write = result_batches(out, "record", ["value_text"])

    def process(records: DataFrame, batch_id: int) -> None:
        write(topic_source.decoded(records).select("topic", "partition", "offset", "timestamp", "value_text"), batch_id)

    return stream.where(F.col("topic") == topic).writeStream.foreachBatch(read_once(process, f"{out}/offsets"))


def kafka_consume_job(spark: SparkSession, src: str) -> DataFrame:
    """Sensor topic from the earliest offsets -> each record's value as text, once per identity."""
    return _result(spark, replay(spark, _archive(spark, src), "offset", consume_writer, "kafka_consume_job", CHUNKS))


def _people(spark: SparkSession, src: str) -> DataFrame:
    return read_table(spark, src, "people_events")


def kafka_people_sink_job(spark: SparkSession, src: str, topic: str = "console-topic",
                          servers: str | None = None) -> DataFrame:
    """People stream rendered as ``People(id,name,score)`` and published, unkeyed."""
    from rivulet.plans.jobs import people_text

    def build(stream: DataFrame, out: str):
        rendered = people_text(stream).select("seq", F.lit(topic).alias("topic"), "value")
        return rendered.writeStream.foreachBatch(keyed_sinks.publish_batches(f"{out}/result", topic, servers))

    return _result(spark, replay(spark, _people(spark, src), "seq", build, "kafka_people_sink_job", CHUNKS))


def jdbc_upsert_job(spark: SparkSession, src: str, connect=None) -> DataFrame:
    """People stream upserted into the keyed people table, one table version per batch."""
    store = read_table(spark, src, "people_store")

    def build(stream: DataFrame, out: str):
        step = keyed_sinks.upsert_batches(f"{out}/people", store, connect)
        return stream.select("seq", "id", "name", "score").writeStream.foreachBatch(step)

    base = replay(spark, _people(spark, src), "seq", build, "jdbc_upsert_job", CHUNKS)
    return keyed_sinks.people_table(f"{base}/out/people").latest(spark)


def redis_people_sink_job(spark: SparkSession, src: str, client_factory=None) -> DataFrame:
    """People stream written into the hash ``HASH_NAME``; the last write per id wins."""
    from rivulet.plans.jobs import redis_hash_of_people

    def build(stream: DataFrame, out: str):
        step = keyed_sinks.hash_batches(f"{out}/hash", redis_hash_of_people, client_factory)
        return stream.select("seq", "id", "name", "score").writeStream.foreachBatch(step)

    base = replay(spark, _people(spark, src), "seq", build, "redis_people_sink_job", CHUNKS)
    return keyed_sinks.hash_table(f"{base}/out/hash").latest(spark)


def jdbc_redis_fanout_job(spark: SparkSession, src: str, connect=None, client_factory=None) -> DataFrame:
    """One people stream into the keyed table and the ``peoples`` hash; returns the hash."""
    from rivulet.plans.jobs import peoples_hash

    store = read_table(spark, src, "people_store")

    def build(stream: DataFrame, out: str):
        step = keyed_sinks.fanout_batches(f"{out}/people", f"{out}/hash", store, peoples_hash, connect, client_factory)
        return stream.select("seq", "id", "name", "score").writeStream.foreachBatch(step)

    base = replay(spark, _people(spark, src), "seq", build, "jdbc_redis_fanout_job", CHUNKS)
    return keyed_sinks.hash_table(f"{base}/out/hash").latest(spark)


def connect_comap_job(spark: SparkSession, src: str) -> DataFrame:
    """A number stream (people ids) and a text stream merged into one output,
    each side mapped by its own function; nothing is matched."""
    tables = {
        "numbers": (_people(spark, src), "seq"),
        "lines": (read_table(spark, src, "text_lines"), "line_id"),
    }

    def build(streams: dict[str, DataFrame], out: str):
        merged = routing.connect_map(
            streams["numbers"],
            streams["lines"],
            {
                "side": F.lit("number"),
                "src_id": F.col("seq"),
                "number_first": F.lit(0).cast("int"),
                "number_second": F.col("id"),
            },
            {
                "side": F.lit("line"),
                "src_id": F.col("line_id"),
                "line_text": F.col("value"),
                "line_one": F.lit(1).cast("int"),
            },
        ).select("side", "src_id", "number_first", "number_second", "line_text", "line_one")
        return merged.writeStream.foreachBatch(result_batches(out, "connected"))

    return _result(spark, replay_sources(spark, tables, build, "connect_comap_job", CHUNKS))


def socket_wordcount_job(spark: SparkSession, src: str) -> DataFrame:
    """Stream of text lines -> every word with its count so far, one row per occurrence.

    Counts continue across micro-batches and restarts through a totals table
    written per batch id (one row per word), so no word is a Python state key.
    """
    from rivulet.operators.wordcount import LINE_BLOCK_SPAN, tokens

    def build(stream: DataFrame, out: str):
        def labelled(counted: DataFrame, batch_id: int) -> None:
            text.labelled(counted.select("word", "count"), "word").write.mode("overwrite").text(
                f"{out}/labelled/batch={batch_id}"
            )

        step = batches.running_count_batches(
            f"{out}/result", f"{out}/state", "word", ["line_id", "position"],
            lambda b: tokens(b.where(F.col("line_id").isNotNull())), LINE_BLOCK_SPAN, labelled,
        )
        return stream.writeStream.foreachBatch(step)

    base = replay(spark, read_table(spark, src, "text_lines"), "line_id", build, "socket_wordcount_job", CHUNKS)
    return _result(spark, base).select("line_id", "position", "word", "count")


def line_count_sliding_max_job(spark: SparkSession, src: str) -> DataFrame:
    """Running count per distinct raw line, then its largest value per 5 s window
    sliding by 3 s of arrival time. Each batch writes the running counts of its
    rows and its partial window maxima; the result is the maximum per window."""
    from rivulet.functions.text import epoch_ms
    from rivulet.operators.windows import with_sliding_windows

    def build(stream: DataFrame, out: str):
        def windows(counted: DataFrame, batch_id: int) -> None:
            text.labelled(counted.select("value", "count"), "count").write.mode("overwrite").text(
                f"{out}/running_text/batch={batch_id}"
            )
            partial = (
                with_sliding_windows(counted, "t", 5000, 3000)
                .groupBy("value", "window_start_ms", "window_end_ms")
                .agg(F.max("count").alias("max_count"))
            )
            partial.write.mode("overwrite").parquet(f"{out}/partial/batch={batch_id}")

        def rows_of(batch: DataFrame) -> DataFrame:
            return batch.where(F.col("seq").isNotNull()).select(
                "seq", "value", epoch_ms(F.col("arrival_time")).alias("t")
            )

        step = batches.running_count_batches(f"{out}/running", f"{out}/state", "value", ["seq"], rows_of,
                                             after=windows)
        return stream.writeStream.foreachBatch(step)

    base = replay(spark, _sensor_lines(spark, src), "seq", build, "line_count_sliding_max_job", CHUNKS)
    partials = spark.read.parquet(f"{base}/out/partial").drop("batch")
    return partials.groupBy("value", "window_start_ms", "window_end_ms").agg(F.max("max_count").alias("max_count"))


def repartition_layout_job(spark: SparkSession, src: str, n: int = 8) -> DataFrame:
    """The raw line stream under four layouts, applied to each micro-batch:
    round robin, neighbour rescale, seeded shuffle and the JVM string hash.
    Output: ``layout, seq, part`` for every line under every layout."""
    from rivulet.operators import partitioning

    def process_for(out: str):
        def process(batch: DataFrame, batch_id: int) -> None:
            lines = batch.where(F.col("seq").isNotNull()).select("seq", "value").persist()
            layouts = {
                "rebalance": partitioning.rebalance(lines, n),
                "rescale": partitioning.rescale(lines),
                "shuffle": partitioning.shuffle(lines, n),
                "custom": partitioning.custom(lines, n, partitioning.string_hash_partition(F.col("value"), n)),
            }
            for name, df in layouts.items():
                df.select(F.lit(name).alias("layout"), "seq", "part").write.mode("overwrite").parquet(
                    f"{out}/result/batch={batch_id}/layout_run={name}"
                )
            lines.unpersist()

        return process

    def build(stream: DataFrame, out: str):
        return stream.writeStream.foreachBatch(process_for(out))

    base = replay(spark, _sensor_lines(spark, src), "seq", build, "repartition_layout_job", CHUNKS)
    return _result(spark, base).drop("layout_run")
