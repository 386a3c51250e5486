"""End-to-end jobs: read a feed, parse it, run an operator, write every output.

Each job reads its feed as a table (a feed replayed from its archive), writes
its side outputs -- the quarantine of unparsable lines, labelled text lines,
published records, keyed targets -- into a fresh folder below the session's
checkpoint root, writes its main result there as Parquet, and returns that
written result. Reading the result back cuts the lineage, so callers that
chain more work on it do not recompute the job.

The stateful jobs that must survive restarts as long-running streams are in
``rivulet.streaming``; the jobs here are their bounded runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.parsing import parse_people_lines, parse_sensor_lines
from rivulet.functions.text import double_text, epoch_ms, text_or_null
from rivulet.operators import aggregates, alerts, partitioning, routing, tables, upsert, windows, wordcount
from rivulet.operators.scan import keyed_scan
from rivulet.plans import topics as topic_plans
from rivulet.session import run_folder
from rivulet.sinks import keyed, text
from rivulet.sinks import topics as topic_sink
from rivulet.sources import topics as topic_source
from rivulet.sources.tables import read_table


def _finish(spark: SparkSession, result: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/result"
    result.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _sensor_feed(spark: SparkSession, src: str, folder: str, trim_ts: bool = True) -> DataFrame:
    """Parse the sensor lines, write the quarantine, return the typed rows."""
    parsed = parse_sensor_lines(
        read_table(spark, src, "sensor_lines"), keep=("seq", "arrival_time"), trim_ts=trim_ts
    )
    parsed.bad.write.mode("overwrite").parquet(f"{folder}/quarantine")
    return parsed.good


def sensor_window_max_job(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """Sensor feed -> maximum per sensor per 8 s event-time window, 1 s out-of-order bound.

    The time field is read untrimmed. Rows whose window closed before they
    arrived are dropped; at the end of input every window is emitted.
    """
    folder = out or run_folder(spark, "sensor_window_max")
    good = _sensor_feed(spark, src, folder, trim_ts=False)
    result = windows.watermarked_window_max(good, "id", "seq", "ts_ms", "temperature", 8000, 1000)
    out = _finish(spark, result, folder)
    text.write_labelled(out, f"{folder}/labelled", "window")
    return out


def sensor_arrival_window_max_job(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """Sensor feed stamped with arrival time -> maximum per sensor per 10 s window.

    Arrival times never decrease along the feed, so no row is late.
    """
    folder = out or run_folder(spark, "sensor_arrival_window_max")
    good = _sensor_feed(spark, src, folder).withColumn("t", epoch_ms(F.col("arrival_time")))
    out = _finish(spark, windows.window_max(good, "id", "t", "temperature", 10000), folder)
    text.write_labelled(out, f"{folder}/labelled", "window")
    return out


def char_window_count_job(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """Every character of every line counted per 5 s arrival-time window."""
    folder = out or run_folder(spark, "char_window_count")
    lines = read_table(spark, src, "sensor_lines")
    chars = lines.select(
        F.explode(F.regexp_extract_all(F.col("value"), F.lit("(?s)."), 0)).alias("ch"),
        epoch_ms(F.col("arrival_time")).alias("t"),
    )
    out = _finish(spark, windows.window_count(chars, "ch", "t", 5000), folder)
    text.write_labelled(out, f"{folder}/labelled", "count")
    return out


def line_count_sliding_max_job(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """Running count per distinct line, then its maximum per 5 s window sliding by 3 s."""
    folder = out or run_folder(spark, "line_count_sliding_max")
    lines = read_table(spark, src, "sensor_lines").select(
        "seq", "value", epoch_ms(F.col("arrival_time")).alias("t")
    )
    counted = keyed_scan(
        lines, ["value"], ["seq"], running={"running_count": ("count", F.lit(1))}
    )
    text.write_labelled(counted.select("seq", "value", "running_count"), f"{folder}/running", "count")
    rows = windows.with_sliding_windows(counted, "t", 5000, 3000)
    result = rows.groupBy("value", "window_start_ms", "window_end_ms").agg(
        F.max("running_count").alias("max_count")
    )
    out = _finish(spark, result, folder)
    text.write_labelled(out, f"{folder}/labelled", "window")
    return out


def jump_alert_job(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """Sensor feed -> alert when a reading differs from the previous by more than 10."""
    folder = out or run_folder(spark, "jump_alert")
    good = _sensor_feed(spark, src, folder)
    out = _finish(spark, alerts.jump_alert(good), folder)
    text.write_labelled(out, f"{folder}/labelled", "alert")
    return out


def _rise_job(spark: SparkSession, src: str, name: str, delay_ms: int, rearm: bool,
              out: str | None = None) -> DataFrame:
    folder = out or run_folder(spark, name)
    good = _sensor_feed(spark, src, folder)
    out = _finish(spark, alerts.rise_alert(good, delay_ms, rearm), folder)
    text.write_labelled(out, f"{folder}/labelled", "alert")
    return out


def rise_alert_latched_job(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """Sensor feed -> alert after a rise with no fall for 1 s; silent until the next fall."""
    return _rise_job(spark, src, "rise_alert_latched", 1000, rearm=False, out=out)


def rise_alert_rearming_job(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """Sensor feed -> alert after each rise with no fall for 5 s; each alert re-arms."""
    return _rise_job(spark, src, "rise_alert_rearming", 5000, rearm=True, out=out)


def cold_side_output_job(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """Sensor feed -> main output of warm readings and side output of cold ones."""
    folder = out or run_folder(spark, "cold_side_output")
    good = _sensor_feed(spark, src, folder)
    routed = routing.route_by_threshold(good, "temperature", 30.0)
    out = _finish(spark, routed.select("seq", "route", "id", "ts_ms", "temperature"), folder)
    text.write_labelled(routing.side_output(out, "cold"), f"{folder}/side", "cold")
    text.write_labelled(routing.side_output(out, "main"), f"{folder}/main", "main")
    return out


def socket_wordcount_job(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """Text lines -> every word with its count so far (empty tokens dropped)."""
    folder = out or run_folder(spark, "socket_wordcount")
    result = wordcount.running_wordcount(read_table(spark, src, "text_lines"))
    out = _finish(spark, result, folder)
    text.write_labelled(out.select("word", "count"), f"{folder}/labelled", "word")
    return out


def file_wordcount_csv_job(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """Text files -> every token of the non-empty lines with its running count, as CSV."""
    folder = out or run_folder(spark, "file_wordcount_csv")
    result = wordcount.running_wordcount(read_table(spark, src, "text_lines"), keep_inner_empty=True)
    out = _finish(spark, result, folder)
    text.write_csv(out.select("word", "count"), f"{folder}/csv")
    return out


def table_sql_job(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """People feed as a table: append output of scores above 80 and a retract
    changelog of the count per id."""
    folder = out or run_folder(spark, "table_sql")
    parsed = parse_people_lines(read_table(spark, src, "people_lines"))
    parsed.bad.write.mode("overwrite").parquet(f"{folder}/quarantine")
    kept = tables.select_filter(parsed.good)
    kept.write.mode("overwrite").parquet(f"{folder}/append")
    appended = spark.read.parquet(f"{folder}/append")
    text.write_labelled(appended.select("id", "name", "score"), f"{folder}/append_text", "append")
    out = _finish(spark, tables.retract_changelog(appended), folder)
    text.write_labelled(out.select("is_add", "id", "cnt"), f"{folder}/retract_text", "retract")
    return out


def split_select_job(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """People stream labelled high or low by id, both routes selected and printed."""
    folder = out or run_folder(spark, "split_select")
    people = read_table(spark, src, "people_events")
    labelled = routing.label_routes(
        people, {"high": F.col("id") > F.lit(8), "low": ~(F.col("id") > F.lit(8))}
    )
    routed = labelled.select("seq", F.element_at("labels", 1).alias("route"), "id", "name", "score")
    out = _finish(spark, routed, folder)
    for route in ("high", "low"):
        text.write_labelled(out.where(F.col("route") == route), f"{folder}/{route}", route,
                            ["id", "name", "score"], )
    return out


def connect_comap_job(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """A number stream and a text stream merged into one output, each side mapped."""
    from rivulet.plans.people import connect_comap

    folder = out or run_folder(spark, "connect_comap")
    out = _finish(spark, connect_comap(spark, src), folder)
    text.write_labelled(out, f"{folder}/labelled", "connected")
    return out


def keyed_running_sum_job(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """People stream keyed by id -> running score sum per record."""
    folder = out or run_folder(spark, "keyed_running_sum")
    out = _finish(spark, aggregates.keyed_running_sum(read_table(spark, src, "people_events")), folder)
    text.write_labelled(out.select("id", "name", "score_sum"), f"{folder}/labelled", "sum",
                        name="People")
    return out


def filter_function_job(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """Integer records (people ids) kept by a user predicate: greater than five."""
    from rivulet.plans.people import filter_function

    folder = out or run_folder(spark, "filter_function")
    out = _finish(spark, filter_function(spark, src), folder)
    text.write_labelled(out.select("id"), f"{folder}/labelled", "kept")
    return out


def repartition_layout_job(spark: SparkSession, src: str, n: int = 8, out: str | None = None) -> DataFrame:
    """The raw line stream under four layouts: round robin, neighbour rescale,
    seeded random shuffle and the JVM string hash of the line.

    Output: ``layout, seq, part`` for every line under every layout.
    """
    folder = out or run_folder(spark, "repartition_layout")
    lines = read_table(spark, src, "sensor_lines").select("seq", "value")
    layouts = {
        "rebalance": partitioning.rebalance(lines, n),
        "rescale": partitioning.rescale(lines),
        "shuffle": partitioning.shuffle(lines, n),
        "custom": partitioning.custom(lines, n, partitioning.string_hash_partition(F.col("value"), n)),
    }
    result = None
    for name, df in layouts.items():
        part = df.select(F.lit(name).alias("layout"), "seq", "part")
        result = part if result is None else result.unionByName(part)
    return _finish(spark, result, folder)


def kafka_relay_job(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """Sensor topic -> every record once to the sink topic, event time from field two.

    Without a broker the published records go to a Parquet topic archive; the
    source partition and offset travel in record headers so that readers can
    drop a record delivered twice.
    """
    folder = out or run_folder(spark, "kafka_relay")
    frame = topic_plans.relay_frame(topic_plans.archive(spark, src))
    frame.bad.write.mode("overwrite").parquet(f"{folder}/quarantine")
    out = _finish(spark, frame.good, folder)
    published = topic_sink.outgoing(
        out, "sink-topic", headers={"source_partition": "source_partition", "source_offset": "source_offset"}
    )
    topic_sink.publish(published, archive=f"{folder}/sink-topic")
    return out


def kafka_consume_job(spark: SparkSession, src: str, topic: str = "sensor-source", out: str | None = None) -> DataFrame:
    """One topic from the earliest offsets -> each record's value as text, once."""
    folder = out or run_folder(spark, "kafka_consume")
    recs = topic_source.decoded(topic_source.topic_records(topic_plans.archive(spark, src), topic))
    out = _finish(spark, recs.select("topic", "partition", "offset", "timestamp", "value_text"), folder)
    text.write_labelled(out.select("value_text"), f"{folder}/labelled", "record")
    return out


def people_text(df: DataFrame) -> DataFrame:
    """``People(id,name,score)`` text of each people record, with its seq."""
    value = F.concat(
        F.lit("People("), text_or_null(F.col("id")), F.lit(","), text_or_null(F.col("name")),
        F.lit(","), double_text(F.col("score")), F.lit(")"),
    )
    return df.select("seq", value.alias("value"))


def kafka_people_sink_job(spark: SparkSession, src: str, topic: str = "console-topic", out: str | None = None) -> DataFrame:
    """People stream rendered as text and published, unkeyed, to a topic."""
    folder = out or run_folder(spark, "kafka_people_sink")
    rendered = people_text(read_table(spark, src, "people_events"))
    out = _finish(spark, rendered.select("seq", F.lit(topic).alias("topic"), "value"), folder)
    topic_sink.publish(topic_sink.outgoing(out, topic), archive=f"{folder}/{topic}")
    return out


def jdbc_upsert_job(spark: SparkSession, src: str, connect=None, out: str | None = None) -> DataFrame:
    """People stream upserted into the keyed people table (name-only updates)."""
    folder = out or run_folder(spark, "jdbc_upsert")
    events = read_table(spark, src, "people_events")
    final = upsert.upsert_name(read_table(spark, src, "people_store"), events)
    out = _finish(spark, final, folder)
    keyed.write_table(out, f"{folder}/people")
    if connect is not None:
        keyed.upsert_table(upsert.changes(events), connect)
    return out


def redis_hash_of_people(people: DataFrame) -> DataFrame:
    """Final ``HASH_NAME`` contents: field id, value ``name-score``, last write wins."""
    value = F.concat(text_or_null(F.col("name")), F.lit("-"), double_text(F.col("score")))
    return upsert.last_write_hash(people, "HASH_NAME", F.col("id").cast("string"), value)


def redis_people_sink_job(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """People stream written into the hash ``HASH_NAME``; the last write per id wins."""
    folder = out or run_folder(spark, "redis_people_sink")
    out = _finish(spark, redis_hash_of_people(read_table(spark, src, "people_events")), folder)
    keyed.write_hash(out, path=f"{folder}/hash")
    return out


def peoples_hash(people: DataFrame) -> DataFrame:
    """Final ``peoples`` contents: field ``id-name``, value the score text."""
    field = F.concat(F.col("id").cast("string"), F.lit("-"), text_or_null(F.col("name")))
    return upsert.last_write_hash(people, "peoples", field, double_text(F.col("score")))


def jdbc_redis_fanout_job(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """One people stream into the keyed table and the ``peoples`` hash.

    The input is read once and kept for both writes; the two targets share no
    transaction, and each is written whole, so a replay leaves both unchanged.
    """
    folder = out or run_folder(spark, "jdbc_redis_fanout")
    people = read_table(spark, src, "people_events").select("seq", "id", "name", "score")
    people.write.mode("overwrite").parquet(f"{folder}/input")
    shared = spark.read.parquet(f"{folder}/input")
    table = upsert.upsert_name(read_table(spark, src, "people_store"), shared)
    keyed.write_table(table, f"{folder}/people")
    out = _finish(spark, peoples_hash(shared), folder)
    keyed.write_hash(out, path=f"{folder}/hash")
    return out


def ingest_sensor_lines(spark: SparkSession, src: str) -> DataFrame:
    """Sensor feed continuously parsed into a typed table and a quarantine."""
    from rivulet.streaming.ingest import ingest_lines

    return ingest_lines(spark, read_table(spark, src, "sensor_lines"), "sensor")


def ingest_people_lines(spark: SparkSession, src: str) -> DataFrame:
    """People feed continuously parsed into a typed table and a quarantine."""
    from rivulet.streaming.ingest import ingest_lines

    return ingest_lines(spark, read_table(spark, src, "people_lines"), "people")
