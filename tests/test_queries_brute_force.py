"""Queries without a SQL statement, checked against plain-Python models."""

import collections
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rivulet.operators import partitioning
from rivulet.operators.heavy_hitters import heavy_hitters
from rivulet.plans import jobs, layouts, people, text, topics
from tests.conftest import data_dir
from tests.models import java_double, jvm_hash, parse_people_message, parse_sensor

SCALES = ["sf0.001", "odd"]


def table(sf, name):
    return pq.read_table(f"{data_dir(sf)}/{name}.parquet").to_pylist()


def records(sf, topic):
    seen = {}
    for r in table(sf, "topic_records"):
        if r["topic"] == topic:
            seen[(r["partition"], r["offset"])] = r
    return seen


def _key(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


@pytest.mark.parametrize("sf", SCALES)
def test_kafka_sensor_readings(spark, sf):
    want = {}
    for k, r in records(sf, "sensor-source").items():
        if r["value"] is None:
            continue
        parsed = parse_sensor(r["value"].decode("utf-8", "replace"))
        if parsed:
            want[k] = tuple(_key(v) for v in parsed)
    got = {(r.partition, r.offset): (r.id, r.ts_ms, _key(r.temperature)) for r in topics.kafka_sensor_readings(spark, data_dir(sf)).collect()}
    assert got == want


@pytest.mark.parametrize("sf", SCALES)
def test_kafka_people_decode(spark, sf):
    want = {}
    for k, r in records(sf, "people-source").items():
        parsed = parse_people_message(None if r["value"] is None else r["value"].decode("utf-8", "replace"))
        if parsed:
            want[k] = tuple(_key(v) for v in parsed)
    got = {(r.partition, r.offset): (r.id, r.name, _key(r.score)) for r in topics.kafka_people_decode(spark, data_dir(sf)).collect()}
    assert got == want


@pytest.mark.parametrize("sf", SCALES)
def test_kafka_relay_and_consume(spark, sf, scratch):
    recs = records(sf, "sensor-source")
    want = {}
    for k, r in recs.items():
        if r["value"] is None:
            continue
        fields = r["value"].decode("utf-8", "replace").split(",")
        ev = None
        if len(fields) > 1 and fields[1] and (fields[1].lstrip("+-").isdigit() and fields[1].isascii()):
            ev = int(fields[1])
        if ev is not None and -(1 << 63) <= ev < (1 << 63):
            want[k] = (bytes(r["value"]), ev)
    got = jobs.kafka_relay_job(spark, data_dir(sf), out=f"{scratch}/relay").collect()
    assert {(r.source_partition, r.source_offset): (bytes(r.value), r.event_ms) for r in got} == want
    assert {r.topic for r in got} == {"sink-topic"}
    published = spark.read.parquet(f"{scratch}/relay/sink-topic")
    assert published.count() == len(want)
    consumed = jobs.kafka_consume_job(spark, data_dir(sf), out=f"{scratch}/consume").collect()
    assert {(r.partition, r.offset): r.value_text for r in consumed} == {
        k: (None if r["value"] is None else r["value"].decode("utf-8", "replace")) for k, r in recs.items()
    }


@pytest.mark.parametrize("sf", SCALES)
def test_union_all_is_the_multiset_of_its_inputs(spark, sf):
    got = collections.Counter(
        (r.source, r.id, r.ts_ms, _key(r.temperature)) for r in topics.union_all(spark, data_dir(sf)).collect()
    )
    want = collections.Counter()
    for r in table(sf, "sensor_readings"):
        want[("readings", r["id"], r["ts_ms"], _key(r["temperature"]))] += 1
    for r in table(sf, "sensor_lines"):
        p = parse_sensor(r["value"])
        if p:
            want[("lines", p[0], p[1], _key(p[2]))] += 1
    for r in records(sf, "sensor-source").values():
        p = None if r["value"] is None else parse_sensor(r["value"].decode("utf-8", "replace"))
        if p:
            want[("topic", p[0], p[1], _key(p[2]))] += 1
    assert got == want


@pytest.mark.parametrize("sf", SCALES)
def test_people_text_sinks(spark, sf, scratch):
    rows = sorted(table(sf, "people_events"), key=lambda r: r["seq"])
    sink = {r.seq: r.value for r in jobs.kafka_people_sink_job(spark, data_dir(sf), out=f"{scratch}/k").collect()}
    for r in rows:
        name = "null" if r["name"] is None else r["name"]
        assert sink[r["seq"]] == f"People({r['id']},{name},{java_double(r['score'])})"
    last, pairs = {}, {}
    for r in rows:
        name = "null" if r["name"] is None else r["name"]
        last[str(r["id"])] = f"{name}-{java_double(r['score'])}"
        pairs[f"{r['id']}-{name}"] = java_double(r["score"])
    redis = jobs.redis_people_sink_job(spark, data_dir(sf), out=f"{scratch}/r").collect()
    assert {r.field: r.value for r in redis} == last and {r.hash for r in redis} == {"HASH_NAME"}
    fan = jobs.jdbc_redis_fanout_job(spark, data_dir(sf), out=f"{scratch}/f").collect()
    assert {r.field: r.value for r in fan} == pairs and {r.hash for r in fan} == {"peoples"}
    table_side = spark.read.parquet(f"{scratch}/f/people").count()
    assert table_side == people.jdbc_upsert(spark, data_dir(sf)).count()


@pytest.mark.parametrize("sf", ["sf0.01"])
def test_heavy_hitters_guarantees(spark, sf):
    counts = collections.Counter()
    for r in table(sf, "text_lines"):
        counts.update(w for w in r["value"].split(" ") if w)
    n = sum(counts.values())
    lines = spark.read.parquet(f"{data_dir(sf)}/text_lines.parquet").repartition(6)
    for support, error in [(0.001, 0.0001), (0.02, 0.005)]:
        got = {r.word: r.est_cnt for r in heavy_hitters(lines, support=support, error=error).collect()}
        for w, c in counts.items():
            if c >= support * n:
                assert w in got, (w, c)
        for w, est in got.items():
            assert counts[w] >= (support - error) * n
            assert counts[w] - error * n <= est <= counts[w]


def test_default_heavy_hitters_query(spark):
    assert text.wordcount_heavy_hitters(spark, data_dir("sf0.001")).count() > 0


@pytest.mark.parametrize("sf", SCALES)
def test_char_window_count(spark, sf, scratch):
    want = collections.Counter()
    for r in table(sf, "sensor_lines"):
        ms = int(r["arrival_time"].timestamp() * 1_000_000) // 1000
        start = ms - ms % 5000
        for ch in r["value"]:
            want[(ch, start)] += 1
    got = jobs.char_window_count_job(spark, data_dir(sf), out=f"{scratch}/c").collect()
    assert {(r.ch, r.window_start_ms): r.cnt for r in got} == dict(want)
    assert all(r.window_end_ms == r.window_start_ms + 5000 for r in got)


@pytest.mark.parametrize("sf", SCALES)
def test_layouts(spark, sf):
    folder = data_dir(sf)
    lines = {r["seq"]: r["value"] for r in table(sf, "sensor_lines")}
    custom = layouts.partition_custom_hash(spark, folder, 8).collect()
    assert {r.seq: r.part for r in custom} == {s: jvm_hash(v) % 8 for s, v in lines.items()}
    by_key = layouts.partition_by_key(spark, folder, 8).collect()
    parts = collections.defaultdict(set)
    for r in by_key:
        parts[r.id].add(r.part)
    assert all(len(p) == 1 for p in parts.values()) and len(by_key) == len(table(sf, "people_events"))
    for fn in (layouts.partition_rebalance, layouts.partition_shuffle):
        got = fn(spark, folder, 8).collect()
        assert sorted(r.seq for r in got) == sorted(lines) and all(0 <= r.part < 8 for r in got)
    a = {r.seq: r.part for r in layouts.partition_shuffle(spark, folder, 8).collect()}
    b = {r.seq: r.part for r in layouts.partition_shuffle(spark, folder, 8).collect()}
    assert a == b
    sizes = collections.Counter(r.part for r in layouts.partition_rebalance(spark, folder, 8).collect())
    assert max(sizes.values()) - min(sizes.values()) <= 8
    assert sorted(r.seq for r in layouts.partition_rescale(spark, folder).collect()) == sorted(lines)


@pytest.mark.parametrize("sources, targets", [(3, 6), (3, 7), (6, 3), (7, 3), (4, 4), (1, 5), (5, 1), (3, None)])
def test_rescale_deals_rows_to_neighbours_in_turn(spark, sources, targets):
    rows = spark.range(0, 420, numPartitions=sources).withColumn("source", F.spark_partition_id())
    got = collections.defaultdict(collections.Counter)
    for r in partitioning.rescale(rows, targets).collect():
        got[r.source][r.part] += 1
    n = targets or 2 * sources
    for source, per in got.items():
        first = source * n // sources
        assert sorted(per) == list(range(first, max(first + 1, (source + 1) * n // sources)))
        assert max(per.values()) - min(per.values()) <= 1
    assert sum(sum(per.values()) for per in got.values()) == 420 and len(got) == sources


@pytest.mark.parametrize("sf", SCALES)
def test_running_reduce_concat(spark, sf):
    rows = sorted(table(sf, "people_events"), key=lambda r: r["seq"])
    state = {}
    want = {}
    for r in rows:
        b = None if r["score"] is None or math.isnan(r["score"]) else math.floor(r["score"])
        n, s = state.get(r["id"], (0, None))
        n += 1
        s = s if b is None else (b if s is None else s + b)
        state[r["id"]] = (n, s)
        want[r["seq"]] = (f"hello{r['id']}", n, s)
    got = people.running_reduce_concat(spark, data_dir(sf)).collect()
    assert {r.seq: (r.key_text, r.repeats, r.value_sum) for r in got} == want


@pytest.mark.parametrize("sf", SCALES)
def test_file_wordcount_csv_output(spark, sf, scratch):
    out = jobs.file_wordcount_csv_job(spark, data_dir(sf), out=f"{scratch}/w")
    csv = (
        spark.read.schema("word string, count long")
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(f"{scratch}/w/csv")
    )
    back = collections.Counter((r.word or "", r["count"]) for r in csv.collect())
    assert back == collections.Counter((r.word, r["count"]) for r in out.collect())


def test_repartition_layout_job(spark, scratch):
    out = jobs.repartition_layout_job(spark, data_dir("sf0.001"), out=f"{scratch}/l").collect()
    per = collections.Counter(r.layout for r in out)
    n = len(table("sf0.001", "sensor_lines"))
    assert per == {"rebalance": n, "rescale": n, "shuffle": n, "custom": n}
