"""Ranges of offsets: what was read, what is new, what is missing."""

import os
import random

import pytest

from rivulet.plans import result_sql, topics
from rivulet.sources.offsets import merged_ranges, offset_ranges, unread
from rivulet.streaming.jobs import read_once
from tests.compare import assert_same

DATA = os.environ["TEST_DATA_DIR"]
SCHEMA = "topic string, partition int, offset long, value string"


def frame(spark, offsets):
    return spark.createDataFrame([("t", p, o, f"{p}-{o}") for p, o in offsets], SCHEMA)


def test_ranges_hold_exactly_the_offsets_read(spark):
    rng = random.Random(4)
    for _ in range(3):
        old = [(rng.randint(0, 2), rng.randint(0, 60)) for _ in range(90)]
        new = {(rng.randint(0, 3), rng.randint(0, 90)) for _ in range(90)}
        ranges = merged_ranges(offset_ranges(frame(spark, old)))
        rows = sorted((r.partition, r.first, r.last) for r in ranges.collect())
        assert sorted((p, o) for p, a, b in rows for o in range(a, b + 1)) == sorted(set(old))
        assert all(p != q or c > b + 1 for (p, _, b), (q, c, _) in zip(rows, rows[1:], strict=False))
        assert sorted((r.partition, r.offset) for r in unread(frame(spark, new), ranges).collect()) == sorted(new - set(old))


def test_records_pass_once_and_the_state_stays_small(spark, scratch):
    passed = []
    step = read_once(lambda records, batch_id: passed.extend((r.partition, r.offset) for r in records.collect()), f"{scratch}/offsets")
    cuts = [[(0, o) for o in range(50)] + [(1, 7)], [(0, o) for o in range(30, 80)] * 2, [], [(1, 6), (1, 7), (0, 79), (0, 80)]]
    for batch_id, offsets in enumerate(cuts):
        step(frame(spark, offsets), batch_id)
    assert sorted(passed) == sorted({x for cut in cuts for x in cut})
    state = spark.read.parquet(f"{scratch}/offsets/batch=3").collect()
    assert sorted((r.partition, r.first, r.last) for r in state) == [(0, 0, 80), (1, 6, 7)]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_delivery_audit(spark, sf):
    assert assert_same(topics.topic_delivery_audit_job(spark, f"{DATA}/{sf}"), result_sql.load("topic_delivery_audit"), f"{DATA}/{sf}")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_every_people_record_is_decoded_or_quarantined(spark, sf):
    folder = f"{DATA}/{sf}"
    identity = lambda df: [(r.partition, r.offset) for r in df.select("partition", "offset").collect()]
    good, bad = identity(topics.kafka_people_decode(spark, folder)), identity(topics.kafka_people_quarantine(spark, folder))
    records = topics.archive(spark, folder).where("topic = 'people-source'")
    assert bad and sorted(good + bad) == sorted(set(identity(records)))
    raw = {(r.partition, r.offset): (r.timestamp, r.value) for r in records.collect()}
    assert all(raw[r.partition, r.offset] == (r.timestamp, r.value) for r in topics.kafka_people_quarantine(spark, folder).collect())
