"""Every query that parses raw input keeps what it could not read."""

import pytest

from rivulet.plans import people, sensor, topics
from tests.conftest import data_dir

CASES = [
    (sensor.parse_sensor, sensor.sensor_quarantine), (people.parse_people, people.people_quarantine), (people.people_lines_upsert, people.people_quarantine),
    (topics.kafka_sensor_readings, topics.kafka_sensor_quarantine), (topics.kafka_sensor_window_max, topics.kafka_sensor_quarantine),
    (topics.kafka_people_decode, topics.kafka_people_quarantine)]


@pytest.mark.parametrize("query,rejected", CASES, ids=[query.__name__ for query, _ in CASES])
def test_rejected_rows_are_written(spark, scratch, query, rejected):
    found = query(spark, data_dir("odd"), out=f"{scratch}/out")
    assert found.count() > 0
    kept, expected = spark.read.parquet(f"{scratch}/out/quarantine"), rejected(spark, data_dir("odd"))
    assert sorted(map(str, kept.select(*expected.columns).collect())) == sorted(map(str, expected.collect()))
    assert kept.count() > 0


def test_typed_readings_and_people_are_tables(spark, scratch):
    readings = topics.kafka_sensor_readings(spark, data_dir("odd"), out=f"{scratch}/readings")
    assert sorted(map(str, spark.read.parquet(f"{scratch}/readings/typed").collect())) == sorted(map(str, readings.collect()))
    table = people.people_lines_upsert(spark, data_dir("odd"), out=f"{scratch}/people")
    assert spark.read.parquet(f"{scratch}/people/people").count() == table.count() > 0
