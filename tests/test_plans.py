"""Physical plans: filters and columns reach the scan, batch operators stay in
the JVM, and no window runs over all input rows in one partition."""

import re

import pytest

from rivulet.plans import people, sensor, text, topics
from tests.conftest import data_dir

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JVM_ONLY = {
    "window_tumbling_max": sensor.window_tumbling_max,
    "window_tumbling_count": sensor.window_tumbling_count,
    "window_sliding_max_count": sensor.window_sliding_max_count,
    "window_late_drop": sensor.window_late_drop,
    "jump_alert": sensor.jump_alert,
    "sensor_readings_dedup": sensor.sensor_readings_dedup,
    "parse_sensor_lines": sensor.parse_sensor,
    "table_retract_stream": people.table_retract_stream,
    "running_sum_global": people.running_sum_global,
    "keyed_running_sum": people.keyed_running_sum,
    "jdbc_upsert": people.jdbc_upsert,
    "running_wordcount": text.running_wordcount,
    "decoded_sensor_topic": lambda spark, folder: topics.sensor_records(topics.archive(spark, folder)).good,
    "kafka_start_offsets": topics.kafka_start_offsets,
}


def physical(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize("name", sorted(JVM_ONLY))
def test_batch_operator_has_no_python(spark, name):
    plan = physical(JVM_ONLY[name](spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("name", sorted(JVM_ONLY))
def test_single_partition_only_for_block_tables(spark, name):
    lines = physical(JVM_ONLY[name](spark, data_dir("sf0.001"))).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1] if i + 1 < len(lines) else ""
            assert "HashAggregate" in below, "\n".join(lines[i - 2:i + 3])


def test_filters_and_columns_reach_the_scan(spark):
    plan = physical(sensor.window_tumbling_max(spark, data_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(ts_ms\)", plan)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert schema == "id:string,ts_ms:bigint,temperature:double"


def test_hot_key_window_is_split_by_block(spark):
    plan = physical(sensor.jump_alert(spark, data_dir("sf0.001")))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("_scan_block" in w for w in windows)
