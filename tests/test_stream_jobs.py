"""The feed jobs run as streams (chunks with restarts) equal their batch runs."""

import pytest

from rivulet.plans import jobs as batch_jobs
from rivulet.streaming import jobs as stream_jobs
from tests.compare import rows_of
from tests.conftest import data_dir

NAMES = [
    "jump_alert_job",
    "rise_alert_latched_job",
    "rise_alert_rearming_job",
    "cold_side_output_job",
    "sensor_window_max_job",
    "sensor_arrival_window_max_job",
    "char_window_count_job",
    "table_sql_job",
    "keyed_running_sum_job",
    "split_select_job",
    "filter_function_job",
    "kafka_relay_job",
    "kafka_consume_job",
    "kafka_people_sink_job",
    "jdbc_upsert_job",
    "redis_people_sink_job",
    "jdbc_redis_fanout_job",
    "connect_comap_job",
    "socket_wordcount_job",
    "line_count_sliding_max_job",
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_stream_job_equals_batch_job(spark, name, sf):
    folder = data_dir(sf)
    streamed = getattr(stream_jobs, name)(spark, folder)
    batch = getattr(batch_jobs, name)(spark, folder)
    cols = batch.columns
    assert sorted(streamed.columns) == sorted(cols)
    assert rows_of(streamed.toPandas(), cols) == rows_of(batch.toPandas(), cols)
