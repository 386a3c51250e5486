"""Streaming results do not depend on how the stream is cut into micro-batches."""

import pytest

from rivulet.streaming import jobs as stream_jobs
from rivulet.streaming import queries as streamq
from tests.compare import rows_of
from tests.conftest import data_dir

CASES = [
    (streamq, "stream_jump_alert"),
    (streamq, "stream_rise_alert_rearming"),
    (streamq, "stream_window_tumbling_max"),
    (streamq, "stream_running_sum_global"),
    (streamq, "stream_readings_dedup"),
    (streamq, "stream_sliding_max_count"),
    (stream_jobs, "socket_wordcount_job"),
    (stream_jobs, "jdbc_upsert_job"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_same_result_for_any_cut(spark, monkeypatch, module, name):
    folder = data_dir("odd")
    results = []
    for chunks in (1, 2, 5):
        monkeypatch.setattr(module, "CHUNKS", chunks)
        df = getattr(module, name)(spark, folder)
        results.append(rows_of(df.toPandas(), sorted(df.columns)))
    assert results[0] == results[1] == results[2]
