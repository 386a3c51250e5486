"""Counts that go on from batch to batch."""

from rivulet.streaming.batches import update_batches
from rivulet.streaming.keyed import sliding_count_batches
from tests.compare import counting_reads


def test_sliding_counts_go_on_and_read_a_batch_few_times(spark, scratch):
    """Made-up readings of two sensors, one without a name, and a batch without rows."""
    rows = [(seq, "ab"[seq % 2], 1000 * seq) for seq in range(40)] + [(40, None, 0)]
    step = sliding_count_batches(update_batches(f"{scratch}/out"), f"{scratch}/state", 5000, 5000)
    for batch_id, part in enumerate([rows[:20], [], rows[20:]]):
        batch, read = counting_reads(spark.createDataFrame(part, "seq long, id string, t long"))
        step(batch, batch_id)
        assert read.value <= 6 * len(part)
    found = spark.read.parquet(f"{scratch}/out").groupBy("id", "window_start_ms").agg({"max_count": "max"})
    expected = {("ab"[seq % 2], 1000 * seq // 5000 * 5000): seq // 2 + 1 for seq in range(40)}
    assert {(r[0], r[1]): r[2] for r in found.collect()} == expected
