"""Window maxima of a stream that also say what came too late, and correct themselves.

Every micro-batch judges its rows one by one against the largest event time before
them, adds them to the counts of their windows, and emits the windows that it
closes. A reading that comes after its window closed is dropped, but counted, and
the window's row is emitted again. The windows are kept in one bucket per stretch
of event time, so a batch reads and rewrites the recent ones and those that late
readings fall into, however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.scan import task_count
from rivulet.operators.windows import late_drop_window_max, with_tumbling_window
from rivulet.streaming.batches import _carried, _write_batch
from rivulet.streaming.buckets import BucketTable
from rivulet.streaming.runner import FLUSH_AT

WINDOW = "id string, window_start_ms long, window_end_ms long, max_temperature double, kept long, dropped long, out_of_order long"
COUNTS = ["kept", "dropped", "out_of_order"]
#: Event time that one bucket of windows covers.
STRETCH_MS = 6 * 3600 * 1000


def late_count_batches(out: str, state: str, size_ms: int = 8000, bound_ms: int = 1000) -> Callable[[DataFrame, int], None]:
    """foreachBatch step over readings (seq, id, ts_ms, temperature, arrival_time); emitted rows go to ``out``, a part per batch.

    Of several rows for one window the one of the latest batch counts.
    """
    keys = ["id", "window_start_ms"]
    windows = BucketTable(f"{state}/windows", keys, WINDOW, bucket=F.floor(F.coalesce("window_start_ms", F.lit(0)) / STRETCH_MS))

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carried = _carried(spark, f"{state}/clock", batch_id)
        before = carried.first()["latest"] if carried is not None else None
        rows = batch.where("id is not null and ts_ms is not null and temperature is not null").select("seq", "id", "ts_ms", "temperature")
        # All that is asked of the batch as a whole, in one pass.
        usable = F.col("id").isNotNull() & F.col("ts_ms").isNotNull() & F.col("temperature").isNotNull()
        seen = with_tumbling_window(batch, "ts_ms", size_ms).agg(
            F.max(F.col("arrival_time") >= F.lit(FLUSH_AT)).alias("ends"), F.count(F.when(usable, 1)).alias("rows"),
            F.min(F.when(usable, F.col("seq"))).alias("first"), F.max(F.when(usable, F.col("ts_ms"))).alias("latest"),
            F.collect_set(F.when(usable, windows.bucket)).alias("touched")).first()
        ends, touched = seen["ends"], set(seen["touched"])
        if before is not None and seen["first"] is not None:
            # The largest time so far, as a row before all others; without an id, it counts for no window.
            mark = spark.createDataFrame([(seen["first"] - 1, None, before, 0.0)], "seq long, id string, ts_ms long, temperature double")
            rows = rows.unionByName(mark)
        latest = max((t for t in (before, seen["latest"]) if t is not None), default=None)

        new = late_drop_window_max(
            rows, "id", "seq", "ts_ms", "temperature", size_ms, bound_ms, tasks=task_count(rows, seen["rows"] + 1)).where("id is not null")
        # Touched buckets are rewritten as a whole, so all their windows are merged with the new counts, not only those that change.
        old = windows.read(spark, batch_id, touched.__contains__)
        both = old.withColumn("fresh", F.lit(False)).unionByName(new.withColumn("fresh", F.lit(True)))
        # Dealt out before they are grouped: few windows are in both, so grouping in the tasks that made them would only take memory.
        merged = both.repartition(*keys).groupBy(*keys, "window_end_ms").agg(
            F.max("max_temperature").alias("max_temperature"), *(F.sum(c).alias(c) for c in COUNTS), F.max("fresh").alias("fresh")).persist()

        def closed(upto: int | None) -> Column:
            return F.lit(False) if upto is None else F.coalesce(F.col("window_end_ms") - 1 <= upto - bound_ms, F.lit(False))

        now = F.lit(True) if ends else closed(latest)
        reach = range(0) if before is None else range((before - bound_ms - size_ms) // STRETCH_MS, (latest if not ends else 1 << 62) // STRETCH_MS + 1)
        waiting = windows.read(spark, batch_id, lambda bucket: bucket in reach and bucket not in touched).where(~closed(before) & now)
        _write_batch(merged.where(now & (F.col("fresh") | ~closed(before))).drop("fresh").unionByName(waiting), out, batch_id)
        windows.write(merged, batch_id, whole=touched)
        _write_batch(spark.createDataFrame([(latest,)], "latest long"), f"{state}/clock", batch_id)
        merged.unpersist()

    return process


def last_emitted(rows: DataFrame) -> DataFrame:
    """The row of the latest ``batch`` for each window."""
    # One value at a time: Spark hashes groups of plain numbers, but sorts all rows for a struct.
    return rows.groupBy("id", "window_start_ms", "window_end_ms").agg(
        *(F.max_by(c, "batch").alias(c) for c in ["max_temperature", *COUNTS]))
