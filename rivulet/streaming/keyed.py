"""Stream operators with state per key, run per micro-batch.

A micro-batch may hold any share of one key's rows, so no step gathers a key's
rows in memory. Each function here gives a ``foreachBatch`` step that runs the
blocked scans of the batch operators over the micro-batch. What earlier
batches leave of a key is one row, which is put before the key's new rows. These
rows are kept in buckets, and a batch reads only the keys that it has rows of and
rewrites only their buckets. A batch re-run after a failure reads the same state
and overwrites its own.

``emit(rows, batch_id)`` writes a step's result. Rows whose key is null are
skipped; one of them is the end-of-input record (see ``rivulet.streaming.runner``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators import alerts
from rivulet.operators.scan import keyed_scan, task_count
from rivulet.operators.tables import count_changes
from rivulet.operators.windows import with_sliding_windows
from rivulet.streaming.buckets import BucketTable
from rivulet.streaming.runner import FLUSH_AT

Emit = Callable[[DataFrame, int], None]
Write = Callable[[DataFrame], None]


def _resumed(emit: Emit, state: str, columns: list[Column], handle: Callable[[DataFrame, Column, bool, Write, Write], None]):
    """foreachBatch step over ``columns`` of the rows with a key, after one row per key from earlier batches.

    ``handle(rows, new, ends, write, keep)`` passes the result to ``write`` and
    the rows to carry on, without ``seq``, to ``keep``. ``new`` is true for the
    batch's own rows, ``ends`` if the end-of-input record is among them.
    """

    tables: list[BucketTable] = []

    def process(batch: DataFrame, batch_id: int) -> None:
        late = F.col("arrival_time") >= F.lit(FLUSH_AT) if "arrival_time" in batch.columns else F.lit(False)
        first, ends = batch.agg(F.min("seq"), F.max(late)).first()
        first = first or 0
        rows = batch.where(F.col("id").isNotNull()).select("seq", "id", *columns)
        if not tables:
            tables.append(BucketTable(state, ["id"], rows.drop("seq").schema))
        prior = tables[0].read(batch.sparkSession, batch_id)
        if not ends:  # at the end of the feed every key may have something left to report
            prior = prior.join(rows.select("id").distinct(), "id", "left_semi")
        rows = rows.unionByName(prior.withColumn("seq", F.lit(first - 1).cast("long")))

        def keep(left: DataFrame) -> None:
            missing = {f.name: F.lit(None).cast(f.dataType) for f in tables[0].schema if f.name not in left.columns}
            tables[0].write(left.withColumns(missing), batch_id)

        handle(rows, F.col("seq") >= first, bool(ends), lambda out: emit(out, batch_id), keep)

    return process


def jump_alert_batches(emit: Emit, state: str, threshold: float = 10.0):
    """Alert when a reading differs from the key's previous one by more than ``threshold``."""

    def handle(rows: DataFrame, new: Column, ends: bool, write: Write, keep: Write) -> None:
        write(alerts.jump_alert(rows, threshold=threshold))
        known = rows.where(F.col("temperature").isNotNull())
        keep(known.groupBy("id").agg(F.max_by("temperature", "seq").alias("temperature")))

    return _resumed(emit, state, [F.col("temperature")], handle)


def rise_alert_batches(emit: Emit, state: str, delay_ms: int, rearm: bool):
    """Alert when a key's value rose and did not fall for ``delay_ms``; see ``alerts.rise_alert``.

    Timers still pending fire once the end-of-input record arrives.
    """

    def handle(rows: DataFrame, new: Column, ends: bool, write: Write, keep: Write) -> None:
        rows = rows.where(F.col("t").isNotNull() & F.col("v").isNotNull())
        walked = alerts.rise_timers(rows, delay_ms, rearm).persist()
        fires = F.col("fired").isNull() | (~F.col("fired") & F.lit(ends))
        write(walked.where(fires).select("id", "alert_ms"))
        pending = alerts.PENDING if not ends else alerts.IDLE if rearm else alerts.FIRED
        timers = walked.where(F.col("fired").isNotNull()).select(
            "id", F.when(F.col("fired"), alerts.FIRED).otherwise(pending).alias("kind"), F.col("alert_ms").alias("until"))
        last = rows.groupBy("id").agg(F.max("t").alias("t"), F.max_by("v", "seq").alias("v"))
        keep(last.join(timers, "id", "left").fillna({"kind": alerts.IDLE, "until": 0}))
        walked.unpersist()

    columns = [F.col("ts_ms").alias("t"), F.col("temperature").alias("v"),
               F.lit(alerts.READING).alias("kind"), F.lit(0).cast("long").alias("until")]
    return _resumed(emit, state, columns, handle)


SUM_OUTPUT = "seq long, id long, name string, score_sum double"


def walk_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Running score sum over rows sorted by id and seq; the name is the id's first row's.

    Scores are added one by one, so that cuts between batches don't change how
    a sum rounds. Only the current id's total and name are held.
    """
    last, total, seen, name = None, 0.0, False, None
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        valid = batch.column("score").is_valid().to_numpy(zero_copy_only=False)
        scores = pc.fill_null(batch.column("score"), 0.0).to_numpy(zero_copy_only=False)
        sums, known, names = np.empty(len(ids)), np.empty(len(ids), dtype=bool), []
        starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)]):
            if ids[a] != last:
                last, total, seen, name = ids[a], 0.0, False, batch.column("name")[a].as_py()
            sums[a:b] = np.cumsum(np.r_[total, scores[a:b]])[1:]
            known[a:b] = np.logical_or.accumulate(valid[a:b]) | seen
            total, seen = sums[b - 1], known[b - 1]
            names += [name] * (b - a)
        yield pa.RecordBatch.from_arrays(
            [batch.column("seq"), batch.column("id"), pa.array(names, pa.string()), pa.array(sums, mask=~known, from_pandas=False)],
            names=["seq", "id", "name", "score_sum"])


def running_sum_batches(emit: Emit, state: str):
    """Running score sum per id. An id's rows pass through one task, in order, which takes time but not memory."""

    def handle(rows: DataFrame, new: Column, ends: bool, write: Write, keep: Write) -> None:
        ordered = rows.repartition("id").sortWithinPartitions("id", "seq").select("seq", "id", "name", "score")
        sums = ordered.mapInArrow(walk_sums, SUM_OUTPUT).persist()
        write(sums.where(new))
        last = F.max_by(F.struct("name", F.col("score_sum").alias("score")), "seq").alias("last")
        keep(sums.groupBy("id").agg(last).select("id", "last.*"))
        sums.unpersist()

    return _resumed(emit, state, [F.col("name"), F.col("score")], handle)


def _count_batches(emit: Emit, state: str, columns: list[Column], result_of: Callable[[DataFrame], DataFrame]):
    """``result_of`` rows with their key's running count ``_c``; the row carried for a key weighs as much as all its earlier rows."""

    def handle(rows: DataFrame, new: Column, ends: bool, write: Write, keep: Write) -> None:
        # One row per key gives the counts to carry on and, added up, the number of rows to scan.
        totals = rows.groupBy("id").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("rows")).persist()
        tasks = task_count(rows, totals.agg(F.sum("rows")).first()[0] or 0)
        write(result_of(keyed_scan(rows, ["id"], ["seq"], running={"_c": ("sum", F.col("n"))}, tasks=tasks).where(new)))
        keep(totals.select("id", "n"))
        totals.unpersist()

    return _resumed(emit, state, [F.lit(1).cast("long").alias("n"), *columns], handle)


def retract_count_batches(emit: Emit, state: str):
    """Per-id count as a retract changelog: withdraw the old count, add the new."""
    return _count_batches(emit, state, [], count_changes)


def sliding_count_batches(emit: Emit, state: str, size_ms: int, slide_ms: int):
    """Running count per key, reported as the largest count per sliding window of
    times ``t`` among this micro-batch's rows (partial maxima; merge them with ``max``)."""

    def largest(counted: DataFrame) -> DataFrame:
        windows = with_sliding_windows(counted, "t", size_ms, slide_ms).groupBy("id", "window_start_ms", "window_end_ms")
        return windows.agg(F.max("_c").alias("max_count"))

    return _count_batches(emit, state, [F.col("t")], largest)
