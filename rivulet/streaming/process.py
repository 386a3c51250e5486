"""Functions on keyed streams that the caller supplies, with state and timers per key.

The caller subclasses ``KeyedFunction``: ``on_row`` sees a key's rows in order,
``on_timer`` is called when a time that it asked for has come, and both may emit
rows. The clock is the largest arrival time so far over all rows of the feed, not
only the key's own. A timer fires before the first row that moves the clock to its
time or past it, whichever key that row has.

Each micro-batch is processed in ``foreachBatch``. Rows are sorted by key and
order and pass through the function one after another, so a task holds one key's
state and never its rows. State and timers are kept in a table in buckets, of
which a batch rewrites only those with a key that it changed. Results therefore
depend neither on how the feed is cut nor on stops and restarts.

On a live feed, ``with_heartbeat`` adds empty rows that move the clock by wall
time, so that timers fire while no line arrives.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from rivulet.functions.text import epoch_ms
from rivulet.operators.scan import keyed_scan
from rivulet.streaming.batches import _carried, _write_batch
from rivulet.streaming.buckets import BucketTable

STATE = "key string, state string, timers array<long>"


class Key:
    """What a function knows of the key at hand: its name, a state that JSON can hold, the clock and pending timers."""

    def __init__(self, name: str, state: Any = None, timers: Iterable[int] = ()):
        self.name, self.state, self.timers, self.now = name, state, sorted(timers), 0

    def set_timer(self, at: int) -> None:
        if at not in self.timers:
            self.timers = sorted([*self.timers, at])

    def clear_timers(self) -> None:
        self.timers = []


class KeyedFunction:
    """Subclass this; ``output`` is the schema of the rows that both methods emit, as tuples."""

    output: str

    def on_row(self, key: Key, row: dict[str, Any]) -> Iterable[tuple]:
        return ()

    def on_timer(self, key: Key, at: int) -> Iterable[tuple]:
        return ()


def _fire(function: KeyedFunction, key: Key, clock: int) -> Iterator[tuple]:
    while key.timers and key.timers[0] <= clock:
        key.now = key.timers.pop(0)
        yield from function.on_timer(key, key.now)


def _walk(function: KeyedFunction, clock: int, schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows sorted by key, each key's saved state first -> emitted rows and new states; ``clock`` is the time after the last row."""
    names = [f.name for f in schema.field("emitted").type]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, found = None, []

        def leave() -> None:
            found.extend((row, None) for row in _fire(function, key, clock))
            found.append((None, {"key": key.name, "state": json.dumps(key.state), "timers": key.timers}))

        def batch_of_found() -> pa.RecordBatch:
            rows = [{"emitted": row and dict(zip(names, row, strict=True)), "saved": saved} for row, saved in found]
            found.clear()
            return pa.RecordBatch.from_pylist(rows, schema)

        for batch in batches:
            for one in batch.to_pylist():
                if key is None or one["key"] != key.name:
                    if key is not None:
                        leave()
                    key = Key(one["key"])
                if one["saved"] is not None:
                    key = Key(one["key"], json.loads(one["saved"]["state"]), one["saved"]["timers"])
                    continue
                found.extend((row, None) for row in _fire(function, key, one["clock"]))
                key.now = one["clock"]
                found.extend((row, None) for row in function.on_row(key, one["row"]))
            yield batch_of_found()
        if key is not None:
            leave()
            yield batch_of_found()

    return run


def first_at(times: DataFrame, time_ms: str, clock: DataFrame) -> DataFrame:
    """Add ``reached_seq``: the first ``seq`` at which the running ``clock`` (seq, clock) is at or past a row's time, else null.

    Both tables are laid out by time in blocks, so no task holds all of either.
    """
    steps = clock.groupBy("clock").agg(F.min("seq").alias("_seq")).select((-F.col("clock")).alias("_back"), F.lit(0).alias("_kind"), "_seq")
    asked = times.select("*", (-F.col(time_ms)).alias("_back"), F.lit(1).alias("_kind"))
    found = keyed_scan(steps.unionByName(asked, allowMissingColumns=True), [], ["_back", "_kind"], running={"reached_seq": ("min", F.col("_seq"))})
    return found.where("_kind = 1").select(*times.columns, "reached_seq")


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """A live feed with ``arrival_time``, and in every micro-batch a row that is empty but for it, so that batches go on without input."""
    if "arrival_time" not in stream.columns:
        stream = stream.withColumn("arrival_time", F.current_timestamp())
    ticks = stream.sparkSession.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).option("numPartitions", 1).load()
    ticks = ticks.select(F.current_timestamp().alias("arrival_time"))
    return stream.unionByName(ticks, allowMissingColumns=True)


def process_batches(function: KeyedFunction, columns: list[str], emit: Callable[[DataFrame, DataFrame, int], None], state: str,
                    key: str = "id", buckets: int = 16) -> Callable[[DataFrame, int], None]:
    """foreachBatch step that runs ``function`` over rows with ``seq``, ``arrival_time``, ``key`` and ``columns``.

    Rows with a null key move the clock and reach no function; those without a
    ``seq``, too, come after all others of their batch. ``emit(rows, clock, batch_id)``
    gets what the function emitted and the batch's running clock (seq, clock).
    """
    table = BucketTable(f"{state}/keys", ["key"], STATE, buckets)
    output = StructType.fromDDL(function.output)
    saved = StructType([StructField("key", StringType()), StructField("state", StringType()), StructField("timers", ArrayType(LongType()))])
    result = StructType([StructField("emitted", output), StructField("saved", saved)])

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carried = _carried(spark, f"{state}/clock", batch_id)
        before = carried.first()["clock"] if carried is not None else None
        timed = batch.select("seq", F.col(key).alias("key"), F.struct("seq", *columns).alias("row"), epoch_ms(F.col("arrival_time")).alias("_ms"))
        latest = timed.agg(F.max("_ms")).first()[0]
        now = max((t for t in (before, latest) if t is not None), default=0)

        running = keyed_scan(timed.where("seq is not null"), [], ["seq"], running={"clock": ("max", F.col("_ms"))})
        running = running.withColumn("clock", F.greatest("clock", F.lit(before).cast("long"))).drop("_ms").persist()
        rows = running.where("key is not null")
        old = table.read(spark, batch_id).join(rows.select("key").distinct().withColumn("_new", F.lit(True)), "key", "left")
        old = old.where(F.coalesce("_new", F.array_min("timers") <= now))  # the others have nothing to do
        old = old.select("key", F.struct("key", "state", "timers").alias("saved"))
        ordered = rows.unionByName(old, allowMissingColumns=True).repartition("key").sortWithinPartitions("key", F.asc_nulls_first("seq"))
        walked = ordered.mapInArrow(_walk(function, now, to_arrow_schema(result)), result).persist()

        emit(walked.where("emitted is not null").select("emitted.*"), running.select("seq", "clock"), batch_id)
        table.write(walked.where("saved is not null").select("saved.*"), batch_id)
        _write_batch(spark.createDataFrame([(now,)], "clock long"), f"{state}/clock", batch_id)
        walked.unpersist()
        running.unpersist()

    return process
