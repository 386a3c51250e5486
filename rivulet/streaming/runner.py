"""Running streaming jobs over a feed that arrives as files.

``replay`` backfills a streaming job from a table: the table is cut into
ranges of its arrival order, each range lands in the job's source folder as
new files, and the job is started with ``availableNow``, runs until it has
read them, and stops. The next range starts the job again from its
checkpoint. So a backfill exercises exactly what a live job does across
restarts: state and source position are restored from the checkpoint, and
the sink's own log keeps output exactly once.

A feed that ends can be closed with ``end_of_input``: a record whose
arrival time lies past any real one and whose key is null. It moves the
event-time watermark beyond every open window and timer, so they close and
fire; operators skip null keys, so it leaves no row of its own.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField, StructType

from rivulet.session import run_folder

# Arrival time of the end-of-input record, and the time from which an arrival
# means that the feed has ended: far beyond any real arrival.
END_OF_INPUT = datetime(2200, 1, 2, tzinfo=timezone.utc)
FLUSH_AT = datetime(2200, 1, 1, tzinfo=timezone.utc)


def order_ranges(df: DataFrame, order: str, chunks: int) -> list[tuple[int, int]]:
    """``chunks`` half-open ranges of ``order`` covering the table evenly by value."""
    lo, hi = df.agg(F.min(order), F.max(order)).first()
    if lo is None:
        return []
    step = max(1, (hi - lo + chunks) // chunks)
    return [(lo + i * step, lo + (i + 1) * step) for i in range(chunks) if lo + i * step <= hi]


def end_of_input(df: DataFrame, time_col: str = "arrival_time", at: datetime = END_OF_INPUT) -> DataFrame:
    """The end-of-input record for a feed shaped like ``df``, as one file."""
    cols = [
        (F.lit(at) if f.name == time_col else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in df.schema.fields
    ]
    return df.sparkSession.range(0, 1, 1, 1).select(*cols)


def run_available(writer: DataStreamWriter, checkpoint: str, timeout_s: int | None = None) -> None:
    """Run a streaming query until it has read everything available, then stop it."""
    run_all_available({"": (writer, checkpoint)}, timeout_s)


def run_all_available(writers: dict[str, tuple[DataStreamWriter, str]], timeout_s: int | None = None) -> None:
    """Start several queries together, each until it has read everything
    available, wait for all of them, and stop them; the first failure is raised.
    They may take as long as they need unless ``timeout_s`` is given."""
    queries = [w.option("checkpointLocation", ck).trigger(availableNow=True).start() for w, ck in writers.values()]
    try:
        for query in queries:
            finished = query.awaitTermination(timeout_s)  # None where there is no limit
            if query.exception() is not None:
                raise query.exception()
            if finished is False:
                raise TimeoutError(f"streaming query did not finish in {timeout_s} s")
    finally:
        for query in queries:
            query.stop()


def start_live(built, checkpoint: str, every: str = "60 seconds") -> list:
    """Start a job's writers on a live source, committing state and source
    position every ``every``; returns the running queries."""
    writers = built.items() if isinstance(built, dict) else [("", built)]
    return [
        w.option("checkpointLocation", f"{checkpoint}/{name}" if name else checkpoint)
        .trigger(processingTime=every)
        .start()
        for name, w in writers
    ]


def _run_all(built, checkpoint: str) -> None:
    if isinstance(built, dict):
        run_all_available({name: (w, f"{checkpoint}/{name}") for name, w in built.items()})
    else:
        run_available(built, checkpoint)


def replay(
    spark: SparkSession,
    table: DataFrame,
    order: str,
    build: Callable[[DataFrame, str], DataStreamWriter | dict[str, DataStreamWriter]],
    name: str,
    chunks: int = 3,
    close_with_time: str | None = None,
    folder: str | None = None,
) -> str:
    """Backfill a streaming job from ``table`` in ``chunks`` arrival-order ranges.

    ``build(stream, out)`` turns the source stream into an unstarted writer,
    or a dict of named writers (each its own query and checkpoint), whose
    output goes below ``out``. With ``close_with_time`` an end-of-input
    record is fed last. Returns the run folder; the output is in ``<run>/out``.
    """
    base = folder or run_folder(spark, name)
    src, ck, out = f"{base}/source", f"{base}/checkpoint", f"{base}/out"
    # Nullable throughout: the end-of-input record has a null key.
    schema = StructType([StructField(f.name, f.dataType, True) for f in table.schema.fields])
    pieces = [table.where((F.col(order) >= lo) & (F.col(order) < hi)) for lo, hi in order_ranges(table, order, chunks)]
    for piece in pieces or [table.limit(0)]:  # an empty feed runs once, to give an empty result
        piece.write.mode("append").parquet(src)
        stream = spark.readStream.schema(schema).parquet(src)
        _run_all(build(stream, out), ck)
    if close_with_time:
        # The first record moves the watermark; a micro-batch acts only on a
        # watermark set by an earlier batch of the same run, so a second
        # record, one file per micro-batch, lets the job close and fire
        # everything the first one passed.
        end_of_input(table, close_with_time).write.mode("append").parquet(src)
        later = END_OF_INPUT + timedelta(days=1)
        end_of_input(table, close_with_time, later).write.mode("append").parquet(src)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
        _run_all(build(stream, out), ck)
    return base


def replay_sources(
    spark: SparkSession,
    tables: dict[str, tuple[DataFrame, str]],
    build: Callable[[dict[str, DataFrame], str], DataStreamWriter | dict[str, DataStreamWriter]],
    name: str,
    chunks: int = 3,
) -> str:
    """Backfill a job that reads several streams at once.

    ``tables`` maps a source name to (table, order column); each table is cut
    into ``chunks`` ranges of its own order, and range i of every table
    arrives before the job's i-th run. ``build(streams, out)`` gets one
    stream per source name.
    """
    base = run_folder(spark, name)
    ck, out = f"{base}/checkpoint", f"{base}/out"
    plans = {}
    for source, (table, order) in tables.items():
        schema = StructType([StructField(f.name, f.dataType, True) for f in table.schema.fields])
        ranges = order_ranges(table, order, chunks)
        plans[source] = (table, order, schema, ranges)
    for i in range(chunks):
        for source, (table, order, _, ranges) in plans.items():
            if i < len(ranges):
                lo, hi = ranges[i]
                table.where((F.col(order) >= lo) & (F.col(order) < hi)).write.mode("append").parquet(
                    f"{base}/source/{source}"
                )
        streams = {
            source: spark.readStream.schema(schema).parquet(f"{base}/source/{source}")
            for source, (_, _, schema, _) in plans.items()
        }
        _run_all(build(streams, out), ck)
    return base
