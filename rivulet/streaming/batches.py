"""Stream operators whose state spans the whole stream, run per micro-batch.

A running total over every record, or a watermark taken over every record,
is one value for the whole stream; keeping it in a keyed state store would
put every row of a micro-batch through one key. Here each micro-batch is
processed as a batch DataFrame in ``foreachBatch``: the batch's own prefix
scans run in parallel, and only the small carried values (a total, a largest
time, the windows still open) are read from and written to a state folder,
one entry per batch id. A batch re-run after a failure reads the same carried
values and overwrites its own outputs, so outputs stay exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rivulet.operators.scan import keyed_scan
from rivulet.operators.windows import with_tumbling_window


def _carried(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    """The state written by the batch before ``batch_id``, if any.

    Every batch writes its state, so the previous batch id is read directly;
    only when it is missing is the folder searched for the latest earlier one.
    """
    if batch_id == 0:
        return None
    try:
        return spark.read.parquet(f"{folder}/batch={batch_id - 1}")
    except AnalysisException:
        pass
    try:
        states = spark.read.parquet(folder)
    except AnalysisException:
        return None
    last = states.where(F.col("batch") < batch_id).agg(F.max("batch")).first()[0]
    if last is None:
        return None
    return states.where(F.col("batch") == last).drop("batch")


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def running_total_batches(out: str, state: str, order: str = "seq", value: str = "b",
                          result: str = "running_sum"):
    """foreachBatch step: running sum of ``value`` over the whole stream in ``order``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior = _carried(spark, state, batch_id)
        total, has_total = (None, False)
        if prior is not None:
            row = prior.first()
            total, has_total = row["total"], row["has_total"]
        rows = batch.where(F.col(order).isNotNull()).select(order, F.col(value).alias("_v"))
        scanned = keyed_scan(rows, [], [order], running={"_s": ("sum", F.col("_v"))})
        offset = F.lit(total if has_total else None).cast("long")
        summed = F.when(offset.isNull(), F.col("_s")).when(F.col("_s").isNull(), offset).otherwise(
            offset + F.col("_s")
        )
        _write_batch(scanned.select(order, summed.alias(result)), out, batch_id)
        batch_total = rows.agg(F.sum("_v").alias("t")).first()["t"]
        if batch_total is not None:
            total = batch_total if not has_total else total + batch_total
            has_total = True
        carry = spark.createDataFrame([(total, has_total)], "total long, has_total boolean")
        _write_batch(carry, state, batch_id)

    return process


def watermark_window_batches(
    out: str,
    state: str,
    key: str = "id",
    order: str = "seq",
    time_ms: str = "ts_ms",
    value: str = "temperature",
    size_ms: int = 8000,
    bound_ms: int = 1000,
    end_marker: str = "arrival_time",
):
    """foreachBatch step: window maximum under a bounded-out-of-order watermark.

    Before each row, in arrival order across the whole stream, the watermark
    is the largest earlier time minus ``bound_ms``; rows whose window already
    closed are dropped. Windows are emitted once, when the watermark passes
    their end, and the end-of-input record emits those still open.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior = _carried(spark, f"{state}/clock", batch_id)
        max_ts = prior.first()["max_ts"] if prior is not None else None
        usable = F.col(key).isNotNull() & F.col(time_ms).isNotNull() & F.col(value).isNotNull()
        seen = batch.agg(
            F.max(F.when(usable, F.col(time_ms))).alias("t"),
            F.max(F.col(key).isNull() & F.col(end_marker).isNotNull()).alias("end"),
        ).first()
        ending, batch_max = bool(seen["end"]), seen["t"]
        rows = batch.where(
            F.col(key).isNotNull() & F.col(time_ms).isNotNull() & F.col(value).isNotNull()
        ).select(key, order, time_ms, value)
        scanned = keyed_scan(rows, [], [order], running={"_mb": ("max", F.col(time_ms))}, exclusive=["_mb"])
        before = F.greatest(F.col("_mb"), F.lit(max_ts).cast("long"))
        flagged = with_tumbling_window(scanned, time_ms, size_ms)
        late = F.coalesce(F.col("window_end_ms") - 1 <= before - F.lit(bound_ms), F.lit(False))
        partial = (
            flagged.where(~late)
            .groupBy(key, "window_start_ms", "window_end_ms")
            .agg(F.max(value).alias("max_temperature"))
        )
        open_before = _carried(spark, f"{state}/open", batch_id)
        merged = partial if open_before is None else partial.unionByName(open_before)
        merged = merged.groupBy(key, "window_start_ms", "window_end_ms").agg(
            F.max("max_temperature").alias("max_temperature")
        )
        known = [v for v in (max_ts, batch_max) if v is not None]
        new_max = max(known) if known else None
        if ending or new_max is None:
            closed = F.lit(ending)
        else:
            closed = F.col("window_end_ms") - 1 <= F.lit(new_max - bound_ms)
        merged = merged.withColumn("_closed", closed).cache()
        _write_batch(merged.where("_closed").drop("_closed"), out, batch_id)
        _write_batch(merged.where("NOT _closed").drop("_closed"), f"{state}/open", batch_id)
        merged.unpersist()
        clock = spark.createDataFrame([(new_max,)], "max_ts long")
        _write_batch(clock, f"{state}/clock", batch_id)

    return process


def update_batches(out: str):
    """foreachBatch step for update-mode aggregates: each batch's changed rows,
    kept per batch id, so the latest row per key is the current value."""

    def process(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, out, batch_id)

    return process


def first_arrivals(stream: DataFrame, identity: list[str], order: str = "seq") -> DataFrame:
    """Streaming aggregate keeping each identity's first arrival (smallest ``order``).

    ``current_timestamp()`` is fixed per micro-batch, so ``since`` is the batch
    that first touched the identity and ``touched`` the latest one. The state
    store holds one row per identity, JVM-side, and the aggregate is partial
    on every task, so a reading delivered many times is reduced before the
    shuffle.
    """
    cols = stream.columns
    rest = [c for c in cols if c != order]
    stamped = stream.withColumn("_batch_time", F.current_timestamp())
    return stamped.groupBy(*identity).agg(
        F.min(F.struct(order, *rest)).alias("first"),
        F.min("_batch_time").alias("since"),
        F.max("_batch_time").alias("touched"),
    ).select(*[F.col(f"first.{c}").alias(c) for c in cols], "since", "touched")


def new_first_arrivals(out: str):
    """foreachBatch step for ``first_arrivals`` in update mode: write the
    identities this batch saw for the first time; copies seen later are not
    written again."""

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.where(F.col("since") == F.col("touched")).drop("since", "touched")
        _write_batch(fresh, out, batch_id)

    return process


def running_count_batches(
    out: str,
    state: str,
    key: str,
    order: list[str],
    rows_of,
    block_span: int | None = None,
    after=None,
):
    """foreachBatch step: running count per key across the whole stream.

    ``rows_of(batch)`` gives the rows to count (with ``key`` and ``order``).
    The counts come from a blocked scan over the batch, which begins with the
    totals of earlier batches: one row per key, from the previous batch's state.
    The new totals are written as this batch's state. ``after(rows, batch_id)``
    may write more outputs from the counted rows.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = rows_of(batch)
        prior = _carried(spark, state, batch_id)
        counts = {"count": ("sum", F.col("_total"))}
        if prior is None:
            scanned = keyed_scan(rows.withColumn("_total", F.lit(1).cast("long")), [key], order, running=counts, block_span=block_span)
        else:
            # Each key's earlier total is its first row, so the scan itself adds it and no join gathers a key's rows.
            first = prior.withColumn(order[0], F.lit(-(2**62)))
            every = rows.withColumn("_total", F.lit(1).cast("long")).unionByName(first, allowMissingColumns=True)
            scanned = keyed_scan(every, [key], order, running=counts, block_span=block_span).where(F.col(order[0]) != -(2**62))
        counted = scanned.drop("_total")
        counted = counted.persist()
        _write_batch(counted, out, batch_id)
        if after is not None:
            after(counted, batch_id)
        batch_totals = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        if prior is None:
            totals = batch_totals.select(key, F.col("_n").alias("_total"))
        else:
            totals = prior.join(batch_totals, on=key, how="full_outer").select(
                key, (F.coalesce(F.col("_total"), F.lit(0)) + F.coalesce(F.col("_n"), F.lit(0))).alias("_total")
            )
        _write_batch(totals, state, batch_id)
        counted.unpersist()

    return process
