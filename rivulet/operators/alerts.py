"""Per-sensor alerts over readings taken in arrival order.

``jump_alert``   a reading differs from the previous one by more than a threshold.
``rise_alert``   a reading rose and did not fall for a delay (a timer per sensor).

A stream job keeps this state per sensor; on a table the state is recovered
from the ordered rows with scans, without Python. Only ``rise_timers``, which goes
on from earlier state, walks its readings in a small helper.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.scan import DEFAULT_BLOCK_SPAN, keyed_scan, task_count


def jump_alert(
    df: DataFrame,
    key: str = "id",
    order: str = "seq",
    value: str = "temperature",
    threshold: float = 10.0,
    initial: float | None = None,
    block_span: int = DEFAULT_BLOCK_SPAN,
) -> DataFrame:
    """Rows whose value differs from the key's previous value by more than ``threshold``.

    Rows with a null value are skipped. With ``initial=None`` a key's first row
    only stores its value; with a number, the first row is compared with it
    (a seed of 0.0 makes a first reading beyond the threshold alert). A comparison involving NaN
    is false. Output: ``order, key, prev_<value>, value``.
    """
    rows = df.where(F.col(value).isNotNull()).select(order, key, value)
    scanned = keyed_scan(
        rows, [key], [order], previous={"_prev": F.col(value)}, block_span=block_span
    )
    prev = F.col("_prev")
    if initial is not None:
        prev = F.when(F.col("_has_prev__prev"), prev).otherwise(F.lit(float(initial)))
    diff = F.abs(F.col(value) - prev)
    alert = diff.isNotNull() & ~F.isnan(diff) & (diff > F.lit(float(threshold)))
    return scanned.where(alert).select(
        order, key, prev.alias(f"prev_{value}"), F.col(value)
    )


TIMER_SCHEMA = "id string, alert_ms long, fired boolean"
#: What a row of ``rise_timers`` is: a reading, or a key's state with no timer, a pending or a fired one.
READING, IDLE, PENDING, FIRED = range(4)


def _timer_frame(found: list[tuple[str, int, bool | None]]) -> pd.DataFrame:
    ids, alert_ms, fired = zip(*found)
    return pd.DataFrame({"id": pd.Series(ids, dtype="string"), "alert_ms": pd.Series(alert_ms, dtype="int64"),
                         "fired": pd.Series(fired, dtype="boolean")})


def _walk_runs(delay_ms: int, rearm: bool):
    """Walk runs of readings (rows sorted by id, run, seq) and emit alerts.

    A run starts with no deadline, or with a key's earlier state. Per reading, in order: a set, unfired
    deadline at or before the key's clock fires; then a rise with no deadline
    sets one at clock + delay, while a fall or a previous value of exactly 0.0
    clears it; a latched deadline that fired stays set until cleared. Rows
    stream through in Arrow batches and only the current run's state is held,
    so a long run costs time, not memory.

    A timer still set when its run ends is returned with its flag ``fired``;
    alerts have a null there. Only a key's last run can end so, because the
    fall that ends any other clears the timer. What a batch of rows gives is
    returned as one frame, however many keys end in it.
    """

    def walk(batches):
        cur_id, cur_run = None, None
        deadline, fired = None, False
        for pdf in batches:
            v = pdf["v"].to_numpy(np.float64)
            prev = pdf["prev"].to_numpy(np.float64)
            with np.errstate(invalid="ignore"):
                rise = v > prev
                clear = (v < prev) | (prev == 0.0)
            found = []
            # Plain lists: reading single values from arrays takes several times as long.
            columns = [pdf[name].tolist() for name in ("id", "run", "now", "kind", "until")]
            for key, run, now, kind, until, rises, clears in zip(*columns, rise.tolist(), clear.tolist()):
                if run != cur_run or key != cur_id:
                    if deadline is not None:
                        found.append((cur_id, deadline, fired))
                    cur_id, cur_run = key, run
                    deadline, fired = None, False
                if kind != READING:
                    deadline, fired = (None if kind == IDLE else until), kind == FIRED
                    continue
                if deadline is not None and not fired and deadline <= now:
                    found.append((cur_id, deadline, None))
                    if rearm:
                        deadline = None
                    else:
                        fired = True
                if rises and deadline is None:
                    deadline = now + delay_ms
                    fired = False
                elif clears:
                    deadline, fired = None, False
            if found:
                yield _timer_frame(found)
        if deadline is not None:
            yield _timer_frame([(cur_id, deadline, fired)])

    return walk


def _not_nan(*cols):
    cond = None
    for c in cols:
        part = ~F.isnan(c)
        cond = part if cond is None else cond & part
    return cond


def clock_prev_and_run(rows: DataFrame, block_span: int = DEFAULT_BLOCK_SPAN, tasks: int | None = None) -> DataFrame:
    """Add ``now``, ``prev`` and ``run`` to rows of ``id, seq, t, v`` in one pass.

    ``now`` is the key's largest ``t`` so far, ``prev`` the previous ``v``
    (0.0 before the first), and ``run`` the number of falls (``v < prev``)
    before the row. One window per (key, block of seq) computes the local
    values; a table with one row per (key, block) carries the clock, the last
    value and the fall count from earlier blocks -- the first row of a block
    falls or not against the previous block's last value -- and is joined
    back on (key, block), the partitioning the window already has. Other
    columns are kept.
    """
    others = [c for c in rows.columns if c not in ("id", "seq", "t", "v")]
    # Never null, so the join infers no extra filter on one branch and the
    # window's shuffle is computed once and reused by the block table.
    blk = F.coalesce(F.floor(F.col("seq") / F.lit(block_span)).cast("long"), F.lit(-1))
    data = rows.withColumn("_blk", blk).repartition(tasks or task_count(rows), "id", "_blk")
    w = Window.partitionBy("id", "_blk").orderBy("seq")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    local_prev = F.lag("v", 1).over(w)
    data = data.withColumns(
        {"_now": F.max("t").over(upto), "_lp": local_prev, "_first": F.row_number().over(w) == 1}
    )
    local_fall = F.when(
        ~F.col("_first") & (F.col("v") < F.col("_lp")) & _not_nan(F.col("v"), F.col("_lp")), 1
    ).otherwise(0)
    data = data.withColumn("_lf", local_fall)
    data = data.withColumn("_lf_before", F.coalesce(F.sum("_lf").over(before), F.lit(0)))

    blocks = data.groupBy("id", "_blk").agg(
        F.max("t").alias("_bt"),
        F.min_by("v", "seq").alias("_bfirst"),
        F.max_by("v", "seq").alias("_blast"),
        F.sum("_lf").alias("_binner"),
    )
    wb = Window.partitionBy("id").orderBy("_blk")
    earlier = wb.rowsBetween(Window.unboundedPreceding, -1)
    first_prev = F.coalesce(F.lag("_blast", 1).over(wb), F.lit(0.0))
    carry = blocks.select(
        "id", "_blk", "_bt", "_bfirst", "_binner",
        F.max("_bt").over(earlier).alias("_cnow"),
        first_prev.alias("_fprev"),
    )
    first_fall = F.when((F.col("_bfirst") < F.col("_fprev")) & _not_nan(F.col("_bfirst"), F.col("_fprev")), 1).otherwise(0)
    carry = carry.withColumn("_ffall", first_fall)
    carry = carry.withColumn(
        "_cfalls", F.coalesce(F.sum(F.col("_binner") + F.col("_ffall")).over(earlier), F.lit(0))
    ).select("id", "_blk", "_cnow", "_fprev", "_ffall", "_cfalls")

    out = data.join(carry, on=["id", "_blk"], how="inner")
    first = F.col("_first")
    return out.select(
        "id", "seq", "t", "v", *others,
        F.greatest(F.col("_cnow"), F.col("_now")).alias("now"),
        F.when(first, F.col("_fprev")).otherwise(F.col("_lp")).alias("prev"),
        (F.col("_cfalls") + F.when(first, F.lit(0)).otherwise(F.col("_ffall") + F.col("_lf_before")))
        .cast("long").alias("run"),
    )


def latched_alerts(rows: DataFrame, delay_ms: int, block_span: int = DEFAULT_BLOCK_SPAN, tasks: int | None = None) -> DataFrame:
    """Alerts of latched timers over rows of ``id, seq, now, v, prev``, without walking them one by one.

    A latched timer is either set or not, and each row is one of four functions of
    that: it sets the timer, clears it, turns it over (a rise from exactly 0.0), or
    leaves it. So the timer after a row is what the last setting or clearing row made
    of it, turned over once for each turn since. Running scans in blocks give both,
    and a run without a fall is spread over as many tasks as it has blocks.

    A timer fires if the clock reaches its deadline by the row that clears it, or if
    nothing clears it.
    """
    known = _not_nan(F.col("v"), F.col("prev"))
    rise, from_zero = known & (F.col("v") > F.col("prev")), F.col("prev") == 0.0
    fixed = F.when(rise & ~from_zero, 1).when((known & (F.col("v") < F.col("prev"))) | (from_zero & ~rise), 0)
    block = F.coalesce(F.floor(F.col("seq") / F.lit(block_span)).cast("long"), F.lit(-1))
    w = Window.partitionBy("id", "_blk").orderBy("seq")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def after(last: Column, turned: Column, start: Column) -> Column:
        """The timer after ``turned`` turns, given the last fixing row and what it was at the start."""
        return F.when(last.isNull(), start + turned).otherwise(last["fixed"] + turned - last["turned"]) % 2

    # Within a block: turns so far, and the last fixing row with the turns up to it.
    # Each step reads the rows before it twice, so they are kept in between instead of being worked out again.
    data = rows.select("id", "seq", "now", block.alias("_blk"), (rise & from_zero).cast("long").alias("turn"), fixed.alias("fixed")).checkpoint()
    data = data.repartition(tasks or task_count(data), "id", "_blk")
    data = data.withColumn("turned", F.sum("turn").over(upto))
    data = data.withColumn("last", F.max(F.when(F.col("fixed").isNotNull(), F.struct("seq", "fixed", "turned"))).over(upto))

    # Between blocks: the same again, with each block as one function.
    earlier = Window.partitionBy("id").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = data.groupBy("id", "_blk").agg(F.max("turned").alias("turns"), F.max("last").alias("last"))
    blocks = blocks.withColumn("turned", F.coalesce(F.sum("turns").over(earlier), F.lit(0)))
    fixing = F.struct("_blk", after(F.col("last"), F.col("turns"), F.lit(0)).alias("fixed"), (F.col("turned") + F.col("turns")).alias("turned"))
    blocks = blocks.withColumn("before", F.max(F.when(F.col("last").isNotNull(), fixing)).over(earlier))
    starts = blocks.select("id", "_blk", after(F.col("before"), F.col("turned"), F.lit(0)).alias("start"))

    states = data.join(starts, ["id", "_blk"]).withColumn("set", after(F.col("last"), F.col("turned"), F.col("start")))
    changes = states.withColumn("was_set", F.coalesce(F.lag("set", 1).over(w), "start")).where("set <> was_set")

    # Rows that set a timer and rows that clear it alternate; going back from the end, each meets the next one first.
    back = changes.select("id", "now", "set", (-F.col("seq")).alias("back")).checkpoint()
    ended = keyed_scan(back, ["id"], ["back"], previous={"cleared": F.col("now")}, block_span=block_span).where("set = 1")
    deadline = F.col("now") + delay_ms
    return ended.where(F.coalesce(F.col("cleared") >= deadline, F.lit(True))).select("id", deadline.alias("alert_ms"))


def rearming_alerts(rows: DataFrame, delay_ms: int, block_span: int = DEFAULT_BLOCK_SPAN, tasks: int | None = None) -> DataFrame:
    """Alerts of timers that re-arm, over rows of ``id, seq, now, v, prev``, without walking them one by one.

    A rise that finds no timer sets one. Whatever ends that timer also tells which
    rise sets the next: the first one from the reading at which it fires, or the first
    one after the reading that clears it. So each rise points to a later one, and those
    that really set timers are reached from the first rise after a fall. Pointers are
    doubled step by step, so a run of n readings takes about log2(n) joins on unique keys.
    """
    known = _not_nan(F.col("v"), F.col("prev"))
    rise = known & (F.col("v") > F.col("prev"))
    clears = (known & (F.col("v") < F.col("prev"))) | (F.col("prev") == 0.0)
    # A scan reads its rows twice. They are kept on disk for it, so that clocks and previous values are worked out once.
    changes = rows.select("id", "seq", "now", rise.alias("rise"), clears.alias("clears")).where("rise or clears").persist(StorageLevel.DISK_ONLY)

    # Forward: number the rises of each id. One that follows no other rise finds no timer.
    events = keyed_scan(changes, ["id"], ["seq"], running={"n": ("count", F.when(F.col("rise"), 1))},
                        previous={"follows": F.col("rise")}, block_span=block_span, tasks=tasks)
    events = events.select((-F.col("seq")).alias("back"), "id", "now", "rise", "clears", "n",
                           (~F.coalesce("follows", F.lit(False))).alias("first"))
    # A fall that follows no rise finds no timer to clear.
    events = events.where("rise or not first").checkpoint()
    changes.unpersist()

    # Backward: the next reading that clears a timer, and the last rise before no timer can be left.
    ended = keyed_scan(
        events, ["id"], ["back"], exclusive=["cleared", "stop"], block_span=block_span,
        running={"cleared": ("max", F.when(F.col("clears"), F.struct("back", "now", "n"))),
                 "stop": ("max", F.when(F.col("clears") & ~F.col("rise"), F.struct("back", "n")))})
    deadline = F.col("now") + delay_ms
    rises = ended.where("rise").select(
        "id", "n", "now", "first", deadline.alias("alert_ms"), F.coalesce(F.col("cleared.now") >= deadline, F.lit(True)).alias("fires"),
        F.col("cleared.n").alias("cleared"), F.coalesce("stop.n", F.lit(2**62)).alias("last")).checkpoint()

    # A timer that fires is followed by the first rise at or after its deadline: search each deadline in the id's clock.
    clock = rises.groupBy("id", F.col("now").alias("at")).agg(F.max("n").alias("passed")).withColumn("kind", F.lit(1))
    sought = rises.where("fires and n < last").select("id", F.col("alert_ms").alias("at"), "n", "first", "last", F.lit(0).alias("kind"))
    # There is at most one of each for a rise, so they needn't be counted.
    found = keyed_scan(clock.unionByName(sought, allowMissingColumns=True), ["id"], ["at", "kind"],
                       running={"before": ("max", F.col("passed"))}, block_span=block_span, tasks=task_count(rises, 2 * rises.count()))
    to_next = found.where("kind = 0").select("id", "n", "first", (F.greatest("before", "n") + 1).alias("next"), "last").unionByName(
        rises.where("not fires").select("id", "n", "first", (F.col("cleared") + 1).alias("next"), "last"))
    hops = to_next.where("next <= last").select("id", "n", "first", "next").checkpoint()

    # Hops from rises that set timers. One without a hop of this length has no longer one either, so only these go on.
    taken = hops.where("first").select("id", "n", "next")
    others = taken.select("id", F.col("next").alias("n"))
    while not hops.isEmpty():
        onward = hops.select("id", F.col("n").alias("next"), F.col("next").alias("then"))
        hops = hops.join(onward, ["id", "next"]).select("id", "n", F.col("then").alias("next")).checkpoint()
        reached = taken.select("id", "n").unionByName(taken.select("id", F.col("next").alias("n")))
        taken = reached.join(hops, ["id", "n"]).select("id", "n", "next").checkpoint()
        others = others.unionByName(taken.select("id", F.col("next").alias("n")))
    fired = rises.where("fires")
    later = fired.where("not first").join(others, ["id", "n"], "left_semi")
    return fired.where("first").select("id", "alert_ms").unionByName(later.select("id", "alert_ms"))


def rise_alert(
    df: DataFrame,
    delay_ms: int,
    rearm: bool,
    key: str = "id",
    order: str = "seq",
    time_ms: str = "ts_ms",
    value: str = "temperature",
    block_span: int = DEFAULT_BLOCK_SPAN,
) -> DataFrame:
    """Alert when a key's value rose and then did not fall for ``delay_ms``.

    Per key, in ``order``, the clock is the largest ``time_ms`` so far and the
    previous value starts at 0.0. ``rearm=False`` latches after firing until
    the next fall; ``rearm=True`` clears the timer on firing so the next rise
    starts another. No absolute threshold is involved. Output: ``id, alert_ms``.

    The clock and the previous value come from one blocked scan, and the timers from
    further ones, so a key's rows are spread over tasks however they rise and fall.
    """
    rows = df.where(F.col(time_ms).isNotNull() & F.col(value).isNotNull()).select(
        F.col(key).alias("id"), F.col(order).alias("seq"), F.col(time_ms).alias("t"), F.col(value).alias("v")
    )
    alerts, tasks = rearming_alerts if rearm else latched_alerts, task_count(rows)
    return alerts(clock_prev_and_run(rows, block_span, tasks), delay_ms, block_span, tasks)


def rise_timers(rows: DataFrame, delay_ms: int, rearm: bool, block_span: int = DEFAULT_BLOCK_SPAN) -> DataFrame:
    """``rise_alert`` over a part of a feed, resumed from each key's earlier state.

    ``rows`` have ``id, seq, t, v, kind, until``. A key's state, if it has one,
    is its first row: largest time, last value, and the timer in ``kind`` and
    ``until``. Output: ``id, alert_ms, fired``, where ``fired`` is null for an
    alert and otherwise tells whether the timer that the key is left with fired.
    """
    runs = clock_prev_and_run(rows, block_span)
    # A first value below 0.0 counts as a fall, after which a new run starts. Earlier state belongs to that run.
    state_run = (F.col("v") < 0.0).cast("long")
    return (
        runs.withColumn("run", F.when(F.col("kind") == READING, F.col("run")).otherwise(state_run))
        .select("id", "run", "seq", "now", "v", "prev", "kind", "until")
        .repartition("id", "run")
        .sortWithinPartitions("id", "run", "seq")
        .mapInPandas(_walk_runs(delay_ms, rearm), TIMER_SCHEMA)
    )
