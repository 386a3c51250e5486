"""Groups reduced by a caller's function."""

import os
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from rivulet.operators import reduce
from rivulet.operators.reduce import fold, pair_by_pair, reduce_groups
from rivulet.plans import result_sql, sensor
from tests.compare import assert_same

DATA = os.environ["TEST_DATA_DIR"]


def longest(a, b):
    """Keeps the longer text, of equally long ones the greater, and joins the sets of numbers."""
    text = max((x["text"] for x in (a, b)), key=lambda t: (t is not None, len(t or ""), t or ""))
    return {"text": text, "seen": sorted({*a["seen"], *b["seen"]})}


def made_rows(n):
    rng = random.Random(n)
    return [(rng.choice(["hot", "hot", "hot", "", None, "b"]), rng.choice([1, None]), rng.choice(["x", "yy", "zz", None]), [i % 50]) for i in range(n)]


def expected_groups(rows):
    groups = defaultdict(list)
    for key, part, text, seen in rows:
        groups[key, part].append({"text": text, "seen": seen})
    found = {}
    for key, records in groups.items():
        first, *rest = records
        for record in rest:
            first = longest(first, record)
        found[key] = (first["text"], first["seen"])
    return found


def test_fold_merges_each_group_to_one_row():
    rows = made_rows(500)
    batch = pa.RecordBatch.from_pylist([dict(zip(("key", "part", "text", "seen"), r, strict=True)) for r in rows])
    found = fold(batch, ["key", "part"], pair_by_pair(longest)).to_pylist()
    assert {(r["key"], r["part"]): (r["text"], r["seen"]) for r in found} == expected_groups(rows)
    assert [(r["key"], r["part"]) for r in found] == list(dict.fromkeys(r[:2] for r in rows))


@pytest.mark.parametrize("held", [1, 200_000])
def test_a_group_that_holds_most_rows_is_reduced_by_several_tasks(spark, monkeypatch, held):
    monkeypatch.setattr(reduce, "HELD", held)
    rows = made_rows(3000)
    df = spark.createDataFrame(rows, "key string, part int, text string, seen array<int>").repartition(40)
    found = reduce_groups(df, ["key", "part"], pair_by_pair(longest)).collect()
    assert len(found) == len({r[:2] for r in rows})
    assert {(r.key, r.part): (r.text, r.seen) for r in found} == expected_groups(rows)
    assert reduce_groups(df.limit(0), ["key", "part"], pair_by_pair(longest)).count() == 0

    # The last step meets at most one row per group and stage, not one per reading.
    partly = reduce._partly(["key", "part"], pair_by_pair(longest))
    met = df.coalesce(8).mapInArrow(partly, df.schema).groupBy("key", "part").count().collect()
    assert held == 1 or max(Counter({(r.key, r.part): r["count"] for r in met}).values()) <= 8


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_window_records(spark, sf):
    assert assert_same(sensor.window_user_reduce(spark, f"{DATA}/{sf}"), result_sql.load("arrival_window_max_and_count"), f"{DATA}/{sf}")
