from collections import Counter

from rivulet.llm.sharding import fill, lookup_table, place, preferences


def test_slots_are_shared_evenly_and_stay_when_a_shard_leaves(spark):
    names = [f"s{i}" for i in range(10)]
    before = [names[i] for i in fill(preferences(spark, names, 1009), 1009)]
    rest = names[:4] + names[5:]
    after = [rest[i] for i in fill(preferences(spark, rest, 1009), 1009)]
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != "s4")
    assert moved < 0.1 * 1009


def test_each_slot_goes_to_the_first_shard_in_turn_that_wants_it():
    # Orders over 5 slots: 0 1 2 3 4, 0 2 4 1 3 and 3 2 1 0 4.
    assert fill([(0, 1), (0, 2), (3, 4)], 5) == [0, 0, 1, 2, 1]


def test_placement_of_odd_rows(spark):
    table = lookup_table(spark, ["a", "b", "c"], 101)
    assert table.count() == 101
    rows = spark.createDataFrame([(i % 50 or None, "x", 7) for i in range(200)], "doc_id long, shard string, slot int")
    found = place(rows, ["doc_id"], table, 101).collect()
    assert len(found) == 200 and {r.shard for r in found} == {"a", "b", "c"}
    assert all(len({r.shard for r in found if r.doc_id == i}) == 1 for i in [None, *range(1, 50)])
    assert place(rows.limit(0), ["doc_id"], table, 101).count() == 0
    assert lookup_table(spark, ["only"], 101).select("shard").distinct().count() == 1
