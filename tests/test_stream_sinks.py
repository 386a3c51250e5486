"""Keyed targets fed per micro-batch: replaying a batch leaves them unchanged."""

import glob
import json
import uuid

from rivulet.plans.jobs import redis_hash_of_people
from rivulet.streaming import sinks
from tests.compare import rows_of


def _people(spark, rows):
    # Made-up people records for the test.
    return spark.createDataFrame(rows, "seq long, id long, name string, score double")


def test_replayed_batch_leaves_table_unchanged(spark, scratch):
    store = spark.createDataFrame([(1, "ann", 50.0), (2, None, 60.0)], "id long, name string, score double")
    step = sinks.upsert_batches(f"{scratch}/people", store)
    step(_people(spark, [(1, 1, "bo", 70.0), (2, 3, "cy", 80.0)]), 0)
    step(_people(spark, [(3, 3, "dee", 90.0), (4, 2, "ed", 10.0)]), 1)
    first = rows_of(sinks.people_table(f"{scratch}/people").latest(spark).toPandas(), ["id", "name", "score"])
    step(_people(spark, [(3, 3, "dee", 90.0), (4, 2, "ed", 10.0)]), 1)
    again = rows_of(sinks.people_table(f"{scratch}/people").latest(spark).toPandas(), ["id", "name", "score"])
    assert first == again == [(1, "bo", 50.0), (2, "ed", 60.0), (3, "dee", 80.0)]


def test_hash_last_write_wins_across_batches(spark, scratch):
    step = sinks.hash_batches(f"{scratch}/hash", redis_hash_of_people)
    step(_people(spark, [(1, 1, "ann", 85.0), (2, 2, None, 1e7)]), 0)
    step(_people(spark, [(3, 1, "ann", 86.5)]), 1)
    step(_people(spark, [(3, 1, "ann", 86.5)]), 1)
    got = {r.field: r.value for r in sinks.hash_table(f"{scratch}/hash").latest(spark).collect()}
    assert got == {"1": "ann-86.5", "2": "null-1.0E7"}


class Recorder:
    """Stands in for a database connection: notes its statements in a file when they are committed."""

    def __init__(self, folder):
        self.folder, self.calls = folder, []

    def cursor(self):
        return self

    def executemany(self, statement, rows):
        self.calls.append([statement.split()[0], [list(r) for r in rows]])

    def commit(self):
        with open(f"{self.folder}/{uuid.uuid4().hex}.json", "w") as file:
            json.dump(self.calls, file)
        self.calls = []

    def close(self):
        assert not self.calls


def test_database_gets_only_the_changed_ids(spark, scratch):
    folder = f"{scratch}"
    store = spark.createDataFrame([(1, "ann", 50.0), (2, None, 60.0)], "id long, name string, score double")
    step = sinks.upsert_batches(f"{scratch}/people", store, connect=lambda: Recorder(folder))
    step(_people(spark, [(1, 1, "bo", 70.0), (2, 3, "cy", 80.0), (3, 3, "dee", 90.0), (4, None, "eve", 1.0)]), 0)
    made = {"INSERT": [], "UPDATE": []}
    for path in glob.glob(f"{folder}/*.json"):
        with open(path) as file:
            calls = json.load(file)
        assert [kind for kind, _ in calls] == ["INSERT", "UPDATE"]
        for kind, rows in calls:
            made[kind] += rows
    assert sorted(made["INSERT"]) == [[1, "bo", 70.0, 1], [3, "dee", 80.0, 3]]
    assert sorted(made["UPDATE"]) == [["bo", 1], ["dee", 3]]
