"""User extension points, the inline source and the people generator."""

import os

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from rivulet.operators.udfs import RowFunction, emit_with, map_with_setup
from rivulet.plans import result_sql, sensor
from rivulet.sources.collection import from_values
from rivulet.sources.generator import people_rounds
from tests.compare import assert_same, rows_of
from tests.conftest import data_dir


def test_map_with_setup_equals_record_text(spark):
    people = spark.read.parquet(f"{data_dir('odd')}/people_events.parquet").select("seq", "id")

    def render(batch, prefix, part):
        return batch.assign(value=prefix + batch["id"].astype(str))[["seq", "value"]]

    mapped = map_with_setup(people, render, "seq long, value string", setup=lambda part: "People(")
    want = people.select("seq", F.concat(F.lit("People("), F.col("id").cast("string")).alias("value"))
    assert rows_of(mapped.toPandas(), ["seq", "value"]) == rows_of(want.toPandas(), ["seq", "value"])


class Opened(RowFunction):
    """Notes in a folder when it is opened and closed."""

    output = "text string, twice double"

    def __init__(self, folder):
        self.folder = folder

    def open(self, partition):
        self.name = f"{self.folder}/{partition}"
        open(f"{self.name}.open", "x").close()

    def emit(self, row):
        if row["n"] == 13:
            raise ValueError("no thirteen")
        yield from [(f"out{i}", (row["text"], row["x"] * 2 if row["x"] is not None else None)) for i in range(row["n"] % 3)]

    def close(self):
        open(f"{self.name}.closed", "x").close()


def test_a_row_function_emits_to_outputs_and_is_opened_once_per_task(spark, scratch):
    rows = [(i, None if i % 5 == 0 else f"t{i}", None if i % 4 == 0 else float("-inf") if i % 4 == 1 else i / 2) for i in range(13)]
    df = spark.createDataFrame(rows, "n int, text string, x double").repartition(3)
    found = [tuple(r) for r in emit_with(df, Opened(scratch)).collect()]
    assert sorted(found, key=str) == sorted([(f"out{i}", t, None if x is None else x * 2) for n, t, x in rows for i in range(n % 3)], key=str)
    assert sorted(os.listdir(scratch)) == sorted(f"{i}.{end}" for i in range(3) for end in ("open", "closed"))
    assert emit_with(df.limit(0), Opened(f"{scratch}")).columns == ["output", "text", "twice"]


def test_a_row_function_is_closed_after_a_failure(spark, scratch):
    with pytest.raises(PythonException, match="no thirteen"):
        emit_with(spark.createDataFrame([(13, "a", 1.0)], "n int, text string, x double").coalesce(1), Opened(scratch)).collect()
    assert sorted(os.listdir(scratch)) == ["0.closed", "0.open"]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_readings_per_output(spark, sf):
    assert assert_same(sensor.reading_user_function(spark, data_dir(sf)), result_sql.load("readings_per_output"), data_dir(sf))


def test_from_values_numbers_rows(spark):
    rows = [(None, "b"), (7, None), (7, None), (-1, "")]  # nulls and repeated rows keep their places
    df = from_values(spark, rows, "n int, text string")
    assert [(r.seq, r.n, r.text) for r in df.orderBy("seq").collect()] == [(i, *row) for i, row in enumerate(rows, 1)]


def test_people_generator(spark):
    a = people_rounds(spark, 200, seed=3)
    b = people_rounds(spark, 200, seed=3)
    assert rows_of(a.toPandas(), a.columns) == rows_of(b.toPandas(), b.columns)
    per_name = a.groupBy("name").agg(F.countDistinct("score").alias("n"), F.count("*").alias("rows")).collect()
    assert len(per_name) == 10 and all(r.n == 1 and r.rows == 200 for r in per_name)
    assert a.agg(F.min("id"), F.max("id")).first() == (0, 9)
