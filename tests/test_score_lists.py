"""The list-pairing query: lists gathered in seq blocks pair like whole lists."""

import os

import pytest

from rivulet.operators.routing import pair_with_elements
from rivulet.plans import result_sql
from rivulet.plans.people import score_lists
from tests.compare import assert_same

DATA = os.environ["TEST_DATA_DIR"]


@pytest.mark.parametrize("span", [1 << 10, 1 << 14, 1 << 24])
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_chunked_lists_pair_like_whole_lists(spark, sf, span):
    folder = f"{DATA}/{sf}"
    people = spark.read.parquet(f"{folder}/people_events.parquet")
    lists = score_lists(people, block_span=span)
    pairs = pair_with_elements(lists, "id", "scores", base="base").withColumnRenamed("element", "score")
    assert_same(pairs, result_sql.load("people_scores_numbered"), folder)
