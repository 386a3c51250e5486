"""Record-level maps, filters and routes, and merging several inputs.

All are narrow transformations: no shuffle, and each keeps every column
expression inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.aggregates import floor_int


def route_by_threshold(
    df: DataFrame,
    value: str = "temperature",
    threshold: float = 30.0,
    below: str = "cold",
    other: str = "main",
) -> DataFrame:
    """Tag each row with one route: ``below`` when value < threshold, else ``other``.

    A null or NaN value goes to ``other``.
    """
    v = F.col(value)
    is_below = v.isNotNull() & ~F.isnan(v) & (v < F.lit(float(threshold)))
    return df.withColumn("route", F.when(is_below, F.lit(below)).otherwise(F.lit(other)))


def side_output(routed: DataFrame, route: str) -> DataFrame:
    """The rows of one route of a routed frame."""
    return routed.where(F.col("route") == F.lit(route))


def label_routes(df: DataFrame, labels: dict[str, Column]) -> DataFrame:
    """Attach every label whose condition holds, as an array column ``labels``."""
    tags = [F.when(cond, F.lit(name)) for name, cond in labels.items()]
    return df.withColumn("labels", F.filter(F.array(*tags), lambda x: x.isNotNull()))


def select_routes(labelled: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Rows carrying any of the ``wanted`` labels."""
    return labelled.where(F.arrays_overlap(F.col("labels"), F.array(*[F.lit(w) for w in wanted])))


def high_low_route(df: DataFrame, key: str = "id", cut: int = 8) -> DataFrame:
    """Label each row ``high`` when key > cut, else ``low``; one label per row."""
    return df.withColumn("route", F.when(F.col(key) > F.lit(cut), F.lit("high")).otherwise(F.lit("low")))


def as_pairs(people: DataFrame, order: str = "seq") -> DataFrame:
    """People records as integer pairs: ``a`` = id, ``b`` = score rounded down."""
    return people.select(order, F.col("id").alias("a"), floor_int(F.col("score")).alias("b"))


def derive_pair_fields(pairs: DataFrame, order: str = "seq") -> DataFrame:
    """Derived tuple fields: ``a, b + 1, 1``."""
    return pairs.select(
        order, "a", (F.col("b") + F.lit(1)).alias("b_plus_one"), F.lit(1).cast("int").alias("one")
    )


def filter_pairs(pairs: DataFrame, first: int = 2) -> DataFrame:
    """Pairs whose first field equals ``first``."""
    return pairs.where(F.col("a") == F.lit(first))


def filter_with(df: DataFrame, predicate: Callable[[pd.Series], pd.Series], column: str) -> DataFrame:
    """Keep rows for which a user predicate, vectorised over a pandas Series, holds.

    The predicate runs as an Arrow-batched pandas UDF; a null answer drops the row.
    """
    udf = F.pandas_udf(lambda s: predicate(s).astype("boolean"), "boolean")
    return df.where(F.coalesce(udf(F.col(column)), F.lit(False)))


def pair_with_elements(
    df: DataFrame, key: str, items: str, base: str | None = None
) -> DataFrame:
    """One row per element of a list column: ``key, idx, element``.

    ``idx`` is the element's 0-based position, plus ``base`` when a list is
    one chunk of a longer list that starts at position ``base``.
    """
    exploded = df.select(key, *( [base] if base else [] ), F.posexplode(items).alias("_pos", "_item"))
    idx = F.col("_pos") + (F.col(base) if base else F.lit(0))
    return exploded.select(key, idx.cast("int").alias("idx"), F.col("_item").alias("element"))


def union_tagged(inputs: dict[str, DataFrame], columns: Sequence[str], tag: str = "source") -> DataFrame:
    """Merge same-typed inputs, keeping duplicates, each row tagged with its input's name."""
    out = None
    for name, df in inputs.items():
        part = df.select(F.lit(name).alias(tag), *columns)
        out = part if out is None else out.unionByName(part)
    return out


def connect_map(
    numbers: DataFrame,
    lines: DataFrame,
    number_side: dict[str, Column],
    line_side: dict[str, Column],
) -> DataFrame:
    """Two differently typed inputs in one output, each mapped by its own function.

    They are merged, not matched: every row of either input gives one row,
    with the other side's columns null.
    """
    a = numbers.select(*[e.alias(n) for n, e in number_side.items()])
    b = lines.select(*[e.alias(n) for n, e in line_side.items()])
    return a.unionByName(b, allowMissingColumns=True)
