"""Queries over the people stream: table views, changelogs, running sums, keyed writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.parsing import parse_people_lines
from rivulet.operators import aggregates, routing, tables, upsert
from rivulet.operators.scan import DEFAULT_BLOCK_SPAN, keyed_scan
from rivulet.session import run_folder
from rivulet.sinks.quarantine import quarantined
from rivulet.sources.tables import read_table


def people(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "people_events")


def parse_people(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed people records parsed from the raw people lines; bad lines are quarantined."""
    return quarantined(parse_people_lines(read_table(spark, folder, "people_lines")), "people-lines", out)


def people_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The raw people lines the parser rejects, with their seq."""
    return parse_people_lines(read_table(spark, folder, "people_lines")).bad


def table_select_filter(spark: SparkSession, folder: str) -> DataFrame:
    """People with a score above 80, as a filtered table view."""
    return tables.select_filter(people(spark, folder))


def sql_group_count(spark: SparkSession, folder: str) -> DataFrame:
    """SQL count of the filtered people rows per id."""
    return tables.sql_group_count(spark, table_select_filter(spark, folder))


def table_retract_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Retract changelog of the per-id count of the filtered people rows."""
    return tables.retract_changelog(table_select_filter(spark, folder))


def keyed_running_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Running score sum per id, the name taken from the id's first record."""
    return aggregates.keyed_running_sum(people(spark, folder))


def map_derive(spark: SparkSession, folder: str) -> DataFrame:
    """People as integer pairs with derived fields ``b + 1`` and ``1``."""
    return routing.derive_pair_fields(routing.as_pairs(people(spark, folder)))


def filter_predicate(spark: SparkSession, folder: str, first: int = 2) -> DataFrame:
    """Pairs whose first field equals ``first``."""
    return routing.filter_pairs(routing.as_pairs(people(spark, folder)), first)


def filter_function(spark: SparkSession, folder: str, above: int = 5) -> DataFrame:
    """People ids kept by a user predicate (id > above), run as a vectorised UDF."""
    ids = people(spark, folder).select("seq", "id")
    return routing.filter_with(ids, lambda s: s > above, "id")


def running_sum_global(spark: SparkSession, folder: str) -> DataFrame:
    """Running sum of the rounded-down score over the whole stream, per record."""
    pairs = routing.as_pairs(people(spark, folder))
    return aggregates.global_running_sum(pairs, "seq", F.col("b"))


def running_reduce_concat(spark: SparkSession, folder: str) -> DataFrame:
    """Per-key fold that concatenates key text and sums values, every step emitted."""
    pairs = routing.as_pairs(people(spark, folder))
    return aggregates.running_reduce_concat(pairs, "a", "seq", "b")


def split_select(spark: SparkSession, folder: str) -> DataFrame:
    """Each people record with its route, ``high`` (id > 8) or ``low``."""
    routed = routing.high_low_route(people(spark, folder))
    return routed.select("seq", "route", "id", "name", "score")


def connect_comap(spark: SparkSession, folder: str) -> DataFrame:
    """People ids and text lines in one output, each side mapped on its own."""
    return routing.connect_map(
        people(spark, folder),
        read_table(spark, folder, "text_lines"),
        {
            "side": F.lit("number"),
            "src_id": F.col("seq"),
            "number_first": F.lit(0).cast("int"),
            "number_second": F.col("id"),
        },
        {
            "side": F.lit("line"),
            "src_id": F.col("line_id"),
            "line_text": F.col("value"),
            "line_one": F.lit(1).cast("int"),
        },
    ).select("side", "src_id", "number_first", "number_second", "line_text", "line_one")


def jdbc_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Final keyed people table after upserting the people stream into the store."""
    return upsert.upsert_name(read_table(spark, folder, "people_store"), people(spark, folder))


def people_lines_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Upsert the parsed people lines into the keyed people table, quarantine the others, and return the table written."""
    out = out or run_folder(spark, "people-upsert")
    good = quarantined(parse_people_lines(read_table(spark, folder, "people_lines")), "people-upsert", out)
    table = upsert.upsert_name(read_table(spark, folder, "people_store"), good)
    table.write.parquet(f"{out}/people")
    return spark.read.schema(table.schema).parquet(f"{out}/people")


def score_lists(events: DataFrame, block_span: int = DEFAULT_BLOCK_SPAN) -> DataFrame:
    """``id, base, scores``: each id's non-null scores in seq order, a hot id's in several lists.

    ``base`` is the place of a list's first score among all of the id's, so no task
    has to hold a hot id's whole history.
    """
    rows = events.where(F.col("score").isNotNull()).select("seq", "id", "score")
    numbered = keyed_scan(rows, ["id"], ["seq"], running={"_n": ("count", F.lit(1))}, block_span=block_span)
    chunked = numbered.withColumn("_blk", F.floor(F.col("seq") / F.lit(block_span)).cast("long"))
    lists = chunked.groupBy("id", "_blk").agg(
        F.min("_n").alias("_first_n"),
        F.sort_array(F.collect_list(F.struct("seq", "score"))).alias("_items"),
    )
    return lists.select(
        "id",
        (F.col("_first_n") - 1).cast("int").alias("base"),
        F.transform("_items", lambda x: x["score"]).alias("scores"),
    )


def flatmap_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each person id paired with every element of its score list."""
    lists = score_lists(people(spark, folder))
    pairs = routing.pair_with_elements(lists, "id", "scores", base="base")
    return pairs.select("id", "idx", F.col("element").alias("score"))
