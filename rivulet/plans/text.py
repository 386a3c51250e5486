"""Word-count queries over lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators import wordcount
from rivulet.operators.heavy_hitters import heavy_hitters
from rivulet.sources.tables import read_table


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def wordcount_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Final count of every space-separated word."""
    return wordcount.wordcount(lines(spark, folder))


def running_wordcount(spark: SparkSession, folder: str) -> DataFrame:
    """Every word occurrence with its word's count so far (empty tokens dropped)."""
    return wordcount.running_wordcount(lines(spark, folder))


def running_wordcount_keep_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of the non-empty lines with its count so far, leading and inner
    empty tokens kept."""
    return wordcount.running_wordcount(lines(spark, folder), keep_inner_empty=True)


def wordcount_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Words above 0.1% of all tokens, with counts within 0.01% of all tokens."""
    return heavy_hitters(lines(spark, folder))
