"""Text line feeds: files read whole, or folders watched as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Every line of the text files at ``path`` as a ``value`` row, blank lines included."""
    reader = spark.read
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    return reader.text(path)


def line_stream(
    spark: SparkSession, folder: str, line_sep: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Lines of the text files arriving in ``folder``, as a stream of ``value`` rows."""
    reader = spark.readStream.format("text")
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def nonempty(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines that are not empty; lines of white space are kept."""
    return lines.where(F.length(F.col(value)) > 0)
