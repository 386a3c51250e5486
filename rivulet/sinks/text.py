"""Text outputs: labelled record lines and headerless CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import text_or_null


def record_text(columns: Sequence[str], name: str = "") -> Column:
    """A record as ``Name(f1,f2,...)`` (or ``(f1,...)``), nulls written as ``null``."""
    body = F.concat_ws(",", *[text_or_null(F.col(c)) for c in columns])
    return F.concat(F.lit(f"{name}("), body, F.lit(")"))


def labelled(df: DataFrame, label: str, columns: Sequence[str] | None = None, name: str = "") -> DataFrame:
    """One ``value`` line per record: ``label> record``."""
    cols = list(columns or df.columns)
    return df.select(F.concat(F.lit(f"{label}> "), record_text(cols, name)).alias("value"))


def write_labelled(df: DataFrame, path: str, label: str, columns: Sequence[str] | None = None,
                   mode: str = "overwrite", name: str = "") -> None:
    """Write records as labelled text lines into the folder ``path``."""
    labelled(df, label, columns, name).write.mode(mode).text(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False) -> None:
    """Write rows as headerless CSV lines; ``single_file`` funnels them through one writer.

    Values are written unchanged: Spark's CSV writer trims white space around
    values unless told not to, and tokens may begin or end with a tab.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode(mode)
        .option("header", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
