"""Word counts: final totals, running counts per occurrence, and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import split_words, split_words_keep_inner
from rivulet.operators.scan import keyed_scan
from rivulet.sources.lines import nonempty

# Blocks of line ids for the running counts. A line holds many tokens and the
# most frequent word is about a tenth of them, so blocks are narrower than
# for one-row-per-seq feeds: 2**20 lines keep a hot word's share of a block to
# a few million tokens.
LINE_BLOCK_SPAN = 1 << 20


def tokens(
    lines: DataFrame,
    line_id: str = "line_id",
    value: str = "value",
    keep_inner_empty: bool = False,
) -> DataFrame:
    """One row per token: ``line_id, position, word``.

    Lines are split at every single space. By default empty tokens are
    dropped and ``position`` counts kept tokens; with ``keep_inner_empty``
    empty lines are dropped, leading and inner empty tokens are kept and
    trailing ones dropped, as a JVM ``split(" ")`` does.
    """
    if keep_inner_empty:
        src = nonempty(lines, value)
        arr = split_words_keep_inner(F.col(value))
    else:
        src = lines
        arr = split_words(F.col(value))
    exploded = src.select(F.col(line_id), F.posexplode(arr).alias("position", "word"))
    return exploded.select(line_id, F.col("position").cast("int").alias("position"), "word")


def wordcount(lines: DataFrame, value: str = "value") -> DataFrame:
    """Final count per word (``word, cnt``), with a partial count on every task."""
    words = lines.select(F.explode(split_words(F.col(value))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def running_wordcount(
    lines: DataFrame,
    line_id: str = "line_id",
    value: str = "value",
    keep_inner_empty: bool = False,
    block_span: int = LINE_BLOCK_SPAN,
) -> DataFrame:
    """Each token with the count of its word so far, in (line, position) order.

    Output: ``line_id, position, word, count``. The most frequent word is split
    over blocks of ``line_id``, so it is not counted in a single task.
    """
    toks = tokens(lines, line_id, value, keep_inner_empty)
    scanned = keyed_scan(
        toks,
        ["word"],
        [line_id, "position"],
        running={"count": ("count", F.lit(1))},
        block_span=block_span,
    )
    return scanned.select(line_id, "position", "word", "count")
