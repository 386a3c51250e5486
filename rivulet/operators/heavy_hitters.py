"""Frequent words with bounded memory: mergeable Misra-Gries summaries.

Each task keeps at most ``k`` counters for the words it sees: when more are
needed, every counter drops by the (k+1)-th largest count and the ones that
reach zero go. Summaries of all tasks are summed per word and pruned the same
way once more (Agarwal et al., *Mergeable Summaries*, 2012). Every estimate is
at most the true count and at least the true count minus N / (k + 1), where N
is the number of tokens. Each task ships at most k rows to the shuffle, so the
shuffle is bounded by tasks x k whatever the vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import split_words


def _prune(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def _summaries(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        seen = 0
        for pdf in batches:
            seen += len(pdf)
            batch = pdf["word"].value_counts()
            counts = batch if counts.empty else counts.add(batch, fill_value=0).astype("int64")
            counts = _prune(counts, k)
        # The task's counters, then its token count under a null word.
        words = list(counts.index) + [None]
        yield pd.DataFrame(
            {
                "word": pd.Series(words, dtype="string"),
                "cnt": pd.Series(list(counts.to_numpy("int64")) + [seen], dtype="int64"),
            }
        )

    return summarize


def heavy_hitters(
    lines: DataFrame,
    value: str = "value",
    support: float = 0.001,
    error: float = 0.0001,
) -> DataFrame:
    """Words whose count is at least ``support * N``, with estimated counts.

    Every word with a true count of at least ``support * N`` is reported; no
    word below ``(support - error) * N`` is; each ``est_cnt`` lies between the
    true count minus ``error * N`` and the true count.
    Output: ``word, est_cnt``.
    """
    k = math.ceil(1.0 / error)
    words = lines.select(F.explode(split_words(F.col(value))).alias("word"))
    # One pass over the tokens: at most k + 1 rows per task, summed per word.
    # The merged table is bounded by tasks x (k + 1) rows, so it is kept for
    # the two small reads below and the result.
    summed = (
        words.mapInPandas(_summaries(k), "word string, cnt long")
        .groupBy("word")
        .agg(F.sum("cnt").alias("cnt"))
        .persist()
    )
    total = summed.where(F.col("word").isNull()).agg(F.sum("cnt")).first()[0] or 0
    merged = summed.where(F.col("word").isNotNull())
    # The (k+1)-th largest merged counter; fewer than k+1 counters means none is cut.
    top = merged.orderBy(F.desc("cnt")).limit(k + 1).agg(
        F.count(F.lit(1)).alias("n"), F.min("cnt").alias("low")
    ).first()
    cut = int(top["low"]) if top["n"] > k else 0
    keep_from = max(1, math.ceil((support - error) * total))
    est = F.col("cnt") - F.lit(cut)
    return merged.select("word", est.alias("est_cnt")).where(F.col("est_cnt") >= F.lit(keep_from))
