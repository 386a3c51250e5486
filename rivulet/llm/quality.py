"""Quality of documents from rules that vote or abstain, weighed by weak supervision.

No rule decides alone. Each looks at one measure of a text and votes for good
(1) or bad (-1) or abstains (0). How far to trust each rule is estimated without
labels: expectation-maximisation alternates between the probability that a
document is good, given its votes and the rules' accuracies, and the accuracies,
given those probabilities. Documents with equal votes are alike to it, so it
runs over at most 3 ** (number of rules) counted patterns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.tables import written
from rivulet.sources.tables import read_table

SPACES, SYMBOLS = " \t\n\x0b\x0c\r", "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED = 0.3
#: Each rule: a measure, from where on it votes bad, and up to where it votes good (never, if null).
#: Most rules know one fault only, so the lack of that fault says nothing and they abstain.
RULES = {
    "noise": ("(n_symbols + n_marks) / greatest(n_words, 1)", 0.3, 0.1),
    "symbols": ("n_symbols / greatest(n_words, 1)", 0.2, None),
    "marks": ("n_marks / greatest(n_words, 1)", 0.5, None),
    "capitals": ("n_capitals / greatest(word_chars, 1)", 0.3, None),
    "repeats": ("n_repeat_words / greatest(n_words, 1)", 0.2, None),
    "lines": ("n_dup_lines / greatest(n_lines, 1)", 0.3, None),
    "long words": ("word_chars / greatest(n_words, 1)", 15.0, None),
}
ITERATIONS = 25


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def measures(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """Measures of each whole text: ``row`` with the columns ``keep``, and counts.

    Words are separated by ASCII white space. ``n_repeat_words`` counts the
    words inside windows of eight that occur twice or more in the text, the
    first occurrence included. A null text has no words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: _without(line, SPACES) > 0)
    rows = docs.select(
        F.struct(*keep).alias("row"),
        _without(text, SPACES).alias("word_chars"),
        (F.length(text) - _without(text, SYMBOLS)).alias("n_symbols"),
        (F.length(text) - _without(text, "!?")).alias("n_marks"),
        (F.length(text) - _without(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")).alias("n_capitals"),
        F.transform(lines, lambda line: F.xxhash64(line)).alias("lines"),
        F.transform(words, lambda w: F.xxhash64(w)).alias("words"),
    )
    start = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(1), F.size("words") - (WINDOW - 1))).otherwise(F.array().cast("array<int>"))
    rows = rows.select(
        "row", "word_chars", "n_symbols", "n_marks", "n_capitals",
        F.size("words").alias("n_words"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform(start, lambda i: F.xxhash64(F.slice("words", i, WINDOW))).alias("windows"),
    )
    # Equal windows are neighbours once sorted; most texts have none and skip the sort.
    repeated = F.size(F.array_distinct("windows")) < F.size("windows")
    by_hash = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    rows = rows.withColumn("sorted", F.when(repeated, by_hash)).drop("windows")
    same = lambda w, i: F.coalesce(F.get("sorted", i)["hash"] == w["hash"], F.lit(False))
    twice = F.filter("sorted", lambda w, i: same(w, i - 1) | same(w, i + 1))
    rows = rows.withColumn("starts", F.sort_array(F.transform(twice, lambda w: w["at"]))).drop("sorted")
    fresh = F.transform("starts", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - at, F.lit(WINDOW))))
    covered = F.aggregate(fresh, F.lit(0), lambda total, n: total + n)
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0))).drop("starts")


def failed(rows: DataFrame) -> Column:
    """The texts too short or too repetitive for any vote to save them."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 100 * MAX_REPEATED * F.col("n_words"))


def votes(rules: dict = RULES) -> Column:
    """An array of each rule's vote: 1 good, -1 bad, 0 abstains."""
    vote = lambda measure, bad, good: F.when(F.expr(measure) >= bad, -1).when(F.expr(measure) <= F.lit(good), 1).otherwise(0)
    return F.array(*(vote(*rule).cast("int") for rule in rules.values()))


#: Where the estimate starts: how often a rule votes bad, abstains and votes good on bad and on good documents.
START = {"bad": [0.5, 0.3, 0.2], "good": [0.02, 0.28, 0.7]}


def _quality(rates: list[dict], prior: float) -> Column:
    """Probability that a document with these ``votes`` is good."""
    odds = F.lit(math.log(prior / (1 - prior)))
    for j, rate in enumerate(rates):
        evidence = [math.log(g / b) for g, b in zip(rate["good"], rate["bad"], strict=True)]
        odds += F.get(F.array(*map(F.lit, evidence)), F.get("votes", F.lit(j)) + 1)
    return 1 / (1 + F.exp(-odds))


def fit(patterns: DataFrame, n_rules: int, iterations: int = ITERATIONS) -> tuple[list[dict], float]:
    """How often each rule casts each vote on bad and on good documents, and the share of good ones.

    ``patterns`` counts the documents of each array of ``votes``. The rates say
    how accurate a rule is on either kind; they start from ``START``, so that
    bad stays the side that bad votes point to. One document's worth of the
    start values is kept in every estimate. Without any votes they stay.
    """
    rates, prior = [START] * n_rules, 0.8
    cell = lambda j, vote, weight: F.sum(F.expr(f"if(votes[{j}] = {vote}, {weight} * count, 0)"))
    cells = [cell(j, vote, weight) for j in range(n_rules) for weight in ("(1 - good)", "good") for vote in (-1, 0, 1)]
    for _ in range(iterations):
        good, n, *sums = patterns.withColumn("good", _quality(rates, prior)).agg(F.sum(F.expr("good * count")), F.sum("count"), *cells).first()
        if not n:
            break
        share = lambda side, at: [(x + s) / (sum(sums[at : at + 3]) + 1) for x, s in zip(sums[at : at + 3], START[side], strict=True)]
        rates = [{"bad": share("bad", 6 * j), "good": share("good", 6 * j + 3)} for j in range(n_rules)]
        before, prior = prior, (good + 0.8) / (n + 1)
        if abs(before - prior) < 1e-5:
            break
    return rates, prior


def judge(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """Measures, ``base_failed``, ``votes``, ``quality`` (probability of being good) and ``kept``
    beside each ``row``, which holds the columns ``keep``.

    Each row is judged by its own text; repeated rows get equal results, and
    an empty table an empty one. Texts that fail the base checks have no votes
    in the estimate and are never kept.
    """
    base = measures(docs, keep, text_col)
    voted = base.withColumn("base_failed", failed(base)).withColumn(
        "votes", F.when(~F.col("base_failed"), votes()))
    voted = written(voted, "votes")
    patterns = written(voted.where("not base_failed").groupBy("votes").count(), "vote-patterns")
    rates, prior = fit(patterns, len(RULES))
    quality = F.coalesce(_quality(rates, prior), F.lit(0.0))
    return voted.withColumn("quality", quality).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their columns as they were."""
    return judge(docs, docs.columns).where("kept").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of each document and whether the rules keep it."""
    judged = judge(read_table(spark, folder, "documents"), ["doc_id"])
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("row.doc_id", *(F.col(c).cast("long").alias(c) for c in counts), "base_failed", "kept", "quality")
