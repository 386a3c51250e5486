"""Secrets in texts: three known forms, and random strings told apart by character Markov models.

Known forms are assignments of a value to a name like ``password``, access key
ids that start with AKIA, and long lower-case hex strings. Other long tokens, and
the long parts that known forms leave of a token, are scored by two first-order Markov models over characters, one trained on random
strings and one on ordinary identifiers. A token is a secret if the logarithm of
the models' likelihood ratio exceeds ``MIN_RATIO``.

Everything runs as column expressions. The model is a table of the size of the
alphabet squared, so it travels as a constant of the plan.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.tables import written
from rivulet.sources.tables import read_table

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: What every assignment holds; quick to look for.
ASSIGNS = r"""[dtnyDTNY]["']?\x20*[:=]"""
#: Kinds in order: pattern, group whose length counts, and its least length.
KNOWN = {
    "assign": (ASSIGNED, 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Length from which a token, or what a known secret leaves of it, is scored.
LEAST_TOKEN = 20
TOKEN = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{LEAST_TOKEN},}}+"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Strings of each label that train the models, those with the smallest hashes.
SAMPLES = 20_000
#: Documents whose words serve as ordinary identifiers, those with the smallest hashes.
SAMPLE_DOCS = 2_000
#: Natural logarithm of the likelihood ratio above which a token counts as random.
MIN_RATIO = 15.0
#: Texts are cut into pieces of two to this power characters where parts of them are replaced.
_PIECE_BITS = 10
_SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running(numbers: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Each number of an array merged with all before it, from 0 on.

    Appending copies what is there, so the array goes in blocks as long as there are blocks.
    """
    none = F.array().cast("array<int>")

    def walk(some: Column, start: Column) -> Column:
        def step(done: Column, number: Column) -> Column:
            now = merge(done["now"], number)
            return F.struct(now.alias("now"), F.concat(done["all"], F.array(now)).alias("all"))

        return F.aggregate(some, F.struct(start.alias("now"), none.alias("all")), step, lambda done: done["all"])

    def in_blocks(every: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(every))).cast("int")
        blocks = F.transform(F.sequence(F.lit(1), F.size(every), width), lambda at: F.slice(every, at, width))
        total = lambda block: F.aggregate(block, F.lit(0), merge)
        starts = lambda cut: F.slice(F.concat(F.array(F.lit(0)), walk(F.transform(cut, total), F.lit(0))), F.lit(1), F.size(cut))
        placed = _once(blocks, lambda cut: F.flatten(F.zip_with(cut, starts(cut), walk)))
        return F.when(F.size(every) > 0, placed).otherwise(none)

    return _once(numbers, in_blocks)


def _matches(text: Column, pattern: str, kind: str, rank: int, sign: str | None = None) -> Column:
    """Leftmost non-overlapping matches with their places, counted in characters.

    The text between the matches, from a split by the same pattern, gives the places.
    Only texts that hold ``sign`` are searched, a quicker pattern that all matches hold.
    """
    def span(hit: Column, end: Column) -> Column:
        return F.struct((end - F.length(hit)).alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), hit.alias("value"))

    def placed(found: Column) -> Column:
        between = F.slice(F.split(text, pattern), F.lit(1), F.size(found))
        lengths = F.zip_with(found, between, lambda hit, gap: F.length(gap) + F.length(hit))
        return F.zip_with(found, _running(lengths, lambda a, b: a + b), span)

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(text.rlike(sign or pattern), _once(found, placed)).otherwise(F.array().cast(_SPAN))


def _replaced(text: Column, spans: Column, mark: Callable[[Column, Column], Column]) -> Column:
    """The text with other text in place of its spans, which come by start and may overlap.

    ``mark(span, at)`` gives that text; ``at`` is the end of what earlier spans cover.
    Finding a character means counting from the start, so the text is cut into pieces
    of equal length first, and each part is looked for in its own pieces.
    """
    def rebuilt(pieces: Column) -> Column:
        def part(span: Column, at: Column) -> Column:
            end = F.coalesce(span["start"], F.length(text))  # after the last span comes the rest
            first = F.shiftright(at, _PIECE_BITS)
            own = F.slice(pieces, first + 1, F.shiftright(end - 1, _PIECE_BITS) - first + 1)
            kept = F.substring(F.array_join(own, ""), at - F.shiftleft(first, _PIECE_BITS) + 1, end - at)
            return F.concat(F.when(end > at, kept).otherwise(""), F.coalesce(mark(span, at), F.lit("")))

        covered = _running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
        return F.array_join(F.zip_with(spans, F.concat(F.array(F.lit(0)), covered), part), "")

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{1 << _PIECE_BITS}}}+"), F.lit(0))
    return F.when(F.size(spans) > 0, _once(pieces, rebuilt)).otherwise(text)


def _known(text: Column, kind: str) -> Column:
    pattern, group, least = KNOWN[kind]
    return F.filter(_matches(text, pattern, kind, list(KNOWN).index(kind), ASSIGNS if kind == "assign" else None),
                    lambda s: F.length(F.regexp_extract(s["value"], pattern, group)) >= least)


def scan(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``known``, the spans of the known forms, and ``tokens``, those of all long tokens outside them."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select("*", F.sort_array(F.concat(*(_known(text, kind) for kind in KNOWN))).alias("known"))
    blank = lambda span, at: F.repeat(F.lit(" "), span["end"] - F.greatest(at, span["start"]))
    tokens = _once(_replaced(text, F.col("known"), blank), lambda rest: _matches(rest, TOKEN, "random", len(KNOWN)))
    return found.select("*", tokens.alias("tokens"))


def labelled_strings(scanned: DataFrame, texts: DataFrame, samples: int = SAMPLES, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """(value, random): values of known secrets in ``scanned``, and words of ``texts`` without any.

    At most ``samples`` strings of each label; the words come from at most
    ``sample_docs`` documents.
    """
    secret = scanned.select(F.explode("known").alias("s")).select(
        F.when(F.col("s.kind") == "assign", F.regexp_extract("s.value", ASSIGNED, 2)).otherwise(F.col("s.value")).alias("value"))
    hashed = texts.select("text", F.xxhash64("text").alias("hash")).where("text is not null")
    last = hashed.select("hash").distinct().orderBy("hash").limit(sample_docs).agg(F.max("hash")).first()[0]
    few = hashed.where(F.col("hash") <= F.lit(last)).groupBy("hash").agg(F.any_value("text").alias("text"))
    word = scan(few).where("size(known) = 0").select(
        F.explode(F.regexp_extract_all("text", F.lit("([A-Za-z0-9_-]{6,})"), F.lit(1))).alias("value"))
    pick = lambda rows: rows.distinct().orderBy(F.xxhash64("value"), "value").limit(samples)
    return pick(secret).withColumn("random", F.lit(True)).unionByName(pick(word).withColumn("random", F.lit(False)))


def train(strings: DataFrame) -> list[float]:
    """The log ratio of the two models for each pair of characters, from (value, random).

    After a character that was seen rarely, a model falls back on how often the
    next one occurs at all. Those counts start at one, so that without any
    sample the model is uniform. Null values and characters outside the
    alphabet are left out.
    """
    n = len(ALPHABET)
    pair = F.expr("explode(transform(sequence(1, length(value) - 1), i -> substring(value, i, 2)))")
    counts = strings.where("length(value) > 1").select("random", pair.alias("pair")).groupBy("random", "pair").count()
    known = counts.select("random", F.instr(F.lit(ALPHABET), F.substring("pair", 1, 1)).alias("a"),
                          F.instr(F.lit(ALPHABET), F.substring("pair", 2, 1)).alias("b"), "count").where("a > 0 and b > 0")
    table = {label: [[0.0] * n for _ in range(n)] for label in (True, False)}
    for row in known.collect():  # at most two numbers for each pair of characters
        table[row.random][row.a - 1][row.b - 1] = row["count"]
    share = {}
    for label, lines in table.items():
        ends = [1 + sum(line[b] for line in lines) for b in range(n)]
        share[label] = [[(line[b] + n * ends[b] / sum(ends)) / (sum(line) + n) for b in range(n)] for line in lines]
    return [math.log(share[True][a][b] / share[False][a][b]) for a in range(n) for b in range(n)]


def _ratio(value: Column, model: Column) -> Column:
    """Log-likelihood ratio of a token's characters under the two models."""
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))

    def step(done: Column, code: Column) -> Column:
        gain = F.coalesce(F.get(model, (done["last"] - 1) * len(ALPHABET) + code - 1), F.lit(0.0))
        return F.struct(code.alias("last"), (done["sum"] + gain).alias("sum"))

    return F.aggregate(codes, F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum")), step, lambda done: done["sum"])


def judge(scanned: DataFrame, ratios: list[float], min_ratio: float = MIN_RATIO) -> DataFrame:
    """Turn ``known`` and ``tokens`` into ``spans``: known secrets, and the tokens that look random."""
    model = F.from_json(F.lit(json.dumps([round(x, 4) for x in ratios])), "array<double>")
    random = F.filter("tokens", lambda t: _ratio(t["value"], model) > min_ratio)
    return scanned.withColumn("spans", F.sort_array(F.concat("known", random))).drop("known", "tokens")


def find_secrets(docs: DataFrame, keep: list[str], text_col: str = "text", strings: DataFrame | None = None,
                 min_ratio: float = MIN_RATIO) -> DataFrame:
    """Every secret of each row: ``row`` with the columns ``keep``, and ``spans``.

    A span has a start, an end (exclusive, in characters), a kind and a value;
    they come by start. ``strings`` holds labelled samples (value, random); by
    default they come from ``docs``. Time grows with a text's length, also where it
    is one long token or holds many secrets. Where a token overlaps a known secret, only
    its other parts are scored. A null or empty text has no spans; repeated rows stay
    repeated; an empty table gives an empty result.
    """
    texts = docs.select(F.struct(*keep).alias("row"), F.col(text_col).alias("text"))
    scanned = written(scan(texts).drop("text"), "scanned-texts")
    return judge(scanned, train(labelled_strings(scanned, texts) if strings is None else strings), min_ratio)


def redact(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace each secret by ``mark``; other texts, null ones and all other columns stay as they are."""
    found = find_secrets(docs, docs.columns, text_col).withColumn("text", F.col("row")[text_col])

    once = lambda span, at: F.when(span["start"] >= at, mark)  # spans that overlap share a mark
    clean = F.when(F.col("text").isNotNull(), _replaced(F.col("text"), F.col("spans"), once))
    return found.select("row", clean.alias("clean")).select(
        *((F.col("clean") if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns))


def _listing(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts of the known forms, a hash of their spans, and all spans."""
    spans = find_secrets(read_table(spark, folder, "documents"), ["doc_id"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s["kind"] != "random")
    return spans.select("row.doc_id", *map(count, KNOWN), F.sha2(_listing(known), 256).alias("base_sha256"),
                        _listing(F.col("spans")).alias("spans"))
