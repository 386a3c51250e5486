"""Removal of long passages that occur more than once, by sparse prefix doubling.

A window of ``length`` bytes is repeated if the same bytes start anywhere else
in the corpus. Ranking every byte position would sort the whole corpus several
times, so positions are ranked sparsely first:

1. Each window is assigned to an anchor, the position with the smallest hash
   among its first starts. Equal windows have the same anchor at the same
   distance, and some fifty windows share one. An anchor's first rank is that
   of its core, the bytes that all its windows have in common.
2. Anchors are sorted by pairs: the rank of the core and the rank of the longer
   stretch that all its windows together cover. An anchor whose core is unique
   has no repeated window and drops out; a repeated stretch settles all its
   windows at once.
3. Only anchors whose core is repeated within differing surroundings are left,
   near the ends of repeated passages. Their windows are ranked one by one at
   the full length, one row for each different stretch.

Ranks are names of contents: hashes of 64 bits each, and positions count as
equal only if the names of core and stretch, or of core, distance and window,
agree together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.tables import mark_listed, written
from rivulet.sources.tables import read_table

LENGTH = 200
#: Bytes whose hash chooses the anchors.
GRAM = 12
_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
_BYTES = np.random.default_rng(2024).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread each number's bits over the whole word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers_up_to(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, kept between texts."""
    if _powers[0].size < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, 1 << 16), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


class Names:
    """Names of any stretch of one text, from sums over its prefixes."""

    def __init__(self, text: bytes):
        up, self.down = _powers_up_to(len(text) + 1)
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_BYTES[np.frombuffer(text, np.uint8)] * up[: len(text)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.down[start])

    def grams(self, size: int) -> np.ndarray:
        """The names of all stretches of ``size`` bytes."""
        sums = self.sums
        return _mixed((sums[size:] - sums[:-size]) * self.down[: sums.size - size])


def _choices(length: int) -> int:
    """How many starts compete to be a window's anchor; the core keeps the other bytes."""
    return length // 2


def anchors(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first window, last window, core's name, stretch's name) of every anchor of one text."""
    if len(text) < length:
        none = np.zeros(0, np.int64)
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    width, names = _choices(length), Names(text)
    grams = names.grams(min(GRAM, length - width + 1))
    best = (grams & ~np.uint64(0x7FFFFFFF)) | np.arange(grams.size, dtype=np.uint64)
    span = 1
    while span < width:  # the smallest of each run of `width`, by runs of doubled length
        step = min(span, width - span)
        best = np.minimum(best[:-step], best[step:])
        span += step
    chosen = (best[: len(text) - length + 1] & np.uint64(0x7FFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    last, at = np.r_[first[1:], chosen.size] - 1, chosen[first]
    return at, first, last, names.of(at, at + (length - width + 1)), names.of(first, last + length)


def _merged(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of half-open intervals, touching ones joined."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.r_[True, start[1:] > reach[:-1]] if start.size else np.zeros(0, bool)
    return start[new], reach[np.r_[np.flatnonzero(new)[1:], start.size] - 1] if start.size else reach


_ANCHOR = "name long, at int, first int, last int, core long, stretch long"


def _named(docs: DataFrame, keep: list[str], text_col: str) -> DataFrame:
    """``row`` with the columns to keep, and the text, null as empty, under its hash as name.

    Rows with equal texts share the name: what repeats in one repeats in the other.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.struct(*keep).alias("row"), F.xxhash64(text).alias("name"), text.alias("text"))


def _anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(batch.column(0), batch.column(1), strict=True):
                at, first, last, core, stretch = anchors(text.as_py().encode(), length)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(name, at.size), *(pa.array(x.astype(np.int32)) for x in (at, first, last)),
                     pa.array(core.view(np.int64)), pa.array(stretch.view(np.int64))],
                    ["name", "at", "first", "last", "core", "stretch"])

    return docs.select("name", "text").mapInArrow(run, _ANCHOR)


def _window_rows(docs: DataFrame, length: int) -> DataFrame:
    """One row per window of the listed anchors: its start and a name of core, distance and bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text, found in zip(batch.column(0), batch.column(1), batch.column(2), strict=True):
                at, first, last, core, shared = (c.to_numpy(zero_copy_only=False) for c in found.values.flatten())
                size = last - first + 1
                start = np.arange(size.sum()) + np.repeat(first - np.r_[0, np.cumsum(size)[:-1]], size)
                of_core = np.repeat(core.view(np.uint64), size) + (np.repeat(at, size) - start).astype(np.uint64)
                window = _mixed(_mixed(of_core) ^ Names(text.as_py().encode()).of(start, start + length))
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(name, start.size), pa.array(start.astype(np.int32)), pa.array(window.view(np.int64)),
                     pa.array(np.repeat(shared, size))], ["name", "start", "window", "shared"])

    return docs.select("name", "text", "anchors").mapInArrow(run, "name long, start int, window long, shared boolean")


def repeated_windows(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(name, start, end): stretches that cover exactly the bytes of repeated windows.

    ``docs`` has the columns ``name`` and ``text``. The stretches of one
    document may overlap.
    """
    rows = _anchor_rows(docs, length)  # made twice, which is cheaper than to store them
    cores = rows.groupBy("core").agg(F.count("*").alias("n"), (F.min("stretch") == F.max("stretch")).alias("alike"))
    # Counts are written before each join, so that a frequent core's share of it can be split.
    cores = written(cores.where("n > 1").drop("n"), "repeated-cores")
    alive = written(rows.join(cores, "core"), "repeated-anchors")
    settled = alive.where("alike")
    mixed = alive.where("not alike")
    place = F.struct("name", "at", "first", "last")
    ranks = written(mixed.groupBy("core", "stretch").agg(F.count("*").alias("n"), F.min(place).alias("one")), "stretches")
    again = mixed.join(ranks.where("n > 1").select("core", "stretch"), ["core", "stretch"])
    open_anchors = ranks.select("one.*", "core", (F.col("n") > 1).alias("shared"))
    per_text = open_anchors.groupBy("name").agg(
        F.collect_list(F.struct("at", "first", "last", "core", "shared")).alias("anchors"))
    texts = mark_listed(docs, open_anchors, "name").where("listed").join(per_text, "name")
    windows = written(_window_rows(texts, length), "windows")
    twice = windows.groupBy("window").agg((F.count("*") + F.count_if("shared")).alias("n")).where("n > 1")
    found = windows.where("not shared").join(written(twice.select("window"), "repeated-windows"), "window")
    return (
        settled.unionByName(again).select("name", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
        .unionByName(found.select("name", "start", (F.col("start") + length).alias("end")))
    )


_RUNS = "array<struct<start:int,end:int>>"


def without_repeats(docs: DataFrame, keep: list[str], length: int = LENGTH, text_col: str = "text",
                    as_text: bool = False) -> DataFrame:
    """Cut every byte that a repeated window of ``length`` bytes covers.

    Returns one row per row of ``docs``: ``row`` with the columns ``keep``,
    ``n_bytes``, ``removed`` (the maximal cut runs as byte offsets, end
    exclusive) and ``kept`` (the other bytes, joined). Windows never cross
    documents, and all are judged on the input, so every copy of a passage
    goes, the first included. A null text counts as empty; texts below
    ``length`` bytes stay whole; repeated rows are copies of each other. A cut
    may fall inside a character of several bytes; ``as_text`` returns ``kept``
    as a string without such characters.
    """
    named = _named(docs, keep, text_col)
    spans = written(repeated_windows(named, length).groupBy("name").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")), "spans")
    marked = mark_listed(named, spans, "name")
    kind = pa.string() if as_text else pa.binary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, found in zip(batch.column(1), batch.column(2), strict=True):
                data = text.as_py().encode()
                start, end = (c.to_numpy() for c in found.values.flatten()) if found.is_valid else (np.zeros(0, int),) * 2
                start, end = (x.tolist() for x in _merged(start, end))
                parts = [data[a:b] for a, b in zip([0, *end], [*start, len(data)], strict=True)]
                sizes.append(len(data))
                removed.append([{"start": a, "end": b} for a, b in zip(start, end, strict=True)])
                kept.append("".join(p.decode(errors="ignore") for p in parts) if as_text else b"".join(parts))
            runs = pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int32()), runs, pa.array(kept, kind)],
                                             ["row", "n_bytes", "removed", "kept"])

    cut = marked.where("listed").join(spans, "name", "left").select("row", "text", "spans")
    whole = marked.where("not listed").select(
        "row", F.octet_length("text").alias("n_bytes"), F.array().cast(_RUNS).alias("removed"),
        (F.col("text") if as_text else F.encode("text", "UTF-8")).alias("kept"))
    return cut.mapInArrow(run, whole.schema).unionByName(whole)


def cut_texts(docs: DataFrame, length: int = LENGTH, text_col: str = "text") -> DataFrame:
    """``docs`` without repeated passages in their texts; null texts and all other columns stay as they are."""
    cut = without_repeats(docs, docs.columns, length, text_col, as_text=True)
    clean = F.when(F.col("row")[text_col].isNotNull(), F.col("kept"))
    return cut.select(*((clean if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of repeated passages does to each document, with a hash of the bytes that stay."""
    cut = without_repeats(read_table(spark, folder, "documents"), ["doc_id"])
    return cut.select(
        "row.doc_id",
        F.col("n_bytes").cast("long").alias("n_bytes"),
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
