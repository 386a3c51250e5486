"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A document's fingerprint has 64 bits; bit i is set where more than half of its
word shingles' hashes have it set. Documents whose fingerprints differ in at
most ``max_distance`` bits are linked, and links join documents into groups.

The search cuts the ring of 64 bits into ``max_distance + 1`` segments. If two
fingerprints differ in at most ``max_distance`` bits, then from some segment on
every chain of consecutive segments stays within its share of that distance:
the first segment is equal, the first two differ in at most one bit, and so on.
So half of the second segment is equal as well, and the first segment with
either half of the next one is the key of an index. Pairs that meet there must
keep every chain's budget before the whole fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.components import connected_components
from rivulet.llm.tables import written
from rivulet.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
#: Distinct fingerprints that one task compares with each other; a larger index entry is cut into blocks.
BLOCK = 4096
HASH_SEED = 42


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a text; 0 if it has no words.

    A-Z are lower-cased, words are separated by ASCII white space, and each of
    the shingles counts as often as it occurs. A text shorter than a shingle is
    one shingle.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    line, lengths = b" ".join(found), np.fromiter(map(len, found), np.int64, len(found))
    width = min(words, len(found))
    ends = np.cumsum(lengths + 1) - 1
    cuts = zip((ends - lengths)[: len(found) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], HASH_SEED) for a, b in cuts), "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, hashes.size, 1 << 16):
        lanes = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, BITS // 8)
        ones += np.unpackbits(lanes, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > hashes.size, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) for every row of ``docs``; fp is the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], ["doc_id", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, fp long")


def _segments(max_distance: int) -> list[tuple[int, int]]:
    """(first bit, width) of each segment of the ring."""
    edges = [BITS * i // (max_distance + 1) for i in range(max_distance + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _chain_masks(max_distance: int) -> tuple[np.ndarray, list[int]]:
    """Bits covered by the chain of each length from each segment, and the budget of each length."""
    parts = _segments(max_distance)
    n = len(parts)
    bits = [((1 << width) - 1) << first for first, width in parts]
    masks = [[sum(bits[(start + k) % n] for k in range(length)) for start in range(n)] for length in range(1, n + 1)]
    return np.array(masks, np.uint64), [length * max_distance // n for length in range(1, n + 1)]


def _bits_at(column: F.Column, first: int, width: int) -> F.Column:
    return F.shiftrightunsigned(column, first).bitwiseAND(F.lit((1 << width) - 1))


def _index_entries(marks: DataFrame, max_distance: int) -> DataFrame:
    """(start, entry, fp): two keys for each segment, which is followed by either half of the next."""
    parts, entries = _segments(max_distance), []
    for start, (first, width) in enumerate(parts):
        after, span = parts[(start + 1) % len(parts)]
        for half, (at, size) in enumerate(((after, span // 2), (after + span // 2, span - span // 2))):
            key = F.shiftleft(_bits_at(F.col("fp"), first, width), size).bitwiseOR(_bits_at(F.col("fp"), at, size))
            entries.append(F.struct(F.lit(start).alias("start"), F.lit(half).alias("half"), key.alias("bits")))
    return marks.select("fp", F.explode(F.array(*entries)).alias("entry")).select("fp", "entry.*")


def near_links(marks: DataFrame, max_distance: int = MAX_DISTANCE, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect the same fingerprints as all pairs within ``max_distance`` do.

    ``marks`` holds distinct fingerprints ``fp``. An index entry yields one
    link fewer than it has fingerprints, never all its pairs. Entries above
    ``block`` fingerprints are cut into blocks, and each pair of blocks is a
    task's work of its own.
    """
    if max_distance < 1:
        return marks.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)
    key = ["start", "half", "bits"]
    entries = _index_entries(marks, max_distance)
    sizes = entries.groupBy(*key).count().where("count > 1")
    blocks = F.ceil(F.col("count") / block).cast("int")
    mine = F.pmod(F.xxhash64("fp"), F.col("blocks"))
    cell = lambda other: F.struct(F.least(mine, other).alias("low"), F.greatest(mine, other).alias("high"))
    shared = (
        entries.join(sizes.select(*key, blocks.alias("blocks")), key)
        .withColumn("cell", F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: cell(i.cast("long")))))
        .select(F.xxhash64(*key, "cell").alias("cell"), "start", "fp")
    )
    masks, budgets = _chain_masks(max_distance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells, starts, found in _whole_cells(batches):
            a, b = _links(cells, starts, found, masks, budgets)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return shared.repartition("cell").sortWithinPartitions("cell", "start", "fp").mapInArrow(run, "a long, b long")


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Columns of the sorted rows, cut only between cells."""
    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        now = tuple(c.to_numpy(zero_copy_only=False) for c in batch.columns)
        now = (now[0], now[1], now[2].view(np.uint64))
        cut = int(np.searchsorted(now[0], now[0][-1]))
        if cut or (held and held[-1][0][-1] != now[0][0]):
            held.append(tuple(c[:cut] for c in now))
            yield tuple(np.concatenate(c) for c in zip(*held))
            held = []
        held.append(tuple(c[cut:] for c in now))
    if held:
        yield tuple(np.concatenate(c) for c in zip(*held))


def _in_budget(diff: np.ndarray, starts: np.ndarray, masks: np.ndarray, budgets: list[int]) -> np.ndarray:
    """Positions whose chains from their start stay within every budget, the whole ring last."""
    left = np.arange(diff.size)
    for mask, budget in zip(masks, budgets):
        left = left[np.bitwise_count(diff[left] & mask[starts[left]]) <= budget]
    return left


def _links(cells, starts, found, masks, budgets, few: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal cells: all of a few fingerprints, a spanning forest of more."""
    a, b = [found[:0]], [found[:0]]
    first = np.flatnonzero(np.r_[True, (cells[1:] != cells[:-1]) | (starts[1:] != starts[:-1])]) if cells.size else np.zeros(0, int)
    size = np.diff(np.r_[first, cells.size])
    end = np.repeat(first + size, size)
    at = np.flatnonzero(np.repeat(size <= few, size))
    for step in range(1, few):
        at = at[at + step < end[at]]
        close = at[_in_budget(found[at] ^ found[at + step], starts[at], masks, budgets)]
        a.append(found[close])
        b.append(found[close + step])
    for i, n in zip(first[size > few].tolist(), size[size > few].tolist()):
        rest, queue = found[i : i + n], []
        while rest.size:
            if not queue:
                queue, rest = [rest[0]], rest[1:]
            mark = queue.pop()
            close = _in_budget(rest ^ mark, np.full(rest.size, starts[i]), masks, budgets)
            if close.size:
                a.append(np.full(close.size, mark))
                b.append(rest[close])
                queue.extend(rest[close])
                rest = np.delete(rest, close)
    return np.concatenate(a), np.concatenate(b)


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS,
                max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Every document's fingerprint and the smallest document id that links lead to.

    Returns (doc_id, fp, component_id), one row per row of ``docs``. Null and
    blank texts share fingerprint 0 and are linked like any other; repeated
    rows stay repeated; an id may be null, and a group of nothing but null ids
    has a null component. An empty table gives an empty result.
    """
    marked = written(fingerprints(docs, id_col, text_col, words), "fingerprints")
    marks = marked.groupBy("fp").agg(F.min("doc_id").alias("least"))
    roots = connected_components(near_links(marks.select("fp"), max_distance))
    rooted = marks.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", F.coalesce("root", "fp").alias("root"), "least")
    group = written(rooted, "roots")
    # Written first, so that a join on the root of a very large group can be split.
    least = written(group.groupBy("root").agg(F.min("least").alias("component_id")), "least-ids")
    return marked.join(group.join(least, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash groups of the documents: (doc_id, fingerprint in hex, component_id)."""
    groups = near_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest doc_id.

    The columns stay as they are. Rows that share that id count as one
    document, of which any one row stays. Rows with a null doc_id all stay,
    for nothing tells them apart.
    """
    groups = near_groups(docs, words=words, max_distance=max_distance)
    kept = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("rows"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("key"))
    kept = rows.join(kept, rows["key"] == kept["doc_id"])
    again = kept.where("rows > 1").groupBy("key").agg(F.any_value("row").alias("row"))
    return (
        kept.where("rows = 1").select("row.*")
        .unionByName(again.select("row.*"))
        .unionByName(docs.where("doc_id is null"))
    )
