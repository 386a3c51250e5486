"""Vectors compressed to a few small numbers each, by codebooks fitted in whole numbers.

Components become integers, and a vector is cut into parts, each replaced by the
place of the nearest entry in that part's codebook. Vectors lie in blocks. A
block keeps, for each dimension, a dictionary of the different integers that occur
there, and every component as its place in that dictionary. The squared
difference of each dictionary value to each codebook entry is tabulated once, so
the distances of all parts are gathered from the tables and added up.

All arithmetic is exact, so the codebooks don't depend on how rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.tables import split_common, written
from rivulet.sources.tables import read_table

#: Integer steps per unit, parts of a vector, entries of a codebook, and rounds of fitting.
STEPS, PARTS, ENTRIES, ROUNDS = 4096, 8, 16, 6
#: Components of all vectors in a block, at most.
BLOCK = 1 << 19


@dataclass(frozen=True)
class Codebooks:
    """The codebook of each part: a row per entry, a column per dimension of the part."""

    entries: list[np.ndarray]

    def assign(self, values: list[np.ndarray], places: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry (of equally near ones the first) and squared distance of each part of each vector in a block."""
        codes, errors, at = [], [], 0
        for book in self.entries:
            far = np.zeros((places[0].size if places else 0, len(book)), np.int64)
            for entry in book.T:
                table = (values[at][:, None] - entry) ** 2
                far += table[places[at]]
                at += 1
            codes.append(far.argmin(axis=1))
            errors.append(far.min(axis=1))
        return np.stack(codes, axis=1), np.stack(errors, axis=1)

    def digest(self) -> str:
        """SHA-256 of all integers in order of part, entry and position."""
        return hashlib.sha256(",".join(str(x) for book in self.entries for x in book.ravel().tolist()).encode()).hexdigest()


def usable(vectors: DataFrame, keep: list[str], id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, numbers, row): whole-number vectors; each component becomes ``floor(4096 * x)``.

    Left out are vectors that are null or empty, hold a null or a component that
    isn't finite, have another length than the vector with the smallest id, or hold
    a component so large that squared distances wouldn't fit 64 bits (beyond 10,000
    for vectors of 1,000 components).
    """
    fine = lambda x: x.isNotNull() & (F.abs(x) * STEPS < F.sqrt(F.lit(2.0**61) / F.size(vector_col)))
    row = F.struct(*(F.col(c).alias(c) for c in keep)).alias("row")
    rows = vectors.where(F.forall(vector_col, fine) & (F.size(vector_col) > 0))
    rows = rows.select(F.col(id_col).cast("long").alias("vec_id"), F.transform(vector_col, lambda x: F.floor(x.cast("double") * STEPS)).alias("numbers"), row)
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "numbers").select(F.size("numbers")).first()
    return rows.where(F.size("numbers") == (first[0] if first else 0))


def _blocks(rows: DataFrame) -> DataFrame:
    """One row per block: the ``rows`` kept, each dimension's different ``values``, and the ``places`` of all components in them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            numbers = batch.column("numbers").flatten().to_numpy().reshape(batch.num_rows, -1)
            step = max(1, BLOCK // numbers.shape[1])
            for at in range(0, batch.num_rows, step):
                found = [np.unique(column, return_inverse=True) for column in numbers[at : at + step].T]
                kept = batch.column("row").slice(at, step)
                yield pa.RecordBatch.from_arrays([
                    pa.ListArray.from_arrays(pa.array([0, len(kept)], pa.int32()), kept),
                    pa.array([[values.tolist() for values, _ in found]], pa.list_(pa.list_(pa.int64()))),
                    pa.array([[places.astype("<u4").tobytes() for _, places in found]], pa.list_(pa.binary()))], ["rows", "values", "places"])

    schema = T.StructType([
        T.StructField("rows", T.ArrayType(rows.schema["row"].dataType)), T.StructField("values", T.ArrayType(T.ArrayType(T.LongType()))),
        T.StructField("places", T.ArrayType(T.BinaryType()))])
    return rows.select("numbers", "row").mapInArrow(run, schema)


def _read(block: dict) -> tuple[list[np.ndarray], list[np.ndarray]]:
    return [np.array(v, np.int64) for v in block["values"]], [np.frombuffer(p, "<u4") for p in block["places"]]


def _sums(blocks: DataFrame, books: Codebooks) -> dict[tuple[int, int], tuple[int, list[int]]]:
    """Number of parts that are nearest to each used entry, and their sums; as many rows as there are entries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for block in batch.select(["values", "places"]).to_pylist():
                values, places = _read(block)
                codes, _ = books.assign(values, places)
                at = 0
                for part, book in enumerate(books.entries):
                    n = np.bincount(codes[:, part], minlength=len(book))
                    totals = np.zeros(book.shape, np.int64)
                    for column in range(book.shape[1]):
                        np.add.at(totals[:, column], codes[:, part], values[at][places[at]])
                        at += 1
                    rows += [(part, entry, int(n[entry]), totals[entry].tolist()) for entry in np.flatnonzero(n).tolist()]
        columns = zip(*rows, strict=True) if rows else ([], [], [], [])
        kinds = (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["part", "entry", "n", "totals"])

    found = blocks.select("values", "places").mapInArrow(run, "part int, entry int, n long, totals array<long>")
    by_position = found.select("part", "entry", "n", F.posexplode_outer("totals").alias("position", "total"))
    sums = by_position.groupBy("part", "entry", "position").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    listed = sums.groupBy("part", "entry").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("position", "total"))).alias("totals"))
    return {(r.part, r.entry): (r.n, [int(t.total) for t in r.totals]) for r in listed.collect()}


def fit(vectors: DataFrame, blocks: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks that start as the parts of the vectors with the smallest ids and move to the means of what they are nearest to.

    Means are rounded down, and an entry that nothing is nearest to stays. Fewer
    vectors than ``entries`` give smaller codebooks. Only codebooks and their sums
    pass through the driver.
    """
    start = vectors.orderBy(F.asc_nulls_last("vec_id"), "numbers").limit(entries).select("numbers").collect()
    numbers = np.array([r.numbers for r in start], np.int64).reshape(len(start), len(start[0].numbers) if start else 0)
    books = Codebooks(np.array_split(numbers, parts, axis=1))
    for _ in range(rounds):
        moved = [book.copy() for book in books.entries]
        for (part, entry), (n, totals) in _sums(blocks, books).items():
            if moved[part].shape[1]:
                moved[part][entry] = [total // n for total in totals]
        books = Codebooks(moved)
    return books


def encode(blocks: DataFrame, books: Codebooks) -> DataFrame:
    """The kept columns of each vector, its ``code`` (two hexadecimal digits a part) and ``error`` (squared distance to what the code stands for)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                block = batch.slice(at, 1)
                codes, errors = books.assign(*_read(block.select(["values", "places"]).to_pylist()[0]))
                text = codes.astype(np.uint8).tobytes().hex()
                width = 2 * codes.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [block.column("rows").flatten(), pa.array([text[i : i + width] for i in range(0, len(text), width)]), pa.array(errors.sum(axis=1))],
                    ["row", "code", "error"])

    schema = T.StructType([T.StructField("row", blocks.schema["rows"].dataType.elementType), T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    return blocks.mapInArrow(run, schema).select("row.*", "code", "error")


def compress(vectors: DataFrame, keep: list[str], id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, Codebooks]:
    """Codes of all usable vectors with the columns ``keep``, and the codebooks to read them by.

    Repeated rows are coded each time, and null ids come after all others. An empty
    table gives an empty result and empty codebooks.
    """
    rows = usable(vectors, keep, id_col, vector_col)
    blocks = written(_blocks(rows), "vector-blocks")
    books = fit(rows, blocks)
    return encode(blocks, books), books


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, with the error summed over its label and a digest of the codebooks."""
    found, books = compress(read_table(spark, folder, "embeddings"), ["vec_id", "label"])
    codes = written(found, "vector-codes")
    totals = written(codes.groupBy("label").agg(F.count("*").alias("rows"), F.sum("error").alias("label_error")), "label-errors")
    common, rare = split_common(totals, "rows")
    same = lambda other: codes["label"].eqNullSafe(other["label"])
    parts = [codes.join(F.broadcast(common), same(common)), codes.join(F.broadcast(common), same(common), "left_anti").join(rare, same(rare))]
    columns = [codes["vec_id"], codes["code"], codes["error"], F.col("label_error"), F.lit(books.digest()).alias("codebooks_sha256")]
    return parts[0].select(*columns).unionByName(parts[1].select(*columns))
