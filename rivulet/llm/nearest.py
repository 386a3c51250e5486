"""Nearest neighbours by largest inner product, from randomly rotated one-bit codes.

A vector is padded with zeros, turned by a fixed random rotation and reduced to
the signs of its components, packed into words. With two numbers per vector,
its length and how well the signs stand for its direction, the packed bits give
an estimate of the inner product with any query and a bound on the error. Only
vectors whose bound still reaches the best ones are compared exactly.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rivulet.sources.tables import read_table

NEIGHBOURS = 20
#: Bits of a code, at least; a vector has as many as it has components, if more. More bits mean tighter bounds.
BITS = 256
#: Width of the error bound, in standard deviations of the estimate.
WIDTH = 3.0
VECTOR_BLOCK, QUERY_BLOCK = 8192, 2048
LEVELS = 4


@cache
def rotation(size: int, bits: int) -> np.ndarray:
    """``size`` rows of a random orthogonal matrix; fixed, so that all tasks turn alike."""
    turned, _ = np.linalg.qr(np.random.default_rng([bits, size]).standard_normal((bits, bits)))
    return turned[:size]


class Codes:
    """One-bit codes of a block of vectors, and what corrects the estimates made from them."""

    def __init__(self, vectors: np.ndarray, bits: int = BITS):
        self.bits = max(bits, -(-vectors.shape[1] // 64) * 64)
        self.turn = rotation(vectors.shape[1], self.bits)
        turned = vectors @ self.turn
        self.norm = np.linalg.norm(vectors, axis=1)
        self.words = np.packbits(turned > 0, axis=1).view(np.uint64)
        self.ones = np.bitwise_count(self.words).sum(axis=1, dtype=np.int64)
        self.match = np.abs(turned).sum(axis=1) / (np.sqrt(self.bits) * self.norm)  # of the signs with the direction
        self.spread = np.sqrt(1 - np.minimum(self.match, 1) ** 2) / (self.match * np.sqrt(self.bits - 1)) * self.norm

    def estimate(self, query: np.ndarray, width: float = WIDTH) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products with every vector, and how far off they may be.

        The query's turned components are rounded to a few bits, so that each
        product of sums is a count of common bits.
        """
        turned = query @ self.turn
        low, step = turned.min(), max(np.ptp(turned) / (2**LEVELS - 1), 1e-30)
        rounded = np.rint((turned - low) / step).astype(np.uint8)
        common = np.zeros(self.norm.size)
        for level in range(LEVELS):
            plane = np.packbits(rounded >> level & 1).view(np.uint64)
            common += np.bitwise_count(self.words & plane).sum(axis=1, dtype=np.int64) * float(2**level)
        signed = 2 * (low * self.ones + step * common) - (low * self.bits + step * rounded.sum(dtype=np.int64))
        scale = self.norm / (self.match * np.sqrt(self.bits))
        return signed * scale, width * (self.spread * np.linalg.norm(query) + step * scale * np.sqrt(self.bits / 12))


def nearest_in_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple]:
    """(query, vector, exact inner product) of each query's ``k`` nearest in one block, without itself."""
    codes, found = Codes(vectors), []
    for query_id, query in zip(query_ids, queries, strict=True):
        estimate, error = codes.estimate(query)
        low, high = estimate - error, estimate + error
        own = ids == query_id
        low[own], high[own] = -np.inf, -np.inf
        least = np.partition(low, -k)[-k] if low.size > k else -np.inf
        near = np.flatnonzero((high >= least) & ~own)
        score = (vectors[near] * query).sum(axis=1)
        order = np.lexsort((ids[near], -score))[:k]
        found += zip(np.full(order.size, query_id), ids[near][order], score[order], strict=True)
    return found


def usable(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, vector, size): vectors that are neither null nor zero and hold only finite numbers.

    Rows without an id are left out; of rows that share an id the least vector stays.
    """
    fine = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.forall("vector", fine) & F.exists("vector", lambda x: x != 0))
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("size", F.size("vector"))


def search(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries``, both as ``usable`` returns them.

    Returns (query_id, rank, vec_id, score), nearest first and ties by smaller
    vec_id. A vector isn't its own neighbour, and only vectors of equal size are
    compared. Queries with fewer candidates get all of them.

    Vectors and queries are cut into blocks of bounded size, and each pair of
    blocks is one group, which sends on at most ``k`` rows a query.
    """
    counts = [frame.groupBy("size").count().agg(F.max("count")).first()[0] or 0 for frame in (vectors, queries)]
    n, m = (-(-count // block) or 1 for count, block in zip(counts, (VECTOR_BLOCK, QUERY_BLOCK), strict=True))
    spread = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = vectors.select("*", spread(n).alias("block"), every(m).alias("query_block"))
    right = queries.select("*", every(n).alias("block"), spread(m).alias("query_block"))
    keys = ["size", "block", "query_block"]
    schema = "query_id long, vec_id long, score double"

    def run(mine: pa.Table, theirs: pa.Table) -> pa.Table:
        found = []
        if mine.num_rows and theirs.num_rows:
            arrays = []
            for table in (mine, theirs):
                ids = table.column("vec_id").to_numpy()
                numbers = np.concatenate([c.flatten().to_numpy() for c in table.column("vector").chunks])
                arrays += [ids, numbers.reshape(ids.size, -1)]
            found = nearest_in_block(*arrays, k)
        columns = zip(*found, strict=True) if found else ([], [], [])
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(np.array(c), t) for c, t in zip(columns, kinds, strict=True)], ["query_id", "vec_id", "score"])

    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, schema)
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = usable(read_table(spark, folder, "embeddings"))
    return search(vectors, vectors.where("vec_id % 20 = 0"))
