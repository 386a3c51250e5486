import hashlib
import math
import random

from rivulet.llm import vectorcodes
from rivulet.llm.vectorcodes import compress, compressed_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int"


def row_by_row(rows):
    """The same codes, one vector and one entry at a time in Python integers."""
    whole = {i: [math.floor(4096 * x) for x in v] for i, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(whole.values()))) // 8
    cut = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(8)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:16]] for p in range(8)]

    def nearest(part, p):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), at) for at, entry in enumerate(books[p]))

    for _ in range(6):
        new = []
        for p in range(8):
            near = {}
            for parts in cut.values():
                near.setdefault(nearest(parts[p], p)[1], []).append(parts[p])
            new.append([tuple(sum(c) // len(near[at]) for c in zip(*near[at], strict=True)) if at in near else entry for at, entry in enumerate(books[p])])
        books = new
    found = {i: [nearest(part, p) for p, part in enumerate(parts)] for i, parts in cut.items()}
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {i: ("".join(f"{at:02x}" for _, at in f), sum(far for far, _ in f)) for i, f in found.items()}, digest


def made_rows(seed, n, size):
    rng = random.Random(seed)
    rows = [(i * 3 % 1009, [rng.choice([rng.gauss(0, 0.2), 0.0, 0.25, -0.25]) for _ in range(size)], rng.choice([1, 1, 1, 2, None])) for i in range(n)]
    rows += [(2000, None, 1), (2001, [None] * size, 1), (2002, [float("nan")] * size, 2), (2003, [float("-inf")] * size, 2), (2004, [], None)]
    return rows + [(2005 + i, rows[0][1], 2) for i in range(40)]  # copies


def test_codes_equal_a_row_by_row_version(spark, scratch, monkeypatch):
    monkeypatch.setattr(vectorcodes, "BLOCK", 700)
    for seed, (n, size) in enumerate([(300, 16), (5, 8), (1, 64)]):
        rows = made_rows(seed, n, size)
        folder = f"{scratch}/{seed}"
        spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/embeddings.parquet")
        rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
        expected, digest = row_by_row(rows)
        labels = {i: label for i, _, label in rows}
        found = {r.vec_id: r for r in compressed_embeddings(spark, folder).collect()}
        assert {i: (r.code, r.error) for i, r in found.items()} == expected
        for i, r in found.items():
            assert r.codebooks_sha256 == digest
            assert r.label_error == sum(error for j, (_, error) in expected.items() if labels[j] == labels[i])


def test_odd_tables(spark):
    vectors = spark.createDataFrame([(None, [0.5] * 12, 1), (1, [0.1] * 12, 1), (1, [0.1] * 12, 1), (2, [0.1] * 3, 1), (3, [3e38] * 12, 1)], SCHEMA)
    found, _ = compress(vectors.withColumnRenamed("label", "row"), ["vec_id", "row"])
    # Other lengths and components out of range are left out; the entries are those of 1, 1 and the null id.
    assert sorted((str(r.vec_id), r.row, r.code) for r in found.collect()) == [("1", 1, "00" * 8), ("1", 1, "00" * 8), ("None", 1, "02" * 8)]
    empty, books = compress(vectors.limit(0), ["vec_id"])
    assert empty.count() == 0
    assert sum(book.size for book in books.entries) == 0
