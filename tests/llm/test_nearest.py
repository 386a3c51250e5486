import numpy as np

from rivulet.llm.nearest import Codes, search, usable


def test_error_bounds_hold():
    rng = np.random.default_rng(0)
    vectors, queries = rng.standard_normal((3000, 48)), rng.standard_normal((20, 48))
    codes = Codes(vectors)
    for query in queries:
        estimate, error = codes.estimate(query)
        assert (np.abs(estimate - vectors @ query) <= error).mean() > 0.99


def test_search_finds_what_brute_force_finds(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((900, 32)).astype(np.float32)
    vectors[300:420] = vectors[300]  # a large group of copies, so that ties decide
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [], [1.0, 2.0]]
    rows += [(1000 + 20 * i, v, "clash") for i, v in enumerate(odd)] + [(None, [1.0] * 32, "clash"), rows[5], rows[300]]
    frame = usable(spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank string"))
    found = {}
    for r in search(frame, frame.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(range(0, 900, 20))
    hits, exact = 0, vectors.astype(float)
    for query, near in found.items():
        score = exact @ exact[query]
        order = [i for i in np.lexsort((np.arange(900), -np.round(score, 9))) if i != query][:20]
        hits += len({v for v, _ in near} & set(order))
        assert len(near) == 20 and all(abs(s - score[v]) < 1e-9 for v, s in near)
    assert hits >= 0.99 * 20 * len(found)
    assert search(frame.limit(0), frame.limit(0)).count() == 0
