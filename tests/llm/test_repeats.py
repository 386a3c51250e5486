import random
from collections import Counter

from rivulet.llm.repeats import cut_texts, without_repeats


def slow_removed(texts, length):
    """Covered byte positions of each text, from a count of every window."""
    windows = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    return [{j for i in range(len(t) - length + 1) if windows[t[i : i + length]] > 1 for j in range(i, i + length)} for t in texts]


def test_removes_exactly_what_repeated_windows_cover(spark):
    rng = random.Random(3)
    prose = lambda n: "".join(rng.choice(["la", "tion", "é", " ", "er", "\n", "qu"]) for _ in range(n))
    passage, near = prose(120), prose(400)
    texts = [None, "", "short", "a" * 90, "ab" * 70, passage, prose(30) + passage + prose(50), passage[:70] + prose(9),
             near, near, near[:200] + "x" + near[201:], near[150:] + prose(20), prose(40) + near[90:130] + prose(40)]
    texts += [prose(60) + passage[i : i + 45] + prose(5) for i in range(0, 60, 7)] + [prose(25) * 3]
    docs = spark.createDataFrame([(i % 17 if i else None, t, "en", "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, name string, spans string")
    data = [(t or "").encode() for t in texts]
    for length in (20, 57):
        expected = []
        for i, (t, gone) in enumerate(zip(data, slow_removed(data, length))):
            runs = sorted(j for j in gone if j - 1 not in gone)
            expected.append((i % 17 if i else None, bytes(b for j, b in enumerate(t) if j not in gone), runs))
        found = [(r.row.doc_id, bytes(r.kept), [s.start for s in r.removed]) for r in without_repeats(docs, ["doc_id"], length).collect()]
        assert sorted(found, key=str) == sorted(expected, key=str)


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "x1y2" * 3), (1, "x1y2" * 3), (2, "nothing shared")], "doc_id long, text string")
    assert without_repeats(docs.limit(0), ["doc_id"], 10).count() == 0
    found = {(r.doc_id, r.text) for r in cut_texts(docs, 10).collect()}
    assert found == {(1, ""), (2, "nothing shared")}
