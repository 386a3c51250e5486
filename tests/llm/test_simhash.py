import numpy as np
import xxhash

from rivulet.llm.components import connected_components
from rivulet.llm.simhash import fingerprint, near_groups, near_links, one_per_group

SCHEMA = "doc_id long, text string, fp string"


def slow_fingerprint(text, words=4):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(space, " ")
    found = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(found[i : i + words]) for i in range(max(1, len(found) - words + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def slow_groups(marks, distance):
    """Smallest member of each mark's component, over all pairs."""
    root = {m: m for m in marks}

    def find(m):
        while root[m] != m:
            m = root[m]
        return m

    for a in marks:
        for b in marks:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= distance:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {m: find(m) for m in marks}


def test_fingerprint_matches_a_bit_by_bit_count():
    for text in [None, "", " \n", "One", "a b c", "A b\tC d", "É é x y z w v", "x " * 500, "the cat sat on the mat " * 9 + "ÄB"]:
        assert fingerprint(text) == slow_fingerprint(text)


def test_links_connect_what_all_pairs_connect(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    marks = set(centres.tolist())
    for centre in centres[:12].tolist():  # groups from a few marks to hundreds, within reach of each other
        for _ in range(int(rng.integers(1, 60))):
            flips = rng.choice(64, int(rng.integers(1, 6)), replace=False)
            marks.add(centre ^ sum(1 << int(f) for f in flips))
    marks = [m - 2**64 if m >= 2**63 else m for m in marks]
    frame = spark.createDataFrame([(m,) for m in marks], "fp long")
    for distance, block in ((4, 4096), (4, 7), (3, 50), (1, 4096)):
        found = {r.node: r.root for r in connected_components(near_links(frame, distance, block)).collect()}
        assert {m: found.get(m, m) for m in marks} == slow_groups(marks, distance)


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, None), (3, 2)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_groups_of_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(5, base, "x"), (3, base + " more", "y"), (9, base, None), (9, base, None), (1, None, "a"), (2, " ", "b"),
            (4, "something else entirely said here", "c"), (None, "no id at all in this one", "d"), (None, base, "e")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted(((r.doc_id, r.component_id) for r in near_groups(docs).collect()), key=str)
    assert found == sorted([(5, 3), (3, 3), (9, 3), (9, 3), (1, 1), (2, 1), (4, 4), (None, None), (None, 3)], key=str)
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "4", "None", "None"]
    assert near_groups(docs.limit(0)).count() == 0
    assert one_per_group(docs.limit(0)).count() == 0
    assert one_per_group(docs.where("doc_id = 9")).count() == 1
