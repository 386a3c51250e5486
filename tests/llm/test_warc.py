import hashlib

from rivulet.llm.warc import Captures, capture_key, read_archives, with_record_types, write_archives
from rivulet.session import run_folder


def test_round_trip_and_lookups(spark):
    long, other = "é page " * 300, "x" * 1000
    rows = [(i, f"https://www.Site{i % 7}.example.org:8080/a b/{i // 2}?q=é#top", long if i % 3 else f"only {i} " * 40) for i in range(60)]
    rows += [(100, None, None), (101, "", ""), (102, "no-host", other), (103, "http://u@h.example/", other), (103, "http://u@h.example/", other),
             (104, "ftp://h.example/z", "x" * 999), (105, "ftp://h.example/z", "x" * 999), (None, "http://h.example/", "y" * 2000)]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, digest string").repartition(3)
    folder = run_folder(spark, "test-archives")
    directory = write_archives(with_record_types(pages), folder, block_lines=5)
    expected = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        same = [p for p, _, h in rows if h == html and p is not None]
        revisit = len(data) >= 1000 and bool(same) and page_id != max(same)
        expected.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", max(same) if revisit else None))
    assert sorted(map(tuple, read_archives(directory, folder).collect()), key=str) == sorted(expected, key=str)

    captures = Captures(directory, folder)
    keys = {r.page_id: r.key for r in pages.select("page_id", capture_key(pages["url"]).alias("key")).collect()}
    assert keys[7] == "org,example,site0,www)/a b/3?q=é"
    for page_id, key in keys.items():
        found = captures.find(key)
        assert sorted(str(r["page_id"]) for r in found) == sorted(str(p) for p, k in keys.items() if k == key for _ in range(1 + (p == 103)))
    assert captures.find("org,example,nowhere)/") == []
    assert read_archives(write_archives(with_record_types(pages.limit(0)), folder), folder).count() == 0
