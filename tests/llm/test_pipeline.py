import corpus_pipeline
from rivulet.session import run_folder


def test_each_stage_acts_on_what_the_last_one_kept(spark):
    """The documents, and the key in one of them, are made up for the test."""
    words = "light stone river cloud amber field paper glass north winter garden letter window silver copper forest".split()
    prose = lambda seed, n: " ".join(words[(seed * 7 + i * i * (seed + 3) + i // 5) % len(words)] + str((seed * i) % 89) for i in range(n))
    passage = prose(99, 60)
    texts = [prose(1, 80), prose(1, 80), "too short", prose(2, 70) + " " + passage, passage + " " + prose(3, 90),
             prose(4, 80) + " token = 0123456789abcdef0123456789abcdef", " ".join(w + "###" for w in prose(5, 60).split()), None]
    rows = [(i, t, "en", "made", len(t or "")) for i, t in enumerate(texts)]
    folder = run_folder(spark, "made-documents")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, folder), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        seen[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(seen["quality rules"]) == {0, 1, 3, 4, 5}
    assert set(seen["near duplicates"]) == {0, 3, 4, 5}
    cut = seen["repeated passages"]
    assert cut[0] == texts[0] and passage[:40] not in cut[3] and passage[:40] not in cut[4]
    assert seen["secrets"][5] == prose(4, 80) + " [secret]"
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {0, 3, 4, 5}
