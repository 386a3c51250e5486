import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm.language import DIMENSIONS, Triples, document_languages, identify, learn, triples


def test_profile_sums_bound_letter_vectors():
    letter = Triples.letter
    expected = np.zeros(DIMENSIONS)
    text = "\0née ab\0".replace("\0", " ")
    codes = [ord(c) if c != " " else 0 for c in text]
    for a, b, c in zip(codes, codes[1:], codes[2:]):
        expected += np.roll(letter(a), 2).astype(int) * np.roll(letter(b), 1) * letter(c)
    assert (Triples().profile(triples("NÉE -  ab!")) == expected).all()


def test_held_out_documents_get_their_language(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    long = found.where("held_out and length(text) > 100")
    assert long.count() > 200
    assert long.where("lang_pred = lang").count() > 0.98 * long.count()


@pytest.mark.parametrize("size,least", [(15, 0.93), (30, 0.97)])
def test_short_texts_get_their_language(spark, size, least):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet")).where("length(text) > 100 and lang is not null")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    short = docs.where(held_out & (F.col("doc_id") % 3 == 0)).withColumn("text", F.substring("text", 1, size))
    found = identify(short, learn(docs.where(~held_out)), ["lang"]).select(F.avg((F.col("lang_pred") == F.col("row.lang")).cast("int")), F.count("*")).first()
    assert found[1] > 800
    assert found[0] > least


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, "en", 0.5), (2, "", "en", 0.5), (3, "12 !?", "de", 0.5), (4, "the cat " * 4000, "en", 0.5), (4, "the cat", None, 0.5),
         (None, "die katze und der hund", "de", 0.5)], "doc_id long, text string, lang string, score double")
    found = {(r.row.doc_id, r.row.score, r.lang_pred) for r in identify(docs, learn(docs), ["doc_id", "score"]).collect()}
    assert found == {(1, 0.5, "und"), (2, 0.5, "und"), (3, 0.5, "und"), (4, 0.5, "en"), (None, 0.5, "de")}
    assert identify(docs, learn(docs.where(F.lit(False))), ["doc_id"]).where("lang_pred <> 'und'").count() == 0
    assert identify(docs.limit(0), learn(docs), ["doc_id"]).count() == 0
