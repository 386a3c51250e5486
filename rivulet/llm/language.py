"""Language of texts from hyperdimensional profiles.

Every letter has a fixed random vector of ones and minus ones. Three letters in
a row are bound into one vector: the first two are permuted by their place, then
all are multiplied. A text's profile is the sum of its letter triples, a
language's prototype the sum of its texts' profiles, and a text gets the
language whose prototype has the highest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.tables import read_table

#: Components of a profile. With half as many, short texts lose about three points of accuracy; twice as many gain nothing.
DIMENSIONS = 1024
SEED = 7919
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Each code point's lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if (letter := chr(code)).isalpha():
            low = letter.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


class Triples:
    """Vectors of the letter triples seen so far, kept between texts."""

    def __init__(self) -> None:
        self.keys, self.places = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.vectors = np.zeros((1024, DIMENSIONS), np.float32)

    @staticmethod
    @cache
    def letter(code: int, place: int = 0) -> np.ndarray:
        """A letter's vector, permuted by its place."""
        return np.roll(np.random.default_rng([SEED, code]).choice(np.array([-1, 1], np.int8), DIMENSIONS), place)

    def rows(self, keys: np.ndarray) -> np.ndarray:
        """Row numbers of sorted distinct triples in ``vectors``."""
        at = np.searchsorted(self.keys, keys)
        known = at < self.keys.size
        known[known] = self.keys[at[known]] == keys[known]
        new = keys[~known]
        if new.size:
            if self.keys.size > 30_000:  # unusual scripts; start afresh to bound the memory
                self.__init__()
                new = keys
            first = self.keys.size
            if first + new.size > len(self.vectors):
                more = np.zeros((max(new.size, len(self.vectors)), DIMENSIONS), np.float32)
                self.vectors = np.concatenate([self.vectors, more])
            for row, k in enumerate(new.tolist(), first):
                self.vectors[row] = self.letter(k >> 42, 2) * self.letter(k >> 21 & 0x1FFFFF, 1) * self.letter(k & 0x1FFFFF)
            together, places = np.r_[self.keys, new], np.r_[self.places, first : first + new.size]
            order = np.argsort(together)
            self.keys, self.places = together[order], places[order]
            at = np.searchsorted(self.keys, keys)
        return self.places[at]

    def profile(self, keys: np.ndarray) -> np.ndarray:
        """Sum of the vectors of all triples, repeats included."""
        found, counts = np.unique(keys, return_counts=True)
        total = np.zeros(DIMENSIONS)
        for at in range(0, found.size, 4096):
            rows = self.rows(found[at : at + 4096])
            total += counts[at : at + 4096].astype(np.float32) @ self.vectors[rows]
        return total


@cache
def _triples() -> Triples:
    return Triples()


def triples(text: str | None) -> np.ndarray:
    """Codes of the letter triples of a whole text, in lower case, with one 0 around and between words."""
    codes = _letters()[np.frombuffer((text or "").encode("utf-32-le", "replace"), "<u4")]
    codes = np.r_[np.uint32(0), codes, np.uint32(0)].astype(np.int64)
    codes = codes[np.r_[True, (codes[1:] != 0) | (codes[:-1] != 0)]]
    return codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:]


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """The prototype of every language in ``docs``, scaled to length one.

    Rows without a language and texts without a letter teach nothing. Each task
    sends one profile per language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            found: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                found.setdefault(lang, []).append(triples(text.as_py()))
            for lang, keys in found.items():
                sums[lang] = sums.get(lang, 0) + _triples().profile(np.concatenate(keys))
        for lang, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([total.tolist()])], ["lang", "profile"])

    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null")
    sums = rows.mapInArrow(run, "lang string, profile array<double>").select("lang", F.posexplode("profile"))
    by_place = sums.groupBy("lang", "pos").agg(F.sum("col").alias("total"))
    langs = by_place.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "total"))).alias("profile"))
    vectors = {r.lang: np.array([p.total for p in r.profile]) for r in langs.collect()}  # DIMENSIONS numbers a language
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(vectors.items()) if v.any()}


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray], keep: list[str], text_col: str = "text") -> DataFrame:
    """``row`` with the columns ``keep``, ``lang_pred`` and ``score``, the cosine with that language's prototype.

    A null text, one without letters, or any text if no language was learned is
    ``und`` with score 0. Equal cosines go to the first language by name.
    """
    langs, matrix = list(prototypes), np.array([*prototypes.values()]).reshape(-1, DIMENSIONS)

    def best(text: str | None) -> tuple[str, float]:
        keys = triples(text)
        if not langs or not keys.any():
            return UNKNOWN, 0.0
        profile = _triples().profile(keys)
        cosines = matrix @ profile / max(np.linalg.norm(profile), 1e-9)
        return langs[int(cosines.argmax())], float(np.clip(cosines.max(), 0, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [best(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                ["row", "lang_pred", "score"])

    rows = docs.select(F.struct(*keep).alias("row"), F.col(text_col).alias("text"))
    schema = rows.select("row", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(run, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language from prototypes that a third of the documents, held out, don't shape."""
    docs = read_table(spark, folder, "documents")
    third = F.crc32(F.col("doc_id").cast("string")) % 3
    found = identify(docs, learn(docs.where(third != 1)), ["doc_id"])
    held_out = F.coalesce(F.crc32(F.col("row.doc_id").cast("string")) % 3 == 1, F.lit(False))
    return found.select("row.doc_id", held_out.alias("held_out"), "lang_pred", "score")
