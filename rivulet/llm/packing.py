"""Packing of tokenised documents into sequences of a fixed length, by harmonic classes.

Class k holds the pieces whose length is the capacity divided by k, rounded
down, so that k of them fill a sequence with almost no padding. Documents are
cut into as few such pieces as possible. A sequence always takes k pieces of its
class, whichever documents they come from, so each task packs on its own: it
numbers its pieces, and one small table of counts per task and class says where
its numbers start.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rivulet.llm.tables import written
from rivulet.sources.tables import read_table

CAPACITY = 1024
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
#: Unicode white space, as the tokenizer's own splitting sees it.
_WS = r"\t-\r \x85\xa0  -     　"
_LATIN = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
#: A word before white space or common punctuation, else all up to the next white space, else white space.
_CHUNK = re.compile(rf" ?[{_LATIN}]++(?![^ .,\n|&%$#*!-])| ?[^{_WS}]+|[{_WS}]+(?![^{_WS}])|[{_WS}]+")
#: How the tokenizer itself cuts a text before it merges.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Chunks whose ids a Python worker remembers, and characters that it cuts into chunks at a time.
REMEMBERED, TOGETHER = 500_000, 2_000_000


def _ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Tokens as bytes: printable ones stand for themselves, the rest, in order, for characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    named = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    return {bytes(map(named.__getitem__, token)): i for token, i in vocabulary.items()}


class ChunkEncoder:
    """Ids of whole texts from a byte-level BPE file, encoding each different word once.

    Such a tokenizer never merges across the start of a word or of white space,
    so a text's ids are those of its chunks in a row. New chunks are encoded by
    merge ranks taken from the same file, several times faster than by the
    file's own library. That encodes texts that spell a special token.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        ranks = _ranks({t: i for t, i in self.tokenizer.get_vocab().items() if t not in self.special})
        self.words = tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}

    def _learn(self, chunks: set[str]) -> None:
        """Encode new chunks together, one a line; white space, which would join the line ends, one by one."""
        blank = {c for c in chunks if c.isspace()}
        self.known.update((c, self.words.encode_to_numpy(c).astype("<u4").tobytes()) for c in blank)
        if words := list(chunks - blank):
            ids = self.words.encode_to_numpy("\n".join(words) + "\n").astype("<u4")
            ends = np.flatnonzero(ids == self.words.encode_single_token("\n")).tolist()
            self.known.update((w, ids[a + 1 : b].tobytes()) for w, a, b in zip(words, [-1, *ends], ends, strict=False))

    def ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        at = 0
        while at < len(texts):
            start, size = at, 0
            while at < len(texts) and size < TOGETHER:
                at, size = at + 1, size + len(texts[at])
            yield from self._together(texts[start:at])

    def _together(self, texts: list[str]) -> Iterator[np.ndarray]:
        chunks = [None if any(s in text for s in self.special) else _CHUNK.findall(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn(set().union(*(found for found in chunks if found)) - self.known.keys())
        for text, found in zip(texts, chunks, strict=True):
            if found is None:
                yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
            else:
                yield np.frombuffer(b"".join(map(self.known.__getitem__, found)), "<u4")


@cache
def encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(path)


@cache
def cuts(capacity: int = CAPACITY) -> list[tuple[int, ...]]:
    """For each length up to the capacity, the fewest pieces of class lengths that add up to it.

    A class is used only if its full sequences leave less than a hundredth of
    the capacity unfilled; a piece of one token always fits.
    """
    classes = sorted({capacity // k for k in range(1, capacity + 1)} & {n for n in range(1, capacity + 1) if 100 * (capacity % n) < capacity})
    best: list[tuple[int, ...]] = [()]
    for n in range(1, capacity + 1):
        best.append(min(((c, *best[n - c]) for c in classes if c <= n), key=len))
    return [tuple(sorted(x, reverse=True)) for x in best]


def _pieces(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """One row per piece, numbered within its task and length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        task, words, table = TaskContext.get().partitionId(), encoder(tokenizer_path), cuts(capacity)
        used = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for doc_id, found in zip(batch.column(0).to_pylist(), words.ids(texts), strict=True):
                ids, start = np.append(found, np.uint32(END_ID)).astype("<u4"), 0
                for length in (capacity,) * (ids.size // capacity) + table[ids.size % capacity]:
                    crc = zlib.crc32(ids[start : start + length].tobytes())
                    rows.append((doc_id, start, length, crc, ids.size, task, int(used[length])))
                    used[length] += 1
                    start += length
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] if rows else [pa.array([], pa.int64())] * 7,
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "nth"])

    return docs.mapInArrow(run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task long, nth long")


def _fit_rest(rest: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """First fit, longest piece first, for the pieces that don't fill their class's last sequence."""
    rest = rest.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], ignore_index=True)
    free, place = np.full(len(rest), capacity), []
    for length in rest["length"]:
        at = int(np.argmax(free >= length))
        place.append((at, capacity - free[at]))
        free[at] -= length
    rest["sequence_id"], rest["offset"] = zip(*((at * (capacity + 1), offset) for at, offset in place), strict=True)
    return rest


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut each document into pieces and place them in sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, start and length within its document,
    ids_crc32 (of the ids as little-endian 32-bit numbers), doc_tokens,
    sequence_id and offset. A document is its text's ids and a closing id 0; a
    null or empty text is that id alone. Repeated rows are packed each time. An
    empty table gives an empty result.

    The pieces left over once every class has filled its sequences are fewer
    than the sum of k - 1 over all classes, whatever the input, and are fitted
    together by one task.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = written(_pieces(rows, tokenizer_path, capacity), "pieces")
    counts = pieces.groupBy("length", "task").agg((F.max("nth") + 1).alias("n"))
    by_task = Window.partitionBy("length").orderBy("task")
    starts = counts.select(
        "length", "task", (F.sum("n").over(by_task) - F.col("n")).alias("first"),
        F.sum("n").over(Window.partitionBy("length")).alias("total"))
    per_sequence = F.floor(F.lit(capacity) / F.col("length"))
    nth = F.col("first") + F.col("nth")
    placed = pieces.join(starts, ["length", "task"]).withColumn("bin", F.floor(nth / per_sequence))
    full = placed["bin"] < F.floor(F.col("total") / per_sequence)
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    filled = placed.where(full).select(
        *columns, (F.col("bin") * (capacity + 1) + F.col("length")).alias("sequence_id"),
        (F.pmod(nth, per_sequence) * F.col("length")).alias("offset"))
    schema = ", ".join(f"{c} long" for c in [*columns, "sequence_id", "offset"])
    rest = placed.where(~full).select(*columns).groupBy().applyInPandas(lambda rows: _fit_rest(rows, capacity), schema)
    return filled.unionByName(rest)


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the documents; the tokenizer's folder defaults to ``TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(read_table(spark, folder, "documents"), path)
