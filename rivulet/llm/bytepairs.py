"""Byte-level BPE by replaying merges over all different words of a stretch of the corpus at once.

The words lie end to end in one run of bytes. An index holds, for each token that
two neighbours spell together, the places where they do. Merges are taken from it
in rank order, whatever words they occur in, and each one changes only the pairs
next to it. Words are encoded once and remembered, so the work follows the
vocabulary of the corpus more than its length.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from collections.abc import Collection, Iterable, Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How a text is cut into words before merging; no token spans two of them.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a Python worker remembers, and characters of text that it cuts into words at a time.
REMEMBERED, TOGETHER = 500_000, 1 << 20
#: Bytes of different words whose merges are replayed together; a longer word is replayed alone.
REPLAYED = 1 << 18
#: Rows that a worker hands back at a time.
ROWS = 256
NONE = -1


def read_ranks(path: str) -> dict[bytes, int]:
    """Token and rank of each line of a rank file; the rank is also the token's id."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


@cache
def _new_letters() -> frozenset[str]:
    """Characters that the pattern library knows as letters or numbers, but older Unicode tables don't have yet."""
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    return frozenset(c for c in regex.findall(r"[\p{L}\p{N}]", every) if unicodedata.category(c) == "Cn")


def stretches(text: str, pattern: regex.Pattern, break_after: regex.Pattern) -> Iterator[list[str]]:
    """All matches of ``pattern``, a bounded stretch of text at a time; stretches end only where ``break_after`` does."""
    at = 0
    while at < len(text):
        cut = break_after.search(text, at + TOGETHER)
        end = cut.end() if cut else len(text)
        yield pattern.findall(text, at, end)
        at = end


class BytePairs:
    """Ids of whole texts, and back, from a table of token ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pattern = ranks, regex.compile(pattern)
        self.byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.two = np.array([ranks.get(bytes([a, b]), NONE) for a in range(256) for b in range(256)], np.int32)
        tokens = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.binary())
        self.break_after = regex.compile(r"\S(?=\s)")
        self.known: dict[str, bytes] = {}

    def replay(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word as little-endian 32-bit numbers; of equal ranks in a word the leftmost is merged first."""
        text, ranks = b"".join(words), self.ranks
        size = len(text)
        ends = np.cumsum([len(w) for w in words])
        raw = np.frombuffer(text, np.uint8).astype(np.int32)
        pairs = np.full(size, NONE, np.int32)
        pairs[:-1] = self.two[raw[:-1] * 256 + raw[1:]]
        pairs[ends - 1] = NONE  # no pair spans two words
        starts = np.zeros(size + 1, bool)
        starts[0], starts[ends] = True, True

        # The inverted index: token that a pair spells -> places of the pair's first half, ascending.
        order = np.argsort(pairs, kind="stable")[np.count_nonzero(pairs == NONE) :]
        spelled, at = np.unique(pairs[order], return_index=True)
        where = {rank: part.tolist() for rank, part in zip(spelled.tolist(), np.split(order, at[1:]), strict=False)}
        waiting = list(where)
        heapify(waiting)

        edge, rank_of = starts.tobytes(), ranks.get
        length, before = [1] * size, list(range(-1, size - 1))
        token, pair = self.byte[raw].tolist(), pairs.tolist()
        while waiting:
            rank = heappop(waiting)
            places = sorted(where.pop(rank))
            for nth, left in enumerate(places, 1):
                if pair[left] != rank:
                    continue  # a neighbour was merged away
                right = left + length[left]
                end = right + length[right]
                length[left], token[left], token[right], pair[left], pair[right] = end - left, rank, NONE, NONE, NONE
                touched = []
                if not edge[end]:
                    before[end] = left
                    touched.append((left, end + length[end]))
                if not edge[left]:
                    touched.append((before[left], end))
                for first, last in touched:
                    spells = pair[first] = rank_of(text[first:last], NONE)
                    if spells in where:
                        where[spells].append(first)
                    elif spells != NONE:
                        where[spells] = [first]
                        heappush(waiting, spells)
                if waiting and waiting[0] < rank:  # this merge made a pair that comes first
                    if rest := places[nth:]:
                        where[rank] = rest
                        heappush(waiting, rank)
                    break
        ids = np.array(token, np.int32)
        upto = np.cumsum(ids != NONE)[ends - 1] * 4
        joined = ids[ids != NONE].astype("<u4").tobytes()
        return [joined[a:b] for a, b in zip([0, *upto[:-1].tolist()], upto.tolist(), strict=True)]

    def _learn(self, words: Collection[str]) -> None:
        """Words that are tokens need no merges."""
        rest, coded, size = [], [], 0
        for word in words:
            code = word.encode()
            if (rank := self.ranks.get(code)) is not None:
                self.known[word] = rank.to_bytes(4, "little")
                continue
            rest.append(word)
            coded.append(code)
            size += len(code)
            if size >= REPLAYED:
                self.known.update(zip(rest, self.replay(coded), strict=True))
                rest, coded, size = [], [], 0
        if rest:
            self.known.update(zip(rest, self.replay(coded), strict=True))

    def words(self, text: str) -> Iterator[list[str]]:
        """The words of a text, a bounded stretch at a time; white space after another character always starts a word."""
        if not text.isascii() and not _new_letters().isdisjoint(text):
            from tokenizers import Regex, pre_tokenizers

            cut = pre_tokenizers.Split(Regex(self.pattern.pattern), "isolated")
            yield [word for word, _ in cut.pre_tokenize_str(text)]
            return
        yield from stretches(text, self.pattern, self.break_after)

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Ids of each text, in order."""
        held: list[list[str] | None] = []
        parts: list[bytes] = []
        size = 0

        def encoded() -> Iterator[np.ndarray]:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            self._learn([word for word in set().union(*(words for words in held if words)) if word not in self.known])
            for words in held:
                if words is None:  # the end of a text
                    yield np.frombuffer(b"".join(parts), "<u4")
                    parts.clear()
                else:
                    parts.append(b"".join(map(self.known.__getitem__, words)))
            held.clear()

        for text in texts:
            for words in self.words(text):
                held.append(words)
                size += min(len(text), TOGETHER)
                if size >= TOGETHER:
                    yield from encoded()
                    size = 0
            held.append(None)
        yield from encoded()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each list of ids stands for; null for a null list or a list with a null."""
        ends = np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))]
        tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), self.tokens.take(ids.flatten()))
        return pc.if_else(ids.is_valid(), pc.binary_join(tokens, b""), None)


@cache
def coder(path: str) -> BytePairs:
    return BytePairs(read_ranks(path))


def encode(docs: DataFrame, ranks_path: str, keep: list[str], text_col: str = "text") -> DataFrame:
    """``row`` with the columns ``keep``, and ``ids`` of each whole text.

    A null or empty text has no ids. Repeated rows are encoded each time, and an
    empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = coder(ranks_path).encode(text.as_py() or "" for text in batch.column(1))
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.column(0).slice(at, ROWS)
                parts = [next(found) for _ in range(len(rows))]
                ends = pa.array(np.r_[0, np.cumsum([part.size for part in parts])], pa.int32())
                ids = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(parts).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([rows, ids], ["row", "ids"])

    rows = docs.select(F.struct(*keep).alias("row"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, rows.select("row", F.array().cast("array<int>").alias("ids")).schema)


def decode(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that the row's ``ids`` stand for; null ids give null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                yield part.append_column("decoded", coder(ranks_path).decode(part.column("ids")))

    return tokens.mapInArrow(run, tokens.withColumn("decoded", F.lit(None).cast("binary")).schema)


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document: number of ids, and digests of the ids and of the bytes that come back."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    found = decode(encode(read_table(spark, folder, "documents"), path, ["doc_id"]), path)
    return found.select(
        "row.doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
