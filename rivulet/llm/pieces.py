"""Encoding and decoding with SentencePiece models on the tokenizers library.

The model file is read field by field, without the SentencePiece library, and
rebuilt as a tokenizer: its character map, the marker that stands for a space,
its pieces with their scores (unigram) or the merges that these imply (BPE), and
bytes for characters that no piece spells. New words of a batch are encoded
together on all threads. Each text's normalised form and each word's ids are
compared with what the SentencePiece library makes of them.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
NORMAL, UNKNOWN, BYTE, UNIGRAM, BPE = 1, 2, 6, 1, 2
#: Appended to a model, this turns its character map, its first space and its squeezing of spaces off.
AS_GIVEN = bytes([3 << 3 | 2, 6, 2 << 3 | 2, 0, 3 << 3, 0, 4 << 3, 0])
#: Words whose ids a Python worker remembers; each takes about 200 bytes.
REMEMBERED = 600_000
#: Rows whose words or ids a worker holds as Python objects at a time.
ROWS = 128


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protobuf message; fixed-width values stay bytes."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at, value, shift = at + 1, value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value

    while at < len(message):
        tag = number()
        if tag & 7 == 0:
            yield tag >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or number()
            yield tag >> 3, message[at : at + size]
            at += size


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``ROWS``."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


class Model:
    """What a SentencePiece model file says: pieces (text, score, type) and how to normalise."""

    def __init__(self, data: bytes):
        parts = list(fields(data))
        raw = [dict(fields(value)) for key, value in parts if key == 1]
        self.pieces = [(p[1].decode(), struct.unpack("<f", p[2])[0] if 2 in p else 0.0, p.get(3, NORMAL)) for p in raw]
        trainer = dict(fields(next((v for k, v in parts if k == 2), b"")))
        rules = dict(fields(next((v for k, v in parts if k == 3), b"")))
        self.kind, self.bytes = trainer.get(3, UNIGRAM), bool(trainer.get(35, any(t == BYTE for *_, t in self.pieces)))
        self.charsmap, self.prefix, self.squeeze = rules.get(2, b""), bool(rules.get(3, 1)), bool(rules.get(4, 1))
        self.unknown = next(i for i, (*_, t) in enumerate(self.pieces) if t == UNKNOWN)

    def backend(self):
        """The same model as a tokenizer; it takes normalised text."""
        from tokenizers import Tokenizer, decoders, models

        if self.kind == UNIGRAM:
            # Texts may spell the names of control pieces; a noncharacter keeps those from matching.
            named = [(p if t in (NORMAL, BYTE) else f"\ufdd0{p}", s) for p, s, t in self.pieces]
            model = models.Unigram(named, self.unknown, self.bytes)
        else:
            normal = {p: s for p, s, t in self.pieces if t == NORMAL}
            merges = [(p[:i], p[i:]) for p in sorted(normal, key=lambda p: -normal[p]) for i in range(1, len(p)) if p[:i] in normal and p[i:] in normal]
            model = models.BPE({p: i for i, (p, *_) in enumerate(self.pieces)}, merges, unk_token=self.pieces[self.unknown][0],
                               fuse_unk=True, byte_fallback=self.bytes)
        tokenizer = Tokenizer(model)
        steps = [decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse()]
        tokenizer.decoder = decoders.Sequence(steps + [decoders.Strip(" ", 1, 0)] * self.prefix)
        return tokenizer

    def words(self) -> re.Pattern:
        """Cuts normalised text where no piece spans: before spaces, and between a word and marks that no piece joins to it."""
        joined = {pair for p, _, t in self.pieces if t == NORMAL for pair in pairwise(p)}
        if any(a != SPACE == b for a, b in joined):
            return re.compile(r"(?s).+")
        apart = [c for c in "\n.,;:!?#$%&*|\"()<>=-" if not any(b == c and a.isalpha() for a, b in joined)]
        ends = re.escape("".join([SPACE, *apart]))
        return re.compile(rf"{SPACE}?[^\W\d_]++(?![^{ends}])|{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceEncoder:
    """Ids of whole texts, encoding each different word once."""

    def __init__(self, path: str, threads: int = 1):
        import sentencepiece
        from tokenizers import normalizers

        with open(path, "rb") as file:
            data = file.read()
        self.model, self.peer = Model(data), sentencepiece.SentencePieceProcessor(model_proto=data)
        # Words are normalised already and may start without a space, so this peer takes them as they are.
        self.word_peer = sentencepiece.SentencePieceProcessor(model_proto=data + AS_GIVEN)
        self.tokenizer, self.pattern = self.model.backend(), self.model.words()
        self.mapped = normalizers.Precompiled(self.model.charsmap).normalize_str if self.model.charsmap else str
        self.threads = threads
        self.known: dict[str, bytes] = {}
        self.different: set[str] = set()

    def normal(self, text: str) -> str:
        text = self.mapped(text)
        if self.model.squeeze:
            text = re.sub(" +", " ", text).strip(" ")
        return (" " * (self.model.prefix and bool(text)) + text).replace(" ", SPACE)

    def _learn(self, words: list[str]) -> None:
        share = -(-len(words) // self.threads)
        lists = [words[at : at + share] for at in range(0, len(words), share)]
        for one, mine in zip(self.tokenizer.encode_batch(lists, is_pretokenized=True, add_special_tokens=False), lists, strict=True):
            ends = np.cumsum(np.bincount(np.array(one.word_ids, int), minlength=len(mine))) * 4
            ids = np.array(one.ids, "<u4").tobytes()
            self.known.update((w, ids[a:b]) for w, (a, b) in zip(mine, pairwise([0, *ends.tolist()]), strict=True))
        pack = struct.pack
        found = ((w, pack(f"<{len(ids)}I", *ids)) for w, ids in zip(words, self.word_peer.encode(words, num_threads=1), strict=True))
        other = {w: ids for w, ids in found if ids != self.known[w]}
        self.known.update(other)
        self.different.update(other)

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, bool]]:
        """Each text's ids, and whether the peer agrees on its normalised form and all its words; where it doesn't, the peer counts."""
        normal = self.peer.normalize(texts)
        split = [self.pattern.findall(text) for text in normal]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if new := list(set().union(*split) - self.known.keys()):
            self._learn(new)
        for text, theirs, words in zip(texts, normal, split, strict=True):
            ids = np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")
            yield ids, self.normal(text) == theirs and self.different.isdisjoint(words)


class PieceDecoder:
    """Texts of ids: the bytes that each piece stands for, joined; the tokenizer decodes what isn't UTF-8 then."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.model = Model(file.read())
        self.tokenizer = self.model.backend()
        self.pieces = pa.array([bytes([int(p[1:-1], 16)]) if t == BYTE else p.replace(SPACE, " ").encode() for p, _, t in self.model.pieces], pa.binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        ends = pa.array(np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))], pa.int32())
        joined = pc.binary_join(pa.ListArray.from_arrays(ends, self.pieces.take(ids.flatten())), b"")
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([None if x is None else self.tokenizer.decode(x, skip_special_tokens=False) for x in ids.to_pylist()], pa.string())
        if self.model.prefix:
            texts = pc.replace_substring_regex(texts, r"\A ", "", max_replacements=1)
        return pc.if_else(ids.is_valid(), texts, None)


@cache
def decoder(path: str) -> PieceDecoder:
    return PieceDecoder(path)


@cache
def encoder(path: str, threads: int = 1) -> PieceEncoder:
    return PieceEncoder(path, threads)


def encode(docs: DataFrame, model_path: str, keep: list[str], text_col: str = "text", threads: int = 2) -> DataFrame:
    """``row`` with the columns ``keep``, ``ids`` and ``parity`` of each whole text.

    A null or empty text has no ids. ``threads`` is the number of threads that a
    task may encode with; give it the cores of a task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ |= {"TOKENIZERS_PARALLELISM": "true", "RAYON_NUM_THREADS": str(threads)}
        for batch in _few(batches):
            found = list(encoder(model_path, threads).encode([t or "" for t in batch.column(1).to_pylist()]))
            ends = np.r_[0, np.cumsum([ids.size for ids, _ in found])].astype(np.int32)
            flat = np.concatenate([ids for ids, _ in found] or [np.zeros(0, "<u4")]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, pa.array([same for _, same in found], pa.bool_())], ["row", "ids", "parity"])

    rows = docs.select(F.struct(*keep).alias("row"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, rows.select("row", F.array().cast("array<int>").alias("ids"), F.lit(True).alias("parity")).schema)


def decode(tokens: DataFrame, model_path: str) -> DataFrame:
    """Add ``text`` to rows with ``ids``; null ids give a null text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            yield batch.append_column("text", decoder(model_path).decode(batch.column("ids")))

    return tokens.mapInArrow(run, tokens.withColumn("text", F.lit("").cast("string")).schema)


def document_pieces(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document: number and hash of its ids, parity with the peer, and whether the text comes back."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    docs = read_table(spark, folder, "documents").withColumn("digest", F.xxhash64(F.coalesce("text", F.lit(""))))
    found = decode(encode(docs, path, ["doc_id", "digest"]), path)
    return found.select(
        "row.doc_id", F.size("ids").cast("long").alias("n_pieces"), F.xxhash64("ids").alias("ids_hash"), "parity",
        (F.xxhash64("text") == F.col("row.digest")).alias("round_trip"))
