"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

A text is cut into groups wherever a token of both tokenizers ends. Between two
neighbouring ends of either tokenizer lies one token of each, and these two are
linked, so the groups and links of thousands of words are found at once. How many
documents of the corpus hold a link says how well the two ids stand for each other.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.bytepairs import PATTERN, TOGETHER, stretches
from rivulet.llm.packing import _WS as WHITE
from rivulet.llm.packing import _ranks as ids_by_bytes
from rivulet.llm.pieces import BYTE, NORMAL, SPACE, Model
from rivulet.llm.tables import split_common, written
from rivulet.sources.tables import read_table

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Chunks of text whose groups a Python worker remembers; each takes about 220 bytes.
REMEMBERED = 300_000
ROWS = 256
#: Marks that end a word where no piece joins them to one.
MARKS = ".,;:!?#$%&*|\"()<>="
#: What stands behind an id in the text of groups: another id of its side, the other side, the next group, or nothing.
BEHIND = (",", "|", ";", "")
#: Appended to a piece model: don't put a space before what is encoded. Later fields of a protobuf message win.
NO_PREFIX = b"\x1a\x02\x18\x00"


def align_ids(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links and groups of two id lists that cover the same bytes, given where each token ends.

    Returns the links (the first id times 2**32 plus the second) and the byte where
    each ends, then the ids of all groups in order, each group's first ids before its
    second ones, and for each the place in ``BEHIND`` of what follows it.
    """
    in_a, in_b = np.zeros((2, a_ends.max(initial=0) + 1), bool)
    in_a[a_ends], in_b[b_ends] = True, True
    ends = np.flatnonzero(in_a | in_b)
    in_a, in_b = in_a[ends], in_b[ends]
    upto_a, upto_b, both = np.cumsum(in_a), np.cumsum(in_b), in_a & in_b
    links = a[upto_a - in_a] << 32 | b[upto_b - in_b]
    group = np.cumsum(both) - both
    # An id moves back by the ids of the other side that are listed before it.
    a_at = np.arange(len(a)) + np.r_[0, upto_b[both]][group[in_a]]
    b_at = np.arange(len(b)) + upto_a[both][group[in_b]]
    ids, behind = np.empty((2, len(a) + len(b)), np.int64)
    ids[a_at], ids[b_at] = a, b
    behind[a_at], behind[b_at] = both[in_a], both[in_b] * 2
    return links, ends, ids, behind


def join_rows(rows: pa.RecordBatch, counts: list[int]) -> pa.RecordBatch:
    """Add up neighbouring rows of what is known of chunks: the first ``counts[0]`` rows become one, and so on."""
    ends = np.r_[0, np.cumsum(counts)].astype(np.int32)
    sums = [pa.array(np.diff(np.r_[0, np.cumsum(rows[name])][ends])) for name in ("changed", "n_a", "n_b")]
    groups = pc.binary_join(pa.ListArray.from_arrays(ends, rows["groups"]), ";")
    links = pa.ListArray.from_arrays(rows["links"].offsets.take(pa.array(ends)), rows["links"].values)
    return pa.RecordBatch.from_arrays([*sums, groups, links], rows.schema.names)


class Aligner:
    """Groups and links of whole texts, working out each different chunk of text once.

    A chunk starts at white space after another character, or at a mark after a
    word. Neither tokenizer has a token across such a place, so a text's groups are
    those of its chunks in a row. The byte-level ids come from the merge ranks in the
    tokenizer's file.
    """

    def __init__(self, byte_path: str, piece_path: str):
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        byte = Tokenizer.from_file(byte_path)
        special = {t.content for t in byte.get_added_tokens_decoder().values()}
        ranks = ids_by_bytes({t: i for t, i in byte.get_vocab().items() if t not in special})
        self.byte = tiktoken.Encoding("chunks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.byte_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.byte_sizes[list(ranks.values())] = list(map(len, ranks))
        with open(piece_path, "rb") as file:
            data = file.read()
        model = Model(data)
        self.piece = sentencepiece.SentencePieceProcessor(model_proto=data + NO_PREFIX)
        self.piece_tokens = [bytes([int(p[1:-1], 16)]) if t == BYTE else p.replace(SPACE, " ").encode() for p, _, t in model.pieces]
        self.piece_sizes = np.array(list(map(len, self.piece_tokens)))
        self.names = pa.array([f"{i}{end}" for i in range(max(len(self.byte_sizes), len(self.piece_sizes))) for end in BEHIND])
        joined = {pair for p, _, t in model.pieces if t == NORMAL for pair in pairwise(p.replace(SPACE, " "))}
        # White space that some piece holds behind another character doesn't start a chunk; marks that no piece joins to a letter do.
        inner = {b for a, b in joined if b.isspace() and not a.isspace()}
        marks = "".join(c for c in MARKS if not any(b == c and a.isalnum() for a, b in joined))
        if " " in inner or model.squeeze or model.charsmap:
            self.pattern, self.break_after = re.compile(r"(?s).+"), re.compile(r"(?!)")
        else:
            stuck = f"[{re.escape(''.join(inner))}]" if inner else "(?!)"
            whole = rf"[{WHITE}]*+[^{WHITE}]++(?:{stuck}[{WHITE}]*+[^{WHITE}]*+)*+|[{WHITE}]++"
            self.pattern = re.compile(rf"[{WHITE}]*+[^\W\d_]++(?=[ \n{re.escape(marks)}])|{whole}")
            self.break_after = re.compile(rf"[^{WHITE}](?=[{WHITE}])(?!{stuck})")
        # A chunk that is looked up for the first time gets the next row of what is learned.
        self.known: defaultdict[str, int] = defaultdict()
        self.known.default_factory = self.known.__len__
        self.learned = self._learn([])

    def _learn(self, chunks: list[str]) -> pa.RecordBatch:
        """Per chunk: whether the piece model changes it, its numbers of both kinds of tokens, its groups as text, and its links."""
        a, b = [self.byte.encode_ordinary(chunk) for chunk in chunks], self.piece.encode(chunks, num_threads=1)
        changed = [b"".join([self.piece_tokens[i] for i in ids]) != chunk.encode() for chunk, ids in zip(chunks, b, strict=True)]
        for nth in np.flatnonzero(changed):
            a[nth] = b[nth] = []
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(chunks)) for ids in (a, b))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a, b))
        a_ends = np.cumsum(self.byte_sizes[a])
        links, link_ends, ids, behind = align_ids(a, b, a_ends, np.cumsum(self.piece_sizes[b]))
        listed = np.r_[0, np.cumsum(n_a + n_b)]
        behind[listed[1:][n_a > 0] - 1] = BEHIND.index("")
        names = pa.ListArray.from_arrays(listed.astype(np.int32), self.names.take(pa.array(ids * len(BEHIND) + behind)))
        bytes_upto = np.r_[0, a_ends][np.r_[0, np.cumsum(n_a)]]
        held = pa.ListArray.from_arrays(np.searchsorted(link_ends, bytes_upto, "right").astype(np.int32), links)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array(changed, np.int64)), pa.array(n_a), pa.array(n_b), pc.binary_join(names, ""), held], ["changed", "n_a", "n_b", "groups", "links"])

    def _find(self, lists: list[list[str]]) -> pa.RecordBatch:
        """What is known of each list of chunks, after learning the new ones together."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
            self.learned = self._learn([])
        rows = np.fromiter(map(self.known.__getitem__, chain.from_iterable(lists)), np.int64)
        if new := list(islice(reversed(self.known), len(self.known) - len(self.learned))):
            self.learned = pa.concat_batches([self.learned, self._learn(new[::-1])])
        return join_rows(self.learned.take(pa.array(rows)), list(map(len, lists)))

    def align_all(self, texts: Iterable[str]) -> Iterator[tuple[int, int, str, np.ndarray, np.ndarray]]:
        """Per text: numbers of tokens of both kinds, the groups as text, and the different links with how often each occurs."""
        held: list[list[str]] = []
        found: list[pa.RecordBatch] = []
        parts: list[int] = []
        size = 0

        def finished() -> Iterator[tuple[int, int, str, np.ndarray, np.ndarray]]:
            rows = join_rows(pa.concat_batches([*found, self._find(held)]), parts)
            links = rows["links"].values.to_numpy()
            for changed, n_a, n_b, groups, (low, high) in zip(*(rows[i].to_pylist() for i in range(4)), pairwise(rows["links"].offsets.to_pylist()), strict=True):
                if changed:
                    n_a, n_b, groups, high = 0, 0, "", low
                yield n_a, n_b, groups, *np.unique(links[low:high], return_counts=True)
            for done in (held, found, parts):
                done.clear()

        for text in texts:
            parts.append(0)
            for chunks in stretches(f" {text}" if text else "", self.pattern, self.break_after):
                held.append(chunks)
                parts[-1] += 1
                size += min(len(text), TOGETHER)
                if size >= TOGETHER:
                    found.append(self._find(held))
                    held.clear()
                    size = 0
            if found:
                yield from finished()
                size = 0
        yield from finished()

    def align(self, text: str) -> tuple[int, int, str, np.ndarray, np.ndarray]:
        """The same of one text."""
        return next(self.align_all([text]))


@cache
def aligner(byte_path: str, piece_path: str) -> Aligner:
    return Aligner(byte_path, piece_path)


def align(docs: DataFrame, byte_path: str, piece_path: str, keep: list[str], text_col: str = "text") -> DataFrame:
    """``row`` with the columns ``keep``, and how the tokens of each whole text align.

    The byte-level tokenizer gets a space and the text, the piece model the text,
    before which it puts a space itself. ``n_a`` and ``n_b`` count their tokens,
    ``groups`` lists their ids as ``a1,a2|b1;a3|b2,b3``, and ``links`` each different link (the first id times 2**32 plus the second) with
    how often it occurs. A null or empty text, and one that either tokenizer
    changes, has no tokens. Repeated rows are aligned each time, and an empty table
    gives an empty result.
    """
    link = pa.struct([("link", pa.int64()), ("times", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        work = aligner(byte_path, piece_path)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                n_a, n_b, texts, found, times = zip(*work.align_all(text.as_py() or "" for text in part.column(1)), strict=True)
                ends = pa.array(np.r_[0, np.cumsum([len(x) for x in found])], pa.int32())
                links = pa.StructArray.from_arrays([np.concatenate(found), np.concatenate(times).astype(np.int32)], fields=list(link))
                columns = [part.column(0), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(texts), pa.ListArray.from_arrays(ends, links)]
                yield pa.RecordBatch.from_arrays(columns, ["row", "n_a", "n_b", "groups", "links"])

    rows = docs.select(F.struct(*keep).alias("row"), F.col(text_col).alias("text"))
    none = F.lit(None)
    schema = rows.select("row", none.cast("long").alias("n_a"), none.cast("long").alias("n_b"), none.cast("string").alias("groups"),
                         none.cast("array<struct<link: long, times: int>>").alias("links")).schema
    return rows.mapInArrow(run, schema)


def link_support(aligned: DataFrame) -> DataFrame:
    """Per ``row_id`` of a written table with ``links``: n_links, n_best and count_sum.

    A link's count is the number of rows that hold it. ``n_best`` counts the links
    whose count is the highest that their first id reaches, ties included, and
    ``count_sum`` adds the counts of all links. Rows without links are left out.
    """
    held = aligned.select("row_id", F.inline("links"))
    counts = written(held.groupBy("link").agg(F.count("*").alias("documents")), "link-counts")
    first = F.shiftright("link", 32).alias("first")
    highest = counts.groupBy(first).agg(F.max("documents").alias("highest"))
    support = written(
        counts.select("*", first).join(highest, "first").select("link", "documents", (F.col("documents") == F.col("highest")).alias("best")), "link-support")
    common, rare = split_common(support, "documents")

    def sums(joined: DataFrame) -> DataFrame:
        return joined.groupBy("row_id").agg(
            F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("documents") * F.col("times")).alias("count_sum"))

    others = held.join(F.broadcast(common.select("link")), "link", "left_anti")
    parts = sums(held.join(F.broadcast(common), "link")).unionByName(sums(others.join(rare, "link")))
    return parts.groupBy("row_id").agg(*(F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")))


def aligned_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the tokens of every document, and weigh its links by all documents."""
    tokenizers = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = align(read_table(spark, folder, "documents"), os.path.join(tokenizers, BYTE_FILE), os.path.join(tokenizers, PIECE_FILE), ["doc_id"])
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    n_groups = F.when(F.col("n_a") > 0, F.length("groups") - F.length(F.replace("groups", F.lit(";"))) + 1).otherwise(0).cast("long").alias("n_groups")
    table = written(found.select(F.monotonically_increasing_id().alias("row_id"), "row.doc_id", "n_a", "n_b", n_groups, "links", digest), "aligned")
    total = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return table.drop("links").join(link_support(table), "row_id", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", total("n_links"), total("n_best"), total("count_sum"), "groups_sha256")
