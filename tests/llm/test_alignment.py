import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import sentencepiece
from tokenizers import Tokenizer, decoders

from rivulet.llm import alignment, bytepairs
from rivulet.llm.alignment import align, aligned_documents

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_PATH, PIECE_PATH = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
TEXTS = [
    None, "", " ", "   ", "a", "\n\n  x", "Hello, world! It's 12.5% – naïve 日本語 𝄞\t", "<|endoftext|> <0x0A> </s>", "a ▁ marker", "x;\r\n  y\r", "\x1c\x1f a\xa0 b　　c",
    "a\x00b\r\n", "unbelievableness" * 40, "word. " * 3000, "the cat", "the cat sat", "the  cat"]


def made_texts(seed, n):
    rng = random.Random(seed)
    parts = ["the", "cat", "Über", " ", " ", "  ", "\n", "\r", "ing", "12", "!?", "日", "é", ";", "zq"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(n)]


def token_bytes(tokenizer, ids, text):
    """Byte ranges of a byte-level tokenizer's tokens: each character of a token's name is one byte."""
    names = [tokenizer.id_to_token(i) for i in ids]
    assert decoders.ByteLevel().decode(names) == text
    return [len(name) for name in names]


def whole_texts(texts):
    """All pairs of tokens of whole texts, compared byte range by byte range."""
    byte, piece = Tokenizer.from_file(BYTE_PATH), sentencepiece.SentencePieceProcessor(model_file=PIECE_PATH)
    byte.encode_special_tokens = True
    found = []
    for text in texts:
        a = byte.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = piece.encode(text) if text else []
        pieces = [bytes([int(p[1:-1], 16)]) if piece.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [piece.id_to_piece(i)]]
        if not text or b"".join(pieces) != f" {text}".encode():
            found.append(([], [], "", []))
            continue
        ends = [[0, *accumulate(sizes)] for sizes in (token_bytes(byte, a, f" {text}"), map(len, pieces))]
        common = sorted(set(ends[0]) & set(ends[1]))
        groups = ";".join("|".join(",".join(str(i) for i, end in zip(ids, e[1:], strict=True) if low < end <= high) for ids, e in zip((a, b), ends, strict=True))
                          for low, high in zip(common, common[1:], strict=False))
        pairs = [(x, y) for i, x in enumerate(a) for j, y in enumerate(b) if ends[0][i] < ends[1][j + 1] and ends[1][j] < ends[0][i + 1]] if len(a) < 2000 else None
        found.append((a, b, groups, pairs))
    return found


def test_groups_and_links_equal_those_of_whole_texts(spark):
    texts = TEXTS + made_texts(1, 150)
    docs = spark.createDataFrame([(i % 9 or None, i, t, "clash") for i, t in enumerate(texts)], "doc_id long, nth int, text string, links string")
    found = {r.row.nth: r for r in align(docs, BYTE_PATH, PIECE_PATH, ["doc_id", "nth", "links"]).collect()}
    assert len(found) == len(texts)
    for i, (a, b, groups, pairs) in enumerate(whole_texts(texts)):
        assert (found[i].n_a, found[i].n_b, found[i].groups) == (len(a), len(b), groups), texts[i]
        if pairs is not None:
            assert {(x.link >> 32, x.link % 2**32): x.times for x in found[i].links} == Counter(pairs)
    assert align(docs.limit(0), BYTE_PATH, PIECE_PATH, ["doc_id"]).count() == 0


def test_stretches_and_forgetting_change_nothing(monkeypatch):
    texts = made_texts(2, 60)
    expected = [(groups, len(a)) for a, _, groups, _ in whole_texts(texts)]
    monkeypatch.setattr(bytepairs, "TOGETHER", 7)
    monkeypatch.setattr(alignment, "REMEMBERED", 3)
    found = [alignment.Aligner(BYTE_PATH, PIECE_PATH).align(t) for t in texts]
    assert [(groups, n) for n, _, groups, *_ in found] == expected


def test_new_chunks_of_many_texts_are_learned_together(monkeypatch):
    texts = [t or "" for t in TEXTS] + made_texts(4, 60) + ["the cat. " * 5 + "▁ " + "sat; " * 5, "", "the end"]
    expected = [(len(a), len(b), groups, pairs) for a, b, groups, pairs in whole_texts(texts)]
    work, learned = alignment.Aligner(BYTE_PATH, PIECE_PATH), []
    learn = work._learn
    monkeypatch.setattr(work, "_learn", lambda chunks: learned.append(chunks) or learn(chunks))

    def check():
        for (n_a, n_b, groups, links, times), (*wanted, pairs) in zip(work.align_all(texts), expected, strict=True):
            assert [n_a, n_b, groups] == wanted
            assert pairs is None or dict(zip(links.tolist(), times.tolist(), strict=True)) == Counter(x << 32 | y for x, y in pairs)

    check()
    assert len(learned) == 1 and len(set(learned[0])) == len(learned[0])
    for module in (alignment, bytepairs):  # texts are worked out piece by piece
        monkeypatch.setattr(module, "TOGETHER", 7)
    check()
    monkeypatch.setattr(alignment, "REMEMBERED", 3)
    check()


def test_counts_over_all_documents(spark, scratch, monkeypatch):
    texts = [t for t in TEXTS if not t or len(t) < 2000] + made_texts(3, 80) + ["the cat"] * 30
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4).write.parquet(f"{scratch}/documents.parquet")
    whole = whole_texts(texts)
    held = Counter(pair for *_, pairs in whole for pair in set(pairs))
    highest = defaultdict(int)
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)
    expected = []
    for i, (a, b, groups, pairs) in enumerate(whole):
        digest = hashlib.sha256(groups.encode()).hexdigest() if a else ""
        expected.append((i, len(a), len(b), groups.count("|") if a else 0, len(pairs), sum(held[p] == highest[p[0]] for p in pairs), sum(held[p] for p in pairs), digest))
    for bound in (0, 20):  # every link is common, or only a few are
        monkeypatch.setattr(alignment, "split_common", lambda totals, rows, n=bound: (totals.where(f"{rows} > {n}"), totals.where(f"{rows} <= {n}")))
        assert sorted(map(tuple, aligned_documents(spark, scratch).collect())) == expected
