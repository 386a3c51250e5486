import hashlib
import os
import random

import pytest
import tiktoken

from rivulet.llm import bytepairs
from rivulet.llm.bytepairs import PATTERN, BytePairs, decode, encode, encoded_documents, read_ranks

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TEXTS = [
    None, "", " ", "   ", "a", "\n\n  x", "Hello, world! It's 12.5% – naïve 日本語 𝄞\t", "<|endoftext|>", "they'll  'S don't", "\x1c\x1f a\xa0 b　　c",
    "a\x00b\r\n", "՘Ᲊx \U00010d40", "x" * 3000, "word. " * 3000, "aaaa bbbbb abababab " * 50]


def library(ranks):
    return tiktoken.Encoding("peer", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_texts(rng, alphabet, n):
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 60))) for _ in range(n)]


def test_ids_equal_those_of_the_tiktoken_library():
    ranks = read_ranks(PATH)
    ours, peer, rng = BytePairs(ranks), library(ranks), random.Random(1)
    texts = [t or "" for t in TEXTS] + made_texts(rng, ["the", "Über", " ", "  ", "\n", "'s", "12", "!?", "ß", "ing", "日", "՘"], 400)
    for text, ids in zip(texts, ours.encode(texts), strict=True):
        assert ids.tolist() == peer.encode_ordinary(text), text


@pytest.mark.parametrize("seed", range(20))
def test_ranks_in_any_order_merge_as_the_library_merges_them(seed):
    """Random tables, in which a merge may make a pair of lower rank than its own."""
    rng = random.Random(seed)
    longer = list({"".join(rng.choice("abc") for _ in range(rng.randint(2, 5))).encode() for _ in range(40)})
    rng.shuffle(longer)
    ranks = {token: rank for rank, token in enumerate([bytes([b]) for b in range(256)] + longer)}
    texts = made_texts(rng, "aabbc ", 100)
    for text, ids in zip(texts, BytePairs(ranks).encode(texts), strict=True):
        assert ids.tolist() == library(ranks).encode_ordinary(text), text


def test_long_texts_are_cut_only_between_words(monkeypatch):
    ranks = read_ranks(PATH)
    rng = random.Random(2)
    texts = made_texts(rng, ["the ", "x", " \n ", "\n", "it's", "  "], 50)
    expected = [library(ranks).encode_ordinary(t) for t in texts]
    for size in (1, 5, 17):
        monkeypatch.setattr(bytepairs, "TOGETHER", size)
        monkeypatch.setattr(bytepairs, "REMEMBERED", 3)
        assert [ids.tolist() for ids in BytePairs(ranks).encode(texts)] == expected


def test_a_word_of_a_million_characters():
    ranks = read_ranks(PATH)
    text = "".join(random.Random(3).choices("abcdefghij", k=1_000_000))
    (ids,) = BytePairs(ranks).encode([text])
    assert library(ranks).decode(ids.tolist()) == text


def test_texts_come_back_and_odd_rows_stay(spark):
    docs = spark.createDataFrame([(i % 9 or None, t, "clash") for i, t in enumerate(TEXTS)] * 2, "doc_id long, text string, ids string")
    found = decode(encode(docs, PATH, ["doc_id", "ids"]), PATH).collect()
    assert sorted((str(r.row.doc_id), r.decoded.decode()) for r in found) == sorted((str(i % 9 or None), t or "") for i, t in enumerate(TEXTS) for _ in range(2))
    assert decode(encode(docs.limit(0), PATH, ["doc_id"]), PATH).count() == 0
    missing = spark.createDataFrame([(None,), ([],), ([1, None],)], "ids array<int>")
    assert [r.decoded for r in decode(missing, PATH).collect()] == [None, b"", None]


def test_digests_of_documents(spark, scratch):
    rows = [(i, t, "fr") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    peer, digest = library(read_ranks(PATH)), lambda data: hashlib.sha256(data).hexdigest()
    expected = [(i, len(ids := peer.encode_ordinary(t or "")), digest(" ".join(map(str, ids)).encode()), digest((t or "").encode())) for i, t, _ in rows]
    assert sorted(map(tuple, encoded_documents(spark, scratch).collect())) == expected
