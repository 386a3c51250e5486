import os
import random
import struct

import pyarrow as pa
import sentencepiece

from rivulet.llm.pieces import PieceDecoder, PieceEncoder, decode, encode

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [None, "", " ", "   ", "a", "Hello, world!\n\n  It's  12.5% – naïve 日本語 𝄞\t▁x", "<s> </s> <0x0A> <unk>", "x" * 3000, "word. " * 3000, "a\r\nb\x00c", " lead and trail  "]


def varint(n):
    return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + varint(n >> 7)


def field(number, value):
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def unigram_model(path):
    """A small model written by hand: scored pieces, byte pieces, space marker and squeezed spaces."""
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), *((f"<0x{i:02X}>", 0.0, 6) for i in range(256))]
    words = ["▁", "▁the", "▁cat", "▁ca", "t", "s", "▁sat", "a", "c", "e", "h", "th", "at", "▁th", "▁s", "he", "ats"]
    pieces += [(w, -2.0 - 0.37 * i, 1) for i, w in enumerate(words)]
    data = b"".join(field(1, field(1, p.encode()) + field(2, s) + field(3, t)) for p, s, t in pieces)
    data += field(2, field(3, 1) + field(35, 1)) + field(3, field(1, b"identity") + field(3, 1) + field(4, 1) + field(5, 1))
    with open(path, "wb") as file:
        file.write(data)
    return str(path)


def test_ids_equal_those_of_the_sentencepiece_library(tmp_path):
    rng = random.Random(6)
    made = ["".join(rng.choice(["the", "cat", "sat", " ", "  ", "s", "é", "ch", ", ", "\n"]) for _ in range(rng.randint(1, 50))) for _ in range(200)]
    texts = [t or "" for t in TEXTS] + made
    for path in (PATH, unigram_model(tmp_path / "unigram.model")):
        peer, ours = sentencepiece.SentencePieceProcessor(model_file=path), PieceEncoder(path)
        for text, (ids, parity) in zip(texts, ours.encode(texts), strict=True):
            assert ids.tolist() == peer.encode(text), (path, text)
            assert parity or "<0x0A>" in text  # a unigram text that spells a byte piece's name


def test_words_without_a_space_before_them_are_compared_too(tmp_path):
    path = unigram_model(tmp_path / "unigram.model")
    text = "a\n<0x0A>"  # made up: the name of a byte piece straight after a line end
    (ids, parity), (_, plain) = PieceEncoder(path).encode([text, "a\ncat"])
    assert ids.tolist() == sentencepiece.SentencePieceProcessor(model_file=path).encode(text)
    assert not parity and plain

    ours = PieceEncoder(PATH)
    right = ours.tokenizer
    ours.tokenizer = PieceEncoder(path).tokenizer  # another model's ids for every word
    assert [parity for _, parity in ours.encode(["", "\ncat"])] == [True, False]
    ours.known.clear()
    ours.different.clear()
    ours.tokenizer = right
    ours.mapped = str.upper  # another normalised form
    (ids, parity), = ours.encode(["\ncat"])
    assert ids.tolist() == ours.peer.encode("\ncat") and not parity


def test_ids_decode_as_the_tokenizer_decodes_them(tmp_path):
    rng = random.Random(7)
    for path in (PATH, unigram_model(tmp_path / "unigram.model")):
        ours = PieceDecoder(path)
        size = len(ours.pieces)
        lists = [None, []] + [[rng.randrange(size if n % 2 else min(size, 259)) for _ in range(n)] for n in range(40)]
        for ids in lists:  # random ids hold bytes that are no UTF-8
            expected = None if ids is None else ours.tokenizer.decode(ids, skip_special_tokens=False)
            assert ours.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [expected]


def test_texts_come_back_and_odd_rows_stay(spark):
    docs = spark.createDataFrame([(i % 9 or None, t, "clash") for i, t in enumerate(TEXTS)] * 2, "doc_id long, text string, ids string")
    found = decode(encode(docs, PATH, ["doc_id", "ids"]), PATH).collect()
    assert sorted((str(r.row.doc_id), r.text) for r in found) == sorted((str(i % 9 or None), (t or "").replace("▁", " ")) for i, t in enumerate(TEXTS) for _ in range(2))
    assert encode(docs.limit(0), PATH, ["doc_id"]).count() == 0
