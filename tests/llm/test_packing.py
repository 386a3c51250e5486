import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from rivulet.llm.packing import ChunkEncoder, cuts, pack

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def texts():
    rng = random.Random(8)
    words = ["the", "Über", " ", "  ", "\n", "\n\n ", "it's", "don't,", "12.5%", "𝄞", "\x1c", "\xa0", "　 x", "<|endoftext|>", "日本", "\t", "!?", "'s"]
    made = ["".join(rng.choice(words) + rng.choice(["", " ", "   "]) for _ in range(rng.randint(1, 60))) for _ in range(150)]
    return [None, "", " ", "a", "word " * 5000, "x" * 5000, *made, *(" ".join(rng.choices(words[:2], k=n)) for n in range(1000, 1040, 3))]


def test_chunks_give_the_ids_of_whole_texts():
    whole, chunks = Tokenizer.from_file(PATH), ChunkEncoder(PATH)
    cases = [text or "" for text in texts()]
    for text, ids in zip(cases, chunks.ids(cases), strict=True):
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids


def test_cuts_add_up():
    assert [sum(c) for c in cuts(1024)] == list(range(1025))
    assert max(map(len, cuts(1024))) <= 5


def test_every_id_lies_in_one_piece_and_sequences_have_no_gaps(spark):
    rows = [(i, t, "clash") for i, t in enumerate(texts())] + [(None, "no id", "x"), (3, "a", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(5)
    found = pack(docs, PATH).collect()
    assert pack(docs.limit(0), PATH).count() == 0
    whole, sequences, pieces = Tokenizer.from_file(PATH), defaultdict(list), defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, r.length, r.ids_crc32, r.doc_tokens))
    for doc_id, text, _ in rows:
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own, at = sorted(set(pieces[doc_id])), 0
        for start, length, crc, tokens in own:
            assert (start, tokens, crc) == (at, ids.size, zlib.crc32(ids[start : start + length].tobytes()))
            at += length
        assert at == ids.size and len(pieces[doc_id]) == len(own) * (2 if doc_id == 3 else 1)
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 1024
    assert sum(r.length for r in found) > 0.97 * 1024 * len(sequences)
