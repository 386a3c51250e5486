import random
import re
from collections import Counter

from rivulet.llm.quality import fit, judge, keep_good, measures

PROSE = "the quick brown fox jumps over lazy dogs while old grey cats sleep under tall green trees near quiet rivers every single day of summer".split()


def slow_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def sample_texts():
    rng = random.Random(4)
    prose = lambda n: " ".join(rng.choice(PROSE) for _ in range(n))
    line = prose(12)
    texts = [None, "", " \n\t", "one", "é 𝄞 x [a] #b*", line + "\n" + line + "\n\n" + line, prose(7), prose(8),
             " ".join(PROSE[:9] * 30), prose(300), f"{line}\x0b{prose(40)}\r\n{line} {line}\x1c", "a " * 3000]
    good = [prose(rng.randint(30, 200)) for _ in range(30)]
    bad = [" ".join(w + "###" for w in prose(60).split()) for _ in range(6)] + [prose(50).upper().replace(" ", "!! ") for _ in range(5)]
    return texts, good, bad


def test_measures_match_a_plain_count(spark):
    texts, good, _ = sample_texts()
    docs = spark.createDataFrame(list(enumerate(texts + good)), "doc_id long, text string")
    for r in measures(docs, ["doc_id"]).collect():
        found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert found == slow_measures((texts + good)[r.row.doc_id]), r.row.doc_id


def test_votes_keep_prose_and_drop_junk(spark):
    texts, good, bad = sample_texts()
    rows = [(i, t, 0.5) for i, t in enumerate(good + bad + texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality double")
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert set(range(len(good))) <= ids and not ids & set(range(len(good), len(good + bad)))
    assert judge(docs.limit(0), ["doc_id"]).count() == 0


def test_fit_finds_the_rates_that_made_the_votes(spark):
    rng = random.Random(2)
    made, votes = [([0.7, 0.1, 0.2], [0.05, 0.15, 0.8]), ([0.5, 0.4, 0.1], [0.1, 0.2, 0.7]), ([0.8, 0.1, 0.1], [0.1, 0.3, 0.6])], Counter()
    for _ in range(30000):
        side = rng.random() < 0.7
        votes[tuple(rng.choices([-1, 0, 1], rule[side])[0] for rule in made)] += 1
    patterns = spark.createDataFrame([(list(v), n) for v, n in votes.items()], "votes array<int>, count long")
    rates, prior = fit(patterns, 3, 100)
    assert abs(prior - 0.7) < 0.05
    for rate, (bad, good) in zip(rates, made):
        assert all(abs(a - b) < 0.07 for a, b in zip(rate["bad"] + rate["good"], bad + good))
