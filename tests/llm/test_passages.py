"""Repeated passages against all word windows of a small table."""

import random
import re
from collections import defaultdict

from cascata.llm import passages


def covered(rows, size):
    """Words of each document that lie in a window of ``size`` words found in another document."""
    seen = defaultdict(list)
    for key, text in rows:
        parts = re.findall(r"[^\W_]+", (text or "").lower())
        for i in range(len(parts) - size + 1):
            seen[tuple(parts[i : i + size])].append((key, i))
    result = defaultdict(set)
    for places in seen.values():
        if len({k for k, _ in places}) > 1:
            for key, i in places:
                result[key].update(range(i, i + size))
    return result


def test_equal_all_windows(spark):
    pick = random.Random(8)
    say = lambda n: [f"w{pick.randrange(4000)}" for _ in range(n)]
    shared = [say(n) for n in (49, 50, 52, 60, 66, 90, 400)]
    rows = [(i, " ".join(say(pick.randrange(60)) + shared[i % 7] + say(pick.randrange(60)))) for i in range(140)]
    rows += [(200 + i, " ".join(say(30) + shared[5] + say(4))) for i in range(600)]  # a very frequent passage
    rows += [(900 + i, " ".join(shared[6])) for i in range(50)]  # exact copies
    rows += [(1000, None), (1001, ""), (1002, "the " * 90_000), (1003, " ".join(say(50) * 3)), (1004, " ".join(say(70)))]
    rows += [(1004, rows[-1][1])]  # a repeated row is the same document
    df = spark.createDataFrame([*rows, (None, rows[0][1])], "doc_id long, text string").repartition(5)
    got = defaultdict(set)
    for r in passages.repeated_passages(df).collect():
        assert r.n_words >= 50
        got[r.doc_id].update(range(r.first_word, r.first_word + r.n_words))
    wanted = covered(rows, 50)
    assert set(got) == set(wanted)
    for key, places in wanted.items():
        # The edge of a longer passage may agree by chance.
        assert places <= got[key] and len(got[key] - places) <= (1 if len(places) > 53 else 0), key


def test_passages_among_partial_ones(spark):
    pick = random.Random(9)
    say = lambda n: [f"w{pick.randrange(4000)}" for _ in range(n)]
    rows = []
    for size in [50, 51, 53, 55] * 15:
        passage = say(size)
        parts = [passage] * 2
        for _ in range(30):
            length = pick.randrange(36, 50)
            start = pick.randrange(size - length + 1)
            parts.append(passage[start : start + length])
        pick.shuffle(parts)
        rows += [(len(rows) + i, " ".join(say(20) + part + say(20))) for i, part in enumerate(parts)]
    got = defaultdict(set)
    for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        got[r.doc_id].update(range(r.first_word, r.first_word + r.n_words))
    wanted = covered(rows, 50)
    assert len(wanted) >= 120
    assert all(places <= got[key] for key, places in wanted.items())


def test_shorter_passages_are_none(spark):
    """Very many documents that share a word too little, beside two that share enough."""
    pick = random.Random(10)
    say = lambda n: [f"w{pick.randrange(40000)}" for _ in range(n)]
    short, long = say(49), say(50)
    rows = [(i, " ".join([*say(20), f"l{i}", *short, f"r{i}", *say(20)])) for i in range(4000)]
    rows += [(5000 + i, " ".join(say(9 + i) + long + say(9))) for i in range(2)]
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in got} == {(5000, 9, 50), (5001, 10, 50)}


def test_empty_table(spark):
    assert passages.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
