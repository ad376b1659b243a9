"""Fingerprints against a plain computation; groups against all pairs of a small table."""

import random
import re

import pytest
import xxhash

from cascata.llm import simhash


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    parts = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not parts:
        return 0
    shingles = [" ".join(parts[i : i + 4]) for i in range(max(1, len(parts) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """Smallest key reachable over links of at most four bits, by comparing all pairs."""
    parent = {k: k for k in prints}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                parent[max(root(a), root(b))] = min(root(a), root(b))
    return {k: root(k) for k in prints}


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["Été", "MIXED", " "]
    texts = [None, "", " \n ", "one", "One", "a b c", "A\tb\nc", "x " * 40_000]
    for _ in range(25):
        base = [pick.choice(vocabulary) for _ in range(pick.randrange(3, 400))]
        texts.append(" ".join(base))
        for _ in range(3):
            base[pick.randrange(len(base))] = pick.choice(vocabulary)
            texts.append(" ".join(base))
    return list(enumerate(texts, start=100))


def test_fingerprints(rows):
    for _, text in rows:
        assert simhash.fingerprint((text or "").encode()) == plain_fingerprint(text)


def test_groups_equal_all_pairs(spark, rows, scratch):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    df.write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in simhash.simhash_job(spark, scratch).collect()}
    expected = components({i: plain_fingerprint(t) for i, t in rows})
    assert {i: r.component_id for i, r in got.items()} == expected
    assert all(r.fingerprint == f"{plain_fingerprint(dict(rows)[i]):016x}" for i, r in got.items())


def test_links_within_four_bits_over_random_flips(spark):
    pick = random.Random(5)
    prints = set()
    for _ in range(40):
        base = pick.getrandbits(64)
        prints |= {base} | {base ^ sum(1 << b for b in pick.sample(range(64), pick.randrange(1, 7))) for _ in range(4)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    df = spark.createDataFrame([(p,) for p in signed], "print long")
    got = {(r.src, r.dst) for r in simhash.close_pairs(df).collect()}
    near = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    assert got == near


def test_one_document_of_each_group_stays(spark, rows):
    named = [(i, t, "extra") for i, t in rows] + [(100, None, "extra"), (None, "lonely text of its own kind", "n")]
    df = spark.createDataFrame(named, "doc_id long, text string, component string")
    kept = simhash.keep_one_per_group(spark, df)
    assert kept.columns == df.columns
    expected = components({i: plain_fingerprint(t) for i, t in rows})
    assert sorted(r.doc_id or 0 for r in kept.collect()) == sorted({*expected.values(), 0})


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.keep_one_per_group(spark, df).count() == 0
