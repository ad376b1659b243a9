"""Vector codes against plain rounds of Lloyd's algorithm over Python integers."""

import hashlib
import math

import numpy as np
import pytest

from cascata.llm import codes


def plain(rows, parts=16, entries=64, rounds=2):
    """{key: (code, error)} and the codebooks' digest, part by part."""
    ints = [(k, [math.floor(256 * x) for x in v]) for k, v in sorted(rows, key=lambda r: r[0])]
    width = len(ints[0][1]) // parts
    cut = [[tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for _, v in ints]
    books = [[list(c[p]) for c in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            held = [[] for _ in book]
            for c in cut:
                held[nearest(c[p], book)[1]].append(c[p])
            for i, mine in enumerate(held):
                if mine:
                    book[i] = [sum(x) // len(mine) for x in zip(*mine, strict=True)]
    result = {}
    for (key, _), c in zip(ints, cut, strict=True):
        found = [nearest(c[p], books[p]) for p in range(parts)]
        result[key] = ("".join(f"{i:02x}" for _, i in found), sum(d for d, _ in found))
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return result, hashlib.sha256(text.encode()).hexdigest()


def coded(spark, rows):
    df = spark.createDataFrame([(k, v, "x", 7) for k, v in rows], "vec_id long, embedding array<double>, code string, vector int")
    found, books = codes.compress(df.repartition(3))
    assert found.columns == ["vec_id", "vector", "code", "error"]
    return {r.vec_id: (r.code, r.error) for r in found.collect()}, codes.codebook_digest(books)


@pytest.mark.parametrize("width,count", [(32, 900), (16, 64), (48, 5)])
def test_codes_equal_plain_rounds(spark, width, count):
    random = np.random.default_rng(width)
    rows = [(i, random.normal(size=width).tolist()) for i in range(count)]
    # Few different values give ties between entries; copies share all their parts.
    rows += [(count + i, (random.integers(0, 3, size=width) / 256).tolist()) for i in range(count // 3)]
    rows += [(2 * count + i, rows[1][1]) for i in range(count // 2)]
    assert coded(spark, rows) == plain(rows)


def test_unusable_vectors_are_left_out(spark):
    rows = [(i, [i / 7.0] * 16) for i in range(1, 9)]
    odd = [(0, None), (10, []), (11, [None] * 16), (12, [float("nan")] * 16), (13, [float("-inf")] * 16), (14, [1.0] * 32)]
    assert coded(spark, rows + odd) == plain(rows)
    assert coded(spark, odd[:5])[0] == {}
    assert coded(spark, [])[0] == {}


def test_components_that_would_overflow_raise(spark):
    with pytest.raises(Exception, match="beyond 65536"):
        coded(spark, [(1, [1e9] * 16)])


def test_label_errors_add_up(spark, scratch):
    rows = [(i, [float(i % 11)] * 16, None if i % 3 else i % 2) for i in range(200)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch}/embeddings.parquet")
    got = codes.vector_codes_job(spark, scratch).collect()
    assert len(got) == 200 and len({r.codebooks_sha256 for r in got}) == 1
    labels = {i: label for i, _, label in rows}
    for r in got:
        assert r.label_error == sum(o.error for o in got if labels[o.vec_id] == labels[r.vec_id])
