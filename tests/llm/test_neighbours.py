"""Nearest neighbours against exact cosines of all rows."""

import numpy as np
import pytest

from cascata.llm import neighbours
from pyspark.sql import functions as F


def exact(rows, top=5):
    """For each query row: scores of its best candidates, best first."""
    usable = [
        (k, np.array(v, float)) for k, v in rows
        if v and None not in v and np.isfinite(np.array(v, float)).all() and np.any(np.array(v, float))
    ]
    result = []
    for number, (key, vector) in enumerate(usable):
        if key is None or key % 50:
            continue
        others = [
            (-(vector @ v) / np.linalg.norm(vector) / np.linalg.norm(v), k)
            for place, (k, v) in enumerate(usable) if place != number and len(v) == len(vector)
        ]
        result.append((key, sorted(others, key=lambda x: (round(x[0], 12), x[1] if x[1] is not None else -1))[:top]))
    return result


@pytest.mark.parametrize("block_rows, block_queries", [(neighbours.BLOCK_ROWS, neighbours.BLOCK_QUERIES), (300, 7)])
def test_recall_ties_and_odd_rows(spark, monkeypatch, block_rows, block_queries):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", block_queries)
    random = np.random.default_rng(2)
    rows = [(i, random.normal(size=24).tolist()) for i in range(1500)]
    common = random.normal(size=24).tolist()
    rows += [(i, common) for i in range(1500, 2200)]  # a large group of copies
    rows += [(5000, None), (5050, []), (5100, [0.0] * 24), (5150, [None] + [1.0] * 23), (5200, [float("nan")] * 24)]
    rows += [(5250, [float("inf")] * 24), (5300, [1.0, 2.0]), (5301, [1.0, 2.5]), (50, common), (None, common)]
    df = spark.createDataFrame([(k, v, 1) for k, v in rows], "vec_id long, embedding array<double>, rank int")
    got = {}
    for r in neighbours.nearest(df, F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r.query_id, []).append(r)
    wanted = {k: v for k, v in exact(rows) if k != 50}  # key 50 stands for two queries
    assert set(got) == {*wanted, 50} and len(got[50]) == 10
    hits = total = 0
    for key, best in wanted.items():
        found = sorted(got[key], key=lambda r: r.rank)
        assert [r.rank for r in found] == list(range(1, len(best) + 1))
        hits += len({r.vec_id for r in found} & {k for _, k in best})
        total += len(best)
    assert hits >= 0.97 * total
    for key in range(1500, 2200, 50):  # ties: the smallest keys of the copies, the NULL key first
        assert [r.vec_id for r in sorted(got[key], key=lambda r: r.rank)] == [k for _, k in wanted[key]]


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(df, F.col("vec_id") % 50 == 0).count() == 0
