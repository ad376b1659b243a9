"""As-of join against a plain search."""

import random

from pyspark.sql import functions as F

from cascata.operators.as_of import as_of_join


def test_last_known_value(spark):
    pick = random.Random(3)
    key = lambda: pick.choice(["a", "a", "a", "b", None])
    time = lambda: pick.choice([None, *range(12)])
    left = [(key(), time(), n) for n in range(300)] + [("only", 5, 300)]
    seen = [(key(), time(), place, pick.choice([None, 1, 2])) for place in range(30)]
    got = as_of_join(
        spark.createDataFrame(left, "k string, t int, n int"), spark.createDataFrame(seen, "k string, t int, place int, v int"),
        "k", "t", F.col("v"), F.col("place"), "known",
    )
    wanted = {}
    for k, t, n in left:
        past = [(u, place, v) for j, u, place, v in seen if None not in (k, t, u) and j == k and u <= t]
        # A NULL that was observed is a value like any other.
        wanted[n] = max(past, key=lambda x: x[:2])[2] if past else None
    rows = got.collect()
    assert len(rows) == len(left) and {r.n: r.known for r in rows} == wanted
