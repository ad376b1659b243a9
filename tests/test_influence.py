"""Influence of artists against the exact solution of its equations."""

import numpy as np

from cascata.plans import influence

from .conftest import duck
from cascata.plans.lake import TRUSTED_LOCAL_SQL


def exact(rows):
    pairs = {(t, a) for t, a, _ in rows}
    titles, artists = sorted({t for t, _ in pairs}), sorted({a for _, a in pairs})
    chosen = {t for t, _, genres in rows if genres and "Animation" in genres}
    credit = np.zeros((len(titles), len(artists)))
    for t, a in pairs:
        credit[titles.index(t), artists.index(a)] = 1
    down, up = credit / credit.sum(axis=1, keepdims=True), credit / credit.sum(axis=0)
    own = np.array([0.15 / len(chosen) if t in chosen else 0 for t in titles])
    weight = np.linalg.solve(np.eye(len(titles)) - 0.85 * up @ down.T, own)
    return {a: (int(n), v) for a, n, v in zip(artists, credit.sum(axis=0), weight @ down, strict=True)}


def check(got, wanted):
    assert {r.artist_name for r in got} == set(wanted) and len(got) == len(wanted)
    for r in got:
        titles, value = wanted[r.artist_name]
        assert r.titles == titles and abs(r.influence - value) <= 0.01 * value + 1e-18, r
    assert abs(sum(r.influence for r in got) - 1) < 1e-3


def test_equals_exact_solution(spark, data_root):
    got = influence.artist_influence_job(spark, f"{data_root}/sf0.001").collect()
    rows = duck(f"{data_root}/sf0.001").execute(
        f"SELECT id, trim(lower(artist_name), ' '), genre FROM ({TRUSTED_LOCAL_SQL}) WHERE id IS NOT NULL AND trim(artist_name, ' ') <> ''"
    )
    check(got, exact(rows.fetchall()))


def test_long_chains_and_islands(spark):
    rows = [(f"t{i:02d}", f"a{j:02d}", ["Animation"] if i == 0 else None) for i in range(25) for j in (i, i + 1)]
    rows += [("x", "far", ["Drama"]), ("x", "away", ["animation"]), ("t00", " A00 ", None)]
    df = spark.createDataFrame([*rows, (None, "a00", None), ("t01", " ", None)], "id string, artist_name string, genre array<string>")
    got = influence.artist_influence(df).collect()
    wanted = exact([(t, a.strip().lower(), g) for t, a, g in rows])
    check(got, wanted)
    assert {r.artist_name for r in got if r.influence == 0} == {"far", "away"}


def test_without_animations(spark):
    df = spark.createDataFrame([("t", "a", ["Drama"])], "id string, artist_name string, genre array<string>")
    assert [tuple(r) for r in influence.artist_influence(df).collect()] == [("a", 1, 0.0)]
    assert influence.artist_influence(df.limit(0)).count() == 0


def test_passes_do_not_move_the_credits_again(spark):
    rows = [(f"title number {i}", f"artist number {(i * 7 + j) % 900}", ["Animation"]) for i in range(3000) for j in range(8)]
    df = spark.createDataFrame(rows, "id string, artist_name string, genre array<string>")
    store = spark.sparkContext._jsc.sc().statusStore()

    def shuffled() -> int:
        stages = store.stageList(None, False, False, spark.sparkContext._gateway.new_array(spark._jvm.double, 0), None)
        return sum(stages.apply(i).shuffleWriteBytes() for i in range(stages.size()))

    before = shuffled()
    influence.artist_influence(df).collect()
    assert shuffled() - before < 6_000_000
