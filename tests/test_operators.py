"""Operators and expressions on small rows built here (including odd rows)."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from cascata.functions.dates import combine_date_time_expr, partial_date_parts, weekday_labels
from cascata.functions.nested import decode_id_arrays, flatten_credits, split_to_rows
from cascata.functions.text import band_values, clean_counts_expr, clean_prices_expr, title_case_expr
from cascata.operators.keys import assign_dense_ids, build_dimension, connected_components, md5_key
from cascata.operators.relational import (
    attach_counts,
    lookup_join_ci,
    merge_sources,
    null_safe_join,
    share_of_total,
    top_k,
)
from cascata.sources.sinks import envelope_batches, land_raw


def _by_id(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: t[-1])


def test_dense_ids_equal_row_number_for_any_partitioning(spark):
    rows = [(i % 7, f"k{i % 5}" if i % 11 else None, i) for i in range(500)]
    rows += [(3, "k1", 7)] * 40  # a frequent, fully repeated key
    df = spark.createDataFrame(rows, "a int, b string, c int")
    expected = (
        df.withColumn("id", F.row_number().over(Window.orderBy(F.asc_nulls_first("a"), F.asc_nulls_first("b"), "c")))
        .collect()
    )
    for parts in (1, 3, 16):
        got = assign_dense_ids(df.repartition(parts), ["a", "b", "c"], partitions=parts).collect()
        assert _by_id(got) == _by_id(expected)


def test_dense_ids_descending_and_gap_free(spark):
    df = spark.createDataFrame([(d,) for d in [3, 1, 2, 2, None]], "d int")
    got = assign_dense_ids(df, [F.desc_nulls_last("d")]).orderBy("id").collect()
    assert [r.d for r in got] == [3, 2, 2, 1, None]
    assert [r.id for r in got] == [1, 2, 3, 4, 5]


def test_md5_key_matches_hash_of_json_array(spark):
    names = ["josé da silva", "a\"b", None]  # made-up names
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = {r.n: r.k for r in df.select("n", md5_key("n").alias("k")).collect()}
    for n in names:
        text = json.dumps([n], ensure_ascii=False, separators=(",", ":"))
        assert got[n] == int(hashlib.md5(text.encode("utf-8")).hexdigest()[:15], 16)


def test_build_dimension_one_row_per_key_and_rejects_no_keys(spark):
    df = spark.createDataFrame(
        [(1, "ana", 1980), (1, "ana", None), (None, None, 1990), (2, None, 1970)],
        "pid int, name string, birth int",
    )
    dim = build_dimension(df, ["pid", "name"], ["birth"]).orderBy("id").collect()
    assert [(r.id, r.pid, r.name, r.birth) for r in dim] == [(1, 1, "ana", 1980), (2, 2, None, 1970)]
    try:
        build_dimension(df, [], ["birth"])
    except ValueError:
        pass
    else:
        raise AssertionError("a dimension without keys must be rejected")


def test_connected_components_links_chains(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("x", "y")], "src string, dst string")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x"}


def test_title_case_after_every_non_letter(spark):
    df = spark.createDataFrame([("estados-unidos",), ("CÔTE D'IVOIRE",), ("",), (None,)], "s string")
    got = [r.t for r in df.select(title_case_expr(F.col("s")).alias("t")).collect()]
    assert got == ["Estados-Unidos", "Côte D'Ivoire", "", None]


def test_counts_and_prices_parse_or_become_null(spark):
    df = spark.createDataFrame([("10,000+", "$4.99"), ("Free", "4"), ("1.5M", "n/d"), (None, "")], "i string, p string")
    got = df.select(clean_counts_expr(F.col("i")).alias("i"), clean_prices_expr(F.col("p")).alias("p")).collect()
    assert [r.i for r in got] == [10000, None, None, None]
    assert [None if r.p is None else str(r.p) for r in got] == ["4.99", "4.00", None, None]


def test_date_time_combination_pads_hours_and_rejects_bad_parts(spark):
    df = spark.createDataFrame(
        [("20240105", "9:05"), ("20240105", "19:30"), ("20240230", "10:00"), ("20240105", "25:00"), (None, "10:00"), ("20240105", None)],
        "d string, t string",
    )
    got = [r.ts for r in df.select(combine_date_time_expr(F.col("d"), F.col("t")).alias("ts")).collect()]
    assert got == [dt.datetime(2024, 1, 5, 9, 5), dt.datetime(2024, 1, 5, 19, 30), None, None, None, None]


def test_partial_dates_keep_year_only_values_coarse(spark):
    df = spark.createDataFrame([("1999",), ("2024-12-30",), ("19xx",)], "v string")
    got = {r.v: r for r in partial_date_parts(df, "v").collect()}
    assert (got["1999"].year, got["1999"].decade, got["1999"].month, got["1999"].week) == (1999, 1990, None, None)
    assert (got["2024-12-30"].week, got["2024-12-30"].quarter) == (1, 4)
    assert got["19xx"].year is None


def test_weekday_numbers_start_on_sunday(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 7),), (dt.date(2024, 1, 13),)], "d date")
    got = weekday_labels(df, "d", ["dom", "seg", "ter", "qua", "qui", "sex", "sab"]).collect()
    assert [(r.weekday, r.weekday_name) for r in got] == [(0, "dom"), (6, "sab")]


def test_age_bands_exclude_upper_edge_and_null_falls_last(spark):
    df = spark.createDataFrame([(19,), (20,), (79,), (80,), (None,)], "age int")
    got = band_values(df, "age", [20, 40, 60, 80], ["0-20", "20-40", "40-60", "60-80", "80+"], "band", null_label="80+")
    assert [r.band for r in got.collect()] == ["0-20", "20-40", "60-80", "80+", "80+"]


def test_case_insensitive_lookup_keeps_unmatched_rows(spark):
    people = spark.createDataFrame([("Ana",), ("BRUNO",), ("zoe",)], "first_name string")
    names = spark.createDataFrame([("ANA", "female"), ("bruno", "male")], "first_name string, gender string")
    got = {r.first_name: r.gender for r in lookup_join_ci(people, names, ["first_name"]).collect()}
    assert got == {"Ana": "female", "BRUNO": "male", "zoe": None}


def test_attach_counts_gives_null_not_zero(spark):
    customers = spark.createDataFrame([(1,), (2,)], "customer_id int")
    visits = spark.createDataFrame([(1,), (1,)], "customer_id int")
    got = {r.customer_id: r.visits for r in attach_counts(customers, visits, "customer_id", "visits").collect()}
    assert got == {1: 2, 2: None}


def test_share_of_total_keeps_null_group(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "k string")
    got = {r.k: r.share_pct for r in share_of_total(df, ["k"]).collect()}
    assert got == {"a": 50.0, None: 25.0, "b": 25.0}


def test_top_k_breaks_ties_and_ranks(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1)], "app string, n int")
    got = top_k(df, [F.desc("n"), F.asc("app")], 3).orderBy("rank").collect()
    assert [(r.rank, r.app) for r in got] == [(1, "c"), (2, "a"), (3, "b")]


def test_merge_sources_primary_wins_and_null_keys_never_match(spark):
    primary = spark.createDataFrame([("k1", "p"), (None, "pn")], "k string, v string")
    secondary = spark.createDataFrame([("k1", "s"), ("k2", "s2"), (None, "sn")], "k string, v string")
    got = sorted(merge_sources(primary, secondary, ["k"], indicator=True).collect(), key=lambda r: (r.v))
    assert [(r.k, r.v, r.has_primary, r.has_secondary) for r in got] == [
        ("k1", "p", True, True), (None, "pn", True, False), ("k2", "s2", False, True), (None, "sn", False, True)
    ]


def test_null_safe_join_matches_null_keys(spark):
    facts = spark.createDataFrame([(None, "ana"), (7, "bia")], "pid int, name string")
    dim = spark.createDataFrame([(1, None, "ana"), (2, 7, "bia")], "id int, pid int, name string")
    got = {r.name: r.id for r in null_safe_join(facts, dim, nullable=["pid", "name"]).collect()}
    assert got == {"ana": 1, "bia": 2}


def test_flatten_credits_stacks_cast_and_crew(spark):
    schema = (
        "id long, credits struct<cast:array<struct<id:long,name:string,gender:int,popularity:double,character:string,order:int>>,"
        "crew:array<struct<id:long,name:string,gender:int,popularity:double,job:string,department:string,credit_id:string>>>"
    )
    # Credits made up for the test.
    rows = [
        (1, ([(10, "Ana", 1, 1.0, "Hero", 0)], [(11, "Bo", 2, 0.5, "Director", "Directing", "c1")])),
        (2, None),
        (3, ([], None)),
    ]
    df = spark.createDataFrame(rows, schema)
    got = flatten_credits(df, keep=["id"]).collect()
    assert sorted((r.id, r.person_name, r.occupation, r.character) for r in got) == [
        (1, "Ana", "actor", "Hero"), (1, "Bo", "Director", "c1")
    ]


def test_decode_id_arrays_keeps_order_and_unknowns(spark):
    df = spark.createDataFrame([([16, 99, 28],), (None,)], "ids array<int>")
    lookup = F.create_map(F.lit(16), F.lit("Animation"), F.lit(28), F.lit("Action"))
    got = [r.ids for r in decode_id_arrays(df, "ids", lookup).collect()]
    assert got == [["Animation", None, "Action"], None]


def test_split_to_rows_counts_repeated_tokens(spark):
    df = spark.createDataFrame([("Art;Art;Music",)], "g string")
    assert sorted(r.g for r in split_to_rows(df, "g", ";").collect()) == ["Art", "Art", "Music"]


def test_envelopes_hold_five_pages_and_every_record(spark):
    sizes = {p: 20 + p for p in range(1, 13)}
    rows = [("movie", p, [f"r{p}-{s}" for s in range(n)]) for p, n in sizes.items()]
    pages = spark.createDataFrame(rows, "kind string, page long, results array<string>")
    got = envelope_batches(pages, 5).orderBy("batch").collect()
    counts = [sum(n for p, n in sizes.items() if (p - 1) // 5 == b) for b in range(3)]
    assert [(r.start_page, r.end_page, r.registry_count) for r in got] == [
        (1, 5, counts[0]), (6, 10, counts[1]), (11, 12, counts[2])
    ]
    assert [x for r in got for x in r.results] == [x for _, _, results in rows for x in results]


def test_envelopes_keep_records_beside_a_page_without_results(spark):
    rows = [("movie", 1, ["a", "b"]), ("movie", 2, None), ("movie", 3, ["c"]), ("tv", 1, None)]
    got = envelope_batches(spark.createDataFrame(rows, "kind string, page long, results array<string>")).orderBy("kind").collect()
    assert [(r.end_page, r.registry_count, r.results) for r in got] == [(3, 3, ["a", "b", "c"]), (1, 0, [])]


def test_land_raw_writes_once(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "id int, v string")
    path, first = land_raw(df, scratch, "sales", "parquet", "daily", dt.date(2024, 1, 2))
    _, second = land_raw(df, scratch, "sales", "parquet", "daily", dt.date(2024, 1, 2))
    assert (first, second) == (True, False)
    assert path.endswith("raw/sales/parquet/daily/2024/01/02")
    assert os.path.exists(os.path.join(path, "_SUCCESS"))
    assert spark.read.parquet(path).count() == 1


def test_long_tables_are_numbered_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr("cascata.operators.keys.ROWS_PER_TASK", 50)
    numbered = assign_dense_ids(spark.range(1000).select((F.lit(1000) - F.col("id")).alias("v")), ["v"])
    tasks = numbered.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) >= 15 and max(r["count"] for r in tasks) <= 200
    assert numbered.filter("id <> v").count() == 0
