"""Jobs that run again over stored tables, and inputs that changed in between."""

import shutil

import pytest
from pyspark.sql import functions as F

from cascata.functions.dates import combine_date_time_expr
from cascata.operators.keys import assign_dense_ids, connected_components
from cascata.plans import lake, refined
from cascata.sources.sinks import register_tables, write_partitioned


@pytest.fixture
def small_lake(data_root, scratch):
    """A copy of the smallest lake that a test may change."""
    for name in ("local_credits", "api_detail_files", "api_genres", "country_codes"):
        shutil.copyfile(f"{data_root}/sf0.001/{name}.parquet", f"{scratch}/{name}.parquet")
    return scratch


def replace(spark, root, name, change):
    """Store the table under ``root`` anew, changed, as one file of the same name."""
    import pyarrow.parquet as pq

    path = f"{root}/{name}.parquet"
    pq.write_table(change(pq.read_table(path)), path)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(170)] + [(500, 501), (7, 7), (9, None)], "src int, dst int")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(171)}, 500: 500, 501: 500}


def test_dense_ids_do_not_depend_on_partitions(spark):
    df = spark.range(1000).select((F.col("id") * 37 % 1000).alias("v"))
    for parts in (None, 1, 7):
        assert all(r.id == r.v + 1 for r in assign_dense_ids(df.repartition(5), ["v"], partitions=parts).collect())


def test_overwrite_removes_old_partitions(spark, scratch):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "day string, n int")
    write_partitioned(df, f"{scratch}/t", "day")
    write_partitioned(df.filter("n = 2"), f"{scratch}/t", "day")
    assert [r.n for r in spark.read.parquet(f"{scratch}/t").collect()] == [2]


def test_lake_of_one_kind(spark, small_lake):
    import pyarrow.compute as pc

    full = lake.local_credits_trusted_job(spark, small_lake).filter("kind = 'movie'").count()
    replace(spark, small_lake, "local_credits", lambda t: t.filter(pc.match_substring(t["source_file"], "/movies/")))
    assert lake.local_credits_trusted_job(spark, small_lake).count() == full > 0
    replace(spark, small_lake, "local_credits", lambda t: t.slice(0, 0))
    assert lake.local_credits_trusted_job(spark, small_lake).count() == 0


def test_current_titles_survive_a_run_with_other_files(spark, small_lake):
    table = f"{small_lake}/titles"
    whole = {(r.kind, r.id) for r in lake.api_titles_current_job(spark, small_lake, table).collect()}
    replace(spark, small_lake, "api_detail_files", lambda t: t.slice(0, 1))
    again = lake.api_titles_current_job(spark, small_lake, table)
    assert {(r.kind, r.id) for r in again.collect()} == whole and again.count() == len(whole)


def test_star_follows_its_input_and_leaves_the_catalog_alone(spark, small_lake):
    spark.sql("CREATE TABLE dim_genre USING parquet AS SELECT 'mine' AS owner")
    before = refined.star_for(spark, small_lake)
    assert refined.star_for(spark, small_lake) is before
    rows = before.table(spark, "unified_credits").count()
    replace(spark, small_lake, "local_credits", lambda t: t.slice(0, 100))
    assert refined.star_for(spark, small_lake).table(spark, "unified_credits").count() < rows
    assert spark.table("dim_genre").first().owner == "mine"
    with pytest.raises(ValueError, match="managed"):
        register_tables(spark, {"dim_genre": before.paths["dim_genre"]})
    spark.sql("DROP TABLE dim_genre")


def test_registered_partitioned_table_has_its_rows(spark, scratch):
    write_partitioned(spark.createDataFrame([("a", 1), ("b", 2)], "day string, n int"), f"{scratch}/t", "day")
    for _ in range(2):
        register_tables(spark, {"by_day": f"{scratch}/t"}, database="rerun_tests")
        assert spark.table("rerun_tests.by_day").count() == 2


def test_moments_do_not_pass_through_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        # That night the clocks there jumped from 00:00 to 01:00.
        df = spark.createDataFrame([("20171015", "0:30"), ("20171015", "24:00"), ("20171315", "1:00"), ("20171015", "x")], "d string, t string")
        got = df.select(combine_date_time_expr(F.col("d"), F.col("t")).cast("string")).collect()
        assert [r[0] for r in got] == ["2017-10-15 00:30:00", None, None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_rebatched_listings_keep_every_record(spark, data_root):
    root = f"{data_root}/sf0.001"
    pages = spark.read.parquet(f"{root}/api_listing_pages.parquet")
    latest = pages.groupBy("kind", "page").agg(F.max_by(F.size("results"), "fetched_at").alias("n"))
    got = lake.listing_rebatch_job(spark, root)
    assert got.agg(F.sum("registry_count")).first()[0] == latest.agg(F.sum("n")).first()[0]
    assert got.filter("end_page - start_page > 4 or registry_count != size(results)").count() == 0


def test_current_titles_accept_a_snapshot_without_a_column(spark, small_lake):
    table = f"{small_lake}/titles"
    whole = lake.api_titles_current_job(spark, small_lake, table).count()
    older = spark.read.parquet(f"{table}/snapshot=000000").drop("revenue")
    older.write.parquet(f"{small_lake}/older/snapshot=000000")
    replace(spark, small_lake, "api_detail_files", lambda t: t.slice(0, 0))
    again = lake.api_titles_current_job(spark, small_lake, f"{small_lake}/older")
    assert again.count() == whole and again.filter("revenue is not null").count() == 0
