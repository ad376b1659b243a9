"""The refined star and the dashboard questions against SQL built from the raw tables.

The star is rebuilt in DuckDB SQL (identities via a recursive query) and
every answer compared; approximate counts must lie within 5% of the exact
count and equal it below 100.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cascata.operators import relational
from cascata.plans import dashboard, refined

from .compare import assert_same_rows
from .conftest import duck

CASES = {
    "dim_media": (refined.dim_media_job, refined.DIM_MEDIA_SQL),
    "fact_media_evaluation": (refined.fact_media_evaluation_job, refined.FACT_MEDIA_EVALUATION_SQL),
    "credit_merge_match_report": (refined.credit_merge_match_report_job, refined.CREDIT_MERGE_MATCH_REPORT_SQL),
    "refined_row_audit": (refined.refined_row_audit_job, refined.REFINED_ROW_AUDIT_SQL),
    "star_integrity_check": (refined.star_integrity_check_job, refined.STAR_INTEGRITY_CHECK_SQL),
    "dashboard_dataset": (dashboard.dashboard_dataset_job, dashboard.DASHBOARD_DATASET_SQL),
    "popularity_by_country": (dashboard.popularity_by_country_job, dashboard.POPULARITY_BY_COUNTRY_SQL),
    "titles_by_country": (dashboard.titles_by_country_job, dashboard.TITLES_BY_COUNTRY_SQL),
    "production_by_region": (dashboard.production_by_region_job, dashboard.PRODUCTION_BY_REGION_SQL),
    "genre_distribution": (dashboard.genre_distribution_job, dashboard.GENRE_DISTRIBUTION_SQL),
    "occupation_distribution": (dashboard.occupation_distribution_job, dashboard.OCCUPATION_DISTRIBUTION_SQL),
    "gender_split_by_role": (dashboard.gender_split_by_role_job, dashboard.GENDER_SPLIT_BY_ROLE_SQL),
    "genre_mix_by_type": (dashboard.genre_mix_by_type_job, dashboard.GENRE_MIX_BY_TYPE_SQL),
    "genre_heatmap": (dashboard.genre_heatmap_job, dashboard.GENRE_HEATMAP_SQL),
    "count_titles_with_genre": (dashboard.count_titles_with_genre_job, dashboard.COUNT_TITLES_WITH_GENRE_SQL),
    "genre_cooccurrence_by_decade": (dashboard.genre_cooccurrence_by_decade_job, dashboard.GENRE_COOCCURRENCE_BY_DECADE_SQL),
    "title_profitability": (dashboard.title_profitability_job, dashboard.TITLE_PROFITABILITY_SQL),
}
APPROX = {
    "titles_by_country_approx": (dashboard.titles_by_country_approx_job, dashboard.EXACT_TITLES_BY_COUNTRY_SQL),
    "people_per_genre_approx": (dashboard.people_per_genre_approx_job, dashboard.EXACT_PEOPLE_PER_GENRE_SQL),
}
FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {f: duck(os.path.join(data_root, f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_star_answer_matches_sql(spark, data_root, connections, folder, name):
    job, sql = CASES[name]
    got = job(spark, os.path.join(data_root, folder)).collect()
    assert_same_rows(got, connections[folder].execute(sql).fetchall(), f"{name} on {folder}")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(APPROX))
def test_approximate_counts_stay_close(spark, data_root, connections, folder, name):
    job, sql = APPROX[name]
    got = {r[0]: r[1] for r in job(spark, os.path.join(data_root, folder)).collect()}
    exact = {r[0]: r[1] for r in connections[folder].execute(sql).fetchall()}
    assert set(got) == set(exact)
    for key, value in exact.items():
        if value < 100:
            assert got[key] == value, key
        else:
            assert abs(got[key] - value) <= 0.05 * value, key


def test_row_audit_shuffles_each_source_once(spark, data_root):
    root = f"{data_root}/sf0.001"
    star = refined.star_for(spark, root)
    store = spark.sparkContext._jsc.sc().statusStore()

    def shuffled() -> int:
        stages = store.stageList(None, False, False, spark.sparkContext._gateway.new_array(spark._jvm.double, 0), None)
        return sum(stages.apply(i).shuffleWriteRecords() for i in range(stages.size()))

    before = shuffled()
    rows = {r.stage: r.rows for r in refined.refined_row_audit(spark, root, star).collect()}
    assert shuffled() - before < 1.5 * (rows["local_filtered"] + rows["api_stacked"]), (shuffled() - before, rows)


def test_fact_rows_are_not_sorted_for_large_lookups(spark, data_root, monkeypatch):
    star = refined.star_for(spark, f"{data_root}/sf0.001")
    monkeypatch.setattr(relational.bounded_broadcast, "__defaults__", (10,))
    names = ["unified_credits", "dim_genre", "dim_country", "dim_occupation", "media_nodes", "dim_people", "dim_date"]
    fact = refined.fact_media_evaluation(*[star.table(spark, n) for n in names])
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert_same_rows(fact.collect(), star.table(spark, "fact_media_evaluation").collect(), "fact")


def test_long_sources_are_merged_in_more_tasks(spark, data_root, monkeypatch):
    monkeypatch.setattr(refined, "CREDITS_PER_TASK", 50)
    local, api = refined.prepared_sources(spark, f"{data_root}/sf0.001")
    merged = refined.merge_credits(local, api)
    # Each source is shuffled once, and the merge finds its rows in place.
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert merged.rdd.getNumPartitions() > 8
    stored = refined.star_for(spark, f"{data_root}/sf0.001").table(spark, "unified_credits")
    assert merged.count() == stored.count()


def test_credits_of_a_title_are_dealt_together_unless_it_is_long(spark, monkeypatch):
    # Titles and people are made up for the test: "long" has 300 credits, each other title has 15.
    credits = spark.range(600).selectExpr(
        "if(id < 300, 'Long', concat('Title ', id % 20)) as title", "concat('P', id) as person", "'c' as character"
    )
    details = spark.createDataFrame([], "title string, credits struct<cast:array<int>,crew:array<int>>")
    monkeypatch.setattr(refined, "CREDITS_PER_PART", 30)
    monkeypatch.setattr(refined, "CREDITS_PER_TASK", 20)
    dealing = refined.deal_credits(credits, details)
    assert [tuple(r) for r in dealing.parts.collect()] == [("long", 10)]
    dealt = refined._distinct_credits(credits, "person", dealing).withColumn("task", F.spark_partition_id())
    tasks = {r.title_key: (r.tasks, r.rows) for r in dealt.groupBy("title_key").agg(
        F.count_distinct("task").alias("tasks"), F.count("*").alias("rows")).collect()}
    long = tasks.pop("long")
    assert long[0] > 3 and long[1] == 300
    assert len(tasks) == 20 and set(tasks.values()) == {(1, 15)}
