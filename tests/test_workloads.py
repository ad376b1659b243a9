"""Workload rules on small rows built here: funnel, sales, channels, lake, star."""

from __future__ import annotations

import datetime as dt
import decimal
import os

from pyspark.sql import functions as F

from cascata.plans import channels, lake, refined, sales
from cascata.sources.sinks import EXACT_CSV, archive_snapshot

D = dt.date
FUNNEL_SCHEMA = "customer_id int, product_id int, store_id int, visit_page_date date, paid_date date, discount decimal(4,2)"


SALES_SCHEMA = "source_file string, id string, produto string, quantidade string, preco string, data string"


def _sales_rows(spark):
    # Sales lines made up for the test.
    day1 = "vendas/loja_1/dados_de_vendas_20231231.csv"
    day2 = "vendas/loja_1/dados_de_vendas_20240102.csv"
    rows = [(day1, str(i), f"p{i % 3}", "1", "2.5", "31/12/2023") for i in range(12)]
    rows += rows[:5]  # the same delivery landed twice
    rows += [
        (day2, "10", "Caneta ", "", "n/d", "02/01/2024"),
        (day2, "2", "caneta", "3", "4", "30/02/2024"),  # an impossible date
        (day2, "30", None, "1", "1.00", "15/11/2023"),
    ]
    return spark.createDataFrame(rows, SALES_SCHEMA)


def test_consolidated_report_counts_a_repeated_delivery_once(spark):
    got = {r.snapshot_date: r for r in sales.sales_consolidated_report(_sales_rows(spark)).collect()}
    d1, d2 = got[D(2023, 12, 31)], got[D(2024, 1, 2)]
    assert (d1.sales_rows, d1.distinct_products, d1.first_sale_date) == (12, 3, D(2023, 12, 31))
    assert (d2.sales_rows, d2.distinct_products, d2.first_sale_date, d2.last_sale_date) == (3, 2, D(2023, 11, 15), D(2024, 1, 2))


def test_daily_report_previews_nine_smallest_ids(spark):
    report = sales.sales_daily_report(_sales_rows(spark), D(2023, 12, 31), dt.datetime(2024, 1, 1, 6, 0)).collect()
    assert len(report) == 1
    ids = [p.id for p in report[0].preview]
    assert ids == list(range(9))
    assert report[0].run_at == dt.datetime(2024, 1, 1, 6, 0)
    latest = sales.sales_daily_report(_sales_rows(spark)).first()
    assert latest.snapshot_date == D(2024, 1, 2)
    assert [(p.id, p.preco) for p in latest.preview] == [(2, decimal.Decimal("4.00")), (10, None), (30, decimal.Decimal("1.00"))]


def test_archive_rerun_replaces_only_its_day(spark, scratch):
    rows = sales.with_snapshot(_sales_rows(spark))
    archive_snapshot(rows, scratch)
    day2 = rows.filter(F.col("snapshot_date") == F.lit(D(2024, 1, 2)))
    archive_snapshot(day2.limit(1), scratch)
    back = spark.read.options(**EXACT_CSV).csv(scratch)
    counts = {str(r.snapshot_date): r["count"] for r in back.groupBy("snapshot_date").count().collect()}
    assert counts == {"2023-12-31": 12, "2024-01-02": 1}
    assert any(name.endswith(".gz") for _, _, files in os.walk(scratch) for name in files)


def test_channel_cleaning_and_summary(spark):
    # Made-up registry records for the test.
    rows = [
        ("Canal Um", "alta definição", "Prog A", "Nacional", "Programadora Art.17", "Pacote", "Geral", "estados-unidos", "01.234.567/0001-89", "12.345", "31/12/2009"),
        ("canal dois", "Definição Padrão", "prog b", "x", "y", "", "filmes", "BRASIL", "", "00.001", "01/01/2010"),
        ("canal três", "Alta Definição", "prog c", "x", "y", "z", "infantil", "brasil", "98.765.432/0001-10", "", "30/02/2015"),
        ("canal quatro", "", "", "", "", "", "", "", "12.345.678/0001-00", "", "01/01/2010"),
    ]
    raw = spark.createDataFrame(rows, channels.REGISTRY_SCHEMA)
    clean = channels.clean_channels(raw).collect()
    one = clean[0]
    assert (one.canal, one.pais_programadora, one.cnpj_programadora, one.nr_identificacao) == (
        "CANAL UM", "Estados-Unidos", "01234567000189", "12345"
    )
    assert clean[1].oferta_cliente is None and clean[1].cnpj_programadora is None
    assert clean[2].data_inicio_oferta is None
    summary = channels.channel_summary(channels.clean_channels(raw), D(2024, 12, 31)).first()
    # Kept: the general channel (tax id, but 2009) and the 2010 channel with a tax id.
    assert (summary.total, summary.hd, summary.foreign, summary.art17) == (2, 1, 1, 1)


LOCAL_RAW = "source_file string, landed_at timestamp, " + ", ".join(f"{c} string" for c in lake.LOCAL_RAW_COLUMNS)


def _local_rows(spark):
    # Credit lines (titles, people) made up for the test.
    base = ["tt1", "Título", "Title", "1999", "\\N", "90", "Animation,Comedy", "7.5", "1200", "actress", "Hero", "Ana Lima", "1970", "\\N", "actress,voice_actor", "tt1,tt9"]
    odd = ["tt2", "Outro", "", "19xx", "", "abc", "Animation,Adult", "x", "-3", "\\N", "\\N", "Bo ", "", "", "", "\\N"]
    ts = dt.datetime(2024, 7, 2, 10, 0)
    rows = [
        ("raw/local/csv/movies/2024/07/01/a.csv", ts, *base),
        ("raw/local/csv/movies/2024/07/01/a.csv", ts, *base),
        ("raw/local/csv/series/2024/07/03/b.csv", ts, *odd),
        ("raw/local/csv/series/2024/07/03/notes.txt", ts, *odd),
    ]
    return spark.createDataFrame(rows, LOCAL_RAW)


def test_trusted_local_types_recodes_and_skips_other_files(spark):
    got = lake.trust_local_titles(_local_rows(spark)).collect()
    assert len(got) == 3
    first, odd = got[0], got[2]
    assert (first.release_year, first.end_year, first.vote_average, first.artist_genre) == (1999, None, 7.5, "F")
    assert first.genre == ["Animation", "Comedy"] and first.occupation == ["actress", "voice_actor"]
    assert (first.kind, first.ingestion_date) == ("movie", D(2024, 7, 1))
    assert (odd.original_title, odd.release_year, odd.minute_duration, odd.vote_average, odd.vote_count) == (None, None, None, None, -3)
    assert (odd.character, odd.artist_name, odd.occupation, odd.most_known_titles, odd.kind) == (None, "Bo ", None, None, "series")


def test_local_preparation_keeps_animation_without_adult(spark):
    prepared = refined.prepare_local_credits(lake.trust_local_titles(_local_rows(spark))).collect()
    assert {(r.title, r.genre, r.occupation, r.person_gender) for r in prepared} == {
        ("título", "animation", "actress", "female"), ("título", "animation", "voice actor", "female"),
        ("título", "comedy", "actress", "female"), ("título", "comedy", "voice actor", "female"),
    }


def test_merge_keeps_every_pair_and_prefers_api_values(spark):
    cols = refined.SHARED_COLUMNS
    local_schema = ", ".join(
        f"{c} {'date' if c == 'ingestion_date' else 'int' if c in ('minute_duration', 'vote_count') else 'double' if c == 'vote_average' else 'string'}"
        for c in cols
    ) + ", birth_year int, death_year int"
    api_schema = local_schema.replace(", birth_year int, death_year int", "") + (
        ", tmdb_id bigint, budget bigint, revenue bigint, popularity double, origin_country string, person_tmdb_id bigint"
    )

    # Credits made up for the test.
    def row(title, character, value, extra):
        base = {c: None for c in cols}
        base.update(title=title, genre="animation", person_name="ana", occupation="actor", character=character, imdb_id=value, type="movie")
        return tuple(base[c] for c in cols) + extra

    local = spark.createDataFrame([row("t", "hero", "L", (1980, None)), row("t", None, "L2", (1981, None))], local_schema)
    api = spark.createDataFrame(
        [row("t", "hero", "A1", (1, None, None, 1.0, "BR", 5)), row("t", "hero", "A2", (1, None, None, 1.0, "US", 5))], api_schema
    )
    got = refined.merge_credits(local, api).collect()
    matched = sorted((r.imdb_id, r.birth_year, r.origin_country) for r in got if r.has_local and r.has_api)
    assert matched == [("A1", 1980, "BR"), ("A2", 1980, "US")]
    # The NULL character never matches, so that local row stays on its own.
    assert [(r.imdb_id, r.has_api) for r in got if not r.has_api] == [("L2", False)]
