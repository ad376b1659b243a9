"""Checks and reports on inputs with faults planted in them, and on results worked out by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cascata.operators.quality import Rule, check_constraints
from cascata.plans import channels, lake, refined, rental


@pytest.fixture
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_star_check_finds_planted_faults(spark, small, scratch):
    star = refined.star_for(spark, small)
    broken = refined.Star(scratch, dict(star.paths))

    def store(name, df):
        broken.paths[name] = f"{scratch}/{name}"
        df.write.parquet(broken.paths[name])

    genres, fact = star.table(spark, "dim_genre"), star.table(spark, "fact_media_evaluation")
    store("dim_genre", genres.union(genres.filter("id = 1")))
    unknown = F.when(F.col("id") == 2, F.lit(-5)).otherwise(F.col("people_id"))
    store("fact_media_evaluation", fact.filter("id != 1").withColumn("people_id", unknown))
    found = {r.check: r.violations for r in refined.star_integrity_check(spark, broken).collect() if r.violations}
    # The repeated genre breaks both its name and its id.
    assert found == {"dup_genre": 2, "dangling_people_id": 1, "fact_vs_unified": 1}


def test_constraint_check_counts_planted_violations(spark):
    tables = {
        "brand": spark.createDataFrame([(1, "a"), (1, "b"), (2, None)], "brand_id int, name string"),
        "model": spark.createDataFrame([(1, 1), (2, 9), (3, None)], "model_id int, brand_id int"),
    }
    rules = [
        Rule("brand", "primary_key", ("brand_id",)),
        Rule("brand", "not_null", ("name",)),
        Rule("model", "foreign_key", ("brand_id",), "brand", ("brand_id",)),
        Rule("model", "primary_key", ("model_id",)),
    ]
    assert [r.violations for r in check_constraints(tables, rules).collect()] == [2, 1, 1, 0]


@pytest.fixture
def rentals(spark):
    # Two rentals made up for the test; the country's spelling differs.
    common = {
        "marca_carro": "Fiat", "ano_carro": 2020, "id_combustivel": 1, "tipo_combustivel": "Flex", "data_locacao": "20240105",
        "hora_locacao": "9:05", "data_entrega": None, "hora_entrega": None, "id_vendedor": 7, "nome_vendedor": "Bia",
        "sexo_vendedor": 1, "estado_vendedor": "SP", "estado_cliente": "SP", "km_carro": 10, "vlr_diaria": "10.50",
    }
    rows = [
        {**common, "id_locacao": 1, "id_cliente": 1, "nome_cliente": "Ana", "cidade_cliente": "Campinas", "pais_cliente": "Brasil",
         "id_carro": 1, "classi_carro": "x1", "modelo_carro": "Uno", "qtd_diaria": 2},
        {**common, "id_locacao": 2, "id_cliente": 2, "nome_cliente": "Rui", "cidade_cliente": "Santos", "pais_cliente": "BRASIL",
         "id_carro": 2, "classi_carro": "x2", "modelo_carro": "Palio", "qtd_diaria": None},
    ]
    numbers = {"id_locacao", "id_cliente", "id_carro", "km_carro", "ano_carro", "id_combustivel", "qtd_diaria", "id_vendedor", "sexo_vendedor"}
    schema = ", ".join(f"{c} {'int' if c in numbers else 'string'}" for c in rental.WIDE_COLUMNS)
    return spark.createDataFrame([tuple(r[c] for c in rental.WIDE_COLUMNS) for r in rows], schema)


def test_rental_split_by_hand(rentals):
    tables = rental.normalize_rentals(rentals)
    got = {name: sorted(tuple(r) for r in tables[name].collect()) for name in rental.MODEL_TABLES if name != "rental"}
    assert got == {
        "country": [(1, "BRASIL")],
        "state": [(1, "SP", 1)],
        "city": [(1, "Campinas", 1), (2, "Santos", 1)],
        "customer": [(1, "Ana", 1), (2, "Rui", 2)],
        "seller": [(7, "Bia", 1, 1)],
        "brand": [(1, "Fiat")],
        "model": [(1, 1, "Palio"), (2, 1, "Uno")],
        "fuel": [(1, "Flex")],
        "car": [(1, "x1", 2, 2020, 1), (2, "x2", 1, 2020, 1)],
    }
    check = rental.rental_lossless_check(rentals).first()
    # The first row comes back with the merged spelling of its country.
    assert (check.source_rows, check.matched_rows, check.missing_rows, check.matched_ignoring_case, check.lossless) == (2, 1, 1, 2, False)


def test_rental_revenue_counts_rentals_without_days(rentals):
    row = rental.rental_monthly_revenue(rentals.union(rentals)).first()
    assert (row.month, row.brand, row.rentals, row.rented_days, str(row.revenue)) == (dt.date(2024, 1, 1), "Fiat", 2, 2, "21.00")


def test_published_star_follows_its_input(spark, rentals, scratch):
    for run, rows in enumerate((rentals, rentals.filter("id_locacao = 1"))):
        rental.publish_rental_star(rows, f"{scratch}/{run}", database="published_rentals")
        assert spark.sql("SELECT count(*) FROM published_rentals.fato_locacao").first()[0] == 2 - run


def test_title_sample_depends_on_keys_alone(spark):
    titles = spark.range(2000).select(F.lit("movie").alias("kind"), "id", F.lit("t").alias("title"), F.lit(1).alias("vote_count"))
    half, same = ({r.id for r in lake.title_sample(df, 0.5).collect()} for df in (titles, titles.repartition(7)))
    assert half == same and 850 < len(half) < 1150
    assert {r.id for r in lake.title_sample(titles, 0.1).collect()} < half
    assert half != {r.id for r in lake.title_sample(titles, 0.5, seed=1).collect()}


def test_latin1_fields_keep_their_text(spark, scratch):
    # Registry lines made up for the test.
    text = 'a,b,c,d,e,f,g,h,i\n1,2,3," São, ""x""\r\ny ",5,6,7,8,01.2\n1,2,3,,5,6,7,8,""\n'
    with open(f"{scratch}/r.csv", "w", encoding="latin-1", newline="") as file:
        file.write(text)
    got = [tuple(r) for r in channels.registry_fields(spark, scratch).collect()]
    assert got == [(' São, "x"\r\ny ', "01.2"), (None, None)]


def test_lines_with_lost_values_are_set_aside_whole(spark, scratch):
    # Credit lines made up for the test.
    good = dict.fromkeys(lake.LOCAL_RAW_COLUMNS, "\\N") | {"id": "tt1", "ano_lancamento": "1999", "genero_artista": "actor"}
    bad = good | {"id": "tt2", "ano_lancamento": " 1999", "genero_artista": "Actor", "numero_votos": "9999999999"}
    folder = f"{scratch}/raw/local/csv/movies/2024/07/02"
    os.makedirs(folder)
    for name in ("a.csv", "notes.txt"):
        with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
            file.writelines("|".join(x) + "\n" for x in (good, good.values(), bad.values(), bad.values()))
    got = lake.quarantine_lost_values(spark, scratch, f"{scratch}-out").collect()
    source = ("raw/local/csv/movies/2024/07/02/a.csv", "movie", dt.date(2024, 7, 2))
    assert sorted(tuple(r) for r in got) == [
        (*source, "ano_lancamento", " 1999", 2), (*source, "genero_artista", "Actor", 2), (*source, "numero_votos", "9999999999", 2)
    ]
    assert {r.id for r in spark.read.parquet(f"{scratch}-out").collect()} == {"tt2"}
    assert lake.trust_delivered_files(spark, scratch, f"{scratch}-trusted").count() == 3
