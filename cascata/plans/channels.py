"""TV channel registry: standardise the records, summarise them, pseudonymise tax ids.

The cleaning is a single projection of built-in expressions, so it streams
through the scan without a shuffle; the summary is one aggregate pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from cascata.functions.dates import parse_date
from cascata.functions.text import strip_chars, title_case_expr
from cascata.session import fresh_folder
from cascata.sources.files import read_csv_positions
from cascata.sources.sinks import EXACT_CSV_READ, query_files, write_csv, write_json

REGISTRY_FIELDS = [
    "canal", "densidade_canal", "nome_programadora", "classificacao_canal",
    "classificacao_programadora", "oferta_cliente", "tipo_conteudo_canal",
    "pais_programadora", "cnpj_programadora", "nr_identificacao", "data_inicio_oferta",
]
REGISTRY_SCHEMA = StructType([StructField(c, StringType()) for c in REGISTRY_FIELDS])
CLEAN_SCHEMA = StructType(
    [StructField(c, StringType()) for c in REGISTRY_FIELDS[:-1]]
    + [StructField("data_inicio_oferta", DateType())]
)

UPPER_FIELDS = ["canal", "densidade_canal", "nome_programadora"]
LOWER_FIELDS = ["classificacao_canal", "classificacao_programadora", "oferta_cliente", "tipo_conteudo_canal"]

# Label of the one-row summary.
SUMMARY_LABEL = "Canais de TV credenciados no Brasil de conteúdo geral ou ofertados a partir de 2010"


def clean_channels(raw: DataFrame) -> DataFrame:
    """Case rules per field, ids without punctuation, ISO dates, empty text → NULL."""

    def blank_to_null(c: Column) -> Column:
        return F.nullif(c, F.lit(""))

    cols = []
    for c in REGISTRY_FIELDS:
        col = F.col(c)
        if c in UPPER_FIELDS:
            expr = F.upper(col)
        elif c in LOWER_FIELDS:
            expr = F.lower(col)
        elif c == "pais_programadora":
            expr = title_case_expr(col)
        elif c == "cnpj_programadora":
            expr = strip_chars(col, "./-")
        elif c == "nr_identificacao":
            expr = strip_chars(col, ".")
        else:
            cols.append(parse_date(col, "dd/MM/yyyy").alias(c))
            continue
        cols.append(blank_to_null(expr).alias(c))
    return raw.select(*cols)


def channel_summary(clean: DataFrame, as_of: dt.date = dt.date(2024, 12, 31), since: dt.date = dt.date(2010, 1, 1)) -> DataFrame:
    """Totals of HD, foreign and article-17 channels among general or recent ones.

    A channel is kept when it has a tax id and was offered no more whole
    years before ``as_of`` than ``since`` was, or when its content type is
    general.  NULL conditions count as false.
    """
    def years(start: Column) -> Column:
        return F.timestamp_diff("YEAR", start, F.lit(as_of))

    recent = F.col("cnpj_programadora").isNotNull() & (years(F.col("data_inicio_oferta")) <= years(F.lit(since)))
    general = F.col("tipo_conteudo_canal").contains("geral")
    keep = F.coalesce(recent, F.lit(False)) | F.coalesce(general, F.lit(False))
    pais = F.lower(F.col("pais_programadora"))
    return clean.filter(keep).agg(
        F.lit(SUMMARY_LABEL).alias("about"),
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.lower(F.col("densidade_canal")) == F.lit("alta definição")).alias("hd"),
        F.count_if(pais.isNotNull() & (pais != F.lit("brasil"))).alias("foreign"),
        F.count_if(F.col("classificacao_programadora").contains("art.17")).alias("art17"),
    )


def channel_tax_id_pseudonyms(clean: DataFrame) -> DataFrame:
    """SHA-1 digest per distinct tax id, with its number of channels."""
    ids = clean.filter(F.col("cnpj_programadora").isNotNull())
    return ids.groupBy("cnpj_programadora").agg(F.count(F.lit(1)).alias("channels")).select(
        "cnpj_programadora",
        F.sha1(F.encode("cnpj_programadora", "UTF-8")).alias("tax_id_digest"),
        "channels",
    )


# Asked of the stored clean registry.
DIRECTORY_QUERY = """
SELECT nome_programadora AS company, cnpj_programadora AS tax_id, count(DISTINCT canal) AS channels,
       count(DISTINCT canal) FILTER (WHERE lower(densidade_canal) = 'alta definição') AS hd_channels,
       min(data_inicio_oferta) AS first_offer
FROM {registry} GROUP BY nome_programadora, cnpj_programadora"""


def programmer_directory(registry: DataFrame, out: str) -> DataFrame:
    """Companies with their channels, saved as JSON records at ``out`` and read back.

    Every record has all fields, also those that are NULL.
    """
    directory = query_files(registry.sparkSession, DIRECTORY_QUERY, registry=registry)
    write_json(directory, out)
    return registry.sparkSession.read.schema(directory.schema).json(out)


def registry_fields(spark: SparkSession, path: str, positions: tuple[int, ...] = (4, 9)) -> DataFrame:
    """Chosen fields of a registry delivery in Latin-1 (by default a channel's class and its tax id)."""
    return read_csv_positions(spark, path, list(positions))


# ---------------------------------------------------------------------------
# Runners over a table root
# ---------------------------------------------------------------------------


def read_registry(spark: SparkSession, root: str) -> DataFrame:
    """Registry records read with the declared all-text schema."""
    return spark.read.schema(REGISTRY_SCHEMA).parquet(f"{root.rstrip('/')}/channel_registry.parquet")


def channels_clean_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean the registry, write it as UTF-8 CSV with a header, return what was written."""
    out = out or fresh_folder(spark, "channels_clean")
    write_csv(clean_channels(read_registry(spark, root)), out)
    return spark.read.schema(CLEAN_SCHEMA).options(**EXACT_CSV_READ).csv(out)


def programmer_directory_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return programmer_directory(channels_clean_job(spark, root), out or fresh_folder(spark, "programmers"))


def channel_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return channel_summary(clean_channels(read_registry(spark, root)))


def channel_tax_id_pseudonyms_job(spark: SparkSession, root: str) -> DataFrame:
    return channel_tax_id_pseudonyms(clean_channels(read_registry(spark, root)))


CHANNELS_CLEAN_SQL = """
SELECT nullif(upper(canal), '') AS canal, nullif(upper(densidade_canal), '') AS densidade_canal,
       nullif(upper(nome_programadora), '') AS nome_programadora,
       nullif(lower(classificacao_canal), '') AS classificacao_canal,
       nullif(lower(classificacao_programadora), '') AS classificacao_programadora,
       nullif(lower(oferta_cliente), '') AS oferta_cliente,
       nullif(lower(tipo_conteudo_canal), '') AS tipo_conteudo_canal,
       nullif(array_to_string(list_transform(regexp_extract_all(pais_programadora, '(\\p{L}+|[^\\p{L}]+)'),
              lambda x: upper(x[1]) || lower(x[2:])), ''), '') AS pais_programadora,
       nullif(translate(cnpj_programadora, './-', ''), '') AS cnpj_programadora,
       nullif(translate(nr_identificacao, '.', ''), '') AS nr_identificacao,
       try_strptime(data_inicio_oferta, '%d/%m/%Y')::DATE AS data_inicio_oferta
FROM channel_registry"""

CHANNEL_SUMMARY_SQL = f"""
WITH c AS ({CHANNELS_CLEAN_SQL})
SELECT '{SUMMARY_LABEL}' AS about, count(*) AS total,
       count(*) FILTER (WHERE lower(densidade_canal) = 'alta definição') AS hd,
       count(*) FILTER (WHERE lower(pais_programadora) IS NOT NULL AND lower(pais_programadora) <> 'brasil') AS "foreign",
       count(*) FILTER (WHERE contains(classificacao_programadora, 'art.17')) AS art17
FROM c
WHERE (cnpj_programadora IS NOT NULL
       AND date_sub('year', data_inicio_oferta, DATE '2024-12-31') <= date_sub('year', DATE '2010-01-01', DATE '2024-12-31'))
   OR contains(tipo_conteudo_canal, 'geral')"""

PROGRAMMER_DIRECTORY_SQL = f"""
WITH c AS ({CHANNELS_CLEAN_SQL})
{DIRECTORY_QUERY.format(registry="c")}"""

CHANNEL_TAX_ID_PSEUDONYMS_SQL = f"""
WITH c AS ({CHANNELS_CLEAN_SQL})
SELECT cnpj_programadora, sha1(cnpj_programadora) AS tax_id_digest, count(*) AS channels
FROM c WHERE cnpj_programadora IS NOT NULL GROUP BY cnpj_programadora"""
