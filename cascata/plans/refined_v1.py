"""Media lake, compact v1 star: dimensions keep arrays, keys are hashed.

Every v1 key is the 64-bit integer of the first 15 hex digits of the MD5 of
the natural key written as a one-element JSON array (``["1999"]``,
``["some name"]``, ``[null]``).  Hashed keys depend only on the value, so
each dimension and the fact are computed independently — the fact derives
its foreign keys from its own columns without joining any dimension — and a
rerun gives the same ids whatever the partitioning.

Array attributes (occupations, genres, countries) are gathered from distinct
(key, element) pairs, so a very common name or title only ever holds its
distinct elements, not all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cascata.functions.dates import partial_date_parts
from cascata.functions.text import recode_expr
from cascata.operators.keys import assert_unique, assign_dense_ids, md5_key
from cascata.plans.lake import trusted_details_table, trusted_local_table
from cascata.plans.refined import API_GENDERS, LOCAL_GENDERS
from cascata.session import fresh_folder
from cascata.sources.sinks import register_tables, write_warehouse

V1_TABLES = ["v1_date_dimension", "v1_people_dimension", "v1_media_dimension", "v1_media_fact"]


def _ymd(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd")


def _api_people(details: DataFrame) -> DataFrame:
    """One row per API cast or crew element with the person's attributes."""
    cast = details.select(F.explode(F.coalesce("credits.cast", F.array())).alias("p")).select(
        F.col("p.id").alias("tmdb_id"), F.col("p.name").alias("raw_name"), F.col("p.gender").alias("g"),
        F.col("p.popularity").alias("popularity"), F.lit("actor").alias("occupation"),
    )
    crew = details.select(F.explode(F.coalesce("credits.crew", F.array())).alias("p")).select(
        F.col("p.id").alias("tmdb_id"), F.col("p.name").alias("raw_name"), F.col("p.gender").alias("g"),
        F.col("p.popularity").alias("popularity"), F.lower(F.col("p.job")).alias("occupation"),
    )
    return cast.unionByName(crew).select(
        F.lower("raw_name").alias("name"),
        F.lit(0).alias("tier"),
        "tmdb_id",
        recode_expr(F.col("g"), API_GENDERS).alias("gender"),
        F.lit(None).cast("int").alias("birth_year"),
        F.lit(None).cast("int").alias("death_year"),
        "popularity",
        "occupation",
    )


def v1_date_dimension(trusted_local: DataFrame, details: DataFrame) -> DataFrame:
    """Every date value of both sources, full or year-only, plus one NULL member if any is missing."""
    texts = (
        trusted_local.select(_ymd("ingestion_date").alias("v"))
        .unionByName(trusted_local.select(F.col("release_year").cast("string").alias("v")))
        .unionByName(trusted_local.select(F.col("end_year").cast("string").alias("v")))
        .unionByName(details.select(_ymd("ingestion_date").alias("v")))
        .unionByName(details.select(_ymd("release_date").alias("v")))
        .unionByName(details.select(_ymd("end_date").alias("v")))
    )
    values = texts.select(F.nullif("v", F.lit("")).alias("complete_date")).distinct()
    parts = partial_date_parts(values, "complete_date")
    return parts.select(
        md5_key("complete_date").alias("id"), "complete_date", "decade", "year", "month", "quarter", "week", "day"
    )


def v1_people_dimension(trusted_local: DataFrame, details: DataFrame) -> DataFrame:
    """One row per lower-cased person name with attributes (API first) and occupations."""
    local = trusted_local.select(
        F.lower("artist_name").alias("name"),
        F.lit(1).alias("tier"),
        F.lit(None).cast("bigint").alias("tmdb_id"),
        recode_expr(F.col("artist_genre"), LOCAL_GENDERS).alias("gender"),
        "birth_year",
        "death_year",
        F.lit(None).cast("double").alias("popularity"),
        F.col("occupation").alias("occupations"),
    )
    api = _api_people(details)
    people = local.drop("occupations").unionByName(api.drop("occupation")).filter(F.col("name").isNotNull())

    def pick(c: str) -> Column:
        return F.min(F.when(F.col(c).isNotNull(), F.struct(F.col("tier").alias("t"), F.col(c).alias("v"))))["v"].alias(c)

    attrs = people.groupBy("name").agg(*[pick(c) for c in ["tmdb_id", "gender", "birth_year", "death_year", "popularity"]])
    local_occ = local.select("name", F.explode("occupations").alias("o")).select(
        "name", F.translate("o", "_", " ").alias("occupation")
    )
    occ = (
        local_occ.unionByName(api.select("name", "occupation"))
        .filter(F.col("name").isNotNull() & F.col("occupation").isNotNull())
        .distinct()
        .groupBy("name")
        .agg(F.array_sort(F.collect_list("occupation")).alias("occupation"))
    )
    joined = attrs.join(occ, "name", "left")
    return joined.select(
        md5_key("name").alias("id"),
        "tmdb_id",
        "name",
        "gender",
        "birth_year",
        "death_year",
        F.coalesce("occupation", F.array().cast("array<string>")).alias("occupation"),
        "popularity",
    )


def media_identity_expr(imdb_id: Column, kind: Column, tmdb_id: Column) -> Column:
    """The IMDb id when present, else ``type:api_id``."""
    return F.when(F.coalesce(imdb_id, F.lit("")) != F.lit(""), imdb_id).otherwise(
        F.concat_ws(":", kind, tmdb_id.cast("string"))
    )


def _titles(trusted_local: DataFrame, details: DataFrame) -> DataFrame:
    local = trusted_local.select(
        F.col("id").alias("identity"), F.lit(1).alias("tier"), F.lit(None).cast("bigint").alias("tmdb_id"),
        F.col("id").alias("imdb_id"), F.col("kind").alias("type"), "title", "genre",
        F.lit(None).cast("array<string>").alias("origin_country"),
    ).filter(F.coalesce("identity", F.lit("")) != F.lit(""))
    api = details.select(
        media_identity_expr(F.col("imdb_id"), F.col("kind"), F.col("id")).alias("identity"),
        F.lit(0).alias("tier"), F.col("id").alias("tmdb_id"), "imdb_id", F.col("kind").alias("type"), "title",
        F.col("genres").alias("genre"), "origin_country",
    )
    return local.unionByName(api)


def v1_media_dimension(trusted_local: DataFrame, details: DataFrame) -> DataFrame:
    """One row per title identity with genre and country arrays; API values first."""
    titles = _titles(trusted_local, details)

    def pick(c: str) -> Column:
        return F.min(F.when(F.col(c).isNotNull(), F.struct(F.col("tier").alias("t"), F.col(c).alias("v"))))["v"].alias(c)

    attrs = titles.groupBy("identity").agg(*[pick(c) for c in ["tmdb_id", "imdb_id", "type", "title"]])
    genres = (
        titles.select("identity", F.explode("genre").alias("g")).filter(F.col("g").isNotNull()).distinct()
        .groupBy("identity").agg(F.array_sort(F.collect_list("g")).alias("genres"))
    )
    countries = (
        titles.select("identity", F.explode(F.transform("origin_country", F.upper)).alias("c"))
        .filter(F.col("c").isNotNull()).distinct().groupBy("identity").agg(F.array_sort(F.collect_list("c")).alias("origin_country"))
    )
    joined = attrs.join(genres, "identity", "left").join(countries, "identity", "left")
    empty = F.array().cast("array<string>")
    return joined.select(
        md5_key("identity").alias("id"), "identity", "tmdb_id", "imdb_id", "type", "title",
        F.coalesce("origin_country", empty).alias("origin_country"), F.coalesce("genres", empty).alias("genres"),
    )


def v1_media_fact(trusted_local: DataFrame, details: DataFrame) -> DataFrame:
    """One row per credit of either source with hashed keys to the v1 dimensions.

    Local credits keep their source row (repeats included); API credits are
    the cast and crew elements of each record.  Rows can repeat, so the
    fact's own id is a dense row number rather than a hash.
    """
    local = trusted_local.select(
        F.lit("local").alias("source"),
        md5_key(F.col("id")).alias("media_id"),
        F.when(F.col("artist_name").isNotNull(), md5_key(F.lower("artist_name"))).alias("people_id"),
        md5_key(F.col("release_year").cast("string")).alias("release_date_id"),
        md5_key(F.col("end_year").cast("string")).alias("end_date_id"),
        md5_key(_ymd("ingestion_date")).alias("ingestion_date_id"),
        F.translate(F.array_join("occupation", ","), "_", " ").alias("occupation"),
        "character",
        "minute_duration",
        F.col("vote_average").cast("double").alias("vote_average"),
        "vote_count",
        F.lit(None).cast("bigint").alias("budget"),
        F.lit(None).cast("bigint").alias("revenue"),
        F.lit(None).cast("double").alias("popularity"),
    )
    person = "struct<name:string,occupation:string,character:string>"
    members = F.concat(
        F.transform(
            F.coalesce("credits.cast", F.array()),
            lambda p: F.struct(p["name"].alias("name"), F.lit("actor").alias("occupation"), p["character"].alias("character")).cast(person),
        ),
        F.transform(
            F.coalesce("credits.crew", F.array()),
            lambda p: F.struct(p["name"].alias("name"), F.lower(p["job"]).alias("occupation"), p["credit_id"].alias("character")).cast(person),
        ),
    )
    api = details.select(
        media_identity_expr(F.col("imdb_id"), F.col("kind"), F.col("id")).alias("identity"),
        _ymd("release_date").alias("rd"), _ymd("end_date").alias("ed"), _ymd("ingestion_date").alias("igd"),
        "runtime", "vote_average", "vote_count", "budget", "revenue", "popularity",
        F.explode(members).alias("m"),
    ).select(
        F.lit("api").alias("source"),
        md5_key("identity").alias("media_id"),
        F.when(F.col("m.name").isNotNull(), md5_key(F.lower("m.name"))).alias("people_id"),
        md5_key("rd").alias("release_date_id"),
        md5_key("ed").alias("end_date_id"),
        md5_key("igd").alias("ingestion_date_id"),
        F.col("m.occupation").alias("occupation"),
        F.col("m.character").alias("character"),
        F.col("runtime").alias("minute_duration"),
        "vote_average",
        "vote_count",
        "budget",
        "revenue",
        "popularity",
    )
    facts = local.unionByName(api)
    order = ["source", "media_id", "people_id", "release_date_id", "occupation", "character", "ingestion_date_id"]
    numbered = assign_dense_ids(facts, order + [c for c in facts.columns if c not in order], out="id")
    return numbered.select("id", *facts.columns)


COMPACT_DATABASE = "media_star_compact"


def build_v1(spark: SparkSession, root: str, out: str, register: bool = True) -> dict[str, str]:
    """Write the compact date, people and media dimensions, then the credit fact."""
    trusted_local = trusted_local_table(spark, root)
    details = trusted_details_table(spark, root)
    dims = {
        "v1_date_dimension": v1_date_dimension(trusted_local, details),
        "v1_people_dimension": v1_people_dimension(trusted_local, details),
        "v1_media_dimension": v1_media_dimension(trusted_local, details),
    }
    paths = write_warehouse(dims, out)
    for name in dims:
        assert_unique(spark.read.parquet(paths[name]), ["id"], name)
    paths.update(write_warehouse({"v1_media_fact": v1_media_fact(trusted_local, details)}, out))
    if register:
        register_tables(spark, paths, database=COMPACT_DATABASE)
    return paths


# ---------------------------------------------------------------------------
# Runners over a table root
# ---------------------------------------------------------------------------


def v1_date_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    return v1_date_dimension(trusted_local_table(spark, root), trusted_details_table(spark, root))


def v1_people_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    return v1_people_dimension(trusted_local_table(spark, root), trusted_details_table(spark, root))


def v1_media_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    return v1_media_dimension(trusted_local_table(spark, root), trusted_details_table(spark, root))


def v1_media_fact_job(spark: SparkSession, root: str) -> DataFrame:
    return v1_media_fact(trusted_local_table(spark, root), trusted_details_table(spark, root))


def refined_v1_build_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build and register the v1 tables; one row per table with its row count."""
    paths = build_v1(spark, root, out or fresh_folder(spark, "star_v1"))
    frames = [
        spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in V1_TABLES
    ]
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same dimensions over views named like the raw tables
# ---------------------------------------------------------------------------


def _sql_sources() -> str:
    from cascata.plans.lake import TRUSTED_LOCAL_SQL, sql_records

    return f"t AS ({TRUSTED_LOCAL_SQL}),\nd AS ({sql_records('api_detail_files')})"


def _sql_key(col: str) -> str:
    return f"('0x' || substr(md5(to_json([{col}])), 1, 15))::BIGINT"


V1_DATE_DIMENSION_SQL = f"""
WITH {_sql_sources()},
v AS (
  SELECT DISTINCT nullif(x, '') AS complete_date FROM (
    SELECT strftime(ingestion_date, '%Y-%m-%d') AS x FROM t
    UNION ALL SELECT CAST(release_year AS VARCHAR) FROM t
    UNION ALL SELECT CAST(end_year AS VARCHAR) FROM t
    UNION ALL SELECT strftime(ingestion_date, '%Y-%m-%d') FROM d
    UNION ALL SELECT strftime(try_strptime(coalesce(nullif(r.release_date, ''), nullif(r.first_air_date, '')), '%Y-%m-%d'), '%Y-%m-%d') FROM d
    UNION ALL SELECT strftime(try_strptime(nullif(r.last_air_date, ''), '%Y-%m-%d'), '%Y-%m-%d') FROM d)),
p AS (
  SELECT complete_date,
         CASE WHEN regexp_full_match(complete_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime(complete_date, '%Y-%m-%d')::DATE END AS full_date,
         CASE WHEN regexp_full_match(complete_date, '\\d{{4}}') THEN CAST(complete_date AS INTEGER) END AS year_only
  FROM v)
SELECT {_sql_key('complete_date')} AS id, complete_date,
       CAST(floor(coalesce(year(full_date), year_only) / 10) * 10 AS INTEGER) AS decade,
       CAST(coalesce(year(full_date), year_only) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
       CAST(quarter(full_date) AS INTEGER) AS quarter, CAST(weekofyear(full_date) AS INTEGER) AS week,
       CAST(day(full_date) AS INTEGER) AS day
FROM p"""

V1_PEOPLE_DIMENSION_SQL = f"""
WITH {_sql_sources()},
ap AS (
  SELECT lower(p.name) AS name, 0 AS tier, p.id AS tmdb_id,
         CASE p.gender WHEN 1 THEN 'female' WHEN 2 THEN 'male' WHEN 3 THEN 'non-binary' END AS gender,
         NULL::INTEGER AS birth_year, NULL::INTEGER AS death_year, p.popularity AS popularity, 'actor' AS occupation
  FROM (SELECT unnest(r.credits."cast") AS p FROM d)
  UNION ALL
  SELECT lower(p.name), 0, p.id, CASE p.gender WHEN 1 THEN 'female' WHEN 2 THEN 'male' WHEN 3 THEN 'non-binary' END,
         NULL, NULL, p.popularity, lower(p.job)
  FROM (SELECT unnest(r.credits.crew) AS p FROM d)),
lp AS (
  SELECT lower(artist_name) AS name, 1 AS tier, NULL::BIGINT AS tmdb_id,
         CASE artist_genre WHEN 'M' THEN 'male' WHEN 'F' THEN 'female' END AS gender,
         birth_year, death_year, NULL::DOUBLE AS popularity, occupation AS occs
  FROM t),
people AS (
  SELECT name, tier, tmdb_id, gender, birth_year, death_year, popularity FROM ap
  UNION ALL SELECT name, tier, tmdb_id, gender, birth_year, death_year, popularity FROM lp),
attrs AS (
  SELECT name,
         coalesce(min(tmdb_id) FILTER (WHERE tier = 0), min(tmdb_id) FILTER (WHERE tier = 1)) AS tmdb_id,
         coalesce(min(gender) FILTER (WHERE tier = 0), min(gender) FILTER (WHERE tier = 1)) AS gender,
         coalesce(min(birth_year) FILTER (WHERE tier = 0), min(birth_year) FILTER (WHERE tier = 1)) AS birth_year,
         coalesce(min(death_year) FILTER (WHERE tier = 0), min(death_year) FILTER (WHERE tier = 1)) AS death_year,
         coalesce(min(popularity) FILTER (WHERE tier = 0), min(popularity) FILTER (WHERE tier = 1)) AS popularity
  FROM people WHERE name IS NOT NULL GROUP BY name),
occ AS (
  SELECT name, list_sort(list(DISTINCT o)) AS occupation FROM (
    SELECT name, replace(unnest(occs), '_', ' ') AS o FROM lp
    UNION ALL SELECT name, occupation FROM ap)
  WHERE name IS NOT NULL AND o IS NOT NULL GROUP BY name)
SELECT {_sql_key('name')} AS id, tmdb_id, name, gender, birth_year, death_year,
       coalesce(occupation, []::VARCHAR[]) AS occupation, popularity
FROM attrs LEFT JOIN occ USING (name)"""

V1_MEDIA_DIMENSION_SQL = f"""
WITH {_sql_sources()},
titles AS (
  SELECT id AS identity, 1 AS tier, NULL::BIGINT AS tmdb_id, id AS imdb_id, kind AS type, title, genre,
         NULL::VARCHAR[] AS origin_country
  FROM t WHERE coalesce(id, '') <> ''
  UNION ALL
  SELECT CASE WHEN coalesce(r.imdb_id, '') <> '' THEN r.imdb_id ELSE kind || ':' || r.id END, 0, r.id, r.imdb_id, kind,
         coalesce(r.title, r.name), list_transform(r.genres, lambda g: g.name), r.origin_country
  FROM d),
attrs AS (
  SELECT identity,
         coalesce(min(tmdb_id) FILTER (WHERE tier = 0), min(tmdb_id) FILTER (WHERE tier = 1)) AS tmdb_id,
         coalesce(min(imdb_id) FILTER (WHERE tier = 0), min(imdb_id) FILTER (WHERE tier = 1)) AS imdb_id,
         coalesce(min(type) FILTER (WHERE tier = 0), min(type) FILTER (WHERE tier = 1)) AS type,
         coalesce(min(title) FILTER (WHERE tier = 0), min(title) FILTER (WHERE tier = 1)) AS title
  FROM titles GROUP BY identity),
g AS (SELECT identity, list_sort(list(DISTINCT x)) AS genres
      FROM (SELECT identity, unnest(genre) AS x FROM titles) WHERE x IS NOT NULL GROUP BY identity),
c AS (SELECT identity, list_sort(list(DISTINCT upper(x))) AS origin_country
      FROM (SELECT identity, unnest(origin_country) AS x FROM titles) WHERE x IS NOT NULL GROUP BY identity)
SELECT {_sql_key('identity')} AS id, identity, tmdb_id, imdb_id, type, title,
       coalesce(origin_country, []::VARCHAR[]) AS origin_country, coalesce(genres, []::VARCHAR[]) AS genres
FROM attrs LEFT JOIN g USING (identity) LEFT JOIN c USING (identity)"""
