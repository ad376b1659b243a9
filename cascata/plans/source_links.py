"""Links between the local source and the API, so that one person or series is not counted twice.

Films carry a common id in both sources, people and series do not.  People are linked through the
films that they share, series through their title and first year.  Names are compared in lower case
and without outer spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cascata.functions.nested import flatten_credits
from cascata.functions.text import without_accents
from cascata.plans.lake import (
    API_TITLES_CURRENT_SQL,
    TRUSTED_LOCAL_SQL,
    current_titles,
    latest_per_title,
    merge_current_titles,
    sql_records,
    trusted_details_table,
    trusted_local_table,
)
from cascata.sources.files import load_table


def compared(name: Column | str) -> Column:
    """The form in which names are compared; NULL for an empty one."""
    return F.nullif(F.trim(F.lower(name)), F.lit(""))


def people_source_links(trusted_local: DataFrame, trusted_details: DataFrame) -> DataFrame:
    """API person ids of local artists: credited under the same name on the same film.

    Both sides are reduced to distinct (film, name) credits first, so repeated lines, files that
    landed again and several roles in one film neither add links nor rows to the join.
    """
    local = trusted_local.select(F.col("id").alias("imdb_id"), compared("artist_name").alias("person_name"))
    films = trusted_details.filter((F.col("kind") == "movie") & (F.col("imdb_id") != ""))
    api = flatten_credits(films, keep=["imdb_id"]).select(
        "imdb_id", compared("person_name").alias("person_name"), "person_tmdb_id"
    )
    shared = local.dropna().distinct().join(api.dropna().distinct(), ["imdb_id", "person_name"])
    links = shared.groupBy("person_name", "person_tmdb_id").agg(F.count(F.lit(1)).alias("shared_films"))
    people = F.count(F.lit(1)).over(Window.partitionBy("person_name"))
    return links.withColumn("ambiguous", people > 1)


def series_source_links(trusted_local: DataFrame, titles: DataFrame) -> DataFrame:
    """The local id of each API series, if exactly one local series has its title and first year.

    Local ids are counted per title and year before the join, so a frequent title adds no rows.
    """
    local = trusted_local.filter((F.col("kind") == "series") & F.col("id").isNotNull())
    named = local.select(
        "id", F.explode(F.array(compared("title"), compared("original_title"))).alias("name"), F.col("release_year").alias("year")
    )
    known = named.dropna().groupBy("name", "year").agg(F.count_distinct("id").alias("found"), F.min("id").alias("local_id"))
    series = titles.filter(F.col("kind") == "series").select(
        F.col("id").alias("tmdb_id"), "title", "release_date", compared("title").alias("name"), F.year("release_date").alias("year")
    )
    return series.join(known, ["name", "year"], "left").select(
        "tmdb_id",
        "title",
        "release_date",
        F.coalesce("found", F.lit(0).cast("bigint")).alias("candidates"),
        F.when(F.col("found") == 1, F.col("local_id")).alias("imdb_id"),
    )


def _shortened(name: Column) -> Column:
    """Hashes of the name and of every text that lacks one of its letters."""
    size = F.length(name)
    shorter = F.transform(
        F.sequence(F.lit(1), size), lambda i: F.xxhash64(F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, size)))
    )
    return F.array_distinct(F.concat(F.array(F.xxhash64(name)), shorter))


def _swapped(first: Column, second: Column) -> Column:
    """Whether swapping two neighbouring characters of one name gives the other."""
    size = F.length(second)

    def swap(i: Column) -> Column:
        pair = (F.substring(second, i + 1, F.lit(1)), F.substring(second, i, F.lit(1)))
        return first == F.concat(F.substring(second, F.lit(1), i - 1), *pair, F.substring(second, i + 2, size))

    return (F.length(first) == size) & (size > 1) & F.exists(F.sequence(F.lit(1), F.greatest(size - 1, F.lit(1))), swap)


def people_fuzzy_links(trusted_local: DataFrame, trusted_details: DataFrame) -> DataFrame:
    """API people for local artists without a namesake there, up to accents, spaces and one typo.

    Two names that are one typo apart become equal once each loses at most one letter.  So names meet
    in a join on the hashes of their shortened forms, without comparing all pairs, and only names
    that meet are compared exactly.  A frequent first name does not crowd any key.
    """
    local = trusted_local.select(compared("artist_name").alias("local_name")).dropna().distinct()
    people = flatten_credits(trusted_details).select(compared("person_name").alias("api_name"), "person_tmdb_id")
    people = people.dropna().distinct()
    unknown = local.join(people, local["local_name"] == people["api_name"], "left_anti")

    def plain(name: str) -> Column:
        return F.regexp_replace(without_accents(F.col(name)), " +", " ")

    ours = unknown.withColumn("ours", plain("local_name"))
    theirs = people.withColumn("theirs", plain("api_name"))
    met = (
        ours.select("ours", F.explode(_shortened(F.col("ours"))).alias("form")).distinct()
        .join(theirs.select("theirs", F.explode(_shortened(F.col("theirs"))).alias("form")).distinct(), "form")
        .select("ours", "theirs").distinct()
    )
    same = F.col("ours") == F.col("theirs")
    near = (F.levenshtein("ours", "theirs") <= 1) | _swapped(F.col("ours"), F.col("theirs"))
    linked = met.filter(same | near).withColumn("typos", F.when(same, 0).otherwise(1))
    return linked.join(ours, "ours").join(theirs, "theirs").select("local_name", "api_name", "person_tmdb_id", "typos")


def title_source_conflicts(trusted_local: DataFrame, films: DataFrame) -> DataFrame:
    """Fields in which a linked film has an API value that no local line of it has.

    ``films`` has id, imdb_id, title, release_date and runtime.  Local lines are reduced to the
    distinct values of each film and field before the join.
    """

    def fields(titles: list[str], year: Column, minutes: str) -> Column:
        pairs = [("title", compared(t)) for t in titles]
        pairs += [("release_year", year.cast("string")), ("minute_duration", F.col(minutes).cast("string"))]
        return F.inline(F.array(*[F.struct(F.lit(name).alias("field"), value.alias("value")) for name, value in pairs]))

    lines = trusted_local.filter((F.col("kind") == "movie") & F.col("id").isNotNull())
    local = lines.select(F.col("id").alias("imdb_id"), fields(["title", "original_title"], F.col("release_year"), "minute_duration"))
    known = local.dropna().groupBy("imdb_id", "field").agg(F.array_sort(F.collect_set("value")).alias("local_values"))
    api = films.filter("imdb_id <> ''").select(
        F.col("id").alias("tmdb_id"), "imdb_id", fields(["title"], F.year("release_date"), "runtime")
    )
    conflict = ~F.array_contains("local_values", F.col("api_value"))
    return api.dropna(subset=["value"]).withColumnRenamed("value", "api_value").join(known, ["imdb_id", "field"]).filter(conflict).select(
        "tmdb_id", "imdb_id", "field", "api_value", "local_values"
    )


def people_fuzzy_links_job(spark: SparkSession, root: str) -> DataFrame:
    return people_fuzzy_links(trusted_local_table(spark, root), trusted_details_table(spark, root))


def title_source_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    details = trusted_details_table(spark, root).filter(F.col("kind") == "movie").withColumn("r", F.struct("id"))
    record = F.struct("imdb_id", "title", "release_date", "runtime")
    films = latest_per_title(details, record).select("id", "latest.*")
    return title_source_conflicts(trusted_local_table(spark, root), films)


def people_source_links_job(spark: SparkSession, root: str) -> DataFrame:
    return people_source_links(trusted_local_table(spark, root), trusted_details_table(spark, root))


def series_source_links_job(spark: SparkSession, root: str) -> DataFrame:
    titles = merge_current_titles(None, current_titles(load_table(spark, root, "api_detail_files")))
    return series_source_links(trusted_local_table(spark, root), titles)


PEOPLE_SOURCE_LINKS_SQL = f"""
WITH d AS (SELECT r.imdb_id AS film, r.credits AS credits FROM ({sql_records('api_detail_files')})
           WHERE kind = 'movie' AND r.imdb_id <> ''),
a AS (SELECT film, p.id AS person, nullif(trim(lower(p.name), ' '), '') AS name FROM (SELECT film, unnest(credits."cast") AS p FROM d)
      UNION SELECT film, p.id, nullif(trim(lower(p.name), ' '), '') FROM (SELECT film, unnest(credits.crew) AS p FROM d)),
l AS (SELECT DISTINCT id AS film, nullif(trim(lower(artist_name), ' '), '') AS name FROM ({TRUSTED_LOCAL_SQL}))
SELECT name AS person_name, person AS person_tmdb_id, count(DISTINCT film) AS shared_films,
       count(*) OVER (PARTITION BY name) > 1 AS ambiguous
FROM l JOIN a USING (film, name) WHERE person IS NOT NULL GROUP BY name, person"""

SERIES_SOURCE_LINKS_SQL = f"""
WITH s AS (SELECT * FROM ({API_TITLES_CURRENT_SQL}) WHERE kind = 'series'),
l AS (SELECT * FROM ({TRUSTED_LOCAL_SQL}) WHERE kind = 'series' AND id IS NOT NULL)
SELECT s.id AS tmdb_id, s.title, s.release_date, count(DISTINCT l.id) AS candidates,
       CASE WHEN count(DISTINCT l.id) = 1 THEN min(l.id) END AS imdb_id
FROM s LEFT JOIN l ON year(s.release_date) = l.release_year AND trim(lower(s.title), ' ') <> ''
  AND (trim(lower(s.title), ' ') = trim(lower(l.title), ' ') OR trim(lower(s.title), ' ') = trim(lower(l.original_title), ' '))
GROUP BY s.id, s.title, s.release_date"""


PEOPLE_FUZZY_LINKS_SQL = f"""
WITH d AS (SELECT r.credits AS credits FROM ({sql_records('api_detail_files')})),
a AS (SELECT p.id AS person, nullif(trim(lower(p.name), ' '), '') AS name FROM (SELECT unnest(credits."cast") AS p FROM d)
      UNION SELECT p.id, nullif(trim(lower(p.name), ' '), '') FROM (SELECT unnest(credits.crew) AS p FROM d)),
p AS (SELECT *, regexp_replace(strip_accents(name), ' +', ' ', 'g') AS plain FROM a WHERE person IS NOT NULL AND name IS NOT NULL),
l AS (SELECT DISTINCT nullif(trim(lower(artist_name), ' '), '') AS name FROM ({TRUSTED_LOCAL_SQL})),
u AS (SELECT name, regexp_replace(strip_accents(name), ' +', ' ', 'g') AS plain FROM l
      WHERE name IS NOT NULL AND name NOT IN (SELECT name FROM p))
SELECT u.name AS local_name, p.name AS api_name, person AS person_tmdb_id, CASE WHEN u.plain = p.plain THEN 0 ELSE 1 END AS typos
FROM u JOIN p ON abs(length(u.plain) - length(p.plain)) <= 1 AND damerau_levenshtein(u.plain, p.plain) <= 1"""

TITLE_SOURCE_CONFLICTS_SQL = f"""
WITH f AS (SELECT r.id AS tmdb_id, r.imdb_id AS imdb_id, coalesce(r.title, r.name) AS title, r.runtime AS runtime,
                  try_strptime(coalesce(nullif(r.release_date, ''), nullif(r.first_air_date, '')), '%Y-%m-%d')::DATE AS day
           FROM ({sql_records('api_detail_files')}) WHERE kind = 'movie'
           QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY landed_at DESC, file_path DESC, pos DESC) = 1),
a AS (SELECT tmdb_id, imdb_id, 'title' AS field, nullif(trim(lower(title), ' '), '') AS api_value FROM f
      UNION ALL SELECT tmdb_id, imdb_id, 'release_year', year(day)::VARCHAR FROM f
      UNION ALL SELECT tmdb_id, imdb_id, 'minute_duration', runtime::VARCHAR FROM f),
t AS (SELECT * FROM ({TRUSTED_LOCAL_SQL}) WHERE kind = 'movie'),
l AS (SELECT id, 'title' AS field, nullif(trim(lower(title), ' '), '') AS v FROM t
      UNION SELECT id, 'title', nullif(trim(lower(original_title), ' '), '') FROM t
      UNION SELECT id, 'release_year', release_year::VARCHAR FROM t
      UNION SELECT id, 'minute_duration', minute_duration::VARCHAR FROM t),
k AS (SELECT id, field, list(v ORDER BY v) AS local_values FROM l WHERE v IS NOT NULL GROUP BY ALL)
SELECT tmdb_id, imdb_id, a.field, api_value, local_values
FROM a JOIN k ON a.imdb_id = k.id AND a.field = k.field
WHERE imdb_id <> '' AND api_value IS NOT NULL AND NOT list_contains(local_values, api_value)"""
