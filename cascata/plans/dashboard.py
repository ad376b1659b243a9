"""Dashboard questions over the refined star.

The fact table repeats title measures on every credit × genre × country ×
person row, so every title-level figure is first reduced to one row per
title (``media_id``) before it is counted or averaged.  Title measures come
from the title's latest API row (largest ingestion date, then smallest
unified id), read from the stored unified table the star was built from.

Distinct counts per group are exact (a distinct of (group, title) pairs
followed by a count, so only one row per pair crosses the shuffle) except in
the ``*_approx`` queries, which merge mergeable HLL sketches per group and
never hold a group's members in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cascata.operators.relational import bounded_broadcast, enrich_geography
from cascata.plans.refined import Star, star_sql, star_for
from cascata.sources.files import load_table

# Occupations that make a credit part of the cast.
CAST_OCCUPATIONS = ["actor", "actress", "voice actor"]

# HLL sketch precision: 2^14 buckets, about 0.8% standard error (a 5% miss
# is a six-sigma event), a few kilobytes per group.
HLL_LG_CONFIG_K = 14


class StarTables:
    """The star's tables, read once per query."""

    def __init__(self, spark: SparkSession, star: Star):
        self.fact = star.table(spark, "fact_media_evaluation")
        self.genre = star.table(spark, "dim_genre")
        self.country = star.table(spark, "dim_country")
        self.occupation = star.table(spark, "dim_occupation")
        self.media = star.table(spark, "dim_media")
        self.people = star.table(spark, "dim_people")
        self.date = star.table(spark, "dim_date")
        self.unified = star.table(spark, "unified_credits")
        self.media_nodes = star.table(spark, "media_nodes")

    def fact_with(self, *names: str) -> DataFrame:
        """Fact rows with natural values of the requested small dimensions attached."""
        out = self.fact
        if "genre" in names:
            g = bounded_broadcast(self.genre.select(F.col("id").alias("genre_id"), "genre"))
            out = out.join(g, "genre_id", "left")
        if "country" in names:
            c = bounded_broadcast(self.country.select(F.col("id").alias("origin_country"), F.col("origin_country").alias("country_code")))
            out = out.join(c, "origin_country", "left")
        if "occupation" in names:
            o = bounded_broadcast(self.occupation.select(F.col("id").alias("occupation_id"), "occupation"))
            out = out.join(o, "occupation_id", "left")
        if "release_year" in names:
            d = bounded_broadcast(self.date.select(F.col("id").alias("release_date"), F.col("year").alias("release_year")))
            out = out.join(d, "release_date", "left")
        return out

    def title_measures(self) -> DataFrame:
        """Per title: popularity, budget and revenue of its latest API row."""
        api_rows = self.unified.filter(F.col("tmdb_id").isNotNull())
        recency = F.struct(F.col("ingestion_date"), (-F.col("id")).alias("neg_id"))
        # A title may have several nodes, so the latest row is first found per node, then per title.
        per_node = api_rows.groupBy("node").agg(
            F.max_by(F.struct("popularity", "budget", "revenue"), recency).alias("m"), F.max(recency).alias("recency")
        )
        latest = per_node.join(self.media_nodes, "node").groupBy("media_id").agg(F.max_by("m", "recency").alias("m"))
        return latest.select("media_id", "m.popularity", "m.budget", "m.revenue")

    def title_release_year(self) -> DataFrame:
        """Per title: the smallest release year among its fact rows (titles without one omitted)."""
        rows = self.fact_with("release_year")
        return rows.filter(F.col("release_year").isNotNull()).groupBy("media_id").agg(
            F.min("release_year").alias("release_year")
        )


def _title_countries(t: StarTables) -> DataFrame:
    return t.fact_with("country").filter(F.col("country_code").isNotNull()).select("media_id", "country_code").distinct()


def popularity_by_country(t: StarTables, countries: DataFrame) -> DataFrame:
    """Mean title popularity per origin country, each title counted once."""
    pairs = _title_countries(t).join(t.title_measures().select("media_id", "popularity"), "media_id", "left")
    per_country = pairs.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("titles"), F.avg("popularity").alias("mean_popularity")
    )
    named = enrich_geography(per_country, countries, "country_code")
    return named.select(
        F.col("country_code").alias("origin_country"), "country_name", "region", "titles", "mean_popularity"
    )


def titles_by_country(t: StarTables, countries: DataFrame) -> DataFrame:
    """Distinct titles per origin country, with the country's name."""
    per_country = _title_countries(t).groupBy("country_code").agg(F.count(F.lit(1)).alias("titles"))
    named = enrich_geography(per_country, countries, "country_code")
    return named.select(F.col("country_code").alias("origin_country"), "country_name", "titles")


def titles_by_country_approx(t: StarTables) -> DataFrame:
    """Estimated distinct titles per origin country from mergeable HLL sketches."""
    rows = t.fact_with("country").filter(F.col("country_code").isNotNull())
    est = rows.groupBy("country_code").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("media_id", HLL_LG_CONFIG_K)).alias("approx_titles")
    )
    return est.select(F.col("country_code").alias("origin_country"), F.col("approx_titles").cast("double"))


def production_by_region(t: StarTables, countries: DataFrame) -> DataFrame:
    """Distinct titles per (world region, release year); a title counts once per region."""
    regions = enrich_geography(_title_countries(t), countries, "country_code").select("media_id", "region").distinct()
    with_year = regions.join(t.title_release_year(), "media_id", "left")
    return with_year.groupBy("region", "release_year").agg(F.count_distinct("media_id").alias("titles"))


def _title_genres(t: StarTables) -> DataFrame:
    return t.fact_with("genre").filter(F.col("genre").isNotNull()).select("media_id", "genre").distinct()


def genre_distribution(t: StarTables) -> DataFrame:
    """Titles per genre and their share of all titles that have a genre."""
    pairs = _title_genres(t)
    per_genre = pairs.groupBy("genre").agg(F.count(F.lit(1)).alias("titles"))
    with_genre = pairs.select("media_id").distinct().agg(F.count(F.lit(1))).scalar()
    out = t.genre.select("genre").join(per_genre, "genre", "left")
    titles = F.coalesce("titles", F.lit(0).cast("bigint"))
    return out.select("genre", titles.alias("titles"), (titles / with_genre).alias("share"))


def occupation_distribution(t: StarTables) -> DataFrame:
    """People per occupation and their share of all people with an occupation."""
    pairs = t.fact_with("occupation").filter(
        F.col("occupation").isNotNull() & F.col("people_id").isNotNull()
    ).select("people_id", "occupation").distinct()
    per_occ = pairs.groupBy("occupation").agg(F.count(F.lit(1)).alias("people"))
    with_occ = pairs.select("people_id").distinct().agg(F.count(F.lit(1))).scalar()
    out = t.occupation.select("occupation").join(per_occ, "occupation", "left")
    people = F.coalesce("people", F.lit(0).cast("bigint"))
    return out.select("occupation", people.alias("people"), (people / with_occ).alias("share"))


def gender_split_by_role(t: StarTables) -> DataFrame:
    """Gender shares among distinct cast members and among distinct crew members."""
    rows = t.fact_with("occupation").filter(F.col("occupation").isNotNull() & F.col("people_id").isNotNull())
    role = F.when(F.col("occupation").isin(CAST_OCCUPATIONS), F.lit("cast")).otherwise(F.lit("crew"))
    pairs = rows.select(role.alias("role"), "people_id").distinct()
    gender = t.people.select(F.col("id").alias("people_id"), "people_gender")
    counted = pairs.join(gender, "people_id", "left").groupBy("role", "people_gender").agg(
        F.count(F.lit(1)).alias("people")
    )
    per_role = Window.partitionBy("role")
    return counted.withColumn("share", F.col("people") / F.sum("people").over(per_role))


def genre_mix_by_type(t: StarTables) -> DataFrame:
    """Genre proportions among films and among series (shares sum to 1 per type)."""
    types = t.media.select(F.col("id").alias("media_id"), "type")
    counted = _title_genres(t).join(types, "media_id", "left").groupBy("type", "genre").agg(
        F.count(F.lit(1)).alias("titles")
    )
    return counted.withColumn("share", F.col("titles") / F.sum("titles").over(Window.partitionBy("type")))


def _title_decades(t: StarTables) -> DataFrame:
    return t.title_release_year().select(
        "media_id", (F.floor(F.col("release_year") / F.lit(10)) * F.lit(10)).cast("int").alias("decade")
    )


def genre_heatmap(t: StarTables, top: int = 10) -> DataFrame:
    """Title count and mean popularity by release decade for the ``top`` largest genres."""
    pairs = _title_genres(t)
    sizes = pairs.groupBy("genre").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.orderBy(F.desc("n"), F.asc("genre")).limit(top).select("genre")
    kept = pairs.join(F.broadcast(largest), "genre")
    enriched = kept.join(_title_decades(t), "media_id", "left").join(
        t.title_measures().select("media_id", "popularity"), "media_id", "left"
    )
    return enriched.groupBy("genre", "decade").agg(
        F.count(F.lit(1)).alias("titles"), F.avg("popularity").alias("mean_popularity")
    )


def count_titles_with_genre(t: StarTables, genre: str = "animation") -> DataFrame:
    """Number of titles with at least one credit of ``genre`` (case ignored)."""
    wanted = genre.lower()
    rows = t.fact_with("genre").filter(F.col("genre") == F.lit(wanted))
    return rows.agg(F.lit(wanted).alias("genre"), F.count_distinct("media_id").alias("titles"))


def genre_cooccurrence_by_decade(t: StarTables, anchor: str = "animation") -> DataFrame:
    """Genres that most often accompany the anchor genre, ranked within each decade."""
    wanted = anchor.lower()
    pairs = _title_genres(t)
    anchored = pairs.filter(F.col("genre") == F.lit(wanted)).select("media_id")
    companions = pairs.filter(F.col("genre") != F.lit(wanted)).join(anchored, "media_id", "left_semi")
    counted = companions.join(_title_decades(t), "media_id", "left").groupBy("decade", "genre").agg(
        F.count(F.lit(1)).alias("titles")
    )
    rank = F.row_number().over(Window.partitionBy("decade").orderBy(F.desc("titles"), F.asc("genre")))
    return counted.withColumn("rank", rank.cast("int"))


def title_profitability(t: StarTables) -> DataFrame:
    """Profit and return on budget of every film with a known budget."""
    films = t.media.filter(F.col("type") == "movie").select(F.col("id").alias("media_id"), "title")
    measures = films.join(t.title_measures(), "media_id").filter(F.col("budget") > 0)
    known = F.coalesce(F.col("revenue"), F.lit(0)) != F.lit(0)
    profit = F.when(known, F.col("revenue") - F.col("budget"))
    return measures.select(
        "media_id",
        "title",
        "budget",
        "revenue",
        profit.alias("profit"),
        F.when(known, (F.col("revenue") - F.col("budget")) / F.col("budget")).alias("roi"),
        F.when(known, F.col("revenue") > F.col("budget")).alias("profitable"),
    )


def people_per_genre_approx(t: StarTables) -> DataFrame:
    """Estimated distinct people per genre from mergeable HLL sketches."""
    rows = t.fact_with("genre").filter(F.col("genre").isNotNull())
    est = rows.groupBy("genre").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("people_id", HLL_LG_CONFIG_K)).alias("approx_people")
    )
    out = t.genre.select("genre").join(est, "genre", "left")
    return out.select("genre", F.coalesce("approx_people", F.lit(0)).cast("double").alias("approx_people"))


def dashboard_dataset(t: StarTables, countries: DataFrame) -> DataFrame:
    """The star as one wide table: each fact row with what its ids stand for.

    Title measures repeat on every credit of a title, as in the fact.
    """
    dates = t.date.select(
        F.col("id").alias("release_date"), "complete_date", F.col("year").alias("release_year"), F.col("decade").alias("release_decade")
    )
    media = t.media.select(F.col("id").alias("media_id"), "title", "type")
    people = t.people.select(F.col("id").alias("people_id"), "people_name", "people_gender")
    rows = (
        t.fact_with("genre", "country", "occupation")
        .join(bounded_broadcast(dates), "release_date", "left")
        .join(bounded_broadcast(media), "media_id", "left")
        .join(bounded_broadcast(people), "people_id", "left")
    )
    return enrich_geography(rows, countries, "country_code").select(
        F.col("id").alias("fact_id"), "media_id", "title", "type", F.col("complete_date").alias("release_date"), "release_year",
        "release_decade", "genre", "country_code", "country_name", "region", "people_name", "people_gender", "occupation",
        "minute_duration", "vote_average", "vote_count", "budget", "revenue", "popularity",
    )


# ---------------------------------------------------------------------------
# Runners: build (or reuse) the star for ``root``, then ask the question
# ---------------------------------------------------------------------------


def _tables(spark: SparkSession, root: str) -> StarTables:
    return StarTables(spark, star_for(spark, root))


def popularity_by_country_job(spark: SparkSession, root: str) -> DataFrame:
    return popularity_by_country(_tables(spark, root), load_table(spark, root, "country_codes"))


def titles_by_country_job(spark: SparkSession, root: str) -> DataFrame:
    return titles_by_country(_tables(spark, root), load_table(spark, root, "country_codes"))


def production_by_region_job(spark: SparkSession, root: str) -> DataFrame:
    return production_by_region(_tables(spark, root), load_table(spark, root, "country_codes"))


def genre_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_distribution(_tables(spark, root))


def occupation_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return occupation_distribution(_tables(spark, root))


def gender_split_by_role_job(spark: SparkSession, root: str) -> DataFrame:
    return gender_split_by_role(_tables(spark, root))


def genre_mix_by_type_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_mix_by_type(_tables(spark, root))


def genre_heatmap_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_heatmap(_tables(spark, root))


def count_titles_with_genre_job(spark: SparkSession, root: str) -> DataFrame:
    return count_titles_with_genre(_tables(spark, root))


def genre_cooccurrence_by_decade_job(spark: SparkSession, root: str) -> DataFrame:
    return genre_cooccurrence_by_decade(_tables(spark, root))


def title_profitability_job(spark: SparkSession, root: str) -> DataFrame:
    return title_profitability(_tables(spark, root))


def titles_by_country_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return titles_by_country_approx(_tables(spark, root))


def dashboard_dataset_job(spark: SparkSession, root: str) -> DataFrame:
    return dashboard_dataset(_tables(spark, root), load_table(spark, root, "country_codes"))


def people_per_genre_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return people_per_genre_approx(_tables(spark, root))


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same answers, star built in SQL from the raw tables
# ---------------------------------------------------------------------------

POPULARITY_BY_COUNTRY_SQL = star_sql(
    """SELECT code AS origin_country, cc.country_name, cc.region, count(*) AS titles, avg(tm.popularity) AS mean_popularity
FROM fc LEFT JOIN tm USING (media_id) LEFT JOIN cc USING (code) GROUP BY code, cc.country_name, cc.region"""
)
TITLES_BY_COUNTRY_SQL = star_sql(
    """SELECT code AS origin_country, cc.country_name, count(*) AS titles
FROM fc LEFT JOIN cc USING (code) GROUP BY code, cc.country_name"""
)
# Exact counts that the approximate queries estimate.
EXACT_TITLES_BY_COUNTRY_SQL = star_sql(
    "SELECT code AS origin_country, CAST(count(*) AS DOUBLE) AS approx_titles FROM fc GROUP BY code"
)
PRODUCTION_BY_REGION_SQL = star_sql(
    """SELECT r.region, ty.release_year, count(DISTINCT r.media_id) AS titles
FROM (SELECT DISTINCT fc.media_id, cc.region FROM fc LEFT JOIN cc USING (code)) r LEFT JOIN ty USING (media_id)
GROUP BY r.region, ty.release_year"""
)
GENRE_DISTRIBUTION_SQL = star_sql(
    """SELECT g.genre, coalesce(n.titles, 0) AS titles, coalesce(n.titles, 0) / (SELECT count(DISTINCT media_id) FROM fg) AS share
FROM dim_genre g LEFT JOIN (SELECT genre, count(*) AS titles FROM fg GROUP BY genre) n USING (genre)"""
)
OCCUPATION_DISTRIBUTION_SQL = star_sql(
    """, fo AS (SELECT DISTINCT f.people_id, o.occupation FROM fact f JOIN dim_occupation o ON f.occupation_id = o.id
           WHERE f.people_id IS NOT NULL)
SELECT o.occupation, coalesce(n.people, 0) AS people, coalesce(n.people, 0) / (SELECT count(DISTINCT people_id) FROM fo) AS share
FROM dim_occupation o LEFT JOIN (SELECT occupation, count(*) AS people FROM fo GROUP BY occupation) n USING (occupation)"""
)
GENDER_SPLIT_BY_ROLE_SQL = star_sql(
    """, pr AS (SELECT DISTINCT CASE WHEN o.occupation IN ('actor', 'actress', 'voice actor') THEN 'cast' ELSE 'crew' END AS role, f.people_id
           FROM fact f JOIN dim_occupation o ON f.occupation_id = o.id WHERE f.people_id IS NOT NULL)
SELECT role, p.people_gender, count(*) AS people, count(*) / sum(count(*)) OVER (PARTITION BY role) AS share
FROM pr LEFT JOIN dim_people p ON p.id = pr.people_id GROUP BY role, p.people_gender"""
)
GENRE_MIX_BY_TYPE_SQL = star_sql(
    """SELECT m.type, fg.genre, count(*) AS titles, count(*) / sum(count(*)) OVER (PARTITION BY m.type) AS share
FROM fg LEFT JOIN dim_media m ON m.id = fg.media_id GROUP BY m.type, fg.genre"""
)
GENRE_HEATMAP_SQL = star_sql(
    """, top AS (SELECT genre FROM fg GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 10)
SELECT fg.genre, CAST(floor(ty.release_year / 10) * 10 AS INTEGER) AS decade, count(*) AS titles, avg(tm.popularity) AS mean_popularity
FROM fg JOIN top USING (genre) LEFT JOIN ty USING (media_id) LEFT JOIN tm USING (media_id)
GROUP BY fg.genre, decade"""
)
COUNT_TITLES_WITH_GENRE_SQL = star_sql(
    "SELECT 'animation' AS genre, count(DISTINCT media_id) AS titles FROM fg WHERE genre = 'animation'"
)
GENRE_COOCCURRENCE_BY_DECADE_SQL = star_sql(
    """, c AS (
  SELECT CAST(floor(ty.release_year / 10) * 10 AS INTEGER) AS decade, fg.genre, count(*) AS titles
  FROM fg LEFT JOIN ty USING (media_id)
  WHERE fg.genre <> 'animation' AND fg.media_id IN (SELECT media_id FROM fg WHERE genre = 'animation')
  GROUP BY decade, fg.genre)
SELECT decade, genre, titles, CAST(row_number() OVER (PARTITION BY decade ORDER BY titles DESC, genre) AS INTEGER) AS rank FROM c"""
)
TITLE_PROFITABILITY_SQL = star_sql(
    """SELECT m.id AS media_id, m.title, tm.budget, tm.revenue,
       CASE WHEN coalesce(tm.revenue, 0) <> 0 THEN tm.revenue - tm.budget END AS profit,
       CASE WHEN coalesce(tm.revenue, 0) <> 0 THEN (tm.revenue - tm.budget) / tm.budget END AS roi,
       CASE WHEN coalesce(tm.revenue, 0) <> 0 THEN tm.revenue > tm.budget END AS profitable
FROM dim_media m JOIN tm ON tm.media_id = m.id WHERE m.type = 'movie' AND tm.budget > 0"""
)
DASHBOARD_DATASET_SQL = star_sql(
    """SELECT f.id AS fact_id, f.media_id, m.title, m.type, d.complete_date AS release_date, d.year AS release_year,
       d.decade AS release_decade, g.genre, c.origin_country AS country_code, cc.country_name, cc.region, p.people_name,
       p.people_gender, o.occupation, f.minute_duration, f.vote_average, f.vote_count, f.budget, f.revenue, f.popularity
FROM fact f LEFT JOIN dim_media m ON m.id = f.media_id LEFT JOIN dim_date d ON d.id = f.release_date
LEFT JOIN dim_genre g ON g.id = f.genre_id LEFT JOIN dim_country c ON c.id = f.origin_country
LEFT JOIN cc ON cc.code = c.origin_country LEFT JOIN dim_people p ON p.id = f.people_id
LEFT JOIN dim_occupation o ON o.id = f.occupation_id"""
)
EXACT_PEOPLE_PER_GENRE_SQL = star_sql(
    """SELECT g.genre, CAST(count(DISTINCT f.people_id) AS DOUBLE) AS approx_people
FROM dim_genre g LEFT JOIN fact f ON f.genre_id = g.id GROUP BY g.genre"""
)
