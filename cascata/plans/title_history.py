"""History of listed API titles: every version of their votes and popularity, with its time.

Fetched listing pages are merged into a stored history.  The store keeps each title's observations,
one for each time it was fetched, since a page that arrives late may split a version that
otherwise looks whole.  The versions follow from the observations alone, so pages may be
merged in any order and more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cascata.plans.lake import utc_wall_clock
from cascata.session import fresh_folder
from cascata.sources.files import load_table
from cascata.sources.sinks import complete_folders

# A change in one of these starts a new version.
VERSIONED = ["title", "popularity", "vote_average", "vote_count"]


def observations(pages: DataFrame) -> DataFrame:
    """Each title as listed on the fetched pages, with the place of the record."""
    fetched = pages.select("kind", "page", utc_wall_clock(pages, "fetched_at").alias("fetched_at"), F.posexplode("results"))
    record = F.col("col")
    return fetched.filter(record["id"].isNotNull()).select(
        "kind", record["id"].alias("id"), "fetched_at", "page", F.col("pos").alias("position"),
        F.coalesce(record["title"], record["name"]).alias("title"),
        *[record[name].alias(name) for name in VERSIONED[1:]],
    )


def versions(observed: DataFrame) -> DataFrame:
    """Runs of equal observations of a title; of one fetch time the last record of the largest page counts.

    A title has as many observations as there were fetches, so no title crowds a task.
    """
    values = F.struct(*VERSIONED)
    counted = observed.groupBy("kind", "id", "fetched_at").agg(F.max_by(values, F.struct("page", "position")).alias("value"))
    title = Window.partitionBy("kind", "id").orderBy("fetched_at")
    before = F.lag(F.struct(F.col("value"))).over(title)
    changed = counted.withColumn("before", before).filter(~F.struct("value").eqNullSafe(F.col("before")))
    return changed.select(
        "kind", "id", F.row_number().over(title).alias("version"), F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(title).alias("valid_to"), "value.*",
    )


def merge_pages(spark: SparkSession, pages: DataFrame, table: str) -> DataFrame:
    """Merge fetched pages into the history stored at ``table`` and return it.

    Observations are appended; the versions are stored as a new snapshot beside the earlier ones, so
    readers never see half a history.
    """
    observations(pages).write.mode("append").parquet(f"{table}/observations")
    done = [int(p.rsplit("=", 1)[1]) for p in complete_folders(spark, table) if "/snapshot=" in p]
    path = f"{table}/snapshot={max(done, default=-1) + 1:06d}"
    versions(spark.read.parquet(f"{table}/observations")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def title_history_job(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    return merge_pages(spark, load_table(spark, root, "api_listing_pages"), table or fresh_folder(spark, "title_history"))


TITLE_HISTORY_SQL = """
WITH o AS (SELECT kind, page, fetched_at, unnest(results) AS r, unnest(range(len(results))) AS pos FROM api_listing_pages),
t AS (SELECT kind, r.id AS id, fetched_at, coalesce(r.title, r.name) AS title, r.popularity AS popularity,
             r.vote_average AS vote_average, r.vote_count AS vote_count
      FROM o WHERE r.id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY kind, r.id, fetched_at ORDER BY page DESC, pos DESC) = 1),
n AS (SELECT *, row_number() OVER w AS place, lag(title) OVER w AS t0, lag(popularity) OVER w AS p0,
             lag(vote_average) OVER w AS a0, lag(vote_count) OVER w AS c0
      FROM t WINDOW w AS (PARTITION BY kind, id ORDER BY fetched_at)),
v AS (SELECT * FROM n WHERE place = 1 OR title IS DISTINCT FROM t0 OR popularity IS DISTINCT FROM p0
                         OR vote_average IS DISTINCT FROM a0 OR vote_count IS DISTINCT FROM c0)
SELECT kind, id, row_number() OVER w AS version, fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to,
       title, popularity, vote_average, vote_count
FROM v WINDOW w AS (PARTITION BY kind, id ORDER BY fetched_at)"""
