"""Local credits beside what the API said about their title on the day they were delivered.

The current API record of a title is too new for an old credit: comparing the two would mix up
changes of opinion with differences between the sources.  Each credit therefore gets the measures
of the latest API record that had landed by its own ingestion date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cascata.operators.as_of import as_of_join
from cascata.plans.lake import TRUSTED_LOCAL_SQL, sql_records, trusted_details_table, trusted_local_table

MEASURES = ["popularity", "vote_average", "vote_count"]


def credits_as_of(trusted_local: DataFrame, trusted_details: DataFrame) -> DataFrame:
    """One row for each local credit; the ``api_`` columns are NULL if no record had landed by then.

    Titles are matched by their common film id.  Of several records of one day the last landed counts.
    """
    films = trusted_details.withColumn("id", F.col("imdb_id"))
    measures = F.struct(F.col("ingestion_date").alias("api_date"), *[F.col(m).alias(f"api_{m}") for m in MEASURES])
    order = F.struct("landed_at", "file_path", "position")
    joined = as_of_join(trusted_local, films, "id", "ingestion_date", measures, order, "api")
    return joined.select("kind", "id", "title", "artist_name", "character", "ingestion_date", "vote_average", "vote_count", "api.*")


def credits_as_of_job(spark: SparkSession, root: str) -> DataFrame:
    return credits_as_of(trusted_local_table(spark, root), trusted_details_table(spark, root))


CREDITS_AS_OF_SQL = f"""
WITH l AS ({TRUSTED_LOCAL_SQL}),
v AS (SELECT r.imdb_id AS imdb_id, ingestion_date AS api_date, r.popularity AS api_popularity,
             r.vote_average AS api_vote_average, r.vote_count AS api_vote_count
      FROM ({sql_records('api_detail_files')}) WHERE r.imdb_id IS NOT NULL AND ingestion_date IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY r.imdb_id, ingestion_date ORDER BY landed_at DESC, file_path DESC, pos DESC) = 1)
SELECT kind, id, title, artist_name, "character", ingestion_date, vote_average, vote_count,
       api_date, api_popularity, api_vote_average, api_vote_count
FROM l ASOF LEFT JOIN v ON l.id = v.imdb_id AND l.ingestion_date >= v.api_date"""
