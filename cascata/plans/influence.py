"""Ranks artists by how central they are to animation, through the titles they share with others.

Every title passes its weight in equal parts to its artists, and every artist passes influence in equal
parts to their titles; animations also receive a weight of their own.  What solves these equations
is found by Chebyshev iteration over the (title, artist) credits: influence travels through
titles, so no pairs of artists are ever formed, and far fewer passes are needed than by
repeating the equations, because passing weight on and back only shrinks it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cascata.plans.lake import trusted_local_table
from cascata.plans.source_links import compared
from cascata.session import checkpoint_root

# Share of a title's weight that comes from its artists; animations share out the rest.
PASSED_ON = 0.85
# Every weight is as exact as this, relative to itself.
PRECISION = 1e-3
# Bounds what a task holds, however many credits there are.
CREDITS_PER_TASK = 250_000


def artist_influence(trusted_local: DataFrame, genre: str = "Animation") -> DataFrame:
    """Every artist with their titles and influence, which adds up to 1.

    Each pair of title and artist counts once.  Artists whom no chain of shared titles connects to an
    animation have an influence of exactly 0, as have all if there is no animation.
    """
    spark = trusted_local.sparkSession
    checkpoint_root(spark)
    lines = trusted_local.select("id", compared("artist_name").alias("artist_name"), F.coalesce(F.array_contains("genre", genre), F.lit(False)).alias("chosen"))
    credits = lines.dropna().groupBy("id", "artist_name").agg(F.bool_or("chosen").alias("chosen")).checkpoint()
    # Numbers stand for titles and artists from here on, since every pass moves them.
    number = F.monotonically_increasing_id()
    titles = credits.groupBy("id").agg(F.count(F.lit(1)).alias("cast"), F.bool_or("chosen").alias("chosen")).withColumn("title", number).checkpoint()
    artists = credits.groupBy("artist_name").agg(F.count(F.lit(1)).alias("titles")).withColumn("artist", number).checkpoint()
    animations = titles.filter("chosen").count()

    # The credits are kept twice, dealt by title and dealt by artist, so that passes move only what is passed on.
    parts = max(spark.sparkContext.defaultParallelism, credits.count() // CREDITS_PER_TASK)
    links = credits.join(titles, "id").join(artists, "artist_name").select("title", "cast", "artist", "titles")
    by_title = links.select("title", "cast", "artist").repartition(parts, "title").sortWithinPartitions("title").persist()
    by_artist = links.select("artist", "titles", "title").repartition(parts, "artist").sortWithinPartitions("artist").persist()

    def to_artists(weights: DataFrame, column: str) -> DataFrame:
        passed = weights.join(by_title, "title").select("artist", (F.col(column) / F.col("cast")).alias("part"))
        return passed.repartition(parts, "artist").groupBy("artist").agg(F.sum("part").alias("influence"))

    # The passed-on share has eigenvalues from 0 to PASSED_ON, which fixes the steps.
    centre, spread, step = 1 - PASSED_ON / 2, PASSED_ON / 2, 0.0
    start = F.when(F.col("chosen"), (1 - PASSED_ON) / max(animations, 1)).otherwise(0.0)
    state = titles.select("title", F.lit(0.0).alias("weight"), start.alias("rest"), F.lit(0.0).alias("move")).checkpoint()
    change = 1.0 if animations else 0.0
    while change > PRECISION:
        turn = (spread * step / 2) ** 2 * (1 if step != 1 / centre else 2)
        step = 1 / (centre - turn / step) if step else 1 / centre
        moved = state.withColumn("move", F.col("rest") + turn * F.col("move"))
        back = to_artists(moved, "move").join(by_artist, "artist").select("title", (F.col("influence") / F.col("titles")).alias("part"))
        received = back.repartition(parts, "title").groupBy("title").agg(F.sum("part").alias("received"))
        state = (
            moved.join(received, "title")
            .select(
                "title",
                (F.col("weight") + step * F.col("move")).alias("weight"),
                (F.col("rest") - step * (F.col("move") - PASSED_ON * F.col("received"))).alias("rest"),
                "move",
            )
            .checkpoint()
        )
        # A title that influence has just reached counts as fully changed.
        relative = F.abs(step * F.col("move")) / F.greatest(F.abs("weight"), F.lit(1e-300))
        change = state.agg(F.max(relative)).first()[0]
    found = to_artists(state, "weight").join(artists, "artist").select("artist_name", "titles", "influence").checkpoint()
    by_title.unpersist()
    by_artist.unpersist()
    return found


def artist_influence_job(spark: SparkSession, root: str) -> DataFrame:
    return artist_influence(trusted_local_table(spark, root))
