"""Array and struct transforms: explode, stack nested credits, decode id arrays.

Nested API records are unpacked with ``inline``/``explode`` over higher-order
functions, so one scan of a record produces all of its person rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_to_rows(df: DataFrame, col: str, sep: str, out: str | None = None) -> DataFrame:
    """One row per ``sep``-separated token; other columns repeat.

    ``sep`` is literal text, not a pattern.
    """
    import re

    tokens = F.split(F.col(col), re.escape(sep))
    return df.withColumn(out or col, F.explode(tokens))


def flatten_credits(
    df: DataFrame,
    credits: str = "credits",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Stack ``credits.cast`` and ``credits.crew`` as person rows in one pass.

    Cast members get occupation ``'actor'`` and their character; crew members
    get their job as occupation and their credit id as character.  A record
    with NULL credits or empty lists gives no rows.
    """
    person = "struct<person_tmdb_id:bigint,person_name:string,gender:int,person_popularity:double,occupation:string,character:string>"
    cast = F.transform(
        F.coalesce(F.col(f"{credits}.cast"), F.array()),
        lambda p: F.struct(
            p["id"].alias("person_tmdb_id"),
            p["name"].alias("person_name"),
            p["gender"].alias("gender"),
            p["popularity"].alias("person_popularity"),
            F.lit("actor").alias("occupation"),
            p["character"].alias("character"),
        ).cast(person),
    )
    crew = F.transform(
        F.coalesce(F.col(f"{credits}.crew"), F.array()),
        lambda p: F.struct(
            p["id"].alias("person_tmdb_id"),
            p["name"].alias("person_name"),
            p["gender"].alias("gender"),
            p["popularity"].alias("person_popularity"),
            p["job"].alias("occupation"),
            p["credit_id"].alias("character"),
        ).cast(person),
    )
    return df.select(*keep, F.inline(F.concat(cast, crew)))


def decode_id_arrays(df: DataFrame, col: str, lookup: Column, out: str | None = None) -> DataFrame:
    """Map each id of an array through ``lookup`` (a map column), in order.

    An unknown id gives a NULL element; a NULL array stays NULL.
    """
    return df.withColumn(out or col, F.transform(F.col(col), lambda x: F.try_element_at(lookup, x)))
