"""As-of join: the value that was last known at a given time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(left: DataFrame, observed: DataFrame, key: str, time: str, value: Column, rank: Column, out: str) -> DataFrame:
    """Add to each ``left`` row the ``value`` observed last at or before its time, as ``out``.

    Both tables have the columns ``key`` and ``time``.  Of several observations at one time the one
    with the largest ``rank`` counts.  Rows with a NULL key or time, and rows older than every
    observation, get NULL; every ``left`` row stays once.

    Moments and observations are united and each moment takes the last value before it, so no range
    join is needed.  Only distinct moments are sorted, which keeps a key with very many rows small;
    the rows themselves meet their moment in a join on key and time that can be split.
    """
    moments = left.select(key, time).filter(F.col(key).isNotNull() & F.col(time).isNotNull()).distinct()
    values = observed.filter(F.col(key).isNotNull() & F.col(time).isNotNull()).groupBy(key, time).agg(
        F.max_by(F.struct(value.alias(out)), rank).alias("__value")
    )
    line = values.select(key, time, "__value", F.lit(False).alias("__asks")).unionByName(
        moments.withColumns({"__value": F.lit(None).cast(values.schema["__value"].dataType), "__asks": F.lit(True)})
    )
    # An observation at the very moment sorts before it (False before True).
    past = Window.partitionBy(key).orderBy(time, "__asks").rowsBetween(Window.unboundedPreceding, 0)
    known = line.withColumn("__value", F.last("__value", ignorenulls=True).over(past))
    known = known.filter(F.col("__asks") & F.col("__value").isNotNull()).select(key, time, F.col("__value")[out].alias(out))
    return left.join(known, [key, time], "left")
