"""Relational building blocks: filters, samples, joins, shares and rankings.

Each function is a thin, declarative composition of DataFrame calls so that
Catalyst sees the whole plan: filters and projections reach the Parquet scan,
aggregates run partially before their shuffle, and join strategies are chosen
at run time by adaptive execution.  None of them collects data to the driver.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# ---------------------------------------------------------------------------
# Projections and filters
# ---------------------------------------------------------------------------


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Fit ``df`` to ``schema``: cast present columns, fill missing ones with NULL."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def starts_with_pattern(col: Column, regex: str) -> Column:
    """True when the **start** of the value matches ``regex``."""
    return col.rlike("^(?:" + regex + ")")


def contains_any_keyword(col: Column, words: Sequence[str]) -> Column:
    """Case-insensitive test for any of ``words`` inside the text."""
    if not words:
        return F.lit(False)
    alternation = "|".join(re.escape(w.lower()) for w in words)
    return F.lower(col).rlike(alternation)


# An optionally signed run of ASCII digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def integer_text(col: Column) -> Column:
    """The text as a bigint when it is an optionally signed digit run, else NULL."""
    return F.when(col.rlike(INTEGER_TEXT), col.try_cast("bigint"))


def key_hash_fraction(keys: Sequence[Column | str], seed: int) -> Column:
    """A value in [0, 1) decided only by the keys and the seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return (F.pmod(h, F.lit(1 << 52)) / F.lit(float(1 << 52)))


def sample_rows(df: DataFrame, fraction: float, seed: int, keys: Sequence[str] | None = None) -> DataFrame:
    """Random sample.  With ``keys``, the choice depends only on key and seed."""
    if keys:
        return df.filter(key_hash_fraction(keys, seed) < F.lit(fraction))
    return df.sample(fraction=fraction, seed=seed)


def sample_stride(df: DataFrame, order_by: Sequence[Column | str], step: int, out: str = "row_number") -> DataFrame:
    """Every ``step``-th row of an ordering (rows 1, 1 + step, ...), numbered.

    The numbering is the distributed dense numbering, not a global window.
    """
    from cascata.operators.keys import assign_dense_ids

    numbered = assign_dense_ids(df, order_by, out=out)
    return numbered.filter((F.col(out) - F.lit(1)) % F.lit(step) == F.lit(0))


# ---------------------------------------------------------------------------
# Joins
# ---------------------------------------------------------------------------


def lookup_join(df: DataFrame, dim: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Left equi-join: unmatched rows stay with NULL attributes."""
    return df.join(dim, on, "left")


def lookup_join_ci(df: DataFrame, dim: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on text keys compared ignoring case; keeps ``df``'s key columns."""
    tmp = [f"__ci_key_{i}" for i in range(len(keys))]
    left = df.select("*", *[F.lower(F.col(k)).alias(t) for k, t in zip(keys, tmp)])
    right = dim.select(
        *[F.lower(F.col(k)).alias(t) for k, t in zip(keys, tmp)],
        *[F.col(c) for c in dim.columns if c not in keys],
    )
    return left.join(right, tmp, "left").drop(*tmp)


def attach_counts(df: DataFrame, events: DataFrame, key: str, out: str = "count") -> DataFrame:
    """Join per-key event counts; a key with no events gets NULL, not 0.

    The events are aggregated before the join, so only one row per key
    crosses the shuffle.
    """
    counts = events.groupBy(key).agg(F.count(F.lit(1)).alias(out))
    return df.join(counts, key, "left")


def null_safe_join(
    df: DataFrame,
    dim: DataFrame,
    strict: Sequence[str] = (),
    nullable: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Join where ``nullable`` keys treat NULL as equal to NULL.

    ``dim``'s key columns are dropped from the result.  ``<=>`` plans as an
    ordinary equi-join, so it can still hash- or sort-merge.
    """
    keys = list(strict) + list(nullable)
    renamed = dim.select(*[F.col(k).alias(f"__dim_{k}") for k in keys],
                         *[c for c in dim.columns if c not in keys])
    cond = [F.col(k) == F.col(f"__dim_{k}") for k in strict]
    cond += [F.col(k).eqNullSafe(F.col(f"__dim_{k}")) for k in nullable]
    return df.join(renamed, cond, how).drop(*[f"__dim_{k}" for k in keys])


def merge_sources(
    primary: DataFrame, secondary: DataFrame, keys: Sequence[str], indicator: bool = False
) -> DataFrame:
    """Full outer join; every shared column takes the primary value, else the secondary.

    Keys use plain equality, so NULL keys never match.  With ``indicator``,
    adds ``has_primary`` and ``has_secondary`` flags.
    """
    p = primary.select("*", F.lit(True).alias("__has_p")).alias("p")
    s = secondary.select("*", F.lit(True).alias("__has_s")).alias("s")
    cond = [F.col(f"p.{k}") == F.col(f"s.{k}") for k in keys]
    joined = p.join(s, cond, "full_outer")
    shared = [c for c in primary.columns if c in set(secondary.columns)]
    cols = []
    has_p = F.col("p.__has_p").isNotNull()
    for c in primary.columns:
        if c in shared:
            cols.append(F.when(has_p, F.col(f"p.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        else:
            cols.append(F.col(f"p.{c}").alias(c))
    cols += [F.col(f"s.{c}").alias(c) for c in secondary.columns if c not in shared]
    if indicator:
        cols += [has_p.alias("has_primary"), F.col("s.__has_s").isNotNull().alias("has_secondary")]
    return joined.select(*cols)


def bounded_broadcast(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    Beyond the bound both sides are shuffled, but only the lookup is hashed: the many
    rows that it serves needn't be sorted, which would spill them to disk.  Meant for
    stored lookup tables, whose count is cheap.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df.hint("shuffle_hash")


def enrich_geography(df: DataFrame, countries: DataFrame, code_col: str, max_rows: int = 100_000) -> DataFrame:
    """Add country name and region by ISO alpha-2 code (``NA`` is a code, blank region is NULL).

    The country table is reduced to one row per code and broadcast after a
    size check, so a code never multiplies rows.
    """
    lookup = countries.groupBy(F.col("alpha_2").alias("__code")).agg(
        F.min("name").alias("country_name"), F.min(F.nullif("region", F.lit(""))).alias("region")
    )
    side = bounded_broadcast(lookup, max_rows)
    return df.join(side, F.col(code_col) == F.col("__code"), "left").drop("__code")


# ---------------------------------------------------------------------------
# Aggregations
# ---------------------------------------------------------------------------


def count_distinct(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Exact, case-sensitive count of distinct non-NULL values."""
    return df.agg(F.count_distinct(col).alias(out or f"distinct_{col}"))


def share_of_total(df: DataFrame, keys: Sequence[str], out: str = "share_pct", scale: float = 100.0) -> DataFrame:
    """Group count as a percentage of all rows.

    The total is an uncorrelated scalar subquery over the grouped counts, so
    no single-partition window or cross join is needed.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    total = counts.agg(F.sum("__n"))
    return counts.select(
        *keys, (F.lit(scale) * F.col("__n") / total.scalar()).alias(out)
    )


# ---------------------------------------------------------------------------
# Sorts and limits
# ---------------------------------------------------------------------------


def top_k(df: DataFrame, by: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """First ``k`` rows of an ordering, with an explicit 1-based rank column.

    Planned as ``TakeOrderedAndProject``: each task keeps its own best ``k``
    rows and only those reach the final merge.
    """
    best = df.orderBy(*by).limit(k)
    if rank_col is None:
        return best
    # The window runs over at most k rows.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*by)).cast("int"))


def preview(df: DataFrame, order_by: Sequence[Column | str], n: int = 10) -> DataFrame:
    """First ``n`` rows of an explicit ordering."""
    return df.orderBy(*order_by).limit(n)
