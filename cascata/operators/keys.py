"""Key generation: gap-free dense ids, hashed surrogate ids, dimensions, identities.

Dense ids (1..N in a sort order) are computed without a single-partition
window: the rows are range-partitioned on the sort order and stored once
(reliable checkpoint, so the sampled range bounds cannot change between
actions), each partition is numbered locally, and a per-partition offset —
one row per partition, so its size is bounded by the partition count — is
added.  Rows that are equal in every sort key may take their ids in either
order; a per-row tie-break spreads a very frequent key over several
partitions instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cascata.session import checkpoint_root


# Wide rows take some 100 MB at this number.
ROWS_PER_TASK = 250_000


def _order_columns(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def assign_dense_ids(
    df: DataFrame,
    order_by: Sequence[Column | str],
    out: str = "id",
    partitions: int | None = None,
) -> DataFrame:
    """Number rows 1..N without gaps in ``order_by`` order (NULL first by default).

    Same result as ``row_number() over (order by ...)`` for any partitioning
    of the input, but computed in parallel.  Without ``partitions``, there are as
    many tasks as keep ``ROWS_PER_TASK`` rows each, so that each sorts its rows in
    memory however long the table is.
    """
    spark = df.sparkSession
    order = _order_columns(order_by)
    checkpoint_root(spark)
    tie = "__dense_tie"
    # The tie-break only spreads rows that are equal in every key; their
    # relative order is free.  The input is kept (memory, then local disk)
    # while the range bounds are sampled and the rows shuffled, so the plan
    # that produces it runs once, not once per pass.
    source = df.withColumn(tie, F.monotonically_increasing_id()).persist(StorageLevel.MEMORY_AND_DISK)
    ranged = (
        source.repartitionByRange(partitions or source.count() // ROWS_PER_TASK + 1, *order, F.col(tie))
        .sortWithinPartitions(*order, F.col(tie))
        .checkpoint(eager=True)
    )
    source.unpersist()
    part = "__dense_part"
    local = "__dense_local"
    numbered = ranged.withColumn(part, F.spark_partition_id()).withColumn(
        local, F.monotonically_increasing_id() - (F.col(part).cast("bigint") * F.lit(1 << 33))
    )
    counts = numbered.groupBy(part).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a window over it is tiny.
    offsets = counts.select(
        part,
        (F.sum("__n").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    ).fillna(0, ["__offset"])
    joined = numbered.join(F.broadcast(offsets), part, "left")
    return joined.withColumn(out, (F.col("__offset") + F.col(local) + F.lit(1)).cast("bigint")).drop(
        tie, part, local, "__offset"
    )


def assign_ids_per_group(df: DataFrame, group: str, order_by: Sequence[Column | str], out: str = "id") -> DataFrame:
    """Number the rows of each group 1..N in ``order_by`` order, all groups in one pass.

    Saves a pass for each of many small tables.  There must be few groups.
    """
    numbered = assign_dense_ids(df, [group, *order_by], out="__place")
    first = numbered.groupBy(F.col(group).alias("__group")).agg(F.min("__place").alias("__first"))
    placed = numbered.join(first, F.col(group).eqNullSafe(F.col("__group")))
    return placed.withColumn(out, F.col("__place") - F.col("__first") + 1).drop("__place", "__group", "__first")


def md5_key(*cols: Column | str) -> Column:
    """64-bit id from the first 15 hex digits of MD5 over the JSON array of the values as text."""
    values = [F.col(c) if isinstance(c, str) else c for c in cols]
    text = F.to_json(F.array(*[v.cast("string") for v in values]))
    return F.conv(F.substring(F.md5(F.encode(text, "UTF-8")), 1, 15), 16, 10).cast("bigint")


def assert_unique(df: DataFrame, cols: Sequence[str], what: str) -> None:
    """Raise if two rows share the same values of ``cols``."""
    dup = df.groupBy(*cols).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"{what}: duplicate key {dup[0].asDict()}")


def build_dimension(
    df: DataFrame,
    keys: Sequence[str],
    attrs: Sequence[str] = (),
    out: str = "id",
    order_by: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Distinct keys with merged attributes, numbered 1..N in key order.

    Rows whose keys are all NULL are dropped.  Each attribute takes its
    smallest non-NULL value per key, so a key never appears twice even when
    its rows disagree.
    """
    if not keys:
        raise ValueError("a dimension needs at least one key column")
    present = df.dropna(how="all", subset=list(keys))
    aggs = [F.min(a).alias(a) for a in attrs]
    grouped = present.groupBy(*keys).agg(*aggs) if aggs else present.select(*keys).distinct()
    numbered = assign_dense_ids(grouped, order_by or list(keys), out=out)
    return numbered.select(out, *keys, *attrs)


def _neighbours_to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step: link neighbours of each node to the smallest node among them and itself.

    With ``larger`` only neighbours above the node move, else the node and those below it.
    """
    ends = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if larger:
        ends = ends.union(edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
    smallest = ends.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    joined = ends.join(smallest, "node")
    if larger:
        moved = joined.filter(F.col("other") > F.col("node")).select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("other").alias("a"), F.col("least").alias("b")).union(
            smallest.select(F.col("node").alias("a"), F.col("least").alias("b"))
        )
    return moved.filter(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node of an undirected graph with the smallest node of its component.

    Large-star and small-star steps take turns until no edge changes.  Each round shortens paths
    by a factor, so a long chain needs few rounds, and the edges never grow in number.  Edges are
    stored after every round (reliable checkpoint).  Returns ``(node, component)``; rows with a
    NULL end are ignored.
    """
    checkpoint_root(edges.sparkSession)
    ends = edges.select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b"), F.col(src), F.col(dst))
    stored = ends.dropna().select("a", "b").distinct().checkpoint()
    stars, state = stored, None
    while True:
        # Every edge points from its larger end "a" to its smaller end "b".
        moved = _neighbours_to_smallest(_neighbours_to_smallest(stars, larger=True), larger=False).checkpoint()
        found = moved.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("b", "a"))
        ).first()
        stars = moved
        if found == state:
            break
        state = found
    members = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    loops = stored.filter(F.col("a") == F.col("b")).select(F.col("a").alias("node"), F.col("a").alias("component"))
    return members.union(roots).union(loops).groupBy("node").agg(F.min("component").alias("component"))
