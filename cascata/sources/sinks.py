"""Sinks: raw landing, partitioned tables, warehouses, CSV/JSON exports, catalog.

Writes are idempotent: a table is replaced as a whole, or (with dynamic
partition overwrite) only the partitions present in the new data are
replaced, so re-running a job after a failure gives the same result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# CSV options that keep text exactly as it is (no trimming, quotes doubled).
EXACT_CSV = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


# Reading such CSV back: an unquoted empty field is NULL, a quoted one ("") is
# the empty string.  The NULL marker is a character that never occurs in text.
EXACT_CSV_READ = {**EXACT_CSV, "nullValue": "\u0000", "multiLine": "true"}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", **options: str) -> None:
    """UTF-8 CSV with a header; text is written exactly, without trimming."""
    df.write.mode(mode).options(**{**EXACT_CSV, **options}).csv(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """JSON lines; NULL fields are written, not skipped."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def write_partitioned(df: DataFrame, path: str, by: str | Sequence[str], mode: str = "overwrite") -> None:
    """Parquet table partitioned by ``by`` (for example ``ingestion_date``).

    Rows are clustered by the partition value first (a ``rebalance`` hint),
    so each task writes few files instead of one per partition value it holds;
    adaptive execution splits a partition value that holds a large share of
    the rows over several tasks and merges small ones.
    """
    cols = [by] if isinstance(by, str) else list(by)
    # An overwrite replaces the whole table, also partitions that the new data lacks.
    writer = df.hint("rebalance", *cols).write.mode(mode).option("partitionOverwriteMode", "static")
    writer.partitionBy(*cols).parquet(path)


def replace_partitions(df: DataFrame, path: str, by: str | Sequence[str], fmt: str = "parquet", **options: str) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    cols = [by] if isinstance(by, str) else list(by)
    (
        df.hint("rebalance", *cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**options)
        .partitionBy(*cols)
        .format(fmt)
        .save(path)
    )


def write_warehouse(tables: Mapping[str, DataFrame], root: str, order: Sequence[str] | None = None) -> dict[str, str]:
    """Replace one Parquet folder per table under ``root``; returns name → path.

    Tables are written in ``order`` (dimensions before facts), so a reader
    never sees a fact whose keys are not yet stored.
    """
    paths = {}
    for name in order or list(tables):
        path = f"{root.rstrip('/')}/{name}"
        tables[name].write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def _path_has_success_marker(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return p.getFileSystem(conf).exists(p)


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders directly under ``path`` that a finished write left (none if there is no such path)."""
    jvm = spark.sparkContext._jvm
    parent = jvm.org.apache.hadoop.fs.Path(path)
    store = parent.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [str(s.getPath()) for s in store.listStatus(parent)] if store.exists(parent) else []
    return [p for p in found if _path_has_success_marker(spark, p)]


def raw_path(root: str, source: str, fmt: str, entity: str, day) -> str:
    """``<root>/raw/<source>/<fmt>/<entity>/yyyy/MM/dd``."""
    return f"{root.rstrip('/')}/raw/{source}/{fmt}/{entity}/{day:%Y/%m/%d}"


def land_raw(df: DataFrame, root: str, source: str, fmt: str, entity: str, day, **options: str) -> tuple[str, bool]:
    """Land ``df`` in its dated raw folder unless a complete copy is already there.

    A folder counts as complete only when it holds the ``_SUCCESS`` marker
    the writer leaves after all tasks committed; a half-written folder is
    replaced.  Returns ``(path, written)``.
    """
    path = raw_path(root, source, fmt, entity, day)
    if _path_has_success_marker(df.sparkSession, path):
        return path, False
    df.write.mode("overwrite").format(fmt).options(**options).save(path)
    return path, True


def envelope_batches(pages: DataFrame, group: int = 5) -> DataFrame:
    """Pack each run of ``group`` page numbers (kind, page, results) into one envelope per kind.

    Every record of every page is kept, in page order, whatever the page's
    size; NULL results count as none.  An envelope holds at most ``group``
    pages, so none grows with the data.
    """
    batch = F.floor((F.col("page") - F.lit(1)) / F.lit(group)).alias("batch")
    # One NULL array would make the flattened one NULL.
    records = F.coalesce("results", F.array()).alias("results")
    packed = pages.groupBy("kind", batch).agg(
        F.min("page").alias("start_page"),
        F.max("page").alias("end_page"),
        F.array_sort(F.collect_list(F.struct("page", records))).alias("pages"),
    )
    results = F.flatten("pages.results")
    return packed.select(
        "kind", "batch", "start_page", "end_page", F.size(results).alias("registry_count"), results.alias("results")
    )


def archive_snapshot(df: DataFrame, root: str, by: str = "snapshot_date") -> None:
    """Dated, gzip-compressed CSV copy; a re-delivered day replaces only its partition."""
    replace_partitions(df, root, by, fmt="csv", compression="gzip", **EXACT_CSV)


# Marks the tables registered here; only those are ever replaced.
_REGISTERED = "cascata.registered"


def register_tables(spark: SparkSession, paths: Mapping[str, str], database: str | None = None, prefix: str = "") -> list[str]:
    """Expose Parquet folders as named SQL tables, with the partitions they hold.

    A table that an earlier call registered is pointed at the new folder.  Any other
    table or view of the same name is someone else's, so its name is refused.
    """
    names = []
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, path in paths.items():
        full = f"`{database}`.`{prefix}{name}`" if database else f"`{prefix}{name}`"
        if spark.catalog.tableExists(full.replace("`", "")):
            marks = {row.key for row in spark.sql(f"SHOW TBLPROPERTIES {full}").collect()}
            if _REGISTERED not in marks:
                raise ValueError(f"{full} was not registered here; managed and foreign tables are left alone")
            spark.sql(f"DROP TABLE {full}")
        spark.sql(f"CREATE TABLE {full} USING parquet TBLPROPERTIES ('{_REGISTERED}' = 'true') LOCATION '{path}'")
        if spark.catalog.listColumns(full.replace("`", "")) and any(
            c.isPartition for c in spark.catalog.listColumns(full.replace("`", ""))
        ):
            spark.catalog.recoverPartitions(full.replace("`", ""))
        names.append(full)
    return names


def query_files(spark: SparkSession, sql: str, **sources: DataFrame) -> DataFrame:
    """Run SQL over DataFrames referenced as ``{name}`` in the text."""
    return spark.sql(sql, **sources)
