"""Scans: delimited text, JSON envelopes, dated raw lakes and Parquet tables.

All readers take a declared schema; nothing infers types from the data, so a
scan costs one pass and a bad file cannot change a column's type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A dated raw path holds the ingestion date as ``.../yyyy/MM/dd/<file>``.
DATED_FOLDER_PATTERN = r"/(\d{4})/(\d{2})/(\d{2})/[^/]*$"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Open table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_version(spark: SparkSession, root: str, *names: str) -> tuple:
    """Path, size and modification time of every file of the named tables."""
    jvm = spark.sparkContext._jvm
    files = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
        found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
        while found.hasNext():
            file = found.next()
            files.append((str(file.getPath()), file.getLen(), file.getModificationTime()))
    return tuple(sorted(files))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet table; ``key=value`` folders come back as columns."""
    return spark.read.parquet(path)


def read_csv_positions(spark: SparkSession, path: str, positions: list[int], encoding: str = "ISO-8859-1") -> DataFrame:
    """Chosen fields, counted from 1, of CSV files with a header in a legacy encoding.

    They come back as ``field_<n>`` with their text exactly as delivered; an empty field is NULL.
    Quoted line breaks are allowed, so one task reads a whole file.
    """
    options = {"encoding": encoding, "header": "true", "multiLine": "true", "quote": '"', "escape": '"'}
    files = spark.read.options(**options).csv(path)
    # Named by position: the header of a delivery may change.
    named = files.toDF(*[f"field_{n}" for n in range(1, len(files.columns) + 1)])
    return named.select(*[F.nullif(f"field_{n}", F.lit("")).alias(f"field_{n}") for n in positions])


def ingestion_date_from_path(path: Column) -> Column:
    """The ``yyyy/MM/dd`` folder of a raw path as a date (NULL if absent)."""
    text = F.concat_ws(
        "-",
        F.regexp_extract(path, DATED_FOLDER_PATTERN, 1),
        F.regexp_extract(path, DATED_FOLDER_PATTERN, 2),
        F.regexp_extract(path, DATED_FOLDER_PATTERN, 3),
    )
    return F.try_to_date(F.nullif(text, F.lit("--")), "yyyy-MM-dd")


def kind_from_path(path: Column) -> Column:
    """'movie' for paths under a ``/movies/`` folder, 'series' for ``/series/``."""
    return (
        F.when(path.contains("/movies/"), F.lit("movie"))
        .when(path.contains("/series/"), F.lit("series"))
    )


def scan_dated_lake(
    spark: SparkSession,
    root: str,
    fmt: str,
    schema: StructType | str,
    extension: str | None = None,
    **options: str,
) -> DataFrame:
    """Read every file of one extension under ``root`` in a single scan.

    Adds ``source_file`` (the file path) and ``ingestion_date`` (its dated
    folder).  One listing and one scan replace a per-file loop and union.
    """
    reader = spark.read.schema(schema).format(fmt).option("recursiveFileLookup", "true")
    if extension:
        reader = reader.option("pathGlobFilter", f"*.{extension}")
    df = reader.options(**options).load(root)
    return df.withColumn("source_file", F.col("_metadata.file_path")).withColumn(
        "ingestion_date", ingestion_date_from_path(F.col("source_file"))
    )
