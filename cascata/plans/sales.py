"""Daily sales deliveries: per-day report, consolidated report, dated archive.

A delivery is a CSV file ``.../dados_de_vendas_yyyyMMdd.csv``; the date in
the name is the snapshot day.  A day may be delivered twice (the whole file
repeats), so every report works on the distinct rows of the day.

The reports are one grouped aggregate by snapshot day.  The nine-row preview
per day is a ``row_number() <= 9`` window, which Spark plans with a partial
group limit before the shuffle: each task forwards at most nine rows per day,
so a very large day never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cascata.functions.dates import parse_date
from cascata.operators.relational import integer_text
from cascata.session import fresh_folder
from cascata.sources.files import load_table
from cascata.sources.sinks import EXACT_CSV_READ, archive_snapshot, replace_partitions

# Columns of a delivered sales file, all read as text.
DELIVERY_FIELDS = ["id", "produto", "quantidade", "preco", "data"]
DELIVERY_SCHEMA = StructType([StructField(c, StringType()) for c in DELIVERY_FIELDS])

PREVIEW_ROWS = 9


def snapshot_date(source_file: Column) -> Column:
    """Snapshot day from ``..._yyyyMMdd.csv`` (NULL if the name has no date)."""
    digits = F.regexp_extract(source_file, r"(\d{8})\.csv$", 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), "yyyyMMdd")


def typed_sales(rows: DataFrame) -> DataFrame:
    """Distinct delivered rows with their snapshot day and typed values."""
    distinct = rows.select("source_file", *DELIVERY_FIELDS).distinct()
    return distinct.select(
        snapshot_date(F.col("source_file")).alias("snapshot_date"),
        integer_text(F.col("id")).alias("id"),
        "produto",
        F.col("quantidade").try_cast("int").alias("quantidade"),
        F.col("preco").try_cast("decimal(18,2)").alias("preco"),
        parse_date(F.col("data"), "dd/MM/yyyy").alias("sale_date"),
    )


def _day_summary(typed: DataFrame) -> DataFrame:
    return typed.groupBy("snapshot_date").agg(
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
        F.count_distinct("produto").alias("distinct_products"),
        F.count(F.lit(1)).alias("sales_rows"),
    )


def _day_preview(typed: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    order = Window.partitionBy("snapshot_date").orderBy(
        F.asc_nulls_last("id"), "produto", "quantidade", "preco", "sale_date"
    )
    first = typed.withColumn("__rn", F.row_number().over(order)).filter(F.col("__rn") <= n)
    items = F.struct("__rn", F.struct("id", "produto", "quantidade", "preco", "sale_date").alias("row"))
    return first.groupBy("snapshot_date").agg(
        F.transform(F.array_sort(F.collect_list(items)), lambda x: x["row"]).alias("preview")
    )


def sales_consolidated_report(sales: DataFrame) -> DataFrame:
    """One report row per snapshot day, in date order; reruns never repeat a day."""
    return _day_summary(typed_sales(sales)).orderBy("snapshot_date")


def sales_daily_report(sales: DataFrame, day: dt.date | None = None, run_at: dt.datetime | None = None) -> DataFrame:
    """Report for one snapshot day (default: the latest day present)."""
    typed = typed_sales(sales)
    if day is None:
        latest = typed.agg(F.max("snapshot_date")).scalar()
        typed = typed.filter(F.col("snapshot_date") == latest)
    else:
        typed = typed.filter(F.col("snapshot_date") == F.lit(day))
    run_col = F.lit(run_at).cast("timestamp_ntz") if run_at else F.localtimestamp()
    summary = _day_summary(typed).drop("sales_rows")
    return summary.join(_day_preview(typed), "snapshot_date", "left").select(
        "snapshot_date",
        run_col.alias("run_at"),
        "first_sale_date",
        "last_sale_date",
        "distinct_products",
        "preview",
    )


def sales_monthly_revenue(sales: DataFrame) -> DataFrame:
    """Sales, units and revenue per product and month of sale, from all deliveries.

    Spellings of a product that differ in case or outer spaces are one.  A sale without a valid
    quantity or price brings no revenue and counts as unpriced.
    """
    revenue = F.col("quantidade").cast("decimal(10,0)") * F.col("preco")
    product = F.nullif(F.trim(F.lower("produto")), F.lit(""))
    return typed_sales(sales).groupBy(F.trunc("sale_date", "month").alias("month"), product.alias("product")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.coalesce(F.sum("quantidade"), F.lit(0)).alias("units"),
        F.coalesce(F.sum(revenue), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        F.count_if(revenue.isNull()).alias("unpriced"),
    )


def with_snapshot(sales: DataFrame) -> DataFrame:
    """Distinct delivered rows, text kept as delivered, with their snapshot day."""
    return sales.select("source_file", *DELIVERY_FIELDS).distinct().withColumn(
        "snapshot_date", snapshot_date(F.col("source_file"))
    )


# ---------------------------------------------------------------------------
# Jobs that read deliveries and write reports or archives
# ---------------------------------------------------------------------------


def read_deliveries(spark: SparkSession, paths: str | list[str], **options: str) -> DataFrame:
    """Delivered CSV files with the declared all-text schema and their file path."""
    df = spark.read.schema(DELIVERY_SCHEMA).options(**EXACT_CSV_READ, **options).csv(paths)
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def daily_report_job(
    spark: SparkSession,
    delivery_root: str,
    report_root: str,
    day: dt.date,
    run_at: dt.datetime | None = None,
) -> DataFrame:
    """Read one day's deliveries, write its report, replacing an earlier one.

    Only the files named for ``day`` are listed and read.  The report table
    is partitioned by ``snapshot_date`` and written with dynamic partition
    overwrite, so a rerun replaces just that day.
    """
    glob = f"{delivery_root.rstrip('/')}/*/dados_de_vendas_{day:%Y%m%d}.csv"
    report = sales_daily_report(read_deliveries(spark, glob), day, run_at)
    replace_partitions(report, report_root, "snapshot_date")
    stored = spark.read.parquet(report_root).filter(F.col("snapshot_date") == F.lit(day))
    return stored.select(*report.columns)


def sales_consolidated_report_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_consolidated_report(load_table(spark, root, "sales_daily"))


def sales_monthly_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_monthly_revenue(load_table(spark, root, "sales_daily"))


def sales_snapshot_archive_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Archive every day as gzip CSV partitioned by day; return the archive read back."""
    out = out or fresh_folder(spark, "sales_archive")
    archive_snapshot(with_snapshot(load_table(spark, root, "sales_daily")), out)
    schema = StructType([StructField(c, StringType()) for c in ["source_file", *DELIVERY_FIELDS]])
    back = spark.read.schema(schema).options(**EXACT_CSV_READ).csv(out)
    # Partition discovery is off with an explicit schema; read the day from the path.
    day = F.regexp_extract(F.col("_metadata.file_path"), r"snapshot_date=(\d{4}-\d{2}-\d{2})", 1)
    return back.select(F.to_date(day).alias("snapshot_date"), "source_file", *DELIVERY_FIELDS)


SALES_CONSOLIDATED_REPORT_SQL = """
WITH d AS (SELECT DISTINCT source_file, id, produto, quantidade, preco, data FROM sales_daily),
t AS (
  SELECT try_strptime(regexp_extract(source_file, '(\\d{8})\\.csv$', 1), '%Y%m%d')::DATE AS snapshot_date,
         produto, try_strptime(data, '%d/%m/%Y')::DATE AS sale_date
  FROM d
)
SELECT snapshot_date, min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date,
       count(DISTINCT produto) AS distinct_products, count(*) AS sales_rows
FROM t GROUP BY snapshot_date"""

SALES_MONTHLY_REVENUE_SQL = """
WITH s AS (
  SELECT DISTINCT source_file, id, date_trunc('month', try_strptime(data, '%d/%m/%Y'))::DATE AS month,
         nullif(trim(lower(produto), ' '), '') AS product, produto, data,
         CASE WHEN regexp_full_match(trim(quantidade), '[+-]?[0-9]+') THEN TRY_CAST(quantidade AS INTEGER) END AS q,
         TRY_CAST(preco AS DECIMAL(18,2)) AS p
  FROM sales_daily)
SELECT month, product, count(*) AS sales, coalesce(sum(q), 0) AS units, coalesce(sum(q * p), 0) AS revenue,
       count(*) FILTER (WHERE q IS NULL OR p IS NULL) AS unpriced
FROM s GROUP BY month, product"""

SALES_SNAPSHOT_ARCHIVE_SQL = """
SELECT DISTINCT try_strptime(regexp_extract(source_file, '(\\d{8})\\.csv$', 1), '%Y%m%d')::DATE AS snapshot_date,
       source_file, id, produto, quantidade, preco, data
FROM sales_daily"""
