"""Daily sales reports that follow corrected files, delivered again under their old name.

A file stream reads each path once, so it never sees a correction.  Every run therefore lists the
deliveries and notes what arrived: a file is an arrival if its content differs from what was last
noted under its name.  The notes are themselves a stream.  For each arrival the report of its day is
made anew from the current content of that day's files, so nothing of a replaced version remains.

Progress lives in the given folder.  A run that is stopped resumes there; a file that is delivered
again unchanged, or noted twice after a stop, changes nothing.  Names, sizes and times tell
which files to look at, so a change that keeps a file's size and its time to the millisecond is missed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cascata.plans.sales import DELIVERY_FIELDS, read_deliveries, sales_consolidated_report, snapshot_date
from cascata.sources.sinks import complete_folders, replace_partitions

_ARRIVAL = "path string, length long, modified timestamp, rows long, content string"


def _same_file(path: Column) -> Column:
    """A path without the scheme and host that some readers add."""
    return F.regexp_replace(path, "^[a-z0-9]+:(//[^/]*)?/", "/")


def _day_files(spark: SparkSession, deliveries: str, days: list[dt.date]) -> DataFrame:
    """Current content of all files of the given days."""
    # A filter on names lists each folder once; as a path, every day would be a listing of its own.
    names = f"dados_de_vendas_{{{','.join(f'{day:%Y%m%d}' for day in days)}}}.csv"
    return read_deliveries(spark, f"{deliveries}/*", pathGlobFilter=names)


def note_arrivals(spark: SparkSession, deliveries: str, notes: str) -> None:
    """Append one row to ``notes`` for each new, changed or newly dated file."""
    listed = spark.read.format("binaryFile").load(f"{deliveries}/*/*.csv").select(
        _same_file(F.col("path")).alias("path"), "length", F.col("modificationTime").alias("modified")
    )
    if complete_folders(spark, notes):
        known = spark.read.schema(_ARRIVAL).parquet(f"{notes}/run=*")
        listed = listed.join(known, ["path", "length", "modified"], "left_anti")
    listed = listed.withColumn("day", snapshot_date(F.col("path"))).filter("day is not null").checkpoint()
    # As many days as deliveries were dated with, whatever the number of files.
    days = [row.day for row in listed.select("day").distinct().collect()]
    if not days:
        return
    # Equal rows in any order are equal content; the sum counts repeated rows too.
    content = F.sum(F.xxhash64(*DELIVERY_FIELDS).cast("decimal(38,0)")).cast("string").alias("content")
    read = _day_files(spark, deliveries, days).groupBy(_same_file(F.col("source_file")).alias("path"))
    found = listed.join(read.agg(F.count(F.lit(1)).alias("rows"), content), "path", "left")
    number = len(complete_folders(spark, notes))
    found.select("path", "length", "modified", F.coalesce("rows", F.lit(0)).alias("rows"), "content").write.mode(
        "overwrite"
    ).parquet(f"{notes}/run={number:06d}")


def file_versions(notes: DataFrame) -> DataFrame:
    """How many different contents followed each other under the names of each day."""
    content = F.struct("rows", "content")
    before = F.lag(content).over(Window.partitionBy("path").orderBy("modified", "rows", "content"))
    fresh = notes.withColumn("before", before).filter(~content.eqNullSafe(F.col("before")))
    return fresh.groupBy(snapshot_date(F.col("path")).alias("snapshot_date")).agg(F.count(F.lit(1)).alias("file_versions"))


def report_redelivered_sales(spark: SparkSession, deliveries: str, folder: str, max_files: int = 1000) -> DataFrame:
    """Bring the stored reports up to date with all deliveries and return them.

    ``deliveries`` holds ``<store>/dados_de_vendas_yyyyMMdd.csv``; ``folder`` keeps notes, progress and reports.
    """
    deliveries, notes, reports = deliveries.rstrip("/"), f"{folder}/notes", f"{folder}/reports"
    note_arrivals(spark, deliveries, notes)

    def renew(batch: DataFrame, _: int) -> None:
        session = batch.sparkSession
        days = [row.day for row in batch.select(snapshot_date(F.col("path")).alias("day")).distinct().collect()]
        if not days:
            return
        noted = session.read.schema(_ARRIVAL).parquet(f"{notes}/run=*")
        versions = file_versions(noted.filter(snapshot_date(F.col("path")).isin(days)))
        report = sales_consolidated_report(_day_files(session, deliveries, days))
        replace_partitions(report.join(versions, "snapshot_date"), reports, "snapshot_date")

    arrivals = spark.readStream.schema(_ARRIVAL).option("maxFilesPerTrigger", max_files).parquet(f"{notes}/run=*")
    stream = arrivals.writeStream.foreachBatch(renew).option("checkpointLocation", f"{folder}/progress")
    stream.trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(reports).select(
        "snapshot_date", "first_sale_date", "last_sale_date", "distinct_products", "sales_rows", "file_versions"
    )
