"""Exact copies among documents, tracked by a stream whose keyed state never expires.

Documents are read as a file stream.  Its state lives on disk (RocksDB, saved under the given
folder) and holds one entry for each text: the digest, the number of documents with it, and the
place of the document that stays, as key, file and row.  A later run over the same folder
continues where the last one stopped and reads only files that are new.  Equal digests are combined
within each task before they reach the state, so a text that a large share of the documents have
is a few small rows.

A digest that occurs more than once is a hit, not yet a copy: the full texts of all hits are
compared byte by byte.  Should different texts share a digest, they are grouped by the text itself.

Defined cases: a NULL text counts as empty; of equal texts the document with the largest key stays
(NULL is the smallest; of rows that repeat a key, the later place), so exactly one row of each group is
kept.  No files may land while a run works.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cascata.session import fresh_folder

# State on disk, without the megabytes that each partition's store would reserve in advance.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the text in UTF-8."""
    return F.sha2(text, 256)


def _placed(rows: DataFrame, key: str, text: str, digest: Callable[[Column], Column]) -> DataFrame:
    content = F.coalesce(F.col(text), F.lit(""))
    place = F.struct(F.col(key).alias("id"), F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    return rows.select(place.alias("place"), content.alias("text"), digest(content).alias("digest"))


def remember(
    spark: SparkSession, path: str, folder: str, key: str, text: str, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Take all new files of the Parquet table at ``path`` into the state kept in ``folder``.

    Returns the whole state: digest, group_size and keep (id, file_path and row_index).
    """
    parent, name = path.rstrip("/").rsplit("/", 1)
    schema = spark.read.parquet(path).schema
    # A pattern that matches only the table, whether it is a single file or a folder.
    arriving = spark.readStream.schema(schema).parquet(f"{parent}/{{{name}}}")
    seen = _placed(arriving, key, text, digest).groupBy("digest").agg(F.max("place"), F.count(F.lit(1)))
    before = {name: spark.conf.get(name, None) for name in _STATE_SETTINGS}
    for name, value in _STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        stream = seen.writeStream.outputMode("update").format("noop").option("checkpointLocation", folder)
        stream.trigger(availableNow=True).start().awaitTermination()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    state = spark.read.format("statestore").load(folder)
    return state.select("key.digest", F.col("value.count").alias("group_size"), F.col("value.max").alias("keep"))


def find_copies(
    spark: SparkSession,
    path: str,
    folder: str,
    key: str = "doc_id",
    text: str = "text",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Every document of the Parquet table at ``path`` with the copy that stays.

    ``folder`` keeps the state between runs.  Returns the key, keep_id, group_size, kept and digest.
    """
    state = remember(spark, path, folder, key, text, digest)
    rows = _placed(spark.read.parquet(path), key, text, digest)
    hits = rows.join(state.filter(F.col("group_size") > 1), "digest", "left_semi")
    texts = hits.select("text").distinct().groupBy(digest(F.col("text")).alias("digest")).count()
    clashes = texts.filter(F.col("count") > 1).select("digest").checkpoint()
    slim = rows.select("place", "digest")
    if clashes.isEmpty():
        judged = slim.join(state, "digest")
    else:
        mixed = rows.join(clashes, "digest", "left_semi")
        groups = mixed.groupBy("text").agg(F.max("place").alias("keep"), F.count(F.lit(1)).alias("group_size"))
        judged = slim.join(state.join(clashes, "digest", "left_anti"), "digest").unionByName(
            mixed.join(groups, "text").drop("text")
        )
    return judged.select(
        F.col("place.id").alias(key),
        F.col("keep.id").alias("keep_id"),
        "group_size",
        (F.col("place") == F.col("keep")).alias("kept"),
        "digest",
    )


def copies_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of its equal texts, and the SHA-256 of its text."""
    found = find_copies(spark, f"{root.rstrip('/')}/documents.parquet", fresh_folder(spark, "copies"))
    return found.withColumnRenamed("digest", "text_sha256")
