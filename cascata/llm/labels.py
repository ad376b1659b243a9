"""Labelled samples and evaluation folds for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(key: str, folds: int) -> Column:
    """Fold of a row: CRC-32 of its key as text, modulo ``folds`` (a NULL key counts as empty text)."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Texts of at most ``rows`` labelled documents, picked by a hash of their key.

    Returns ``place`` (the hash), ``text`` and ``label``.  Rows without a key, label or text are
    left out; of several labels of one document the largest counts.  Only keys and labels are
    sorted for the choice; since ``rows`` bounds them, they can travel to every task that reads
    documents.
    """
    chosen = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .withColumn("place", F.xxhash64("doc_id"))
        .orderBy("place", "doc_id")
        .limit(rows)
    )
    texts = documents.select("doc_id", "text").filter(F.col("text").isNotNull())
    return texts.join(F.broadcast(chosen), "doc_id").select("place", "text", "label")
