"""Exact copies against plain grouping of texts, over files that arrive in turns."""

import hashlib

import pytest
from pyspark.sql import functions as F

from cascata.llm import copies

FIRST = [(3, "one"), (9, "One"), (4, "one"), (8, None), (2, ""), (1, "é\n"), (7, "x" * 300_000), (6, "x" * 300_000)]
SECOND = [(5, "one"), (10, "x" * 300_000 + "y"), (12, "x" * 300_000), (None, "lone"), (None, "one"), (11, ""), (11, "")]


def wanted(rows):
    groups = {}
    for key, text in rows:
        groups.setdefault(text or "", []).append(key)
    best = {t: max(k for k in keys if k is not None) if any(keys) else None for t, keys in groups.items()}
    return sorted(((k, best[t or ""], len(groups[t or ""])) for k, t in rows), key=str)


@pytest.mark.parametrize("digest", [copies.sha256, lambda text: F.length(text).cast("string")])
def test_files_that_arrive_in_turns(spark, scratch, digest):
    """Also with a digest that many different texts share."""
    table, seen = f"{scratch}/table", []
    for rows in (FIRST, SECOND, []):
        if rows:
            df = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, digest string")
            df.repartition(3).write.mode("append").parquet(table)
        seen += rows
        found = copies.find_copies(spark, table, f"{scratch}/state", digest=digest).collect()
        assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in found), key=str) == wanted(seen)
        # One row of each group is kept, and it has the key that stays.
        kept = [r for r in found if r.kept]
        assert len(kept) == len({t or "" for _, t in seen})
        assert all(r.doc_id == r.keep_id for r in kept)


def test_digests_and_empty_table(spark, scratch):
    spark.createDataFrame(FIRST, "doc_id long, text string").coalesce(1).write.parquet(f"{scratch}/documents.parquet")
    texts = {k: hashlib.sha256((t or "").encode()).hexdigest() for k, t in FIRST}
    assert {r.doc_id: r.text_sha256 for r in copies.copies_job(spark, scratch).collect()} == texts
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/empty/documents.parquet")
    assert copies.copies_job(spark, f"{scratch}/empty").count() == 0
