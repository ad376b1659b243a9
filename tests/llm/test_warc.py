"""Round trips through archives, for any cut of the files into ranges."""

import hashlib
import os

import pytest

from cascata.llm import warc

LONG = "<p>é</p>" * 400


@pytest.fixture(scope="module")
def pages():
    noise = os.urandom(60_000).hex()
    rows = [(1, "http://a/1", LONG), (2, "http://a/2\r\nWARC-Type: x", LONG), (3, None, LONG), (None, "http://a/n", LONG)]
    rows += [(4, "u", None), (5, "u", ""), (6, "u", "short"), (7, "u", "short"), (8, "u", "\r\n\r\nWARC/1.1\r\n" * 90)]
    rows += [(i, "http://b", noise[i:]) for i in range(9, 40)]
    return rows


def expected(rows):
    result = []
    for key, _, html in rows:
        payload = (html or "").encode()
        first = max(k for k, _, h in rows if h == html and k is not None)
        revisit = len(payload) >= 1000 and key != first
        result.append((key, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", first if revisit else None))
    return sorted(result, key=str)


def test_round_trip(spark, pages, scratch):
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    assert sorted(map(tuple, warc.warc_job(spark, scratch).collect()), key=str) == expected(pages)


@pytest.mark.parametrize("size", [701, 30_011, 1 << 30])
def test_ranges_own_each_record_once(spark, pages, scratch, size):
    df = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    files = warc.write_archives(df, f"{scratch}/archive")
    records = warc.read_archives(files, size).collect()
    assert len(records) == len(pages) == sum(r.records for r in files.collect())
    texts = sorted((h or "") for _, _, h in pages)
    full = {r.payload_digest: r.payload for r in records if r.record_type == "response"}
    assert sorted(full[r.payload_digest].decode() for r in records) == texts


def test_chance_magic_numbers_are_skipped(tmp_path):
    import pyarrow as pa

    page = {"page_id": 1, "url": None, "html": "x", "digest": "d", "refers_to": None}
    record = warc._record(page, "2020-01-01T00:00:00Z")
    path = tmp_path / "a.warc.gz"
    path.write_bytes(b"\x1f\x8b\x08junk" + record + b"\x1f\x8b\x08" + record + b"\x1f\x8b")
    with pa.OSFile(str(path)) as file:
        assert len(list(warc._members(file, 0, path.stat().st_size))) == 2


def test_empty_table(spark, scratch):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(df, f"{scratch}/none")).count() == 0


def test_folders_by_scheme(spark):
    assert [warc.arrow_address(uri) for uri in ("s3a://b/s3a://c", "file:///a", "/a")] == ["s3://b/s3a://c", "file:///a", "/a"]
    df = spark.createDataFrame([], "page_id long, url string, html string")
    with pytest.raises(ValueError, match="wasbs"):
        warc.write_archives(df, "wasbs://container@account/a")
