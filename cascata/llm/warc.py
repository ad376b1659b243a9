"""WARC archives of web pages: a deduplicating writer and a splittable reader.

Every record is a gzip member of its own.  Pages with equal payloads share one ``response`` record;
the others become ``revisit`` records that name it.  The reader does not need an index: a task
gets a byte range of a file, scans it for the gzip magic number, validates each candidate by
decoding its header, and owns the records that start inside its range, reading past the end of
the range for the last one.  One large archive is thus read by many tasks.

The writer's tasks write to new file names, and only the manifest, stored by Spark, says which
files count; a task that was lost or ran twice leaves files that nobody reads.

Defined cases: a NULL page is an empty payload; a NULL address is left out of its record; control
characters in an address are percent-encoded; a page key may be NULL or repeat, and all rows with
the largest key of a payload are responses.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cascata.session import fresh_folder
from cascata.sources.files import load_table

# Smaller payloads are stored each time: a revisit record would not be shorter.
REVISIT_BYTES = 1000
FILE_BYTES = 1 << 30
RANGE_BYTES = 8 << 20

_MAGIC = b"\x1f\x8b\x08"
_READ = 1 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_URN = "urn:page:"


def arrow_address(uri: str) -> str:
    """The address under which Arrow knows a folder that Spark calls ``s3a://`` or ``s3n://``."""
    return re.sub(r"^s3[an]://", "s3://", uri)


def storage(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a folder or file and the path within it.

    Keys and region of S3 storage come from its usual environment variables.
    """
    try:
        return pyarrow.fs.FileSystem.from_uri(arrow_address(uri))
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError) as error:
        raise ValueError(f"archives need a folder on a shared disk, s3a://, gs:// or hdfs:// (with libhdfs), not {uri}") from error


def _record(page: dict[str, object], date: str) -> bytes:
    payload = (page["html"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    block = http if revisit else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{_PAGE_URN}{'' if page['page_id'] is None else page['page_id']}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{page['digest']}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if page["url"] is not None:
        address = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", str(page["url"]))
        lines.append(f"WARC-Target-URI: {address}")
    if revisit:
        lines += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <{_PAGE_URN}{page['refers_to']}>"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, date: datetime | None = None) -> DataFrame:
    """Write one record for each row (page_id, url, html); returns the manifest (path, bytes, records).

    ``folder`` must be one that every task can reach: a shared disk, ``s3a://``, ``gs://`` or
    ``hdfs://`` (which needs libhdfs).  Any other is refused before work starts.
    """
    storage(folder)
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    large = F.coalesce(F.octet_length("html"), F.lit(0)) >= REVISIT_BYTES
    repeated = (
        rows.filter(large)
        .groupBy("digest")
        .agg(F.count(F.lit(1)).alias("copies"), F.max("page_id").alias("first_id"))
        .filter((F.col("copies") > 1) & F.col("first_id").isNotNull())
        .select("digest", "first_id")
    )
    linked = rows.join(repeated, "digest", "left")
    refers = F.when(large & ~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = storage(folder)
        store.create_dir(root, recursive=True)
        out, path, size, records, files = None, "", 0, 0, []
        for batch in batches:
            for place in range(len(batch)):
                member = _record(batch.slice(place, 1).to_pylist()[0], stamp)
                if out is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    path = f"{folder}/{name}"
                    out, size, records = store.open_output_stream(f"{root}/{name}", compression=None), 0, 0
                out.write(member)
                size, records = size + len(member), records + 1
                if size >= FILE_BYTES:
                    out.close()
                    files.append((path, size, records))
                    out = None
        if out is not None:
            out.close()
            files.append((path, size, records))
        if files:
            names, sizes, counts = zip(*files, strict=True)
            yield pa.record_batch({"path": names, "bytes": sizes, "records": counts})

    manifest = f"{folder}/manifest"
    chosen = linked.select("page_id", "url", "html", "digest", refers.alias("refers_to"))
    chosen.mapInArrow(write, "path string, bytes long, records long").write.parquet(manifest)
    return pages.sparkSession.read.parquet(manifest)


def _members(file: pa.NativeFile, start: int, stop: int) -> Iterator[bytes]:
    """Decoded WARC records whose gzip member starts in [start, stop)."""
    place, window = start, b""  # ``window`` holds the file's bytes from ``place`` on
    while place < stop:
        if len(window) < len(_MAGIC):
            file.seek(place + len(window))
            more = file.read(_READ)
            window += more
            if len(window) < len(_MAGIC):
                return
        found = window.find(_MAGIC)
        if found < 0:
            # The last bytes may begin a magic number that the next read completes.
            cut = len(window) - len(_MAGIC) + 1
            place, window = place + cut, window[cut:]
            file.seek(place + len(window))
            more = file.read(_READ)
            if not more:
                return
            window += more
            continue
        place, window = place + found, window[found:]
        if place >= stop:
            return
        record, length = _decode(file, place, window)
        if record is None:
            place, window = place + 1, window[1:]
        else:
            yield record
            place, window = place + length, window[length:]


def _decode(file: pa.NativeFile, place: int, window: bytes) -> tuple[bytes | None, int]:
    """The record whose member starts at ``place`` and the member's length, or None if it is none."""
    unpacker, parts, read, head = zlib.decompressobj(31), [], 0, b""
    while True:
        if not window:
            file.seek(place + read)
            window = file.read(_READ)
            if not window:
                return None, 0
        try:
            # A small first step, so that chance magic numbers cost little.
            part = unpacker.decompress(window, 0 if len(head) >= 5 else 512)
        except zlib.error:
            return None, 0
        left = unpacker.unconsumed_tail or unpacker.unused_data
        read += len(window) - len(left)
        parts.append(part)
        if len(head) < 5:
            head += part
            if not b"WARC/".startswith(head[:5]):
                return None, 0
        if unpacker.eof:
            return (b"".join(parts), read) if len(head) >= 5 else (None, 0)
        window = left


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.lower(): value.strip() for name, value in pairs}


_RECORD = pa.schema(
    [
        ("record_type", pa.string()),
        ("record_id", pa.string()),
        ("target_uri", pa.string()),
        ("refers_to", pa.string()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def _parse(record: bytes) -> dict[str, object]:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"].strip("<>"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        # A revisit has no payload; what it says about the full one counts.
        "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest(),
        "payload_bytes": int(_fields(http)["content-length"]) if revisit else len(payload),
        "payload": None if revisit else payload,
    }


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Records of the archives listed in ``files`` (path, bytes), one row each.

    Columns: record_type, record_id, target_uri, refers_to, payload_digest (SHA-1 in hex),
    payload_bytes and payload; the digest of a response is computed from the payload as read.
    """
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long")))
    ranges = files.filter("bytes > 0").select("path", "bytes", starts.alias("start"))
    total = ranges.count()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                store, path = storage(part["path"])
                rows, held = [], 0
                with store.open_input_file(path) as file:
                    for record in _members(file, part["start"], min(part["start"] + range_bytes, part["bytes"])):
                        rows.append(_parse(record))
                        held += len(record)
                        if held >= RANGE_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, _RECORD)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, _RECORD)

    schema = (
        "record_type string, record_id string, target_uri string, refers_to string, "
        "payload_digest string, payload_bytes long, payload binary"
    )
    return ranges.repartition(max(1, total)).mapInArrow(read, schema)


def warc_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page and list the records as read back."""
    folder = fresh_folder(spark, "warc")
    pages = load_table(spark, root, "pages").select("page_id", "url", "html")
    records = read_archives(write_archives(pages, folder))

    def page(urn: str):
        return F.nullif(F.substring_index(urn, ":", -1), F.lit("")).cast("long")

    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
