"""Near-duplicate documents by SimHash, with pigeonring filtering of candidate pairs.

A document's fingerprint has 64 bits: each is the majority of that bit over the XXH64 hashes of
its word shingles.  Documents link when their fingerprints differ in at most ``MAX_BITS`` bits.

Candidates come from the pigeonring principle.  A fingerprint is a ring of ``RING`` segments.  If
two fingerprints differ in at most ``MAX_BITS`` bits, some segment starts a chain in which the
first l segments together differ in at most l * MAX_BITS / RING bits, for every l.  With more
segments than bits, such a chain starts with an equal segment, and its second segment differs in
at most one bit: that pair is an equality join.  Longer chains are then checked on the spot, and
only what is left is compared in full.

Equal fingerprints are collapsed before any join, so a group of copies of any size is one row.

Defined cases: texts without words (NULL and empty ones included) have fingerprint zero and link
like any other; rows with a repeated or NULL key are rows of their own; a component without any
key has a NULL id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cascata.operators.keys import connected_components
from cascata.session import checkpoint_root
from cascata.sources.files import load_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# Segments of the fingerprint as (lowest bit, width); there must be more of them than MAX_BITS.
RING = [(0, 13), (13, 13), (26, 13), (39, 13), (52, 12)]

# Shingles hashed at once, which bounds the memory that a very long text takes.
_BLOCK = 1 << 14


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text; ASCII letters are lower-cased, other white space separates."""
    # bytes.lower() and bytes.split() know ASCII only, which is what the fingerprint is defined on.
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(parts))
    spans = list(zip(starts[: len(parts) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True))
    counts = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for first in range(0, len(spans), _BLOCK):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans[first : first + _BLOCK]], dtype=">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(spans)).tobytes(), "big")


@F.arrow_udf(LongType())
def fingerprint_column(texts: pa.Array) -> pa.Array:
    """SimHash of each text as a signed 64-bit integer."""
    prints = [fingerprint(text.as_buffer().to_pybytes() if text.is_valid else b"") for text in texts]
    return pa.array(np.array(prints, dtype=np.uint64).view(np.int64))


def _segment(value: Column, place: int) -> Column:
    low, width = RING[place % len(RING)]
    return F.shiftrightunsigned(value, low).bitwiseAND((1 << width) - 1)


def _chain_fits(difference: Column, start: int) -> Column:
    """Whether the chain from segment ``start`` stays within its proportional budgets."""
    total, fits = F.lit(0), F.lit(True)
    for length in range(1, len(RING) + 1):
        total = total + F.bit_count(_segment(difference, start + length - 1))
        fits = fits & (total <= length * MAX_BITS // len(RING))
    return fits


def close_pairs(prints: DataFrame, column: str = "print") -> DataFrame:
    """Pairs (src, dst) of distinct fingerprints that differ in at most ``MAX_BITS`` bits."""
    value = F.col(column)
    exact, near = [], []
    for start in range(len(RING)):
        first, second = _segment(value, start), _segment(value, start + 1)
        width = RING[(start + 1) % len(RING)][1]

        def key(tail: Column, start: int = start, first: Column = first) -> Column:
            return F.lit(start).cast("long") * (1 << 26) + first * (1 << 13) + tail

        exact.append(key(second))
        near += [key(second)] + [key(second.bitwiseXOR(F.lit(1 << bit).cast("long"))) for bit in range(width)]
    left = prints.select(value.alias("src"), F.explode(F.array(*near)).alias("key"))
    right = prints.select(value.alias("dst"), F.explode(F.array(*exact)).alias("key"))
    difference = F.col("src").bitwiseXOR(F.col("dst"))
    start = F.shiftright("key", 26)
    fits = F.lit(False)
    for place in range(len(RING)):
        fits = fits | ((start == place) & _chain_fits(difference, place))
    return (
        left.join(right, "key")
        .filter((F.col("src") != F.col("dst")) & fits & (F.bit_count(difference) <= MAX_BITS))
        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .distinct()
    )


def near_duplicate_groups(prints: DataFrame) -> DataFrame:
    """Component of each distinct fingerprint: columns ``print`` and ``component_id``.

    ``prints`` has ``doc_id`` and ``print``; the component takes its smallest key as its id.
    """
    classes = prints.groupBy("print").agg(F.min("doc_id").alias("first_id")).checkpoint()
    linked = connected_components(close_pairs(classes)).withColumnRenamed("node", "print")
    joined = classes.join(linked, "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return joined.join(smallest, "component").select("print", "component_id", "component")


def simhash_job(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the smallest document that it is linked to."""
    checkpoint_root(spark)
    documents = load_table(spark, root, "documents")
    prints = documents.select("doc_id", fingerprint_column("text").alias("print")).checkpoint()
    return prints.join(near_duplicate_groups(prints), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, root: str | None = None) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest key (NULL last).

    Columns stay as they are.  Of rows that repeat with the same key and text one is kept.
    """
    checkpoint_root(spark)
    text_hash = F.xxhash64("text")
    prints = docs.select("doc_id", text_hash.alias("text_hash"), fingerprint_column("text").alias("print")).checkpoint()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    kept = (
        prints.join(near_duplicate_groups(prints), "print")
        .groupBy("component")
        .agg(F.min(order).alias("row"))
        .select(F.col("row.doc_id").alias("kept_id"), F.col("row.text_hash").alias("kept_hash"))
    )
    rows = docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]) & (text_hash == kept["kept_hash"]))
    return rows.dropDuplicates(["kept_id", "kept_hash"]).select(*[docs[c] for c in docs.columns])
