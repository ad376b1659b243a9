"""Compress vectors into short codes: product quantisation with dual-tree Lloyd rounds.

Components become integers, ``floor(SCALE * x)``, so every sum and distance is exact.  A vector is
cut into equal consecutive parts; each part position has a codebook of entries, and the code of a
part is the index of its nearest entry (squared Euclidean distance, ties to the lower index).

A round of Lloyd's algorithm assigns all parts and moves each entry to the mean of its parts.
Tasks build one tree over the parts that they hold and one over the entries.  Walking down both
at once, the distance between two bounding boxes rules out most combinations of nodes.  Where a
single entry is left for a whole node of parts, the node is assigned by its cached sum; what is
still uncertain at the leaves is settled with integer distances.  Only sums and counts per entry
leave the tasks, and only those of all entries (entries times vector length numbers) reach the
driver.

Defined cases: vectors that are NULL or empty, or hold NULL or non-finite components, are left
out, and so are those of another length than the vector with the smallest key.  Rows that share a
key count one by one; a NULL key sorts last.  With fewer vectors than entries the codebooks are
shorter; no vectors give no rows.  A component beyond ``LARGEST`` in size is an error, since
distances would no longer fit in 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cascata.session import checkpoint_root
from cascata.sources.files import load_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
LARGEST = 1 << 16
# Parts in a leaf of their tree, and vectors that one tree covers, which bounds the working memory.
LEAF = 16
TREE_ROWS = 8192


class BoxTree:
    """Balanced trees over several groups of points at once, stored level by level.

    ``points`` is (groups, count, width).  Node ``i`` of a level has the children ``2i`` and
    ``2i + 1``.  Groups are filled up with repetitions of their last point, which carry no weight.
    """

    def __init__(self, points: np.ndarray, leaf: int):
        groups, count, width = points.shape
        self.depth = max(0, int(np.ceil(np.log2(count / leaf))))
        self.leaf = -(-count // (1 << self.depth))
        size = self.leaf << self.depth
        order = np.broadcast_to(np.arange(size), (groups, size))
        first = np.arange(groups)[:, None]
        for level in range(self.depth):
            rows = size >> level
            values = points[first, np.minimum(order, count - 1)].reshape(-1, rows, width)
            widest = np.ptp(values, axis=1).argmax(axis=1)
            along = np.take_along_axis(values, widest[:, None, None], axis=2)[:, :, 0]
            halves = np.argpartition(along, rows // 2, axis=1)
            order = np.take_along_axis(order.reshape(-1, rows), halves, axis=1).reshape(groups, size)
        self.real = (order < count).reshape(-1, self.leaf)
        self.member = np.minimum(order, count - 1).reshape(-1, self.leaf)
        self.group = np.repeat(np.arange(groups), 1 << self.depth)
        self.points = points[self.group[:, None], self.member]
        low, high = self.points.min(axis=1), self.points.max(axis=1)
        sums, counts = (self.points * self.real[:, :, None]).sum(axis=1), self.real.sum(axis=1)
        self.levels = [(low, high, sums, counts)]
        for _ in range(self.depth):
            low, high = np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2])
            sums, counts = sums[::2] + sums[1::2], counts[::2] + counts[1::2]
            self.levels.insert(0, (low, high, sums, counts))


def nearest_entries(parts: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entry of every part, with the sums and counts of the parts of each entry.

    ``parts`` is (positions, vectors, width) and ``books`` (positions, entries, width).
    """
    positions, entries, width = books.shape
    tree, book = BoxTree(parts, LEAF), BoxTree(books, 1)
    codes = np.empty(parts.shape[:2], dtype=np.int64)
    sums = np.zeros((positions * entries, width), dtype=np.int64)
    counts = np.zeros(positions * entries, dtype=np.int64)
    # Pairs of a node of parts and a node of entries that may hold nearest ones; sorted by the former.
    node = other = np.arange(positions)
    for step in range(max(tree.depth, book.depth) + 1):
        level, detail = min(step, tree.depth), min(step, book.depth)
        low, high, node_sums, node_counts = tree.levels[level]
        entry_low, entry_high = book.levels[detail][:2]
        apart = np.maximum(0, np.maximum(entry_low[other] - high[node], low[node] - entry_high[other]))
        reach = np.maximum(entry_high[other] - low[node], high[node] - entry_low[other])
        starts = np.flatnonzero(np.diff(node, prepend=-1))
        surely = np.minimum.reduceat((reach * reach).sum(axis=1), starts)
        left = (apart * apart).sum(axis=1) <= np.repeat(surely, np.diff(starts, append=len(node)))
        node, other = node[left], other[left]
        if detail == book.depth:
            starts = np.flatnonzero(np.diff(node, prepend=-1))
            alone = np.diff(starts, append=len(node)) == 1
            whole, entry = node[starts[alone]], other[starts[alone]]
            slot = book.group[entry] * entries + book.member[entry, 0]
            np.add.at(sums, slot, node_sums[whole])
            np.add.at(counts, slot, node_counts[whole])
            leaves = 1 << (tree.depth - level)
            below = (whole[:, None] * leaves + np.arange(leaves)).ravel()
            codes[tree.group[below][:, None], tree.member[below]] = np.repeat(book.member[entry, 0], leaves)[:, None]
            unsure = np.repeat(~alone, np.diff(starts, append=len(node)))
            node, other = node[unsure], other[unsure]
        if not len(node):
            return codes, sums, counts
        if level < tree.depth:
            node, other = np.concatenate((2 * node, 2 * node + 1)), np.tile(other, 2)
        if detail < book.depth:
            node, other = np.tile(node, 2), np.concatenate((2 * other, 2 * other + 1))
        order = np.argsort(node, kind="stable")
        node, other = node[order], other[order]
    # Uncertain leaves; the entry's index in the lowest digits settles ties.
    starts = np.unique(node, return_index=True)[1]
    away = np.zeros((len(node), tree.leaf), dtype=np.int64)
    for place in range(width):
        step = tree.points[node, :, place] - book.points[other, 0, place][:, None]
        away += step * step
    best = np.minimum.reduceat(away * entries + book.member[other], starts) % entries
    leaf = node[starts]
    codes[tree.group[leaf][:, None], tree.member[leaf]] = best
    slot = (tree.group[leaf][:, None] * entries + best)[tree.real[leaf]]
    np.add.at(sums, slot, tree.points[leaf][tree.real[leaf]])
    np.add.at(counts, slot, 1)
    return codes, sums, counts


def _integer_parts(vectors: pa.Array, parts: int) -> Iterator[np.ndarray]:
    """Integer parts (positions, vectors, width) of the vectors, some thousand vectors at a time."""
    rows = len(vectors)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    whole = values.astype(np.int64).reshape(rows, parts, -1)
    for first in range(0, rows, TREE_ROWS):
        yield np.ascontiguousarray(whole[first : first + TREE_ROWS].transpose(1, 0, 2))


def _usable(vector: Column) -> Column:
    """Whether all components are present and finite; too large ones raise."""

    def fine(x: Column) -> Column:
        size = F.abs(x.cast("double"))
        finite = x.isNotNull() & ~F.isnan(x) & (size < float("inf"))
        too_large = F.raise_error(F.lit(f"a vector component is beyond {LARGEST} in size")).cast("boolean")
        return F.when(finite & (size > LARGEST), too_large).otherwise(finite)

    return F.coalesce((F.size(vector) > 0) & F.forall(vector, fine), F.lit(False))


def move_entries(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """One round: assign all parts, then put each entry at the floored mean of its parts."""
    positions, entries, width = books.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((positions * entries, width), np.int64), np.zeros(positions * entries, np.int64)
        for batch in batches:
            for parts in _integer_parts(batch.column("vector"), positions):
                _, more, number = nearest_entries(parts, books)
                sums += more
                counts += number
        slots = np.repeat(np.arange(positions * entries), width)
        places = np.tile(np.arange(width), positions * entries)
        columns = [slots, places, sums.ravel(), np.repeat(counts, width)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["slot", "place", "total", "count"])

    found = (
        vectors.select("vector")
        .mapInArrow(totals, "slot long, place long, total long, count long")
        .groupBy("slot", "place")
        .agg(F.sum("total").alias("total"), F.sum("count").alias("count"))
        .filter(F.col("count") > 0)
    )
    moved = books.reshape(-1, width).copy()
    for row in found.collect():  # at most one row for each number in the codebooks
        moved[row["slot"], row["place"]] = row["total"] // row["count"]
    return moved.reshape(books.shape)


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all numbers of the codebooks, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, key: str = "vec_id", column: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks (positions, entries, width) that decode them.

    Keeps the columns of ``vectors`` other than the vector itself and adds ``code`` (two hex digits a
    part) and ``error`` (squared distance to the decoded vector, in integer units).  Raises if
    the vectors cannot be cut into ``PARTS`` equal parts.
    """
    usable = vectors.withColumn("__vector", F.col(column)).filter(_usable(F.col("__vector")))
    first = usable.select(F.size("__vector").alias("width"), F.col(key), F.col("__vector").alias("vector")).orderBy(
        F.col(key).asc_nulls_last(), "vector"
    )
    smallest = first.limit(1).collect()
    width = smallest[0]["width"] if smallest else PARTS
    if width % PARTS:
        raise ValueError(f"vectors of length {width} cannot be cut into {PARTS} equal parts")
    usable = usable.filter(F.size("__vector") == width)
    start = [row["vector"] for row in first.filter(F.col("width") == width).limit(ENTRIES).collect()]
    books = np.floor(np.array(start, np.float64).reshape(len(start), PARTS, width // PARTS) * SCALE)
    books = np.ascontiguousarray(books.astype(np.int64).transpose(1, 0, 2))
    if start:
        for _ in range(ROUNDS):
            books = move_entries(usable.select(F.col("__vector").alias("vector")), books)

    @F.arrow_udf("struct<code string, error long>")
    def encode(column: pa.Array) -> pa.Array:
        codes, errors = [], []
        for parts in _integer_parts(column, PARTS) if len(column) else ():
            found, _, _ = nearest_entries(parts, books)
            gap = parts - books[np.arange(PARTS)[:, None], found]
            errors.append((gap * gap).sum(axis=(0, 2)))
            digits = found.T.astype(np.uint8).tobytes().hex()
            codes += [digits[i : i + 2 * PARTS] for i in range(0, len(digits), 2 * PARTS)]
        error = np.concatenate(errors) if errors else np.zeros(0, np.int64)
        return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(error)], ["code", "error"])

    kept = [c for c in vectors.columns if c not in (column, "code", "error")]
    coded = usable.select(*kept, encode("__vector").alias("__coded"))
    return coded.select(*kept, "__coded.code", "__coded.error"), books


def vector_codes_job(spark: SparkSession, root: str) -> DataFrame:
    """Code and error of every vector, the error of all vectors of its label, and the codebooks' digest."""
    checkpoint_root(spark)
    coded, books = compress(load_table(spark, root, "embeddings").select("vec_id", "embedding", "label"))
    coded = coded.checkpoint()
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, coded["label"].eqNullSafe(labels["of"])).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")
    )
