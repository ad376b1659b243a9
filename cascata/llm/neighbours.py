"""Approximate nearest neighbours by collision counting over single projections.

Rows are cut into blocks of bounded size.  Each block is indexed once and then searched by a stream
of queries, so memory does not grow with the table.  In a block the unit vectors are projected on
fixed random directions, and each projection is kept as a sorted array.  A query opens a window around its own
place in every array.  A vector collides once for each window that holds it; the windows widen
step by step (virtual rehashing: no array is built again) until enough vectors have collided in
``THRESHOLD`` of the projections.  All of those are verified with their exact cosine.  Equal
vectors are counted as one, so a large group of copies cannot end the search early, and there is
no cap on verified vectors.

Defined cases: vectors that are NULL, empty or zero, or hold NULL or non-finite components, take
no part; vectors of different lengths are never compared; each row is a candidate of its own, also
when its key repeats; equal scores are ranked by the smaller key (a NULL key first).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cascata.session import checkpoint_root
from cascata.sources.files import load_table

PROJECTIONS = 96
# Share of the projections in which a vector must collide before it is verified.
THRESHOLD = 0.7
# The windows stop widening when this share of a block's distinct vectors has been verified.
ENOUGH = 0.05
# First half-width of the windows, in standard deviations of a projection, and its growth.
FIRST_WIDTH = 1.0
GROWTH = 1.15
# A block's rows and their components are held in memory; its queries are not.
BLOCK_ROWS = 32768
BLOCK_VALUES = 1 << 22
# More queries than this are shared out over several tasks, each with its own copy of the rows.
BLOCK_QUERIES = 1 << 17

_BLOCK = ["width", "row_block", "query_block"]
_SCHEMA = "query_row long, query_id long, vec_id long, score double"


def takes_part(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, not all of them zero."""
    value = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False))


class CollisionIndex:
    """Sorted projections of distinct unit vectors."""

    def __init__(self, units: np.ndarray, seed: int = 17):
        random = np.random.default_rng(seed)
        width = units.shape[1]
        # Orthogonal directions, as many sets of them as it takes, tell more than independent ones.
        sets = [np.linalg.qr(random.normal(size=(width, width)))[0] for _ in range(-(-PROJECTIONS // width))]
        self.directions = np.concatenate(sets, axis=1)[:, :PROJECTIONS]
        places = (units @ self.directions).T
        self.order = np.argsort(places, axis=1, kind="stable")
        self.places = np.take_along_axis(places, self.order, axis=1)
        self.size = len(units)
        self.first_width = FIRST_WIDTH * width**-0.5

    def candidates(self, unit: np.ndarray, least: int) -> np.ndarray:
        """Vectors that collide often enough once at least ``least`` of them do (or all have)."""
        centres = unit @ self.directions
        counts = np.zeros(self.size, dtype=np.int64)
        low = high = np.array([np.searchsorted(p, c) for p, c in zip(self.places, centres, strict=True)])
        width = self.first_width
        while True:
            new_low = np.array([np.searchsorted(p, c - width) for p, c in zip(self.places, centres, strict=True)])
            new_high = np.array([np.searchsorted(p, c + width, "right") for p, c in zip(self.places, centres, strict=True)])
            parts = [o[a:b] for o, a, b in zip(self.order, new_low, low, strict=True)]
            parts += [o[a:b] for o, a, b in zip(self.order, high, new_high, strict=True)]
            counts += np.bincount(np.concatenate(parts), minlength=self.size)
            low, high = new_low, new_high
            found = np.flatnonzero(counts >= THRESHOLD * len(centres))
            if len(found) >= least or len(found) == self.size:
                return found
            width *= GROWTH


class Block:
    """The rows of one block, ready to be searched by any number of queries."""

    def __init__(self, rows: pa.Table, top: int):
        self.top = top
        self.vec_ids, self.rows = rows["vec_id"], rows["row"].to_numpy()
        # Rows of equal vectors lie together, smallest key first.
        self.keys = rows["vec_id"].to_pandas().astype("Int64").fillna(np.iinfo(np.int64).min).to_numpy(np.int64)
        distinct, group = np.unique(_matrix(rows["vector"]), axis=0, return_inverse=True)
        self.members = np.lexsort((self.rows, self.keys, group))
        self.begin = np.searchsorted(group[self.members], np.arange(len(distinct) + 1))
        # Scaling by the largest component first keeps very large and very small vectors finite.
        self.scaled = distinct / np.abs(distinct).max(axis=1, keepdims=True)
        self.norms = np.sqrt((self.scaled * self.scaled).sum(axis=1))
        self.index = CollisionIndex(self.scaled / self.norms[:, None])
        self.least = min(len(distinct), top + 1 + int(ENOUGH * len(distinct)))

    def nearest(self, vector: np.ndarray, own_row: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the best rows for one query, best first."""
        top, begin = self.top, self.begin
        vector = vector / np.abs(vector).max()
        norm = np.sqrt((vector * vector).sum())
        found = self.index.candidates(vector / norm, self.least)
        scores = (self.scaled[found] * vector).sum(axis=1) / (self.norms[found] * norm)
        # The best top + 1 distinct scores hold the answer, whatever the query's own row is.
        limit = np.partition(scores, -min(top + 1, len(scores)))[-min(top + 1, len(scores))]
        good = scores >= limit
        picked = [self.members[begin[g] : min(begin[g + 1], begin[g] + top + 1)] for g in found[good]]
        near, score = np.concatenate(picked), np.repeat(scores[good], [len(p) for p in picked])
        other = self.rows[near] != own_row
        near, score = near[other], score[other]
        best = np.lexsort((self.keys[near], -score))[:top]
        return near[best], score[best]

    def search(self, queries: pa.Table) -> pa.Table:
        """The best rows of this block for each query."""
        pairs = zip(_matrix(queries["vector"]), queries["row"].to_numpy(), strict=True)
        results = [self.nearest(vector, row) for vector, row in pairs]
        query = pa.array(np.repeat(np.arange(len(results)), [len(near) for near, _ in results]))
        return pa.table(
            {
                "query_row": queries["row"].take(query),
                "query_id": queries["vec_id"].take(query),
                "vec_id": self.vec_ids.take(pa.array(np.concatenate([near for near, _ in results]))),
                "score": np.concatenate([score for _, score in results]),
            }
        )


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def search_blocks(batches: Iterator[pa.RecordBatch], top: int) -> Iterator[pa.RecordBatch]:
    """Search blocks that arrive one after another, in each the rows first and then its queries.

    Only the rows of one block are held; queries pass through batch by batch.
    """
    current, rows, block = None, [], None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        marks = np.stack([table[name].to_numpy() for name in (*_BLOCK, "asks")], axis=1)
        cuts = np.flatnonzero((marks[1:] != marks[:-1]).any(axis=1)) + 1
        for begin, end in zip([0, *cuts], [*cuts, len(table)], strict=True):
            if begin == end:
                continue
            *place, asks = marks[begin]
            part = table.slice(begin, end - begin)
            if place != current:
                current, rows, block = place, [], None
            if not asks:
                rows.append(part)
            elif rows or block:
                if block is None:
                    block, rows = Block(pa.concat_tables(rows), top), []
                yield from block.search(part).to_batches()


def nearest(vectors: DataFrame, is_query: Column, top: int = 5) -> DataFrame:
    """The ``top`` nearest rows (largest cosine) of each row for which ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns query_id, rank (from 1), vec_id, score.
    """
    checkpoint_root(vectors.sparkSession)
    # Stored once, so that a row keeps its number when a lost task runs again.
    stored = (
        vectors.filter(takes_part(F.col("embedding")))
        .select(
            F.monotonically_increasing_id().alias("row"),
            F.col("vec_id").cast("long").alias("vec_id"),
            F.col("embedding").cast("array<double>").alias("vector"),
            F.size("embedding").cast("long").alias("width"),
            F.coalesce(is_query, F.lit(False)).alias("is_query"),
        )
        .checkpoint()
    )
    rows, values, asked = stored.agg(
        F.count(F.lit(1)), F.coalesce(F.sum("width"), F.lit(0)), F.count_if(F.col("is_query"))
    ).first()
    row_blocks = max(-(-rows // BLOCK_ROWS), -(-values // BLOCK_VALUES), 1)
    query_blocks = max(-(-asked // BLOCK_QUERIES), 1)

    def one(count: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(count).cast("long"))

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    fields = ["row", "vec_id", "vector", "width"]
    data = stored.select(
        *fields, one(row_blocks).alias("row_block"), each(query_blocks).alias("query_block"), F.lit(0).cast("long").alias("asks")
    )
    queries = stored.filter("is_query").select(
        *fields, each(row_blocks).alias("row_block"), one(query_blocks).alias("query_block"), F.lit(1).cast("long").alias("asks")
    )
    blocks = data.union(queries).repartition(row_blocks * query_blocks, *_BLOCK).sortWithinPartitions(*_BLOCK, "asks")
    # Stored, so that the search runs once whatever is asked of its result.
    found = blocks.mapInArrow(lambda batches: search_blocks(batches, top), _SCHEMA).checkpoint()
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), F.asc("vec_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("query_id", "rank", "vec_id", "score")


def neighbours_job(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, searched among all."""
    return nearest(load_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
