"""Finds passages of evaluation items in documents, by SimHash of item-sized windows.

For every item length the document is read in windows of that many words.  A window's fingerprint
is the SimHash of its words.  Fingerprints are cut into ``BLOCKS`` parts, and the index holds each
part of each item as it is and with one bit changed.  Two fingerprints within ``RADIUS`` bits have
a part that differs in one bit at most, so all items within the radius are found.  They are
then compared by the exact similarity of word shingles, each weighted by how often it occurs.

A window can only reach that similarity if most of its shingles occur in items of its length,
which one running sum tells for all windows.  Only such windows get a fingerprint.

Items are handled in blocks of a bounded size, each a pass over the documents, so any number of
them can be searched.

Defined cases: NULL and empty documents hold nothing; items of fewer words than a shingle are
skipped, since they would match ordinary phrases; a document shorter than an item is one window.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cascata.llm import words
from cascata.sources.files import load_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Of the shingles of a window that is no longer than an item, at least this share is in the item.
SHARED = 2 * SIMILARITY / (1 + SIMILARITY)
BLOCKS = 12
RADIUS = 2 * BLOCKS - 1
BLOCK_ITEMS = 4096
BLOCK_BYTES = 32 << 20

_FILTER_BITS = 20
# Words of windows that are fingerprinted at once.
_WINDOW_WORDS = 1 << 16
# Where each part of a fingerprint begins, and its end.
_CUTS = [round(64 * part / BLOCKS) for part in range(BLOCKS + 1)]


def fingerprints(hashes: np.ndarray) -> np.ndarray:
    """SimHash of each row of word hashes: every bit is that of most words."""
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(*hashes.shape, 8), axis=2)
    return np.packbits(2 * bits.sum(axis=1, dtype=np.int64) > hashes.shape[1], axis=1).view(">u8").ravel().astype(np.uint64)


def similarity(first: np.ndarray, second: np.ndarray) -> float:
    """Weighted Jaccard similarity of two lists of shingles, weights being their counts."""
    values, place = np.unique(np.concatenate((first, second)), return_inverse=True)
    a = np.bincount(place[: len(first)], minlength=len(values))
    b = np.bincount(place[len(first) :], minlength=len(values))
    return float(np.minimum(a, b).sum() / np.maximum(a, b).sum())


class PrintIndex:
    """Multi-index over the fingerprints of items of one length."""

    def __init__(self, items: list[int], prints: np.ndarray, shingles: np.ndarray):
        self.items, self.prints, self.shingles = np.array(items), prints, shingles
        self.blocks = []
        for low, high in zip(_CUTS, _CUTS[1:], strict=False):
            changes = np.array([0, *(1 << bit for bit in range(high - low))], dtype=np.uint64)
            keys = (self._part(prints, low, high)[:, None] ^ changes).ravel()
            order = np.argsort(keys, kind="stable")
            self.blocks.append((low, high, keys[order], order // len(changes)))

    @staticmethod
    def _part(prints: np.ndarray, low: int, high: int) -> np.ndarray:
        return (prints >> np.uint64(low)) & np.uint64((1 << (high - low)) - 1)

    def near(self, prints: np.ndarray) -> list[tuple[int, int]]:
        """(window, item) pairs within the radius."""
        pairs = []
        for low, high, keys, owners in self.blocks:
            part = self._part(prints, low, high)
            first = np.searchsorted(keys, part)
            counts = np.searchsorted(keys, part, "right") - first
            window = np.repeat(np.arange(len(prints)), counts)
            owner = owners[np.arange(len(window)) + np.repeat(first - np.cumsum(counts) + counts, counts)]
            close = np.bitwise_count(self.prints[owner] ^ prints[window]) <= RADIUS
            pairs.append(window[close] * len(self.prints) + owner[close])
        window, owner = np.divmod(np.unique(np.concatenate(pairs)), len(self.prints))
        return list(zip(window.tolist(), self.items[owner].tolist(), strict=True))


class ItemIndex:
    """Items by length, with the fingerprints and the shingles of those of each length."""

    def __init__(self, ids: list[int | None], texts: list[str | None]):
        self.ids, self.shingles = [], []
        same: dict[int, list[tuple[int, np.ndarray]]] = {}
        for item, text in zip(ids, texts, strict=True):
            hashes = words.split(pa.array([text or ""], pa.large_string())).hashes
            if len(hashes) >= SHINGLE_WORDS:
                same.setdefault(len(hashes), []).append((len(self.ids), fingerprints(hashes[None])))
                self.ids.append(item)
                self.shingles.append(words.windows(hashes, SHINGLE_WORDS))
        self.lengths: dict[int, PrintIndex] = {}
        for length, held in sorted(same.items()):
            items = [item for item, _ in held]
            shingles = np.unique(np.concatenate([self.shingles[item] for item in items]))
            self.lengths[length] = PrintIndex(items, np.concatenate([p for _, p in held]), shingles)
        self.known = np.unique(np.concatenate([*self.shingles, np.zeros(0, np.uint64)]))
        self.maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.maybe[self.known >> np.uint64(64 - _FILTER_BITS)] = True

    def _known(self, shingles: np.ndarray) -> np.ndarray:
        flags = self.maybe[shingles >> np.uint64(64 - _FILTER_BITS)]
        at = np.flatnonzero(flags)
        flags[at] = np.isin(shingles[at], self.known)
        return flags

    def passages(self, hashes: np.ndarray, flags: np.ndarray) -> list[dict[str, object]]:
        """The best passage of each item that the words of one document hold."""
        total = np.concatenate(([0], np.cumsum(flags)))
        shingles = words.windows(hashes, SHINGLE_WORDS)
        best: dict[int, tuple[float, int, int]] = {}
        for length, index in self.lengths.items():
            size = min(length, len(hashes))
            count = size - SHINGLE_WORDS + 1
            least = math.ceil(SHARED * count - 1e-9)
            if (total[count:] - total[:-count]).max() < least:
                continue
            held = np.concatenate(([0], np.cumsum(np.isin(shingles, index.shingles))))
            likely = np.flatnonzero(held[count:] - held[:-count] >= least)
            step = max(1, _WINDOW_WORDS // size)
            for first in range(0, len(likely), step):
                starts = likely[first : first + step]
                for window, item in index.near(fingerprints(hashes[starts[:, None] + np.arange(size)])):
                    start = int(starts[window])
                    value = similarity(shingles[start : start + count], self.shingles[item])
                    if value >= SIMILARITY:
                        best[item] = max(best.get(item, (0.0, 0, 0)), (value, -start, size))
        return [
            {"item_id": self.ids[item], "similarity": value, "first_word": -start, "n_words": size}
            for item, (value, start, size) in sorted(best.items())
        ]

    def search(self, texts: pa.Array) -> list[list[dict[str, object]]]:
        """Passages of items in each text."""
        result: list[list[dict[str, object]]] = [[] for _ in range(len(texts))]
        for first, part in words.slices(texts):
            found = words.split(part)
            flags = self._known(words.windows(found.hashes, SHINGLE_WORDS))
            flags = np.concatenate((flags, np.zeros(len(found.hashes) - len(flags), dtype=bool)))
            hits = np.concatenate(([0], np.cumsum(flags)))[found.bounds]
            for text in np.flatnonzero(np.diff(hits)):
                low, high = found.bounds[text], found.bounds[text + 1]
                if high - low >= SHINGLE_WORDS:
                    own = flags[low : high - SHINGLE_WORDS + 1]
                    result[first + text] = self.passages(found.hashes[low:high], own)
        return result


_PASSAGES = "array<struct<item_id: long, similarity: double, first_word: long, n_words: long>>"
_PASSAGE = pa.struct(
    [("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64()), ("n_words", pa.int64())]
)


def passage_columns(spark: SparkSession, items: DataFrame, text: Column | str = "text") -> list[Column]:
    """For each block of items (item_id, text), a column with the passages that a text holds."""
    count, size = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, -(-count // BLOCK_ITEMS), -(-size // BLOCK_BYTES))
    own = items.select("item_id", "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)).alias("block"))

    def column(block: int) -> Column:
        rows = own.filter(F.col("block") == block).sort("item_id", "text").toArrow()
        shared = spark.sparkContext.broadcast(ItemIndex(rows["item_id"].to_pylist(), rows["text"].to_pylist()))

        @F.arrow_udf(_PASSAGES)
        def passages(texts: pa.Array) -> pa.Array:
            return pa.array(shared.value.search(texts), pa.list_(_PASSAGE))

        return passages(text)

    return [column(block) for block in range(blocks)]


def find_passages(documents: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each document and item whose passage it holds, with the best match's place."""
    columns = passage_columns(documents.sparkSession, items, documents["text"])
    parts = [documents.select("doc_id", F.inline(column)) for column in columns]
    return reduce(DataFrame.union, parts)


def drop_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no passage of any item, unchanged."""
    for column in passage_columns(documents.sparkSession, items, documents["text"]):
        documents = documents.filter(F.size(column) == 0)
    return documents


def contamination_job(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in the corpus."""
    return find_passages(load_table(spark, root, "documents"), load_table(spark, root, "benchmark"))
