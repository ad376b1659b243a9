"""Group spelling variants of words: each rare word finds the frequent word that it varies.

Two words are near if one inserted, deleted or replaced letter separates them.  Near words are
found with a bit-sliced index: for every (position, letter) one bitset says which words have that
letter there.  A word is compared with all indexed words at once by walking through its letters:
one bitset holds the words that agree so far, another those with one error, shifted by a position
after an inserted or missing letter.

An error spares one half of a word, so the words are dealt out by their halves (and lengths), and
an index only covers words that share one.  Halves that very many words share are cut into cells,
each with a part of the words as index and a part as questions, so no task grows with the
vocabulary and no link is lost.

Defined cases: NULL texts have no words; a word of any length works; words equal in frequency are
ranked by code point; without words there are no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cascata.session import checkpoint_root

SHORTEST = 6
LEAST_COUNT = 5
# A form is at least this many times as frequent as its variant.
FACTOR = 5
# Words of one half in a cell, and rows of all cells together in a task's group.
CELL_WORDS = 4096
GROUP_ROWS = 32768
# Letters of the questions that are asked at once, which bounds the working memory.
ASKED_LETTERS = 1 << 13

_LETTERS = "a-zÀ-ÿ"
_NEAR = "word string, near long, best_n long, best string"


def words_of(documents: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Every occurrence of a word as (doc_id, word): whole runs of Latin letters, A-Z lower-cased."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    # The longest runs only: a match starts where a run does and takes all of it.
    runs = F.regexp_extract_all(lowered, F.lit(f"([{_LETTERS}]{{{shortest},}})"), F.lit(1))
    return documents.select("doc_id", F.explode(runs).alias("word"))


class LetterIndex:
    """Bitsets over a list of words, one for each (position, letter) that occurs."""

    def __init__(self, letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        count = len(lengths)
        self.width = -(-count // 64)
        word = np.repeat(np.arange(count), lengths)
        places = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        codes = (places << 21) | letters[np.repeat(starts, lengths) + places]
        self.keys, row = np.unique(codes, return_inverse=True)
        bits = np.zeros((len(self.keys) + 1, 64 * self.width), dtype=bool)
        bits[row, word] = True
        self.sets = self.pack(bits)  # the last one is empty
        self.lengths = lengths

    def pack(self, bits: np.ndarray) -> np.ndarray:
        return np.packbits(bits, axis=-1, bitorder="little").view(np.uint64)

    def of_length(self, length: int) -> np.ndarray:
        return self.pack(np.pad(self.lengths == length, (0, 64 * self.width - len(self.lengths))))

    def having(self, place: int, letters: np.ndarray) -> np.ndarray:
        """For each letter, the words that have it at ``place``."""
        if place < 0:
            return np.zeros((len(letters), self.width), dtype=np.uint64)
        codes = (place << 21) | letters
        row = np.minimum(np.searchsorted(self.keys, codes), len(self.keys) - 1)
        return self.sets[np.where(self.keys[row] == codes, row, len(self.keys))]

    def near(self, asked: np.ndarray, shorter: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (question, word) one error apart, for questions of equal length given as letters.

        ``shorter`` is the smaller length that a pair may have; a pair has at least one such word.
        """
        count, length = asked.shape
        agree = np.full((count, self.width), ~np.uint64(0))
        replaced, longer, missing = (np.zeros_like(agree) for _ in range(3))
        for place in range(length):
            letters = asked[:, place]
            here = self.having(place, letters)
            if length == shorter:
                replaced = (replaced & here) | (agree & ~here)
                longer = (longer | agree) & self.having(place + 1, letters)
            else:
                missing = (missing & self.having(place - 1, letters)) | agree
            agree &= here
        if length == shorter:
            found = (replaced & self.of_length(length)) | ((longer | agree) & self.of_length(length + 1))
        else:
            found = missing & self.of_length(shorter)
        question, block = np.nonzero(found)
        bits = np.unpackbits(found[question, block][:, None].view(np.uint8), axis=1, bitorder="little")
        pair, bit = np.nonzero(bits)
        return question[pair], 64 * block[pair] + bit


def near_words(rows: pa.Table) -> pa.Table:
    """For each word of a group of cells, how many near words it has there and the best of them."""
    words, counts = rows["word"].to_pylist(), rows["n"].to_numpy()
    shorter, cells = rows["shorter"].to_numpy(), rows["cell"].to_numpy()
    tail, asks, indexed = (rows[c].to_numpy() for c in ("tail", "asks", "indexed"))
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    starts = np.cumsum(lengths) - lengths
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    rank = np.empty(len(words), dtype=np.int64)
    rank[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    first_half = [w[: s // 2] for w, s in zip(words, shorter.tolist(), strict=True)]
    order = np.lexsort((cells, lengths, shorter))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for questions in _portions(order[asks[order]], shorter, lengths):
        # Only words of the cells that these questions come from.
        held = np.flatnonzero(indexed & (shorter == shorter[questions[0]]) & np.isin(cells, cells[questions]))
        if not len(held):
            continue
        held = held[np.argsort(cells[held], kind="stable")]
        index = LetterIndex(letters, starts[held], lengths[held])
        asked = letters[starts[questions][:, None] + np.arange(lengths[questions[0]])]
        question, word = index.near(asked, int(shorter[questions[0]]))
        found.append((questions[question], held[word]))
    question, word = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (list(zip(*found, strict=True)) or ((), ())))
    # Pairs that share both halves count where they share the first.
    same = np.fromiter((first_half[q] == first_half[w] for q, w in zip(question, word, strict=True)), bool, len(question))
    valid = (cells[question] == cells[word]) & ~(tail[question] & same)
    question, word = question[valid], word[valid]
    best = np.lexsort((rank[word], -counts[word], question))
    question, word = question[best], word[best]
    first = np.flatnonzero(np.diff(question, prepend=-1))
    return pa.table(
        {
            "word": pa.array([words[i] for i in question[first]], pa.string()),
            "near": pa.array(np.diff(first, append=len(question)).astype(np.int64)),
            "best_n": pa.array(counts[word[first]].astype(np.int64)),
            "best": pa.array([words[i] for i in word[first]], pa.string()),
        }
    )


def _portions(questions: np.ndarray, shorter: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Consecutive questions of equal lengths, with a bounded number of letters."""
    if not len(questions):
        return
    kinds = np.flatnonzero(np.diff(shorter[questions]) | np.diff(lengths[questions])) + 1
    for part in np.split(questions, kinds):
        size = max(1, ASKED_LETTERS // int(lengths[part[0]]))
        yield from (part[i : i + size] for i in range(0, len(part), size))


def _dealt_out(words: DataFrame, total: int) -> DataFrame:
    """Rows of (word, n) for every half that may be spared, with the cells where they meet others."""
    length = F.length("word")
    halves = []
    # A pair counts under the shorter of its lengths: a word is the shorter one, or one letter longer.
    for shorter in (length, length - 1):
        half = F.floor(shorter / 2).cast("int")
        rest = (shorter - half).cast("int")
        head, tail = F.substring("word", F.lit(1), half), F.substring("word", length - rest + 1, rest)
        for is_tail, part in ((False, head), (True, tail)):
            halves.append(F.struct(shorter.alias("shorter"), F.lit(is_tail).alias("tail"), part.alias("part")))
    keyed = words.select("word", "n", F.explode(F.array(*halves)).alias("half")).filter(F.col("half.shorter") >= SHORTEST)
    common = keyed.groupBy("half").count().filter(F.col("count") > CELL_WORDS)
    shares = common.select("half", F.ceil(F.col("count") / CELL_WORDS).cast("int").alias("shares"))
    own = F.pmod(F.xxhash64("word"), "shares").cast("int")
    numbers = F.sequence(F.lit(0), F.col("shares") - 1)
    # A word asks in one row of cells and is indexed in one column of them.
    cells = F.array_union(
        F.transform(numbers, lambda i: F.struct(F.col("own").alias("row"), i.alias("column"))),
        F.transform(numbers, lambda i: F.struct(i.alias("row"), F.col("own").alias("column"))),
    )
    spread = keyed.join(shares, "half", "left").fillna(1, ["shares"]).withColumn("own", own)
    met = spread.select("word", "n", "half", "own", F.explode(cells).alias("at"))
    cell = F.xxhash64("half", "at")
    return met.select(
        "word", "n", "half.shorter", "half.tail", cell.alias("cell"),
        (F.col("at.row") == F.col("own")).alias("asks"),
        (F.col("at.column") == F.col("own")).alias("indexed"),
        F.pmod(cell, F.lit(-(-4 * total // GROUP_ROWS) or 1)).alias("group"),
    )


def group_spellings(words: DataFrame) -> DataFrame:
    """Group the distinct words of an occurrence table by the frequent words that they vary.

    Words with fewer than ``SHORTEST`` letters or ``LEAST_COUNT`` occurrences are left out.
    Returns word, form (the most frequent near word, if at least ``FACTOR`` times as frequent), root (the last
    form that following forms leads to), n, n_near and form_n.
    """
    checkpoint_root(words.sparkSession)
    counted = words.filter(F.length("word") >= SHORTEST).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = counted.filter(F.col("n") >= LEAST_COUNT).checkpoint()
    total, largest = counted.agg(F.count(F.lit(1)), F.coalesce(F.max("n"), F.lit(1))).first()
    near = _dealt_out(counted, total).groupBy("group").applyInArrow(near_words, _NEAR)
    rank = (-F.col("best_n")).alias("rank")
    best = near.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct(rank, "best")).alias("top"))
    form_n = -F.col("top.rank")
    found = (
        counted.join(best, "word", "left")
        .withColumn("form_n", F.when(form_n >= FACTOR * F.col("n"), form_n))
        .withColumn("form", F.when(F.col("form_n").isNotNull(), F.col("top.best")))
        .select("word", "form", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
        .checkpoint()
    )
    # Each step multiplies the frequency, which bounds the length of a chain; every turn doubles the reach.
    links = found.filter("form is not null").select("word", F.col("form").alias("root"))
    longest = math.log(max(1.0, largest / LEAST_COUNT), FACTOR) + 1
    for _ in range(math.ceil(math.log2(longest))):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return found.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
