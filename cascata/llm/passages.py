"""Long passages that repeat across documents, found with a sparse suffix array over words.

Only suffixes at minimisers are kept: in every run of ``SPACING`` places, the one whose next
``GRAM_WORDS`` words have the smallest hash.  The choice depends on the words alone, so a passage
of ``MIN_WORDS`` that stands in two documents has a kept suffix in both, at the same word and near
its start.  A suffix is sorted by the hash of as many of its next words as such a passage must
still hold there, then by what stands left and right of them; Spark's range partitioning makes one
array of all documents' suffixes.  Each suffix is compared with its neighbours from other
documents, and the match is extended word by word to the left and right.  It counts from
``MIN_WORDS`` on.  Overlapping matches of a document join into whole passages.

Where more than two suffixes have the same key words, others that share less may stand between two
that share a whole passage.  There, every run of ``MIN_WORDS`` words around the key words is also
looked up by its hash, so any two documents that share one meet.

Two bytes stand for each word around the key words, so that by chance a match may come out a word
longer than it is, which is likelier the more documents have the same key words.  Passages so short
that they may owe their length to this are looked up once more, by the full hashes of their words
in all documents: none is reported that does not repeat in full.

A very frequent passage is spread over partitions like any other rows, because the range bounds
take in what surrounds it and the document.  The first and last suffixes of each partition are
compared again with those of the next.

Defined cases: NULL, empty and short texts have no passages; rows with a NULL key are left out,
since no result could name them; rows with the same key count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cascata.llm import words
from cascata.session import checkpoint_root
from cascata.sources.files import load_table

MIN_WORDS = 50
SPACING = 16
GRAM_WORDS = 4
# Words that a passage still has from the first kept suffix on, and those it may have around them.
KEY_WORDS = MIN_WORDS - SPACING + 1
SIDE_WORDS = SPACING - 1

# Passages with fewer words than this beyond the least are confirmed.
DOUBTFUL_WORDS = 4
# Windows that one pass over the documents confirms, which bounds what each task is sent.
CONFIRMED_AT_ONCE = 1 << 20
# Documents whose claims are sent to all tasks at once.
CLAIMED_AT_ONCE = 1 << 18

_FILTER_BITS = 20
_SUFFIX = "key long, around binary, doc_id long, place int"
_RUN = "run long, doc_id long, start int"
_MATCH = "doc_id long, start int, stop int, part int, edge int, key long, around binary, place int"


def kept_suffixes(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and word position of the minimisers that have ``KEY_WORDS`` words to go."""
    grams = words.windows(hashes, GRAM_WORDS)
    if len(grams) < SPACING:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    spans = np.lib.stride_tricks.sliding_window_view(grams, SPACING)
    kept = np.unique(spans.argmin(axis=1) + np.arange(len(spans)))
    text = np.searchsorted(bounds, kept, side="right") - 1
    inside = kept + KEY_WORDS <= bounds[text + 1]
    return text[inside], kept[inside]


def _surroundings(hashes: np.ndarray, bounds: np.ndarray, text: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """Two bytes for each word left (nearest first) and right of a suffix's key words."""
    steps = np.arange(SIDE_WORDS)
    places = np.concatenate((kept[:, None] - 1 - steps, kept[:, None] + KEY_WORDS + steps), axis=1)
    inside = (places >= bounds[text][:, None]) & (places < bounds[text + 1][:, None])
    # Zero stands for the end of the text and matches nothing.
    small = (hashes >> np.uint64(40)) % np.uint64(65535) + np.uint64(1)
    return np.where(inside, small[np.clip(places, 0, len(hashes) - 1)], 0).astype(np.uint16)


def _suffix_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for first, part in words.slices(batch.column("text")):
            found = words.split(part)
            text, kept = kept_suffixes(found.hashes, found.bounds)
            if len(kept):
                around = _surroundings(found.hashes, found.bounds, text, kept)
                fixed = pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(4 * SIDE_WORDS), len(kept), [None, pa.py_buffer(around.tobytes())]
                )
                yield pa.record_batch(
                    {
                        "key": words.runs(found.hashes, kept, KEY_WORDS).view(np.int64),
                        "around": fixed.cast(pa.binary()),
                        "doc_id": ids[first + text].astype(np.int64),
                        "place": (kept - found.bounds[text]).astype(np.int32),
                    }
                )


def _common(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.cumprod((first == second) & (first > 0), axis=1).sum(axis=1)


def compare_neighbours(keys: np.ndarray, around: np.ndarray, ids: np.ndarray, places: np.ndarray) -> list[np.ndarray]:
    """Matches (row, start, stop) of sorted suffixes with the nearest ones of other documents."""
    size = len(keys)
    if size < 2:
        return [np.zeros(0, np.int64)] * 3
    # Suffixes of one document that follow each other share their neighbours on both sides.
    begins = np.flatnonzero(np.concatenate(([True], (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1]))))
    run = np.searchsorted(begins, np.arange(size), side="right") - 1
    before, after = begins[run] - 1, np.append(begins, size)[run + 1]
    rows, starts, stops = [], [], []
    for other in (before, after):
        row = np.flatnonzero((other >= 0) & (other < size))
        near = other[row]
        same = (keys[row] == keys[near]) & (ids[row] != ids[near])
        row, near = row[same], near[same]
        left = _common(around[row, :SIDE_WORDS], around[near, :SIDE_WORDS])
        right = _common(around[row, SIDE_WORDS:], around[near, SIDE_WORDS:])
        long = left + KEY_WORDS + right >= MIN_WORDS
        rows.append(row[long])
        starts.append((places[row] - left)[long])
        stops.append((places[row] + KEY_WORDS + right)[long])
    return [np.concatenate(x) for x in (rows, starts, stops)]


def unsettled(keys: np.ndarray, around: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Rows of sorted suffixes that may share more with others than with their neighbours."""
    # What stands before and after these rows is not known: it may have the same key.
    link = np.concatenate(([True] * 2, keys[1:] == keys[:-1], [True] * 2))
    pairs = link[1:] & link[:-1]
    crowded = pairs[:-2] | pairs[1:-1] | pairs[2:]
    # Within equal suffixes a neighbour from another document shares all there is; the outer two
    # stand for the rest.
    equal = np.concatenate(([False], (keys[1:] == keys[:-1]) & (around[1:] == around[:-1]).all(axis=1), [False]))
    other = np.concatenate(([False], ids[1:] != ids[:-1], [False]))
    return np.flatnonzero(crowded & ~(equal[1:] & equal[:-1] & (other[1:] | other[:-1])))


def _run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of all runs of ``MIN_WORDS`` words that hold a suffix's key words."""
    for batch in batches:
        if not len(batch):
            continue
        keys, ids, places = (batch.column(n).to_numpy() for n in ("key", "doc_id", "place"))
        around = _matrix(batch.column("around"))
        sides = []
        for side in (around[:, :SIDE_WORDS], around[:, SIDE_WORDS:]):
            hashes = [np.zeros(len(keys), np.uint64)]
            for word in side.T:
                hashes.append(words.combine(hashes[-1], word.astype(np.uint64), 0))
            sides.append((hashes, np.cumprod(side > 0, axis=1).sum(axis=1)))
        (left, before), (right, after) = sides
        for count in range(SIDE_WORDS + 1):
            rest = SIDE_WORDS - count
            row = np.flatnonzero((before >= count) & (after >= rest))
            both = words.combine(left[count][row], right[rest][row], count + 1)
            run = words.combine(keys[row].view(np.uint64), both, 0)
            yield pa.record_batch({"run": run.view(np.int64), "doc_id": ids[row], "start": (places[row] - count).astype(np.int32)})


def _matrix(around: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(around.to_pylist()), np.uint16).reshape(len(around), -1)


def _compare_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches within a sorted partition and its unsettled suffixes, then those at its two edges."""
    part = TaskContext.get().partitionId()
    held: pa.Table | None = None
    first: pa.Table | None = None

    def rows(table: pa.Table, start: np.ndarray, stop: np.ndarray, edge: int) -> pa.RecordBatch:
        shown = table if edge else table.select(["doc_id"])
        columns = {name: shown[name] if name in shown.column_names else pa.nulls(len(table)) for name in ("key", "around", "place")}
        numbers = {"start": start, "stop": stop, "part": np.full(len(table), part), "edge": np.full(len(table), edge)}
        data = {"doc_id": table["doc_id"], **{k: pa.array(v.astype(np.int32)) for k, v in numbers.items()}, **columns}
        kinds = pa.schema(
            [("doc_id", pa.int64()), *((n, pa.int32()) for n in numbers), ("key", pa.int64()), ("around", pa.binary()), ("place", pa.int32())]
        )
        return pa.table(data).cast(kinds).combine_chunks().to_batches()[0]

    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not len(table):
            continue
        if first is None:
            first = table.slice(0, 1)
        open_rows = unsettled(table["key"].to_numpy(), _matrix(table["around"]), table["doc_id"].to_numpy())
        if len(open_rows):
            none = np.zeros(len(open_rows))
            yield rows(table.take(pa.array(open_rows)), none, none, 3)
        if held is not None:
            table = pa.concat_tables([held, table]).combine_chunks()
        keys, ids, places = (table[n].to_numpy() for n in ("key", "doc_id", "place"))
        around = _matrix(table["around"])
        row, start, stop = compare_neighbours(keys, around, ids, places)
        if len(row):
            yield rows(table.take(pa.array(row)), start, stop, 0)
        # The last document's suffixes may match the next batch, and need what stands before them.
        other = np.flatnonzero((ids != ids[-1]) | (keys != keys[-1]))
        held = table.slice(int(other[-1]) if len(other) else 0)
    if first is not None:
        none = np.zeros(1)
        yield rows(first, none, none, 1)
        yield rows(held.slice(len(held) - 1), none, none, 2)


def _claimed_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Full hashes of the windows of ``MIN_WORDS`` words in the claimed passages of each text."""
    for batch in batches:
        claims = batch.column("claims").to_pylist()
        for first, part in words.slices(batch.column("text")):
            found = words.split(part)
            doc, start = [], []
            for text, (low, high) in enumerate(zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist(), strict=True)):
                for claim in claims[first + text]:
                    stop = min(low + claim["first_word"] + claim["n_words"], high)
                    places = range(low + claim["first_word"], stop - MIN_WORDS + 1)
                    start += places
                    doc += [first + text] * len(places)
            at, doc = np.array(start, dtype=np.int64), np.array(doc, dtype=np.int64)
            place = at - found.bounds[np.searchsorted(found.bounds, at, side="right") - 1]
            yield pa.record_batch(
                {
                    "run": words.runs(found.hashes, at, MIN_WORDS).view(np.int64),
                    "doc_id": batch.column("doc_id").take(pa.array(doc)),
                    "start": place.astype(np.int32),
                }
            )


def _holders(documents: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Documents (run, doc_id) that hold a window with one of the given hashes (sorted)."""
    maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
    maybe[wanted >> np.uint64(64 - _FILTER_BITS)] = True
    shared = documents.sparkSession.sparkContext.broadcast((wanted, maybe))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, likely = shared.value
        for batch in batches:
            for first, part in words.slices(batch.column("text")):
                found = words.split(part)
                ends = np.repeat(found.bounds[1:], np.diff(found.bounds))
                at = np.flatnonzero(np.arange(len(ends)) + MIN_WORDS <= ends)
                runs = words.runs(found.hashes, at, MIN_WORDS)
                hit = np.flatnonzero(likely[runs >> np.uint64(64 - _FILTER_BITS)])
                hit = hit[np.isin(runs[hit], known)]
                text = np.searchsorted(found.bounds, at[hit], side="right") - 1
                ids = batch.column("doc_id").take(pa.array(first + text))
                yield pa.record_batch({"run": runs[hit].view(np.int64), "doc_id": ids})

    return documents.mapInArrow(find, "run long, doc_id long")


def _confirmed(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """The passages, the short ones cut down to the windows that another document really has."""
    doubtful = passages.filter(F.col("n_words") < MIN_WORDS + DOUBTFUL_WORDS)
    claims = doubtful.groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "n_words")).alias("claims")).checkpoint()
    # Sent to the texts in parts of a bounded size, so that no text has to move.
    parts = -(-claims.count() // CLAIMED_AT_ONCE) or 1
    sent = [F.broadcast(claims.filter(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == part)) for part in range(parts)]
    claimed = [documents.join(part, "doc_id").select("doc_id", "text", "claims").mapInArrow(_claimed_windows, _RUN) for part in sent]
    windows = reduce(DataFrame.union, claimed).distinct().checkpoint()
    runs = windows.select("run").distinct()
    blocks = -(-runs.count() // CONFIRMED_AT_ONCE)
    if not blocks:
        return passages
    found = []
    for block in range(blocks):
        wanted = runs.filter(F.pmod("run", F.lit(blocks)) == block).toArrow()["run"].to_numpy().view(np.uint64)
        held = _holders(documents, np.sort(wanted)).groupBy("run").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        found.append(held.filter("low < high").select("run"))
    kept = windows.join(reduce(DataFrame.union, found), "run", "left_semi").withColumnRenamed("doc_id", "doc")
    inside = (F.col("doc") == F.col("doc_id")) & F.col("start").between(
        F.col("first_word"), F.col("first_word") + F.col("n_words") - MIN_WORDS
    )
    short = doubtful.join(kept, inside).groupBy("doc_id", "first_word").agg(F.min("start").alias("low"), F.max("start").alias("high"))
    return passages.filter(F.col("n_words") >= MIN_WORDS + DOUBTFUL_WORDS).union(
        short.select("doc_id", F.col("low").alias("first_word"), F.col("high") - F.col("low") + MIN_WORDS)
    )


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Passages of each document that stand in another too: doc_id, first_word, n_words.

    Words are runs of letters and digits, ASCII lower case, counted from 0.
    """
    checkpoint_root(documents.sparkSession)
    own = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    suffixes = own.mapInArrow(_suffix_task, _SUFFIX)
    order = ["key", "around", "doc_id", "place"]
    array = suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
    found = array.mapInArrow(_compare_task, _MATCH).checkpoint()
    # Two rows for each partition: one small task compares them across the borders.
    edges = found.filter("edge in (1, 2)").coalesce(1).sortWithinPartitions("part", "edge").select(*order)
    across = edges.mapInArrow(_compare_task, _MATCH)
    runs = found.filter("edge = 3").select(*order).mapInArrow(_run_task, _RUN)
    shared = runs.groupBy("run").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
    met = runs.join(shared, "run", "left_semi").select("doc_id", "start", (F.col("start") + MIN_WORDS).alias("stop"))
    matches = found.union(across).filter("edge = 0").select("doc_id", "start", "stop").union(met).distinct()
    before = Window.partitionBy("doc_id").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.coalesce(F.col("start") > F.max("stop").over(before), F.lit(True))
    number = F.sum(F.col("fresh").cast("int")).over(Window.partitionBy("doc_id").orderBy("start", "stop"))
    joined = matches.withColumn("fresh", fresh).withColumn("passage", number)
    merged = joined.groupBy("doc_id", "passage").agg(F.min("start").alias("first_word"), F.max("stop").alias("stop"))
    return _confirmed(own, merged.select("doc_id", "first_word", (F.col("stop") - F.col("first_word")).alias("n_words")).checkpoint())


def passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Passages of fifty words or more that repeat across documents."""
    return repeated_passages(load_table(spark, root, "documents"))
