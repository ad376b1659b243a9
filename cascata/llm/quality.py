"""Quality scores from random-indexing word vectors and a small calibrated network.

Every bucket of words has a fixed sparse random index vector.  A word's vector is the sum of the
index vectors of its neighbours over the whole corpus: tasks add up their own share, and Spark sums
one row for each bucket and task.  A document is the mean vector of its words.  A network with one
hidden layer, trained on a bounded sample of labelled documents, turns it into a probability, and
a temperature fitted on documents that it has not seen calibrates that.

Words keep their case, and runs of other characters count as words, since shouting and symbol
noise tell more about quality than the words themselves.

Defined cases: a NULL or empty text has zero inputs and a score like any other; labelled rows
with a NULL label or text do not train; of several labels of one document the largest counts;
without labels of both kinds every text gets the share of label 1 (a half without any label).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cascata.llm import words
from cascata.llm.labels import fold_of, labelled_sample
from cascata.sources.files import load_table

BUCKET_BITS = 14
DIMENSIONS = 32
INDEX_ENTRIES = 4
NEIGHBOURS = 2
# A document's inputs: its mean word vector, that vector's length and the logarithm of its words.
INPUTS = DIMENSIONS + 2
HIDDEN = 24
# The training sample holds at most this many labelled documents.
SAMPLE_ROWS = 20_000
KEEP_AT = 0.7

_BUCKETS = 1 << BUCKET_BITS


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the few entries of each bucket's index vector."""
    bits = words.mix(np.arange(_BUCKETS * INDEX_ENTRIES, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    places = (bits >> np.uint64(40)).astype(np.int64) % DIMENSIONS
    signs = np.where(bits >> np.uint64(63), 1.0, -1.0)
    return places.reshape(_BUCKETS, INDEX_ENTRIES), signs.reshape(_BUCKETS, INDEX_ENTRIES)


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    found = words.split(texts, words.WORDS_AND_MARKS, lower=False)
    return (found.hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), found.bounds


def context_sums(columns: Iterator[pa.Array]) -> np.ndarray:
    """Summed index vectors of the neighbours of each bucket's words."""
    places, signs = _index_vectors()
    sums = np.zeros(_BUCKETS * DIMENSIONS)
    for texts in columns:
        for _, part in words.slices(texts):
            bucket, bounds = _buckets(part)
            own = np.repeat(np.arange(len(part)), np.diff(bounds))
            for gap in range(1, NEIGHBOURS + 1):
                together = own[gap:] == own[:-gap]
                left, right = bucket[:-gap][together], bucket[gap:][together]
                for word, other in ((left, right), (right, left)):
                    at = (word * DIMENSIONS)[:, None] + places[other]
                    sums += np.bincount(at.ravel(), signs[other].ravel(), len(sums))
    return sums.reshape(_BUCKETS, DIMENSIONS)


def _sum_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = context_sums(batch.column(0) for batch in batches)
    used = np.flatnonzero(np.abs(sums).sum(axis=1)).astype(np.int32)
    vectors = pa.FixedSizeListArray.from_arrays(pa.array(sums[used].ravel()), DIMENSIONS)
    yield pa.record_batch({"bucket": pa.array(used), "vector": vectors.cast(pa.list_(pa.float64()))})


def word_vectors(documents: DataFrame) -> np.ndarray:
    """Unit vectors of all buckets, from every text.  Their number is fixed by ``BUCKET_BITS``."""
    parts = documents.select("text").mapInArrow(_sum_task, "bucket int, vector array<double>")
    totals = parts.groupBy("bucket").agg(*[F.sum(F.col("vector")[i]).alias(f"d{i}") for i in range(DIMENSIONS)])
    table = totals.toPandas().sort_values("bucket")
    vectors = np.zeros((_BUCKETS, DIMENSIONS))
    vectors[table["bucket"].to_numpy(np.int64)] = table.drop(columns="bucket").to_numpy(float)
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(lengths > 0, lengths, 1)).astype(np.float32)


def document_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Inputs of each text: its mean word vector, how long that is, and how many words it pools.

    Words that repeat do not cancel out, so the mean of a repetitive text is longer.
    """
    result = np.zeros((len(texts), INPUTS), dtype=np.float64)
    for first, part in words.slices(texts):
        bucket, bounds = _buckets(part)
        filled = np.flatnonzero(np.diff(bounds))
        if len(filled):
            sums = np.add.reduceat(vectors[bucket], bounds[filled], axis=0, dtype=np.float64)
            result[first + filled, :DIMENSIONS] = sums / np.diff(bounds)[filled, None]
        result[first : first + len(part), DIMENSIONS + 1] = np.log1p(np.diff(bounds))
    result[:, DIMENSIONS] = np.linalg.norm(result[:, :DIMENSIONS], axis=1)
    return result


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


@dataclass
class Network:
    """Standardisation, a hidden layer, an output and the temperature that divides its logit."""

    centre: np.ndarray
    scale: np.ndarray
    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: float
    temperature: float = 1.0

    def hidden(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scaled = (inputs - self.centre) / self.scale
        return scaled, np.tanh(scaled @ self.inner + self.inner_bias)

    def score(self, inputs: np.ndarray) -> np.ndarray:
        return _sigmoid((self.hidden(inputs)[1] @ self.outer + self.outer_bias) / self.temperature)


def fit_network(inputs: np.ndarray, labels: np.ndarray, epochs: int = 60, seed: int = 7) -> Network:
    """Adam on the log loss over four fifths of the rows; the rest sets the temperature."""
    share = float(labels.mean()) if len(labels) else 0.5
    constant = float(np.log(share / (1 - share))) if 0 < share < 1 else 60.0 * (share - 0.5)
    random = np.random.default_rng(seed)
    width = inputs.shape[1]
    net = Network(
        inputs.mean(axis=0) if len(inputs) else np.zeros(width),
        inputs.std(axis=0) + 1e-6 if len(inputs) else np.ones(width),
        random.normal(0, width**-0.5, (width, HIDDEN)),
        np.zeros(HIDDEN),
        np.zeros(HIDDEN),
        constant,
    )
    if not 0 < share < 1:
        return net
    order = random.permutation(len(labels))
    check, train = np.split(order, [len(order) // 5])
    names = ("inner", "inner_bias", "outer", "outer_bias")
    slow = {n: np.zeros_like(getattr(net, n)) for n in names}
    fast = {n: np.zeros_like(getattr(net, n)) for n in names}
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(train), max(1, len(train) // 128)):
            scaled, hidden = net.hidden(inputs[rows])
            slope = (_sigmoid(hidden @ net.outer + net.outer_bias) - labels[rows]) / max(1, len(rows))
            back = slope[:, None] * net.outer * (1 - hidden**2)
            slopes = {
                "inner": scaled.T @ back + 1e-4 * net.inner,
                "inner_bias": back.sum(axis=0),
                "outer": hidden.T @ slope + 1e-4 * net.outer,
                "outer_bias": slope.sum(),
            }
            step += 1
            for name, value in slopes.items():
                slow[name] = 0.9 * slow[name] + 0.1 * value
                fast[name] = 0.999 * fast[name] + 0.001 * value**2
                change = slow[name] / (1 - 0.9**step) / (np.sqrt(fast[name] / (1 - 0.999**step)) + 1e-8)
                setattr(net, name, getattr(net, name) - 0.005 * change)
    if len(check):
        logits = net.hidden(inputs[check])[1] @ net.outer + net.outer_bias
        choices = np.geomspace(0.25, 8, 61)
        signed = np.where(labels[check] == 1, 1, -1) * logits
        net.temperature = float(min(choices, key=lambda t: np.logaddexp(0, -signed / t).mean()))
    return net


def train(
    spark: SparkSession, documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> tuple[np.ndarray, Network]:
    """Word vectors of the corpus and the network fitted on labelled documents (doc_id, label)."""
    vectors = word_vectors(documents)
    sample = labelled_sample(documents, labels, sample_rows)
    pooled = sample.select("place", "label", vector_column(spark, vectors).alias("vector")).toPandas()
    pooled = pooled.sort_values(["place"], kind="stable")
    inputs = np.array(pooled["vector"].tolist(), dtype=float).reshape(-1, INPUTS)
    return vectors, fit_network(inputs, pooled["label"].to_numpy(float))


def vector_column(spark: SparkSession, vectors: np.ndarray, text: Column | str = "text") -> Column:
    """Network inputs of each text."""
    shared = spark.sparkContext.broadcast(vectors)

    @F.arrow_udf("array<double>")
    def pool(texts: pa.Array) -> pa.Array:
        means = document_vectors(texts, shared.value)
        return pa.FixedSizeListArray.from_arrays(pa.array(means.ravel()), INPUTS).cast(pa.list_(pa.float64()))

    return pool(text)


def score_column(spark: SparkSession, vectors: np.ndarray, network: Network, text: Column | str = "text") -> Column:
    """Probability (0 to 1) that each text is of good quality."""
    shared = spark.sparkContext.broadcast((vectors, network))

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        known, net = shared.value
        return pa.array(net.score(document_vectors(texts, known)))

    return quality(text)


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; one quarter of the labels is held out from training for evaluation."""
    documents = load_table(spark, root, "documents")
    labels = load_table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    vectors, network = train(spark, documents, labels.filter(fold_of("doc_id", 4) != 2))
    scored = documents.select(
        "doc_id",
        (fold_of("doc_id", 4) == 2).alias("held_out"),
        score_column(spark, vectors, network).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= KEEP_AT).cast("int"))
