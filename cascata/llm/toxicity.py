"""Toxicity scores from a sparse linear model over hashed word n-grams and skip-grams.

The model is a logistic regression trained by FTRL-proximal updates: every feature has its own
learning rate, and L1 regularisation leaves only the weights that earn their place.  What is left
is a small table of (feature, weight) pairs that travels to every task, whatever the corpus size.

Scores are calibrated.  Beside the model itself, one is trained without each of a few parts of the
sample, and a logistic curve is fitted to the margins that those give the rows they have not seen.

Tasks that read texts reduce them to the numbers of their features; only these reach the tasks that
train, one for each model.

Features of a text, each counted once: its words, their stems (first bytes), pairs of neighbouring
words, and pairs with one word between them.  ASCII letters are lower-cased.

Defined cases: a NULL or empty text has no features and gets the score of the intercept alone;
labelled rows with a NULL label or text do not train; of several labels of one document the
largest counts; without any usable label every text scores next to 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from cascata.llm import words
from cascata.llm.labels import fold_of, labelled_sample
from cascata.sources.files import load_table

FEATURE_BITS = 20
STEM_BYTES = 5
# The training sample holds at most this many labelled documents.
SAMPLE_ROWS = 20_000
REJECT_AT = 0.7
# Parts of the sample that are left out in turn to calibrate the scores.
PARTS = 4

_SEED_BITS = np.uint64(64 - FEATURE_BITS)


def text_features(texts: pa.Array, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs of one slice of texts, ordered by text.

    With ``keep`` (a flag per feature) all other features are left out early.
    """
    found = words.split(texts)
    own = found.text_of()
    hashes = found.hashes
    groups = [(own, hashes), (own, words.mix(found.stems(STEM_BYTES) + np.uint64(1)))]
    for gap in (1, 2):
        together = own[gap:] == own[:-gap]
        groups.append((own[gap:][together], words.combine(hashes[:-gap], hashes[gap:], gap)[together]))
    keys = []
    for text, value in groups:
        feature = (value >> _SEED_BITS).astype(np.int64)
        if keep is not None:
            used = keep[feature]
            text, feature = text[used], feature[used]
        keys.append((text << FEATURE_BITS) | feature)
    distinct = np.unique(np.concatenate(keys))
    return distinct >> FEATURE_BITS, distinct & ((1 << FEATURE_BITS) - 1)


@dataclass
class FtrlModel:
    """Weights that L1 regularisation left, with the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def scorer(self) -> Callable[[pa.Array], np.ndarray]:
        """A function that gives each text of a column its probability."""
        table = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
        table[self.features] = self.weights
        used = table != 0

        def score(texts: pa.Array) -> np.ndarray:
            margins = np.full(len(texts), self.intercept)
            for first, part in words.slices(texts):
                text, feature = text_features(part, used)
                margins[first : first + len(part)] += np.bincount(text, table[feature], len(part))
            return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))

        return score


def fit_ftrl(
    rows: list[tuple[np.ndarray, int]],
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 6.0,
    l2: float = 1.0,
    passes: int = 5,
) -> tuple[np.ndarray, float]:
    """Per-coordinate FTRL-proximal over (features, label) rows; returns weights and intercept."""
    size = 1 << FEATURE_BITS
    gradients, squares = np.zeros(size + 1), np.zeros(size + 1)
    strength = np.full(size + 1, l1)
    strength[size] = 0.0  # the intercept is not regularised

    def weights(at: np.ndarray | slice) -> np.ndarray:
        total = gradients[at]
        shrunk = np.sign(total) * np.maximum(np.abs(total) - strength[at], 0)
        return -shrunk / ((beta + np.sqrt(squares[at])) / alpha + l2)

    for _ in range(passes):
        for features, label in rows:
            at = np.append(features, size)
            now = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(now.sum(), -30, 30))) - label
            rate = (np.sqrt(squares[at] + slope * slope) - np.sqrt(squares[at])) / alpha
            gradients[at] += slope - rate * now
            squares[at] += slope * slope
    final = weights(slice(None))
    return final[:size], float(final[size])


@F.arrow_udf(ArrayType(IntegerType()))
def feature_column(texts: pa.Array) -> pa.Array:
    """Distinct features of each text; their number is bounded, however long the text is."""
    values, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for _, part in words.slices(texts):
        text, feature = text_features(part)
        values.append(feature.astype(np.int32))
        sizes.append(np.bincount(text, minlength=len(part)))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(values)))


def _fit(model: int, rows: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
    """Weights of the last model, or the margins that another one gives the rows it has not seen."""
    weights, intercept = fit_ftrl([(features, label) for part, label, features in rows if part != model])
    if model == PARTS:
        kept = np.flatnonzero(weights)
        columns = np.append(kept, -1), np.append(weights[kept], intercept), np.full(len(kept) + 1, -1)
    else:
        rest = [(label, weights[features].sum() + intercept) for part, label, features in rows if part == model]
        labels, margins = np.array(rest, dtype=np.float64).reshape(-1, 2).T
        columns = np.full(len(rest), -2), margins, labels.astype(np.int32)
    kinds = (pa.int64(), pa.float64(), pa.int32())
    return pa.record_batch({n: pa.array(c, k) for n, c, k in zip(("feature", "weight", "label"), columns, kinds, strict=True)})


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit the models whose rows arrive one after another; one model's features are held, once."""
    current, rows = None, []
    for batch in batches:
        column = batch["features"]
        bounds, flat = column.offsets.to_numpy(), column.values.to_numpy()
        numbers = (batch[name].to_pylist() for name in ("model", "part", "label"))
        for model, part, label, begin, end in zip(*numbers, bounds[:-1], bounds[1:], strict=True):
            if model != current:
                if rows:
                    yield _fit(current, rows)
                current, rows = model, []
            rows.append((part, label, flat[begin:end]))
    if rows:
        yield _fit(current, rows)


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits the labels best (Newton steps).

    Labels are drawn a little towards each other, so that separable rows give finite values too.
    """
    slope, offset = 1.0, 0.0
    positive = int(labels.sum())
    if not 0 < positive < len(labels):
        return slope, offset
    target = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (len(labels) - positive + 2))
    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))
        error, weight = chance - target, chance * (1 - chance)
        mixed = (weight * margins).sum()
        curve = np.array([[(weight * margins**2).sum() + 1e-3, mixed], [mixed, weight.sum() + 1e-3]])
        change = np.linalg.solve(curve, [(error * margins).sum(), error.sum()])
        change /= max(1.0, np.abs(change).max())
        slope, offset = slope - change[0], offset - change[1]
    return float(slope), float(offset)


def train(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FtrlModel:
    """Fit the model on a bounded sample of documents with a ``label`` (columns: doc_id, label).

    FTRL is an online method, so each model reads the sample in a fixed order in one task; the sample
    is bounded by ``sample_rows`` at any corpus size.
    """
    sample = labelled_sample(documents, labels, sample_rows)
    rows = sample.select("place", "label", F.pmod("place", F.lit(PARTS)).cast("int").alias("part"), feature_column("text").alias("features"))
    models = rows.withColumn("model", F.explode(F.sequence(F.lit(0), F.lit(PARTS))))
    ordered = models.repartition(PARTS + 1, "model").sortWithinPartitions("model", "place", "part", "label")
    table = ordered.mapInArrow(_train, "feature long, weight double, label int").toPandas()
    inner, unseen = table[table.feature >= 0].sort_values("feature"), table[table.feature == -2].sort_values(["weight", "label"])
    intercept = table.weight[table.feature == -1]
    if not len(intercept):
        return FtrlModel(np.zeros(0, np.int64), np.zeros(0, np.float32), -np.inf)
    slope, offset = calibrate(unseen.weight.to_numpy(), unseen.label.to_numpy())
    return FtrlModel(
        inner.feature.to_numpy(np.int64),
        (slope * inner.weight.to_numpy()).astype(np.float32),
        slope * float(intercept.iloc[0]) + offset,
    )


def score_column(spark: SparkSession, model: FtrlModel, text: Column | str = "text") -> Column:
    """Probability (0 to 1) that each text is toxic."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score = shared.value.scorer()
        for part in parts:
            yield pa.array(score(part))

    return toxicity(text)


def _fit_on_folds(spark: SparkSession, root: str) -> FtrlModel:
    labels = load_table(spark, root, "labels").select("doc_id", F.col("toxic").alias("label"))
    return train(load_table(spark, root, "documents"), labels.filter(fold_of("doc_id", 3) != 1))


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; one third of the labels is held out from training for evaluation."""
    scored = load_table(spark, root, "documents").select(
        "doc_id",
        (fold_of("doc_id", 3) == 1).alias("held_out"),
        score_column(spark, _fit_on_folds(spark, root)).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= REJECT_AT).cast("int"))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that score below the rejection threshold, unchanged."""
    return docs.filter(score_column(spark, _fit_on_folds(spark, root), docs["text"]) < REJECT_AT)
