"""Held-out accuracy of the two text classifiers on small corpora that the tests build."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cascata.llm import quality, toxicity
from cascata.llm.labels import labelled_sample

WORDS = [f"{a}{b}" for a in ("mon", "tar", "vel", "rio", "sul", "pen") for b in ("a", "es", "ito", "ando", "ura")]


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts; label 1 marks those with an invented insult or, for quality, without noise."""
    pick = random.Random(11)
    rows = []
    for i in range(900):
        text = [pick.choice(WORDS) for _ in range(pick.randrange(15, 120))]
        toxic, good = int(i % 4 == 0), int(i % 5 != 0)
        if toxic:
            for _ in range(3):
                text.insert(pick.randrange(len(text)), pick.choice(["zorgon", "plixer", "zorgons"]))
        if not good:
            text = [w.upper() + "!!" for w in text]
        rows.append((i, " ".join(text), toxic, good, 0.5))
    rows += [(900, None, 1, 0, 0.5), (901, "", 0, 1, 0.5), (None, "monta", 1, 1, 0.5), (902, "x" * 300_000, None, None, 0.5)]
    rows += rows[:20]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int, score double")


def check(rows, above):
    seen = [r for r in rows if r.label is not None and r.text]
    assert sum((r.p >= 0.7) == (r.label == 1) for r in seen) >= above * len(seen)
    assert all(0 <= r.p <= 1 for r in rows)


def test_toxicity_on_held_out_rows(spark, corpus):
    labels = corpus.select("doc_id", corpus["toxic"].alias("label"))
    model = toxicity.train(corpus, labels.filter("doc_id % 3 != 1"))
    assert 0 < len(model.features) < 2000  # sparse
    held = corpus.filter("doc_id is null or doc_id % 3 = 1 or doc_id >= 900")
    p = toxicity.score_column(spark, model, held["text"])
    check(held.select("text", held["toxic"].alias("label"), p.alias("p")).collect(), 0.97)


def test_features_and_updates_equal_plain_loops():
    """Features by their words, and one pass of updates with a dictionary for each sum."""
    texts = ["Plixer the Zorgon, the plixer", "", "one two three two", "one"]
    text, feature = toxicity.text_features(pa.array(texts, pa.large_string()))
    for number, line in enumerate(texts):
        parts = line.lower().replace(",", "").split()
        kinds = {("word", w) for w in parts} | {("stem", w[:5]) for w in parts}
        kinds |= {(gap, a, b) for gap in (1, 2) for a, b in zip(parts, parts[gap:], strict=False)}
        assert (text == number).sum() == len(kinds)
    rows = [(np.array(f, int), y) for f, y in [([1, 2], 1), ([2, 3], 0), ([1], 1), ([], 0), ([1, 3], 1)]]
    weights, intercept = toxicity.fit_ftrl(rows, l1=0.1, passes=2)
    z, n = Counter(), Counter()
    weigh = lambda i: -math.copysign(max(abs(z[i]) - (0.1 if i >= 0 else 0), 0), z[i]) / (2 + math.sqrt(n[i]))
    for features, label in rows * 2:
        at = {i: weigh(i) for i in [*features.tolist(), -1]}
        slope = 1 / (1 + math.exp(-sum(at.values()))) - label
        for i, weight in at.items():
            z[i] += slope - (math.sqrt(n[i] + slope**2) - math.sqrt(n[i])) * weight
            n[i] += slope**2
    assert np.allclose(weights[:5], [weigh(i) for i in range(5)]) and np.isclose(intercept, weigh(-1))


def test_calibrated_scores_match_frequencies():
    random = np.random.default_rng(1)
    margins = random.normal(size=20_000)
    labels = (random.random(20_000) < 1 / (1 + np.exp(-(3 * margins - 1)))).astype(int)
    slope, offset = toxicity.calibrate(margins, labels)
    assert abs(slope - 3) < 0.15 and abs(offset + 1) < 0.1
    assert toxicity.calibrate(margins, labels * 0) == (1.0, 0.0)


def test_quality_on_held_out_rows(spark, corpus):
    labels = corpus.select("doc_id", corpus["quality"].alias("label"))
    vectors, network = quality.train(spark, corpus, labels.filter("doc_id % 4 != 2"))
    held = corpus.filter("doc_id is null or doc_id % 4 = 2 or doc_id >= 900")
    p = quality.score_column(spark, vectors, network, held["text"])
    check(held.select("text", held["quality"].alias("label"), p.alias("p")).collect(), 0.97)


def test_without_labels_or_rows(spark, corpus):
    none = spark.createDataFrame([], "doc_id long, label int")
    model = toxicity.train(corpus, none)
    assert max(r[0] for r in corpus.select(toxicity.score_column(spark, model)).distinct().collect()) < 1e-9
    vectors, network = quality.train(spark, corpus, none)
    assert {r[0] for r in corpus.select(quality.score_column(spark, vectors, network)).distinct().collect()} == {0.5}
    empty = corpus.limit(0)
    vectors, network = quality.train(spark, empty, none)
    assert empty.select(quality.score_column(spark, vectors, network)).count() == 0
    assert empty.select(toxicity.score_column(spark, toxicity.train(empty, none))).count() == 0


def test_sample_is_bounded_and_repeatable(corpus):
    labels = corpus.select("doc_id", corpus["toxic"].alias("label"))
    first = sorted(r.place for r in labelled_sample(corpus, labels, 50).select("place").distinct().collect())
    assert len(first) == 50
    again = labelled_sample(corpus.repartition(7), labels.repartition(3), 50).select("place").distinct().collect()
    assert first == sorted(r.place for r in again)
