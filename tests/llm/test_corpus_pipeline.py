"""Which documents survive the corpus pipeline, and with which text.  All texts are made up for the test."""

import random

import corpus_pipeline
import pytest
import sentencepiece
from cascata.llm import pieces
from pyspark.sql import functions as F

WORDS = [a + b for a in ("mon", "tar", "vel", "rio", "sul", "pen", "dor", "lim") for b in ("a", "es", "ito", "ando", "ura", "eco")]
MENU = "Inicio Produtos Contato Ajuda Carrinho"
CLEAN, TOXIC, NOTICES, COPIES, LEAKS, ODD = range(0, 400), range(400, 500), range(500, 540), range(540, 560), range(560, 570), range(570, 573)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)

    def prose(n):
        return " ".join(pick.choice(WORDS) for _ in range(n))

    rows = {i: prose(80) for i in CLEAN}
    rows |= {i: " ".join(f"{prose(6)} zorgon" for _ in range(8)) for i in TOXIC}
    rows |= {i: "\n".join([MENU, *(prose(25) for _ in range(4))]) for i in NOTICES}
    article = prose(200)
    rows |= {i: article if i % 2 else f"{article} fim" for i in COPIES}
    item = prose(60)
    rows |= {i: f"{prose(40)} {item} {prose(40)}" for i in LEAKS}
    rows |= dict(zip(ODD, (None, "", prose(20_000)), strict=True))
    return rows, item


def test_survivors(spark, scratch, texts):
    rows, item = texts
    docs = [(i, t, "pt", "web", len(t or "")) for i, t in rows.items()]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, columns).write.parquet(f"{scratch}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i in TOXIC), 1) for i in rows], "doc_id long, toxic int, quality int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    result = corpus_pipeline.run(spark, scratch)
    kept = {r.doc_id: r for r in result.collect()}
    copies, empty = set(COPIES) & set(kept), {570, 571} & set(kept)
    assert len(copies) == len(empty) == 1
    assert set(kept) == {*CLEAN, *NOTICES, *copies, *empty, 572}

    model = sentencepiece.SentencePieceProcessor(model_proto=pieces.load_model())
    for key in (0, 399, 572, *copies):
        assert list(kept[key].ids) == model.encode(rows[key])
    for key in NOTICES:
        assert list(kept[key].ids) == model.encode(rows[key].removeprefix(MENU + "\n"))


def test_stages_on_an_empty_table(spark, scratch):
    for name, columns in {
        "documents": "doc_id long, text string, lang string, source string, n_chars long",
        "labels": "doc_id long, toxic int, quality int",
        "benchmark": "item_id long, text string",
    }.items():
        spark.createDataFrame([], columns).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).agg(F.count(F.lit(1))).first()[0] == 0
