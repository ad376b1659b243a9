"""Encoding must equal the library's on whole texts, and decode back to them."""

import hashlib

import pytest
import sentencepiece

from cascata.llm import pieces

TEXTS = [
    None, "", " ", "   ", "a", " a", "a ", "two  spaces", "line\nbreak\ttab", "x▁y", "▁", "ﬁ Å① 漢字 🙂",
    "<s> </s> <0x41>", "nul\x00byte", "word " * 3000, "n" * 5000, "é é",
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=pieces.load_model())


def test_ids_equal_the_library(library):
    codec = pieces.ChunkCodec(pieces.load_model(), table_chars=200)  # small, so that it starts anew
    for text in TEXTS * 2:
        assert codec.encode(text) == library.encode(text or "")
        assert codec.decode(codec.encode(text)) == library.decode(library.encode(text or ""))


def test_columns_and_digests(spark, library):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens string")
    model = pieces.load_model()
    ids = df.select("doc_id", pieces.encode_column(spark, "text", model).alias("ids"))
    back = {r.doc_id: r for r in ids.select("*", pieces.decode_column(spark, "ids", model).alias("back")).collect()}
    for row in pieces.tokenize_documents(spark, df).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.ids == library.encode(text) and row.restored == (pieces.MARK not in text)
    for row in pieces.encode_documents(spark, df).collect():
        expected = library.encode(TEXTS[row.doc_id] or "")
        assert back[row.doc_id].ids == expected and row.n_tokens == len(expected)
        assert back[row.doc_id].back == library.decode(expected)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, expected)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(expected).encode()).hexdigest()


def test_empty_table(spark):
    assert pieces.encode_documents(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
