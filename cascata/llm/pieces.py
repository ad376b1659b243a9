"""Exact SentencePiece encoding and decoding through a table of distinct chunks.

SentencePiece marks every space with U+2581.  In the vocabularies served here no piece continues
across a marker, so a text splits into chunks — a run of markers and the characters up to the
next one — that can be segmented on their own.  Words repeat, so each task segments a distinct
chunk once, keeps its ids in a table and joins them back in text order.  No text is shuffled.

Defined cases: NULL and empty texts have no ids and decode to the empty text; a marker character
that stands in the text itself is treated as the library treats it, as a space.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cascata.sources.files import load_table

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# A task's table starts anew at this many characters; that costs time, never correctness.
TABLE_CHARS = 1 << 21

_CHUNK = re.compile(f"{MARK}+[^{MARK}]*")


class ChunkCodec:
    """Encodes and decodes with one model; remembers the ids of each distinct chunk."""

    def __init__(self, model: bytes, table_chars: int = TABLE_CHARS):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.library.id_to_piece, range(self.library.get_piece_size()))
        crossing = [p for p in pieces if MARK in p.lstrip(MARK)]
        if crossing or self.library.encode("a", out_type=str)[0][0] != MARK or self.library.normalize("ﬁ  a ") != "▁ﬁ▁▁a▁":
            raise ValueError("the model joins or rewrites text across word markers")
        self.table: dict[str, tuple[int, ...]] = {}
        self.table_chars = table_chars
        self.room = table_chars

    def _segment(self, chunk: str) -> tuple[int, ...]:
        # The library puts one marker in front of its input, so the chunk's first one is left out.
        rest = chunk[1:]
        ids = tuple(self.library.encode(rest)) if rest else (self.library.piece_to_id(MARK),)
        if len(chunk) > self.room:
            self.table.clear()
            self.room = self.table_chars
        if len(chunk) <= self.room:
            self.table[chunk] = ids
            self.room -= len(chunk)
        return ids

    def encode(self, text: str | None) -> list[int]:
        """The ids that the library gives for the whole text."""
        if not text:
            return []
        known, segment = self.table.get, self._segment
        chunks = _CHUNK.findall(MARK + text.replace(" ", MARK))
        return list(chain.from_iterable([known(chunk) or segment(chunk) for chunk in chunks]))

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids) if ids else ""


def load_model(path: str | None = None) -> bytes:
    """The model file's bytes; ``path`` defaults to the tokenizer folder in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def _encode_all(codec: ChunkCodec, texts: pa.Array) -> tuple[pa.ListArray, list[bool]]:
    """Ids of each text in one flat array, and whether decoding them restores the text."""
    flat, ends, restored = array("i"), [0], []
    for text in texts:
        own = text.as_py() or ""
        ids = codec.encode(own)
        restored.append(codec.decode(ids) == own)
        flat.extend(ids)
        ends.append(len(flat))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(flat, np.int32))), restored


def encode_column(spark: SparkSession, text: Column | str, model: bytes) -> Column:
    """Token ids of each text as an array."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("array<int>")
    def encode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = ChunkCodec(shared.value)
        for part in parts:
            yield _encode_all(codec, part)[0]

    return encode(text)


def decode_column(spark: SparkSession, ids: Column | str, model: bytes) -> Column:
    """The text of each array of token ids."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = ChunkCodec(shared.value)
        for part in parts:
            yield pa.array([codec.decode(x.as_py() or []) for x in part], pa.string())

    return decode(ids)


def digest_column(spark: SparkSession, text: Column | str, model: bytes) -> Column:
    """Count and SHA-256 of each text's ids, and SHA-256 of the text decoded from them.

    The ids are hashed as decimal numbers joined by commas.  Encoding and decoding in one step
    keeps the ids, several times the size of the text, out of the exchange with Spark.
    """
    shared = spark.sparkContext.broadcast(model)

    def row(codec: ChunkCodec, text: str | None) -> dict[str, object]:
        ids = codec.encode(text)
        return {
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(codec.decode(ids).encode()).hexdigest(),
        }

    kind = pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = ChunkCodec(shared.value)
        for part in parts:
            yield pa.array([row(codec, text.as_py()) for text in part], kind)

    return digest(text)


def encode_documents(spark: SparkSession, docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Round trip of every document: its token count and the digests of ids and decoded text."""
    result = docs.select("doc_id", digest_column(spark, docs["text"], load_model(model_path)).alias("r"))
    return result.select("doc_id", "r.*")


def tokenize_documents(spark: SparkSession, docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Token ids of every document, and whether decoding them restores its text."""
    shared = spark.sparkContext.broadcast(load_model(model_path))

    @F.arrow_udf("ids array<int>, restored boolean")
    def tokenize(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = ChunkCodec(shared.value)
        for part in parts:
            ids, restored = _encode_all(codec, part)
            yield pa.StructArray.from_arrays([ids, pa.array(restored)], ["ids", "restored"])

    return docs.select("doc_id", tokenize(docs["text"]).alias("r")).select("doc_id", F.size("r.ids").alias("n_tokens"), "r.*")


def token_digest_job(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document, whole."""
    return encode_documents(spark, load_table(spark, root, "documents"))
