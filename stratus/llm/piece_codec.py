"""SentencePiece encoding by a table of distinct marked words, and decoding.

The model marks word starts, and none of its pieces runs from a word into the
next marker or over a line feed. So each distinct marked word is segmented once
per worker, and its ids are joined back by position in every text. A model with
pieces that do cross, or a text with markers of its own or blanks other than single
spaces and line feeds, goes through the library whole.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from stratus.llm.chunk_table import FIRST, ChunkTable
from stratus.llm.common import worker_tool

MARKER = "▁"
MODEL_NAME = "piece_bpe_32k.model"


def default_model() -> str:
    """Path of the model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class PieceCodec:
    """Encodes whole texts with begin and end ids; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, model: str):
        import sentencepiece

        self.pieces = sentencepiece.SentencePieceProcessor(model_file=model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        # cutting is exact only for byte-pair merges with a marker before the text and no normalising
        self.separable = (not any(re.search(f"[^{MARKER}]{MARKER}|\n", x) for x in names)
                          and self.pieces.encode("\na", out_type=str) == [MARKER, "<0x0A>", "a"]
                          and self.pieces.encode("Ａ  b ", out_type=str)[-1] == MARKER)
        self.begin, self.end = _packed([self.pieces.bos_id()]), _packed([self.pieces.eos_id()])
        self.table = ChunkTable(self._words, 150_000)

    def _words(self, words: list[str]) -> list[bytes]:
        # the library puts a marker before each; a word after a line feed has none, so that one goes again
        found = self.pieces.encode([w.removeprefix(FIRST) for w in words], num_threads=1)
        return [_packed(x[1:] if w[:1] == "\n" else x) for w, x in zip(words, found)]

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        ids = self.table.ids(text) if self.separable and MARKER not in text else None
        if ids is None:
            ids = _packed(self.pieces.encode(text))
        return self.begin + ids + self.end

    def decode(self, ids: bytes) -> str:
        return self.pieces.decode(np.frombuffer(ids, "<u4").tolist())


def codec(model: str) -> PieceCodec:
    """One codec, with its table, for each worker process."""
    return worker_tool(PieceCodec, model)


def encode_pieces(text: Column, model: str) -> Column:
    """Ids of each whole text as binary; a null text counts as empty."""
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        own = codec(model)
        return pa.array([own.encode(t.as_py()) for t in texts], pa.binary())

    return encode(text)


def decode_pieces(ids: Column, model: str) -> Column:
    """Text of each binary of ids; null stays null."""
    @F.arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        own = codec(model)
        return pa.array([own.decode(x.as_py()) if x.is_valid else None for x in batch], pa.string())

    return decode(ids)


def encode_and_decode(text: Column, model: str) -> Column:
    """Struct of ``ids`` and the text ``decoded`` from them, in one pass through the workers."""
    @F.arrow_udf("ids binary, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        own = codec(model)
        ids = [own.encode(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(own.decode, ids), pa.string())], ["ids", "decoded"])

    return both(text)
