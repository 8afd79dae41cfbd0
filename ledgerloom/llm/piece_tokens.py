"""Encoding texts with a SentencePiece model, and decoding the ids.

No piece of the model may have a space after another character. Then a text
can be cut before every space that follows a word, and each of the marked
words segmented alone. Most of them repeat, so each block of texts gets a table
of its distinct marked words; these are segmented once, and their ids are put
in place by position.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .hashing import text_slices

MARK = "▁"
MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*")
# Texts that share a table of distinct words. Larger blocks repeat fewer words and take more memory.
BLOCK_BYTES = 1 << 22


@lru_cache(maxsize=1)
def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
    crossing = [p for p in map(loaded.id_to_piece, range(loaded.get_piece_size())) if MARK in p.lstrip(MARK)]
    if crossing or loaded.encode("a  a ", out_type=str)[0][0] != MARK or loaded.decode(loaded.encode(" a  a ")) != " a  a ":
        raise ValueError("the model's pieces cross spaces, or it changes spaces; its texts can't be cut into words")
    return loaded


def encode_texts(documents: DataFrame, model_file: str) -> DataFrame:
    """The token ids of every text, as the model's own encoder gives them.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.
    Returns a row per input row: ``doc_id`` and ``ids``, without begin and end
    ids. A null or empty text has none. ``model_file`` is read here and sent to
    the executors. A model that drops or adds spaces, apart from the one it puts
    before each text, is refused.
    """
    with open(model_file, "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())
    _processor(model.value)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, _, _ in text_slices(batch.column("text"), BLOCK_BYTES):
                ids = _encode_block(_processor(model.value), batch.column("text")[lo:hi].to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[lo:hi], ids], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def _encode_block(model: sentencepiece.SentencePieceProcessor, texts: list[str | None]) -> pa.ListArray:
    found = [MARKED_WORD.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
    table = pa.array([word for words in found for word in words], pa.string()).dictionary_encode()
    # The encoder puts a space before each word again. It ignores an empty one, so a lone space is looked up.
    segmented = model.encode([word[1:] for word in table.dictionary.to_pylist()], num_threads=1)
    segmented = [ids or [model.piece_to_id(MARK)] for ids in segmented]
    sizes = np.fromiter(map(len, segmented), np.int64, len(segmented))
    flat = np.fromiter((i for ids in segmented for i in ids), np.int32, sizes.sum())
    places = table.indices.to_numpy()
    ends = np.cumsum(sizes[places])
    steps = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes[places], sizes[places])
    ids = flat[np.repeat((np.cumsum(sizes) - sizes)[places], sizes[places]) + steps]
    words = np.cumsum([0, *map(len, found)])
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends])[words].astype(np.int32)), pa.array(ids))


def decoded(documents: DataFrame, ids: str, model_file: str) -> Column:
    """The text that the model's decoder makes of an array of ids. Null stays
    null, no ids give an empty text, and ids outside the vocabulary fail."""
    with open(model_file, "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        loaded = _processor(model.value)
        return pa.array([None if row is None else loaded.decode(row) for row in (
            None if not r.is_valid else r.values.to_numpy().tolist() for r in rows)], pa.string())

    return decode(ids)
