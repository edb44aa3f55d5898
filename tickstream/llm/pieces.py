"""Encode texts to SentencePiece ids and decode them, exactly as the sentencepiece library does.

The library writes each space as a marker. Where no piece of the vocabulary has a marker after
another character, no merge crosses from a word to the next marker. Then a text's ids are those of
its marked words in a row: runs of markers, each with the word that follows. So each task keeps
a table of the distinct marked words that it has met, segments each of them once, and joins
their ids by position. The table ends with its task, and it starts anew at ``MAX_WORDS``.

Models whose pieces cross markers, or which change texts before they encode them (case, width,
repeated spaces), get whole texts instead.

A null text counts as empty; an empty text has no ids but the end id. Rows are returned as they
are, in any number and with all their other columns. Control strings in a text are plain text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType
from sentencepiece import SentencePieceProcessor

from tickstream.llm.common import in_small_batches

MARK = "▁"
MAX_WORDS = 400_000
# Changed by any model that folds case, width or ligatures, drops spaces or adds none in front.
_PROBE = "  Ab  Ａ ﬁ\t²\n x "
_MARKED = re.compile(" ( *[^ ]*)")


def splits_at_marks(model: SentencePieceProcessor) -> bool:
    """Whether the ids of a text are those of its marked words in a row."""
    crossing = re.compile(f"[^{MARK}]{MARK}")
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    return not any(map(crossing.search, pieces)) and model.decode(model.encode(_PROBE)) == _PROBE


def marked_words(text: str) -> list[str]:
    """The marked words of ``text``, without their first marker and with spaces for the others."""
    text = text.replace(MARK, " ")
    if not text:
        return []
    if text[0] != " " and "  " not in text:
        return text.split(" ")
    return _MARKED.findall(f" {text}")


class WordTable:
    """Ids of the marked words met so far, as little-endian 32-bit numbers."""

    def __init__(self, model: SentencePieceProcessor) -> None:
        self.model = model
        self.ids: dict[str, bytes] = {}
        # A marker alone, as at the end of a text; alone, the library would take it for an empty text.
        self.lone_mark = np.array(model.encode("a ")[len(model.encode("a")) :], "<i4").tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        words = [marked_words(text) for text in texts]
        if len(self.ids) > MAX_WORDS:
            self.ids.clear()
        new = list(set().union(*words).difference(self.ids))
        for word, ids in zip(new, self.model.encode(new, num_threads=1)):
            self.ids[word] = np.array(ids, "<i4").tobytes() if word else self.lone_mark
        for text in words:
            yield b"".join(map(self.ids.__getitem__, text))


def _with_column(df: DataFrame, name: str, kind: ArrayType | StringType, source: str, convert) -> DataFrame:
    """``df`` and a last column ``name`` that ``convert(batches)`` makes from the batches of column ``source``."""
    others = [c for c in df.columns if c != name]
    place = others.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = convert()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, step(batch.column(place))], [*others, name])

    schema = StructType([df.schema[c] for c in others]).add(name, kind)
    return in_small_batches(df).select(*others).mapInArrow(run, schema)


def encode_pieces(docs: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the ids of each text and the model's end id in ``ids_col``."""

    def convert():
        model = SentencePieceProcessor(model_file=model_file)
        end = np.array([model.eos_id()], "<i4").tobytes()
        if splits_at_marks(model):
            encode = WordTable(model).encode
        else:
            encode = lambda texts: (np.array(ids, "<i4").tobytes() for ids in model.encode(texts, num_threads=1))

        def step(texts: pa.Array) -> pa.Array:
            found = [ids + end for ids in encode([text or "" for text in texts.to_pylist()])]
            offsets = np.cumsum([0, *map(len, found)]) // 4
            return pa.ListArray.from_arrays(offsets.astype(np.int32), np.frombuffer(b"".join(found), "<i4"))

        return step

    return _with_column(docs, ids_col, ArrayType(IntegerType()), text_col, convert)


def decode_pieces(encoded: DataFrame, model_file: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text that the library decodes from each row's ids in ``text_col``. Null ids count as none."""

    def convert():
        model = SentencePieceProcessor(model_file=model_file)

        def step(ids: pa.Array) -> pa.Array:
            return pa.array([model.decode(row.values.to_pylist()) if row.is_valid else "" for row in ids], pa.string())

        return step

    return _with_column(encoded, text_col, StringType(), ids_col, convert)
