"""SentencePiece ids of marked words against the library's own ids of whole texts."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.conftest import sample
from tickstream.llm import pieces, queries

# Made-up texts: runs of spaces, markers, control strings, bytes without a piece, very long words.
ODD = [None, "", " ", "   ", "a", " a", "a ", "a  b   c ", "▁a▁▁b", "<s> </s> <unk> <0x41>", "\x00 \x00a",
       "tab\tand\r\nline", "\U0001f600\U0001f9ff ퟿", "　wide ﬁ ²", "x" * 50_000, "word " * 50_000, "a b"]


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=queries.tokenizer_file("piece_bpe_32k.model"))


def test_odd_texts_and_other_columns(spark, model):
    rows = [(i, text, "kept", None) for i, text in enumerate(ODD)] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string, decoded string, ids string")
    path = queries.tokenizer_file("piece_bpe_32k.model")
    encoded = pieces.encode_pieces(df, path)
    got = pieces.decode_pieces(encoded, path, text_col="back").collect()
    assert encoded.columns == ["doc_id", "text", "decoded", "ids"] and len(got) == len(rows)
    for row in got:
        ids = model.encode(row.text or "", add_eos=True)
        assert row.ids == ids and row.back == model.decode(ids) and row.decoded == "kept"
    assert pieces.encode_pieces(df.limit(0), path).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from(" ▁ab1.\né中"), max_size=30), max_size=5))
def test_any_text_is_the_sum_of_its_words(model, texts):
    assert pieces.splits_at_marks(model)
    got = [[int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids), 4)] for ids in pieces.WordTable(model).encode(texts)]
    assert got == [model.encode(text) for text in texts]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_of_table(spark, model, folder):
    texts = {r.doc_id: r.text or "" for r in queries.documents(spark, sample(folder)).select("doc_id", "text").collect()}
    got = queries.piece_digests(spark, sample(folder)).collect()
    assert len(got) == len(texts)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in got:
        ids = model.encode(texts[row.doc_id], add_eos=True)
        assert tuple(row)[1:] == (len(ids), digest(" ".join(map(str, ids))), digest(model.decode(ids)))


def test_models_with_other_rules_get_whole_texts(model):
    class Crossing:  # stands in for a model with a piece that crosses a marker
        get_piece_size = staticmethod(lambda: 2)
        id_to_piece = staticmethod(["a", "of▁the"].__getitem__)

    assert not pieces.splits_at_marks(Crossing())
