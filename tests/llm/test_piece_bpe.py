"""SentencePiece BPE against the published library."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from feira.llm import piece_bpe

TEXTS = [
    None,
    "",
    " ",
    "a  b   ",
    "▁x▁ ▁y",
    "日本語 梦 \U0001f600 é",
    "a\0b\r\n\n\t x",
    "<s> </s> <unk> <0x41>",
    " " * 3000,
    "ab" * 900 + " " * 40 + "-" * 700,
    "the same word the same word " * 20_000,
]


@pytest.fixture(scope="module")
def model() -> bytes:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return piece_bpe.read_model()


@pytest.mark.parametrize("at_once", [1 << 20, 100])
def test_ids_and_texts_equal_the_library(model, monkeypatch, at_once):
    monkeypatch.setattr(piece_bpe, "CHARS_AT_ONCE", at_once)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    codec = piece_bpe.PieceBpe(model)
    pick = random.Random(3).choice
    made_up = ["".join(pick("abcdeth anon  ▁éñ日-=\n.\U0001f600ß") for _ in range(60)) for _ in range(300)]
    texts = TEXTS[: -1 if at_once == 100 else None] + made_up
    for text, ids in zip(texts, codec.encode(texts)):
        expected = library.encode(text or "")
        assert np.frombuffer(ids, "<i4").tolist() == expected
        assert codec.decode(expected) == library.decode(expected)


def test_any_ids_decode_as_in_the_library(model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    codec = piece_bpe.PieceBpe(model)
    pick = random.Random(4).randrange
    for _ in range(500):
        ids = [pick(600) for _ in range(pick(9))]
        assert codec.decode(ids) == library.decode(ids)


def test_table_keeps_rows_and_other_columns(spark, model):
    rows = [(k % 3, t, "old", 1.5) for k, t in enumerate(TEXTS + TEXTS[:4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string, size double")
    found = piece_bpe.encode_and_decode(docs, model)
    assert found.columns == ["doc_id", "text", "size", "token_ids", "decoded"]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = found.collect()
    assert len(got) == len(rows)
    for row in got:
        assert list(row.token_ids) == library.encode(row.text or "")
        assert row.decoded == library.decode(list(row.token_ids))
    assert piece_bpe.encode_and_decode(docs.limit(0), model).count() == 0
