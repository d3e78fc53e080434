"""Tokenizers against the published libraries."""

import os

import numpy as np
import pytest
import regex
import sentencepiece
import tiktoken
from tokenizers import Tokenizer, models

from feira.llm import byte_bpe, token_counts

TEXTS = [None, "", "It's  a\n\n test…  ", "Straße 12345 日本語 \U0001f600", "a" * 3000, "   ", "x \t y z don't"]


@pytest.fixture(scope="module", autouse=True)
def tokenizers_present():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")


def test_byte_bpe_equals_the_library_and_decodes_back(spark):
    ranks = byte_bpe.read_ranks()
    table = byte_bpe.ByteBpe(ranks).tokens
    own = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT, mergeable_ranks={t: k for k, t in enumerate(table) if t}, special_tokens={})
    docs = spark.createDataFrame([(k, t, "old") for k, t in enumerate(TEXTS)], "doc_id long, text string, decoded string")
    found = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    in_one_pass = byte_bpe.encode_and_decode(docs, ranks)
    assert in_one_pass.columns == ["doc_id", "text", "token_ids", "decoded"]
    assert len(found) == in_one_pass.count() == len(TEXTS)
    for row in found + in_one_pass.collect():
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(bytes(row.token_ids), "<u4").tolist() == own.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_long_texts_are_encoded_by_several_tasks(spark):
    ranks = byte_bpe.read_ranks()
    codec = byte_bpe.ByteBpe(ranks)
    mixed = " ".join(f"It's  line {k}\n\n日本語 don't x{k * k}!?" for k in range(3000))
    texts = [mixed, mixed, mixed[7:] + "   ", "word " * 500 + "z" * 5000 + " word" * 500, " " * 4000, "short", "", None]
    docs = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)], "text_id long, text string, decoded string")
    found = byte_bpe.encode_and_decode(docs, ranks, long_bytes=2000, chunk=1000, overlap=100)
    assert found.columns == ["text_id", "text", "token_ids", "decoded"]
    rows = {r.text_id: r for r in found.collect()}
    assert sorted(rows) == list(range(len(texts)))
    for k, text in enumerate(texts):
        assert bytes(rows[k].token_ids) == np.array(codec.encoding.encode_ordinary(text or ""), "<u4").tobytes()
        assert bytes(rows[k].decoded) == (text or "").encode()


def test_only_texts_without_a_shared_boundary_are_left_to_one_task(spark):
    texts = {"plain": "a few words, " * 400, "one long piece": "word " * 300 + "z" * 5000}
    docs = spark.createDataFrame(list(texts.items()), "text_id string, text string")
    spread = byte_bpe._spread(docs, byte_bpe.read_ranks(), 1000, 100).collect()
    assert [r.text_id for r in spread] == ["plain"]


@pytest.mark.parametrize("chunk, overlap", [(5, 2), (16, 4), (40, 40), (7, 1)])
def test_chunks_are_stitched_to_the_same_pieces(chunk, overlap):
    pattern = regex.compile(byte_bpe.SPLIT)
    for text in [t or "" for t in TEXTS] + ["ab  " * 30 + "c" * 50 + "\n \n x's" * 9]:
        assert byte_bpe.split_in_chunks(text, pattern, chunk, overlap) == pattern.findall(text)


@pytest.mark.parametrize(
    "vocabulary",
    [
        [("▁", -2.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("ba", -2.0), ("aba", -3.0), ("▁a", -3.0)],
        [("▁", -1.0), ("a▁b", -1.5), ("a", -2.0), ("b", -2.0), ("\n", -1.0), ("b\n", -3.0)],
    ],
)
def test_unigram_counts_equal_the_library(vocabulary):
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], unk_id=0))
    counter = token_counts.UnigramCounter(vocabulary)
    for text in ["abab ba", "aab\nb a b", "é a  ab", "bababa\n\n", " "]:
        marked = "▁" + text.replace(" ", "▁")
        coded = library.encode(marked)
        expected = sum(len(marked[a:b].encode()) if i == 0 else 1 for i, (a, b) in zip(coded.ids, coded.offsets))
        assert counter.count(text) == expected
    assert counter.count(None) == counter.count("") == 0


def test_counts_from_ranked_pieces_are_close_to_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [
        "The quick brown fox jumps over the lazy dog.",
        "Das ist ein ganz normaler Satz über das Wetter von morgen.",
        "A longer text about tables, joins and partitions. " * 2000,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (7, None), (8, "")]
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, n_tokens string")
    vocabulary = token_counts.read_vocabulary(path)
    found = token_counts.count_tokens(docs, vocabulary).collect()
    assert len(found) == len(rows) and [r.n_tokens for r in found if r.id > 6] == [0, 0]
    for row in found[:3]:
        assert row.n_tokens == pytest.approx(len(library.encode(texts[row.id])), rel=0.1)
    assert token_counts.count_tokens(docs.limit(0), vocabulary).count() == 0
