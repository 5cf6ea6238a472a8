"""SentencePiece encoding and decoding against the library and against plain merging."""

from __future__ import annotations

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from shelfwise.llm.queries import tokenizer_path
from shelfwise.llm.sentence_pieces import PieceEncoder, SentencePieces, decode_pieces, encode_pieces

# Made up for the tests: odd white space, repeated letters, word marks, control names and characters without a piece.
TEXTS = [None, "", " ", "  two  words ", "a\tb\r\n\n", "nul\x00byte", "\u2581marked \u2581\u2581", "<s>x</s><unk><0x0A>", "\u65e5\u672c\u8a9e \U0001f600\U0001f9ff e\u0301",
         "-" * 999, " " * 1001, "unbreakable" * 400, "the same", "the same"]


@pytest.fixture(scope="module")
def path():
    return tokenizer_path("piece_bpe_32k.model")


def test_covering_equals_merging():
    """With equal scores too, and tokens that only a shorter first choice leaves."""
    pieces = ["a", "b", "c", "ab", "bc", "abc", "ca", "aa", "aaa", "cab", "bca", "bb", "abb"]
    random = np.random.default_rng(9)
    for _ in range(60):
        scores = {p: (i, float(random.integers(0, 6))) for i, p in enumerate(pieces)}
        encoder = PieceEncoder(scores, lambda char: [99])
        for _ in range(100):
            text = "".join(random.choice(list("abc"), random.integers(1, 15)))
            assert encoder.cover(text) == encoder.merge(text), (text, scores)
    assert encoder.encode("xabx")[0] == encoder.encode("xabx")[-1] == 99


def test_ids_and_texts_equal_the_library(path):
    library, own = SentencePieceProcessor(model_file=path), SentencePieces(path)
    random = np.random.default_rng(10)
    letters = list("abcdetionsh 'ABC\n.,\u00df9\u2581  ") + ["   ", "\U0001f600", "\u3000", "ing", "\x00"]
    texts = [*TEXTS, *["".join(random.choice(letters, random.integers(0, 40))) for _ in range(3000)]]
    for text, ids in zip(texts, own.encode(texts)):
        assert ids == library.encode(text or ""), text
        assert own.decode(ids) == library.decode(ids)
    for _ in range(2000):  # ids in any order: unknown and control ids, parts of characters
        ids = random.choice([0, 1, 2, *random.integers(3, 259, 3), *random.integers(259, 32000, 5)], random.integers(0, 7)).tolist()
        assert own.decode(ids) == library.decode(ids), ids


def test_rows_keep_their_columns(spark, path):
    library = SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame([(i, t, "x", 1.5) for i, t in enumerate(TEXTS)], "doc_id long, text string, decoded string, score double")
    both = encode_pieces(docs, path, decoded_col="decoded").orderBy("doc_id").collect()
    assert [(r.doc_id, r.text, r.score) for r in both] == [(i, t, 1.5) for i, t in enumerate(TEXTS)]
    assert [r.token_ids for r in both] == [library.encode(t or "") for t in TEXTS]
    assert [r.decoded for r in both] == [library.decode(r.token_ids) for r in both]
    apart = decode_pieces(encode_pieces(docs, path), path).orderBy("doc_id").collect()
    assert [r.decoded for r in apart] == [r.decoded for r in both]
    assert encode_pieces(docs.limit(0), path, decoded_col="decoded").count() == 0
