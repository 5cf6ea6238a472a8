"""Token counts, token files and word encoding against the tokenizer library or brute force."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfwise.llm.piece_counts import WORD_START, PieceAutomaton, count_pieces, vocabulary_pieces
from shelfwise.llm.queries import tokenizer_path
from shelfwise.llm.token_files import EliasFano, PartEncoder, TokenFile, read_token_files, token_file_bytes, write_token_files
from shelfwise.llm.word_bpe import MergeAutomaton, WordTokenizer, decode_words, encode_words

# Made up for the tests: mixed scripts, odd white space, repeated letters and strings of special tokens.
TEXTS = [
    None, "", "  \n ", "The cat, the CAT and 12 cats' don't", "aaa aaaaa aaaaaaaa", "a  b \n\n c\n d ", "ΑΣ ΟΔΟΣ İstanbul ß",
    "x<|endoftext|>y <|startoftext|> z", "a\x1cb c\x85d e\xa0f　g", "日本語 한국어 😀😀 é", "unbreakable " * 300, "w" * 3000,
    "The cat, the CAT and 12 cats' don't",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (3, "same id", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def test_pieces_match_greedy_search():
    pieces = ["a", "ab", "abcd", "bc", "c", "cde", "e", "xyz", "▁", "▁ab"]
    automaton = PieceAutomaton(pieces)

    def greedy(text: str) -> int:
        n = at = 0
        while at < len(text):
            size = max((len(p) for p in pieces if text.startswith(p, at)), default=0)
            n += 1 if size else len(text[at].encode())
            at += size or 1
        return n

    random = np.random.default_rng(1)
    for _ in range(3000):
        text = "".join(random.choice(list("abcdexyzé▁"), random.integers(0, 12)))
        assert automaton.count(text) == greedy(text), text


def test_piece_counts_of_all_rows(docs):
    path = tokenizer_path("piece_bpe_32k.model")
    automaton = PieceAutomaton(vocabulary_pieces(path))
    rows = count_pieces(docs, path).collect()
    assert len(rows) == len(TEXTS) + 2
    by_id = {r.doc_id: r for r in rows if r.doc_id not in (3, None)}
    assert [by_id[i].n_tokens for i in (0, 1, 2)] == [0, 0, 0]
    assert by_id[4].n_tokens == sum(automaton.count(WORD_START + w) for w in TEXTS[4].split())
    assert count_pieces(docs.limit(0), path).count() == 0


@pytest.mark.parametrize("values", [[], [7], [0, 0, 0], [-5, -5, 3, 2**40], list(range(0, 9000, 7)), [1] * 200 + [2**33]])
def test_coded_numbers_round_trip(values):
    coded = EliasFano(EliasFano.encode(np.array(values, np.int64)))
    assert coded.all().tolist() == values
    assert [coded[i] for i in range(len(values))] == values


def test_token_file_round_trip():
    documents = [np.arange(n, dtype="<u2") for n in (3, 0, 70, 1)]
    file = TokenFile(token_file_bytes([None, -4, 9, 9], [d.tobytes() for d in documents], 2))
    assert file.doc_ids() == [None, -4, 9, 9]
    assert [file.document(i).tolist() for i in range(4)] == [d.tolist() for d in documents]


def test_token_files_hold_what_the_library_encodes(docs):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    files = write_token_files(docs, path, ids_per_file=500)
    assert files.count() > 2
    rows = read_token_files(files).orderBy("start").collect()
    want = sorted([(i, t or "") for i, t in enumerate(TEXTS)] + [(-1, "no id"), (3, "same id")])
    start = 0
    for row, (name, text) in zip(rows, want, strict=True):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 0], "<u4")
        assert (row.doc_id if row.doc_id is not None else -1, row.start, row.n_tokens, row.ids_crc32) == (name, start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert read_token_files(write_token_files(docs.limit(0), path)).count() == 0


def test_parts_are_encoded_alike_in_any_company():
    path = tokenizer_path("byte_bpe_50k.json")
    encoder, library = PartEncoder(path), Tokenizer.from_file(path)
    for _ in range(2):  # the second time from memory
        for text, ids in zip(TEXTS, encoder.encode(TEXTS)):
            assert np.frombuffer(ids, encoder.dtype).tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_automaton_equals_merging_by_rank():
    merges = [("a", "b"), ("b", "a"), ("a", "a"), ("ab", "a"), ("aa", "aa"), ("ba", "b"), ("c", "ab"), ("cab", "aba")]
    tokens = {t: i for i, t in enumerate([*"abc", *(a + b for a, b in merges)])}
    automaton, names = MergeAutomaton(tokens, merges), {i: t for t, i in tokens.items()}

    def merged(word: str) -> list[str]:
        parts = list(word)
        for a, b in merges:
            out: list[str] = []
            for part in parts:
                if out and (out[-1], part) == (a, b):
                    out[-1] = a + b
                    out.append("")  # a merged token takes no part in its own rule again
                else:
                    out.append(part)
            parts = [p for p in out if p]
        return parts

    random = np.random.default_rng(2)
    for _ in range(3000):
        word = "".join(random.choice(list("abc"), random.integers(1, 14)))
        assert [names[t] for t in automaton.encode(word)] == merged(word), word


def test_words_are_encoded_and_decoded_as_the_library_does(docs):
    path = tokenizer_path("word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), WordTokenizer(path)
    random = np.random.default_rng(3)
    noise = ["".join(random.choice(list("abcdetionsh 'ABC\n.,éß9"), 80)) for _ in range(200)]
    for text, ids in zip([*TEXTS, *noise], own.encode([*TEXTS, *noise])):
        assert ids == library.encode(text or "", add_special_tokens=False).ids, text
    rows = decode_words(encode_words(docs, path), path).collect()
    assert len(rows) == len(TEXTS) + 2 and rows[0].n_tokens == "x"
    for row in rows:
        assert row.token_ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == library.decode(row.token_ids, skip_special_tokens=False)
    once = encode_words(docs, path, decoded_col="n_tokens").collect()
    assert [(r.token_ids, r.n_tokens) for r in once] == [(r.token_ids, r.decoded) for r in rows]
    assert encode_words(docs.limit(0), path).count() == 0


def test_tokenizer_folder_is_given():
    assert os.path.isdir(os.environ["TOKENIZER_DIR"])
