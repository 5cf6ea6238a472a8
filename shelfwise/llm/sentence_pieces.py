"""SentencePiece encoding of merge-type models by backtracking, and decoding.

Merging builds tokens from characters, step by step. The same tokens are found
without merging: a row of tokens is what merging leaves exactly if every two
neighbours are, as only merges across a border could tell them apart. So a word
is covered from its start with the longest token that fits. If merging the text
of the last two tokens again gives other tokens, a shorter one is tried; if none
is left, the place counts as failed and the last token is taken back. The tokens
before a place are settled by the text before it, so no place fails twice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .common import Remembered
from .piece_counts import WORD_START

# Checked neighbours kept before the table is started anew.
MOST_PAIRS = 500_000

# A run of word marks and the characters behind it; no piece of a model that
# splits by white space reaches from one such word into the next.
_WORD = re.compile(f"{WORD_START}*[^{WORD_START}]+|{WORD_START}+")


class PieceEncoder:
    """Covers texts with the tokens that merging by score leaves.

    ``scores`` maps each piece to its id and score. Of all neighbours that form a
    piece together, those with the highest score merge first, further left at
    equal scores. ``spell`` gives the ids of a character that is no piece.
    """

    def __init__(self, scores: dict[str, tuple[int, float]], spell):
        self.scores, self.spell = scores, spell
        self.unknown = re.compile("([^" + "".join(re.escape(p) for p in scores if len(p) == 1) + "])")
        self.pairs: dict[tuple[str, str], bool] = {}
        # Only pieces that merging makes from their own characters can be tokens.
        self.pieces = {p for p in scores if self.merge(p) == [p]}
        self.matches = ahocorasick.Automaton()
        for piece in self.pieces:
            if len(piece) > 1:
                self.matches.add_word(piece, (piece, len(piece) - 1))
        self.matches.make_automaton()
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self.pieces), "") for p in self.pieces}

    def merge(self, text: str) -> list[str]:
        """Merge the characters of a short text step by step."""
        parts = list(text)
        while True:
            found = [(-self.scores[a + b][1], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not found:
                return parts
            at = min(found)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging the text of two tokens gives these two again."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= MOST_PAIRS:
                self.pairs.clear()
            known = self.pairs[left, right] = self.merge(left + right) == [left, right]
        return known

    def cover(self, text: str) -> list[str]:
        """The tokens of a text whose characters are all pieces."""
        longest = [*text, ""]
        for last, (piece, back) in self.matches.iter(text):
            longest[last - back] = piece  # later matches end further right
        failed = bytearray(len(text) // 8 + 1)  # one bit for each place
        pairs, shorter, size = self.pairs, self.shorter, len(text)
        tokens: list[str] = []
        at, token = 0, longest[0]
        while at < size:
            if token:
                end = at + len(token)
                if not failed[end >> 3] >> (end & 7) & 1 and (
                        not at or pairs.get((tokens[-1], token)) or self.compatible(tokens[-1], token)):
                    tokens.append(token)
                    at, token = end, longest[end]
                else:
                    token = shorter[token]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                token = tokens.pop()
                at -= len(token)
        return tokens

    def encode(self, text: str) -> list[int]:
        """Ids of ``text``; merging never reaches over a character that is no piece."""
        ids: list[int] = []
        for i, part in enumerate(self.unknown.split(text)):
            ids += self.spell(part) if i % 2 else [self.scores[token][0] for token in self.cover(part)]
        return ids


class SentencePieces:
    """Encodes and decodes with a merge-type SentencePiece model file.

    The file's own normal form prepares a text. Each distinct word is encoded
    once while it is remembered.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        special = {i for i in range(len(pieces)) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        bytes_at = {int(pieces[i][1:-1], 16): i for i in special if model.is_byte(i)}
        scores = {p: (i, model.get_score(i)) for i, p in enumerate(pieces) if i not in special}
        self.encoder = PieceEncoder(scores, lambda char: [bytes_at[b] for b in char.encode()] if bytes_at else [model.unk_id()])
        self.by_word = not any(re.search(f"[^{WORD_START}]{WORD_START}", p) for p in scores)
        self.words = Remembered(lambda words: [tuple(self.encoder.encode(w)) for w in words])
        # What each id adds to a decoded text, as UTF-8.
        self.labels = [p.replace(WORD_START, " ").encode() for p in pieces]
        for value, i in bytes_at.items():
            self.labels[i] = bytes([value])
        self.plain = {i for i, _ in scores.values()} | set(bytes_at.values())
        self.opening = {i for p, (i, _) in scores.items() if p[0] == WORD_START}  # their first space is no part of the text

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        """Ids of each text; none for null."""
        plain = [self.model.normalize(t) if t else "" for t in texts]
        words = [_WORD.findall(t) if self.by_word else [t] for t in plain]
        return [list(chain.from_iterable(ids)) for ids in self.words.of(words)]

    def decode(self, ids: list[int] | None) -> str:
        """The text that ``ids`` stand for; empty for null.

        Control and unknown ids and bytes that form no character are left to the model.
        """
        if not ids:
            return ""
        try:
            text = b"".join(map(self.labels.__getitem__, ids)).decode() if self.plain.issuperset(ids) else None
        except UnicodeDecodeError:
            text = None
        if text is None:
            return self.model.decode(ids)
        return text[1:] if ids[0] in self.opening else text


@lru_cache(maxsize=2)
def _pieces(model_file: str) -> SentencePieces:
    return SentencePieces(model_file)


def _with_columns(batch: pa.RecordBatch, new: dict[str, pa.Array]) -> pa.RecordBatch:
    kept = [n for n in batch.schema.names if n not in new]
    return pa.RecordBatch.from_arrays([batch.column(n) for n in kept] + list(new.values()), kept + list(new))


def _schema(df: DataFrame, new: dict[str, str]) -> str:
    kept = {f.name: f.dataType.simpleString() for f in df.schema if f.name not in new}
    return ", ".join(f"`{name}` {kind}" for name, kind in (kept | new).items())


def encode_pieces(df: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "token_ids",
                  decoded_col: str | None = None) -> DataFrame:
    """``df`` with the token ids of every whole text in ``ids_col``.

    With ``decoded_col``, that column gets the text that the ids decode to, in
    the same pass. Null and empty texts give an empty list. A column that already
    has a new column's name is replaced; all other columns and repeated rows stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                some = batch.slice(start, 256)
                ids = pieces.encode(some.column(text_col).to_pylist())
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                flat = np.fromiter(chain.from_iterable(ids), np.int32, int(ends[-1]))
                new = {ids_col: pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))}
                if decoded_col:
                    new[decoded_col] = pa.array(map(pieces.decode, ids), pa.string())
                yield _with_columns(some, new)

    return df.mapInArrow(run, _schema(df, {ids_col: "array<int>"} | ({decoded_col: "string"} if decoded_col else {})))


def decode_pieces(df: DataFrame, model_file: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``df`` with the text that the ids in ``ids_col`` stand for (null ids: empty) in ``text_col``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                some = batch.slice(start, 256)
                yield _with_columns(some, {text_col: pa.array(map(pieces.decode, some.column(ids_col).to_pylist()), pa.string())})

    return df.mapInArrow(run, _schema(df, {text_col: "string"}))
