"""Word-piece counts by a longest-match automaton.

Greedy word-piece tokenization cuts from each word the longest piece of the
vocabulary, again and again. Done naively, that rereads characters whenever a
long candidate fails. Here the vocabulary is a trie whose nodes carry a failure
link (where matching goes on when no child fits) and the number of tokens that
the failure gives out. A word is then counted in one pass over its characters,
and no piece is ever built.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from .common import NOT_SPACE, Remembered

# The mark that starts each word in the vocabulary.
WORD_START = "▁"

_CHARS = 0x110000


class PieceAutomaton:
    """Counts the greedy longest-match pieces of a word in linear time.

    A character that is in no piece of its own counts as one token for each of
    its UTF-8 bytes, as in vocabularies with byte fallback.
    """

    def __init__(self, pieces: Iterable[str]):
        pieces = {p for p in pieces if p}
        child: dict[int, int] = {}
        tokens = [0]  # tokens a node stands for, 0 where its string is no piece
        levels: list[list[tuple[int, int, int]]] = []

        def add(text: str, cost: int) -> None:
            node = 0
            for depth, char in enumerate(text):
                key = node * _CHARS + ord(char)
                below = child.get(key)
                if below is None:
                    below = child[key] = len(tokens)
                    tokens.append(0)
                    if depth == len(levels):
                        levels.append([])
                    levels[depth].append((node, ord(char), below))
                node = below
            tokens[node] = tokens[node] or cost

        for piece in sorted(pieces):
            add(piece, 1)
        for char in {c for p in pieces for c in p}:
            add(char, len(char.encode("utf-8", "surrogatepass")))
        fail, popped, rest = [0] * len(tokens), [0] * len(tokens), [0] * len(tokens)
        for level in levels:
            for parent, char, node in level:
                if tokens[node]:
                    popped[node] = tokens[node]
                else:
                    at, given = fail[parent], popped[parent]
                    while at * _CHARS + char not in child:
                        given += popped[at]
                        at = fail[at]
                    fail[node], popped[node] = child[at * _CHARS + char], given
                rest[node] = popped[node] + rest[fail[node]]
        self.child, self.fail, self.popped, self.rest = child, fail, popped, rest

    def count(self, text: str) -> int:
        """Number of pieces in ``text``."""
        child, fail, popped = self.child, self.fail, self.popped
        node = total = 0
        for char in text:
            code = ord(char)
            below = child.get(node * _CHARS + code)
            while below is None:
                if not node:
                    total += len(char.encode("utf-8", "surrogatepass"))
                    below = 0
                    break
                total += popped[node]
                node = fail[node]
                below = child.get(node * _CHARS + code)
            node = below
        return total + self.rest[node]


def vocabulary_pieces(model_file: str) -> list[str]:
    """The ordinary pieces of a SentencePiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


@lru_cache(maxsize=2)
def _word_counts(model_file: str) -> Remembered:
    automaton = PieceAutomaton(vocabulary_pieces(model_file))
    return Remembered(lambda words: [automaton.count(WORD_START + word) for word in words])


def count_pieces(df: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words`` and ``n_tokens`` of every row's whole text.

    Words are runs of characters other than white space. Null, empty and blank
    texts have no words and no tokens. Rows are independent: repeated rows and
    ids each give a row, and other columns of ``df`` play no part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _word_counts(model_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                some = batch.slice(start, 512)
                words = [NOT_SPACE.findall(t) if t else [] for t in some.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(map(len, words), pa.int64()), pa.array(map(sum, counts.of(words)), pa.int64())],
                    [id_col, "n_words", "n_tokens"])

    source = df.select(id_col, text_col)
    return source.mapInArrow(run, f"`{id_col}` {source.schema[0].dataType.simpleString()}, n_words long, n_tokens long")
