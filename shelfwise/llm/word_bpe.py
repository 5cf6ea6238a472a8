"""Byte-pair encoding of words by a tokenization automaton, and decoding.

Merging pairs by rank can be replaced with an automaton over tokens that accepts
exactly the sequences merging would leave. It starts with every symbol allowed
after every other. Each merge ``a b -> ab``, in rank order, then adds one gadget:
behind ``a``, the arc ``b`` goes; wherever ``a b`` could be read, an arc ``ab``
appears; what may follow ``ab`` is what could follow ``b`` at that moment. The
state is therefore the last token. With 49,000 tokens the closed table would
have 2.4 billion arcs, nearly all unused, so an arc is worked out from the
gadgets when a word first asks for it, and kept in the table from then on.

A word is encoded by walking arcs whose labels spell it; decoding emits labels.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from .common import Remembered

# Arcs kept in the table before it is started anew.
MOST_ARCS = 300_000

# Words remembered in each of two generations.
WORDS_KEPT = 300_000


# Beyond these characters, which are letters or not in every version of Unicode,
# only the tokenizer library itself splits a text.
_UNSETTLED = re.compile("[^\x00-\u024f\u0400-\u045f\u2010-\u2027\u20ac]")


# Texts of these characters alone are only lower-cased, if the file's normal form does no more to them.
_PRINTABLE = re.compile(r"[\t\n\r -~]*\Z")


def byte_symbols() -> list[str]:
    """The visible character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class MergeAutomaton:
    """The automaton of a merge list; ``tokens`` maps each token's text to its id."""

    def __init__(self, tokens: dict[str, int], merges: Sequence[tuple[str, str]], word_end: str = ""):
        self.word_end = word_end
        self.starts: dict[str, int] = {}  # every start of a token's text: the token, or -1 if it is none by itself
        for text, token in tokens.items():
            for end in range(1, len(text)):
                self.starts.setdefault(text[:end], -1)
            self.starts[text] = token
        self.rank: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}  # token: rank of its merge, left part, right part
        for rank, (a, b) in enumerate(merges):
            pair = tokens[a], tokens[b]
            self.rank[pair] = rank
            self.made.setdefault(tokens[a + b], (rank, *pair))
        self.arcs: dict[int, bool] = {}  # by state and token in one number, which takes less memory
        # A merge whose arc was gone before its turn adds no gadget: its token never arises.
        for a, b in merges:
            if not self._compile(tokens[a], tokens[b], self.rank[tokens[a], tokens[b]]):
                self.starts[a + b] = -1

    def arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow ``state``, from the table."""
        key = state << 32 | token
        found = self.arcs.get(key)
        if found is None:
            if len(self.arcs) >= MOST_ARCS:
                self.arcs.clear()
            found = self.arcs[key] = self._compile(state, token)
        return found

    def _compile(self, state: int, token: int, before: float = float("inf")) -> bool:
        """Follow the gadgets back to the time when both were single symbols.

        The arc between the younger token and its neighbour was copied from the
        part that touches the neighbour, as it stood at that merge. Merges from
        rank ``before`` on do not count yet. A merge
        across the border that came earlier took the arc away; at equal rank the
        pair further left was merged first.
        """
        none = (-1, -1, -1)
        while True:
            if self.rank.get((state, token), before) < before:
                return False
            (age, _, end), (next_age, start, _) = self.made.get(state, none), self.made.get(token, none)
            if age > next_age:
                state, before = end, age
            elif next_age >= 0:
                token, before = start, next_age + 1
            else:
                return True

    def encode(self, word: str) -> list[int]:
        """The word's tokens: the one path from its start to its end.

        The longest arc is tried first. A place from which no path reaches the
        end is marked, since every path to it ends in the same state.
        """
        n, path, ends, dead, starts, arcs = len(word), [], [], set(), self.starts, self.arcs
        at, upto = 0, n
        while at < n:
            labels = []
            for end in range(at + 1, upto + 1):
                token = starts.get(word[at:end])
                if token is None:
                    break
                if token >= 0 and end < n:
                    labels.append((end, token))
                elif end == n:
                    labels.append((n, starts.get(word[at:] + self.word_end, -1)))
            for end, token in reversed(labels):
                if token >= 0 and end not in dead and (
                        not path or arcs.get(path[-1] << 32 | token) or self.arc(path[-1], token)):
                    path.append(token)
                    ends.append(end)
                    at, upto = end, n
                    break
            else:
                if not path:
                    raise ValueError(f"the vocabulary cannot spell {word[:40]!r}")
                dead.add(at)
                path.pop()
                upto = ends.pop() - 1
                at = ends[-1] if ends else 0
        return path


class WordTokenizer:
    """Encodes and decodes with a tokenizer file of lower-cased, space-separated words.

    The file's own normal form and word pattern prepare a text; strings of its
    added tokens keep their ids. Each distinct word is encoded once while it is
    remembered.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as source:
            spec = json.load(source)
        model, added = spec["model"], spec["added_tokens"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self._automaton = lambda: MergeAutomaton(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        labels = {i: t for t, i in model["vocab"].items()} | {t["id"]: t["content"] for t in added}
        self.labels = pa.array([labels.get(i) for i in range(max(labels) + 1)])
        self.added = {t["content"]: (t["id"],) for t in added}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if added else None
        self.rules = Tokenizer.from_file(tokenizer_file)
        printable = "".join(map(chr, range(33, 127)))
        self.lowers = self.rules.normalizer.normalize_str(printable) == printable.lower()
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.symbols = byte_symbols()
        self.words = Remembered(self._encode_words, WORDS_KEPT)

    @cached_property
    def automaton(self) -> MergeAutomaton:
        """Compiled when first needed, so that workers that only decode do without it."""
        return self._automaton()

    def _encode_words(self, words: list[str]) -> list[tuple[int, ...]]:
        return [self.added[w] if w in self.added else
                tuple(self.automaton.encode("".join([self.symbols[b] for b in w.encode("utf-8")]))) for w in words]

    def split(self, text: str | None) -> list[str]:
        """Words of ``text`` in normal form, and its added tokens."""
        words: list[str] = []
        for piece in self.cut.split(text or "") if self.cut else [text or ""]:
            if piece in self.added:
                words.append(piece)
                continue
            if self.lowers and piece.isascii() and _PRINTABLE.match(piece):
                words += self.pattern.findall(piece.lower())
                continue
            plain = self.rules.normalizer.normalize_str(piece)
            if _UNSETTLED.search(plain):
                words += [plain[a:b] for _, (a, b) in self.rules.pre_tokenizer.pre_tokenize_str(plain)]
            else:
                words += self.pattern.findall(plain)
        return words

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        """Ids of each text; none for null."""
        return [list(chain.from_iterable(ids)) for ids in self.words.of([self.split(t) for t in texts])]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The labels of each list of ids with a space between them, as the file names no other decoder."""
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()]).astype(np.int32)
        labels = pc.take(self.labels, ids.flatten())
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), labels), " ")


@lru_cache(maxsize=2)
def _tokenizer(tokenizer_file: str) -> WordTokenizer:
    return WordTokenizer(tokenizer_file)


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    kept = [i for i, n in enumerate(batch.schema.names) if n != name]
    return pa.RecordBatch.from_arrays([batch.column(i) for i in kept] + [values], [batch.schema.names[i] for i in kept] + [name])


def _schema(df: DataFrame, name: str, kind: str) -> str:
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name != name]
    return ", ".join([*kept, f"`{name}` {kind}"])


def encode_words(df: DataFrame, tokenizer_file: str, text_col: str = "text", ids_col: str = "token_ids",
                 decoded_col: str | None = None) -> DataFrame:
    """``df`` with the token ids of every whole text in ``ids_col``.

    With ``decoded_col``, that column gets the text that the ids decode to, in
    the same pass. Null, empty and blank texts give an empty list. A column that
    already has a new column's name is replaced; all other columns and repeated
    rows stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                some = batch.slice(start, 512)
                ids = tokenizer.encode(some.column(at).to_pylist())
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                flat = np.fromiter(chain.from_iterable(ids), np.int32, int(ends[-1]))
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
                some = _with_column(some, ids_col, lists)
                yield _with_column(some, decoded_col, tokenizer.decode(lists)) if decoded_col else some

    at = df.columns.index(text_col)
    schema = _schema(df, ids_col, "array<int>")
    if decoded_col:
        kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name not in (ids_col, decoded_col)]
        schema = ", ".join([*kept, f"`{ids_col}` array<int>", f"`{decoded_col}` string"])
    return df.mapInArrow(run, schema)


def decode_words(df: DataFrame, tokenizer_file: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``df`` with the text that the ids in ``ids_col`` stand for (null ids: empty) in ``text_col``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                some = batch.slice(start, 512)
                yield _with_column(some, text_col, tokenizer.decode(some.column(at)))

    at = df.columns.index(ids_col)
    return df.mapInArrow(run, _schema(df, text_col, "string"))
