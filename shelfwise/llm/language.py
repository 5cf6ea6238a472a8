"""Language identification by word, smoothed over the text.

Each word gets a score for every language from its letters in threes. The
script of a word narrows the languages that are in question at all. A Viterbi
path over the words, in which a change of language costs a fixed penalty, then
labels spans; so a text that mixes languages falls into its parts.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# First code point of each stretch of Unicode that one script (or several that
# no language mixes) uses: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic,
# Syriac to Samaritan, Devanagari, Bengali, Gurmukhi, Gujarati, Oriya, Tamil,
# Telugu, Kannada, Malayalam, Sinhala, Thai, Lao, Tibetan, Myanmar, Georgian,
# Hangul, Ethiopic, Cherokee on, Khmer, Mongolian on, Latin, Greek, symbols,
# Kana, Hangul and Bopomofo, Han, Yi on, Hangul, Han and forms, astral planes.
SCRIPT_STARTS = np.array([
    0x0000, 0x0370, 0x0400, 0x0530, 0x0590, 0x0600, 0x0700, 0x0900, 0x0980, 0x0A00, 0x0A80, 0x0B00, 0x0B80, 0x0C00,
    0x0C80, 0x0D00, 0x0D80, 0x0E00, 0x0E80, 0x0F00, 0x1000, 0x10A0, 0x1100, 0x1200, 0x13A0, 0x1780, 0x1800, 0x1E00,
    0x1F00, 0x2000, 0x3040, 0x3100, 0x3400, 0xA000, 0xAC00, 0xD7B0, 0x10000])

# Letter triples are counted in this many cells, which bounds the model.
CELLS = 1 << 15

# A language is in question for a script that has at least this share of its letters.
SCRIPT_SHARE = 0.01

# Cost of changing the language between two words, in nats.
SWITCH = 12.0

UNKNOWN = "und"

# Letters are counted in this many cells where unknown languages are told apart.
LETTER_CELLS = 1 << 16

# Numbers in a block of word scores, and in a group of texts walked together.
_BLOCK = 1 << 21


@dataclass
class LanguageModel:
    """``triples``: log probability by cell and language; ``scripts``: languages in question by
    script; ``letters``: log probability of single letters in any language, if unknown
    languages are told apart."""

    languages: list[str]
    triples: np.ndarray
    scripts: np.ndarray
    letters: np.ndarray | None = None


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.array([unicodedata.category(chr(i))[0] == "L" for i in range(sys.maxunicode + 1)])


def _lower(text: str) -> str:
    low = text.lower()
    return low if len(low) == len(text) else "".join([c.lower() if len(c.lower()) == 1 else c for c in text])


def _letters(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the letters, the cell of the triple around each, and its code point."""
    codes = np.frombuffer(("\n" + _lower(text) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_is_letter()[codes], codes, np.uint32(0))
    at = np.flatnonzero(codes)
    mixed = codes[at - 1] * np.uint32(0x9E3779B1) + codes[at] * np.uint32(0x85EBCA6B) + codes[at + 1] * np.uint32(0xC2B2AE35)
    mixed ^= mixed >> np.uint32(15)
    return at - 1, (mixed * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - CELLS.bit_length() + 1), codes[at]


def learn_languages(df: DataFrame, text_col: str = "text", lang_col: str = "lang", tell_unknown: bool = False) -> LanguageModel:
    """Count letter triples and scripts by language over all rows that name one.

    Rows without text or language are left out. The counts are summed in Spark;
    their number is bounded by cells times languages. With ``tell_unknown`` the model also
    labels words ``und``: those whose letters are likelier one by one than as
    triples of any language.
    """
    size = CELLS + len(SCRIPT_STARTS) + LETTER_CELLS * tell_unknown
    scripts_end = CELLS + len(SCRIPT_STARTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                cells_at, cells, codes = _letters(text)
                own = counts.setdefault(lang, np.zeros(size, np.int64))
                own[:CELLS] += np.bincount(cells, minlength=CELLS)
                own[CELLS:scripts_end] += np.bincount(np.searchsorted(SCRIPT_STARTS, codes, "right") - 1, minlength=len(SCRIPT_STARTS))
                if tell_unknown:
                    own[scripts_end:] += np.bincount(codes % LETTER_CELLS, minlength=LETTER_CELLS)
                    own[scripts_end] += _words_in(cells_at)  # the border of a word counts as a letter
        for lang, own in counts.items():
            cells = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(cells)), pa.array(cells.astype(np.int32)), pa.array(own[cells])],
                                             ["lang", "cell", "n"])

    rows = df.select(F.col(text_col), F.col(lang_col)).filter(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    sums = rows.mapInArrow(count, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sums["lang"].unique())
    table = np.zeros((size, len(languages)))
    table[sums["cell"].to_numpy(int), np.searchsorted(languages, sums["lang"].to_numpy(str)) if languages else []] = sums["n"]
    triples, scripts, letters = table[:CELLS] + 0.5, table[CELLS:scripts_end], table[scripts_end:].sum(axis=1) + 0.5
    share = scripts / np.maximum(scripts.sum(axis=0), 1)
    logs = np.log(triples / triples.sum(axis=0)) if languages else triples
    return LanguageModel(languages, logs.astype(np.float32), share >= SCRIPT_SHARE,
                         np.log(letters / letters.sum()).astype(np.float32) if tell_unknown else None)


def _words_in(at: np.ndarray) -> int:
    """Number of words whose letters have these places."""
    return int((np.diff(at, prepend=-2) != 1).sum())


def _plain_scores(at: np.ndarray, codes: np.ndarray, first: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """How likely each word's triples are if letters follow each other by chance, or all triples are alike."""
    own = letters[codes % LETTER_CELLS]
    joined = np.diff(at) == 1
    before = np.concatenate([letters[:1], np.where(joined, own[:-1], letters[0])])
    after = np.concatenate([np.where(joined, own[1:], letters[0]), letters[:1]])
    return np.add.reduceat(np.maximum(before + own + after, -np.log(CELLS)), first)


def _word_scores(text: str, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First letter, number of letters and scores by language of each word."""
    at, cells, codes = _letters(text)
    first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    lengths = np.diff(first, append=len(at))
    scores = np.empty((len(first), len(model.languages)), np.float32)
    step = max(1, _BLOCK // max(1, len(model.languages)))
    begin = 0
    while begin < len(first):  # whole words, about ``step`` letters at a time
        end = max(begin + 1, int(np.searchsorted(first, first[begin] + step)))
        letters = slice(first[begin], first[end] if end < len(first) else len(at))
        scores[begin:end] = np.add.reduceat(model.triples[cells[letters]], first[begin:end] - first[begin], axis=0)
        begin = end
    asked = model.scripts[np.searchsorted(SCRIPT_STARTS, codes[first], "right") - 1]
    if model.letters is not None and len(first):
        scores[~asked] -= 100.0
        unknown = _plain_scores(at, codes, first, model.letters)
        unknown[0] -= SWITCH  # a text is in a known language unless its letters speak against it
        return at[first], lengths, np.hstack([scores, unknown[:, None]])
    scores[~asked & asked.any(axis=1, keepdims=True)] -= 100.0
    scores[~asked.any(axis=1)] = 0.0
    return at[first], lengths, scores


def _best_paths(scores: list[np.ndarray], switch: float) -> list[np.ndarray]:
    """The Viterbi path of each text; texts of like length are walked together."""
    paths: list[np.ndarray] = [np.empty(0, np.int64)] * len(scores)
    order = sorted((i for i, s in enumerate(scores) if len(s)), key=lambda i: len(scores[i]))
    while order:
        longest, kinds = scores[order[-1]].shape
        group = order[-max(1, min(len(order) // 8 + 8, 4 * _BLOCK // (longest * kinds))):]
        order = order[:-len(group)]
        words = np.zeros((longest, len(group), kinds), np.float32)
        for column, i in enumerate(group):
            words[:len(scores[i]), column] = scores[i]
        came = np.empty(words.shape, np.int16)
        own, rows = np.arange(kinds, dtype=np.int16), np.arange(len(group))
        total = words[0].astype(np.float64)
        for t in range(1, longest):
            best = total.argmax(axis=1)
            changed = total[rows, best][:, None] - switch
            moves = changed > total
            came[t] = np.where(moves, best[:, None], own)
            total = np.where(moves, changed, total) + words[t]
        labels = np.empty((longest, len(group)), np.int64)
        labels[-1] = total.argmax(axis=1)
        for t in range(longest - 1, 0, -1):
            labels[t - 1] = came[t][rows, labels[t]]
        for column, i in enumerate(group):
            paths[i] = labels[:len(scores[i]), column]
    return paths


def predict_languages(df: DataFrame, model: LanguageModel, text_col: str = "text", switch: float = SWITCH) -> DataFrame:
    """``df`` with ``lang_pred``, ``score`` and ``spans`` of every whole text.

    ``spans`` lists the language, first character and end of each part.
    ``lang_pred`` is the language with most letters and ``score`` their share;
    ``und`` and 0 where the text is null or has no letter, or no language was
    learned. A model that tells unknown languages apart also labels parts in none of
    its languages ``und``. Columns of these names are replaced; other columns and
    repeated rows stay.
    """
    added = ("lang_pred", "score", "spans")
    kept = [c for c in df.columns if c not in added]
    at = kept.index(text_col)
    sent = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        names = np.array([*known.languages, UNKNOWN], object)
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                some = batch.slice(start, 1024)
                texts = [t or "" for t in some.column(at).to_pylist()]
                words = [_word_scores(t, known) if known.languages else (np.empty(0, int), np.empty(0, int), np.empty((0, 0))) for t in texts]
                preds, shares, spans = [], [], []
                for text, (begins, lengths, _), path in zip(texts, words, _best_paths([w[2] for w in words], switch)):
                    if not len(path):
                        preds.append(UNKNOWN), shares.append(0.0), spans.append([])
                        continue
                    letters = np.bincount(path, lengths)
                    best = int(letters.argmax())
                    turns = np.flatnonzero(np.diff(path, prepend=-1))
                    ends = [*begins[turns[1:]].tolist(), len(text)]
                    preds.append(names[best])
                    shares.append(float(letters[best] / letters.sum()))
                    spans.append([{"lang": names[path[i]], "start": int(begins[i]), "end": e} for i, e in zip(turns, ends)])
                yield pa.RecordBatch.from_arrays(
                    [*some.columns, pa.array(preds, pa.string()), pa.array(shares, pa.float64()), pa.array(spans, spans_type)], [*kept, *added])

    spans_type = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    source = df.select(*[F.col(f"`{c}`") for c in kept])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema)
    return source.mapInArrow(run, f"{schema}, lang_pred string, score double, spans array<struct<lang:string,start:int,end:int>>")
