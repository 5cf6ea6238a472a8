"""Language-model scores from a modified Kneser-Ney model of three words.

The model interpolates triples of words with pairs and single words, each with
three discounts by count. Words are first counted by hash and numbered, frequent
ones lowest, so that lists of them compress well. Spark then counts triples and
merges them, and the pairs and words in them, by range of hash. Each range is
written to the shared folder as arrays; scoring workers map the files into memory
and look up whole batches of words at once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_dir
from .common import stored

# The hash that stands for the end of a text.
END = 2

# Numbers of the two places before a text and of all words that the model doesn't know.
START, UNKNOWN = 0, 1

CHUNK_WORDS = 1 << 21
TEXT_BYTES = 1 << 21

# Bytes of input for each range of hashes.
RANGE_BYTES = 4 << 20

# Keys that share a bucket of a file, on average.
BUCKET_KEYS = 8

# What is kept of a word: occurrences; and around it the distinct words before it and
# the distinct pairs that it begins, in all and by those that its next word has: one, two
# or more. A pair has the distinct words before it; a context (a pair with a word after
# it) its occurrences and the distinct words that followed once, twice and more
# often; a triple its occurrences.
FIELDS = {"words": 1, "around": 5, "pairs": 1, "contexts": 4, "triples": 1}

_GOLD = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return _mix(_mix(before) * _GOLD + words)


def _triple_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Keys in the same range as those of their contexts."""
    return (contexts >> np.uint64(48) << np.uint64(48)) | (_pair_keys(contexts, words) >> np.uint64(16))


def text_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and where each text begins.

    Words are runs of bytes other than the space and the controls 9 to 13, with
    A to Z in lower case. Every text ends with ``END``.
    """
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    word = ~_SPACE[data]
    begins = np.flatnonzero(word & ~np.concatenate([[False], word[:-1]]))
    ends = np.cumsum([len(t) + 1 for t in texts])
    owner = np.searchsorted(ends, begins, "right")
    sizes = np.bincount(owner, minlength=len(texts)) + 1
    firsts = np.concatenate([[0], np.cumsum(sizes)])
    words = np.full(int(firsts[-1]), END, np.uint64)
    if len(begins):
        number = np.cumsum(np.bincount(begins, minlength=len(data))) - 1
        place = np.arange(len(data)) - begins[np.maximum(number, 0)]
        place[~word] = 0
        powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(int(place.max()), _GOLD)]))
        sums = np.add.reduceat(np.where(word, _LOWER[data] * powers[place], np.uint64(0)), begins)
        words[np.arange(len(begins)) + owner] = np.maximum(_mix(sums), np.uint64(END + 1))
    return words, firsts[:-1]


def _before(words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The word before each word."""
    out = np.concatenate([words[:1], words[:-1]])
    out[firsts] = START
    return out


def _slices(texts: list[str | None]) -> Iterator[list[bytes]]:
    """Texts as bytes, in lists of bounded size."""
    some, size = [], 0
    for text in texts:
        some.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(some[-1])
        if size >= TEXT_BYTES:
            yield some
            some, size = [], 0
    if some:
        yield some


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers byte by byte: the lowest byte of each, then the next, and so on, which compresses well."""
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * size, "zstd"), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Sorted distinct keys, a place of each, and the sums of ``values``."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[first], order[first], [np.add.reduceat(v[order], first) if len(first) else v[:0] for v in values]


def _dealt(part: np.ndarray, ranges: int, columns: list[np.ndarray], seen: np.ndarray | None = None) -> pa.Table:
    """A row for each range that has entries, sorted by the first column; the first row also has ``seen``."""
    # Hashes need their highest bits for the order, numbers of words their lowest.
    low = np.uint64(16 if int(columns[0].max(initial=0)) >> 48 else 0)
    order = np.argsort((part.astype(np.uint64) << np.uint64(48)) | (columns[0] >> low))
    cuts = np.searchsorted(part[order], np.arange(ranges + 1)).tolist()
    spans = [(r, order[a:b]) for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
    rows = {"part": pa.array([r for r, _ in spans], pa.int32())}
    rows["c0"] = pa.array([_packed(np.diff(columns[0][at], prepend=np.uint64(0))) for _, at in spans], pa.binary())
    rows |= {f"c{i}": pa.array([_packed(c[at]) for _, at in spans], pa.binary()) for i, c in enumerate(columns[1:], 1)}
    first = b"" if seen is None else seen.astype(np.int64).tobytes()
    return pa.table(rows | {"seen": pa.array([first if i == 0 else b"" for i in range(len(spans))], pa.binary())})


def _dealt_schema(columns: int) -> str:
    return ", ".join(["part int", *(f"c{i} binary" for i in range(columns)), "seen binary"])


def _gathered(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """Columns and the sum of ``seen`` (four counts of triples, then four of pairs) from the rows of one range."""
    columns = [[_unpacked(x) for x in table[c].to_pylist()] for c in table.column_names if c[0] == "c"]
    columns[0] = [np.cumsum(x, dtype=np.uint64) for x in columns[0]]
    seen = sum((np.frombuffer(x, np.int64) for x in table["seen"].to_pylist() if x), np.zeros(8, np.int64))
    return [np.concatenate(c) for c in columns], seen


def _seen(n: np.ndarray) -> np.ndarray:
    """How many entries are one, two, three and four."""
    return np.bincount(np.minimum(n, 5).astype(np.int64), minlength=6)[1:5]


def _bucketed(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each key and the 32 bits that tell it from others there."""
    mixed = keys * _GOLD
    return ((mixed >> _HALF) * np.uint64(buckets)) >> _HALF, mixed & np.uint64(0xFFFFFFFF)


def _save(folder: str, kind: str, part: int, fields: list[np.ndarray], keys: np.ndarray | None = None,
          numbers: np.ndarray | None = None) -> None:
    """Write the fields of distinct keys, or of places from 0; the file appears whole or not at all.

    An entry takes a byte for all its fields, which says which of the 255 commonest rows of
    fields it has; others stand apart, with their places. Keys lie in buckets and keep 32 bits.
    """
    fields = np.stack(fields).astype(np.uint64)
    starts = lows = np.zeros(0, np.uint64)
    numbers = lows if numbers is None else numbers
    if keys is not None:
        buckets = max(1, len(keys) // BUCKET_KEYS)
        bucket, lows = _bucketed(keys, buckets)
        order = np.argsort((bucket << _HALF) | lows)
        starts, lows = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64)), lows[order]
        fields, numbers = fields[:, order], numbers[order] if len(numbers) else numbers
    _, first, row, times = np.unique(reduce(_pair_keys, fields), return_index=True, return_inverse=True, return_counts=True)
    common = np.argsort(-times)[:255]
    codes = np.full(len(first), 255)
    codes[common] = np.arange(len(common))
    codes = codes[row]
    rare = np.flatnonzero(codes == 255)
    arrays = [a.astype(np.min_scalar_type(int(a.max(initial=0)))) for a in (
        starts, lows, numbers, codes, fields[:, first[common]].ravel(), rare, fields[:, rare].ravel())]
    store, base = fs.FileSystem.from_uri(f"{folder}/{kind}")
    store.create_dir(base, recursive=True)
    written = f"{base}/.{part}-{uuid.uuid4().hex[:8]}"
    with store.open_output_stream(written) as out:
        out.write(np.array([(len(a), a.itemsize) for a in arrays], np.uint64).tobytes())
        for a in arrays:
            out.write(a.tobytes() + bytes(-a.nbytes % 8))
    store.move(written, f"{base}/{part}")


@lru_cache(maxsize=1 << 14)
def _load(folder: str, kind: str, part: int) -> list[np.ndarray]:
    """The arrays of a file: mapped into memory where the folder is mounted, else read."""
    store, base = fs.FileSystem.from_uri(f"{folder}/{kind}")
    if isinstance(store, fs.LocalFileSystem):
        data = np.memmap(f"{base}/{part}", np.uint8, "r")
    else:
        with store.open_input_file(f"{base}/{part}") as source:
            data = np.frombuffer(source.read(), np.uint8)
    data = data.view(np.ndarray)
    arrays, at = [], 7 * 16
    for size, width in data[:at].view(np.uint64).reshape(-1, 2).tolist():
        end = at + size * width
        arrays.append(data[at:end].view(f"u{width}"))
        at = end + -end % 8
    arrays[4], arrays[6] = (a.reshape(FIELDS[kind], -1) for a in (arrays[4], arrays[6]))
    return arrays


@dataclass(frozen=True)
class WordModel:
    """Where the model's files are, and its totals."""

    folder: str
    ranges: int
    tokens: int
    words: int
    kinds_of_pairs: int
    triple_discounts: tuple[float, float, float]
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    word_rest: float


def discounts(counts: list[int]) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts for counts of one, two and more.

    ``counts`` says how many items occur once to four times. Where it cannot
    give a discount between 0 and the count, half of one is taken.
    """
    one, two = counts[0], counts[1]
    share = one / (one + 2 * two) if one + two else 0.0
    found = [i + 1 - (i + 2) * share * counts[i + 1] / counts[i] if counts[i] else 0.5 for i in range(3)]
    return tuple(d if 0 < d < i + 1 else 0.5 for i, d in enumerate(found))


def _range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    return ((keys >> np.uint64(48)).astype(np.int64) * ranges) >> 16


def learn_words(df: DataFrame, text_col: str = "text") -> WordModel:
    """Count the words, pairs and triples of all texts and write the model's files.

    Null texts count as empty ones, which are an end and nothing else. An empty
    table gives a model that knows no word.
    """
    spark = df.sparkSession
    folder = fresh_dir(spark, "word-model")
    # Spark's own estimate of the input sets how finely hashes are divided.
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    ranges = max(16, min(1 << 16, size // RANGE_BYTES))

    def chunks(batches: Iterator[pa.RecordBatch], read) -> Iterator[list[np.ndarray]]:
        """What ``read`` makes of the words of texts, as columns of bounded length."""
        held, size = [], 0
        for batch in batches:
            for some in _slices(batch.column(0).to_pylist()):
                held.append(read(*text_words(some)))
                size += len(held[-1][0])
                if size >= CHUNK_WORDS:
                    yield [np.concatenate(x) for x in zip(*held)]
                    held, size = [], 0
        if held:
            yield [np.concatenate(x) for x in zip(*held)]

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, n in chunks(batches, lambda words, _: np.unique(words, return_counts=True)):
            words, _, (n,) = _summed(words, n)
            yield from _dealt(_range_of(words, ranges), ranges, [words, n]).to_batches()

    def number_words(key: tuple, table: pa.Table) -> pa.Table:
        words, _, (n,) = _summed(*_gathered(table)[0])
        numbers = np.empty(len(n), np.uint64)
        numbers[np.argsort(-n.astype(np.int64), kind="stable")] = np.arange(1, len(n) + 1)
        _save(folder, "words", key[0].as_py(), [n], words, numbers)
        return pa.table({"totals": pa.array([[int(n.sum()), len(n)]], pa.list_(pa.int64()))})

    def count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read(words: np.ndarray, firsts: np.ndarray) -> list[np.ndarray]:
            distinct, where = np.unique(words, return_inverse=True)
            words = _numbered(folder, ranges, distinct)[1][where]
            before = _before(words, firsts)
            return [before, _before(before, firsts), words]

        for before, first, words in chunks(batches, read):
            keys, at, (n,) = _summed(_triple_keys(_pair_keys(first, before), words), np.ones(len(words), np.uint64))
            yield from _dealt(_range_of(keys, ranges), ranges, [before[at], first[at], words[at], n]).to_batches()

    def merge_triples(key: tuple, table: pa.Table) -> pa.Table:
        (before, first, words, n), _ = _gathered(table)
        contexts = _pair_keys(first, before)
        keys, at, (n,) = _summed(_triple_keys(contexts, words), n)
        _save(folder, "triples", key[0].as_py(), [n], keys)
        known, _, fields = _summed(contexts[at], n, *(f.astype(np.uint64) for f in (n == 1, n == 2, n > 2)))
        _save(folder, "contexts", key[0].as_py(), fields, known)
        before, words = before[at], words[at]
        pairs, at, (kinds,) = _summed(_pair_keys(before, words), np.ones(len(n), np.uint64))
        return _dealt(_range_of(pairs, ranges), ranges, [before[at], words[at], kinds], np.pad(_seen(n), (0, 4)))

    def merge_pairs(key: tuple, table: pa.Table) -> pa.Table:
        (before, words, kinds), seen = _gathered(table)
        keys, at, (kinds,) = _summed(_pair_keys(before, words), kinds)
        _save(folder, "pairs", key[0].as_py(), [kinds], keys)
        none = np.zeros(len(kinds), np.uint64)
        fields = [np.concatenate([none + np.uint64(1), none]), *(
            np.concatenate([none, f.astype(np.uint64)]) for f in (kinds, kinds == 1, kinds == 2, kinds > 2))]
        every, _, fields = _summed(np.concatenate([words[at], before[at]]), *fields)
        return _dealt((every % np.uint64(ranges)).astype(np.int64), ranges, [every, *fields], seen + np.pad(_seen(kinds), (4, 0)))

    def merge_words(key: tuple, table: pa.Table) -> pa.Table:
        (words, *fields), seen = _gathered(table)
        words, _, fields = _summed(words // np.uint64(ranges), *fields)
        around = np.zeros((len(fields), int(words[-1]) + 1), np.uint64)
        around[:, words.astype(np.int64)] = fields
        _save(folder, "around", key[0].as_py(), list(around))
        totals = [int(fields[0].sum()), *seen.tolist(), *_seen(fields[0]).tolist()]
        return pa.table({"totals": pa.array([totals], pa.list_(pa.int64()))})

    def summed(parts: DataFrame, n: int) -> list[int]:
        sums = stored(parts, "word-model-totals").select(*[F.coalesce(F.sum(F.col("totals")[i]), F.lit(0)) for i in range(n)])
        return [int(x) for x in sums.first()]

    texts = df.select(text_col)
    words = texts.mapInArrow(count_words, _dealt_schema(2))
    tokens, known = summed(words.groupBy("part").applyInArrow(number_words, "totals array<long>"), 2)
    triples = texts.mapInArrow(count_triples, _dealt_schema(4))
    pairs = triples.groupBy("part").applyInArrow(merge_triples, _dealt_schema(3))
    around = pairs.groupBy("part").applyInArrow(merge_pairs, _dealt_schema(1 + FIELDS["around"]))
    kinds, *seen = summed(around.groupBy("part").applyInArrow(merge_words, "totals array<long>"), 13)
    of_triples, of_pairs, of_words = (discounts(seen[i:i + 4]) for i in (0, 4, 8))
    more = known - seen[8] - seen[9]
    rest = sum(d * n for d, n in zip(of_words, (seen[8], seen[9], more))) / kinds if kinds else 1.0
    return WordModel(folder, ranges, tokens, known, kinds, of_triples, of_pairs, of_words, rest)


@lru_cache(maxsize=16)
def _files(folder: str, kind: str) -> frozenset[str]:
    """The files of a kind. Asked for only when all of them are written."""
    store, base = fs.FileSystem.from_uri(f"{folder}/{kind}")
    return frozenset(f.base_name for f in store.get_file_info(fs.FileSelector(base, allow_not_found=True)))


def _parts(folder: str, kind: str, part: np.ndarray, ranges: int) -> Iterator[tuple[int, int, int, list[np.ndarray]]]:
    """Each file that sorted ``part`` names: its number, the span that names it, and its arrays."""
    cuts = np.searchsorted(part, np.arange(ranges + 1)).tolist()
    for r, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a < b and str(r) in _files(folder, kind):
            yield r, a, b, _load(folder, kind, r)


def _fields(arrays: list[np.ndarray], at: np.ndarray) -> np.ndarray:
    """The fields of the entries at places ``at`` of a file."""
    *_, codes, common, rare, others = arrays
    code = codes[at]
    out = common[:, np.minimum(code, common.shape[1] - 1)].astype(np.int64)
    apart = np.flatnonzero(code == 255)
    out[:, apart] = others[:, np.searchsorted(rare, at[apart].astype(rare.dtype))]
    return out


def _places(arrays: list[np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``keys`` a file has, and their places there."""
    starts, lows = arrays[:2]
    bucket, low = _bucketed(keys, len(starts) - 1)
    at, last = (starts[bucket.astype(np.int64) + i].astype(np.int64) for i in (0, 1))
    end = last
    for _ in range(int((end - at).max()).bit_length()):
        middle = (at + end) >> 1
        less = (at < end) & (lows[np.minimum(middle, len(lows) - 1)] < low)
        at, end = np.where(less, middle + 1, at), np.where(less, end, middle)
    here = np.flatnonzero((at < last) & (lows[np.minimum(at, len(lows) - 1)] == low))
    return here, at[here]


def _found(folder: str, ranges: int, kind: str, keys: np.ndarray) -> np.ndarray:
    """The fields of sorted ``keys``, a row for each field; zeros where a key is unknown."""
    out = np.zeros((FIELDS[kind], len(keys)), np.int64)
    for _, a, b, arrays in _parts(folder, kind, _range_of(keys, ranges), ranges):
        here, at = _places(arrays, keys[a:b])
        out[:, a + here] = _fields(arrays, at)
    return out


def _numbered(folder: str, ranges: int, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences and numbers of sorted hashes of words."""
    count, numbers = np.zeros(len(words), np.int64), np.full(len(words), UNKNOWN, np.uint64)
    for part, a, b, arrays in _parts(folder, "words", _range_of(words, ranges), ranges):
        here, at = _places(arrays, words[a:b])
        count[a + here] = _fields(arrays, at)[0]
        numbers[a + here] = arrays[2][at].astype(np.uint64) * np.uint64(ranges) + np.uint64(part)
    return count, numbers


def _around(model: WordModel, numbers: np.ndarray) -> np.ndarray:
    """What is known around words, a row for each field."""
    out = np.zeros((FIELDS["around"], len(numbers)), np.int64)
    part = (numbers % np.uint64(model.ranges)).astype(np.int64)
    order = np.argsort(part)
    for _, a, b, arrays in _parts(model.folder, "around", part[order], model.ranges):
        at = (numbers[order[a:b]] // np.uint64(model.ranges)).astype(np.int64)
        out[:, order[a:b]] = _fields(arrays, at)
    return out


def _discounted(n: np.ndarray, off: tuple[float, float, float]) -> np.ndarray:
    return np.maximum(n - np.array([0.0, *off])[np.minimum(n, 3)], 0)


def _mixed(n: np.ndarray, total: np.ndarray, followed: np.ndarray, off: tuple[float, float, float], below: np.ndarray) -> np.ndarray:
    """Discounted share of ``n`` in ``total``; what the discounts leave goes to the chances ``below``."""
    rest = sum(d * f for d, f in zip(off, followed))
    return np.where(total > 0, (_discounted(n, off) + rest * below) / np.maximum(total, 1), below)


def score_texts(texts: list[bytes], model: WordModel) -> dict[str, np.ndarray]:
    """``n_tokens``, ``n_known``, ``base_score`` and ``score`` of each text."""
    words, firsts = text_words(texts)
    files = model.folder, model.ranges
    distinct, of_word = np.unique(words, return_inverse=True)
    count, numbers = _numbered(*files, distinct)
    seen_before, *around = _around(model, np.concatenate([numbers, [np.uint64(START)]]))
    alone = (_discounted(seen_before[:-1], model.word_discounts) / max(model.kinds_of_pairs, 1) + model.word_rest / (model.words + 1))[of_word]
    words = numbers[of_word]
    before, of_before = _before(words, firsts), np.concatenate([[0], of_word[:-1]])
    of_before[firsts] = len(numbers)
    keys, pair = np.unique(_pair_keys(before, words), return_inverse=True)
    total, *followed = (f[of_before] for f in around)
    chance = _mixed(_found(*files, "pairs", keys)[0][pair], total, followed, model.pair_discounts, alone)
    contexts = _pair_keys(_before(before, firsts), before)
    keys, context = np.unique(contexts, return_inverse=True)
    total, *followed = _found(*files, "contexts", keys)[:, context]
    keys, triple = np.unique(_triple_keys(contexts, words), return_inverse=True)
    chance = _mixed(_found(*files, "triples", keys)[0][triple], total, followed, model.triple_discounts, chance)
    base = np.log10((count + 1) / (model.tokens + model.words + 1))[of_word]
    return {"n_tokens": np.diff(firsts, append=len(words)), "n_known": np.add.reduceat((count > 0)[of_word].astype(np.int64), firsts),
            "base_score": np.add.reduceat(base, firsts), "score": np.add.reduceat(np.log10(chance), firsts)}


def score_words(df: DataFrame, model: WordModel, text_col: str = "text") -> DataFrame:
    """``df`` without its text, with the model's log10 probability of every whole text.

    Adds ``n_tokens`` (with the end), ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` (single words, one added to each count) and
    ``score``. Columns of these names are replaced; repeated rows stay. Null
    texts count as empty. The perplexity of a text is 10^(-score / n_tokens).
    """
    added = ("n_tokens", "n_known", "base_score", "score", "train_tokens")
    kept = [c for c in df.columns if c not in (*added, text_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for some in _slices(batch.column(0).to_pylist()):
                scores = score_texts(some, model)
                scores["train_tokens"] = np.full(len(some), model.tokens)
                yield pa.RecordBatch.from_arrays([*batch.slice(at, len(some)).columns[1:], *(pa.array(scores[c]) for c in added)], [*kept, *added])
                at += len(some)

    source = df.select(F.col(text_col), *[F.col(f"`{c}`") for c in kept])
    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema][1:]
    return source.mapInArrow(run, ", ".join([*schema, "n_tokens long, n_known long, base_score double, score double, train_tokens long"]))
