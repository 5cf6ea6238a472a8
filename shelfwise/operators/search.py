"""Exact top-k search inside one block that scores few of its pairs in full.

All pairs get a near score first: a product of matrices in single precision,
whose rounding error has a known bound. Only pairs that can still be among a
query's first k by that bound are scored in double precision, so the results
equal those of scoring everything.

Text vectors are sparse. The terms that most candidates of a chunk have make up
a dense matrix; the others are kept as postings.
"""

from __future__ import annotations

import numpy as np

from ..functions.ranking import SCORE_DECIMALS

# Terms of a chunk that are multiplied as a dense matrix.
DENSE_TERMS = 512

# How much a sum of single-precision products can be off for each product.
UNIT = 2.0 ** -24

# Ranking rounds scores to 9 places.
SLACK = 2e-9

# Lower than any score.
LEAST = np.finfo(np.float32).min

# Pairs whose vectors are gathered at once.
PAIRS_AT_ONCE = 1 << 14


class TextVectors:
    """Sparse vectors by row, and as postings by term. Terms are numbered anew within the block."""

    def __init__(self, terms, weights):
        terms = [np.asarray(t if t is not None else [], dtype=np.int64) for t in terms]
        weights = [np.asarray(w if w is not None else [], dtype=np.float64) for w in weights]
        self.starts = np.concatenate([[0], np.cumsum([len(t) for t in terms], dtype=np.int64)])
        self.known, self.terms = np.unique(np.concatenate([*terms, np.zeros(0, np.int64)]), return_inverse=True)
        self.weights = np.concatenate([*weights, np.zeros(0)])
        order = np.argsort(self.terms, kind="stable")
        self.listed_rows = np.repeat(np.arange(len(terms)), np.diff(self.starts))[order]
        self.listed_weights = self.weights[order]
        self.lists = np.searchsorted(self.terms[order], np.arange(len(self.known) + 1))

    def __len__(self) -> int:
        return len(self.starts) - 1

    def local(self, terms, weights) -> tuple[np.ndarray, np.ndarray]:
        """The part of a sparse vector whose terms this block has."""
        terms, weights = np.asarray(terms, dtype=np.int64), np.asarray(weights, dtype=np.float64)
        if not len(self.known):
            return terms[:0], weights[:0]
        at = np.minimum(np.searchsorted(self.known, terms), len(self.known) - 1)
        same = self.known[at] == terms
        return at[same], weights[same]

    def add_products(self, terms: np.ndarray, weights: np.ndarray, sums: np.ndarray) -> None:
        """Add the inner products of a local vector with all rows to ``sums``."""
        places, of = _ranges(self.lists[terms], self.lists[terms + 1])
        sums += np.bincount(self.listed_rows[places], self.listed_weights[places] * weights[of], len(self))

    def products(self, terms: np.ndarray, weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Inner products of a local vector with some rows."""
        dense = np.zeros(len(self.known))
        dense[terms] = weights
        places, of = _ranges(self.starts[rows], self.starts[rows + 1])
        return np.bincount(of, dense[self.terms[places]] * self.weights[places], len(rows))


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each ``low`` up to its ``high``, and the range that each belongs to."""
    sizes = high - low
    of = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(of)) + np.repeat(low - (np.cumsum(sizes) - sizes), sizes), of


def kth_best(rows: np.ndarray, scores: np.ndarray, n_rows: int, k: int) -> np.ndarray:
    """The k-th highest score of each row, -inf where it has fewer."""
    order = np.lexsort((-scores, rows))
    counts = np.bincount(rows, minlength=n_rows)
    ends = np.cumsum(counts) - counts + k - 1
    full = counts >= k
    out = np.full(n_rows, -np.inf)
    out[full] = scores[order[ends[full]]]
    return out


class SparseRows:
    """Sparse vectors joined into one array of terms and one of weights."""

    def __init__(self, terms, weights):
        terms = [np.asarray(t if t is not None else [], dtype=np.int64) for t in terms]
        self.starts = np.concatenate([[0], np.cumsum([len(t) for t in terms], dtype=np.int64)])
        self.terms = np.concatenate([*terms, np.zeros(0, np.int64)])
        self.weights = np.concatenate([*(np.asarray(w if w is not None else [], np.float64) for w in weights), np.zeros(0)])
        self.rows = np.repeat(np.arange(len(terms)), np.diff(self.starts))

    def __len__(self) -> int:
        return len(self.starts) - 1

    def norms(self) -> np.ndarray:
        return np.sqrt(np.bincount(self.rows, self.weights ** 2, len(self)))

    def pair_products(self, others: SparseRows, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
        """Inner products of given pairs of these and other vectors."""
        out = np.zeros(len(rows))
        if not len(self.terms):
            return out
        width = 1 + max(self.terms.max(), others.terms.max(initial=0))
        keys = self.rows * width + self.terms
        order = np.argsort(keys, kind="stable")
        keys, weights = keys[order], self.weights[order]
        for at in range(0, len(rows), PAIRS_AT_ONCE):
            some = slice(at, at + PAIRS_AT_ONCE)
            places, of = _ranges(others.starts[cols[some]], others.starts[cols[some] + 1])
            wanted = rows[some][of] * width + others.terms[places]
            found = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            products = np.where(keys[found] == wanted, weights[found], 0.0) * others.weights[places]
            out[some] = np.bincount(of, products, len(out[some]))
        return out


class TermMatrix:
    """A chunk of text vectors, ready for single-precision products with many others."""

    def __init__(self, terms, weights):
        self.text = text = TextVectors(terms, weights)
        often = np.argsort(-np.diff(text.lists), kind="stable")[:DENSE_TERMS]
        self.place = np.full(len(text.known), -1)
        self.place[often] = np.arange(len(often))
        self.dense = self._dense(np.repeat(np.arange(len(text)), np.diff(text.starts)), text.terms, text.weights, len(text))

    def _dense(self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
        at = self.place[terms]
        kept = at >= 0
        cells = np.bincount(rows[kept] * DENSE_TERMS + at[kept], weights[kept], n * DENSE_TERMS)
        return cells.reshape(n, DENSE_TERMS).astype(np.float32)

    def products(self, queries: SparseRows) -> np.ndarray:
        """Inner products of all ``queries`` with all vectors of the chunk."""
        text, n = self.text, len(self.text)
        if not len(text.known) or not len(queries.terms):
            return np.zeros((len(queries), n), np.float32)
        at = np.minimum(np.searchsorted(text.known, queries.terms), len(text.known) - 1)
        same = text.known[at] == queries.terms
        rows, terms, weights = queries.rows[same], at[same], queries.weights[same]
        out = self._dense(rows, terms, weights, len(queries)) @ self.dense.T
        rare = self.place[terms] < 0
        places, of = _ranges(text.lists[terms[rare]], text.lists[terms[rare] + 1])
        cells = rows[rare][of] * n + text.listed_rows[places]
        out += np.bincount(cells, text.listed_weights[places] * weights[rare][of], out.size).reshape(out.shape)
        return out


def pair_products(queries: np.ndarray, candidates: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
    """Inner products of given pairs."""
    out = np.empty(len(rows))
    for at in range(0, len(rows), PAIRS_AT_ONCE):
        some = slice(at, at + PAIRS_AT_ONCE)
        out[some] = np.einsum("ij,ij->i", queries[rows[some]], candidates[cols[some]])
    return out


class NearTop:
    """The pairs of some queries that can be among their first ``k``, gathered chunk by chunk.

    ``gap`` is how far each query's near scores can be from its scores. Where
    ``zero_is_exact``, a near score of 0 is the score, so that only the first
    ``k`` candidates with it matter.
    """

    def __init__(self, k: int, gap: np.ndarray, zero_is_exact: np.ndarray):
        self.k, self.gap, self.zero_is_exact = k, gap, zero_is_exact
        self.least = np.full(len(gap), LEAST, np.float32)
        self.rows, self.cols, self.near = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def _raise(self, some, best: np.ndarray) -> None:
        """Demand what a pair needs beside ``k`` others with near scores of ``best``."""
        least = np.nextafter((best - 2 * self.gap[some] - SLACK).astype(np.float32), np.float32(-np.inf))
        self.least[some] = np.maximum(self.least[some], least)

    def add(self, near: np.ndarray, first_col: int) -> None:
        """Take in the near scores (-inf: left out) of all queries and the next candidates."""
        open_ = near >= self.least[:, None]
        many = np.flatnonzero(np.count_nonzero(open_, axis=1) > 2 * self.k)
        if len(many) and self.k < near.shape[1]:
            some = near[many]
            self._raise(many, np.partition(some, -self.k, axis=1)[:, -self.k])
            open_[many] = some >= self.least[many, None]
            tied = many[self.zero_is_exact[many] & (self.least[many] <= 0)]
            zero = open_[tied] & (near[tied] == 0)
            open_[tied] &= ~zero | (np.cumsum(zero, axis=1) <= self.k)
        rows, cols = np.nonzero(open_)
        if len(rows):
            self._keep(np.r_[self.rows, rows], np.r_[self.cols, cols + first_col], np.r_[self.near, near[rows, cols]])

    def _keep(self, rows: np.ndarray, cols: np.ndarray, near: np.ndarray) -> None:
        self._raise(slice(None), kth_best(rows, near, len(self.gap), self.k))
        kept = near >= self.least[rows]
        self.rows, self.cols, self.near = rows[kept], cols[kept], near[kept]


def first_k(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores as ranking rounds them; of equal ones the first."""
    near = np.flatnonzero(scores >= np.partition(scores, -k)[-k] - SLACK) if len(scores) > k else np.arange(len(scores))
    return near[np.argsort(-np.round(scores[near], SCORE_DECIMALS), kind="stable")[:k]]
