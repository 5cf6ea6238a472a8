"""Exact top-k scoring of every query against every candidate, in blocks.

Scoring all users against all items is a dense product, so it is done the way
Spark's own ALS recommends for everyone: both sides are hashed into blocks,
each (query block, candidate block) pair meets in one group of a co-grouped
shuffle, NumPy multiplies the two blocks, and each group emits only its local
top k per query. A final windowed top k per query merges the block winners.

No group ever holds more than one block of each side, so a heavy user or a
huge catalog only adds blocks. Nothing but counts reaches the driver.

Query rows carry ``qid`` and candidate rows ``cid`` plus the columns the
scorer needs:

* ``dot``: ``vec`` and ``bias`` on both sides; score = q.c + q.bias + c.bias.
* ``cosine``: ``vec`` on both sides; score = q.c / (|q| |c| + 1e-9).
* ``text``: sparse ``t_idx``/``t_w`` on both sides and ``q_norm`` on queries;
  score = q.c / q_norm (candidate vectors are unit length or empty), 0 when
  q_norm is 0.
* ``blend``: everything of ``dot`` and ``text`` plus ``has_vec`` on queries;
  for every weight a in ``alphas``: a * cf + (1 - a) * cb, with cf the dot
  score scaled by the global bounds and clipped to [0, 1] (0 without a query
  vector) and cb the text score clipped to [0, 1].

Optional ``exclude`` pairs ``(qid, cid)`` name candidates that must not be
returned for a query (seen items). They are shuffled with the query block and
candidate block they belong to, so a group only ever sees its own pairs, and a
user with a huge history never becomes one huge row. ``exclude_self`` drops the
candidate equal to the query. Ranking is by the score rounded to 9 decimals,
descending, then ``cid`` ascending.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import SCORE_DECIMALS, top_k_per_key
from ..session import cut_lineage
from .search import DENSE_TERMS, UNIT, NearTop, SparseRows, TermMatrix, TextVectors, pair_products

EPS = 1e-9


@dataclass
class Scorer:
    """How a query row and a candidate row are scored."""

    kind: str
    alphas: list[float] = field(default_factory=list)
    lo: float = 0.0
    hi: float = 0.0
    exclude_self: bool = False

    def query_columns(self) -> list[str]:
        return {
            "dot": ["vec", "bias"],
            "cosine": ["vec"],
            "text": ["t_idx", "t_w", "q_norm"],
            "blend": ["vec", "bias", "has_vec", "t_idx", "t_w", "q_norm"],
        }[self.kind]

    def candidate_columns(self) -> list[str]:
        return {
            "dot": ["vec", "bias"],
            "cosine": ["vec"],
            "text": ["t_idx", "t_w"],
            "blend": ["vec", "bias", "t_idx", "t_w"],
        }[self.kind]


def _dense(vectors: pd.Series) -> np.ndarray:
    rows = [np.asarray(v, dtype=np.float64) for v in vectors]
    if not rows:
        return np.zeros((0, 0))
    return np.vstack(rows)


def _text_scores(q: pd.DataFrame, vectors: TextVectors) -> np.ndarray:
    """Sparse dot products / q_norm of all queries and candidates."""
    out = np.zeros((len(q), len(vectors)))
    for i, (terms, weights, norm) in enumerate(zip(q["t_idx"], q["t_w"], q["q_norm"])):
        if norm > 0:
            vectors.add_products(*vectors.local(terms, weights), out[i])
            out[i] /= norm
    return out


def _raw_scores(scorer: Scorer, q: pd.DataFrame, c: pd.DataFrame, text: TextVectors | None) -> dict[str, np.ndarray]:
    if scorer.kind == "dot":
        s = _dense(q["vec"]) @ _dense(c["vec"]).T
        s = s + q["bias"].to_numpy(np.float64)[:, None] + c["bias"].to_numpy(np.float64)[None, :]
        return {"score": s}
    if scorer.kind == "cosine":
        qv, cv = _dense(q["vec"]), _dense(c["vec"])
        denom = np.linalg.norm(qv, axis=1)[:, None] * np.linalg.norm(cv, axis=1)[None, :] + EPS
        return {"score": (qv @ cv.T) / denom}
    if scorer.kind == "text":
        return {"score": _text_scores(q, text)}
    raw = _dense(q["vec"]) @ _dense(c["vec"]).T
    raw = raw + q["bias"].to_numpy(np.float64)[:, None] + c["bias"].to_numpy(np.float64)[None, :]
    if scorer.hi > scorer.lo:
        cf = np.clip((raw - scorer.lo) / (scorer.hi - scorer.lo), 0.0, 1.0)
    else:
        cf = np.zeros_like(raw)
    cf = np.where(q["has_vec"].to_numpy(bool)[:, None], cf, 0.0)
    cb = np.clip(_text_scores(q, text), 0.0, 1.0)
    return {"cf": cf, "cb": cb}


def top_rows(scores: np.ndarray, mask: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and key of each row's first ``k`` unmasked entries by
    (rounded score desc, column asc); columns are in candidate id order."""
    key = np.round(scores, SCORE_DECIMALS)
    key = np.where(mask, -np.inf, key)
    take = min(k, key.shape[1])
    order = np.argsort(-key, axis=1, kind="stable")[:, :take]
    rows = np.repeat(np.arange(key.shape[0]), take)
    cols = order.reshape(-1)
    vals = key[rows, cols]
    keep = np.isfinite(vals)
    return rows[keep], cols[keep], vals[keep]


# Rows of each side scored at once inside a task; a block larger than this is
# walked in chunks, so a task's memory does not grow with the block size.
QUERY_CHUNK = 256
CANDIDATE_CHUNK = 4096

# Queries and candidates of a block whose pairs are all scored in full, and of one that is
# searched. Each side is copied to every block of the other, so larger blocks move less data.
SCORED_BLOCK = (8192, 32768)
SEARCHED_BLOCK = (16384, 65536)

# From how many pairs on a core gets more than one block pair, and how many it gets at least
# in a large job, so that cores finish at about the same time.
PAIRS_OF_A_BLOCK = 1 << 27
BLOCKS_OF_A_CORE = 4

# Pairs that a task holds and hands on at once when every pair is wanted.
PAIRS_AT_ONCE = 1 << 20

# Queries and candidates whose scores are counted at once: few, so that a core's cache holds them.
COUNTED_QUERIES = 64
COUNTED_CANDIDATES = 8192

# From how many limits on sorting the scores beats comparing them with each limit.
MANY_LIMITS = 50

# Pairs for each of a query's k places that may wait for their scores.
WAITING = 16


def _exclusion_pairs(scorer: Scorer, q: pd.DataFrame, x: pd.DataFrame, cids: np.ndarray):
    """Excluded (row, column) pairs of the block, sorted by row."""
    position = {cid: j for j, cid in enumerate(cids)}
    rows, cols = [], []
    if scorer.exclude_self:
        for i, qid in enumerate(q["qid"]):
            j = position.get(qid)
            if j is not None:
                rows.append(i)
                cols.append(j)
    if len(x):
        row = {qid: i for i, qid in enumerate(q["qid"])}
        for qid, cid in zip(x["qid"], x["x_cid"]):
            i, j = row.get(qid), position.get(cid)
            if i is not None and j is not None:
                rows.append(i)
                cols.append(j)
    xi, xj = np.asarray(rows, dtype=np.int64), np.asarray(cols, dtype=np.int64)
    order = np.argsort(xi, kind="stable")
    return xi[order], xj[order]


def _first_k_per_row(rows: np.ndarray, cols: np.ndarray, keys: np.ndarray, k: int) -> np.ndarray:
    """Indexes of each row's first ``k`` entries by (key desc, column asc)."""
    order = np.lexsort((cols, -keys, rows))
    sorted_rows = rows[order]
    starts = np.r_[0, np.flatnonzero(np.diff(sorted_rows)) + 1]
    lengths = np.diff(np.r_[starts, sorted_rows.size])
    rank = np.arange(sorted_rows.size) - np.repeat(starts, lengths)
    return order[rank < k]


def _is_bounded(scorer: Scorer) -> bool:
    """Whether only pairs that can enter a top list are scored in full: one list for each query."""
    return len(scorer.alphas) < 2


class _Side:
    """Queries or candidates of a block as the search multiplies them: factors with
    biases as two more coordinates, and text."""

    def __init__(self, rows: pd.DataFrame):
        self.vecs = _dense(rows["vec"]) if "vec" in rows.columns else None
        self.bias = rows["bias"].to_numpy(np.float64) if "bias" in rows.columns else None
        self.text = SparseRows(rows["t_idx"], rows["t_w"]) if "t_idx" in rows.columns else None


def _factor_sides(scorer: Scorer, q: _Side, c: _Side, known: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two matrices whose product is every pair's factor part before clipping, and how far
    a single-precision product can be from it for each query."""
    if scorer.kind == "cosine":
        q_norm, c_norm = np.linalg.norm(q.vecs, axis=1), np.linalg.norm(c.vecs, axis=1)
        left, right = (v / np.where(n > 0, n, 1.0)[:, None] for v, n in ((q.vecs, q_norm), (c.vecs, c_norm)))
        # EPS draws the scores of short vectors towards 0.
        drawn = EPS / (q_norm * c_norm[c_norm > 0].min(initial=np.inf) + EPS) if c_norm.any() else np.zeros(len(q_norm))
    else:
        left = np.column_stack([q.vecs, q.bias, np.ones(len(q.bias))])
        right = np.column_stack([c.vecs, np.ones(len(c.bias)), c.bias])
        drawn = 0.0
        if scorer.kind == "blend":
            span = scorer.hi - scorer.lo
            left[:, -2] -= scorer.lo
            left = np.where(known[:, None], left / span, 0.0) if span > 0 else np.zeros_like(left)
    longest = np.linalg.norm(right, axis=1).max(initial=0.0)
    gap = (left.shape[1] + 16) * UNIT * np.linalg.norm(left, axis=1) * longest + drawn
    return left.astype(np.float32), right.astype(np.float32), gap


def _full_scores(scorer: Scorer, q: _Side, c: _Side, norms: np.ndarray | None, known: np.ndarray | None, rows: np.ndarray,
                 cols: np.ndarray) -> list[np.ndarray]:
    """Scores of given pairs, for blends with both contributions."""
    if scorer.kind in ("text", "blend"):
        text = np.where(norms[rows] > 0, q.text.pair_products(c.text, rows, cols) / np.where(norms > 0, norms, 1.0)[rows], 0.0)
        if scorer.kind == "text":
            return [text]
    raw = pair_products(q.vecs, c.vecs, rows, cols)
    if scorer.kind == "cosine":
        return [raw / (np.linalg.norm(q.vecs, axis=1)[rows] * np.linalg.norm(c.vecs, axis=1)[cols] + EPS)]
    raw = raw + q.bias[rows] + c.bias[cols]
    if scorer.kind == "dot":
        return [raw]
    alpha, span = scorer.alphas[0], scorer.hi - scorer.lo
    cf = np.where(known[rows], np.clip((raw - scorer.lo) / span, 0.0, 1.0), 0.0) if span > 0 else np.zeros(len(rows))
    cf, cb = alpha * cf, (1.0 - alpha) * np.clip(text, 0.0, 1.0)
    return [cf + cb, cf, cb]


class _Search:
    """The search for the first ``k`` candidates of a chunk of queries."""

    def __init__(self, scorer: Scorer, k: int, q: pd.DataFrame, c: _Side, xi: np.ndarray, xj: np.ndarray):
        self.scorer, self.k, self.c, self.xi, self.xj, self.scored = scorer, k, c, xi, xj, 0
        self.q = _Side(q)
        self.norms = q["q_norm"].to_numpy(np.float64) if "q_norm" in q.columns else None
        self.known = q["has_vec"].to_numpy(bool) if "has_vec" in q.columns else None
        gap, exact = np.zeros(len(q)), np.zeros(len(q), bool)
        if self.q.vecs is not None:
            self.left, _, gap = _factor_sides(scorer, self.q, c, self.known)
            exact = ~self.left.any(axis=1)
        self.share = 1.0
        if self.q.text is not None:
            if scorer.kind == "blend":
                self.share = 1.0 - scorer.alphas[0]
                gap = gap * scorer.alphas[0]
            else:
                exact = np.ones(len(q), bool)
            self.weighed = SparseRows(q["t_idx"], q["t_w"])
            factor = np.where(self.norms > 0, self.share / np.where(self.norms > 0, self.norms, 1.0), 0.0)
            self.weighed.weights = self.weighed.weights * factor[self.weighed.rows]
            gap = gap + (DENSE_TERMS + 16) * UNIT * (self.weighed.norms() * c.text.norms().max(initial=0.0))
        self.top = NearTop(k, gap, exact)

    def look_at(self, right: np.ndarray | None, terms: TermMatrix | None, c0: int, n: int) -> None:
        """Search the ``n`` candidates from ``c0`` on."""
        near = self.left @ right[c0:c0 + n].T if right is not None else None
        if terms is not None:
            text = terms.products(self.weighed)
            if near is None:
                near = text
            else:
                np.clip(near, 0.0, 1.0, out=near)
                near *= np.float32(self.scorer.alphas[0])
                near += np.minimum(text, np.float32(self.share), out=text)
        inside = (self.xj >= c0) & (self.xj < c0 + n)
        near[self.xi[inside], self.xj[inside] - c0] = -np.inf
        self.top.add(near, c0)
        if len(self.top.rows) > WAITING * self.k * len(near):
            self.settle()

    def settle(self) -> list[np.ndarray]:
        """Score what was found in full and keep each query's first ``k``."""
        top = self.top
        scores = _full_scores(self.scorer, self.q, self.c, self.norms, self.known, top.rows, top.cols)
        self.scored += len(top.rows)
        if len(top.rows):
            kept = _first_k_per_row(top.rows, top.cols, np.round(scores[0], SCORE_DECIMALS), self.k)
            top.rows, top.cols, scores = top.rows[kept], top.cols[kept], [s[kept] for s in scores]
            top.near = scores[0]
        return scores


def _bounded_block(scorer: Scorer, k: int, q: pd.DataFrame, c: pd.DataFrame, xi: np.ndarray, xj: np.ndarray) -> pd.DataFrame:
    """Top rows of a block without scoring all its pairs in full. The last row, without ids, has
    the numbers of fully scored and of all pairs as ``score`` and ``key``."""
    cids, qids, side = c["cid"].to_numpy(dtype=object), q["qid"].to_numpy(dtype=object), _Side(c)
    searches = []
    for q0 in range(0, len(q), QUERY_CHUNK):
        some = q.iloc[q0:q0 + QUERY_CHUNK]
        low, high = np.searchsorted(xi, q0), np.searchsorted(xi, q0 + len(some))
        searches.append(_Search(scorer, k, some, side, xi[low:high] - q0, xj[low:high]))
    right = None
    if side.vecs is not None:
        _, right, _ = _factor_sides(scorer, searches[0].q, side, searches[0].known)
    for c0 in range(0, len(c), CANDIDATE_CHUNK):
        some = c.iloc[c0:c0 + CANDIDATE_CHUNK]
        terms = TermMatrix(some["t_idx"], some["t_w"]) if side.text is not None else None
        for search in searches:
            search.look_at(right, terms, c0, len(some))
    frames = []
    for i, search in enumerate(searches):
        scores = search.settle()
        rows, cols = search.top.rows + i * QUERY_CHUNK, search.top.cols
        frame = {"qid": qids[rows], "cid": cids[cols], "score": scores[0], "key": np.round(scores[0], SCORE_DECIMALS)}
        if scorer.kind == "blend":
            frame |= {"alpha": float(scorer.alphas[0]), "cf_contribution": scores[1], "cb_contribution": scores[2]}
        frames.append(pd.DataFrame(frame))
    scored = float(sum(search.scored for search in searches))
    frames.append(pd.DataFrame({"qid": [None], "cid": [None], "score": [scored], "key": [float(len(q)) * len(c)]}))
    return pd.concat(frames, ignore_index=True)


def _block_function(scorer: Scorer, k: int):
    alphas = scorer.alphas if scorer.kind == "blend" else [None]

    def score_block(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if q.empty or c.empty:
            return _empty(scorer)
        if "x_cid" in q.columns:
            is_pair = q["x_cid"].notna()
            x, q = q[is_pair], q[~is_pair].reset_index(drop=True)
        else:
            x = q.iloc[0:0]
        if q.empty:
            return _empty(scorer)
        c = c.sort_values("cid", kind="stable").reset_index(drop=True)
        cids = c["cid"].to_numpy(dtype=object)
        qids = q["qid"].to_numpy(dtype=object)
        xi, xj = _exclusion_pairs(scorer, q, x, cids)
        if _is_bounded(scorer):
            return _bounded_block(scorer, k, q, c, xi, xj)
        text = [TextVectors(c["t_idx"][c0:c0 + CANDIDATE_CHUNK], c["t_w"][c0:c0 + CANDIDATE_CHUNK])
                for c0 in range(0, len(c), CANDIDATE_CHUNK)] if "t_idx" in c.columns else None
        frames = []
        for q0 in range(0, len(q), QUERY_CHUNK):
            q1 = min(q0 + QUERY_CHUNK, len(q))
            qs = q.iloc[q0:q1].reset_index(drop=True)
            lo, hi = np.searchsorted(xi, q0), np.searchsorted(xi, q1)
            sub_i, sub_j = xi[lo:hi] - q0, xj[lo:hi]
            found = {a: [] for a in alphas}
            for c0 in range(0, len(c), CANDIDATE_CHUNK):
                c1 = min(c0 + CANDIDATE_CHUNK, len(c))
                cs = c.iloc[c0:c1].reset_index(drop=True)
                mask = np.zeros((q1 - q0, c1 - c0), dtype=bool)
                inside = (sub_j >= c0) & (sub_j < c1)
                mask[sub_i[inside], sub_j[inside] - c0] = True
                parts = _raw_scores(scorer, qs, cs, text and text[c0 // CANDIDATE_CHUNK])
                for a in alphas:
                    if a is None:
                        s, extra = parts["score"], {}
                    else:
                        cfc, cbc = a * parts["cf"], (1.0 - a) * parts["cb"]
                        s, extra = cfc + cbc, {"cf_contribution": cfc, "cb_contribution": cbc}
                    r, j, key = top_rows(s, mask, k)
                    found[a].append((r, j + c0, key, s[r, j], {n: v[r, j] for n, v in extra.items()}))
            for a in alphas:
                r = np.concatenate([f[0] for f in found[a]])
                j = np.concatenate([f[1] for f in found[a]])
                key = np.concatenate([f[2] for f in found[a]])
                score = np.concatenate([f[3] for f in found[a]])
                extra = {n: np.concatenate([f[4][n] for f in found[a]]) for n in found[a][0][4]}
                if len(found[a]) > 1:
                    keep = _first_k_per_row(r, j, key, k)
                    r, j, key, score = r[keep], j[keep], key[keep], score[keep]
                    extra = {n: v[keep] for n, v in extra.items()}
                frame = {"qid": qids[r + q0], "cid": cids[j], "score": score, "key": key}
                if a is not None:
                    frame["alpha"] = float(a)
                    frame.update(extra)
                frames.append(pd.DataFrame(frame))
        if not frames:
            return _empty(scorer)
        return pd.concat(frames, ignore_index=True)
    return score_block


def _score_lists(scorer: Scorer):
    """A function from one block pair's rows to the scores of all its pairs: a row has a
    query and the lists of its candidates and scores. Rows come in small batches, so that
    a task's memory does not grow with the number of pairs."""
    def score_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.Table.from_batches(batches).to_pandas()
        is_candidate = block["is_candidate"].to_numpy(bool)
        q, c = block[~is_candidate], block[is_candidate].reset_index(drop=True)
        is_pair = q["x_cid"].notna()
        x, q = q[is_pair], q[~is_pair].reset_index(drop=True)
        xi, xj = _exclusion_pairs(scorer, q, x, c["cid"].to_numpy(object))
        step = max(1, PAIRS_AT_ONCE // CANDIDATE_CHUNK)
        for c0 in range(0, len(c), CANDIDATE_CHUNK):
            cs = c.iloc[c0:c0 + CANDIDATE_CHUNK]
            ids = pa.array(cs["cid"], pa.string())
            text = TextVectors(cs["t_idx"], cs["t_w"]) if "t_idx" in c.columns else None
            for q0 in range(0, len(q), step):
                qs = q.iloc[q0:q0 + step]
                kept = np.ones((len(qs), len(cs)), dtype=bool)
                inside = (xi >= q0) & (xi < q0 + len(qs)) & (xj >= c0) & (xj < c0 + len(cs))
                kept[xi[inside] - q0, xj[inside] - c0] = False
                ends = pa.array(np.r_[0, np.cumsum(kept.sum(axis=1))], pa.int32())
                candidates = pa.ListArray.from_arrays(ends, ids.take(pa.array(np.nonzero(kept)[1])))
                parts = _raw_scores(scorer, qs, cs, text)
                for alpha in scorer.alphas if scorer.kind == "blend" else [None]:
                    if alpha is None:
                        scores = parts
                    else:
                        cf, cb = alpha * parts["cf"], (1.0 - alpha) * parts["cb"]
                        scores = {"score": cf + cb, "cf_contribution": cf, "cb_contribution": cb}
                    columns = {"qid": pa.array(qs["qid"], pa.string()), "cid": candidates}
                    columns |= {name: pa.ListArray.from_arrays(ends, pa.array(s[kept])) for name, s in scores.items()}
                    if alpha is not None:
                        columns["alpha"] = pa.array(np.full(len(qs), float(alpha)))
                    yield pa.RecordBatch.from_pydict(columns)
    return score_all


def _all_pairs(q: DataFrame, c: DataFrame, scorer: Scorer) -> DataFrame:
    """The scores of all pairs of tagged queries and candidates that are not excluded."""
    if "x_cid" not in q.columns:
        q = q.withColumn("x_cid", F.lit(None).cast("string"))
    both = q.withColumn("is_candidate", F.lit(False)).unionByName(
        c.withColumn("is_candidate", F.lit(True)), allowMissingColumns=True)
    blend = scorer.kind == "blend"
    lists = ["cid", "score"] + (["cf_contribution", "cb_contribution"] if blend else [])
    schema = "qid string, cid array<string>, " + ", ".join(f"{name} array<double>" for name in lists[1:])
    scored = both.groupBy("lb", "rb").applyInArrow(_score_lists(scorer), schema + (", alpha double" if blend else ""))
    pairs = scored.select("qid", *(["alpha"] if blend else []), F.inline(F.arrays_zip(*lists)))
    return pairs.select("qid", "cid", "score", *(["alpha", "cf_contribution", "cb_contribution"] if blend else []))


def _schema(scorer: Scorer) -> str:
    base = "qid string, cid string, score double, key double"
    if scorer.kind == "blend":
        return base + ", alpha double, cf_contribution double, cb_contribution double"
    return base


def _empty(scorer: Scorer) -> pd.DataFrame:
    cols = [c.split()[0] for c in _schema(scorer).split(", ")]
    return pd.DataFrame({c: pd.Series(dtype=object if c in ("qid", "cid") else float) for c in cols})


def block_counts(n_queries: int, n_candidates: int, parallelism: int, query_block: int,
                 candidate_block: int) -> tuple[int, int]:
    """Numbers of query and candidate blocks: blocks no larger than asked, and
    enough block pairs to keep every core busy."""
    b_c = max(1, math.ceil(n_candidates / candidate_block))
    b_q = max(1, math.ceil(n_queries / query_block))
    if b_q * b_c < parallelism:
        b_q = max(b_q, min(max(n_queries, 1), math.ceil(parallelism / b_c)))
    return b_q, b_c


def blocked_top_k(queries: DataFrame, candidates: DataFrame, k: int | None, scorer: Scorer,
                  exclude: DataFrame | None = None, query_block: int | None = None,
                  candidate_block: int | None = None, materialize: bool = False, effort_path: str | None = None) -> DataFrame:
    """The first ``k`` candidates of every query by ``scorer``.

    Returns ``qid, rank, cid, score`` (plus ``alpha, cf_contribution,
    cb_contribution`` for blends; ranks are per query and alpha). Queries whose
    candidates are all excluded return fewer rows or none. With ``k`` None every
    non-excluded pair is returned, without ``rank``. ``materialize`` stores both
    inputs once first; callers pass it when an input is costly to recompute,
    since the inputs are read twice (to size the blocks and to score).

    With one list for each query, only pairs that can enter it are scored in full
    (see ``search``). ``effort_path`` gets a one-row table of the numbers of
    ``scored`` and of all ``pairs``.
    """
    q_cols = ["qid"] + scorer.query_columns()
    c_cols = ["cid"] + scorer.candidate_columns()
    queries = queries.select(*q_cols)
    candidates = candidates.select(*c_cols)
    if materialize:
        # Derived inputs (profiles, grouped text vectors) are computed once:
        # sizing the blocks counts the stored rows and scoring reads them.
        queries, candidates = cut_lineage(queries), cut_lineage(candidates)
    pairs = None
    if exclude is not None:
        pairs = exclude.select("qid", F.col("cid").alias("x_cid")).distinct()
    sizes = SEARCHED_BLOCK if k is not None and _is_bounded(scorer) else SCORED_BLOCK
    q, c, _, _ = _block_pairs(queries, candidates, pairs, query_block or sizes[0], candidate_block or sizes[1])
    if k is None:
        return _all_pairs(q, c, scorer)
    keys = ["qid"] + (["alpha"] if scorer.kind == "blend" else [])
    order = [F.col("key").desc(), F.col("cid").asc()]
    found = q.groupBy("lb", "rb").cogroup(c.groupBy("lb", "rb")).applyInPandas(_block_function(scorer, k), _schema(scorer))
    if effort_path:
        found = cut_lineage(found)
    if effort_path:
        found.filter("qid is null").agg(F.coalesce(F.sum("score"), F.lit(0)).cast("long").alias("scored"),
                                        F.coalesce(F.sum("key"), F.lit(0)).cast("long").alias("pairs")).write.parquet(effort_path)
    return top_k_per_key(found.filter("qid is not null"), keys, order, k).drop("key")


def _block_pairs(queries: DataFrame, candidates: DataFrame, extra: DataFrame | None,
                 query_block: int, candidate_block: int) -> tuple[DataFrame, DataFrame, int, int]:
    """Both sides tagged with their block pair; ``extra (qid, x_cid, ...)`` rows
    travel with the query side into the group of their (query, candidate) blocks."""
    spark = queries.sparkSession
    n_q, n_c = queries.count(), candidates.count()
    cores = spark.sparkContext.defaultParallelism
    wanted = max(cores, min(BLOCKS_OF_A_CORE * cores, n_q * n_c // PAIRS_OF_A_BLOCK))
    b_q, b_c = block_counts(n_q, n_c, wanted, query_block, candidate_block)
    q = (queries.withColumn("lb", F.pmod(F.xxhash64("qid"), F.lit(b_q)))
         .withColumn("rb", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(b_c - 1).cast("long")))))
    c = (candidates.withColumn("rb", F.pmod(F.xxhash64("cid"), F.lit(b_c)))
         .withColumn("lb", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(b_q - 1).cast("long")))))
    if extra is not None:
        tagged = extra.withColumn("lb", F.pmod(F.xxhash64("qid"), F.lit(b_q))).withColumn(
            "rb", F.pmod(F.xxhash64("x_cid"), F.lit(b_c)))
        q = q.withColumn("x_cid", F.lit(None).cast("string")).unionByName(tagged, allowMissingColumns=True)
    return q, c, b_q, b_c


# Ranking rounds scores, so that one lies below a rounded one if it is lower by half a unit of
# the last place. A little more than half keeps equal scores equal.
BELOW = 0.5001 * 10.0 ** -SCORE_DECIMALS


def _count_below(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
    """For each query of a block pair with positives: their number, how many pairs of a positive and a
    lower negative there are, and the number of negatives."""
    is_x, is_p = q["x_cid"].notna(), q["p_key"].notna()
    x, positives, q = q[is_x], q[is_p], q[~is_x & ~is_p]
    keys_of = positives.groupby("qid")["p_key"]
    q = q[q["qid"].isin(keys_of.groups)].reset_index(drop=True) if len(c) else q[:0]
    limits, below, left_out = [], np.zeros(len(q), np.int64), np.zeros(len(q), np.int64)
    if len(q):
        # A query's bias lowers its limits, a candidate's is one more coordinate.
        limits = [keys_of.get_group(qid).to_numpy(np.float64) - BELOW - bias for qid, bias in zip(q["qid"], q["bias"])]
        xi, xj = _exclusion_pairs(Scorer("dot"), q, x, c["cid"].to_numpy(object))
        left_out = np.bincount(xi, minlength=len(q))
        vectors = np.column_stack([_dense(c["vec"]), c["bias"].to_numpy(np.float64)])
        for q0 in range(0, len(q), COUNTED_QUERIES):
            rows = _dense(q["vec"][q0:q0 + COUNTED_QUERIES])
            rows = np.column_stack([rows, np.ones(len(rows))])
            low, high = np.searchsorted(xi, [q0, q0 + len(rows)])
            i, j = xi[low:high] - q0, xj[low:high]
            for c0 in range(0, len(c), COUNTED_CANDIDATES):
                scores = rows @ vectors[c0:c0 + COUNTED_CANDIDATES].T
                inside = (j >= c0) & (j < c0 + scores.shape[1])
                scores[i[inside], j[inside] - c0] = np.inf
                below[q0:q0 + len(rows)] += [_pairs_below(*both) for both in zip(scores, limits[q0:q0 + len(rows)])]
    return pd.DataFrame({"qid": q["qid"].to_numpy(object), "p": np.array([len(some) for some in limits], np.int64),
                         "below": below, "n_neg": len(c) - left_out}).astype({"qid": object})


def _pairs_below(scores: np.ndarray, limits: np.ndarray) -> int:
    """The number of pairs of a limit and a lower score."""
    if len(limits) > MANY_LIMITS:
        return int(np.searchsorted(np.sort(scores), limits).sum())
    return sum(np.count_nonzero(scores < limit) for limit in limits)


def blocked_auc(queries: DataFrame, candidates: DataFrame, positives: DataFrame, excluded: DataFrame,
                query_block: int = 32768, candidate_block: int = 65536) -> DataFrame:
    """Per-query AUC of dot-plus-bias scores.

    ``queries (qid, vec, bias)``; ``positives (qid, cid, key)`` are each query's
    positive candidates with their scores rounded as ranking rounds them;
    ``excluded (qid, cid)`` lists every candidate that is not a negative (the
    positives and anything else left out). The scores of positives travel to every
    candidate block of their query, exclusions only to their own block. In each
    block pair every positive counts the block's negatives scoring strictly lower;
    a query hands on only the sum. Blocks are as large as a task can hold, since
    each side is copied to every block of the other, and are scored in chunks.
    Returns ``(qid, auc)`` for queries with at least one positive and one negative.
    """
    x = excluded.select("qid", F.col("cid").alias("x_cid")).distinct()
    q, c, b_q, b_c = _block_pairs(queries.select("qid", "vec", "bias"), candidates.select("cid", "vec", "bias"),
                                  x, query_block, candidate_block)
    pos = (positives.select("qid", F.col("key").alias("p_key"))
           .withColumn("lb", F.pmod(F.xxhash64("qid"), F.lit(b_q)))
           .withColumn("rb", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(b_c - 1).cast("long")))))
    q = q.withColumn("p_key", F.lit(None).cast("double")).unionByName(pos, allowMissingColumns=True)
    counted = q.groupBy("lb", "rb").cogroup(c.groupBy("lb", "rb")).applyInPandas(
        _count_below, "qid string, p long, below long, n_neg long")
    per_user = counted.groupBy("qid").agg(F.sum("below").alias("below"), F.max("p").alias("p"), F.sum("n_neg").alias("n"))
    return per_user.filter((F.col("p") > 0) & (F.col("n") > 0)).select(
        "qid", (F.col("below") / (F.col("p") * F.col("n"))).alias("auc"))
