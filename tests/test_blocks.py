"""Blocked top-k scoring equals a brute-force ranking, across block layouts."""

from __future__ import annotations

import numpy as np
import pytest

from shelfwise.operators.blocks import Scorer, blocked_auc, blocked_top_k


def _vectors(rng, n, d, zero_every=7):
    v = rng.standard_normal((n, d)).astype(np.float32)
    v[::zero_every] = 0
    return v


def _brute(qv, qb, cv, cb, qids, cids, kind, exclude, k):
    out = {}
    for i, q in enumerate(qids):
        rows = []
        for j, c in enumerate(cids):
            if (q, c) in exclude or (kind == "cosine" and q == c):
                continue
            a, b = qv[i].astype(np.float64), cv[j].astype(np.float64)
            if kind == "dot":
                s = a @ b + qb[i] + cb[j]
            else:
                s = (a @ b) / (np.linalg.norm(a) * np.linalg.norm(b) + 1e-9)
            rows.append((-round(s, 9), c, s))
        rows.sort()
        out[q] = [(c, s) for _, c, s in rows[:k]]
    return out


@pytest.fixture(params=[(1024, 4096), (2, 3)], ids=["one-chunk", "many-chunks"])
def chunks(request, monkeypatch):
    """Score blocks whole, or walk them in tiny chunks inside the task."""
    import shelfwise.operators.blocks as blocks

    monkeypatch.setattr(blocks, "QUERY_CHUNK", request.param[0])
    monkeypatch.setattr(blocks, "CANDIDATE_CHUNK", request.param[1])
    return request.param


@pytest.mark.parametrize("kind", ["dot", "cosine"])
@pytest.mark.parametrize("query_block,candidate_block", [(1000, 1000), (3, 4)])
def test_matches_brute_force(spark, chunks, kind, query_block, candidate_block):
    rng = np.random.default_rng(1)
    qv, cv = _vectors(rng, 9, 5), _vectors(rng, 23, 5)
    cv[5] = cv[6]  # an exact tie between two candidates
    qids = [f"q{i}" for i in range(9)]
    cids = [f"c{j:02d}" for j in range(23)]
    if kind == "cosine":
        qids[0] = "c03"
    qb, cb = rng.standard_normal(9), rng.standard_normal(23)
    q = spark.createDataFrame([(qids[i], qv[i].tolist(), float(qb[i])) for i in range(9)],
                              "qid string, vec array<float>, bias double")
    c = spark.createDataFrame([(cids[j], cv[j].tolist(), float(cb[j])) for j in range(23)],
                              "cid string, vec array<float>, bias double")
    exclude = {("q1", "c00"), ("q1", "c05"), ("q2", "c11")}
    x = spark.createDataFrame(sorted(exclude), "qid string, cid string")
    got = blocked_top_k(q, c, 4, Scorer(kind, exclude_self=(kind == "cosine")), exclude=x,
                        query_block=query_block, candidate_block=candidate_block).collect()
    want = _brute(qv, qb, cv, cb, qids, cids, kind, exclude, 4)
    by_q = {}
    for r in sorted(got, key=lambda r: (r.qid, r.rank)):
        by_q.setdefault(r.qid, []).append((r.cid, r.score))
    assert set(by_q) == set(want)
    for qid, rows in want.items():
        assert [cid for cid, _ in by_q[qid]] == [cid for cid, _ in rows]
        assert np.allclose([s for _, s in by_q[qid]], [s for _, s in rows])


def test_all_pairs_and_full_exclusion(spark, chunks):
    q = spark.createDataFrame([("u", [1.0, 0.0], 0.0)], "qid string, vec array<float>, bias double")
    c = spark.createDataFrame([("a", [1.0, 1.0], 0.5), ("b", [0.0, 2.0], 0.0)], "cid string, vec array<float>, bias double")
    pairs = blocked_top_k(q, c, None, Scorer("dot")).collect()
    assert sorted((r.cid, r.score) for r in pairs) == [("a", 1.5), ("b", 0.0)]
    x = spark.createDataFrame([("u", "a"), ("u", "b")], "qid string, cid string")
    assert blocked_top_k(q, c, 10, Scorer("dot"), exclude=x).count() == 0


def test_all_pairs_leave_a_task_in_small_batches():
    import pyarrow as pa

    from shelfwise.operators.blocks import PAIRS_AT_ONCE, _score_lists

    n_q, n_c = 700, 5000
    rows = pa.RecordBatch.from_pydict({
        "qid": [f"q{i}" for i in range(n_q)] + ["q3"] + [None] * n_c, "cid": [None] * (n_q + 1) + [f"c{j}" for j in range(n_c)],
        "x_cid": [None] * n_q + ["c4999"] + [None] * n_c, "is_candidate": [False] * (n_q + 1) + [True] * n_c,
        "vec": [[float(i)] for i in range(n_q)] + [None] + [[float(j)] for j in range(n_c)], "bias": [0.5] * (n_q + 1 + n_c)})
    sizes, last = [], {}
    for batch in _score_lists(Scorer("dot"))(iter([rows])):
        sizes.append(len(batch["cid"].flatten()))
        last |= {q: (c[-1], s[-1]) for q, c, s in zip(*(batch[name].to_pylist() for name in ("qid", "cid", "score")))}
    assert sum(sizes) == n_q * n_c - 1 and max(sizes) <= PAIRS_AT_ONCE
    assert last["q2"] == ("c4999", 9999.0) and last["q3"] == ("c4998", 14995.0)


def test_auc_counts_strictly_lower_negatives(spark):
    q = spark.createDataFrame([("u", [1.0], 0.0)], "qid string, vec array<float>, bias double")
    c = spark.createDataFrame([(i, [float(s)], 0.0) for i, s in [("a", 3), ("b", 2), ("c", 2), ("d", 1)]],
                              "cid string, vec array<float>, bias double")
    pos = spark.createDataFrame([("u", "a", 3.0), ("u", "c", 2.0)], "qid string, cid string, key double")
    excl = spark.createDataFrame([("u", "a"), ("u", "c")], "qid string, cid string")
    auc = blocked_auc(q, c, pos, excl, query_block=1, candidate_block=1).first().auc
    assert abs(auc - (2 + 1) / (2 * 2)) < 1e-12


@pytest.mark.parametrize("many", [50, 3])
def test_auc_of_many_blocks_equals_brute_force(spark, monkeypatch, many):
    import shelfwise.operators.blocks as blocks

    monkeypatch.setattr(blocks, "MANY_LIMITS", many)
    rng = np.random.default_rng(4)
    # Small whole numbers, so that many scores are equal.
    qv, cv, qb, cb = (rng.integers(-2, 3, size).astype(float) for size in ((9, 2), (40, 2), 9, 40))
    scores = qv @ cv.T + qb[:, None] + cb
    positive, other = rng.random(scores.shape) < 0.15, rng.random(scores.shape) < 0.1
    q = spark.createDataFrame([(f"q{i}", v.tolist(), float(b)) for i, (v, b) in enumerate(zip(qv, qb))], "qid string, vec array<float>, bias double")
    c = spark.createDataFrame([(f"c{j}", v.tolist(), float(b)) for j, (v, b) in enumerate(zip(cv, cb))], "cid string, vec array<float>, bias double")
    pos = spark.createDataFrame([(f"q{i}", f"c{j}", float(scores[i, j])) for i, j in np.argwhere(positive)], "qid string, cid string, key double")
    excluded = spark.createDataFrame([(f"q{i}", f"c{j}") for i, j in np.argwhere(positive | other)], "qid string, cid string")
    want = {f"q{i}": np.mean(scores[i, positive[i]][:, None] > scores[i, ~(positive | other)[i]]) for i in range(9) if positive[i].any()}
    for size in (4, 1000):
        got = {r.qid: r.auc for r in blocked_auc(q, c, pos, excluded, query_block=size, candidate_block=size).collect()}
        assert got == pytest.approx(want)


def test_auc_hands_on_one_row_for_each_query_of_a_block():
    import pandas as pd

    from shelfwise.operators.blocks import _count_below

    q = pd.DataFrame({"qid": ["u"] * 4, "vec": [[1.0], None, None, None], "bias": [0.5, None, None, None],
                      "x_cid": [None, None, None, "c9"], "p_key": [None, 9.5, 4.5, None]})
    c = pd.DataFrame({"cid": [f"c{j}" for j in range(10)], "vec": [[float(j)] for j in range(10)], "bias": 0.0})
    assert _count_below(q, c).to_dict("records") == [{"qid": "u", "p": 2, "below": 9 + 4, "n_neg": 9}]


def _grouped_catalog(rng, n):
    """Made-up items in 20 groups, with factors and text that go by the group."""
    group = rng.integers(0, 20, n)
    vecs = np.random.default_rng(0).standard_normal((20, 16))[group] + rng.standard_normal((n, 16)) * 0.3
    rows = []
    for j in range(n):
        terms = np.unique(np.r_[group[j] * 5 + rng.integers(0, 5, 3), rng.integers(100, 140, 3)])
        weights = rng.random(len(terms)) + 0.1
        rows.append((f"c{j:05d}", vecs[j].tolist(), float(rng.normal() / 10), terms.tolist(), (weights / np.linalg.norm(weights)).tolist()))
    return rows


CANDIDATES = "cid string, vec array<double>, bias double, t_idx array<int>, t_w array<double>"


@pytest.mark.parametrize("kind", ["dot", "cosine", "text", "blend"])
def test_waves_find_what_scoring_everything_finds(spark, kind):
    rng = np.random.default_rng(11)
    items = _grouped_catalog(rng, 400)
    c = spark.createDataFrame(items, CANDIDATES)
    queries = [(f"q{i}", *items[i * 7][1:], 1.0 if i % 4 else 0.0, i % 5 > 0) for i in range(30)]
    q = spark.createDataFrame(queries, CANDIDATES.replace("cid", "qid") + ", q_norm double, has_vec boolean")
    out = spark.createDataFrame([(f"q{i}", f"c{j:05d}") for i in range(30) for j in range(i, 400, 9)], "qid string, cid string")
    scorer = Scorer(kind, alphas=[0.7] if kind == "blend" else [], lo=-5.0, hi=20.0)
    everything = blocked_top_k(q, c, None, scorer, exclude=out).collect()
    want = {}
    for r in everything:
        want.setdefault(r["qid"], []).append((-round(r["score"], 9), r["cid"]))
    got = blocked_top_k(q, c, 10, scorer, exclude=out, query_block=11, candidate_block=30).orderBy("qid", "rank").collect()
    assert len(got) == 300
    for r in got:
        score, cid = sorted(want[r["qid"]])[r["rank"] - 1]
        assert r["cid"] == cid and abs(r["score"] + score) < 2e-9


def test_scored_share_falls_as_the_catalog_grows(spark, tmp_path):
    shares = []
    for n in (300, 3000):
        items = _grouped_catalog(np.random.default_rng(12), n)
        q = spark.createDataFrame([(f"q{i}", *items[i][1:], 1.0, True) for i in range(100)],
                                  CANDIDATES.replace("cid", "qid") + ", q_norm double, has_vec boolean")
        path = str(tmp_path / str(n))
        scorer = Scorer("blend", alphas=[0.9], lo=-5.0, hi=25.0)
        assert blocked_top_k(q, spark.createDataFrame(items, CANDIDATES), 10, scorer, effort_path=path).count() == 1000
        effort = spark.read.parquet(path).first()
        assert effort["pairs"] == 100 * n
        shares.append(effort["scored"] / effort["pairs"])
    assert shares[1] < 0.7 * shares[0] < 0.2


def test_a_blend_led_by_text_scores_few_pairs_in_full():
    import pandas as pd

    from shelfwise.operators.blocks import _bounded_block

    c = pd.DataFrame(_grouped_catalog(np.random.default_rng(13), 3000), columns=["cid", "vec", "bias", "t_idx", "t_w"])
    q = c[:50].rename(columns={"cid": "qid"}).assign(q_norm=1.0, has_vec=True)
    none = np.zeros(0, np.int64)
    found = _bounded_block(Scorer("blend", alphas=[0.1], lo=-5.0, hi=25.0), 10, q.assign(floor=np.nan), c, none, none)
    assert len(found) == 50 * 10 + 1
    assert found["score"].iloc[-1] < 0.05 * found["key"].iloc[-1]
