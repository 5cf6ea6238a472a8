"""Code paths that only large inputs take, forced on small inputs: the salted
semi-join, dense numbering across many partitions, text and blend block scoring,
and the snapshot's rewrite rule."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest

from shelfwise.functions import ranking as R
from shelfwise.operators.blocks import Scorer, blocked_top_k
from shelfwise.plans.feed import land_snapshot


def test_salted_semi_and_anti_join_match_plain_join(spark, monkeypatch):
    # one key holds most rows, as a hot item would
    rows = [("hot", i) for i in range(500)] + [(f"k{i % 13}", i) for i in range(200)]
    df = spark.createDataFrame(rows, "key string, v long")
    keys = spark.createDataFrame([("hot",), ("k1",), ("k5",), ("absent",)], "key string")
    monkeypatch.setattr(R, "BROADCAST_KEY_ROWS", 0)
    semi = sorted(R.keep_matching(df, keys, "key").collect())
    anti = sorted(R.keep_matching(df, keys, "key", "left_anti").collect())
    assert semi == sorted(df.join(keys, "key", "left_semi").collect())
    assert anti == sorted(df.join(keys, "key", "left_anti").collect())
    assert R.keep_matching(df, keys, "key").columns == ["key", "v"]


def test_global_index_is_dense_and_ordered(spark):
    rng = np.random.default_rng(0)
    rows = [(int(rng.integers(0, 5)), f"id{i:04d}") for i in range(777)]
    df = spark.createDataFrame(rows, "g int, id string")
    got = {r.id: r.idx for r in R.global_index(df, ["g", "id"], "idx", num_partitions=11).collect()}
    want = {id_: i for i, (_, id_) in enumerate(sorted(rows))}
    assert got == want


def _sparse(rng, n, vocab, density=0.3):
    out = []
    for _ in range(n):
        idx = sorted(rng.choice(vocab, size=max(0, int(rng.binomial(vocab, density))), replace=False).tolist())
        w = rng.random(len(idx))
        if len(idx):
            w = w / np.linalg.norm(w)
        out.append((idx, w.tolist()))
    return out


@pytest.mark.parametrize("candidate_block", [1000, 3])
@pytest.mark.parametrize("chunk", [(1024, 4096), (2, 4)])
def test_text_and_blend_scoring_match_brute_force(spark, monkeypatch, candidate_block, chunk):
    import shelfwise.operators.blocks as blocks

    monkeypatch.setattr(blocks, "QUERY_CHUNK", chunk[0])
    monkeypatch.setattr(blocks, "CANDIDATE_CHUNK", chunk[1])
    rng = np.random.default_rng(2)
    vocab = 12
    items = _sparse(rng, 15, vocab)
    items[4] = ([], [])                      # an item without terms
    profiles = _sparse(rng, 6, vocab, 0.5)
    profiles[2] = ([], [])                   # a user without a profile
    qv = rng.standard_normal((6, 4)).astype(np.float32)
    cv = rng.standard_normal((15, 4)).astype(np.float32)
    qb, cb = rng.standard_normal(6), rng.standard_normal(15)
    has_vec = [True, True, False, True, True, True]
    norms = [float(np.linalg.norm(w)) if w else 0.0 for _, w in profiles]
    q = spark.createDataFrame(
        [(f"u{i}", qv[i].tolist(), float(qb[i]), has_vec[i], profiles[i][0], profiles[i][1], norms[i])
         for i in range(6)],
        "qid string, vec array<float>, bias double, has_vec boolean, t_idx array<int>, t_w array<double>, "
        "q_norm double")
    c = spark.createDataFrame(
        [(f"i{j:02d}", cv[j].tolist(), float(cb[j]), items[j][0], items[j][1]) for j in range(15)],
        "cid string, vec array<float>, bias double, t_idx array<int>, t_w array<double>")
    lo, hi, alphas = -1.5, 2.0, [0.3, 0.8]
    got = blocked_top_k(q, c, 5, Scorer("blend", alphas=alphas, lo=lo, hi=hi),
                        query_block=2, candidate_block=candidate_block).collect()

    def dense(idx, w):
        v = np.zeros(vocab)
        v[idx] = w
        return v

    for a in alphas:
        for i in range(6):
            rows = []
            for j in range(15):
                raw = float(qv[i].astype(np.float64) @ cv[j].astype(np.float64) + qb[i] + cb[j])
                cf = min(max((raw - lo) / (hi - lo), 0.0), 1.0) if has_vec[i] else 0.0
                dot = float(dense(*profiles[i]) @ dense(*items[j]))
                text = dot / norms[i] if norms[i] > 0 else 0.0
                s = a * cf + (1 - a) * min(max(text, 0.0), 1.0)
                rows.append((-round(s, 9), f"i{j:02d}", s))
            want = [(cid, s) for _, cid, s in sorted(rows)[:5]]
            mine = sorted((r.rank, r.cid, r.score) for r in got if r.qid == f"u{i}" and r.alpha == a)
            assert [cid for _, cid, _ in mine] == [cid for cid, _ in want]
            assert np.allclose([s for _, _, s in mine], [s for _, s in want])


def test_snapshot_rewrites_both_when_one_is_missing(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="snapshot-test-")
    reviews, meta = os.path.join(src, "reviews.parquet"), os.path.join(src, "item_meta.parquet")
    first = land_snapshot(spark, reviews, meta, out)
    n = first.count()
    marker = os.path.join(out, "item_meta", "_SUCCESS")
    os.remove(marker)                          # as if the run stopped before the catalog finished
    again = land_snapshot(spark, reviews, meta, out)
    assert again.count() == n and os.path.exists(marker)
    stamp = os.path.getmtime(os.path.join(out, "reviews", "_SUCCESS"))
    land_snapshot(spark, reviews, meta, out)   # both complete: nothing is rewritten
    assert os.path.getmtime(os.path.join(out, "reviews", "_SUCCESS")) == stamp


def test_unfitted_models_are_not_saved(spark):
    from shelfwise.operators.content import ContentModel
    from shelfwise.operators.factors import FactorModel
    from shelfwise.plans.content import save_content_model
    from shelfwise.plans.factors import save_factor_model

    out = tempfile.mkdtemp(prefix="unfitted-test-")
    for save, model in ((save_content_model, None), (save_content_model, ContentModel(None, None, None, 0)),
                        (save_factor_model, None), (save_factor_model, FactorModel(None, None))):
        with pytest.raises(ValueError, match="not been fitted"):
            save(model, os.path.join(out, "model"))
    assert os.listdir(out) == []


def test_many_stop_words_are_joined(spark, monkeypatch):
    from shelfwise.operators import content as C

    texts = spark.createDataFrame([("a", "the red the blue pen"), ("b", "the the"), ("c", None), ("d", "")],
                                  "item_id string, combined_text string")
    words = spark.createDataFrame([("the",), ("blue",), ("the",), (None,)], "word string")
    short = C.stop_word_list(words)
    assert sorted(short) == ["blue", "the"]
    monkeypatch.setattr(C, "INLINE_STOP_WORDS", 1)
    long = C.stop_word_list(words)
    expected = [("a", ["red", "pen"]), ("b", []), ("c", []), ("d", [])]
    assert sorted((r.item_id, r.tokens) for r in C.tokenize(texts, short).collect()) == expected
    assert sorted((r.item_id, r.tokens) for r in C.tokenize(texts, long).collect()) == expected
