"""Invariants of blended ranking, cold-start routing and batch serving on sf0.01."""

from __future__ import annotations

import os

import pytest

from shelfwise.operators import blend as B
from shelfwise.operators import content as C
from shelfwise.operators import factors as M
from shelfwise.plans import blending, factors
from shelfwise.plans.preparation import prepared_tables


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_alpha_zero_reproduces_text_ranking(spark, data_dir):
    """With all weight on text, the blended order over factor items equals the
    text model's order restricted to those items."""
    prepared = prepared_tables(spark, data_dir).interactions
    model = factors.stored_model(spark, data_dir)
    content = blending.content_model(spark, data_dir)
    users = prepared.select("user_id").distinct().orderBy("user_id").limit(5)
    warm = M.warm_users(users, model).select("user_id")
    history = prepared.select("user_id", "item_id")
    params = B.BlendParams(0.0, *M.score_bounds(model))
    blended = B.blended(warm, model, content, history, params, alphas=[0.0], k=None, seen=history)
    text = C.recommend_for_users(warm, history, content, 10_000)
    b = {(r.user_id, r.item_id): r.cb_contribution for r in blended.collect()}
    t = {(r.user_id, r.item_id): r.score for r in text.collect()}
    for key, score in t.items():
        if key in b:
            assert abs(min(max(score, 0.0), 1.0) - b[key]) < 1e-9


def test_nested_results_keep_rank_order(spark):
    flat = spark.createDataFrame(
        [("user", "u1", 2, "b", 0.5), ("user", "u1", 1, "a", 0.9), ("item_cf", "i1", 1, "c", 0.1)],
        "query_type string, query_id string, rank int, result_id string, score double")
    nested = {(r.query_type, r.query_id): [x.result_id for x in r.results]
              for r in B.nest_results(flat).collect()}
    assert nested == {("user", "u1"): ["a", "b"], ("item_cf", "i1"): ["c"]}


def test_blend_model_load_rules(spark, data_dir):
    import shutil
    import tempfile

    from shelfwise.plans.content import content_model, save_content_model
    from shelfwise.plans.factors import save_factor_model

    path = tempfile.mkdtemp(prefix="blend-load-test-")
    blending.save_blend_params(spark, {"alpha": 0.3, "cf_min": -1.0, "cf_max": 2.0, "cb_min": 0.0, "cb_max": 1.0},
                               path)
    with pytest.raises(FileNotFoundError):
        blending.load_blend_model(spark, path)
    save_factor_model(factors.stored_model(spark, data_dir), f"{path}/factors")
    save_content_model(content_model(spark, data_dir), f"{path}/content")
    row = blending.load_blend_model(spark, path).first()
    assert (row.alpha, row.cf_min, row.cf_max, row.popular_items) == (0.3, -1.0, 2.0, [])
    shutil.rmtree(f"{path}/content")  # the test removes a sub-model it wrote itself
    with pytest.raises(FileNotFoundError):
        blending.load_blend_model(spark, path)
