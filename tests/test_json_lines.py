"""Landing JSON lines: values come through unchanged, broken lines are set aside whole."""

from __future__ import annotations

import math

from shelfwise.sources.json_lines import broken_lines, land_json_tables, landed_rows
from shelfwise.sources.tables import ITEM_META_SCHEMA, REVIEWS_SCHEMA

# Made up for the test: reviews as an export would hold them, and corrupted lines.
SOUND = [
    '{"rating":NaN,"title":"","text":"two\\nlines \\"quoted\\" \u65e5\u672c \\ud83d\\ude00  ","images":[],"parent_asin":"B1","timestamp":9007199254740993}',
    '{"rating":5,"images":[{"small_image_url":"s"}],"parent_asin":" b1 ","helpful_vote":0,"verified_purchase":false,"unknown":{"a":[1]}}\r',
    "{}", "{}",
]
BROKEN = [
    '{"rating":5.0,"title":"cut', '{"rating":4.0,"timestamp":"noon"}', '{"rating":1.0}{"rating":2.0}', '{"rating":1.0} more', "[]", "7", "null",
    '{"rating":"five"}', '{"timestamp":1.5}',
]


def test_lines_are_landed_or_set_aside(spark, tmp_path):
    for name, lines in (("reviews", [*SOUND[:2], *BROKEN, "", "  ", *SOUND[2:]]), ("item_meta", [])):
        (tmp_path / name).write_text("\n".join(lines), encoding="utf-8", newline="")
    out = str(tmp_path / "landed")
    rows = land_json_tables(spark, str(tmp_path / "reviews"), str(tmp_path / "item_meta"), out)
    assert rows.schema == REVIEWS_SCHEMA
    first, second = sorted(rows.filter("parent_asin is not null").collect(), key=lambda r: r.parent_asin, reverse=True)
    assert math.isnan(first.rating) and first.timestamp == 9007199254740993 and first.images == [] and first.title == ""
    assert first.text == 'two\nlines "quoted" \u65e5\u672c \U0001f600  ' and first.user_id is None
    assert (second.rating, second.parent_asin, second.images[0].small_image_url, second.verified_purchase) == (5.0, " b1 ", "s", False)
    assert rows.count() == 4
    assert sorted(r.broken for r in broken_lines(spark, REVIEWS_SCHEMA, f"{out}/reviews").collect()) == sorted(BROKEN)
    assert landed_rows(spark, ITEM_META_SCHEMA, f"{out}/item_meta").count() == 0


def test_complete_snapshots_are_kept_and_half_ones_replaced(spark, tmp_path):
    for name in ("reviews", "item_meta"):
        (tmp_path / name).write_text('{"parent_asin":"old"}\n')
    sources, out = (str(tmp_path / "reviews"), str(tmp_path / "item_meta")), tmp_path / "landed"
    land_json_tables(spark, *sources, str(out))
    (tmp_path / "reviews").write_text('{"parent_asin":"new"}\n')
    assert land_json_tables(spark, *sources, str(out)).first().parent_asin == "old"
    (out / "item_meta" / "_SUCCESS").unlink()
    assert land_json_tables(spark, *sources, str(out)).first().parent_asin == "new"
