"""Corpus operators against brute force, held-out accuracy and hand-worked cases."""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from corpus_pipeline import known_language
from shelfwise.llm.fingerprints import K, fingerprint, likeness, syncmers, with_next
from shelfwise.llm.language import learn_languages, predict_languages
from shelfwise.llm.mixing import mix_sources, repeat_documents, source_targets
from shelfwise.llm.neighbours import nearest_neighbours
from shelfwise.llm.page_text import best_container, extract_pages, main_text
from shelfwise.llm.word_model import learn_words, score_words

DOCS = "doc_id long, text string, source string, lang string"


def words(random, n: int, letters: str = "abcdefghij") -> list[str]:
    return ["".join(random.choice(list(letters), 5)) for _ in range(n)]


# ---- near duplicates -------------------------------------------------------

def bag(text: str) -> Counter:
    parts = text.lower().split()
    return Counter(tuple(parts[i:i + 5]) for i in range(max(1, len(parts) - 4)))


def similarity(a: Counter, b: Counter) -> float:
    return sum((a & b).values()) / sum((a | b).values())


# ---- pages -----------------------------------------------------------------

# Made-up page with menus, notices, comments and markup around an article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header><p>Site</p></header>
<nav><ul><li><a href=/>Home</a></li></ul></nav><div class="cookie-notice">Accept</div><div class='post post-17'><article>
<h1>A &amp; B</h1><p>One<br>two <b>three.</b><script>var a="</p>";</script><p>Caf&eacute;&nbsp;&lt;x&gt;</p><form><p>Mail</p></form>
<div class="ad">Buy</div><blockquote>Said</blockquote></article><div id="comments"><p>First!</p></div></div>
<aside>Side</aside><footer>&copy; F</footer></body></html>"""


def test_article_text_without_surroundings():
    assert main_text(PAGE) == "A & B\n\nOne two three.\n\nCafé <x>\n\nSaid"
    assert main_text(None) == main_text("") == ""
    assert main_text("just text") == "just text"


LONG = "Many words stand here. " * 40

# Made-up articles whose text is spread over several containers.
SPREAD = {
    "section": f"<article><h1>Head</h1><p>intro</p><section><p>{LONG}</p></section></article>",
    "divs": f"<article><div class=lead><p>intro</p></div><div class=wrap><div class=text>{LONG}</div></div><div class=end>End</div></article>",
    "table": f"<main><h2>Head</h2><table><tr><td>{LONG}</td><td>2</td></tr></table><p>Below</p></main>",
    "plain": f"<div class=story><h1>Head</h1><div class=lead>An intro.</div><div class=text>{LONG}</div></div>",
}


@pytest.mark.parametrize("kind", SPREAD)
def test_articles_in_several_containers_stay_whole(spark, kind):
    around = "<body><header><p>Site. Welcome.</p></header><div class=menu>Menu</div>{}<div class=low>© Site. All rights reserved.</div></body>"
    want = {"section": ["Head", "intro", LONG], "divs": ["intro", LONG, "End"], "table": ["Head", LONG, "2", "Below"], "plain": ["Head", "An intro.", LONG]}
    text = "\n\n".join(x.strip() for x in want[kind])
    assert main_text(around.format(SPREAD[kind])) == text
    rows = [(i, "http://a.example/", around.format(SPREAD[kind])) for i in range(3)]
    assert {r.text for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()} == {text}


# Made-up articles with elements that never close or have names like those of menus and adverts.
KEPT = {
    "void": f"<article><h1>Head</h1><img class='share-icon'><p>{LONG}</p><hr class=menu-line><input class=search><p>Below</p></article>",
    "open paragraph": f"<article><h1>Head</h1><p class=notice>Ad<p>{LONG}<ul><li class=share>Tweet<li>Below</ul></article>",
    "marked article": f"<article class='post tag-search'><h1>Head</h1><p>{LONG}</p><p>Below</p></article><div class=comments>{LONG * 3}</div>",
    "marked wrapper": f"<div class='social-news'><article><h1>Head</h1><p>{LONG}</p><div class=promo>Buy</div><p>Below</p></article></div>",
    "bare": f"<header><p>Site. Welcome.</p></header><h1>Head</h1><p>{LONG}</p><div class=ad>Buy</div><p>Below</p>",
}


@pytest.mark.parametrize("kind", KEPT)
def test_articles_survive_odd_markup(kind):
    page = f"<html><body><nav>Menu</nav>{KEPT[kind]}<footer>Foot</footer></body></html>"
    assert main_text(page) == main_text(page, best_container(page)) == f"Head\n\n{LONG.strip()}\n\nBelow"


def test_host_outvotes_a_misleading_page(spark):
    def page(article: str, box: str) -> str:
        return f"<body><div class='box b1'><p>{box}</p></div><div class='story'><p>{article}</p></div></body>"

    rows = [(i, "http://a.example/1", page("long text " * 30, "short")) for i in range(5)]
    rows += [(5, "http://A.example:80/2?x", page("brief", "long box " * 30)), (6, None, page("a", "own choice")), (7, "http://a.example/", None)]
    got = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == ("long text " * 30).strip() and got[5] == "brief" and got[6] == "own choice" and got[7] == ""


# ---- languages -------------------------------------------------------------

def test_languages_spans_and_scripts(spark):
    random = np.random.default_rng(8)
    kinds = {"xa": "abcdeo", "xb": "uvwxyz", "xc": "абвгде"}
    rows = [(i, " ".join(words(random, 40, letters)), None, lang) for i, (lang, letters) in enumerate(list(kinds.items()) * 20)]
    model = learn_languages(spark.createDataFrame([*rows, (99, None, None, "xa"), (98, "text", None, None)], DOCS))
    assert model.languages == ["xa", "xb", "xc"]
    mixed = " ".join(words(random, 30, kinds["xa"])) + " " + " ".join(words(random, 20, kinds["xb"]))
    asked = [(0, mixed, None, "zz"), (1, None, None, None), (2, "12 !", None, None), (3, "где вода", None, None), (4, "", None, None)]
    got = {r.doc_id: r for r in predict_languages(spark.createDataFrame(asked, DOCS), model).collect()}
    assert [got[i].lang_pred for i in range(5)] == ["xa", "und", "und", "xc", "und"]
    assert [(s.lang, s.start, s.end) for s in got[0].spans] == [("xa", 0, 180), ("xb", 180, 299)]
    assert got[0].score == pytest.approx(0.6) and got[1].score == 0
    nothing = learn_languages(spark.createDataFrame([], DOCS))
    assert [r.lang_pred for r in predict_languages(spark.createDataFrame(asked[:1], DOCS), nothing).collect()] == ["und"]


def test_texts_in_several_languages_stay(spark):
    random = np.random.default_rng(15)
    kinds = ["abcdeo", "uvwxyz", "абвгде"]
    rows = [(i, " ".join(words(random, 40, kinds[i % 3])), None, f"x{i % 3}") for i in range(60)]
    shared = " ".join(" ".join(words(random, 30, letters)) for letters in kinds)
    rows += [(100, shared, None, None), (101, "12 !", None, None), (102, None, None, None), (103, "", None, None)]
    rows += [(200 + i, " ".join(words(random, 40, letters)), None, None) for i, letters in enumerate(["ghijkl", "กขคงจ", "aebdoc"])]
    docs = spark.createDataFrame([(*r, 42.0, "own") for r in rows], DOCS + ", score double, document string")
    kept = known_language(spark, docs, "")
    assert kept.columns == docs.columns
    found = kept.collect()
    assert sorted(r.doc_id for r in found) == [*range(60), 100, 202]  # the last one uses the first language's letters
    assert {(r.score, r.document) for r in found} == {(42.0, "own")}


def test_pipeline_from_documents_to_ids(spark, tmp_path):
    """All stages over made-up documents with columns of clashing names."""
    random = np.random.default_rng(16)
    kinds = {"xa": "abcdeo", "xb": "uvwxyz"}
    rows = [(i, " ".join(words(random, 40, kinds[lang])), f"s{i % 2}", lang, 7, "own") for i, lang in enumerate(["xa", "xb"] * 40)]
    rows += [(100 + i, rows[i][1] + (" more" if i % 2 else ""), "s0", None, 7, "own") for i in range(6)]
    rows += [(200, " ".join(words(random, 40, "ghijkl")), "s1", None, 7, "own"), (201, None, None, None, 7, "own"), (202, "", "s1", "xa", 7, "own")]
    spark.createDataFrame(rows, DOCS + ", text_hash int, spans string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 1), (2, 0), (2, None)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    done = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in done} <= set(range(80)) and len({r.doc_id for r in done}) > 50
    assert all(r.text_hash == 7 and r.spans == "own" and r.text == rows[r.doc_id][1] and len(r.token_ids) >= 40 for r in done)
    taken = sum(len(r.text.split()) for r in done)
    assert abs(taken - 1.5 * 80 * 40) <= 2 * 40


# ---- neighbours ------------------------------------------------------------

def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    random = np.random.default_rng(9)
    centres = random.standard_normal((30, 16))
    vectors = centres[random.integers(0, 30, 3000)] + 0.6 * random.standard_normal((3000, 16))
    vectors[100:400] = vectors[100]  # copies tie and go by id
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(5000, None, "x"), (5020, [0.0] * 16, "x"), (5040, [float("nan")] * 16, "x"), (5060, [None] * 16, "x"), (None, [1.0] * 16, "x"), (20, vectors[20].tolist(), "x")]
    df = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, score string")
    got = {}
    for r in nearest_neighbours(df, part_rows=256).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == list(range(0, 3000, 20))
    hits = 0
    for query, near in got.items():
        products = (vectors * vectors[query]).sum(axis=1)
        products[query] = -np.inf
        want = np.lexsort((np.arange(3000), -products))[:20]
        hits += len(set(want.tolist()) & {i for i, _ in near})
        assert len(near) == 20 and near == sorted(near, key=lambda x: (-x[1], x[0]))
        assert np.allclose([s for _, s in near], products[[i for i, _ in near]], atol=1e-12)
    assert hits >= 0.9 * 20 * len(got)
    few = nearest_neighbours(df.filter("vec_id < 8"))
    assert few.count() == 7
    assert nearest_neighbours(df.limit(0)).count() == 0


# ---- mixing ----------------------------------------------------------------

def test_targets_equal_repeated_sharing(spark):
    sizes = {"a": 100, "b": 5000, "c": 40, "é": 900, "z": 0, None: 700}
    got = {r.source: r.target for r in source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, open_, want = 1.5 * sum(sizes.values()), set(order), {}
    while True:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] >= 2 * sizes[s]}
        if not full:
            break
        for s in full:
            want[s] = 2.0 * sizes[s]
            left -= want[s]
        open_ -= full
    assert got == pytest.approx(want | share)


def test_mix_meets_targets_and_repeats(spark):
    random = np.random.default_rng(10)
    rows = [(i, " ".join(["w"] * int(n)), ["a", "b", None][i % 3], "en") for i, n in enumerate(random.integers(0, 60, 600))]
    rows += [(700, None, "a", None), (701, "x\x1fy\x0bz", "b", None), rows[5]]
    docs = spark.createDataFrame(rows, DOCS)
    mix = mix_sources(docs, spark.createDataFrame([(1, 3.0), (1, 1.0), (2, None)], "doc_id long, weight double")).collect()
    assert len(mix) == len(rows)
    taken, target = Counter(), {}
    for r in mix:
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
        assert r.taken in (0, r.size, 2 * r.size)
    assert {r.size for r in mix if r.doc_id == 701} == {2} and {r.size for r in mix if r.doc_id == 700} == {0}
    assert all(abs(taken[s] - t) <= 2 for s, t in target.items())
    again = mix_sources(docs.repartition(7), spark.createDataFrame([(1, 3.0)], "doc_id long, weight double")).collect()
    assert sorted(map(str, again)) == sorted(map(str, mix))
    repeated = repeat_documents(docs, mix_sources(docs))
    assert repeated.columns == docs.columns
    assert mix_sources(docs.limit(0)).count() == 0


def test_better_documents_come_first(spark):
    rows = [(i, "one two", s, None) for s, n in (("a", 0), ("b", 4000), ("c", 8000)) for i in range(n, n + 4000)]
    weights = spark.createDataFrame([(i, 4.0) for i in range(0, 12000, 2)], "doc_id long, weight double")
    got = [r for r in mix_sources(spark.createDataFrame(rows, DOCS), weights).collect() if r.doc_id >= 8000 and r.taken]
    better = sum(r.doc_id % 2 == 0 for r in got)
    assert 1000 < len(got) < 3990 and better > 1.3 * (len(got) - better)


# ---- fingerprints ----------------------------------------------------------

def test_anchors_depend_on_their_passage_alone():
    random = np.random.default_rng(11)
    passage = " ".join(words(random, 60))
    one, other = (" ".join(words(random, n)) + passage for n in (10, 31))
    at, marks = syncmers(passage)
    for text in (one, other):
        start = len(text) - len(passage)
        places, hashes = syncmers(text)
        assert (hashes[places >= start] == marks).all() and (places[places >= start] - start == at).all()
    assert np.diff(at).max() <= K
    assert likeness(fingerprint(one), fingerprint(one)) == likeness("", "") == 1.0
    assert likeness(fingerprint(one), "") == 0.0 and fingerprint("") == ""
    assert likeness(fingerprint(passage), fingerprint(passage + passage[:len(passage) // 2])) > 0.7


def test_edited_texts_stay_alike():
    random = np.random.default_rng(13)
    for size in (2, 5, 10, 20, 21, 23, 30, 40, 60, 78, 80, 200):
        for _ in range(20):
            text, following = (" ".join(words(random, 40, letters))[:size] for letters in ("abcdefghij", "klmnopqrst"))
            half = size // 2
            marks = fingerprint(text)
            for edited in (text[:size - half] + following[:half], following[:half] + text[half:]):
                assert likeness(marks, fingerprint(edited)) > (0.25 if size >= 20 else 0)
            assert likeness(marks, fingerprint(following.replace(" ", "-"))) == 0
    for known in (words(random, 2000), words(random, 20)):  # few and many repeated anchors
        text = [str(w) for w in random.choice(known, 2000)]
        changed = ["other" if i % 6 == 3 else w for i, w in enumerate(text)]
        assert 0.4 < likeness(fingerprint(" ".join(text)), fingerprint(" ".join(changed))) < 0.9
    text = " ".join(text)
    changed = "".join("#" if i % 40 == 39 else c for i, c in enumerate(text))
    assert 0.6 < likeness(fingerprint(text), fingerprint(changed)) < 0.9


def test_likeness_equals_the_plain_table(monkeypatch):
    monkeypatch.setattr("shelfwise.llm.fingerprints.BLOCK_ANCHORS", 7)
    random = np.random.default_rng(14)
    for _ in range(100):
        one, other = (random.integers(0, 6, random.integers(1, 40)).tolist() for _ in range(2))
        row = [0] * (len(other) + 1)
        for x in one:
            above, row = row, [0]
            for j, y in enumerate(other):
                row.append(above[j] + 1 if x == y else max(above[j + 1], row[j]))
        got = likeness(*("".join(f"{x:08x}" for x in side) for side in (one, other)))
        assert got == pytest.approx(2 * row[-1] / (len(one) + len(other)))


def test_every_row_meets_the_next(spark):
    rows = [(i, f"text {i}", None, None) for i in range(0, 100, 3)] + [(-7, None, None, None), (None, "last", None, None), (9, "text 9", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    got = with_next(docs, lambda a, b: {"pair": f"{a}|{b}"}, "pair string").collect()
    order = [t or "" for _, t, *_ in sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0)))]
    assert sorted(r.pair for r in got) == sorted(f"{a}|{b}" for a, b in zip(order, order[1:] + order[:1]))
    assert [r.pair for r in with_next(docs.limit(1), lambda a, b: {"pair": a + b}, "pair string").collect()] == ["text 0text 0"]
    assert with_next(docs.limit(0), lambda a, b: {"pair": ""}, "pair string").count() == 0
    assert hashlib.sha256(b"").hexdigest()[:4] == "e3b0"


# ---- language model --------------------------------------------------------

def kneser_ney(texts: list[str]):
    """The model's probabilities, worked out with plain counters."""
    triples, single = Counter(), Counter()
    for text in texts:
        first = before = "<s>"
        for word in [*text.lower().split(), "</s>"]:
            triples[first, before, word] += 1
            single[word] += 1
            first, before = before, word

    def off(counts):
        n = [sum(c == i for c in counts) for i in range(1, 5)]
        share = n[0] / (n[0] + 2 * n[1])
        found = [i + 1 - (i + 2) * share * n[i + 1] / n[i] if n[i] else 0.5 for i in range(3)]
        return [0.0, *[d if 0 < d < i + 1 else 0.5 for i, d in enumerate(found)]]

    pairs = Counter((b, w) for _, b, w in triples)
    left = Counter(w for _, w in pairs)
    of_triples, of_pairs, of_words = off(triples.values()), off(pairs.values()), off(left.values())
    rest = sum(of_words[min(n, 3)] for n in left.values()) / len(pairs)

    def mixed(follows: dict, discount: list, word: str, below: float) -> float:
        if not follows:
            return below
        n = follows.get(word, 0)
        return (max(n - discount[min(n, 3)], 0) + sum(discount[min(n, 3)] for n in follows.values()) * below) / sum(follows.values())

    def chance(first: str, before: str, word: str) -> float:
        alone = max(left[word] - of_words[min(left[word], 3)], 0) / len(pairs) + rest / (len(left) + 1)
        two = mixed({w: n for (b, w), n in pairs.items() if b == before}, of_pairs, word, alone)
        return mixed({w: n for (a, b, w), n in triples.items() if (a, b) == (first, before)}, of_triples, word, two)

    return chance, single


def test_scores_equal_plain_counting(spark):
    random = np.random.default_rng(12)
    known = words(random, 25)
    texts = [" ".join(random.choice(known, random.integers(0, 30), p=np.arange(1, 26) / 325)) for _ in range(80)] + ["Of OF of " * 300]
    train = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    chance, single = kneser_ney(texts)
    every = [*single, "unseen"]
    assert sum(chance(known[-2], known[-1], w) for w in every) == pytest.approx(1)
    asked = ["", None, "of unseen of", texts[0].upper(), "never", texts[3]]
    rows = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(asked)], DOCS).withColumnRenamed("lang", "score")
    total = sum(single.values())
    for r in score_words(rows, learn_words(train)).collect():
        tokens = [*(asked[r.doc_id] or "").lower().split(), "</s>"]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in single for t in tokens), total)
        assert r.base_score == pytest.approx(sum(math.log10((single[t] + 1) / (total + len(single) + 1)) for t in tokens))
        assert r.score == pytest.approx(sum(math.log10(chance(a, b, w)) for a, b, w in zip(["<s>", "<s>", *tokens], ["<s>", *tokens], tokens)))
    empty = score_words(rows, learn_words(train.limit(0))).collect()
    assert len(empty) == len(asked) and all(math.isfinite(r.score) and r.n_known == 0 for r in empty)


def test_word_model_files_stay_small(spark, tmp_path):
    random = np.random.default_rng(3)
    texts = [" ".join(f"w{n}" for n in random.integers(0, 5000, 2000)) for _ in range(150)]
    spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS).write.parquet(f"{tmp_path}/texts")
    model = learn_words(spark.read.parquet(f"{tmp_path}/texts"))
    size = sum(f.stat().st_size for f in Path(model.folder.removeprefix("file:")).rglob("*") if f.is_file())
    assert model.tokens == 150 * 2001
    # Nearly all triples differ here, which takes the most room.
    assert size < 20 * model.tokens
