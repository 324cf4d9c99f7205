"""Duplicates, neighbours, lines, pages and URLs against brute force on small tables made up for the tests."""

import random
import re

import numpy as np
import pytest

from starforge.llm import exact, lines, near, pages, urls, vectors
from starforge.llm.components import connected_components

SCHEMA = "doc_id long, text string, recipe string"  # a column whose name the operators use themselves
TEXTS = [(1, "a b", "x"), (2, " ab\n", "x"), (3, None, "x"), (4, "", "x"), (5, "other. " * 900, None),
         (6, "other. " * 900, "x"), (6, "other. " * 900, "x"), (None, "ab", "x")]


def test_exact_duplicates(spark):
    docs = spark.createDataFrame(TEXTS, SCHEMA)
    rows = exact.exact_duplicates(docs).collect()
    assert len(rows) == len(TEXTS)
    assert sorted((r.keep_id, r.group_size) for r in rows if r.kept) == [(2, 3), (3, 2), (5, 3)]
    kept = exact.drop_exact_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 5] and kept.columns == docs.columns
    assert exact.exact_duplicates(docs.limit(0)).count() == 0


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("checked", [near.CHECKED, 0])  # with 0, the second pass has to find every link
def test_near_duplicates_equal_brute_force(spark, monkeypatch, checked):
    monkeypatch.setattr(near, "CHECKED", checked)
    rng, texts = random.Random(4), [None, "", "two words", "Two  WORDS"]
    for _ in range(12):
        base = [f"w{rng.randrange(10_000)}" for _ in range(rng.randint(30, 200))]
        for edits in (0, 1, 2, 3, 12):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"e{rng.randrange(10_000)}"
            texts.append(" ".join(copy))
    sets, parent = [_shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = sorted((parent[i], parent[j]), reverse=True)
                parent = [new if p == old else p for p in parent]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(near.near_duplicates(docs).collect())
    assert [(r.n_shingles, r.component_id) for r in rows] == [(len(s), p) for s, p in zip(sets, parent)]
    assert near.drop_near_duplicates(docs).count() == len(set(parent))


def test_near_duplicates_far_apart_in_a_crowded_region(spark, monkeypatch):
    monkeypatch.setattr(near, "NEIGHBOURS", 4)
    # 96 shingles of a template are 74% of any two texts; the word after it lifts each text and the next one over 75%.
    template = " ".join(f"t{i}" for i in range(100))
    texts = [(i, f"{template} pair{i // 2} " + " ".join(f"w{i}x{k}" for k in range(16))) for i in range(160)]
    rows = near.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i // 2 * 2 for i in range(160)}


def test_near_duplicates_among_few_texts_and_many_partitions(spark):
    words = [f"w{i}" for i in range(100)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:-1])), (3, "other")], "doc_id long, text string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        rows = near.near_duplicates(docs).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {r.doc_id: r.component_id for r in rows} == {1: 1, 2: 1, 3: 3}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_neighbours_reach_most_of_brute_force(spark):
    points = np.random.default_rng(3).normal(size=(1500, 32))
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(2000, None), (2001, [0.0] * 32), (2002, [float("nan")] * 32), (2003, [None] * 32), rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in vectors.nearest_neighbours(table, table.where("vec_id % 100 = 0")).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = sum(len(set(np.argsort(((points - points[q]) ** 2).sum(1))[1:11].tolist()) & ids) for q, ids in found.items())
    assert len(found) == 15 and hits >= 0.9 * 150


def test_lines_that_a_site_repeats_are_dropped(spark):
    docs = spark.createDataFrame([("s", f"menu\nown {i}\nmenu") for i in range(9)] + [("t", "menu\nx"), (None, None)],
                                 "source string, text string")
    texts = {(r.source, r.text) for r in lines.drop_site_boilerplate(docs).collect()}
    assert texts == {("s", f"own {i}") for i in range(9)} | {("t", "menu\nx"), (None, None)}


def test_main_text_by_markup_and_by_difference(spark):
    plain = "<body><div>Site name</div><p>Story {0} &amp; more</p><div>About us</div><form>Mail</form></body>"
    article = "<nav>Menu</nav><article><h1>Title</h1><p>One<br>two <b>th</b>ree<div class='ad'>Buy</div></article>Foot"
    rows = [(i, f"http://a.org/{i}", plain.format(i)) for i in range(4)] + [(9, "http://b.org/", article), (10, None, None)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(1)
    texts = {r.page_id: r.text for r in pages.extract_main_text(table).collect()}
    assert texts[9] == "Title One two three" and texts[10] == ""
    assert pages.main_text(pages.text_lines(rows[1][2]), [pages.text_lines(rows[2][2])]) == "Story 1 & more"


def test_neighbours_decide_on_lines_inside_and_outside_articles():
    page = "<article>Teaser {0}<p>Share this story</p></article><p>Long main text number {0}</p><p>All rights reserved</p>"
    own, other = (pages.text_lines(page.format(i)) for i in (1, 2))
    assert pages.main_text(own, [other]) == "Teaser 1 Long main text number 1"
    assert "Long main text number 1" in pages.main_text(own, [])


def test_a_sentence_that_two_articles_share_stays():
    page = "<div><p>Our site</p><p>Follow us</p></div><article><h1>Title {0}</h1><p>Same words.</p><p>Only in {0}.</p></article>"
    own, other = (pages.text_lines(page.format(i)) for i in (1, 2))
    assert pages.main_text(own, [other]) == "Title 1 Same words. Only in 1."


def test_common_lines_are_a_longest_common_subsequence(monkeypatch):
    monkeypatch.setattr(pages, "STRIDE", 4)
    draw = random.Random(5)
    for _ in range(300):
        left, right = (draw.choices("abcde", k=draw.randint(0, 20)) for _ in range(2))
        lengths = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
        for i, x in enumerate(left):
            for j, y in enumerate(right):
                lengths[i + 1][j + 1] = lengths[i][j] + 1 if x == y else max(lengths[i][j + 1], lengths[i + 1][j])
        found, rest = pages.common_lines(left, right), iter(right)
        assert len(found) == lengths[-1][-1] and all(left[i] in rest for i in sorted(found))


def test_page_texts_do_not_depend_on_the_number_of_partitions(spark):
    page = "<body><div>Site name</div><p>Story {0}</p><p>{1}</p><div>About us</div></body>"
    rows = [(i, f"http://a.org/{i:03}", page.format(i, "word " * (i % 7))) for i in range(60)]
    rows += [(None, None, None), (7, None, "<p>x"), (7, "http://a.org/007", rows[7][2]), (8, "", "<a href='" * 50_000)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in (1, 5, 100):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found.append(sorted(map(repr, pages.extract_main_text(table).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] == found[2] and len(found[0]) == len(rows)
    assert not any("Site name" in row for row in found[0] if "page_id=7," not in row)
    assert pages.extract_main_text(table.limit(0)).count() == 0


def test_relative_aliases_are_resolved_against_their_page(spark):
    cases = [("next.html", "h.org/a/next.html"), ("?id=3&amp;p=1", "h.org/a/b?id=3&p=1"), ("../c/./d", "h.org/c/d"),
             ("/x?u=http://y.org/", "h.org/x?u=http://y.org/"), ("//Y.org", "y.org/"), ("https://y.org/z#t", "y.org/z"),
             ("..", "h.org/"), ("#top", "h.org/a/b?q")]
    rows = [("http://h.org/a/b?q", f'<meta http-equiv="refresh" content="0; url={target}">') for target, _ in cases]
    found = urls.page_aliases(spark.createDataFrame(rows, "url string, html string").coalesce(1)).collect()
    assert sorted(r.b for r in found) == sorted(b for _, b in cases)


def test_block_decisions_reach_aliases_and_allows_come_first(spark):
    link = '<link rel="canonical" href="{0}">'
    rows = [(1, "http://example.org/es/1", ""), (2, "http://x.net/a", link.format("https://example.org/es/1")),
            (3, "http://y.net/b", link.format("http://x.net/a#top")), (4, "http://z.net/", link.format("http://fit.com/fr/")),
            (5, "http://z.net/c", link.format("/")), (6, None, None), (7, "http://Sub.Example.org/en/12?q", None)]
    found = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in found} == {
        1: ("example.org/es/", "block"), 2: (None, "block"), 3: (None, "block"), 4: (None, "allow"), 5: (None, "allow"),
        6: (None, "allow"), 7: ("example.org/en/1", "block")}
