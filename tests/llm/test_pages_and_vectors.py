"""Page text and embedding operators on small inputs made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from basketscope.llm import blocks, page_text, vector_graph

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/">Home</a></li>{menu}</ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>Head &amp; tail</h1>{text}<aside>More</aside><form>Your name</form></article>
<div id="comments"><p>First!</p></div><footer>&copy; us</footer>"""


def test_main_text_of_pages(spark):
    text = "<p>One <b>two</b>\n three<br>four<p>Fi&eacute;ve</p><div>six</div>"
    pages = [(1, "http://a.test/1", PAGE.format(menu="<li>x</li>" * 3, text=text)), (2, "http://a.test/2", PAGE.format(menu="", text="<p>Only"))]
    pages += [(3, None, "<div class=menu>m</div><p>plain"), (4, "no url", None), (5, "http://b.test", "")]
    found = page_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    want = {1: "Head & tail\nOne two three four\nFiéve\nsix", 2: "Head & tail\nOnly More\nYour name", 3: "plain", 4: "", 5: ""}
    want[2] = "Head & tail\nOnly"
    assert {r.page_id: r.text for r in found} == want


def test_layout_names_do_not_hide_the_article(spark):
    around = [
        '<div class="with-sidebar"><article>{}</article><div class="sidebar">more</div></div>',
        '<div id="no-header"><article>{}</article></div><div id=comments><article class=comment>First!</article></div>',
        '<article class="post social-science">{}</article><footer>us</footer>',
        '<div class="page-header-menu"><main>{}</main></div><nav>Home</nav>',
        '<div class="has-nav wide"><p>{}</div><div class="nav">Home</div>',
        '<article>{}</article><div class="sidebar"><article>Teaser</article></div>',
    ]
    pages = [(i, f"http://site{i}.test/", x.format("<p>Own text")) for i, x in enumerate(around)]
    found = page_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).orderBy("page_id")
    assert [r.text for r in found.collect()] == ["Own text"] * len(around)


def test_wrapper_has_optional_and_repeated_groups():
    a, b = page_text.fold("<ul> li# li# li# </ul> p#".split()), "<ul> li# </ul> h# p#".split()
    assert " ".join(page_text.align(a, b)) == "<ul> ( li# )+ </ul> ( h# )? p#"


def test_each_length_of_vectors_is_searched(spark):
    made = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 0.0, 0.0]), (4, [3.0, 0.1, 0.0]), (5, [1.0]), (6, [0.0, 1.0]), (7, [0.0, 1.0, 0.0])]
    found = vector_graph.near_vectors(spark.createDataFrame(made, "vec_id long, embedding array<double>")).collect()
    assert sorted(tuple(r)[:3] for r in found) == [(1, 1, 1), (2, 1, 1), (3, 1, 3), (4, 1, 3), (5, 0, 5), (6, 0, 6), (7, 0, 7)]


def test_near_vectors_match_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((150, 16))
    near = base[:40] + 0.05 * rng.standard_normal((40, 16))
    dense = base[0] + 0.05 * rng.standard_normal((60, 16))
    rows = np.concatenate([base, near, dense, base[:5], 3 * base[5:8]])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = unit @ unit.T >= vector_graph.SIMILARITY
    np.fill_diagonal(links, False)
    least = np.arange(len(rows))
    for _ in range(len(rows)):
        least = np.minimum(least, np.where(links, least, len(rows)).min(axis=1))
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    made = [(i, x) for i, x in enumerate(rows.tolist() + odd)]
    frame = spark.createDataFrame(made, "vec_id long, embedding array<double>")
    want = [*zip(range(len(rows)), links.sum(axis=1).tolist(), least.tolist()), *((len(rows) + i, 0, len(rows) + i) for i in range(len(odd)))]
    assert sorted(tuple(r)[:3] for r in vector_graph.near_vectors(frame).collect()) == want
    monkeypatch.setattr(vector_graph, "SHARD_ROWS", 40)
    found = vector_graph.near_vectors(frame).collect()
    assert sum(r.n_links for r in found) >= 0.95 * links.sum()
    assert vector_graph.near_vectors(frame.filter("vec_id < 0")).count() == 0


def test_two_blocks_of_a_large_cluster_stay_small(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD_ROWS", 100)
    rows = spark.range(1000).selectExpr("id as node", "0 as cluster", "1000 as size")
    shards = blocks.in_blocks(rows, "cluster", vector_graph.blocks_of(F.col("size")), [])
    assert shards.agg(F.max(F.size("members"))).first()[0] < 300
