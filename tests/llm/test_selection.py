"""Source mixing, vector search, URL lists and page texts."""

from __future__ import annotations

import random
import re
import time
from datetime import date, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from corpus_rows import documents, prose
from tradelens.llm.html_text import extract_main_text, main_text
from tradelens.llm.mixing import leaf_budgets, mix_sources, share_budget
from tradelens.llm.url_filter import filter_urls
from tradelens.llm.vector_search import top_k_inner_product


def test_shortages_go_to_siblings(spark):
    rows = [("a", 10.0, 1.0), ("a", 1000.0, 1.0), ("a", 1000.0, 2.0), ("b", 5.0, 1.0), ("b", 6.0, 0.0)]
    nodes = spark.createDataFrame(rows, "parent string, capacity double, weight double").withColumn("budget", F.lit(100.0))
    shares = {(r.parent, r.capacity, r.weight): r.share for r in share_budget(nodes, ["parent"]).collect()}
    assert list(map(shares.get, rows)) == pytest.approx([10, 30, 60, 5, 0])


def test_mixture_meets_its_weights(spark):
    docs = documents(spark, [prose(i, 20) for i in range(400)] + [None, ""])
    levels = {"language": F.col("lang"), "origin": F.col("source")}
    mixed = mix_sources(docs, levels, [{"en": 3}, {"src0": 2}], budget_tokens=4000).cache()
    tokens = {tuple(r)[:2]: r.n for r in mixed.groupBy("language", "origin").agg(F.sum("n_tokens").alias("n")).collect()}
    for (language, origin), n in tokens.items():
        target = 4000 * (0.75 if language else 0.25) * (0.4 if origin == "src0" else 0.2)
        assert target - 25 < n <= target
    assert mixed.groupBy("doc.doc_id", "epoch").count().where("count > 1").isEmpty()
    everything = mix_sources(docs, levels, [{}, {}], budget_tokens=10**9, max_epochs=3)
    assert everything.where("n_tokens > 0").count() == 1200
    assert mix_sources(docs.where("false"), levels, [{}, {}]).count() == 0


def test_search_is_exact_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.integers(-20, 20, 6).tolist()) for i in range(600)] + [(i, [5] * 6) for i in range(600, 900)]
    odd = [(None, [1] * 6), (1000, None), (1001, []), (1002, [1, None, 1, 1, 1, 1]), (1050, [7, 7])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, vector array<long>")
    got = sorted(map(tuple, top_k_inner_product(table, "vec_id % 50 = 0", k=4, shard_rows=100, min_shards=3, block_rows=5, leaf_rows=8).collect()))
    expected = []
    for i, v in vectors[::50]:
        best = sorted((-int(np.dot(v, w)), j) for j, w in vectors if j != i)[:4]
        expected += [(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)]
    assert got == sorted(expected)


def test_urls_are_judged_by_the_entries_of_their_day(spark):
    entries = spark.createDataFrame(
        [
            ("spam", "bad.example", date(2024, 1, 10), True), ("spam", "bad.example", date(2024, 2, 1), False),
            ("spam", "bad.example", date(2024, 3, 1), True), ("adult", "ok.example/x", date(2024, 1, 1), True),
            ("spam", None, date(2024, 1, 1), True), ("spam", "deep.example/a/b/c/d/e", date(2024, 1, 1), True),
        ],
        "list_name string, pattern string, day date, active boolean",
    )
    asked = [
        ("http://www.bad.example/a", 9, 1, []), ("https://sub.BAD.example:80/a?q#f", 10, 1, ["spam"]), ("bad.example", 31, 1, ["spam"]),
        ("bad.example", 1, 2, []), ("notbad.example", 2, 3, []), ("http://ok.example/x/y", 5, 1, ["adult"]), ("http://ok.example/xy", 5, 1, []),
        (None, 5, 1, []), ("bad.example", 2, 3, ["spam"]), ("bad.example", 2, 3, ["spam"]),
        ("http://deep.example/a/b/c/d/e/f?q", 5, 1, ["spam"]), ("http://deep.example/a/b/c/d/x", 5, 1, []),
    ]
    rows = [(i, url, datetime(2024, month, day, 12), "mine") for i, (url, day, month, _) in enumerate(asked)]
    captures = spark.createDataFrame(rows, "id int, url string, fetched_at timestamp, matches string")
    got = sorted((r.id, [m.list_name for m in r.matches], r.blocked) for r in filter_urls(captures, entries).collect())
    assert got == [(i, lists, bool(lists)) for i, (*_, lists) in enumerate(asked)]


def test_main_text(spark):
    long = "A sentence of the article with some words. " * 4
    page = (
        "<html><head><title>T</title><script>var a='<p>x</p>'</script></head><body class=has-sidebar>"
        "<div id='menu'><ul><li><a href=/>Home</a><li><a href=/b>More pages here</a></ul></div>"
        f"<div><h1>Title &amp; more</h1><p>{long}<p>Short.</p><p>b<b>ol</b>d<br>{long}</p></div>"
        f"<section class='comments'><p>{long}</p></section><aside>{long}</aside><div>&copy; 2020</div></body></html>"
    )
    text = " ".join(long.split())
    assert main_text(page) == f"Title & more\n\n{text}\n\nShort.\n\nbold {text}"
    # An element that marks most of the text is the article, short lines included; a teaser is not.
    marked = f"<p>Short</p><article><p>One.<p>{long}<!-- no --><div class=ad>Buy</div><p>Two</article><p>Left {long[:30]}"
    assert main_text(marked) == f"One.\n\n{text}\n\nTwo"
    assert main_text(f"<article><p>Teaser</article><div class=page-with-sidebar><p>{long}<p>{long}</div>") == f"Teaser\n\n{text}\n\n{text}"
    pages = spark.createDataFrame([(1, None, "t"), (2, "", "t"), (3, page, "t"), (3, page, "t"), (4, "<p><br>", "t")], "id int, html string, text string")
    assert sorted((r.id, len(r.text)) for r in extract_main_text(pages).collect()) == [(1, 0), (2, 0), (3, len(main_text(page))), (3, len(main_text(page))), (4, 0)]


def test_articles_are_found_without_their_elements(odd_dir):
    pages = [h for h in pq.read_table(f"{odd_dir}/pages.parquet")["html"].to_pylist() if h]
    plain = [re.sub(r"<(/?)(?:article|main)\b", r"<\1div", h) for h in pages]
    found = [main_text(a) == main_text(b) for a, b in zip(pages, plain)]
    assert sum(found) >= 0.95 * len(found)


def test_unclosed_tags_take_linear_time():
    started = time.perf_counter()
    for page in ("<a " * 200_000, "<a " * 200_000 + ">", "<!-- " * 200_000, "<p>" * 100_000):
        main_text(page)
    assert time.perf_counter() - started < 20


def test_budget_goes_wherever_it_can_be_taken(spark):
    rng = random.Random(6)
    leaves = [(a, b, c, rng.choice([0, 10, 100, 1000])) for a in "ab" for b in "xyz" for c in "12" if rng.random() < 0.9]
    rows = spark.createDataFrame(leaves, "top string, mid string, leaf string, tokens long")
    for _ in range(4):
        weights = [{v: rng.choice([0, 0, 1, 3]) for v in values} for values in ("ab", "xyz", "12")]
        open_ = [x for x in leaves if all(w[v] for w, v in zip(weights, x))]
        for budget in (50, 700, 10**6):
            shares = leaf_budgets(rows, ["top", "mid", "leaf"], weights, budget, max_epochs=2).collect()
            assert sum(r.budget for r in shares) == pytest.approx(min(budget, sum(2 * x[3] for x in open_)))
            assert all(r.budget <= 2 * r.tokens + 1e-6 for r in shares)
            assert all(r.budget == 0 for r in shares if tuple(r)[:3] not in {x[:3] for x in open_})
