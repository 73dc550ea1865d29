"""Decontamination, toxicity, URL filter, page text, mixing and sharding on small rows, odd rows included."""

import os
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickwise.llm import queries
from clickwise.llm.decontamination import benchmark_passages
from clickwise.llm.html_main_text import main_text
from clickwise.llm.mixing import mix_sources
from clickwise.llm.sharding import assign_shards, shard_documents
from clickwise.llm.toxicity import features, fit_toxicity, score_documents, weigh
from clickwise.llm.url_filter import filter_urls

SCHEMA = "doc_id long, text string, source string, key string, score int"


def documents(spark, texts, source=lambda i: "s"):
    """Documents with columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, source(i), None, 1) for i, t in enumerate(texts)], SCHEMA)


def invented(draw, n):
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7))) for _ in range(n))


def test_benchmark_passages_are_found_where_they_stand(spark):
    draw = random.Random(2)
    items = [invented(draw, n) for n in (12, 30, 30, 60)] + [None, "", "ab cd"]
    filler = [invented(draw, 200) for _ in range(8)]
    edited = items[3].split()
    edited[30] = "changed"
    texts = [f"  {filler[0]} {items[0]} {filler[1]}", f"{items[1].upper()} {filler[2]} {items[1]}", " ".join(edited) + " " + filler[3],
             filler[4], None, "", "ab cd", "ab cd ef", items[2][:len(items[2]) // 2] + " " + filler[5]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = benchmark_passages(documents(spark, texts), benchmark).collect()
    assert Counter((r["doc_id"], r["item_id"]) for r in got) == {(0, 0): 1, (1, 1): 2, (2, 3): 1, (6, 6): 1}
    for r in got:
        if r["similarity"] == 1.0:
            assert texts[r["doc_id"]].lstrip().encode()[r["begin"]:r["end"]].decode().lower() == items[r["item_id"]]
    assert benchmark_passages(documents(spark, []), benchmark).count() == 0
    assert benchmark_passages(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_edited_passages_are_found_however_often_the_item_is_listed(spark, monkeypatch):
    draw = random.Random(3)
    items = [invented(draw, 50) for _ in range(12)]
    edited = items[0].split()
    edited[25] = "changed"
    docs = documents(spark, [f"{invented(draw, 80)} {' '.join(edited)} {invented(draw, 80)}", invented(draw, 200)])
    almost = f"{items[0]} more"
    results = []
    for own in (items, [items[0], items[0], *items], [almost, *items]):
        for at_once in (10_000, 6):
            monkeypatch.setattr("clickwise.llm.decontamination.ITEMS_AT_ONCE", at_once)
            benchmark = spark.createDataFrame([(i if t != items[0] else 0, t) for i, t in enumerate(own, 100)], "item_id long, text string")
            got = benchmark_passages(docs, benchmark).filter("item_id = 0").select("doc_id", "first_word", F.round("similarity", 3)).distinct().collect()
            results.append([tuple(r) for r in got])
    assert len(results[0]) == 1 and all(r == results[0] for r in results[:4])
    assert all(len(r) == 1 for r in results)


def test_kernel_of_repeated_letters_stays_within_one():
    # "haha" and long runs of a letter hold the same subsequence many times.
    words = ["a" * 24, "ha" * 12, "banana", "idiot", "ab", "lalala"]
    table, place = features(words)
    similarity = weigh(words, table, place)
    assert similarity.max() < 1.0001 and all(abs(similarity[i, i] - 1) < 1e-3 for i in (0, 1, 2, 3, 5))


def test_toxicity_tolerates_spelling_and_odd_rows(spark):
    # The insult "grumblok" and all sentences are made up for this test.
    draw = random.Random(3)
    texts = [invented(draw, 30) + (" you grumblok" if i % 5 == 0 else "") for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)] + [(3, None), (None, 1)], "doc_id long, toxic int")
    model = fit_toxicity(documents(spark, texts), labels)
    asked = ["a GRUMBLOK!", "a grum-blok", "a grummblok", "a g r u m b l o k b", invented(draw, 30), "", None]
    got = {r["doc_id"]: r["score"] for r in score_documents(documents(spark, asked), model).collect()}
    assert [got[i] >= 0.5 for i in range(7)] == [True] * 4 + [False] * 3
    kept = score_documents(documents(spark, asked), model, keep=True)
    assert kept.columns == ["doc_id", "text", "source", "key", "score"] and kept.count() == 3
    untrained = fit_toxicity(documents(spark, texts), labels.limit(0))
    assert score_documents(documents(spark, asked), untrained).filter("score >= 0.5").count() == 0


def test_url_rules_and_model(spark):
    good = [f"https://news.example.org/articles/{i}" for i in range(60)]
    bad = [f"http://casino.example.com/de/win-{i}" for i in range(60)]
    asked = ["https://news.example.net/articles/7", "http://casino.example.net/de/win-7", "HTTP://A.Example.ORG/es/x?y", "x.org/fr", None, "",
             "http://org", "http://notorg/x", "http://shop.com/fr/?a=/de/", "http://example.org/en/12#z"]
    urls = good + bad + asked
    got = {r["page_id"]: r for r in filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert len(got) == len(urls)
    rows = [tuple(got[120 + i])[1:5] for i in range(len(asked))]
    assert rows[0][2:] == (None, "allow") and rows[1][2:] == (None, "block")
    assert rows[2] == ("a.example.org", "/es/x", "example.org/es/", "block")
    assert [r[:3] for r in rows[3:8]] == [("", "", None)] * 3 + [("org", "", None), ("notorg", "/x", None)]
    assert rows[8][2:] == ("com/fr/", "allow") and rows[9][2:] == ("example.org/en/1", "block")
    assert filter_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_main_text_of_pages(spark):
    page = """<html><head><title>t</title><script>var a = "<p>no</p>";</script></head><body><header><h1>Site</h1></header>
      <nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div><article><h1>Tea &amp; cake</h1>
      <p>One<b>two</b>\n three<br>four<p>five &lt;six&gt;<aside>see also</aside><form>mail <input></form></article>
      <section class="comments"><article><p>First!</p></article></section><div class="ad">buy</div><footer>end</footer></body></html>"""
    # A site without article elements, where one unnamed part says the same on every page.
    site = [f"<body><div class=x1>Follow us today</div><div class=x2><p>Story number {i} &eacute;</p></div></body>" for i in range(20)]
    rows = [(0, "http://a/1", page), (1, "http://a/2", None), (2, None, "plain < text"), (3, "http://a/3", "<p title=don't>odd")]
    rows += [(10 + i, f"http://b/{i}", html) for i, html in enumerate(site)]
    got = {r["page_id"]: r for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0]["text"] == "Tea & cake Onetwo three four five <six>" and got[1]["text"] == "" and got[2]["text"] == "plain < text"
    assert got[3]["text"] == "odd"
    assert all(got[10 + i]["text"] == f"Story number {i} é" for i in range(20))
    assert all(r["n_chars"] == len(r["text"]) for r in got.values()) and len(got) == len(rows)
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_standing_subheadings_of_articles_stay_on_sites_of_any_size(spark):
    page = """<body><div class=x1>Follow us</div><article><h1>Dish {0}</h1><h2>Ingredients</h2><p>{0} eggs</p><h2>Method</h2>
      <p><b>Note:</b> stir {0} times</p></article></body>"""
    sites = [(n, i) for n in (7, 8, 1000) for i in range(n)]
    rows = [(at, f"http://site{n}.example/{i}", page.format(i)) for at, (n, i) in enumerate(sites)]
    got = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {at: f"Dish {i} Ingredients {i} eggs Method Note: stir {i} times" for at, (_, i) in enumerate(sites)}


def test_mixture_meets_weights_and_keeps_every_document(spark):
    sizes = {None: 400, "a": 100, "b": 50, "empty": 3}
    names = [s for s, n in sizes.items() for _ in range(n)]
    docs = documents(spark, ["" if s == "empty" else "w x y z" for s in names], lambda i: names[i])
    got = mix_sources(docs, repetition_limit=3.0).collect()
    copies = Counter(r["doc_id"] for r in got)
    assert len(copies) == len(names) and max(copies.values()) == 3
    held, weights = defaultdict(int), {}
    for r in got:
        held[r["source"]] += r["mix_tokens"]
        weights[r["source"]] = r["mix_weight"]
    total = sum(held.values())
    assert abs(sum(weights.values()) - 1) < 1e-6
    for source, weight in weights.items():
        assert abs(held[source] / total - weight) < 0.01
    first = [r for r in got if r["mix_position"] < 0.5]
    assert abs(sum(r["source"] == "b" for r in first) / len(first) - held["b"] / total) < 0.07
    short = mix_sources(docs, budget=400.0).agg(F.sum("mix_tokens")).first()[0]
    assert 380 <= short <= 400
    assert mix_sources(docs.limit(0)).count() == 0


def test_mixture_keeps_columns_named_like_its_own_steps(spark):
    names = ["weight", "reads", "whole", "end", "id", "tokens", "_source"]
    docs = documents(spark, ["a b c", "d e", None, ""], lambda i: f"s{i % 2}").select("*", *[F.concat(F.lit(f"{n} "), "doc_id").alias(n) for n in names])
    got = mix_sources(docs).filter("mix_turn = 0")
    assert got.columns[:len(docs.columns)] == docs.columns
    order = lambda df: sorted(map(tuple, df.select(*docs.columns).collect()), key=str)
    assert order(got) == order(docs)


def smallest_capacity(sizes, shards):
    low, high = max(sizes), sum(sizes)
    while low < high:
        middle, used, room = (low + high) // 2, 1, 0
        for s in sizes:
            used, room = (used, room + s) if room + s <= middle else (used + 1, s)
        low, high = (low, middle) if used <= shards else (middle + 1, high)
    return low


@pytest.mark.parametrize("pieces", [1 << 16, 7])
def test_shards_are_as_small_as_possible(spark, monkeypatch, pieces):
    monkeypatch.setattr("clickwise.llm.sharding.PIECES", pieces)
    draw = random.Random(4)
    texts = ["é" * draw.randint(0, 300) for _ in range(300)] + ["same"] * 200 + [None, ""]
    docs = documents(spark, texts)
    got = shard_documents(docs, 6).collect()
    keys = {r["doc_id"]: r["k"] for r in docs.select("doc_id", F.expr("xxhash64(coalesce(text, ''))").alias("k")).collect()}
    groups, loads, slots, places = defaultdict(int), defaultdict(int), defaultdict(list), defaultdict(set)
    for r in got:
        raw = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(raw) + 8, zlib.crc32(raw))
        groups[keys[r["doc_id"]]] += r["size"]
        loads[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        places[keys[r["doc_id"]]].add(r["shard"])
    assert max(loads.values()) <= smallest_capacity([groups[k] for k in sorted(groups)], 6)
    assert all(len(p) == 1 for p in places.values()) and set(loads) == set(range(6))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    with_texts = {r["doc_id"]: r["shard"] for r in assign_shards(docs, 6).collect()}
    assert with_texts == {r["doc_id"]: r["shard"] for r in got}
    assert shard_documents(docs.limit(0), 6).count() == 0 and assign_shards(docs.limit(2), 6).count() == 2


@pytest.mark.parametrize("body,wrapper,article", [("single no-sidebar", "x", "post"), ("comments", "x", "post"), ("x", "has-sidebar", "post"), ("x", "x", "post comments-open")])
def test_layout_names_do_not_hide_the_article(spark, body, wrapper, article):
    page = f'<body class="{body}"><div class="{wrapper}"><article class="{article}"><p>Real text.</p></article></div><div class="sidebar"><p>More</p></div></body>'
    assert main_text(spark.createDataFrame([(1, "http://a/", page)], "page_id long, url string, html string")).first()["text"] == "Real text."
