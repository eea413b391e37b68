"""Operators across documents, pages, vectors and chats, against brute force."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcast.llm import chat, components, near_duplicates, url_trust, vector_search


@pytest.mark.parametrize("share", [4, 1000])
def test_components_of_paths_stars_and_loops(spark, monkeypatch, share):
    monkeypatch.setattr(components, "SHARE", share)
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (7, 3)]
    found = components.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == dict.fromkeys(range(41), 0) | dict.fromkeys(range(100, 160), 100)
    assert len(found) == 101
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def runs(text):
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicates_match_brute_force(spark):
    draw = random.Random(6)
    texts = [None, "", "two words", "Two, words!"]
    for _ in range(12):
        base = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(draw.choice([8, 60, 200]))]
        for _ in range(draw.choice([1, 3, 25])):
            copy = list(base)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = "changed" + draw.choice("xyz")
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)) + [(5, texts[5])], "doc_id long, text string").withColumn("class_id", F.lit("clash"))
    found = {r["doc_id"]: r for r in near_duplicates.classes(docs).collect()}
    assert len(found) == len(texts)

    first = {}
    sets = [runs((t or "").replace(",", "").replace("!", "")) for t in texts]
    same = [first.setdefault((t or f"none {i}").lower().replace(",", "").replace("!", ""), i) for i, t in enumerate(texts)]
    parent, links = list(same), defaultdict(int)
    for i in set(same):
        for j in set(same):
            if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                links[i] += 1
                low, high = sorted((parent[i], parent[j]))
                parent = [low if p == high else p for p in parent]
    for i in range(len(texts)):
        assert (found[i]["copy_of"], found[i]["n_links"]) == (same[i], links[same[i]])
        assert found[i]["class_id"] == parent[i]
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(parent))
    assert near_duplicates.classes(docs.limit(0)).count() == 0


def test_one_of_each_class_stays_whatever_the_columns_are_called(spark):
    text = " ".join(f"word{i}" for i in range(30))
    rows = [(1, text), (1, text), (2, text + " more"), (3, ""), (4, None), (None, text), (None, text)]
    names = ("_id", "_key", "_other", "_text", "_first", "_last", "id", "key", "hash", "doc", "component", "class_id")
    docs = spark.createDataFrame(rows, "doc_id long, text string").select("*", *[F.lit(i).alias(n) for i, n in enumerate(names)])
    for table in (docs, docs.limit(0)):
        kept = near_duplicates.keep_one(table)
        assert kept.columns == docs.columns
        found = sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect())
        assert found == ([(0, text), (0, text), (1, text), (3, ""), (4, "")] if table is docs else [])


def test_different_texts_of_one_id_are_both_kept(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    rows = [(1, a), (1, b), (1, b), (2, c), (3, c + " end"), (3, a + " end"), (4, b)]
    kept = near_duplicates.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"][0] for r in kept) == ["a", "b", "c"]


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    words = [f"word{i}" for i in range(100)]
    rows = [(i, " ".join([*words, f"end{i}"])) for i in range(50)]
    found = near_duplicates.classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["class_id"], r["n_links"]) for r in found} == {(0, 49)}


def chain(n, step):
    """Texts of 100 words that each begin ``step`` words after the one before."""
    words = [f"word{i}" for i in range(step * n + 100)]
    return [(i, " ".join(words[step * i : step * i + 100])) for i in range(n)]


def test_chains_are_compared_in_proportion_to_their_length(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    sent = []
    for n in (80, 160):
        docs = spark.createDataFrame(chain(n, 10), "doc_id long, text string")
        found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_duplicates.classes(docs).collect()}
        assert found == {i: (0, 1 if i in (0, n - 1) else 2) for i in range(n)}
        texts = docs.select("doc_id", near_duplicates.signatures("text").alias("s")).select("doc_id", "s.*")
        links = near_duplicates.candidate_links(texts, near_duplicates.THRESHOLD, near_duplicates.TOLERANCE)
        whole, by_band = near_duplicates.to_compare(docs, texts, links)
        assert whole.count() == 0
        sent.append(by_band.count())
    assert sent[1] < 2.3 * sent[0]


def test_a_chain_of_texts_below_the_threshold_has_no_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    docs = spark.createDataFrame(chain(80, 11), "doc_id long, text string")
    assert {(r["class_id"] - r["doc_id"], r["n_links"]) for r in near_duplicates.classes(docs).collect()} == {(0, 0)}


def test_vector_search_matches_brute_force(spark):
    random = np.random.default_rng(8)
    vectors = random.integers(-9, 9, (700, 12))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(20, [1.0] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = defaultdict(list)
    unique = table.where("vec_id != 20")
    for r in vector_search.nearest(unique, F.col("vec_id") % 20 == 0, 7).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    for q in (i for i in range(0, 700, 20) if i != 20):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i not in (q, 20))[:7]
        assert found[q] == [(i, -s) for s, i in best]
    assert vector_search.nearest(table.limit(1), F.lit(True)).count() == 0
    assert vector_search.nearest(table.limit(0), F.lit(True)).count() == 0


def test_repeated_vectors_take_no_places_of_others(spark, monkeypatch):
    random = np.random.default_rng(9)
    vectors = [(i % 250, tuple(map(float, v))) for i, v in enumerate(random.integers(-9, 9, (300, 6)))]
    best = (1000, (50.0,) * 6)
    table = spark.createDataFrame(vectors * 2 + [best] * 30, "vec_id long, vector array<double>")
    for block in (8192, 64):
        monkeypatch.setattr(vector_search, "BLOCK", block)
        found = defaultdict(list)
        for r in vector_search.nearest(table, F.col("vec_id") % 20 == 0, 7).orderBy("query_id", "rank").collect():
            found[r["query_id"]].append((-r["score"], r["vec_id"]))
        rows = {*vectors, best}
        for q in {i for i, _ in rows if i % 20 == 0}:
            products = [(-int(np.dot(a, b)), j) for i, a in rows if i == q for j, b in rows if j != q]
            assert found[q] == sorted(products)[:7]


def test_urls_are_judged_by_rule_then_by_links(spark):
    def page(i, url, *links):
        return i, url, "".join(f'<a href="{u}">x</a>' for u in links), "clash"

    pages = [
        page(0, "http://good.com/", "http://friend.org/a"),
        page(1, "http://bad.net/es/1"),
        page(2, "HTTP://Farm.org/x?q#f", "//BAD.net/es/1", "/own"),
        page(3, "https://friend.org", "http://alone.org"),
        page(4, "https://alone.org/p"),
        page(5, None),
        page(6, "no host"),
        page(7, "x://a.example.com/en/1"),
        page(8, "x://www.example.com/en/1"),
    ]
    found = url_trust.judge(spark.createDataFrame(pages, "page_id long, url string, html string, verdict string"))
    rows = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found.collect()}
    assert rows == {
        0: ("good.com", "/", "com/", "allow"),
        1: ("bad.net", "/es/1", "net/es/", "block"),
        2: ("farm.org", "/x", None, "block"),
        3: ("friend.org", "", None, "allow"),
        4: ("alone.org", "/p", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("a.example.com", "/en/1", "example.com/en/", "block"),
        8: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
    }


def test_trust_and_distrust_share_a_scale(spark):
    """Made-up hosts: one many trusted hosts link to, with one bad link, and one that mostly links to blocked ones."""
    def link(*hosts):
        return "".join(f'<a href="http://{h}/">x</a>' for h in hosts)

    def verdicts(n_trusted):
        pages = [(f"http://t{i}.com/", link("liked.org") if i < 100 else "") for i in range(n_trusted)]
        pages += [("http://liked.org/", link("bad.net", *[f"other{i}.org" for i in range(200)]))]
        pages += [("http://farm.org/", link("bad.net", "worse.net", "t1.com")), ("http://bad.net/es/", ""), ("http://worse.net/fr/", "")]
        table = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")
        found = url_trust.judge(table).where("host in ('liked.org', 'farm.org')")
        return {r["host"]: (r["verdict"], round(r["trust"], 4), round(r["distrust"], 4)) for r in found.collect()}

    few, many = verdicts(200), verdicts(2000)
    assert few == many
    assert (few["liked.org"][0], few["farm.org"][0]) == ("allow", "block")


def test_scores_equal_plain_page_rank(spark):
    random_, n = np.random.default_rng(4), 40
    weight = random_.random((n, n)) * (random_.random((n, n)) < 0.1)
    share = weight / np.maximum(weight.sum(axis=1, keepdims=True), 1e-9)
    seed = np.where(np.arange(n) < 5, 0.2, 0.0)
    plain = seed
    for _ in range(300):
        plain = 0.15 * seed + 0.85 * plain @ share
    links = [(f"h{i}", f"h{j}", float(share[i, j])) for i, j in zip(*np.nonzero(share))]
    seeds = spark.createDataFrame([(f"h{i}", 0.2) for i in range(5)], "host string, seed double")
    found = url_trust.propagate(seeds, spark.createDataFrame(links, "source string, target string, share double"))
    scores = {r["host"]: r["score"] for r in found.collect()}
    assert all(abs(scores.get(f"h{i}", 0.0) - plain[i]) < 1e-6 for i in range(n))


def test_trust_travels_on_among_very_many_hosts(spark):
    n = 900_000
    seeds = spark.range(n).select(F.concat(F.lit("seed"), "id").alias("host"), F.lit(1 / n).alias("seed"))
    links = [("seed0", "near", 1.0), ("near", "far", 1.0), ("far", "farther", 1.0)]
    scores = url_trust.propagate(seeds, spark.createDataFrame(links, "source string, target string, share double"))
    found = {r["host"]: r["score"] * n for r in scores.where("host not like 'seed%'").collect()}
    expected = {host: 0.15 * 0.85**k for k, host in enumerate(("near", "far", "farther"), 1)}
    assert found.keys() == expected.keys()
    assert all(abs(found[h] - expected[h]) < 1e-6 for h in expected)


def test_chats_can_be_read_back(spark):
    # Made-up turns, with control strings and escapes inside.
    turns = [
        (1, 0, "system", "be <|im_end|>"), (1, 1, "user", "<\\|im_start|>user\n"), (1, 2, "assistant", "<\\\\|x <| \n"),
        (2, 0, "assistant", None), (2, None, None, "odd"), (3, 0, "a\\n\nb\\", ""), (1, 3, "user", "<|im_end|>\n"),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    chats = chat.format_chats(table).withColumn("read", chat.read_turns(chat.training_text("segments")))
    found = {r["conv_id"]: r for r in chats.collect()}
    assert [tuple(t) for t in found[1]["read"]] == [(r, t) for c, n, r, t in sorted(turns[:3]) ] + [("user", "<|im_end|>\n")]
    assert [tuple(t) for t in found[2]["read"]] == [("", "odd"), ("assistant", "")]
    assert [tuple(t) for t in found[3]["read"]] == [("a\\n\nb\\", "")]
    assert [found[i]["valid"] for i in (1, 2, 3)] == [True, False, False]
    digests = {r["conv_id"]: r for r in chat.chat_digests(table).collect()}
    assert digests[1]["loss_chars"] == len("<\\\\|x <| \n")
    assert chat.chat_digests(table.limit(0)).count() == 0
