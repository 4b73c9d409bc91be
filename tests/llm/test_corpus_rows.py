"""Sharding, URL, neighbour and duplicate operators against brute force on small tables made up here."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hydrolake.llm import near_dups, passages, shards, urls, vectors
from hydrolake.operators import graphs


def test_shards_are_exact_and_gapless(spark):
    rows = [(i % 990, "t", 5) for i in range(1003)] + [(None, None, 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    found = shards.shuffle_into_shards(df, 8, cell_rows=50)
    assert found.columns == ["doc_id", "text", "shard", "slot"]
    out = found.collect()
    assert Counter(r.doc_id for r in out) == Counter(r[0] for r in rows)
    sizes = Counter(r.shard for r in out)
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in out} == {(s, i) for s, n in sizes.items() for i in range(n)}
    assert shards.shuffle_into_shards(df.limit(0), 8).count() == 0
    assert shards.shuffle_into_shards(df.limit(3), 8).count() == 3


def test_communication_matrix_follows_the_hypergeometric_law(spark):
    draws = spark.range(4000).select(shards.hypergeometric(
        F.lit(50), F.lit(20), F.lit(12), shards._uniform(F.lit(3), F.col("id"))).alias("x")).groupBy("x").count()
    seen = {r["x"]: r["count"] / 4000 for r in draws.collect()}
    from math import comb

    for x in range(13):
        assert abs(seen.get(x, 0) - comb(20, x) * comb(30, 12 - x) / comb(50, 12)) < 0.035
    counts = spark.createDataFrame([(i, 10 + i) for i in range(30)], "key long, n long")
    total = sum(10 + i for i in range(30))
    capacity = [total // 3, total // 3, total - 2 * (total // 3)]
    matrix = {r["key"]: r["sent"] for r in shards.communication_matrix(counts, capacity).collect()}
    assert all(sum(matrix[i]) == 10 + i and min(matrix[i]) >= 0 for i in range(30))
    assert np.array(list(matrix.values())).sum(0).tolist() == capacity


def test_url_rules_and_templates(spark):
    known = [("http://A.Example.org/es/1", "example.org/es/", "block"), ("https://example.org/en/12", "example.org/en/1", "block"),
             ("https://x.example.org/en/2?a=/es/", "org/", "allow"), ("//a.org/x", None, "allow"),
             ("http://shop.com/fr/", "com/fr/", "allow"), ("http://shop.com/de/x", "com/de/", "block"),
             ("http://shop.com", None, None), ("http://notorg/en/", None, None), (None, None, None), ("", None, None),
             ("http://my.org#/en/", None, None)]
    # Made-up site: its German pages are blocked by a rule, its other pages have no rule.
    rows = [(i, u) for i, (u, _, _) in enumerate(known)]
    rows += [(100 + i, f"http://site.com/{('de', 'it')[i % 2]}/{i}") for i in range(200)]
    rows += [(400 + i, f"http://casino.win.net/a/{i}.html") for i in range(50)]
    pages = spark.createDataFrame(rows, "page_id long, url string").withColumn("verdict", F.lit("?"))
    found = {r.page_id: r for r in urls.judge_urls(pages).collect()}
    assert len(found) == len(rows)
    for i, (_, rule, verdict) in enumerate(known):
        assert found[i].rule == rule
        assert verdict is None or found[i].verdict == verdict
    assert (found[0].host, found[0].path) == ("a.example.org", "/es/1")
    assert (found[8].host, found[8].path, found[3].host) == ("", "", "")
    assert all(found[400 + i].verdict == "block" for i in range(50))
    assert urls.judge_urls(pages.limit(0)).count() == 0


def test_only_bad_pages_of_its_own_branch_condemn_a_template(spark):
    # Made-up sites: German pages are blocked, French ones allowed, and no rule covers the others.
    paths = [f"{lang}/{i}" for lang, n in (("en", 27), ("de", 7), ("fr", 6), ("es", 1)) for i in range(n)]
    urls_of = [f"http://large.com/{p}" for p in [*paths, "", "about"]]
    urls_of += [f"http://small.com/{p}" for p in ("de/1", "de/2", "de/3", "de/4", "de/5", "en/1", "77", "")]
    pages = spark.createDataFrame(list(enumerate(urls_of)), "page_id long, url string")
    for r in urls.judge_urls(pages).collect():
        assert r.verdict == ("block" if r.path.startswith("/de/") else "allow"), r
    # Within one template, known pages still decide over the others.
    rules = (("com/de/1", "block"), ("com/fr/", "allow"))
    pages = spark.createDataFrame([(i, f"http://a.com/{lang}/{i}") for lang in ("de", "fr", "en")
                                   for i in (*range(10, 20), 20, 21)], "page_id long, url string")
    assert {(r.path[:4], r.verdict) for r in urls.judge_urls(pages, rules).collect()} == {
        ("/de/", "block"), ("/fr/", "allow"), ("/en/", "allow")}


def test_components_of_long_chains_and_stars(spark):
    rng = random.Random(4)
    names = rng.sample(range(10_000), 700)
    edges = list(zip(names[:300], names[1:301])) + [(names[400], x) for x in names[401:600]] + [(5, 5)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        root[max(find(a), find(b))] = min(find(a), find(b))
    found = graphs.connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == {x: find(x) for x in root if find(x) != x}


def near_copies(seed: int):
    """Made-up documents: groups of edited copies that share passages with others."""
    rng = random.Random(seed)
    vocabulary = ["w%d" % i for i in range(3000)]
    shared = [rng.choice(vocabulary) for _ in range(40)]
    texts = [None, "", " \n", "One", "one", "two Words", "TWO words", "a b c", "A b\nc"]
    for size in (2, 5, 30, 150):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([20, 60, 200]))]
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [" ".join(shared + [rng.choice(vocabulary) for _ in range(60)]) for _ in range(60)]
    return [(i, t, "x") for i, t in enumerate(texts)]


@pytest.mark.parametrize(("block_rows", "pilots"), [(1024, 32), (40, 8), (7, 1)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block_rows, pilots):
    monkeypatch.setattr(near_dups, "BLOCK_ROWS", block_rows)  # small ones compare groups in blocks
    monkeypatch.setattr(near_dups, "PILOTS", pilots)
    rows = near_copies(6)
    sets = []
    for _, text, _ in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                root[max(find(i), find(j))] = min(find(i), find(j))
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    found = near_dups.near_duplicates(docs, width=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), find(i), find(i) == i) for i, s in enumerate(sets)}
    assert near_dups.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("id_type", ["long", "string"])
def test_few_texts_besides_those_of_candidates_are_shuffled(spark, monkeypatch, id_type):
    docs = spark.range(20_000).select(F.col("id").cast(id_type).alias("id"), F.lit("text").alias("text"))
    wanted = docs.where(F.col("id").cast("long") % 50 == 7).select("id")
    kept = near_dups.likely_among(docs, wanted)
    assert kept.columns == ["id", "text"]
    assert kept.join(wanted, "id").count() == wanted.count() == 400
    assert kept.count() < 400 + 2_500  # about one in 16 of the others
    monkeypatch.setattr(near_dups, "MAP_BITS", 64)  # a full map keeps every row
    assert near_dups.likely_among(docs, wanted).join(wanted, "id").count() == 400


def test_near_duplicates_of_repeated_rows_and_a_very_long_text(spark):
    long = " ".join(f"w{i}" for i in range(300_000))
    rows = [(3, long), (3, long), (7, long + " end"), (9, "other words " * 5), (9, "other words " * 5)]
    found = near_dups.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(3, 3), (3, 3), (7, 3), (9, 9), (9, 9)]


def test_estimates_on_union_sketches():
    rng = np.random.default_rng(2)
    for size in (5, 40, 400):
        pool = np.unique(rng.integers(0, 1 << 62, 2 * size).astype(np.uint64))
        a, b = (np.sort(rng.choice(pool, size, replace=False)) for _ in range(2))
        table = np.full((2, near_dups.SKETCH), np.uint64(2**64 - 1))
        for row, values in zip(table, (a, b)):
            row[:len(values[:near_dups.SKETCH])] = values[:near_dups.SKETCH]
        union = np.union1d(a, b)[:near_dups.SKETCH]
        assert near_dups.estimates(table[0], table[1:])[0] == np.isin(union, np.intersect1d(a, b)).mean()


def test_repeated_passages_go_but_for_the_first(spark):
    rng = random.Random(8)

    def prose(n):
        return " ".join(" ".join("%s%d" % (rng.choice("abc"), rng.randrange(9999)) for _ in range(9)).capitalize() + "."
                        for _ in range(n))

    passage, own = prose(7), [prose(6) for _ in range(5)]
    texts = [own[0] + " " + passage, own[1][:-30] + " " + passage + " " + own[2], own[3], None, "",
             passage.replace(" ", "  "), own[4] + "\n" + own[4]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string")
    found = {r.doc_id: r for r in passages.drop_repeated_passages(docs).collect()}
    assert docs.columns + ["removed"] == list(found[0].asDict())
    for i in (0, 2, 3, 4):
        assert (found[i].text, found[i].removed) == (texts[i], [])
    assert found[1].text == own[1][:-30] + " " + own[2]
    assert found[5].text == "" or len(found[5].text.split()) < 10
    assert found[6].text.strip() == own[4]
    for r in found.values():  # the recorded ranges give back what was removed
        text, left, at = texts[r.doc_id] or "", "", 0
        for span in r.removed:
            left, at = left + text[at:span.start], span.end
        assert left + text[at:] == (r.text or "")


@pytest.mark.parametrize("n_words", [50, 60, 400])
def test_passages_without_sentence_ends_go_from_the_midst_of_other_text(spark, n_words):
    rng = random.Random(n_words)

    def prose(n):
        return " ".join("%s%d" % (rng.choice("abc"), rng.randrange(9999)) for _ in range(n))

    passage, texts = prose(n_words), []
    for i in range(20):
        texts.append(f"{prose(40 + i)} {passage} {prose(70 - i)}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in passages.drop_repeated_passages(docs).collect():
        before, after = texts[r.doc_id].split(f" {passage} ")
        assert r.text.startswith(before) and r.text.endswith(after)
        left = len(r.text.split()) - len(before.split()) - len(after.split())
        assert left == n_words if r.doc_id == 0 else left <= 2 * passages.STRIDE and left <= n_words - 30


@pytest.mark.parametrize(("cell_points", "block_queries"), [(8192, 2048), (200, 7)])
def test_neighbors_reach_recall_and_report_true_cosines(spark, monkeypatch, cell_points, block_queries):
    monkeypatch.setattr(vectors, "CELL_POINTS", cell_points)  # small ones search many regions
    monkeypatch.setattr(vectors, "BLOCK_QUERIES", block_queries)
    rng = np.random.default_rng(9)
    table = rng.normal(size=(3000, 24)).astype("float32")
    table[:1500] += 3 * rng.normal(size=(10, 24)).astype("float32")[np.arange(1500) % 10]
    table[2000:2900] = table[0]  # one vector held by many rows
    rows = [(i, v.tolist(), 1) for i, v in enumerate(table)]
    odd = [(5000, None, 1), (5050, [0.0] * 24, 1), (5100, [float("nan")] * 24, 1), (5150, [None] * 24, 1), (5200, [], 1),
           (5250, [1.0, 2.0], 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score int")
    found = {}
    for r in vectors.nearest_neighbors(df, lambda i: i % 50 == 0).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert sorted(found) == list(range(0, 3000, 50))
    units = table.astype(float) / np.linalg.norm(table.astype(float), axis=1)[:, None]
    hits = 0
    for q, own in found.items():
        own.sort()
        cosine = units @ units[q]
        best = sorted((-round(c, 12), i) for i, c in enumerate(cosine) if i != q)[:5]
        hits += len({i for _, i in best} & {i for _, i, _ in own})
        assert [r for r, _, _ in own] == [1, 2, 3, 4, 5]
        assert all(abs(cosine[i] - s) < 1e-12 for _, i, s in own)
    assert hits >= 0.9 * 5 * len(found)
    assert [i for _, i, _ in found[0]] == [2000, 2001, 2002, 2003, 2004]
    assert vectors.nearest_neighbors(df.limit(0), lambda i: i % 50 == 0).count() == 0


def test_regions_fill_the_space_and_are_found_by_distance():
    rng = np.random.default_rng(4)
    points = rng.normal(size=(2000, vectors.PROJECTIONS))
    regions = vectors.Regions(points[:500], 20)
    own = regions.of(points)
    assert len(regions.low) >= 25 and set(own) == set(range(len(regions.low)))
    for point in points[:20]:
        near = ((points - point) ** 2).sum(1) <= 4.0
        assert set(own[near]) <= set(regions.within(point, 4.0))
