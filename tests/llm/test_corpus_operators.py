"""Operators that compare documents with each other, against brute force."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantlytics.llm import passages, repeated_text, sharding, simhash, site_quality, url_filter
from plantlytics.llm.components import connected_components


def _corpus(seed, n=60):
    """Made-up texts with copies, shared passages, nulls and repeated rows."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(2, 7))) for _ in range(400)]
    text = lambda k: " ".join(draw.choices(words, k=k))
    shared = text(70)
    texts = [text(draw.randint(5, 150)) for _ in range(n)]
    texts += [texts[0], texts[1][:-3], f"{text(20)} {shared} {text(9)}", f"{text(3)} {shared} {text(40)}", None, "", "ab" * 300]
    rows = list(enumerate(texts))
    return [*rows, rows[5], (None, texts[2])]


@pytest.fixture(params=[1, 2])
def corpus(request, spark):
    rows = _corpus(request.param)
    return rows, spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, row string")


def test_components(spark):
    draw = random.Random(3)
    links = [(draw.randint(0, 300), draw.randint(0, 300)) for _ in range(220)] + [(1000 + i, 1001 + i) for i in range(50)]
    root = {x: x for link in links for x in link}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    linked = {x for a, b in links if a != b for x in (a, b)}
    found = connected_components(spark.createDataFrame([*links, (None, 5)], "a long, b long"), "a", "b").collect()
    assert {r.node: r.root for r in found} == {x: find(x) for x in linked} and len(found) == len(linked)


def test_near_duplicate_groups(spark):
    draw = random.Random(4)
    prints = [draw.getrandbits(64) for _ in range(30)]
    for _ in range(120):  # chains and crowded groups around known fingerprints
        prints.append(draw.choice(prints) ^ (1 << draw.randrange(64)) ^ draw.choice([0, 1 << draw.randrange(64)]))
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    signed = [x - (1 << 64) if x >> 63 else x for x in prints]
    rows = spark.createDataFrame(list(enumerate(signed)), "doc_id long, fingerprint long")
    found = rows.join(simhash.near_duplicate_groups(rows), "fingerprint").collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_one_of_each_near_duplicate_group_stays(corpus):
    rows, docs = corpus
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and 0 in ids and 60 not in ids and None not in ids
    assert simhash.without_near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("pieces_per_task", [repeated_text.PIECES_PER_TASK, 1])
def test_repeated_strings(corpus, pieces_per_task):
    rows, docs = corpus
    raw = [(t or "").encode() for _, t in rows]
    seen = Counter(b[i:i + 200] for b in raw for i in range(len(b) - 199))
    want = []
    for b in raw:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 199):
            if seen[b[i:i + 200]] > 1:
                gone[i:i + 200] = True
        want.append((np.frombuffer(b, np.uint8)[~gone].tobytes(), int(gone.sum()), int((np.diff(np.r_[0, gone]) == 1).sum())))
    found = repeated_text.without_repeats(docs, pieces_per_task=pieces_per_task).collect()
    assert sorted((bytes(r.kept), r.n_removed, r.n_spans) for r in found) == sorted(want)
    assert any(n for _, n, _ in want)


def test_repeated_passages(corpus):
    rows, docs = corpus
    found = passages.repeated_passages(docs).collect()
    assert {62, 63} <= {r.doc_id for r in found}
    clean = {i for i in range(3, 60) if i != 5}
    assert not clean & {r.doc_id for r in found}
    assert all(not r.removed for r in found if r.doc_id == 62) and any(r.removed for r in found if r.doc_id == 63)
    assert passages.repeated_passages(docs.limit(0)).count() == 0


def _jaccard(a, b):
    sets = [{tuple(t.lower().split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in (a, b)]
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


def test_similar_paragraphs_are_found_at_every_length(spark, monkeypatch):
    """Made-up pairs with changed words, within longer texts and by themselves, and pairs of equal short texts."""
    draw = random.Random(9)
    text = lambda k: [f"w{draw.randrange(10 ** 6)}" for _ in range(k)]
    rows, pairs = [], {}
    for i in range(300):
        k = draw.choice([8, 20, 50, 60, 100, 240])
        one = text(k)
        other = list(one)
        for place in draw.sample(range(k), k // 50):
            other[place] = "changed"
        around = [" ".join(text(12)), " ".join(text(30))] if i % 2 else []
        if _jaccard(" ".join(one), " ".join(other)) >= 0.8:
            pairs[2 * i] = k
        rows += [(2 * i, "\n".join([*around[:1], " ".join(one)])), (2 * i + 1, "\n".join([" ".join(other).upper(), *around[1:]]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for large in (passages.LARGE_GROUP, 1):
        monkeypatch.setattr(passages, "LARGE_GROUP", large)
        clusters = {}
        for r in passages.repeated_passages(docs).collect():
            clusters.setdefault(r.cluster, set()).add(r.doc_id)
        together = {min(c) for c in clusters.values() if len(c) == 2 and min(c) % 2 == 0 and max(c) == min(c) + 1}
        assert all(len({d // 2 for d in c}) == 1 for c in clusters.values())
        assert len(pairs) > 200 and len(together & set(pairs)) >= 0.95 * len(pairs)
        assert {i for i, k in pairs.items() if k < 50} <= together  # equal texts are never missed


def test_links_connect_all_similar_sets():
    draw = random.Random(10)
    base = [sorted(draw.sample(range(10 ** 6), 30)) for _ in range(6)]
    sets = [np.array(sorted({*draw.choice(base)} ^ set(draw.sample(range(10 ** 6), draw.randint(0, 4))))) for _ in range(80)]
    sets = [s if draw.random() < 0.5 else s[draw.randint(0, 3):] for s in sets]
    links = passages.similar_links(sets)

    def join(pairs):
        root = list(range(len(sets)))
        for i, j in pairs:
            root = [root[i] if r == root[j] else r for r in root]
        return {frozenset(k for k in range(len(sets)) if root[k] == r) for r in root}

    alike = lambda a, b: len(np.intersect1d(a, b)) >= 0.8 * len(np.union1d(a, b))
    assert join(links) == join([(i, j) for i in range(len(sets)) for j in range(i) if alike(sets[i], sets[j])])
    assert len(links) < len(sets)


def test_shards(corpus, spark):
    rows, docs = corpus
    found = sharding.assign_shards(docs, shards=4).collect()
    assert sorted(r.size for r in found) == sorted(len((t or "").encode()) + 1 for _, t in rows)
    size, slots, place = Counter(), {}, {}
    for r in found:
        size[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
        assert place.setdefault(r.text_crc32, r.shard) == r.shard
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) - min(size.values()) <= 2 * max(r.size for r in found)
    assert sharding.assign_shards(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        sharding.build_tree(docs, 6)


def test_url_rules_and_templates(spark):
    urls = {
        "http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "x://net/": ("net", "/", "net/", "block"), "http://notnet.org/de/": ("notnet.org", "/de/", None, "allow"),
        "http://b.net?q": ("b.net", "", None, "allow"), "no host": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://example.com/de/4": ("example.com", "/de/4", "example.com/de/", "block")}
    pages = spark.createDataFrame([(u,) for u in [*urls, None]], "url string")
    for r in url_filter.judge_urls(pages).collect():
        assert (r.host, r.path, r.rule, r.verdict) == urls[r.row.url]
    # made-up labels: one section of a site is bad, page by page
    rows = [(f"http://s.org/{part}/{i}", part == "spam" if i < 60 else None) for part in ("spam", "news") for i in range(80)]
    found = url_filter.judge_urls(spark.createDataFrame(rows, "url string, bad boolean"), rules=(), bad="bad").collect()
    assert all((r.verdict == "block") == ("/spam/" in r.row.url) for r in found)


def test_templates_see_whole_paths(spark):
    rows = [(f"http://deep.example/a/b/c/{part}/{name}/page", part == "bad")
            for part in ("good", "bad") for name in ("".join(x) for x in itertools.product("abcdefghi", repeat=2))]
    rows = [*rows, *rows[:3], (None, None), ("", None), ("http://deep.example" + "/x" * 5000, None)]
    pages = spark.createDataFrame(rows, "url string, is_bad boolean")
    found = url_filter.judge_urls(pages, rules=(), bad="is_bad").collect()
    assert len(found) == len(rows)
    assert all((r.verdict == "block") == bool(r.row.is_bad) for r in found)
    assert url_filter.judge_urls(pages.limit(0), bad="is_bad").count() == 0


def test_url_labels_come_from_page_text(spark, scratch_dir):
    # made-up pages: one site is about gambling, another only links to it, and some pages have no text
    text = {"play.org": "<p>Best Casino in town</p>", "news.org": "<a href='http://casino.org'>Weather</a>"}
    rows = [(i, f"http://{site}/{part}/{i}", html if part == "a" else None)
            for site, html in text.items() for part in ("a", "b") for i in range(80)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch_dir}/pages.parquet")
    found = url_filter.url_verdicts(spark, scratch_dir).collect()
    assert len(found) == len(rows)
    assert all((r.verdict == "block") == (r.host == "play.org") for r in found)


def test_site_quality_rejects_bad_documents(spark):
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(200)]
    rows = []
    for i in range(600):  # made-up insults mark the bad ones
        text = draw.choices(words, k=40)
        if i % 5 == 0:
            text[3] = draw.choice(["nastyword", "awfulword"])
        rows.append((i, " ".join(text), f"s{i % 7}", "en", i % 5 != 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, good boolean")
    found = site_quality.classify(docs.drop("good"), docs.where("doc_id < 400")).where("row.doc_id >= 400").collect()
    right = sum(r.kept == (r.row.doc_id % 5 != 0) for r in found)
    assert len(found) == 200 and right >= 190
    odd = spark.createDataFrame([(1, None, None, None), (None, "", "x", "y")], docs.drop("good").schema)
    assert site_quality.classify(odd, docs.limit(0)).count() == 2
