"""Ranked search, importance resampling and the URL filter, against plain versions of what they compute."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from finmart.llm import ranking, resampling, url_filter

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Extra columns have names that the operators use inside.
COLUMNS = "doc_id long, text string, score long, rank int, _place long, item long, doc long, n_words int"


def terms(text):
    return [t.encode().lower().decode() for t in TERM.findall(text or "")]


@pytest.fixture(scope="module")
def rows():
    """Made-up documents with copies, ties, odd characters, missing ids, and empty, null and long texts."""
    rnd = random.Random(7)
    words = ["tide", "Harbour", "of", "the", "NAÏVE", "漢字", "co-op", "it's", "x_1", "😀", "and", "salt", "mast", "keel", "Rope", "buoy"]
    say = lambda n: " ".join(rnd.choice(words[:rnd.randint(2, 16)]) for _ in range(n))
    texts = [say(rnd.randint(1, 80)) for _ in range(150)]
    texts += texts[:20] + ["", None, " \n\t!", "tide", "TIDE?", "keel " * 60_000, "\x00of\x7fthe"]
    ids = [5 * i + 2 for i in range(len(texts) - 1)] + [None]
    return [(i, t, 0, 0, 0, 0, 0, 0) for i, t in zip(ids, texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(6)


@pytest.fixture(scope="module")
def items():
    """Made-up queries: long and short, with an unknown word, a repeated id, a null id, and texts without terms."""
    return [(1, "Tide of the harbour, and salt: 漢字 mast keel"), (2, "rope"), (3, "nowhere"), (4, None), (5, "?!"), (None, "buoy it's"),
            (6, "salt"), (6, "mast of the co-op"), (7, "the the THE of tide keel rope buoy x 1 naïve NAÏVE 😀")]


def ranked(rows, items, k):
    """Scores of all documents for all items, one by one."""
    counted = [(i, Counter(terms(t))) for i, t, *_ in rows]
    n_all, length = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    found = set()
    for item, wanted in asked.items():
        weight = {t: math.floor(1000 * math.log((2 * n_all + 2) / (2 * sum(t in c for _, c in counted) + 1))) for t in wanted}
        scores = []
        for i, c in counted:
            m = 50 + 50 * sum(c.values()) * n_all // length
            scores.append((-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted if t in c), i is None, i))
        found |= {(item, r, i, -s) for r, (s, _, i) in enumerate(sorted((x for x in scores if x[0] < 0), key=lambda x: (x[0], x[1], x[2] or 0))[:k], 1)}
    return found


@pytest.mark.parametrize("k,segment", [(3, 5), (50, 40), (500, 4096)])
def test_search_finds_the_best_documents(spark, docs, rows, items, monkeypatch, k, segment):
    """Small segments make thresholds and joint maxima skip documents; the result stays the same."""
    monkeypatch.setattr(ranking, "SEGMENT_DOCUMENTS", segment)
    queries = spark.createDataFrame(items, "item_id long, text string")
    found = ranking.search(docs, queries, k=k)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in found.collect()} == ranked(rows, items, k)


def test_search_answers_many_queries_in_turns(spark, docs, rows, items, monkeypatch):
    monkeypatch.setattr(ranking, "QUERY_BYTES", 60)
    found = ranking.search(docs, spark.createDataFrame(items, "item_id long, text string"), k=5)
    assert {tuple(r) for r in found.collect()} == ranked(rows, items, 5)


def test_search_in_empty_tables(spark, docs):
    queries = spark.createDataFrame([(1, "tide")], "item_id long, text string")
    assert ranking.search(docs.limit(0), queries).count() == 0
    assert ranking.search(docs, queries.limit(0)).count() == 0


def test_pair_bounds_hold_and_skip():
    """No document gets more from a pair than its bound, and documents below the threshold aren't scored."""
    a, b = (ranking.Postings(np.array(d), np.array(i)) for d, i in (([0, 2, 5], [9, 1, 2]), ([1, 2, 5], [8, 3, 4])))
    assert ranking.joint_maximum(a, b) == 6 and ranking.joint_maximum(a, ranking.Postings(np.array([7]), np.array([1]))) == 0
    best = ranking.Best(1)
    best.add(np.array([100]), np.array([10]))
    # The maxima of both terms add up to 17, but the pair's bound is 9: nothing here can reach 10.
    ranking.look_through([a, b], [(0, 1)], np.array([9]), np.arange(6), best)
    assert best.ids.tolist() == [100]


def runs(text):
    words = terms(text)
    return [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_resampling_draws_the_highest_scores(spark, docs, rows):
    target = ["the tide of the harbour and the rope", "keel and mast", None]
    counts = lambda texts: Counter(zlib.crc32(r.encode()) % 10_000 for t in texts for r in runs(t))
    corpus, wanted = counts(t for _, t, *_ in rows), counts(target)
    s_all, t_all = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all)))
    want, able = {}, []
    for i, text, *_ in rows:
        buckets = [zlib.crc32(r.encode()) % 10_000 for r in runs(text)]
        weight = sum(map(gain, buckets))
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want[i] = (len(buckets), weight, score)
        if len(terms(text)) >= 20:
            able.append((-score, i is None, i))
    rank = {i: r for r, (_, _, i) in enumerate(sorted(able)[:30 * len(able) // 100], 1)}
    found = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found.collect()} == {
        i: (*w, rank.get(i)) for i, w in want.items()}


@pytest.mark.parametrize("together", [1, 2, 7, 1 << 16])
def test_runs_of_words_stay_within_texts(rows, together):
    """Words come in pieces of any size; long words and pieces of one word are no exception."""
    texts = ["a", "", "b c", *[t or "" for _, t, *_ in rows[:20]], " ".join(f"w{i}" for i in range(3000)), "long" * 500 + " x " + "y" * 64 + " z"]
    found = [Counter() for _ in texts]
    words = Counter()
    for r in resampling.runs_in([t.encode() for t in texts], together):
        words.update(r.words_of.tolist())
        for i, bucket in zip(r.runs_of.tolist(), r.buckets.tolist()):
            found[i][bucket] += 1
    assert found == [Counter(zlib.crc32(r.encode()) % 10_000 for r in runs(t)) for t in texts]
    assert words == Counter({i: len(terms(t)) for i, t in enumerate(texts) if terms(t)})


def test_bit_planes_add_up_exactly():
    rng = np.random.default_rng(3)
    counts = np.zeros((40, resampling.WIDTH), dtype=np.uint32)
    counts[:, :10_000] = rng.geometric(0.4, (40, 10_000)) - 1
    counts[3, 17] = 1 << 20
    gain = rng.integers(-9_000, 9_000, 10_000)
    assert (resampling.sliced_sums(counts, gain) == counts[:, :10_000].astype(np.int64) @ gain).all()
    assert (resampling.sliced_sums(counts, np.zeros(10_000, dtype=np.int64)) == 0).all()


def test_resampling_repeated_rows_and_empty_tables(spark, docs, rows):
    target = spark.createDataFrame([("tide",)], "text string")
    twice = resampling.resample(docs.unionByName(docs), target, percent=100).collect()
    placed = sorted(r["rank"] for r in twice if r["rank"])
    assert len(twice) == 2 * len(rows) and placed == list(range(1, len(placed) + 1))
    assert resampling.resample(docs.limit(0), target).count() == 0
    assert resampling.resample(docs, target.limit(0)).count() == len(rows)


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up addresses: half of the words are held out to see what was learnt."""
    bad, good = ["casino", "poker", "pills", "jackpot"], ["garden", "museum", "library", "weather"]
    made = [(f"http://{s}{w}{t}.example.org/{p}", w in bad) for w in bad + good for s in ("", "www.", "my-") for t in ("", "s", "-net") for p in ("", "en/1")]
    return spark.createDataFrame(made + [(None, True), ("http://unlabelled.example", None)], "url string, blocked boolean")


def test_url_filter_rules_and_parts(spark, labelled):
    cases = [  # url, host, path, rule
        ("https://WWW.Example.com/en/a?b#c", "www.example.com", "/en/a", "www.example.com/en/"),
        ("http://example.com/en/", "example.com", "/en/", "example.com/en/"),
        ("http://a.example.com/en", "a.example.com", "/en", "com/"),
        ("http://notexample.com/en/x", "notexample.com", "/en/x", "com/"),
        ("http://x.net/es/1", "x.net", "/es/1", "net/es/"),
        ("http://x.net/ES/1", "x.net", "/ES/1", None),
        ("http://x.com", "x.com", "", None),
        ("http://x.net?u=http://y.com/fr/", "x.net", "", None),
        ("a\nb://É.com/\nz#q", "É.com", "/\nz", "com/"),
        ("//example.com/en/", "", "", None), ("", "", "", None), (None, "", "", None), ("://", "", "", None)]
    pages = spark.createDataFrame([(i, c[0], "x", "y") for i, c in enumerate(cases)], "page_id long, url string, rule string, grams string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages.unionByName(pages), labelled).collect()}
    for i, (_, host, path, rule) in enumerate(cases):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        if rule or not host:
            assert found[i].verdict == url_filter.DEFAULT_RULES.get(rule, "allow")


def test_url_filter_knows_unseen_addresses(spark, labelled):
    unseen = [("https://best-casino-online.example.org/en/77", "block"), ("http://pokerstar.example.io/", "block"), ("http://cheap-pills4u.example.net/de/", "block"),
              ("https://town-museum.example.org/en/77", "allow"), ("http://gardeners.example.io/", "allow"), ("http://the-weather4u.example.net/de/", "allow")]
    pages = spark.createDataFrame([(u, v) for u, v in unseen], "url string, page_id string")
    assert all(r.verdict == r.page_id for r in url_filter.judge_urls(pages, labelled).collect())


def test_url_filter_without_labels_or_pages(spark, labelled):
    pages = spark.createDataFrame([(1, "http://casino.example.org/"), (2, "http://x.net/fr/")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in url_filter.judge_urls(pages, labelled.limit(0)).collect()} == {1: "allow", 2: "block"}
    assert url_filter.judge_urls(pages.limit(0), labelled).count() == 0
