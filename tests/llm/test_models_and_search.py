import math
import re
from collections import Counter

import numpy as np
import pytest

from pricetide.llm import quality_model, toxicity, url_filter


def test_toxic_texts_are_told_from_held_out_ones(table, prose, labels, odd):
    bad = ["idiot", "scum", "vermloru", "vermkami", "vermteso"]  # the last three are made-up inflections
    texts = [prose(k) + (f" {bad[k % 5]} {prose(k + 999, 5)}" if k % 4 == 0 else "") for k in range(400)]
    docs = table(texts)
    known = labels([(k, 1, int(k % 4 == 0)) for k in range(300)] + [(900, 1, 1), (301, 1, None)])
    got = {r.doc_id: r for r in toxicity.classify(docs, known).collect()}
    assert sum(got[k].is_toxic == (k % 4 == 0) for k in range(300, 400)) >= 97
    kept = toxicity.without_toxic(docs, known)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, r in got.items() if not r.is_toxic}
    assert toxicity.classify(odd, known).count() == odd.count()
    assert toxicity.classify(odd, known.limit(0)).filter("is_toxic is null").count() == 0
    assert toxicity.classify(odd.limit(0), known).count() == 0


def test_quality_is_learned_from_positives_alone(table, prose, labels, odd):
    spoil = lambda t: " ".join(f"{w}%%%" for w in t.split())
    docs = table([spoil(prose(k)) if k % 5 == 0 else prose(k) for k in range(300)])
    positives = labels([(k, 1, 0) for k in range(200) if k % 5])
    got = {r.doc_id: r.score for r in quality_model.classify(docs, positives).collect()}
    assert all((got[k] >= 0.3) == (k % 5 > 0) for k in range(200, 300))
    assert quality_model.classify(odd, positives).filter("score between 0 and 1").count() == odd.count()
    assert quality_model.classify(odd.limit(0), positives).count() == 0
    assert {r.score for r in quality_model.classify(odd, positives.limit(0)).collect()} == {0.5}


def best(texts, query, k):
    counts = {i: Counter(re.findall(r"[^\W_]+", (t or "").lower())) for i, t in enumerate(texts)}
    length = {i: sum(c.values()) for i, c in counts.items()}
    mean = sum(length.values()) / len(texts)
    df = Counter(t for c in counts.values() for t in c)
    idf = lambda t: math.log1p((len(texts) - df[t] + 0.5) / (df[t] + 0.5))
    score = lambda i: sum(
        idf(t) * counts[i][t] * 2.2 / (counts[i][t] + 1.2 * (0.25 + 0.75 * length[i] / mean)) for t in counts[query] if t in counts[i]
    )
    ranked = sorted((round(-score(i), 9), i) for i in counts)
    return [(i, -s) for s, i in ranked if s < 0][:k]


def test_urls_go_by_the_longest_rule_then_by_their_words(spark):
    text = "<p>" + "the garden news of the day and more news for the garden " * 300 + "</p>"
    urls = [
        "http://a.example.ORG/es/1", "https://example.org/en/17?x=/es/", "http://notexample.org/es/", "http://x.com/de/1", "no url", None,
        "http://cheappills.net/", "http://www.gardennews.net/day", "http://x.org", "http://casino-bonus.net/a", "ftp://",
    ]
    pages = spark.createDataFrame([(k, u, text, "x") for k, u in enumerate(urls)], "page_id long, url string, html string, words string")
    rules = tuple(url_filter.Rule(*r) for r in (("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/de/", "block")))
    got = {r.page_id: r for r in url_filter.judge(pages, rules).collect()}
    assert [got[k].rule for k in range(len(urls))] == ["example.org/es/", "org/", "org/", "com/de/"] + [None] * 7
    assert [got[k].verdict for k in range(len(urls))] == ["block", "allow", "allow", "block", "allow", "allow", "block", "allow", "allow", "block", "allow"]
    assert got[7].words == ["www", "garden", "news", "net", "day"]
    assert (got[0].host, got[0].path, got[4].host, got[4].path) == ("a.example.org", "/es/1", "", "")
    assert url_filter.judge(pages.limit(0), rules).count() == 0
