"""Jobs over a folder of tables, held against plain Python on their whole tables."""

import hashlib
import math
import re

import numpy as np

from pricetide.llm import jobs
from pricetide.sources.tables import read_table


def test_secrets_of_documents(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in read_table(spark, sf001, "documents").collect()}
    assign = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = jobs.scan_secrets(spark, sf001).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id]
        base = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
        base += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        base += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(k == kind for _, k, _ in base) for kind in range(3)]
        listed = [f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(base)]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row.spans.split(",")) and row.spans.count("random") == row.n_random
    assert sum(row.n_assign for row in found) > 0


def test_restored_documents(spark, sf0001):
    texts = {r.doc_id: r.text or "" for r in read_table(spark, sf0001, "documents").collect()}
    found = jobs.fill_in_middle(spark, sf0001).collect()
    assert len(found) == len(texts)
    assert all(row.restored_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest() for row in found)
    assert {row.form for row in found} >= {"psm", "spm"}


def test_hard_negatives_of_vectors(spark, sf0001):
    rows = read_table(spark, sf0001, "embeddings").orderBy("vec_id").toPandas()
    vectors = np.floor(256 * np.stack(rows.embedding).astype(float)).astype(int)
    labels = np.where(rows.vec_id % 7 == 0, (rows.label + 1) % 10, rows.label)
    wanted = []
    for a in np.flatnonzero(rows.vec_id % 50 == 0):
        score = vectors @ vectors[a]
        order = [i for i in np.lexsort((rows.vec_id, -score)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            low, high = math.ceil(score[p] * 50 / 100), math.floor(score[p] * 95 / 100)
            hard = [i for i in order if labels[i] != labels[a] and low <= score[i] <= high][:3]
            wanted += [(rows.vec_id[a], rows.vec_id[p], k, rows.vec_id[n], score[p], score[n]) for k, n in enumerate(hard, 1)]
    assert sorted(map(tuple, jobs.mine_hard_negatives(spark, sf0001).collect())) == sorted(wanted)


def test_urls_go_by_the_rules_of_the_job(spark, tmp_path):
    verdicts = {
        "http://example.org/en/2": ("org/", "allow"), "http://example.org/es/1": ("example.org/es/", "block"),
        "http://www.example.org/en/17": ("example.org/en/1", "block"), "http://a.com/fr/1": ("com/fr/", "allow"),
        "http://a.com/de/1": ("com/de/", "block"),
    }
    pages = spark.createDataFrame([(k, u, "<p>news</p>") for k, u in enumerate(verdicts)], "page_id long, url string, html string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: (r.rule, r.verdict) for r in jobs.judge_urls(spark, str(tmp_path)).collect()}
    assert found == dict(enumerate(verdicts.values()))
