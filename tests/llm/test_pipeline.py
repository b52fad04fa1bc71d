import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark, table, prose, labels, tmp_path):
    texts = [prose(k, 60) for k in range(60)]
    texts[3] = texts[2]  # a copy
    texts[5] = " ".join(f"{w}!!" for w in texts[5].split())
    for k in range(10, 20):
        texts[k] += " idiot moron"
    docs = table(texts, ["a", "b"] * 30).select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels([(k, 1, int(10 <= k < 20)) for k in range(60)]).write.parquet(f"{tmp_path}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    assert {r.doc_id for r in kept.collect()} == set(range(60)) - set(range(10, 20)) - {3, 5}
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.count() > 0 and out.filter("n_ids = 0").count() == 0


def test_repeated_rows_are_neither_kept_nor_multiplied(spark, table, prose, tmp_path):
    texts = [prose(k, 40) for k in range(40)]
    twice = table(texts + texts, ids=[*range(40), *range(40)])
    assert corpus_pipeline.remove_near_duplicates(spark, twice, str(tmp_path)).count() == 40
    two_sources = table(texts + texts, ["a"] * 40 + ["b"] * 40, [*range(40), *range(40)])
    mixed = corpus_pipeline.mix_sources(spark, two_sources, str(tmp_path)).groupBy("doc_id", "source").count()
    assert mixed.filter("count > 3").count() == 0 and mixed.count() > 0
