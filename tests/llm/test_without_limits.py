"""Texts, lines, words and tables beyond what the fast paths are made for."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricetide.llm import quality_model, quality_rules, url_filter
from pricetide.llm.text import words


def test_repeats_are_counted_in_texts_with_more_words_than_places(table, prose, odd):
    line = prose(1, 12)
    texts = [f"{line} {prose(2)} {line} {prose(3)} {line}", "a b " * 40, "a " * 50, prose(4, 200), f"{prose(5, 8)} {prose(5, 8)}"]
    docs = table(texts).select("text").union(odd.select("text"))
    counted = [quality_rules.repeated_words(words(F.col("text")), place_bits=b) for b in (24, 3)]
    rows = docs.select(*[c.alias(n) for c, n in zip(counted, ("packed", "apart"))]).collect()
    assert rows[0].packed == 36 and rows[1].packed == 80
    assert all(r.packed == r.apart for r in rows)


def test_long_lines_of_notices_fail_and_long_texts_that_mention_one_stay(table, prose):
    notices = " ".join(f"{prose(k, 20)} all rights reserved, see our privacy policy" for k in range(8))
    text = f"{prose(90, 150)} click here to {prose(91, 150)}"
    got = quality_rules.measure(table([f"{text}\n{notices}", text])).orderBy("doc_id").collect()
    assert [r.clean_text for r in got] == [text, text]


def test_long_words_and_overlong_hosts_are_split(spark):
    word = "donaudampfschifffahrtsgesellschaft"
    pages = spark.createDataFrame(
        [(1, f"http://{word}news.net/", f"<p>{f'{word} news ' * 50}</p>"), (2, "http://" + "news" * 5000 + ".net/", None)],
        "page_id long, url string, html string",
    )
    got = {r.page_id: r.words for r in url_filter.judge(pages).collect()}
    assert got[1] == [word, "news", "net"]
    assert "".join(got[2]) == "news" * 5000 + "net" and got[2].count("news") > 4500


def test_share_of_good_texts_and_spread_come_from_all_rows(spark):
    rows = spark.range(4000).select(F.array((F.col("id") % 4 == 0).cast("double"), F.lit(0.5)).alias("form"))
    centre, spread = quality_model.moments(rows, 2)
    assert centre == pytest.approx([0.25, 0.5]) and spread == pytest.approx([0.1875**0.5, 0.0])
    scored = rows.select(F.get("form", 0).alias("score"))
    assert quality_model.estimate_prior(np.ones(10), scored) == pytest.approx(0.25)
