import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricetide.llm import mixing, quality_rules
from pricetide.llm.text import words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sized(df):
    return df.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"))


def filled(sizes, weights, epochs=3.0):
    """Water-filling by clamping one round at a time."""
    target, free, left = {}, dict(weights), float(sum(sizes.values()))
    while free:
        level = left / sum(free.values())
        over = [s for s in free if sizes[s] * epochs <= level * free[s]]
        if not over:
            return target | {s: level * w for s, w in free.items()}
        for s in over:
            target[s] = sizes[s] * epochs
            left -= target[s]
            del free[s]
    return target


def test_targets_and_taken_words(table, prose):
    sources = ["a"] * 40 + ["b"] * 3 + ["c"] * 20 + [None] * 5
    docs = table([prose(k, 5 + k % 37) for k in range(len(sources))], sources)
    rows = mixing.mix(sized(docs), (5.0, 2.0, 1.0)).collect()
    sizes = Counter()
    taken = Counter()
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.repeats
        assert 0 <= r.repeats <= 3
    want = filled(sizes, {"a": 5, "b": 2, "c": 1, None: 5})
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 6
    assert sorted(mixing.mix(sized(docs), (5.0, 2.0, 1.0)).collect(), key=str) == sorted(rows, key=str)


def test_long_documents_leave_no_gap(spark):
    # Each source has one document of nearly half its size, early in the order of some of them.
    rows = [(100 * s + k, f"s{s:02}", 900 if k == 0 else 20 + k % 5) for s in range(20) for k in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    taken, target = Counter(), {}
    for r in mixing.mix(docs, (5.0, 2.0, 1.0)).collect():
        taken[r.source] += r["size"] * r.repeats
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 12 for s in target)


def test_mix_of_odd_and_empty_tables(odd):
    assert mixing.mix(sized(odd), (5.0, 2.0, 1.0)).count() == odd.count()
    assert mixing.mix(sized(odd.limit(0)), (5.0, 2.0, 1.0)).count() == 0


def measured(text):
    w = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    runs = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
    covered = {j for i in range(len(w) - 7) if runs[tuple(w[i : i + 8])] > 1 for j in range(i, i + 8)}
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_measures_match_brute_force(table, prose, odd):
    line = prose(1, 12)
    texts = [f"{line}\n{line}\n{prose(2)}", f"{prose(3, 9)} {line} {prose(4)} {line}", "a b " * 40, "x | y | z\n" * 4, prose(5, 8)]
    docs = table(texts).union(odd.withColumn("doc_id", F.col("doc_id") + 100))
    text = {r.doc_id: r.text for r in docs.collect()}
    for r in quality_rules.measure(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measured(text[r.doc_id])
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_failing_lines_go_and_spoilt_documents_too(table, prose):
    good = f"{prose(1)}\n{prose(2)}"
    spoilt = " ".join(f"{w}!!" for w in prose(3, 80).split())
    rows = quality_rules.measure(table([f"Home | News | Contact\n{good}\nAll rights reserved.", f"{prose(4, 25)}\n{spoilt}", good])).collect()
    found = {r.doc_id: r for r in rows}
    assert found[0].kept and found[0].clean_text == good
    assert not found[1].kept
    assert found[2].kept and found[2].clean_text == good
