import random
from collections import Counter

from pricetide.llm import near_dedup


def sets(text, size):
    w = (text or "").lower().split()
    return {tuple(w)} if 0 < len(w) < size else {tuple(w[i : i + size]) for i in range(len(w) - size + 1)}


def components(texts, size):
    """Smallest reachable index of every text, by comparing all pairs."""
    found = [sets(t, size) for t in texts]
    top = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if found[a] and found[b] and 100 * len(found[a] & found[b]) >= 80 * len(found[a] | found[b]):
                low, high = sorted((top[a], top[b]))
                top = [low if t == high else t for t in top]
    return top


def edited(text, edits, seed):
    r = random.Random(seed)
    w = text.split()
    for _ in range(edits):
        w[r.randrange(len(w))] = f"new{r.random()}"
    return " ".join(w)


def test_components_match_all_pairs(table, prose):
    base = prose(1, 120)
    # One family with light and heavy edits, so that many share bands without being linked; chains; copies.
    texts = [edited(base, k % 14, k) for k in range(90)] + [prose(k, 40) for k in range(100, 130)] + [base] * 5
    chain = prose(7, 100).split()
    texts += [" ".join(chain[k : k + 90]) for k in range(0, 10, 2)] + ["one", "One", "two", None, "", " "]
    for size in (2, 5):
        got = {r.doc_id: r for r in near_dedup.near_duplicates(table(texts), size).collect()}
        assert [got[k].component_id for k in range(len(texts))] == components(texts, size)
        assert all(got[k].n_shingles == len(sets(t, size)) and got[k].kept == (got[k].component_id == k) for k, t in enumerate(texts))


def test_large_bands_are_cut_into_parts(table, prose, monkeypatch):
    monkeypatch.setattr(near_dedup, "PART", 500)
    base = prose(1, 120)
    texts = [edited(base, k % 14, k) for k in range(60)]
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(table(texts), 2).collect()}
    assert [got[k] for k in range(len(texts))] == components(texts, 2)


def test_one_document_of_a_group_stays_with_its_columns(table, odd):
    kept = near_dedup.deduplicated(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 6, 7, 8]
    assert near_dedup.deduplicated(odd.limit(0)).count() == 0
    # Rows that repeat an id are one document.
    assert near_dedup.near_duplicates(table(["a b c", "a b c", "d e f"], ids=[1, 1, 1])).count() == 3


def test_copies_without_an_id_leave_the_others_linked(table, prose):
    texts = [prose(1)] * 5 + [prose(2), prose(3), None]
    docs = table(texts, ids=[4, None, 2, 3, None, 5, None, None])
    got = near_dedup.near_duplicates(docs).select("doc_id", "component_id", "kept").collect()
    assert Counter(map(tuple, got)) == Counter(
        {(2, 2, True): 1, (3, 2, False): 1, (4, 2, False): 1, (5, 5, True): 1, (None, 2, False): 2, (None, None, False): 2})
    assert sorted(r.doc_id for r in near_dedup.deduplicated(docs).collect()) == [2, 5]
