import random

from pricetide.llm import quality_rules


def test_long_clean_line_stays_and_monotone_one_goes(table):
    # Made-up text: 40,000 words from a vocabulary of 3,000, as in a book on one line.
    r = random.Random(5)
    book = " ".join(f"w{int(3000 * r.random() ** 2)}" for _ in range(40_000))
    found = {r.doc_id: r for r in quality_rules.measure(table([book, "so it goes on " * 3000, "la " * 12])).collect()}
    assert found[0].kept and found[0].clean_text == book
    assert found[1].clean_text == found[2].clean_text == ""
