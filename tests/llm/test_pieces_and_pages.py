import math
import os

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from pricetide.llm import html_text, pieces

model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary.load()


def ids_of(encoder, text):
    return np.frombuffer(encoder.packed(text), np.int32).tolist()


def test_segmentations_score_as_high_as_the_library(vocabulary, prose):
    """The library runs its own Viterbi on the same pieces and scores."""
    model = model_pb2.ModelProto()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model.ParseFromString(f.read())
    for piece in model.pieces:
        if piece.type == 1:
            piece.score = vocabulary.scores[piece.piece]
    model.trainer_spec.model_type = 1
    library = SentencePieceProcessor(model_proto=model.SerializeToString())
    encoder = pieces.Encoder(vocabulary)
    score = {i: vocabulary.scores[p] for p, i in vocabulary.ids.items()}
    total = lambda ids: sum(score.get(i, -30.0) for i in ids)
    texts = [prose(k) for k in range(30)] + ["ab" * 4000, "  two  blanks ", "straße, naïve\nline", "a" * 500, "漢字" * 60]
    for text in texts:
        assert math.isclose(total(ids_of(encoder, text)), total(library.encode(text)), rel_tol=1e-6)


def test_every_text_is_restored(spark, odd, vocabulary):
    encoded = pieces.encode_texts(odd, vocabulary)
    rows = {r.doc_id: r for r in encoded.collect()}
    assert all(r.restored for r in rows.values())
    assert rows[0].ids is None and rows[1].ids == []
    texts = {r.doc_id: r.text for r in odd.collect()}
    assert {r.doc_id: r.text for r in pieces.decode_ids(encoded, vocabulary).collect()} == texts
    assert pieces.encode_texts(odd.limit(0), vocabulary).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{margin:0}</style><script>var a="<p>no</p>";</script></head>
<body><header>Site name</header><nav><ul><li><a href="/a">One</a></li><li><a href="/b">Two</a></li></ul></nav>
<div class="cookie-notice">We use cookies.</div><aside>Also of interest</aside><div class="ad">Buy now and save a lot today.</div>
<article><h1>A &amp; B</h1><p><b>First   long paragraph of the article,<br>which goes on for a while.<p>Second
one, with a <a href="/c">link</a> inside.</p><p>End.</p></article><section id="comments"><p>Great post, thanks for it!</p></section>
<form><button>Send</button></form><footer>&copy; all</footer></body></html>"""
ARTICLE = (
    "A & B\nFirst long paragraph of the article, which goes on for a while.\nSecond one, with a link inside.\nEnd."
)


def test_article_is_all_that_is_left_of_a_page(spark):
    pages = [(1, "u", PAGE, 1), (2, None, None, 2), (3, "u", "", 3), (4, "u", "plain <b>text", 4), (5, "u", "<nav>only a menu</nav>", 5)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, text long")
    got = {r.page_id: r for r in html_text.extract(df).collect()}
    assert got[1].text == ARTICLE and got[1].n_chars == len(ARTICLE)
    assert [got[k].text for k in (2, 3, 4, 5)] == ["", "", "plain text", ""]
    assert html_text.extract(df.limit(0)).count() == 0


def test_short_parts_of_an_article_stay():
    long, short = "<p>" + "word " * 40 + "</p>", "short " * 25
    parts = ["<h2>Next</h2>", f"<section><p>{short}</p></section>", "<ul><li>One</li><li>Two</li></ul>",
             "<blockquote>Quoted</blockquote>", "<table><tr><td>Cell</td></tr></table>", "<div><p>End</p></div>"]
    for name in ("article", "main"):
        page = f"<body><div>Menu</div><{name}><h1>Title</h1><section>{long * 3}</section>{''.join(parts)}</{name}></body>"
        assert html_text.main_text(page).split("\n") == [
            "Title", *[("word " * 40).strip()] * 3, "Next", short.strip(), "One", "Two", "Quoted", "Cell", "End"]
