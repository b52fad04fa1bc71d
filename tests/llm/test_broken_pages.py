import time

import pytest

from pricetide.llm import toxicity
from pricetide.llm.html_text import main_text

STORY = "A long first paragraph of the story, with more than a few words in it. " * 4


@pytest.mark.parametrize("container", [
    'class="layout with-sidebar"', 'class="content-sidebar-wrap"', 'title="a hidden gem"', 'data-x="display:none" class="post"',
])
def test_articles_in_containers_stay(container):
    page = f'<body><div class="site-header">Home</div><div {container}><p>{STORY}</p></div><div class="ad">Buy</div></body>'
    assert main_text(page) == STORY.strip()


def test_headline_and_main_element_stay():
    page = f'<body><div class="search"><main><div class="article-header"><h1>News</h1></div><p title="a hidden gem">{STORY}</p></main></div></body>'
    assert main_text(page) == f"News\n{STORY.strip()}"


@pytest.mark.parametrize("aside", ['class="main-nav"', "hidden", 'id=comments', 'style="color:red; display: none"', "class='x cookie-banner'"])
def test_asides_go(aside):
    assert main_text(f"<body><div {aside}><p>{STORY}</p></div><div><p>{STORY}</p></div></body>") == STORY.strip()


@pytest.mark.parametrize("broken", ["<a ", '<a "', "<a '>", "<b>", "<b></i>", "<!-- ", "<p><b>"])
def test_a_million_broken_characters_take_seconds(broken):
    start = time.perf_counter()
    main_text(f"<p>{STORY}</p>" + broken * (1_000_000 // len(broken)))
    assert time.perf_counter() - start < 20


def test_nothing_is_toxic_without_labels(table, labels, prose):
    docs = table([prose(k, 20) for k in range(12)] + [None, ""])
    for known in ([], [(k, 1, 0) for k in range(5)], [(k, 1, None) for k in range(5)]):
        assert toxicity.without_toxic(docs, labels(known)).count() == 14
        assert toxicity.classify(docs, labels(known)).filter("is_toxic").count() == 0
