"""Main text of web pages by composite text density.

Every element of a page gets a density: its characters per tag, lowered by the
share of characters and tags that belong to links. The block whose child blocks
have the largest sum of densities lies in the article. All that its nearest
article or main element holds belongs to the article. Outside of that, blocks
beside the path to the body belong to it if they reach the lowest density on
that path.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is never part of an article.
DROPPED = frozenset(
    "head script style noscript template iframe svg canvas object nav header footer aside form button select textarea"
    " dialog menu".split()
)
# The content of these is text up to their end tag, whatever it looks like.
RAW = frozenset("script style noscript template iframe textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that start a new block of text.
BLOCKS = frozenset(
    "html body article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th"
    " blockquote pre figure figcaption address hr details summary".split()
)
# Words that name menus, notices, adverts, sidebars and reader comments in class, id or role.
MARKS = (
    r"(?:ads?|advert\w*|adsense|banner|promo\w*|sponsor\w*|nav|navbar|navigation|menu|breadcrumbs?|sidebar"
    r"|footer|header|masthead|cookies?|consent|gdpr|notice|popup|modal|newsletter|subscribe|share|social|related|comments?"
    r"|disqus|respond|complementary|contentinfo|search)"
)
# Words that say nothing more about such an element. A name with any other word, like "with-sidebar" or
# "article-header", belongs to an element that may hold the article.
NEUTRAL = (
    r"(?:site|global|main|top|bottom|left|right|primary|secondary|list|area|box|bar|block|slot|unit|section|widget|buttons?"
    r"|links?|posts?|signup|form|items?|side|\d+)"
)
MARKED = re.compile(rf"(?:{NEUTRAL}[_-]+)*{MARKS}(?:[_-]+(?:{MARKS}|{NEUTRAL}))*", re.I)
START = re.compile(r"<(?:!--|[!?]|(/?)([a-zA-Z][^\s/>]*))")
REST = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")  # of a tag: a quoted value may hold ">"
ATTRIBUTE = re.compile(r"""([^\s=/>"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++)))?""")
HEADING = re.compile(r"h[1-6]$")
SPACE = re.compile(r"[ \t-\r]+")
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)


class Node:
    __slots__ = ("name", "parent", "block", "children", "chars", "tags", "link_chars", "link_tags", "dropped", "marked", "holds_main", "density")

    def __init__(self, name: str, parent: Node | None, marked: bool = False):
        self.name, self.parent, self.marked = name, parent, marked
        self.dropped, self.holds_main = name in DROPPED, False
        self.block = self if name in BLOCKS or parent is None else parent.block  # the nearest block, itself included
        self.children: list[Node | str] = []  # elements and pieces of text, in page order
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0


def is_marked(attributes: str) -> bool:
    """Whether a tag's attributes hide its element or name it as something beside the article."""
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "style" and NOT_SHOWN.search(value):
            return True
        if name in ("class", "id", "role") and any(map(MARKED.fullmatch, value.split())):
            return True
    return False


def parse(page: str) -> list[Node]:
    """The elements of a page in page order, parents first. Time grows in proportion to the page, however broken it is."""
    root = Node("html", None)
    nodes, here, at, opened, quotes = [root], root, 0, Counter(), True

    def close(node: Node) -> Node:
        """Leave ``node`` and everything open inside it."""
        inner = here
        while inner is not node.parent:
            opened[inner.name] -= 1
            inner = inner.parent
        return inner

    while True:
        tag = START.search(page, at)
        end = page.find(">", tag.end()) if tag else -1
        comment = tag and tag[0] == "<!--"
        text = page[at : tag.start() if comment or end >= 0 else len(page)]
        if text:
            here.children.append(text)
        if comment:
            end = page.find("-->", tag.end())
            at = end + 3 if end >= 0 else len(page)
            continue
        if end < 0:  # no further tag is complete
            return nodes
        if tag[2] and quotes:
            rest = REST.match(page, tag.end())
            quotes = bool(rest)  # a quote that never closes: from here on, tags end at the next ">"
            end = rest.end() - 1 if rest else end
        at = end + 1
        if not tag[2]:
            continue
        name, attributes = tag[2].lower(), page[tag.end() : end]
        if tag[1]:
            if opened[name]:
                node = here
                while node.name != name:
                    node = node.parent
                here = close(node)
            continue
        if name in BLOCKS:  # a paragraph ends where the next block starts
            node = here.block
            if node.parent and (node.name == "p" or node.name == name and name in ("li", "dt", "dd", "tr", "td", "th")):
                here = close(node)
        node = Node(name, here, name not in ("html", "body", "article", "main") and is_marked(attributes))
        here.children.append(node)
        nodes.append(node)
        if name in RAW:
            stop = re.compile(rf"</{name}\s*+>", re.I).search(page, at)
            at = stop.end() if stop else len(page)
        elif name not in VOID and not attributes.endswith("/"):
            here = node
            opened[name] += 1


def drop_asides(nodes: list[Node]) -> None:
    """Drop everything inside dropped and marked elements. What holds the page's main element is never marked."""
    for n in reversed(nodes):
        if n.name == "main" or n.holds_main:
            n.marked = False
            if n.parent:
                n.parent.holds_main = True
    for n in nodes:
        n.dropped = n.dropped or n.marked or bool(n.parent and n.parent.dropped)


def measure(nodes: list[Node]) -> None:
    """Set the density of every node, children before parents."""
    for node in reversed(nodes):
        if node.dropped:
            continue
        node.chars += sum(len(c.strip()) for c in node.children if isinstance(c, str))
        if node.name == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    body = next((n for n in nodes if n.name == "body"), nodes[0])
    linked = body.link_chars / max(body.chars, 1)
    for n in nodes:
        if n.dropped or not n.chars:
            continue
        tags, links, link_tags = max(n.tags, 1), max(n.link_chars, 1), max(n.link_tags, 1)
        base = math.log(n.chars * n.link_chars / max(n.chars - n.link_chars, 1) + linked * n.chars + math.e)
        n.density = n.chars / tags * max(math.log(n.chars * tags / (links * link_tags)), 0.0) / base


def article_root(nodes: list[Node]) -> Node:
    """The element to read, with the siblings that are too thin for the article dropped.

    The block whose child blocks have the largest sum of densities is the article, or a
    part of the article or main element around it, which stays whole. The lowest density
    on the path to the body is the threshold that other blocks beside that path must
    reach; headings always stay.
    """
    live = [n for n in nodes if n.name in BLOCKS and not n.dropped and n.chars]
    if not live:
        return nodes[0]
    best = max(live, key=lambda n: sum(c.density for c in n.children if isinstance(c, Node) and c.name in BLOCKS))
    path = [best]
    while path[-1].parent and path[-1].name != "body":
        path.append(path[-1].parent)
    threshold = min(n.density for n in path)
    whole = next((k for k, n in enumerate(path) if n.name in ("article", "main")), 0)
    for inner, above in zip(path[whole:], path[whole + 1 :]):
        for c in above.children:
            if isinstance(c, Node) and c is not inner and c.density < threshold and not HEADING.match(c.name):
                c.dropped = True
    return path[-1]


def text_of(node: Node) -> str:
    """The text below a node, one line per block."""
    blocks: list[list[str]] = [[]]
    stack: list[Node | str | None] = [node]
    while stack:
        item = stack.pop()
        if item is None:
            blocks.append([])
        elif isinstance(item, str):
            blocks[-1].append(item)
        elif item.name == "br":
            blocks[-1].append(" ")
        elif not item.dropped:
            edge = [None] if item.name in BLOCKS else []
            stack.extend(edge + item.children[::-1] + edge)
    lines = (SPACE.sub(" ", html.unescape("".join(b))).strip(" ") for b in blocks)
    return "\n".join(line for line in lines if line)


def main_text(page: str | None) -> str:
    """The article of a page; empty for a null page or one without text."""
    if not page:
        return ""
    nodes = parse(page)
    drop_asides(nodes)
    measure(nodes)
    return text_of(article_root(nodes))


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars (its code points).

    ``pages`` has page_id, url and html; other columns are ignored. Rows are
    independent, so repeated ones give equal results and an empty table none.
    """
    @F.pandas_udf("string")
    def article(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield part.map(main_text, na_action=None)

    return pages.select("page_id", "url", article("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
