"""The main text of web pages by composite text density.

A page becomes a tree of elements. An element's composite density is its characters
for each tag, adjusted for how much of them stands in links; its density sum adds up
its children's densities. An article is the element with many dense children, so it
has the largest sum. The lowest density on the way from the densest element up to
the body is the threshold under which an element can't be content.
"""

from __future__ import annotations

import math
import re
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.batches import Rows, map_rows

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*(?:>|\Z))", re.DOTALL
)
ATTRIBUTE = re.compile(r"(?:\s|^)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
UNQUOTED_END = re.compile(r"=\s*[^\s\"'>]+/>\Z")  # the slash belongs to the attribute's value

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template svg math noframes xmp".split())
# Elements whose text is no part of an article.
DROPPED = RAW | frozenset("head nav footer aside form button select dialog menu datalist object canvas audio video".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# Class names, ids and roles of what surrounds an article, as whole words.
SURROUNDING = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|popup|modal|newsletter|subscribe|"
    r"comments?|commentlist|respond|replies|disqus|sidebar|widget|nav|navbar|navigation|menu|breadcrumbs?|pagination|pager|"
    r"footer|masthead|share|sharing|social|related|recommended|toolbar|complementary|contentinfo|search|login|skip)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Names that tell of a layout, not of what the element is.
LAYOUT = re.compile(r"(?:^|(?<=[\s_-]))(?:no|has|with|without)[_-][\w-]+", re.IGNORECASE)
# What readers write can be longer than the article.
REPLIES = re.compile(r"comment|respond|replies|disqus", re.IGNORECASE)
# A start tag of the key closes an open element of the value, as browsers do.
_BLOCKS = "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul"
CLOSES = {tag: frozenset(["p"]) for tag in _BLOCKS.split()} | {
    "li": frozenset(["li", "p"]), "dt": frozenset(["dt", "dd", "p"]), "dd": frozenset(["dt", "dd", "p"]),
    "tr": frozenset(["tr", "td", "th", "p"]), "td": frozenset(["td", "th", "p"]), "th": frozenset(["td", "th", "p"]),
    "option": frozenset(["option"]),
}


class Node:
    __slots__ = ("tag", "parent", "children", "parts", "chars", "tags", "link_chars", "link_tags", "density", "sum", "dropped", "names")

    def __init__(self, tag: str, parent: Node | None, dropped: bool) -> None:
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.children: list[Node] = []
        self.parts: list[str | Node] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.sum = 0.0
        self.names = ""  # class, id and role, if they are those of surroundings


def parse(html: str) -> Node:
    """The tree of elements; unclosed and stray tags are mended the way browsers mend them."""
    root = Node("html", None, False)
    at, end, node = 0, len(html), root
    while at < end:
        token = TOKEN.search(html, at)
        if token is None:
            _add_text(node, html[at:])
            break
        if token.start() > at:
            _add_text(node, html[at : token.start()])
        at = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            continue
        if token[1]:
            node = _closed(node, tag)
        elif tag == "br":
            node.parts.append(" ")
        elif tag in ("svg", "math") and token[3].endswith("/>") and not UNQUOTED_END.search(token[3]):
            continue  # only these may close themselves
        elif tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(html, at)
            at = close.end() if close else end
        elif tag == "body" or tag == "html":
            continue
        else:
            node = _opened(node, tag, token[3])
    _drop_surroundings(root)
    return root


def _drop_surroundings(root: Node) -> None:
    """Drop elements named like surroundings, but not those around all articles or most of the text outside links."""
    nodes = _in_order(root)
    if not any(node.names for node in nodes):
        return
    plain, articles = {}, {}
    for node in reversed(nodes):
        own = 0 if node.tag == "a" else sum(len(x.strip()) for x in node.parts if isinstance(x, str))
        inner = [child for child in node.children if not child.dropped]
        plain[node] = 0 if node.tag == "a" else own + sum(plain[child] for child in inner)
        articles[node] = (node.tag in ("article", "main") and not node.names) + sum(articles[child] for child in inner)
    for node in nodes:
        if node.names and not (node.tag in ("article", "main")):
            around = articles[node] and articles[node] == articles[root]
            most = 2 * plain[node] > plain[root] and not REPLIES.search(node.names)
            node.dropped = not (around or most)


def _add_text(node: Node, text: str) -> None:
    if not node.dropped:
        node.parts.append(text)


def _opened(node: Node, tag: str, attributes: str) -> Node:
    if ends := CLOSES.get(tag):
        above = node
        while above.parent is not None and above.tag not in ends and (above.tag in INLINE):
            above = above.parent
        while above.parent is not None and above.tag in ends:
            node = above = above.parent
    if tag in VOID:
        return node
    dropped = node.dropped or tag in DROPPED or (tag == "header" and not _within(node, "article", "main"))
    child = Node(tag, node, dropped)
    if not dropped and "=" in attributes:
        names = LAYOUT.sub("", " ".join(a or b or c for a, b, c in ATTRIBUTE.findall(attributes)))
        child.names = names if SURROUNDING.search(names) else ""
    node.children.append(child)
    node.parts.append(child)
    return child


def _closed(node: Node, tag: str) -> Node:
    above = node
    while above.parent is not None:
        if above.tag == tag:
            return above.parent
        if tag in INLINE and above.tag not in INLINE:
            break  # a stray end tag of an inline element ends no block
        above = above.parent
    return node


def _within(node: Node | None, *tags: str) -> bool:
    while node is not None:
        if node.tag in tags:
            return True
        node = node.parent
    return False


def _in_order(root: Node) -> list[Node]:
    """Every kept element, parents before children."""
    found, stack = [], [root]
    while stack:
        node = stack.pop()
        if not node.dropped:
            found.append(node)
            stack.extend(reversed(node.children))
    return found


def _measure(nodes: list[Node]) -> None:
    for node in reversed(nodes):
        node.chars += sum(len(x) for x in node.parts if isinstance(x, str) and not x.isspace())
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if (up := node.parent) is not None:
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    body = nodes[0]
    share = body.link_chars / max(1, body.chars)
    for node in reversed(nodes):
        chars, links = node.chars, node.link_chars
        if chars:
            plain = max(1, chars - links)
            base = math.log(chars / plain * links + share * chars + math.e)
            ratio = chars / max(1, links) * max(1, node.tags) / max(1, node.link_tags)
            node.density = chars / max(1, node.tags) * math.log(max(ratio, 1.0) + 1e-9) / base if ratio > 1 else 0.0
        if node.parent is not None:
            node.parent.sum += node.density


def main_elements(nodes: list[Node]) -> list[Node]:
    """The element with the largest density sum among those that reach the threshold, or the article it belongs to.

    Without a tag that tells the article, sections beside that element belong to it too if
    they reach the threshold, and so do their own elements together.
    """
    densest = max(nodes, key=lambda n: n.density)
    threshold, node = densest.density, densest
    while node is not None:
        threshold, node = min(threshold, node.density), node.parent
    best = max((n for n in nodes if n.density >= threshold), key=lambda n: n.sum, default=nodes[0])
    # A long section can outweigh the article it belongs to; the article is what is asked for.
    outer, node = None, best
    while node is not None:
        if node.tag in ("article", "main"):
            outer = node
            if node.tag == "article":
                break
        node = node.parent
    if outer is not None or best.parent is None:
        return [outer or best]
    beside = [n for n in best.parent.children if not n.dropped and n.tag == best.tag]
    return [n for n in beside if n is best or min(n.density, n.sum) >= max(threshold, 1e-9)]


def _text_of(node: Node) -> str:
    out: list[str] = []
    stack: list[str | Node] = [node]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            out.append(item)
        elif not item.dropped:
            edge = "" if item.tag in INLINE else " "
            stack.append(edge)
            stack.extend(reversed(item.parts))
            stack.append(edge)
    return " ".join(unescape("".join(out)).split())


def extract(html: str) -> str:
    """The main text: blocks in page order, white space as single spaces; empty if the page has none."""
    nodes = _in_order(parse(html))
    _measure(nodes)
    return " ".join(filter(None, map(_text_of, main_elements(nodes))))


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``; a NULL or empty page has the empty text.

    Repeated rows are extracted alike, each on its own.
    """

    def run(rows: Rows) -> Rows:
        for page_id, url, html in rows:
            text = extract(html)
            yield page_id, url, text, len(text)

    own = pages.select(F.col(id_col).cast("long"), F.col(url_col).cast("string"), F.coalesce(F.col(html_col), F.lit("")))
    return map_rows(own, run, "page_id long, url string, text string, n_chars long")
