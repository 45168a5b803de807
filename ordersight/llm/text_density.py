"""The main text of web pages, by composite text density.

For every node of a page's element tree, :func:`main_text` computes its characters per tag,
lowered by the share of link text. The subtree whose children have the largest sum of
densities holds the article, up to the ``<article>`` or ``<main>`` around it. Each block beside
it or beside one of its parents belongs to it if the block's own density reaches the least one
met on the path from the body, or if it is another ``<article>``; a heading goes with the block
behind it. Elements that name themselves as menus, headers, footers, sidebars, notices, adverts,
forms or comments never take part, unless they hold the page's first article or title and more
text than is left without them: then the name tells of a page's layout, as in
``page-with-sidebar``. Where only a compound name says so, such as ``search-results``, a part of
the article stays if it is as dense as the text.

A null or empty page, and one without text, gives the empty string. Unclosed and stray tags
are accepted. White space inside a block becomes one space, and blocks are joined by an empty
line.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*>?"
    # Quotes only count behind "="; a tag that isn't closed ends where the next one begins.
    r"|<(/?)([a-zA-Z][^\s/<>]*)((?>=\s*\"[^\"]*\"|=\s*'[^']*'|[^<>])*+)(?:>|(?=<)|\Z)",
    re.DOTALL,
)
LABEL = re.compile(
    r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I
)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
BOILERPLATE = frozenset(
    "head script style noscript template iframe object svg nav footer aside form button select"
    " textarea dialog menu title".split()
)
# Words in a class, id or role that mark a part of the page as something else than the article.
BOILERPLATE_LABEL = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|notices"
    r"|popup|modal|nav|navbar|navigation|menu|breadcrumbs?|sidebar|side|aside|complementary"
    r"|footer|contentinfo|(?<!entry.)(?<!post.)(?<!article.)header|masthead"
    r"|comments?|disqus|replies|respond|share|sharing|social"
    r"|related|recommended|newsletter|subscribe|login|search|widget)(?:$|[\s_-])",
    re.I,
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that divide a page; others divide a text.
PARTS = frozenset("body main article section div center td".split())
# Links of fewer characters on average make a menu.
MENU_LINK = 25
# An element that ends when one of its kind, or another block, begins.
CLOSED_BY_BLOCK = frozenset(("p",))
CLOSED_BY_SAME = frozenset("li dt dd tr td th option".split())


class Node:
    """An element with what it holds: characters and tags, in all and in links."""

    __slots__ = (
        *("tag", "parent", "children", "skip", "labelled", "certain", "block", "in_article"),
        *("chars", "tags", "link_chars", "link_tags"),
    )

    def __init__(self, tag: str, parent: Node | None, skip: bool = False, labelled: bool = False):
        self.tag, self.parent, self.children = tag, parent, []
        # Whether it is left out, and whether only a label says so.
        self.skip, self.labelled = skip or labelled, labelled and not skip
        self.certain = False
        # The nearest element that isn't inline, and whether it is in an <article>.
        self.block = parent.block if parent and tag in INLINE else self
        self.in_article = tag == "article" or bool(parent and parent.in_article)
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        if parent:
            parent.children.append(self)


def is_labelled(tag: str, attributes: str) -> bool:
    """Whether a class, id or role says that an element is something else than the article.

    The ids of headings and sections are link targets named after their subject, such as
    ``side-effects``; a section's id only counts if it is a single word.
    """
    if tag in ("article", "main"):
        return False
    labels = []
    for name, *values in LABEL.findall(attributes):
        value = "".join(values)
        subject = tag in HEADINGS or tag == "section" and re.search(r"[\s_-]", value)
        if name.lower() != "id" or not subject:
            labels.append(value)
    return bool(BOILERPLATE_LABEL.search(" ".join(labels)))


def names_itself(attributes: str) -> bool:
    """Whether a whole class, id or role, and not just a part of a compound, is such a word."""
    labels = " ".join("".join(values) for _, *values in LABEL.findall(attributes)).split()
    return any("-" not in x and "_" not in x and BOILERPLATE_LABEL.search(x) for x in labels)


def parse(html: str) -> Node:
    """The element tree of a page; texts are strings among the children."""
    root = node = Node("body", None)
    at, opened = 0, Counter()

    def leave(last: Node) -> Node:
        """Leave all open elements up to this one."""
        inner = node
        while inner is not last.parent:
            opened[inner.tag] -= 1
            inner = inner.parent
        return inner

    while at < len(html):
        match = TOKEN.search(html, at)
        if text := html[at : match.start() if match else len(html)]:
            node.children.append(text)
        if not match:
            break
        at = match.end()
        end, tag, attributes = match[1], (match[2] or "").lower(), match[3] or ""
        if not tag or tag in ("html", "body"):
            continue
        if end:
            if opened[tag]:
                up = node
                while up.tag != tag:
                    up = up.parent
                node = leave(up)
            continue
        if tag not in INLINE:
            up = node.block
            if up.tag in CLOSED_BY_BLOCK or up.tag in CLOSED_BY_SAME and up.tag == tag:
                node = leave(up)
        skip = tag in BOILERPLATE or tag == "header" and not node.in_article
        new = Node(tag, node, skip, bool(attributes) and is_labelled(tag, attributes))
        new.certain = new.labelled and names_itself(attributes)
        if tag in RAW:
            close = re.compile(f"</{tag}[^>]*>", re.I).search(html, at)
            at = close.end() if close else len(html)
        elif tag not in VOID and not attributes.endswith("/"):
            node = new
            opened[tag] += 1
    return root


def keep_wrappers(root: Node) -> None:
    """Take elements back in that a label, or a form around the page, would leave out although
    they hold the first article or title, and more text than the page has without them."""
    nodes, todo = [], [root]
    while todo:
        nodes.append(node := todo.pop())
        parts = [c for c in reversed(node.children) if isinstance(c, Node)]
        todo += [c for c in parts if not c.skip or c.labelled or c.tag == "form"]
    chars, shown = Counter(), Counter()  # characters outside links; those not left out so far
    for node in reversed(nodes):
        own = sum(len(" ".join(c.split())) for c in node.children if isinstance(c, str))
        chars[id(node)] += own
        shown[id(node)] += own
        if node.parent and node.tag != "a":
            chars[id(node.parent)] += chars[id(node)]
            shown[id(node.parent)] += 0 if node.skip else shown[id(node)]
    rest = shown[id(root)]
    found = [n for n in nodes if n.tag in ("article", "main")] or [n for n in nodes if n.tag == "h1"]
    if not (found or rest):  # nothing but labelled parts: the largest is the text
        found = sorted((n for n in nodes if n.skip and not n.certain), key=lambda n: -chars[id(n)])
    node = found[0] if found else None
    while node:
        if node.skip and chars[id(node)] > rest:
            node.skip = node.labelled = False
        node = node.parent


def measure(root: Node) -> list[Node]:
    """Fill in every node's counts, without what is skipped; returns the nodes that count."""
    nodes, todo = [], [root]
    while todo:
        nodes.append(node := todo.pop())
        todo += [c for c in node.children if isinstance(c, Node) and not c.skip]
    for node in reversed(nodes):
        count(node)
    return nodes


def count(node: Node) -> None:
    """A node's counts from those of its children, without menus."""
    for child in node.children:
        if isinstance(child, str):
            node.chars += len(" ".join(child.split()))
        elif not (child.skip or link_list(child)):
            node.chars += child.chars
            node.tags += child.tags + 1
            node.link_chars += child.link_chars
            node.link_tags += child.link_tags
    if node.tag == "a":
        node.link_chars, node.link_tags = node.chars, node.tags + 1


def density(node: Node, body: Node) -> float:
    """Characters per tag, adjusted by the ratio of link text in the node and in the body."""
    if not node.chars:
        return 0.0
    tags, links, link_tags = max(1, node.tags), max(1, node.link_chars), max(1, node.link_tags)
    other = max(1, node.chars - node.link_chars)
    base = log(node.chars / other * node.link_chars + body.link_chars / body.chars * node.chars + e)
    value = node.chars / links * tags / link_tags
    return node.chars / tags * (log(value) / log(base) if value > 1 and base > 1.001 else value)


def text_density(node: Node) -> float:
    """Characters outside links per tag.

    Unlike :func:`density` it can be compared between a short block and a whole page, as it
    doesn't rise where a page has hardly any links.
    """
    return (node.chars - node.link_chars) / max(1, node.tags)


def article(root: Node) -> list[Node]:
    """The subtree that holds the main text, and its parents up to the body.

    The parents' other children are taken out unless they are part of the text.
    """
    keep_wrappers(root)
    nodes = measure(root)
    if not root.chars:
        return []
    dense = {id(n): density(n, root) for n in nodes}
    total = lambda n: sum(dense.get(id(c), 0.0) for c in n.children if isinstance(c, Node))
    top = max(nodes, key=total)
    # A part that outweighs all those beside it has its text without further elements.
    while parts := [c for c in top.children if id(c) in dense and c.tag in PARTS]:
        densest = max(parts, key=lambda c: dense[id(c)])
        if dense[id(densest)] <= total(top) / 2:
            break
        top = densest
    while top.parent and top.tag not in PARTS:
        top = top.parent
    path = [top]
    while path[-1].parent:
        path.append(path[-1].parent)
    limit = min(text_density(n) for n in path)
    if named := [n for n in path if n.tag == "article"] or [n for n in path if n.tag == "main"]:
        path = path[path.index(named[-1]) :]
    for inside, node in zip(path, path[1:]):
        node.children = belonging(node, inside, limit)
    if path == [root] and any(isinstance(c, Node) and c.tag == "p" for c in root.children):
        root.children = belonging(root, None, limit)
    settle(path, limit)
    return path


def settle(path: list[Node], limit: float) -> None:
    """Decide on labelled parts and lists of links in what was chosen.

    A part of the article with a compound label stays if it is dense, any if it is a heading.
    An ``<article>`` keeps its lists of links, such as references; elsewhere those with short
    links are menus.
    """
    top, chosen = path[0], set(map(id, path))
    todo = [(path[-1], False)]
    while todo:
        node, inside = todo.pop()
        for child in node.children:
            if isinstance(child, str):
                continue
            if child.labelled and inside:
                measure(child)
                dense = not child.certain and text_density(child) >= limit
                child.skip = not (dense or is_heading(child))
            elif id(child) not in chosen and link_list(child) and not child.in_article:
                child.skip = child.skip or child.link_chars < MENU_LINK * child.link_tags
            if not child.skip:
                todo.append((child, inside or child is top))


def belonging(node: Node, inside: Node | None, limit: float) -> list:
    """The children of a node that are part of the main text.

    It is in the child ``inside``, or else in the node's own paragraphs.
    """
    runs: list[list] = []
    joined = False
    for child in node.children:
        loose = isinstance(child, str) or child.tag in INLINE and child is not inside
        if loose and joined:
            runs[-1].append(child)
        else:
            runs.append([child])
        joined = loose
    kept, follows = [], False
    for run in reversed(runs):
        block = run[0]
        if isinstance(block, str) or block.tag in INLINE and block is not inside:
            block = Node("span", None)
            block.children = run
            count(block)
        if block.skip or not block.chars:
            continue
        if block is inside or inside is None and block.tag not in PARTS:
            follows = True
        elif not is_heading(block):
            named = block.tag == "article" and not link_list(block)
            follows = named or text_density(block) >= limit
        if follows:
            kept.append(run)
    return [child for run in reversed(kept) for child in run]


def is_heading(node: Node) -> bool:
    """Whether all text of a node is in headings."""
    todo = [node]
    while todo:
        node = todo.pop()
        if node.tag in HEADINGS:
            continue
        parts = [c for c in node.children if (c.strip() if isinstance(c, str) else not c.skip and c.chars)]
        if not parts or any(isinstance(c, str) for c in parts):
            return False
        todo += parts
    return True


def link_list(node: Node) -> bool:
    """Whether a block is a menu that doesn't say so: several links and hardly any other text."""
    return node.tag in ("ul", "ol", "div", "table", "section", "article") and (
        node.link_tags >= 3 and node.link_chars >= 0.8 * node.chars
    )


def main_text(html: str) -> str:
    """The article of a page as plain text."""
    root = parse(html)
    path = article(root)
    blocks: list[list[str]] = [[]]
    todo: list = path[-1:]
    while todo:
        item = todo.pop()
        if item is None:
            blocks.append([])
        elif isinstance(item, str):
            blocks[-1].append(unescape(item))
        elif item.tag in ("br", "wbr", "img"):
            blocks[-1].append(" " if item.tag == "br" else "")
        elif not item.skip:
            edge = [] if item.tag in INLINE else [None]
            todo += [*edge, *reversed(item.children), *edge]
    return "\n\n".join(filter(None, (" ".join("".join(b).split()) for b in blocks)))


def extract(pages: DataFrame, html: str, into: str = "text") -> DataFrame:
    """``pages`` with the column ``into``: the main text of each whole page."""

    @F.arrow_udf("string")
    def texts(rows: pa.Array) -> pa.Array:
        return pa.array((main_text(r.as_py()) for r in rows), pa.string())

    return pages.withColumn(into, texts(F.coalesce(F.col(html), F.lit(""))))
