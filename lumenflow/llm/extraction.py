"""Main text of web pages by scoring the page's tree.

Every paragraph earns points for its length and commas, less its share of
link text, and passes them to the containers around it. The container with
the most points is the article. Headings, paragraphs and sections beside it
belong to it too, unless they are mostly links; where an article element marks
the article, only neighbours that score well do.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenflow.llm.text import map_batches

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are never part of an article.
DROPPED = frozenset("script style noscript template head title nav footer aside button select textarea iframe object svg canvas dialog menu".split())
# Elements that only mark up words inside a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
# Elements that end an open paragraph.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr option".split())
# Words in class, id or role of reader comments, and of menus, notices, adverts and the like.
COMMENTS = re.compile(r"comments?|disqus|replies|respond", re.I)
CLUTTER = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|byline|cookies?|consent|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget",
    re.I,
)
# Beside one of these, such a word tells how a page is laid out, as in "no-sidebar", or names a part of the article, as in "entry-header".
LAYOUT = frozenset("no not has have with without hide entry post article story".split())
# Elements that may stand in a page's head; any other begins the body.
IN_HEAD = frozenset("head title base link meta style script noscript template".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
MOSTLY_LINKS = 0.6  # share of link text from which a part of the page is a list of links
# What speaks for an article: three paragraphs, or a single one of the others.
PROSE = {"p": 1, "h1": 3, "article": 3, "main": 3}
KEPT_WHOLE = frozenset(("article", "main", "body", "html"))


class Node:
    __slots__ = ("tag", "parent", "dropped", "doubtful", "size", "prose", "points", "length", "linked", "kept", "listed", "marked")

    def __init__(self, tag: str, parent: Node | None, dropped: bool, doubtful: bool = False) -> None:
        self.tag, self.parent, self.dropped, self.doubtful = tag, parent, dropped, doubtful
        self.size, self.prose = 0, PROSE.get(tag, 0)  # all text within, and signs of an article
        self.points, self.length, self.linked = 0.0, 0, 0  # of text that may belong to the article
        self.kept = self.listed = self.marked = False


class PageReader(HTMLParser):
    """Reads a page into blocks of text, each with the element that holds it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.node = Node("html", None, False)
        self.nodes = [self.root]  # parents stand before their children
        self.open = Counter(["html"])
        self.link: Node | None = None  # the element in which a link is open
        self.pieces: list[str] = []
        self.linked = 0
        self.blocks: list[tuple[Node, str, int]] = []

    def end_block(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            if text:
                self.blocks.append((self.node, text, self.linked))
            self.pieces, self.linked = [], 0

    def leave(self) -> None:
        """Close the innermost element; the root stays open."""
        if self.node.parent is not None:
            self.open[self.node.tag] -= 1
            self.node = self.node.parent

    def end_head(self) -> None:
        """The end tag of a head may be left out."""
        if self.node.tag == "head":
            self.leave()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" and self.open["head"]:
            self.handle_endtag("head")
        elif tag not in IN_HEAD:
            self.end_head()
        if tag == "a":
            self.link = self.node
        if tag in INLINE and not attrs:
            return
        if tag in VOID:
            if tag in ("br", "hr"):
                self.pieces.append(" ")
            return
        names = dict(attrs)
        hidden = "hidden" in names or names.get("aria-hidden") == "true" or "display:none" in (names.get("style") or "").replace(" ", "")
        words = [] if tag in KEPT_WHOLE else f"{names.get('class') or ''} {names.get('id') or ''} {names.get('role') or ''}".split()
        comments, clutter = _named(words, COMMENTS), _named(words, CLUTTER)
        header = tag == "header"
        if header and self.open["article"]:
            header = clutter = False
        if tag in INLINE and not (hidden or comments or clutter):
            return
        self.end_block()
        if tag in PARAGRAPHS:
            self.end_paragraph(tag)
        if self.node.tag == "p" and tag not in INLINE:
            self.leave()
        self.node = Node(tag, self.node, self.node.dropped or hidden or comments or tag in DROPPED, clutter or header or tag == "form")
        self.nodes.append(self.node)
        self.open[tag] += 1

    def end_paragraph(self, tag: str) -> None:
        """An element of the same kind that is still open in this container ends here."""
        node, depth = self.node, 1
        while node.tag in PARAGRAPHS and node.parent is not None:
            if node.tag == tag:
                for _ in range(depth):
                    self.leave()
                return
            node, depth = node.parent, depth + 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = None
        if not self.open[tag] or (tag in INLINE and self.node.tag != tag):
            return
        if tag != "html":
            self.end_block()
            while self.node.tag != tag:
                self.leave()
            self.leave()
            self.link = None

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.node.dropped:
            self.pieces.append(data)
            if self.link is not None:
                self.linked += len(data.strip())


def _named(words: list[str], kind: re.Pattern[str]) -> bool:
    """Whether any of an element's names has a word of this kind that says what the element is."""
    parts = [re.split(r"[_-]+", word.lower()) for word in words]
    return any(kind.fullmatch(part) for own in parts if LAYOUT.isdisjoint(own) for part in own)


def _drop_clutter(reader: PageReader) -> None:
    """Drop doubtful elements, unless one holds most of the page's text and it reads like an article."""
    for node, text, _ in reader.blocks:
        node.size += len(text)
    for node in reversed(reader.nodes[1:]):
        node.parent.size += node.size
        node.parent.prose += node.prose
    for node in reader.nodes[1:]:
        whole = 2 * node.size > reader.root.size and node.prose >= 3
        node.dropped = node.dropped or node.parent.dropped or (node.doubtful and not whole)


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block; empty if the page has no text."""
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    _drop_clutter(reader)
    blocks = [b for b in reader.blocks if not b[0].dropped]
    if not blocks:
        return ""
    for node, text, linked in blocks:
        holder = node.parent if node.tag in PARAGRAPHS and node.parent else node
        holder.points += (1 + text.count(",") + min(len(text) / 100, 3)) * max(0.0, 1 - linked / len(text))
        holder.length += len(text)
        holder.linked += linked
    for node in reversed(reader.nodes[1:]):  # half of an element's points count for the one around it
        node.parent.points += node.points / 2
        node.parent.length += node.length
        node.parent.linked += node.linked
    holders = [n for n in reader.nodes if n.length and n.tag not in PARAGRAPHS]
    value = lambda n: n.points * (1 - n.linked / max(n.length, 1))
    best = max(holders, key=value, default=reader.root)
    marked = next((n for n in _upwards(best) if n.tag in ("article", "main")), None)
    article = marked or best
    while marked is None and article.parent is not None and article.parent.length == article.length:
        article = article.parent
    around = _upwards(article.parent)
    if marked is not None:
        # The page says where its article ends; only a main element around it can hold more of it.
        around = around[: next((k + 1 for k, n in enumerate(around) if n.tag == "main"), 0)]
    outer = {id(n) for n in around}
    near = [n for n in holders if n.parent is article.parent and n is not article and n.parent is not None and n.tag not in KEPT_WHOLE and (marked is None or value(n) >= 0.25 * value(article))]
    for node in (article, *near):
        node.kept = True
    for node in reader.nodes:
        if node.parent is not None and not node.kept:
            node.kept, node.listed = node.parent.kept, node.parent.listed
        # Lists of links are menus, but for those that stand inside a marked article.
        node.marked = node is marked or (node.parent is not None and node.parent.marked)
        links = node.tag in ("ul", "ol", "div", "section", "table") and node.linked > MOSTLY_LINKS * node.length
        node.listed = node.listed or (links and id(node) not in outer and not node.marked)

    def beside(node: Node, text: str, linked: int) -> bool:
        """A heading, a paragraph or loose text next to the article or to a container around it."""
        if node.tag in HEADINGS:
            return id(node.parent) in outer
        return linked <= MOSTLY_LINKS * len(text) and (id(node.parent) in outer if node.tag == "p" else node is article.parent and id(node) in outer)

    return "\n".join(text for node, text, linked in blocks if beside(node, text, linked) or (node.kept and not node.listed))


def _upwards(node: Node | None) -> list[Node]:
    out = []
    while node is not None:
        out.append(node)
        node = node.parent
    return out


def extract_text(pages: DataFrame) -> DataFrame:
    """Add `text`, the main text of the whole `html` of each row, and `n_chars`, its length in code points.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    comments are left out; white space inside a block becomes one space. A
    null or empty page has an empty text. Columns with those names are replaced.
    """
    pages = pages.drop("text", "n_chars")

    def extract(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(html.as_py()) for html in batch.column("html")]
        columns = {name: batch.column(name) for name in batch.schema.names}
        return pa.RecordBatch.from_pydict(columns | {"text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())})

    return map_batches(pages, extract, pages.withColumns({"text": F.lit(None).cast("string"), "n_chars": F.lit(None).cast("long")}).schema)
