"""Main text of web pages by composite text density.

The page is read into a tree without its boilerplate. Each node's density is its characters outside
links per tag, lowered by the share of link text; a node's score is the sum of its children's densities.
The node with the highest score is the core of the text. From there the choice widens to ancestors as
long as each is at least as dense as the body, the least dense node on the way up, so that short
headings and paragraphs beside the core stay with it. Outside an article element, what lies beside the
result stays too where it is as dense as the least dense node on the way up to the body.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Attributes up to the end of a tag. No part of this is read twice, so broken markup takes linear time too.
ATTRIBUTES = r"""((?:"[^"]*"|'[^']*'|[^<>])*+)"""
#: Comments, elements whose content is no markup, tags and declarations. A tag without an end stops before the next one.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b" + ATTRIBUTES + r">.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][^\s/<>]*+)" + ATTRIBUTES + r"(>?)|<[!?][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that hold no article text, and names of classes, ids and roles that don't.
BOILERPLATE = frozenset("nav footer aside form button select dialog menu head".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "disclaimer disqus footer menu modal nav navbar navigation newsletter notice pagination popup promo related respond share sidebar "
    "social sponsored subscribe toolbar widget".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: The other elements end the head of a page, and so does text.
HEAD_CONTENT = frozenset("base basefont bgsound link meta".split())
#: These are boilerplate outside an article only; within it they hold its title.
PAGE_HEADS = frozenset("header masthead".split())
#: An element of the first kind ends when one of the second begins beside it.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}


class _Node:
    __slots__ = ("tag", "parent", "children", "parts", "skip", "chars", "tags", "link_chars", "link_tags")

    def __init__(self, tag: str, parent: _Node | None, skip: bool) -> None:
        self.tag, self.parent, self.skip = tag, parent, skip
        self.children: list[_Node] = []
        self.parts: list[str | _Node] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0


def _is_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in BOILERPLATE or (tag in PAGE_HEADS and not in_article):
        return True
    if tag in ("html", "body", "article", "main") or not attributes:
        return False
    names = {n for m in NAMES.finditer(attributes) for n in re.split(r"[\s_-]+", (m[1] or m[2] or m[3] or "").lower())}
    return not names.isdisjoint(BOILERPLATE_NAMES) or (not in_article and not names.isdisjoint(PAGE_HEADS))


def _read(page: str) -> tuple[_Node, list[_Node]]:
    """The page's tree, and its nodes in order; ``skip`` marks what looks like boilerplate by itself."""
    root = here = _Node("body", None, False)
    nodes, open_tags, at = [root], {"body": 1}, 0

    def close(upto: _Node) -> None:
        nonlocal here
        while True:
            open_tags[here.tag] -= 1
            here, done = here.parent, here is upto
            if done:
                return

    for found in MARKUP.finditer(page):
        tag = found[4].lower() if found[6] else ""
        before = page[at : found.start()]
        if here.tag == "head" and (before.strip() or (tag and not found[3] and tag not in HEAD_CONTENT)):
            close(here)
        if before:
            here.parts.append(before)
        at = found.end()
        if not tag or tag in ("html", "body"):
            continue
        if found[3]:
            if open_tags.get(tag):
                node = here
                # An inline end tag doesn't reach beyond its block.
                while node.tag != tag and not (tag in INLINE and node.tag not in INLINE):
                    node = node.parent
                if node.tag == tag:
                    close(node)
            continue
        if tag not in INLINE:
            if open_tags.get("p"):
                node = here
                while node.tag in INLINE:
                    node = node.parent
                if node.tag == "p":
                    close(node)
            node = here
            while node.tag in INLINE and node.parent:
                node = node.parent
            if tag in ENDED_BY.get(node.tag, ()):
                close(node)
        inside = bool(open_tags.get("article") or open_tags.get("main"))
        node = _Node(tag, here, _is_boilerplate(tag, found[5], inside))
        here.children.append(node)
        here.parts.append(node)
        nodes.append(node)
        if tag not in VOID:
            here = node
            open_tags[tag] = open_tags.get(tag, 0) + 1
    if at < len(page):
        if here.tag == "head":
            close(here)
        here.parts.append(page[at:])
    return root, nodes


def _densities(nodes: list[_Node]) -> dict[int, float]:
    """Link-adjusted characters per tag of every node."""
    for node in reversed(nodes):
        own = sum(len(part.strip()) for part in node.parts if isinstance(part, str))
        node.chars += own
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    body = nodes[0]
    usual = body.link_chars / max(body.chars, 1)
    density = {}
    for node in nodes:
        c, t, lc, lt = node.chars, max(node.tags, 1), max(node.link_chars, 1), max(node.link_tags, 1)
        if c == 0:
            density[id(node)] = 0.0
            continue
        base = math.log(c / max(c - node.link_chars, 1) * node.link_chars + usual * c + math.e)
        density[id(node)] = c / t * max(0.0, math.log(max(c / lc * t / lt, 1.0) + 1) / math.log(base + 1))
    return density


def _prune(nodes: list[_Node]) -> None:
    """Skip all that lies in boilerplate, but no element that only looks like it and holds the page's text.

    That is one around the longest article or main element. Forms, and elements with a telling name, also
    stay if they hold most of the text outside links of the article around them, or of a page without one.
    """
    prose = lambda node: node.chars - node.link_chars
    holders = set()
    for tag in ("article", "main"):
        node = max((n for n in nodes if n.tag == tag), key=prose, default=None)
        while node:
            holders.add(id(node))
            node = node.parent
    whole = {id(nodes[0]): None if holders else nodes[0]}
    for node in nodes[1:]:
        around = whole[id(node.parent)]
        whole[id(node)] = node if node.tag in ("article", "main") else around
        if node.skip:
            by_tag = node.tag != "form" and (node.tag in BOILERPLATE or node.tag in PAGE_HEADS)
            most = not by_tag and around is not None and 2 * prose(node) > prose(around)
            node.skip = not (most or id(node) in holders)
        node.skip = node.skip or node.parent.skip


def _widen(core: _Node, density: dict[int, float]) -> _Node:
    """The body, left with the core and what is dense enough beside it and its ancestors."""
    path = [core]
    while path[-1].parent:
        path.append(path[-1].parent)
    least = min(density[id(node)] for node in path)
    for below, up in zip(path, path[1:]):
        runs: list[list[_Node | str]] = []
        inline = False
        for part in up.parts:
            was, inline = inline, isinstance(part, str) or part.tag in INLINE
            if was and inline:
                runs[-1].append(part)
            else:
                runs.append([part])
        kept, follows = [], False
        for run in reversed(runs):
            first = run[0]
            if isinstance(first, str) or first.tag in INLINE:
                size = sum(len(p.strip()) if isinstance(p, str) else p.chars - p.link_chars for p in run)
                if not size:
                    continue
                follows = size >= least
            elif first.chars:
                # A heading belongs to what follows it.
                follows = first is below or not first.skip and (density[id(first)] >= least or follows and first.tag in HEADINGS)
            if follows:
                kept.append(run)
        up.parts = [part for run in reversed(kept) for part in run]
    return path[-1]


def _blocks(top: _Node) -> Iterator[str]:
    """The text of each block below a node, in page order."""
    line: list[str] = []
    work: list[_Node | str | None] = [top]
    while work:
        part = work.pop()
        if isinstance(part, str):
            line.append(part)
            continue
        if part is None or part.tag not in INLINE:
            yield "".join(line)
            line.clear()
        if part is not None and not part.skip:
            if part.tag == "br":
                line.append(" ")
            if part.tag not in INLINE:
                work.append(None)
            work.extend(reversed(part.parts))
    yield "".join(line)


def main_text(page: str | None) -> str:
    """The main text of one page: blocks in page order, one a line."""
    if not page:
        return ""
    root, nodes = _read(page)
    density = _densities(nodes)
    _prune(nodes)
    kept = [node for node in nodes if not node.skip and node.chars]
    if not kept:
        return ""
    score = lambda node: sum(density[id(child)] for child in node.children if not child.skip) or density[id(node)]
    core = max(kept, key=score)
    while core.parent and (density[id(core.parent)] >= density[id(root)] and core.parent is not root or core.tag in INLINE):
        core = core.parent
    # An article is one text, however its parts compare.
    above = core
    while above.parent:
        above = above.parent
        if above.tag in ("article", "main"):
            core = above
    if core.tag not in ("article", "main"):
        core = _widen(core, density)
    lines = (" ".join(html.unescape(block).split()) for block in _blocks(core))
    return "\n".join(line for line in lines if line)


def extract_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page.

    A null or empty page, or one that is all boilerplate, has an empty text. Broken markup is read as far as
    it goes: missing end tags end with their parents, stray ones are ignored. Repeated rows each have their
    result; other columns are ignored; an empty table gives an empty result.
    """
    schema = T.StructType([pages.schema["page_id"], pages.schema["url"], T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                own = batch.slice(start, 500)
                texts = [main_text(value.as_py()) for value in own.column(2)]
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), own.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=schema.names
                )

    return pages.select("page_id", "url", html_col).mapInArrow(run, schema)
