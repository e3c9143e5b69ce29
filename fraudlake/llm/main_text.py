"""Main text of web pages by scoring the document tree.

Each paragraph earns points for its length and its commas and passes them to its
ancestors, less with every level; the share of text inside links takes points
away.  The best container leads to the article, main or content element around it,
which is kept whole, however short some of its sections are, together with those
siblings of it, and of its ancestors, that read like more of the same article.
Parts whose element or class says that they are menus, adverts, notices, forms or
comments never take part.
"""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from fraudlake.llm.common import prepare, texts_of

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>"""
                 r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text without markup; none of it is prose.
RAW = set("script style noscript template textarea select iframe object svg title annotation annotation-xml".split())
DROPPED = set("nav footer aside form button dialog menu head".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s "
             "samp small span strike strong sub sup time tt u var wbr input "
             "math semantics mrow mi mn mo ms mtext mfrac msqrt mroot msub msup msubsup munder mover munderover".split())
#: Words that mark what surrounds an article, where they decide on a class, id or role.
BOILERPLATE = set("ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie "
                  "cookies footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager "
                  "pagination popup promo promotion related share sharing sidebar signup social sponsor sponsored "
                  "subscribe toolbar widget widgets alert".split())
COMMENTS = set("comment comments commentlist disqus replies respond".split())
ARTICLE_WORDS = set("article articlebody body content entry main post story text".split())
#: Parts of a name that only say where or how something is shown; the last other part decides.
PLACING = set("area bar block bottom box button buttons container footer header inner item left link links list outer "
              "right section slot top unit wrap wrapper".split()) - BOILERPLATE
#: What a form holds if it is wrapped around a whole page.
PAGE_PART = re.compile(r"<(?:article|main|h1)\b", re.I)
FORM_END = re.compile(r"</form\b", re.I)
ENDS_ITSELF = {"li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}, "dt": {"dt", "dd"},
               "dd": {"dt", "dd"}, "option": {"option"}}


class Node:
    __slots__ = ("tag", "parent", "score", "chars", "link_chars", "dropped", "bonus")

    def __init__(self, tag: str, parent: Node | None, dropped: bool = False, bonus: float = 0):
        self.tag, self.parent, self.dropped, self.bonus = tag, parent, dropped, bonus
        self.score = self.chars = self.link_chars = 0


def _deciding_words(attributes: str) -> set[str]:
    """The word that counts of each class, id and role: ``menu`` of ``main-menu``, ``work`` of ``related-work``."""
    words = set()
    for m in NAMES.finditer(attributes):
        for name in (m[1] or m[2] or m[3] or "").lower().split():
            parts = [w for w in re.split(r"[^a-z]+", name) if w]
            words.update([w for w in parts if w not in PLACING][-1:] or parts[-1:])
    return words


def _role(tag: str, attributes: str, inside_article: bool) -> tuple[bool, float]:
    """(whether an element surrounds the article, points that it starts with)."""
    if tag in DROPPED or tag == "header" and not inside_article:
        return True, 0
    words = _deciding_words(attributes)
    if tag not in ("html", "body", "article", "main"):
        if words & COMMENTS or words & BOILERPLATE and not words & ARTICLE_WORDS:
            return True, 0
    elif words & COMMENTS and tag == "article":
        return True, 0
    return False, 25 * (tag in ("article", "main")) + 10 * bool(tag == "div" and words & ARTICLE_WORDS)


def blocks_of(page: str) -> tuple[list[tuple[Node, str]], list[Node]]:
    """The page's blocks of text in order, each with its element, and all elements."""
    root = Node("", None)
    nodes, stack, blocks, run, links = [root], [root], [], [], 0
    # for each open element the place of the innermost one that is no part of a line; open elements by tag
    outer_block, is_open = [0], Counter()
    at, last_end = 0, page.rfind(">")
    form_ends, page_parts = [[m.start() for m in p.finditer(page)] for p in (FORM_END, PAGE_PART)] \
        if FORM_END.search(page) else ([], [])

    def wraps_page(start: int) -> bool:
        """Whether the form that begins here holds the page's article."""
        end = bisect(form_ends, start)
        part = bisect(page_parts, start)
        return part < len(page_parts) and (end == len(form_ends) or page_parts[part] < form_ends[end])

    def text(chunk: str) -> None:
        nonlocal links
        if chunk and not stack[-1].dropped:
            chunk = html.unescape(chunk)
            run.append(chunk)
            if any(n.tag == "a" for n in stack[-4:]):
                links += len(chunk)

    def end_block() -> None:
        nonlocal links
        if run:
            if whole := " ".join("".join(run).split()):
                owner = stack[outer_block[-1]]
                blocks.append((owner, whole))
                owner.chars += len(whole)
                owner.link_chars += min(links, len(whole))
            run.clear()
        links = 0

    def pop_to(depth: int) -> None:
        is_open.subtract(n.tag for n in stack[depth:])
        del stack[depth:], outer_block[depth:]

    # a tag needs an end, so none is sought after the last one
    while at <= last_end and (m := TAG.search(page, at)):
        text(page[at:m.start()])
        at = m.end()
        tag = (m[2] or m[5] or "").lower()
        if not tag:
            continue
        closing, attributes = m[1] or m[4], m[3] or m[6] or ""
        if tag in RAW:
            if not closing and not attributes.endswith("/"):
                end = re.compile(f"</{re.escape(tag)}\\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag == "br":
            text(" ")
            continue
        if tag not in INLINE:
            end_block()
        if closing:
            if is_open[tag]:
                pop_to(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
            continue
        if tag not in INLINE:
            ends = ENDS_ITSELF.get(tag, ())
            while stack[outer_block[-1]].tag in ends or stack[outer_block[-1]].tag == "p":
                pop_to(outer_block[-1])  # end tags that may be left out
        if tag in VOID or attributes.endswith("/") and tag in INLINE:
            continue
        outer = stack[-1]
        dropped, bonus = (True, 0) if outer.dropped else (False, 0) if tag in INLINE and not attributes else \
            (False, 0) if tag == "form" and wraps_page(at) else _role(tag, attributes, is_open["article"] > 0)
        node = Node(tag, outer, dropped, bonus)
        nodes.append(node)
        outer_block.append(outer_block[-1] if tag in INLINE else len(stack))
        stack.append(node)
        is_open[tag] += 1
    text(re.split(r"<!--|<!\[CDATA\[", page[at:], maxsplit=1)[0])
    end_block()
    return blocks, nodes


def _article_around(best: Node) -> Node:
    """The outermost article that holds ``best``, else main, else content element, else ``best`` itself."""
    around, node = [], best
    while node is not None:
        around.append(node)
        node = node.parent
    for fits in (lambda n: n.tag == "article", lambda n: n.tag == "main", lambda n: n.bonus):
        if found := [n for n in around if fits(n)]:
            return found[-1]
    return best


def main_text(page: str) -> str:
    """The article's blocks, joined by an empty line; empty if the page has no text of its own."""
    blocks, nodes = blocks_of(page)
    if not blocks:
        return ""
    for node, text in blocks:
        if node.tag[:1] == "h" and node.tag[1:].isdigit():
            continue
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        share, up = 1.0, node if node.tag not in ("p", "pre", "li", "blockquote", "td") else node.parent
        while up is not None and share > 0.05:
            up.score += points * share
            share, up = share / 2, up.parent
    for node in reversed(nodes):  # elements come after their parents
        if node.parent is not None:
            node.parent.chars += node.chars
            node.parent.link_chars += node.link_chars
    value = {id(n): (n.score + n.bonus * (n.chars > 0)) * (1 - n.link_chars / n.chars) if n.chars else 0 for n in nodes}
    best = max(nodes, key=lambda n: value[id(n)])
    children: dict[int, list[Node]] = {}
    for node in nodes[1:]:
        children.setdefault(id(node.parent), []).append(node)
    least = 0.2 * value[id(best)]
    best = node = _article_around(best)
    kept = {id(best)}
    while node.parent is not None:
        for sibling in children[id(node.parent)]:
            if sibling is node:  # else a wrapper would bring in all that it holds
                continue
            few_links = sibling.chars and sibling.link_chars < 0.25 * sibling.chars
            prose = sibling.tag == "p" and sibling.chars > 80 or node is best and sibling.tag in ("h1", "h2", "h3")
            if value[id(sibling)] >= least > 0 or few_links and prose:
                kept.add(id(sibling))
        node = node.parent
    for node in nodes[1:]:
        if id(node.parent) in kept:
            kept.add(id(node))
    return "\n\n".join(text for node, text in blocks if id(node) in kept or best.parent is None)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages`` (page_id, url, html).

    A page without text, an empty or null one among them, gives an empty text.
    """
    prepare(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p) for p in texts_of(batch, "html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "cast(html as string) html") \
        .mapInArrow(run, "page_id long, url string, text string, n_chars long")
