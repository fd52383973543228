"""Main text of web pages by minimum-cut labelling of their blocks.

A page is read into blocks of text in page order. A linear classifier turns what
is known of a block (the elements around it, words in their class and id, share
of link text, length) into the cost of calling it content or boilerplate. These
costs are the capacities to the two terminals of a graph; edges between blocks
that are neighbours in the page or in the document tree make it costly to label
them differently. The minimum cut is the labelling with the least total cost.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator

from pyspark.sql import DataFrame

# Comments, elements that browsers read as plain characters up to their end tag, tags, and
# declarations. The first two also take an unclosed rest of the page, as browsers do, in one
# step, so reading stays linear. A name counts up to its end: <button-bar> is no button.
NAME_END = r"(?=[\s/>]|\Z)"
ATTRIBUTES = r"((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)"
MARKUP = re.compile(
    r"<!--(?:.*?-->|.*)"
    rf"|<(script|style|noscript|template|textarea|iframe|title){NAME_END}(?:.*?</\1\s*>|.*)"
    rf"|<(/?)([a-z][\w:-]*){ATTRIBUTES}>"
    rf"|<(?:svg|select|button){NAME_END}[^>]*\Z"
    r"|<[/!?a-z][^>]*>", re.I | re.S)
# What takes the unclosed rest of a page without any ">".
OPENING = re.compile(
    rf"<!--|<(?:script|style|noscript|template|textarea|iframe|title|svg|select|button){NAME_END}", re.I)
# Controls and drawings are skipped with their content, but only up to an end tag of their own.
SKIPPED = set("svg select button".split())
SKIPPED_TAG = re.compile(
    r"<!--(?:.*?-->|.*)"
    rf"|<(script|style|textarea){NAME_END}(?:[^>]*/>|.*?</\1\s*>|.*)"
    rf"|<(/?)(svg|select|button){NAME_END}(?:{ATTRIBUTES}>|[^>]*>)", re.I | re.S)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements within a line of text; all others begin a new block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
             "small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Opening one of these ends an open element of the same kind.
SELF_ENDING = set("p li dt dd tr td th option".split())

# The classifier: weights in favour of content. Of the elements around a block the innermost
# with a weight counts, unless one further out is surely boilerplate.
ELEMENT = {"article": 3.0, "main": 3.0, "nav": -6.0, "footer": -6.0, "aside": -6.0, "form": -6.0, "header": -4.0,
           "dialog": -6.0, "menu": -6.0, "head": -6.0}
BOILERPLATE_NAME = -6.0
CONTENT_NAME = 2.0
HEADER_IN_ARTICLE = 1.0
LINK_SHARE = -4.0
LONG_TEXT, SHORT_TEXT = 1.0, -0.4
START = 0.6
BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent "
    "notice disclaimer alert comment comments commentlist reply replies disqus respond sidebar menu nav navbar "
    "navigation footer masthead breadcrumb breadcrumbs related recommended share sharing social newsletter subscribe "
    "signup login popup modal overlay toolbar widget pagination pager copyright search complementary contentinfo "
    "skip".split())
CONTENT_NAMES = set("article content entry post story body text main".split())
# A name such as "with-sidebar" tells of a page's layout, not of the element.
LAYOUT_NAMES = set("with has no".split())

# Cost of parting two blocks: next to each other, and next siblings in the tree.
NEIGHBOURS, SIBLINGS = 0.3, 0.7


class Element:
    __slots__ = ("name", "weight", "named", "sure", "holds_article", "parent", "in_article", "in_main", "told")

    def __init__(self, name: str, attributes: str, parent: Element | None):
        self.name, self.parent, self.holds_article, self.named = name, parent, False, False
        self.weight = ELEMENT.get(name, 0.0)
        words = {w.lower() for found in ATTRIBUTE.findall(attributes) for w in NAME_PART.findall("".join(found))} \
            if attributes else set()
        if name not in ("html", "body") and words & BOILERPLATE_NAMES and not words & LAYOUT_NAMES:
            self.weight, self.named = BOILERPLATE_NAME, name not in ELEMENT
        elif words & CONTENT_NAMES and not self.weight:
            self.weight = CONTENT_NAME
        self.sure = self.weight <= BOILERPLATE_NAME
        within_article, within_main = (parent.in_article, parent.in_main) if parent else (False, False)
        self.in_article, self.in_main = within_article or name == "article", within_main or name == "main"
        self.told: tuple[float | None, float] | None = None
        if name in ("article", "main") and not self.sure:
            # Above an element that holds an article, all do.
            while parent and not parent.holds_article:
                parent.holds_article, parent = True, parent.parent
            if within_article:
                self.weight = 0.0
        if name == "header" and not self.sure and (within_article or within_main):
            self.weight = HEADER_IN_ARTICLE


def surroundings(element: Element | None) -> tuple[float | None, float]:
    """Weights of the innermost sure element around a place, if any, and of the innermost telling one.

    Asked once the page has been read. Answers are kept, so deep pages are climbed only once.
    """
    path = []
    while element and not element.told:
        path.append(element)
        element = element.parent
    told = element.told if element else (None, 0.0)
    for element in reversed(path):
        # A named wrapper around the whole article says nothing about the article itself.
        if element.weight and not (element.named and element.holds_article):
            told = (element.weight if element.sure else told[0], element.weight)
        element.told = told
    return told


def skipped_parts(page: str) -> dict[int, int]:
    """Start and end of each drawing or control that has an end tag of its own.

    Drawings may stand within each other; a control ends the one before it.
    """
    opened, ends = {name: [] for name in SKIPPED}, {}
    for found in SKIPPED_TAG.finditer(page):
        name = (found[3] or "").lower()
        if not name:
            continue
        if found[2]:
            if opened[name]:
                ends[opened[name].pop()] = found.end()
            continue
        if name != "svg":
            opened[name].clear()
        elif (found[4] or "").endswith("/"):
            continue
        opened[name].append(found.start())
    return ends


def left_open(found: re.Match) -> bool:
    """Whether a comment or plain-character element ended with the text searched, not with its own end."""
    text = found[0]
    if text.startswith("<!--"):
        return not text.endswith("-->") or len(text) < 7
    return bool(found[1]) and not re.search(rf"</{found[1]}\s*>\Z", text, re.I)


def text_blocks(page: str) -> list[tuple[str, int, Element | None]]:
    """(text, characters in links, innermost element) of each block with text, in page order."""
    blocks, pieces, in_link = [], [], 0
    inside: Element | None = None
    links, opened = 0, Counter()

    def flush() -> None:
        nonlocal pieces, links
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append((text, links, inside))
        pieces, links = [], 0

    def leave(name: str) -> None:
        nonlocal inside
        left = "" if opened[name] else name
        while left != name:
            left = inside.name
            opened[left] -= 1
            inside = inside.parent

    # No tag can end behind the last ">", so none is looked for there.
    end = page.rfind(">") + 1
    last, skipped = 0, skipped_parts(page[:end])
    while found := MARKUP.search(page, last, end):
        if found.start() > last:
            pieces.append(page[last:found.start()])
            if in_link:
                links += found.start() - last
        last = skipped.get(found.start(), found.end())
        if last == end and left_open(found):
            last = len(page)
            break
        name = (found[3] or "").lower()
        if not name or name in SKIPPED:
            continue
        if name in INLINE:
            if name == "a":
                in_link = 0 if found[2] else 1
            elif name == "br":
                pieces.append(" ")
            continue
        flush()
        in_link = 0
        if found[2]:
            leave(name)
        elif name not in VOID:
            if name in SELF_ENDING and inside and inside.name == name:
                leave(name)
            inside = Element(name, found[4], inside)
            opened[name] += 1
    rest = OPENING.search(page, last)
    if rest and in_link:
        links += rest.start() - last
    pieces.append(page[last:rest.start()] if rest else page[last:])
    flush()
    return blocks


def content_score(text: str, links: int, inside: Element | None) -> float:
    """The classifier's weight for content (positive) against boilerplate (negative)."""
    sure, nearest = surroundings(inside)
    place = nearest if sure is None else sure
    size = LONG_TEXT if len(text) >= 80 else SHORT_TEXT if len(text) < 25 else 0.0
    return START + place + size + LINK_SHARE * min(1.0, links / len(text))


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """True for the nodes on the content side of a minimum cut.

    A node whose own score outweighs all its edges keeps its label in every minimum cut; its
    edges then only add to its neighbours' scores. What is left after that is solved by
    augmenting shortest paths.
    """
    score, near = list(scores), [{} for _ in scores]
    for a, b, cost in edges:
        near[a][b] = near[a].get(b, 0.0) + cost
        near[b][a] = near[b].get(a, 0.0) + cost
    label: list[bool | None] = [None] * len(scores)
    waiting = deque(range(len(scores)))
    while waiting:
        a = waiting.popleft()
        if label[a] is None and abs(score[a]) > sum(near[a].values()):
            label[a] = score[a] > 0
            for b, cost in near[a].items():
                del near[b][a]
                score[b] += cost if label[a] else -cost
                waiting.append(b)
            near[a] = {}
    rest = [a for a, x in enumerate(label) if x is None]
    while True:
        # Breadth first from all nodes with capacity left from the content terminal.
        came: dict[int, int] = {a: a for a in rest if score[a] > 1e-9}
        queue, end = deque(came), None
        while queue and end is None:
            a = queue.popleft()
            for b, room in near[a].items():
                if room > 1e-9 and b not in came:
                    came[b] = a
                    if score[b] < -1e-9:
                        end = b
                        break
                    queue.append(b)
        if end is None:
            break
        path = [end]
        while came[path[-1]] != path[-1]:
            path.append(came[path[-1]])
        flow = min([score[path[-1]], -score[end], *(near[b][a] for a, b in zip(path, path[1:]))])
        score[path[-1]] -= flow
        score[end] += flow
        for a, b in zip(path, path[1:]):
            near[b][a] -= flow
            near[a][b] += flow
    for a in rest:
        label[a] = a in came
    return [bool(x) for x in label]


def main_text(page: str | None) -> str:
    """The article's blocks, one per line, character references decoded; "" without any."""
    blocks = text_blocks(page or "")
    edges, last = [], {}
    for i, (_, _, inside) in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEIGHBOURS))
        home = id(inside.parent) if inside else 0
        if home in last:
            edges.append((last[home], i, SIBLINGS))
        last[home] = i
    keep = minimum_cut([content_score(*block) for block in blocks], edges)
    return "\n".join(block[0] for block, kept in zip(blocks, keep) if kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text (never NULL) of every page of ``pages`` (page_id, url, html)."""
    def extracted(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for rows in batches:
            texts = pa.array([main_text(x.as_py()) for x in rows.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([rows.column("page_id"), rows.column("url"), texts],
                                             ["page_id", "url", "text"])

    source = pages.select(pages["page_id"].cast("long").alias("page_id"), "url", "html")
    return source.mapInArrow(extracted, "page_id long, url string, text string")
