"""The main text of web pages by minimum-cut labelling.

A page is cut into blocks of text at its block-level tags. A small classifier
gives every block a cost for being called main text and one for being called
boilerplate, from the elements it is in, their class and id names, its links and
its length. These costs are the capacities between the block and two terminals.
Neighbouring blocks, and blocks next to each other in one parent element, are
tied by smoothness edges. The minimum cut between the terminals is the labelling
with the least total cost.

Some pages put everything in a form, or in an element named after the sidebar
beside the article. Such a wrapper only counts as boilerplate when it does not
hold most of the page's text.

Scripts, styles, templates, forms' controls and comments in the markup are never
text. White space within a block becomes one space, and blocks are joined by one.
Null pages count as empty, and a page without main text gives an empty string.
"""

import html
import re
from collections import deque
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from fillflow.llm.tokens import map_texts

# Elements whose content is no markup, up to their end tag.
RAW = frozenset("script style textarea title iframe".split())
# Elements whose content is not text of the page.
HIDDEN = frozenset("template noscript select datalist optgroup option button svg math object canvas".split())
# Elements that never have content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that do not end a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rp rt s samp small span "
    "strike strong sub sup time tt u var".split()
)
BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog".split())
WRAPPER_TAGS = frozenset("form fieldset".split())
MAIN_TAGS = frozenset("article main".split())
# Words in class, id and role names.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion breadcrumb breadcrumbs aside "
    "footer cookie cookies consent notice gdpr popup modal overlay comment comments reply replies disqus discussion respond "
    "share sharing social related recommended newsletter subscribe signup login pagination pager legal copyright disclaimer "
    "complementary contentinfo alert hidden".split()
)
# Such names are also given to elements around the article.
WRAPPER_NAMES = frozenset("nav navbar navigation menu sidebar header masthead search toolbar widget".split())
MAIN_NAMES = frozenset("article content main post entry story body text maincontent".split())
# A name that starts so tells what the element has, lacks or is about, not what it is.
STATES = frozenset("no not has have with without is tag category type format status".split())
# A wrapper without an article or main element needs this much text to count as more than boilerplate.
LONG_TEXT = 250

# Costs: of an element's kind, of each link character's share, and of length; and the smoothness edges.
KIND, LINKS, LENGTH, BASE = 100, 60, 30, 10
NEXT, SIBLING = 6, 12

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>|<[!?/][^>]*>", re.S)
_ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    text: str
    linked: int
    kind: int
    parent: int
    wrapper: int


@dataclass
class _Element:
    """``kind`` is -1 in boilerplate, 2 in an article or main element, 1 in one named so, and 0 elsewhere."""

    tag: str
    kind: int
    number: int
    wrapper: int


def _names(attributes: dict[str, str], tag: str) -> set[str]:
    """The words in the element's names. An article counts by whole names only, as its names often list its topics."""
    words: set[str] = set()
    for name in " ".join(attributes.get(a, "") for a in ("class", "id", "role")).lower().split():
        parts = _WORD.findall(name)
        if parts and parts[0] not in STATES and (len(parts) == 1 or tag not in MAIN_TAGS):
            words.update(parts)
    return words


def _opened(tag: str, markup: str, outer: _Element, number: int) -> _Element:
    """The element that a start tag opens within ``outer``."""
    attributes = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(markup)} if markup else {}
    unseen = "hidden" in attributes or attributes.get("aria-hidden") == "true" or _UNSEEN.search(attributes.get("style", ""))
    names = _names(attributes, tag) if tag not in ("body", "html") else set()
    kind, wrapper = outer.kind, outer.wrapper
    if kind < 0 or unseen or tag in BOILERPLATE_TAGS | HIDDEN or names & BOILERPLATE_NAMES or tag == "header" and kind == 0:
        kind = -1
    elif tag in MAIN_TAGS:
        kind = 2
    elif tag in WRAPPER_TAGS or names & WRAPPER_NAMES:
        kind, wrapper = 0, number
    elif names & MAIN_NAMES:
        kind = max(kind, 1)
    return _Element(tag, kind, number, wrapper)


def _settle_wrappers(found: list[Block]) -> None:
    """Make blocks in wrappers boilerplate, but for the one wrapper that may hold most of the page's text."""
    texts, with_article = {0: 0}, set()
    for block in found:
        if block.kind >= 0:
            texts[block.wrapper] = texts.get(block.wrapper, 0) + len(block.text) - block.linked
        if block.kind == 2:
            with_article.add(block.wrapper)
    most = max((w for w in texts if w in with_article or texts[w] >= LONG_TEXT), key=texts.__getitem__, default=0)
    for block in found:
        if block.wrapper not in (0, most):
            block.kind = -1


def blocks(page: str) -> list[Block]:
    """The page's blocks of text in order."""
    found: list[Block] = []
    open_elements = [_Element("", 0, 0, 0)]
    parts: list[str] = []
    links = linked = elements = at = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            top = open_elements[-1]
            found.append(Block(text, min(linked, len(text)), top.kind, top.number, top.wrapper))
        parts.clear()
        linked = 0

    while at < len(page):
        match = _MARKUP.search(page, at)
        text = page[at : match.start() if match else len(page)]
        parts.append(text)
        linked += len(text) if links else 0
        if not match:
            break
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if match[1]:
            depth = next((k for k in range(len(open_elements) - 1, 0, -1) if open_elements[k].tag == tag), 0)
            if tag == "a":
                links = max(0, links - 1)
            if tag not in INLINE:
                close_block()
            if depth:
                del open_elements[depth:]
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in EMPTY or tag in ("svg", "math") and match[3].endswith("/"):
            parts.append(" ")
            continue
        if tag not in INLINE:
            close_block()
            links = 0
            # A new paragraph or list item ends the open one, as the end tags may be left out.
            if tag in ("p", "li") and any(e.tag == tag for e in open_elements[-3:]):
                while open_elements[-1].tag != tag and open_elements[-1].tag in INLINE | {"p"}:
                    open_elements.pop()
                if open_elements[-1].tag == tag:
                    open_elements.pop()
        links += tag == "a"
        outer = open_elements[-1]
        element = _opened(tag, match[3], outer, elements + 1)
        if tag in INLINE and (element.kind, element.wrapper) == (outer.kind, outer.wrapper):
            element.number = outer.number
        else:
            if tag in INLINE:
                close_block()
            elements += 1
        open_elements.append(element)
    close_block()
    _settle_wrappers(found)
    return found


def costs(block: Block) -> tuple[int, int]:
    """What it costs to call the block boilerplate, and to call it main text."""
    main = BASE + KIND * (block.kind > 0) + min(LENGTH, len(block.text) // 8)
    boilerplate = BASE + KIND * 4 * (block.kind < 0) + LINKS * block.linked // len(block.text)
    return main, boilerplate


def minimum_cut(source: list[int], sink: list[int], ties: dict[tuple[int, int], int]) -> list[bool]:
    """Which nodes stay with the source in a minimum cut.

    ``source`` and ``sink`` hold each node's capacity from and to the terminals,
    and ``ties`` the capacity both ways between two nodes.
    """
    # Flow straight through a node leaves it with spare capacity at one terminal.
    spare = [a - b for a, b in zip(source, sink)]
    ways: list[dict[int, int]] = [{} for _ in spare]
    for (a, b), capacity in ties.items():
        ways[a][b] = ways[a].get(b, 0) + capacity
        ways[b][a] = ways[b].get(a, 0) + capacity
    while _push_shortest(spare, ways):
        pass
    kept = {k for k, s in enumerate(spare) if s > 0}
    queue = deque(kept)
    while queue:
        at = queue.popleft()
        new = [to for to, capacity in ways[at].items() if capacity and to not in kept]
        kept.update(new)
        queue.extend(new)
    return [k in kept for k in range(len(spare))]


def _push_shortest(spare: list[int], ways: list[dict[int, int]]) -> bool:
    """Fill all shortest paths from nodes with spare supply to nodes with spare demand; false if there are none."""
    far = {k: 0 for k, s in enumerate(spare) if s < 0}
    queue = deque(far)
    while queue:
        at = queue.popleft()
        for to in ways[at]:
            if to not in far and ways[to][at]:
                far[to] = far[at] + 1
                queue.append(to)
    starts = [k for k in far if spare[k] > 0]
    untried: dict[int, list[int]] = {}
    for start in starts:
        path = [start]
        while path and spare[start] > 0:
            at = path[-1]
            if spare[at] < 0:
                steps = list(zip(path, path[1:]))
                flow = min(spare[start], -spare[at], *(ways[a][b] for a, b in steps))
                spare[start] -= flow
                spare[at] += flow
                for a, b in steps:
                    ways[a][b] -= flow
                    ways[b][a] += flow
                path = [start]
                continue
            choices = untried.setdefault(at, list(ways[at]))
            while choices and not (ways[at][choices[-1]] and far.get(choices[-1]) == far[at] - 1):
                choices.pop()
            if choices:
                path.append(choices[-1])
            else:
                path.pop()
                if path:
                    untried[path[-1]].pop()
    return bool(starts)


def main_text(page: str) -> str:
    found = blocks(page)
    ties: dict[tuple[int, int], int] = {}
    last: dict[int, int] = {}
    for k, block in enumerate(found):
        if k:
            ties[k - 1, k] = NEXT
        if block.parent in last:
            pair = last[block.parent], k
            ties[pair] = ties.get(pair, 0) + SIBLING
        last[block.parent] = k
    main, boilerplate = zip(*map(costs, found)) if found else ((), ())
    kept = minimum_cut(list(main), list(boilerplate), ties)
    return " ".join(block.text for block, keep in zip(found, kept) if keep)


def extract(pages: DataFrame, keep: dict[str, Column]) -> DataFrame:
    """The columns ``keep`` names, ``text`` and ``n_chars`` of every page, from ``html``."""

    def start():
        def texts(pages: pa.Array) -> dict:
            found = [main_text(page or "") for page in pages.to_pylist()]
            return {"text": pa.array(found, pa.string()), "n_chars": pa.array(map(len, found), pa.int64())}

        return texts

    return map_texts(pages, "html", keep, start, "text string, n_chars long", slice_rows=256)
