"""The block elements of a web page with the numbers that tell article text from the rest."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^>]*\Z""", re.DOTALL)
_NAMES = re.compile(r"""(?:class|id|role|aria-label|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose content is never text of the page.
HIDDEN = {"script", "style", "noscript", "template", "title", "svg", "iframe", "object", "canvas", "select", "textarea", "button", "math"}
#: Those that hold no tags: without their end tag they last to the end of the page.
RAW = {"script", "style", "title", "textarea"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
#: Elements that end when another of the list opens inside the same parent.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
TAG_GROUPS = (
    {"html", "body"}, {"article", "main"}, {"nav", "menu"}, {"header"}, {"footer"}, {"aside"}, {"form", "fieldset"}, {"p"},
    {"h1", "h2", "h3", "h4", "h5", "h6"}, {"ul", "ol", "dl"}, {"li", "dt", "dd"}, {"table", "tbody", "thead", "tr", "td", "th"},
    {"blockquote", "pre"}, {"figure", "figcaption"}, {"div", "section"},
)
#: Words in class, id and role names, by what they usually name.
NAME_GROUPS = (
    "article post entry content story main body text prose blog news page",
    "nav menu navbar navigation breadcrumb breadcrumbs pagination pager tabs toc skip",
    "header masthead topbar banner logo branding hero",
    "footer foot copyright legal colophon bottom",
    "sidebar aside widget related recommended recommendations popular trending more side rail tags archive",
    "ad ads advert adverts advertisement sponsor sponsored promo promotion adsense dfp outbrain taboola",
    "cookie cookies consent notice alert gdpr modal popup overlay toast warning announcement privacy",
    "comment comments reply replies respond discussion disqus reactions commentlist feedback reviews",
    "form search login signup subscribe newsletter register email contact",
    "share social sharing follow meta byline author date tools buttons print",
)
_GROUP_OF = {word: i for i, words in enumerate(NAME_GROUPS) for word in words.split()}
FEATURES = (
    ["depth", "sibling", "siblings", "place", "children", "log_chars", "own_chars", "density", "links", "stops", "blocks", "block_chars", "inputs", "share"]
    + [f"tag_{i}" for i in range(len(TAG_GROUPS))]
    + [f"name_{i}" for i in range(len(NAME_GROUPS))]
    + [f"above_{i}" for i in range(len(NAME_GROUPS))]
    + ["above_tag", "sibling_chars"]
)


@dataclass
class Page:
    """Block elements in page order; every text block belongs to one of them."""

    parents: list[int] = field(default_factory=lambda: [-1])
    tags: list[str] = field(default_factory=lambda: ["html"])
    names: list[str] = field(default_factory=lambda: [""])
    blocks: list[tuple[int, str]] = field(default_factory=list)
    links: list[int] = field(default_factory=lambda: [0])
    inputs: list[int] = field(default_factory=lambda: [0])


def parse_page(source: str) -> Page:
    """Read a page as browsers do, as far as its text needs it; missing and stray end tags do no harm."""
    page, stack, held, end, linked, ends = Page(), [(0, "html")], [], 0, False, None
    opened = Counter()

    def close_block() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            page.blocks.append((stack[-1][0], text))

    while tag := _TAG.search(source, end):
        if tag.start() > end:
            held.append(source[end : tag.start()])
            if linked:
                page.links[stack[-1][0]] += tag.start() - end
        end = tag.end()
        if tag[2] is None:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if name == "a":
            linked = not closing
        elif name in VOID:
            held.append(" ")
            page.inputs[stack[-1][0]] += name == "input"
        elif name in HIDDEN:
            page.inputs[stack[-1][0]] += name in ("button", "select", "textarea") and not closing
            if not closing and not tag[3].endswith("/"):
                if name in RAW:
                    end = _raw_end(source, name, end)
                else:
                    ends = _hidden_ends(source) if ends is None else ends
                    end = ends.get(end, end)
        elif name not in INLINE:
            close_block()
            linked = False
            if closing:
                inner = None
                while opened[name] and inner != name:
                    _, inner = stack.pop()
                    opened[inner] -= 1
                continue
            if name in ("html", "body") and len(stack) == 1:
                continue
            while stack[-1][1] == "p" or stack[-1][1] in CLOSES.get(name, ()):
                opened[stack.pop()[1]] -= 1
            page.parents.append(stack[-1][0])
            page.tags.append(name)
            page.names.append(" ".join(x for m in _NAMES.findall(tag[3]) for x in m))
            page.links.append(0)
            page.inputs.append(0)
            stack.append((len(page.tags) - 1, name))
            opened[name] += 1
    held.append(source[end:])
    close_block()
    return page


def _raw_end(source: str, name: str, start: int) -> int:
    over = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(source, start)
    return over.end() if over else len(source)


def _hidden_ends(source: str) -> dict[int, int]:
    """Where hidden elements end, by the end of their start tag; without those whose end tag is missing in the block around them."""
    ends, opened, count, end = {}, [], Counter(), 0

    def close() -> tuple[str, int]:
        count[opened[-1][0]] -= 1
        return opened.pop()

    while tag := _TAG.search(source, end):
        end = tag.end()
        name = (tag[2] or "b").lower()
        if name in INLINE or name in VOID:
            continue
        if tag[1]:
            while count[name]:
                inner, start = close()
                if inner == name:
                    ends[start] = end
                    break
        elif name not in HIDDEN:
            while opened and (opened[-1][0] == "p" or opened[-1][0] in CLOSES.get(name, ())):
                close()
            opened.append((name, end))
            count[name] += 1
        elif not tag[3].endswith("/"):
            if name in RAW:
                end = _raw_end(source, name, end)
            else:
                opened.append((name, end))
                count[name] += 1
    return ends


def features(page: Page) -> np.ndarray:
    """One row per element of a page, with the columns of FEATURES."""
    count = len(page.tags)
    parents = np.maximum(page.parents, 0)
    own, stops, blocks = np.zeros(count), np.zeros(count), np.zeros(count)
    for element, text in page.blocks:
        own[element] += len(text)
        stops[element] += text.count(".") + text.count(",")
        blocks[element] += 1
    chars, links, inputs, elements = own.copy(), np.array(page.links, float), np.array(page.inputs, float), np.ones(count)
    depth, sibling, children = [0] * count, [0] * count, [0] * count
    for i in range(1, count):
        above = page.parents[i]
        depth[i], sibling[i] = depth[above] + 1, children[above]
        children[above] += 1
    totals = np.stack([chars, stops, blocks, links, inputs, elements]).T.copy()
    for i in range(count - 1, 0, -1):
        totals[page.parents[i]] += totals[i]
    chars, stops, blocks, links, inputs, elements = totals.T
    children = np.array(children)
    words = np.zeros((count, len(NAME_GROUPS)))
    for i, names in enumerate(page.names):
        if names:
            for word in _PARTS.findall(names):
                group = _GROUP_OF.get(word.lower())
                if group is not None:
                    words[i, group] = 1
    kinds = np.array([_TAG_GROUP.get(tag, -1) for tag in page.tags])
    some = np.maximum(chars, 1)
    columns = [
        depth, sibling, children[parents], np.arange(count) / count, children, np.log1p(chars), np.log1p(own), chars / elements,
        np.minimum(links / some, 1), stops / some, blocks, chars / np.maximum(blocks, 1), inputs, chars / max(chars[0], 1),
        *(kinds == i for i in range(len(TAG_GROUPS))), *words.T, *words[parents].T, kinds[parents], np.log1p(chars[parents] - chars),
    ]
    return np.stack([np.asarray(c, np.float32) for c in columns], axis=1)


_TAG_GROUP = {tag: i for i, tags in enumerate(TAG_GROUPS) for tag in tags}
