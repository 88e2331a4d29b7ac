"""The main text of web pages, found by scoring the element tree.

Paragraphs pass points for their length and their commas to the elements they
stand in, less the further up.  Points are discounted by the share of link
text.  The article is the best-scoring element, or the article or main element
around it, with those of its siblings that score like it and the paragraphs,
headings and short sections beside it; menus, adverts, forms and the like
never count.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is not text, ends with their own end tag and holds no tags.
_RAW = ("script", "style", "noscript", "template", "textarea", "iframe", "title", "svg", "math", "object", "select")
# Elements that are never part of an article.
_ASIDE = {"nav", "header", "footer", "aside", "form", "button", "menu", "dialog", "head", "label", "input", "option"}
_ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "menu", "menubar", "dialog", "alert", "form"}
# Words of class names and ids that say a block is no part of an article, and words that say nothing either way.
_ASIDE_WORDS = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|"
    r"nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|masthead|comments?|disqus|replies|related|recommended|share|"
    r"sharing|social|widget|pagination|pager|toolbar|login|signup", re.I)
_PLAIN_WORDS = re.compile(
    r"\d*x?\d*|site|page|main|article|post|posts|stories|articles|user|reader|primary|secondary|top|bottom|left|right|inner|outer|"
    r"box|bar|block|area|section|container|wrapper|wrap|content|list|item|items|links?|buttons?|icons?|form|slot|unit|media|js|global", re.I)
_PARTS = re.compile(r"[_-]+")
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q",
           "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "img", "wbr"}
# Elements that end when one of their kind (or of the others named) begins.
_ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
# Elements that hold running text.
_TEXT = {"p", "pre", "blockquote", "li", "dt", "dd", "td", "th", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6"}
# The share of link text from which a block beside the article is a menu.
_LINKED = 0.25
_TOKEN, _PLAIN_TOKEN = (re.compile(
    r"<!--.*?(?:-->|$)|<(" + "|".join(_RAW) + r")\b[^>]*>.*?(?:</\1\s*>|$)|<[!?][^>]*>|"
    r"<(/?)([a-zA-Z][^\s/>]*)(" + attributes + ")>", re.S | re.I)
    for attributes in (r"(?:=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|[^>])*+", r"[^>]*+"))
_BEGIN = re.compile(r"<(/?[a-zA-Z]|[!?])")
_NAMES = re.compile(r"(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
_BLANK = re.compile(r"\s+")


class _Element:
    __slots__ = ("tag", "parent", "block", "aside", "link", "article", "doubtful", "points", "chars", "link_chars", "kept", "beside")

    def __init__(self, tag: str, parent: _Element | None, attributes: str = ""):
        self.tag, self.parent = tag, parent
        self.block: _Element = parent.block if parent and tag in _INLINE else self  # the innermost block element
        self.article = tag in ("article", "main") or bool(parent and parent.article)
        named = _named(tag, attributes)
        # Inside an article and on running text, a name that may mean something else is judged by the share of links.
        self.doubtful = named == 1 and (self.article or tag in _TEXT)
        self.aside = named == 2 or named == 1 and not self.doubtful or bool(parent and parent.aside)
        self.link = tag == "a" or bool(parent and parent.link)
        self.points = self.chars = self.link_chars = 0.0
        self.kept, self.beside = False, None


def _named(tag: str, attributes: str) -> int:
    """2 for an element that is never part of an article, 1 for one that may be none by its name, else 0."""
    if tag in _ASIDE:
        return 2
    found = 0
    if attributes and tag not in ("html", "body", "article", "main"):
        for name, *values in _NAMES.findall(attributes):
            name, value = name.lower(), "".join(values)
            if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in _ASIDE_ROLES:
                return 2
            if name in ("class", "id"):
                for word in value.split():
                    parts = _PARTS.split(word)
                    if any(map(_ASIDE_WORDS.fullmatch, parts)):
                        if all(_ASIDE_WORDS.fullmatch(p) or _PLAIN_WORDS.fullmatch(p) for p in parts):
                            return 2
                        found = 1
    return found


def _ink(text: str) -> int:
    return len(text) - text.count(" ")


def main_text(html: str | None) -> str:
    """The article of one page: blocks in page order, joined by one space.

    Empty for pages that are null or hold nothing but links.  A tag that never
    ends is dropped with what follows it, but a page in which none ends is plain
    text.  Takes time in step with the length of the page, however its tags are
    nested or left open.
    """
    root = here = _Element("", None)
    elements = [root]  # parents come before their children
    open_: Counter = Counter()
    blocks: list[tuple[_Element, str]] = []  # the innermost block element and its text
    text: list[str] = []
    linked: list[str] = []

    def finish() -> None:
        if text:
            whole = _BLANK.sub(" ", unescape("".join(text))).strip()
            if whole:
                blocks.append((here.block, whole))
                here.block.chars += _ink(whole)
                here.block.link_chars += _ink(_BLANK.sub(" ", unescape("".join(linked))))
            text.clear()
            linked.clear()

    def say(data: str) -> None:
        if data and not here.aside:
            text.append(data)
            if here.link:
                linked.append(data)

    def leave(element: _Element) -> None:
        nonlocal here
        while here is not element.parent:
            open_[here.tag] -= 1
            here = here.parent

    html, at, token = html or "", 0, _TOKEN
    last = html.rfind(">") + 1
    if last and (unfinished := _BEGIN.search(html, last)):
        html = html[:unfinished.start()]
    while last and (begin := _BEGIN.search(html, at)):
        say(html[at:begin.start()])
        m = token.match(html, begin.start())
        if not m:  # a quote that never ends: quotes mean nothing from here on
            token = _PLAIN_TOKEN
            m = token.match(html, begin.start())
        if not m:
            say(html[begin.start():begin.end()])
            at = begin.end()
            continue
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            finish()
        if m[2]:
            if open_[tag] > 0:
                element = here
                while element.tag != tag:
                    element = element.parent
                leave(element)
        elif tag not in _VOID and not m[4].endswith("/"):
            if tag in _ENDS or tag not in _INLINE:
                # A block ends an open paragraph; list items and cells end their like.
                if here.block.tag in _ENDS.get(tag, set()) | {"p"}:
                    leave(here.block)
            here = _Element(tag, here, m[4])
            elements.append(here)
            open_[tag] += 1
    say(html[at:])
    finish()
    return _article(elements, blocks)


def _around(element: _Element, tag: str) -> _Element | None:
    """The outermost ``tag`` element that is or holds ``element``."""
    found, e = None, element
    while e:
        found, e = e if e.tag == tag else found, e.parent
    return found


def _article(elements: list[_Element], blocks: list[tuple[_Element, str]]) -> str:
    scored: dict[int, _Element] = {}
    own = {id(e): (e.chars, e.link_chars) for e, _ in blocks}  # of each block element alone
    for e in reversed(elements):
        if e.parent:
            e.parent.chars += e.chars
            e.parent.link_chars += e.link_chars
    for element, text in blocks:
        points, share = 1 + text.count(",") + min(len(text) / 100, 3), 1.0
        up = element.parent if element.tag in _TEXT and element.parent else element
        while up and share > 0.1:
            scored[id(up)] = up
            up.points += points * share
            up, share = up.parent, share / 2
    if not scored:
        return ""

    def score(e: _Element) -> float:
        bonus = 25 if e.tag in ("article", "main") else 0
        return (e.points + bonus) * (1 - min(1.0, e.link_chars / max(e.chars, 1)))

    root, best = elements[0], max(scored.values(), key=score)
    if score(best) <= 0 and not best.article:
        return ""
    best = _around(best, "article") or _around(best, "main") or best
    least = max(10.0, score(best) / 5)
    best.kept = True
    for e in scored.values():
        e.kept |= e.parent is best.parent and e is not root and score(e) >= least

    # The elements around the best one, as far as the text beside it may belong to it.
    end, e, around, nearest = _around(best, "main"), best, set(), None
    while e.parent and e is not end and e.tag != "body" and (end or best.tag != "article"):
        if nearest is None and e.parent.chars > e.chars:
            nearest = e.parent
        e = e.parent
        around.add(id(e))
    for e in elements:
        if e.parent:
            e.kept |= e.parent.kept
            e.doubtful = e.doubtful and e.link_chars >= _LINKED * e.chars or e.parent.doubtful
        # What holds this element and stands next to or in the elements around the best one.
        e.beside = e if id(e) in around or e.parent and id(e.parent) in around else e.parent and e.parent.beside
    sizes: dict[int, list[float]] = {}  # characters and link characters of what stands beside the best element
    for e, _ in blocks:
        size = sizes.setdefault(id(e.beside), [0.0, 0.0])
        for i, n in enumerate(own.pop(id(e), (0.0, 0.0))):
            size[i] += n

    def inside(e: _Element) -> bool:
        if e.kept or e.doubtful:
            return not e.doubtful
        top = e.beside
        if top is None or sizes[id(top)][1] >= _LINKED * sizes[id(top)][0]:
            return False
        # Sections count only next to the best element, paragraphs and headings also further out.
        return top.tag in _TEXT or (top is nearest or top.parent is nearest and e.tag in _TEXT) and best.tag not in ("article", "main")

    return " ".join(text for e, text in blocks if inside(e))


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with the main ``text`` of each; empty where there is none or the page is null."""

    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages_ in batches:
            yield pages_.map(main_text, na_action=None).astype(object)

    return pages.withColumn("text", F.pandas_udf(apply, "string")(html))
