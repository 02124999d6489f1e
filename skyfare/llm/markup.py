"""Text lines of an HTML page, each with the part of the page it stands in.

Menus, forms, footers and the like are known by their element's name, or by a class, id or
role that is a whole name for such a part: ``site-footer`` is one, ``share-price`` isn't.
Reader comments stay comments whatever elements they are written in. Another marked part
that holds most of the page's text, and every article there is, is the page's layout, not
something beside the text, and counts as unmarked. Reading takes time linear in the page,
also with unclosed tags.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from enum import IntEnum
from typing import NamedTuple

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[|<![^<>]*>|<\?[^<>]*>"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>""", re.S)
#: Elements whose content isn't text of the page.
RAW = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template", "textarea", "iframe", "svg", "title")}
MAIN = frozenset(("article", "main"))
FURNITURE = frozenset(("nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
BLOCKS = MAIN | FURNITURE | HEADINGS | frozenset((
    "address", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure",
    "head", "hr", "html", "li", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"))
VOID = frozenset(("br", "hr", "img", "input", "link", "meta", "source", "wbr", "area", "base", "col", "embed", "track"))
#: Elements that end where the next of their kind begins.
UNCLOSED = frozenset(("p", "li", "dt", "dd", "tr", "td", "th"))

NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
COMMENTS = frozenset(("comment", "comments", "discussion", "replies", "respond"))
#: Words that name parts beside the text.
BESIDE = frozenset((
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "complementary",
    "contentinfo", "cookie", "cookies", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "notices",
    "popup", "promo", "promotion", "related", "search", "share", "sharing", "sidebar", "sponsor", "sponsored", "subscribe"))
#: Words that may stand beside those in one name without changing what it names.
PLAIN = frozenset((
    "area", "articles", "bar", "block", "bottom", "box", "buttons", "consent", "container", "form", "global", "inner", "item", "left",
    "links", "list", "main", "page", "post", "posts", "primary", "right", "secondary", "section", "site", "slot", "social", "thread",
    "top", "unit", "widget", "wrap", "wrapper"))


class Part(IntEnum):
    OTHER, MAIN, FURNITURE = range(3)


class Line(NamedTuple):
    text: str
    part: Part


class Section:
    """The page, or an element that is marked as its article or as something beside it."""

    #: ``name`` is empty for what may also be the page's layout.
    def __init__(self, outer: Section | None, name: str, comments: bool = False):
        self.outer, self.name, self.comments = outer, name, comments
        self.size, self.articles, self.part = 0, 0, Part.OTHER


def marks(name: str, attributes: str) -> str:
    """``comments``, ``beside`` or nothing, by the class, id and role of an element."""
    found = ""
    for kind, *values in NAMES.findall(attributes) if "=" in attributes else ():
        if name in HEADINGS and kind.lower() == "id":  # made from the heading's words
            continue
        for each in "".join(values).lower().split():
            words = set(re.split(r"[-_]+", each))
            if words & COMMENTS and words <= COMMENTS | PLAIN:
                return "comments"
            if words & BESIDE and words <= BESIDE | PLAIN:
                found = "beside"
    return found


def _section(outer: Section, name: str, attributes: str) -> Section | None:
    """The section that an element opens, if it opens one."""
    mark = "" if name in ("html", "body") else marks(name, attributes)
    if mark:
        return Section(outer, "" if name in BLOCKS else name, mark == "comments")
    if name in MAIN:
        return Section(outer, name)
    if name in FURNITURE and not (name == "header" and outer.name == "article"):  # that one holds the article's title
        return Section(outer, "" if name == "form" else name)
    return None


def _decide(sections: list[Section]) -> None:
    """Set every section's part of the page; outer sections come first."""
    page = sections[0]
    for section in reversed(sections[1:]):
        if not section.comments:
            section.outer.size += section.size
            section.outer.articles += section.articles + (section.name in MAIN)
    for section in sections[1:]:
        layout = 2 * section.size > page.size and section.articles == section.outer.articles and (section.articles or not section.name)
        if section.outer.part == Part.FURNITURE or section.comments:
            section.part = Part.FURNITURE
        elif section.name in MAIN:
            section.part = Part.MAIN
        else:
            section.part = section.outer.part if layout else Part.FURNITURE


def lines_of(page: str) -> list[Line]:
    """Every block of text in page order, references decoded and white space made single.

    What a block holds of marked inline elements follows it as a line of its own.
    """
    sections = [Section(None, "page")]
    blocks: list[list[tuple[Section, str]]] = [[]]
    opened: list[tuple[str, Section]] = [("", sections[0])]
    count: Counter[str] = Counter()
    marked_inline: set[str] = set()
    at = 0

    def add(text: str) -> None:
        if text:
            blocks[-1].append((opened[-1][1], text))
            opened[-1][1].size += len(text)

    def close(name: str) -> None:
        while count[name]:
            last = opened.pop()[0]
            count[last] -= 1
            if last == name:
                break

    while token := TOKEN.search(page, at):
        add(page[at : token.start()])
        at, name = token.end(), (token[2] or "").lower()
        if name in RAW and not token[1]:
            if not (name == "svg" and token[3].endswith("/")):
                end = RAW[name].search(page, at)
                at = end.end() if end else len(page)
        elif name == "br":
            add(" ")
        elif name:
            block = name in BLOCKS
            if block and blocks[-1]:
                blocks.append([])
            if token[1]:
                close(name)
            elif name not in VOID:
                if block and opened[-1][0] == "p" or name in UNCLOSED and opened[-1][0] == name:
                    close(opened[-1][0])
                section = _section(opened[-1][1], name, token[3])
                if section:
                    sections.append(section)
                    if not block:
                        marked_inline.add(name)
                if block or name in marked_inline:
                    opened.append((name, section or opened[-1][1]))
                    count[name] += 1
    add(page[at:])
    _decide(sections)

    found = []
    for block in blocks:
        kept = [(section.part, text) for section, text in block if section.part != Part.FURNITURE]
        beside = [text for section, text in block if section.part == Part.FURNITURE]
        for part, texts in ((max((p for p, _ in kept), default=Part.OTHER), [t for _, t in kept]), (Part.FURNITURE, beside)):
            text = " ".join(html.unescape("".join(texts)).split())
            if text:
                found.append(Line(text, part))
    return found
