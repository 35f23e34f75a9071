"""The blocks of text of a web page, and the elements that hold them."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']+))?""")
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is not markup, up to their end tag.
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes", "noscript"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements within a line of text; any other element starts a block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "meter", "nobr", "output", "picture", "progress", "q", "rp", "rt", "ruby", "s", "samp",
    "small", "source", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br", "td", "th",
}
# Elements that hold running text. In an article they are the article itself.
FLOW = {
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "blockquote", "pre", "figure",
    "figcaption", "table", "caption", "thead", "tbody", "tfoot", "tr", "td", "th", "hgroup", "header", "hr", "address",
}
# Start tags that end an open element of one of these names, unless an element of the second list lies between.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "option": ({"option"}, {"select"}),
}

# Elements, roles, and words of a class or id that name something beside the main text.
ASIDE = {"head", "nav", "footer", "aside", "form", "svg", "math", "select", "button", "dialog", "menu", "template",
         "object", "audio", "video", "canvas"}
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "alert", "form",
               "menu", "menubar"}
ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "masthead", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "pager", "pagination", "popup", "promo", "related", "respond", "share", "sharing",
    "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}


@dataclass
class Element:
    """One element with what it holds: the numbers of child elements, and its own blocks of text."""

    parent: int
    label: str
    children: list[int] = field(default_factory=list)
    texts: list[int] = field(default_factory=list)


def _beside(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Whether the markup itself says that an element is not part of the main text."""
    if tag in ("html", "body", "main"):
        return False
    if tag in ASIDE or tag == "header" and not in_article or "hidden" in attributes:
        return True
    if attributes.get("role", "").lower() in ASIDE_ROLES or "display:none" in attributes.get("style", "").replace(" ", "").lower():
        return True
    for part in (attributes.get("class", "") + " " + attributes.get("id", "")).split():
        names = [name.lower() for name in _NAME.findall(part)]
        # "has-sidebar" or "no-ads" says something about what surrounds the element
        if names and names[0] not in ("has", "with", "no", "without") and not ASIDE_WORDS.isdisjoint(names):
            return True
    return False


def page_tree(html: str) -> tuple[list[Element], list[str]]:
    """(elements, blocks) of a page: the first element is the page, parents stand before their children.

    Left out is what the markup names as something else than the main text. Running text of a declared
    article belongs to the page itself; other elements have a place of their own. A block is the
    text between two tags that start or end one, with character references decoded and white space
    turned into single spaces.
    """
    elements, blocks, line = [Element(-1, "")], [], []
    # open elements: (tag, number of the element that takes their text, or None beside the main text, in an article)
    stack: list[tuple[str, int | None, bool]] = [("", 0, False)]

    def end_block() -> None:
        text = " ".join(unescape("".join(line)).split())
        line.clear()
        if text:
            elements[stack[-1][1]].texts.append(len(blocks))
            blocks.append(text)

    def close(depth: int) -> None:
        while len(stack) > depth:
            if stack[-1][1] is not None:
                end_block()
            stack.pop()

    at = 0
    while at < len(html):
        tag = _TAG.search(html, at)
        if stack[-1][1] is not None:
            line.append(html[at: tag.start() if tag else len(html)])
        if tag is None:
            break
        at = tag.end()
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if tag[1]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name), None)
            if depth is not None:
                close(depth)
            elif name not in INLINE and stack[-1][1] is not None:
                end_block()
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])", re.I).search(html, at)
            at = end.start() if end else len(html)
            continue
        inline = name in INLINE
        if not inline:
            # a paragraph ends where the next block starts
            if stack[-1][0] == "p":
                close(len(stack) - 1)
            if name in CLOSES:
                ended, outside = CLOSES[name]
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k][0] in outside:
                        break
                    if stack[k][0] in ended:
                        close(k)
                        break
        _, owner, in_article = stack[-1]
        if name in ("br", "td", "th") and owner is not None:
            line.append(" ")
        if owner is None:
            if name not in EMPTY and not tag[3].endswith("/"):
                stack.append((name, None, False))
            continue
        attributes = {a.lower(): v.strip("\"'") for a, v in _ATTRIBUTE.findall(tag[3])} if tag[3] else {}
        if _beside(name, attributes, in_article):
            if name not in EMPTY:
                if not inline:
                    end_block()
                stack.append((name, None, False))
            continue
        if inline:
            continue
        end_block()
        if name in EMPTY:
            continue
        in_article = in_article or name in ("article", "main")
        if name not in ("html", "body", "article", "main") and not (in_article and name in FLOW):
            label = name + " " + " ".join(sorted(attributes.get("class", "").split()))
            elements.append(Element(owner, label))
            elements[owner].children.append(len(elements) - 1)
            owner = len(elements) - 1
        stack.append((name, owner, in_article))
    close(1)
    end_block()
    return elements, blocks
