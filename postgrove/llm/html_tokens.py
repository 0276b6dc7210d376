"""Tokenize HTML into the tags and text runs scored by main-text extraction."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

WORD_KINDS = WORD, LINK_WORD, HEADLINE_WORD = range(3)
INLINE, LINK, PARAGRAPH, LIST, TABLE, BOX = range(3, 9)
N_KINDS = 9

# HTML block elements by kind; any other tag is inline and doesn't end a block.
_BLOCK_NAMES = {
    PARAGRAPH: "address blockquote br figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr p pre",
    LIST: "dd dl dt li menu ol ul",
    TABLE: "caption table tbody td tfoot th thead tr",
    BOX: "article aside body center details dialog div fieldset footer form header html main nav"
    " section summary",
}
_KINDS = {"a": LINK} | {
    n: kind for kind, names in _BLOCK_NAMES.items() for n in names.split()
}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Void elements, and elements implicitly closed by the next start tag in the same group.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TAG_GROUPS = {
    "a": "a",
    "dd": "term",
    "dt": "term",
    "li": "li",
    "td": "cell",
    "th": "cell",
}
# Tags, and words in a class, id or role, that identify boilerplate around an article.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert advertisement advertising alert aside banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog disqus foot
    footer header masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo related replies reply share sharing side sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)
# Classes with these prefixes describe an element's context or topic, e.g. "has-sidebar".
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-", "without-")

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (iframe|noscript|script|style|template|textarea|title)(?=[\s/>]).*?(?:</\1\b[^>]*>?|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
           | [!?/][^>]*>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Decimal character references with more digits than any code point needs.
_LONG_CHAR_REF = re.compile(r"&#0*([0-9]{8})[0-9]*")


class Token(NamedTuple):
    """A tag (``size`` 1), or a run of ``size`` words with its decoded ``text``."""

    kind: int
    size: int
    text: str
    element: Element


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element, with the context its tokens inherit from it and its ancestors."""

    name: str
    parent: Element | None
    word_kind: int = WORD
    # 2 inside an article, 1 elsewhere inside the main area.
    landmark: int = 0
    is_furniture: bool = False
    # True if it is boilerplate only because it is, or is nested in, an article's header.
    is_header: bool = False
    in_code: bool = False
    # False outside the container that holds the page's only headline and its body text.
    in_story: bool = True
    n_words: int = 0
    n_plain_words: int = 0
    n_headlines: int = 0
    holds_core: bool = False


def tokenize(html: str) -> list[Token]:
    """Tokenize a page in linear time, even if it is malformed. Comments and scripts are skipped."""
    current = Element("", None)
    tokens, elements, open_counts, offset = [], [current], Counter(), 0

    def close_element() -> Element:
        nonlocal current
        closed, current = current, current.parent
        open_counts[closed.name] -= 1
        return closed

    for match in _MARKUP.finditer(html):
        if match.start() > offset:
            tokens.append(_make_text_token(html[offset : match.start()], current))
        offset = match.end()
        _, slash, name, attributes = match.groups()
        if not name:
            continue
        name, element = name.lower(), current
        kind = _KINDS.get(name, INLINE)
        if slash:
            while open_counts[name] and (element := close_element()).name != name:
                pass
        elif name not in _VOID_TAGS and not attributes.endswith(('"/', "'/", " /")):
            while _is_implicitly_closed_by(name, kind, current, open_counts):
                close_element()
            elements.append(current := _open_element(name, attributes, current))
            element = current
            open_counts[name] += 1
        tokens.append(Token(kind, 1, "", element))
    if offset < len(html):
        tokens.append(_make_text_token(html[offset:], current))
    _propagate_boilerplate(elements)
    _mark_article_container(elements)
    return tokens


def _make_text_token(raw: str, element: Element) -> Token:
    text = unescape(_LONG_CHAR_REF.sub(r"&#\1", raw)) if "&" in raw else raw
    n_words = len(text.split())
    element.n_words += n_words
    element.n_plain_words += n_words * (element.word_kind == WORD)
    return Token(element.word_kind, n_words, text, element)


def _is_implicitly_closed_by(
    name: str, kind: int, current: Element, open_counts: Counter
) -> bool:
    """Check if a start tag closes the current element, whose end tag is optional or missing."""
    if kind >= PARAGRAPH and open_counts["p"]:
        return True
    return name in _TAG_GROUPS and _TAG_GROUPS[name] == _TAG_GROUPS.get(current.name)


def _open_element(name: str, raw_attrs: str, parent: Element) -> Element:
    attrs = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(raw_attrs)
    }
    role = attrs.get("role", name)
    landmark = (
        2
        if role == "article" or attrs.get("itemprop") == "articleBody"
        else role == "main"
    )
    word_kind = max(
        parent.word_kind, {"a": LINK_WORD, "h1": HEADLINE_WORD}.get(name, WORD)
    )
    element = Element(name, parent, word_kind, max(parent.landmark, landmark))
    element.in_code = parent.in_code or name in ("code", "pre")
    # Inside code, classes such as "comment" are only used for syntax highlighting.
    markers = (
        set()
        if parent.in_code
        else _extract_attribute_words(name, attrs) & _BOILERPLATE_WORDS
    )
    if name in _BOILERPLATE_TAGS:
        markers.add(name)
    if (
        "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "").lower()
    ):
        markers.add("hidden")
    element.is_furniture = bool(markers)
    element.is_header = markers == {"header"} and element.landmark == 2
    element.n_headlines, element.holds_core = int(name == "h1"), role in ("h1", "main")
    return element


def _extract_attribute_words(name: str, attrs: dict[str, str]) -> set[str]:
    """Return the descriptive words in an element's class, id and role attributes.

    A heading's id is usually a slug of its text (e.g. "side-effects"), so it is included only if
    all its words are boilerplate keywords.
    """
    if not attrs or name in ("html", "body", "main", "h1"):
        return set()
    class_words, id_words, role_words = (
        _split_label_words(attrs.get(key, "")) for key in ("class", "id", "role")
    )
    is_anchor = name in _HEADINGS and not id_words <= _BOILERPLATE_WORDS
    return class_words | role_words | (set() if is_anchor else id_words)


def _split_label_words(labels: str) -> set[str]:
    filtered = " ".join(
        label for label in labels.split() if not label.startswith(_MODIFIER_PREFIXES)
    )
    return set(map(str.lower, _NAME_PART.findall(filtered)))


def _propagate_boilerplate(elements: list[Element]) -> None:
    """Propagate boilerplate flags to descendants, unless that would exclude the article itself.

    An element containing the headline or main area and most of the words is treated as a wrapper,
    as is an article containing all of the page's headlines. Headings in article headers are kept.
    """
    root = elements[0]
    for element in reversed(elements[1:]):
        element.parent.n_words += element.n_words
        element.parent.n_headlines += element.n_headlines
        element.parent.holds_core |= element.holds_core
    for element in elements[1:]:
        parent = element.parent
        is_wrapper = element.holds_core and 2 * element.n_words > root.n_words
        is_main_article = (
            element.name == "article" and 0 < element.n_headlines == root.n_headlines
        )
        if is_flagged := element.is_furniture and not (is_wrapper or is_main_article):
            element.is_header &= parent.is_header or not parent.is_furniture
        else:
            element.is_header = parent.is_header
        is_title = element.is_header and element.name in _HEADINGS
        element.is_furniture = (is_flagged or parent.is_furniture) and not is_title


def _mark_article_container(elements: list[Element]) -> None:
    """Mark the sole headline's smallest container with over a third of the visible plain words."""
    visible = [element for element in elements[1:] if not element.is_furniture]
    headlines = [element for element in visible if element.name == "h1"]
    if len(headlines) != 1:
        return
    for element in reversed(visible):
        element.parent.n_plain_words += element.n_plain_words
    container = headlines[0]
    while container.parent and 3 * container.n_plain_words <= elements[0].n_plain_words:
        container = container.parent
    for element in elements:
        element.in_story = element is container or bool(
            element.parent and element.parent.in_story
        )
