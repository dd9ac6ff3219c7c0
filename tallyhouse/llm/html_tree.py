"""A single-pass HTML parser that builds a tree of elements and text runs, and tolerates malformed markup.

Elements are listed in document order, so parents precede their children and traversals need no recursion.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block elements that make up prose, and those that group it.
PROSE_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary table ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header hgroup main menu nav section td".split()
)

_BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS | set("hr tbody tfoot th thead tr".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Raw text elements, whose content is neither parsed as markup nor rendered as text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# The open blocks that each start tag implicitly closes, innermost first. Other block tags only close an open <p>.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    **dict.fromkeys(("dd", "dt"), ("p", "dd", "dt")),
    **dict.fromkeys(("td", "th"), ("p", "td", "th")),
    "tr": ("p", "td", "th", "tr"),
}

# Every alternative matches once started, at the end of the input if necessary, which avoids rescanning the page.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?"""
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
_LONG_CHAR_REFERENCE = re.compile(r"&#([0-9]{9,})")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element, with its nearest enclosing ``block`` (possibly itself) and whether it is a link or inside one."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    block: "Element" = field(init=False, repr=False)
    is_linked: bool = field(init=False)

    def __post_init__(self) -> None:
        self.block = self if self.tag in _BLOCK_TAGS else self.parent.block
        self.is_linked = (self.tag == "a" and "href" in self.attributes) or bool(
            self.parent and self.parent.is_linked
        )


class Page:
    """A parsed HTML page with ``title``, ``elements`` and ``runs``. Each run is (paragraph index, element, text)."""

    def __init__(self, html: str):
        self.title = ""
        self.elements = [Element("body", {}, None)]
        self.runs: list[tuple[int, Element, str]] = []
        self._current = self.elements[0]
        self._n_open = Counter()
        self._paragraph = 0
        position = 0
        while markup := _MARKUP.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if tag in ("", "html", "head", "body"):
                continue
            self._paragraph += tag in _BLOCK_TAGS
            if tag == "br":
                self._add_text(" ")
            elif markup["end"]:
                self._close(tag)
            elif tag not in _RAW_TEXT_END_PATTERNS:
                self._open(tag, markup["attributes"])
            elif not markup["attributes"].endswith("/"):
                raw_end = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
                start = position
                position = raw_end.start() if raw_end else len(html)
                if tag == "title" and not self.title and not self._n_open["svg"]:
                    self.title = " ".join(
                        _decode_entities(html[start:position]).split()
                    )
        self._add_text(html[position:])

    def _add_text(self, text: str) -> None:
        if text:
            self.runs.append((self._paragraph, self._current, _decode_entities(text)))

    def _open(self, tag: str, attributes: str) -> None:
        for tag_to_close in (
            _IMPLIED_END_TAGS.get(tag, ("p",)) if tag in _BLOCK_TAGS else ()
        ):
            if self._current.block.tag == tag_to_close:
                self._close(tag_to_close)
        if tag == "a" and self._current.tag == "a":
            self._close("a")
        if tag not in _VOID_TAGS and not (attributes.endswith("/") and tag != "a"):
            values = {
                name.lower(): "".join(value)
                for name, *value in reversed(_ATTRIBUTE.findall(attributes))
            }
            self._current = Element(tag, values, self._current)
            self.elements.append(self._current)
            self._n_open[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its open descendants. Unmatched end tags are ignored."""
        n_open = self._n_open[tag]
        while n_open and self._n_open[tag] == n_open:
            self._n_open[self._current.tag] -= 1
            self._paragraph += self._current.tag in _BLOCK_TAGS
            self._current = self._current.parent


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating long numeric references to eight significant digits.

    Python refuses to parse integers with thousands of digits, and eight digits are already outside the Unicode range.
    """
    if "&" not in text:
        return text
    return unescape(
        _LONG_CHAR_REFERENCE.sub(lambda match: "&#0" + match[1].lstrip("0")[:8], text)
    )
