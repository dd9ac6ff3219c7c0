"""Compute per-element text statistics and detect boilerplate such as menus, ads, forms and comments.

An element is boilerplate if its tag, role or class name marks it as such, or if it is a block of mostly links. Pages
also use these names on page-level wrappers, so elements that clearly contain the article are exempt.
"""

import re
from collections import defaultdict
from dataclasses import dataclass

from tallyhouse.llm.html_tree import CONTAINER_TAGS, HEADING_TAGS, Element, Page

# Tags, ARIA roles and class/id keywords used to classify elements.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist label object option select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist
    comments consent cookie cookies copyright discussion disqus foot footer gdpr login menu modal nav navbar navigation
    newsletter notice notices pager pagination paywall popup promo recommended related replies reply respond responses
    share sharing side sidebar signup skip social sponsor sponsored subscribe toolbar topbar trending widget""".split()
)
_HEADER_WORDS = frozenset("header masthead".split())
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Class names such as has-sidebar and tag-cookies describe a layout or a topic, not the element itself.
_QUALIFIED_NAME = re.compile(
    r"^(?:has|no|without|tag|category)[-_]|(?:^|[-_])(?:with|layout|comments-open)(?:[-_]|$)"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*(?:(?:reader )?comments?|responses|replies|leave a (?:comment|reply)|kommentare|commentaires|comentarios)"
    r"[\W\d]*",
    re.IGNORECASE,
)

_MENU_LINKS, _MENU_DENSITY = 3, 0.7
_MAX_FORM_CHARS = 500
_POST_TAGS = ("article", "div", "li", "section")
_LONGEST_BYLINE = 50

# Levels of evidence that an element contains the article. Enough overrides a boilerplate signal, e.g. on a page wrapper.
_HOLDS_HEADLINE, _HOLDS_ARTICLE, _NEVER = 1, 2, 3


@dataclass(slots=True)
class ElementStats:
    """Text statistics and classification flags for an element. Counts exclude boilerplate descendants."""

    is_article: bool
    in_article: bool
    evidence_needed: int
    evidence: int = 0
    n_chars: int = 0
    n_heading_chars: int = 0
    n_link_chars: int = 0
    n_links: int = 0
    has_furniture: bool = False
    is_furniture: bool = False
    first_paragraph: int = -1
    last_paragraph: int = -1
    has_byline: bool = False
    in_post: bool = False

    @property
    def link_density(self) -> float:
        """The fraction of characters that are inside links."""
        return self.n_link_chars / max(self.n_chars, 1)

    @property
    def has_prose(self) -> bool:
        """Whether the element contains text other than headings."""
        return self.n_chars > self.n_heading_chars


def compute_element_stats(page: Page) -> dict[Element, ElementStats]:
    """Aggregate each element's text statistics bottom-up, excluding boilerplate as it is detected."""
    stats: dict[Element, ElementStats] = {}
    for element in page.elements:
        stats[element] = _stats_from_markup(
            element, bool(element.parent) and stats[element.parent].in_article
        )
    for paragraph, element, text in page.runs:
        if n_chars := len(text.strip()):
            _add_text_run(stats, paragraph, element, text, n_chars)
    for element in reversed(page.elements[1:]):
        element_stats = stats[element]
        parent_stats = stats[element.parent]
        if element.tag == "main" or (
            element.tag == "article" and element_stats.evidence
        ):
            element_stats.evidence = _HOLDS_ARTICLE
        elif element.tag == "h1":
            element_stats.evidence = max(element_stats.evidence, _HOLDS_HEADLINE)
        element_stats.is_furniture = _is_boilerplate(element, element_stats)
        parent_stats.has_furniture |= (
            element_stats.is_furniture and element_stats.n_chars > 0
        )
        if not element_stats.is_furniture:
            parent_stats.n_chars += element_stats.n_chars
            parent_stats.n_heading_chars += element_stats.n_heading_chars
            parent_stats.n_link_chars += element_stats.n_link_chars
            parent_stats.n_links += element_stats.n_links + (element.tag == "a")
            parent_stats.evidence = max(parent_stats.evidence, element_stats.evidence)
            parent_stats.last_paragraph = max(
                parent_stats.last_paragraph, element_stats.last_paragraph
            )
    _mark_posts(stats)
    for element in page.elements[1:]:
        stats[element].is_furniture |= stats[element.parent].is_furniture
        stats[element].in_post |= stats[element.parent].in_post
    return stats


def _stats_from_markup(element: Element, in_article: bool) -> ElementStats:
    """Initialise an element's stats from its tag and attributes."""
    tag, attributes = element.tag, element.attributes
    # Ignore class and id names on headings, since a heading's id repeats its text.
    names = (
        []
        if tag in HEADING_TAGS
        else " ".join(
            attributes.get(key, "") for key in ("class", "id", "itemprop")
        ).split()
    )
    words = {
        word.lower()
        for name in names
        if not _QUALIFIED_NAME.search(name)
        for word in _NAME_WORD.findall(name)
    }
    role = attributes.get("role", "").lower()
    is_hidden = _HIDDEN_STYLE.search(attributes.get("style", ""))
    is_header = tag == "header" or bool(words & _HEADER_WORDS)
    if (
        tag in _NON_CONTENT_TAGS
        or is_hidden
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    ):
        evidence_needed = _NEVER
    elif (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or (is_header and not in_article)
    ):
        evidence_needed = _HOLDS_ARTICLE
    else:
        evidence_needed = (
            _HOLDS_HEADLINE if tag == "form" or words & _BOILERPLATE_WORDS else 0
        )
    is_article = (
        tag in ("article", "main")
        or role == "main"
        or (not evidence_needed and bool(words & _ARTICLE_WORDS))
    )
    return ElementStats(is_article, in_article or is_article, evidence_needed)


def _add_text_run(
    stats: dict[Element, ElementStats],
    paragraph: int,
    element: Element,
    text: str,
    n_chars: int,
) -> None:
    """Add a text run to its element's stats, and set the first paragraph of every element that starts with it."""
    element_stats = stats[element]
    block = element.block
    element_stats.n_chars += n_chars
    element_stats.n_link_chars += n_chars * element.is_linked
    element_stats.last_paragraph = paragraph
    if block.tag in HEADING_TAGS:
        element_stats.n_heading_chars += n_chars
        if (
            block.tag != "h1"
            and stats[block.parent].first_paragraph < 0
            and _COMMENTS_HEADING.fullmatch(text)
        ):
            stats[block.parent].evidence_needed = _NEVER
    is_byline = n_chars <= _LONGEST_BYLINE and block.tag in _POST_TAGS
    while element and stats[element].first_paragraph < 0:
        stats[element].first_paragraph, stats[element].has_byline = paragraph, is_byline
        element = element.parent


def _is_boilerplate(element: Element, stats: ElementStats) -> bool:
    if stats.evidence_needed:
        wraps_page = stats.evidence >= stats.evidence_needed or (
            element.tag == "form" and stats.n_chars > _MAX_FORM_CHARS
        )
        return not (wraps_page and stats.has_prose)
    if stats.evidence or element.block is not element or element.tag == "p":
        return False
    is_menu = stats.n_links >= _MENU_LINKS and stats.link_density > _MENU_DENSITY
    is_boilerplate_wrapper = (
        element.tag in CONTAINER_TAGS and stats.has_furniture and not stats.has_prose
    )
    return is_menu or is_boilerplate_wrapper


def _mark_posts(stats: dict[Element, ElementStats]) -> None:
    """Flag unlabelled comments and teasers: similar siblings that each start with a short line outside a paragraph."""
    sibling_groups = defaultdict(list)
    for element, element_stats in stats.items():
        if (
            element.tag in _POST_TAGS
            and element_stats.has_byline
            and element_stats.last_paragraph > element_stats.first_paragraph
        ):
            if not (element_stats.evidence or element_stats.is_furniture):
                sibling_groups[
                    element.parent, element.tag, element.attributes.get("class")
                ].append(element_stats)
    for (*_, class_name), posts in sibling_groups.items():
        for post in posts:
            post.in_post = len(posts) >= (2 if class_name else 3)
