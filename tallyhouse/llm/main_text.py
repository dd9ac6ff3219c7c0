"""Main text extraction from web pages by scoring the element tree.

1. Boilerplate, such as menus, adverts and forms, is excluded.
2. Each paragraph is scored by length and comma count. The score propagates to its ancestor containers: in full to the
   nearest, and with decreasing weight to the rest. Paragraphs that look like user comments are down-weighted.
3. A container's score is discounted by its link density, and boosted if it is inside content marked up as the article
   or inside the headline's container.
4. The highest-scoring container is selected, along with any siblings that continue its content.

Each page is scored within its input partition, in time and memory linear in its size. No shuffle is needed.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.furniture import ElementStats, compute_element_stats
from tallyhouse.llm.html_tree import CONTAINER_TAGS, PROSE_TAGS, Element, Page
from tallyhouse.llm.texts import map_texts

_COMMAS = ",，、،"

_CHARS_PER_POINT = 100
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_ARTICLE_POINTS = 10
_BOOST_FACTOR = 3
_POST_WEIGHT = 0.02
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 10


def extract_main_text(
    pages: DataFrame, html: str = "html", keep: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Return the ``keep`` columns plus each page's main ``text``, its length ``n_chars`` in code points, and ``title``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space in document order.
    Null or empty HTML and boilerplate-only pages produce an empty string. If containers tie, the first is selected.
    Duplicate rows are preserved, empty input gives empty output, and output columns replace ``keep`` columns of the
    same name. Pages are processed in full, in time and memory linear in their size, however long or deeply nested.
    """

    def extract_batch(html_batch: pa.Array) -> dict[str, list]:
        texts, titles = [], []
        for raw_html in html_batch.to_pylist():
            page = Page(raw_html)
            texts.append(extract_page_text(page))
            titles.append(page.title)
        return {"text": texts, "n_chars": list(map(len, texts)), "title": titles}

    return map_texts(
        pages, html, keep, extract_batch, "text string, n_chars long, title string"
    )


def extract_page_text(page: Page) -> str:
    """Return the text of the highest-scoring container and of the siblings that continue its content."""
    stats = compute_element_stats(page)
    headline_container = _find_headline_container(page, stats)
    scores = _score_containers(page, stats, headline_container)
    if not scores:
        return ""
    best = max(scores, key=scores.get)
    selected = _include_siblings(
        _expand_to_wrapper(best, stats), headline_container, stats, scores
    )
    for element in page.elements:
        if element.parent in selected and not stats[element].is_furniture:
            selected.add(element)
    runs = [run for run in page.runs if run[1] in selected]
    core = _find_core_elements(page, best, stats, scores)
    core_indices = [
        i
        for i, (_, element, text) in enumerate(runs)
        if element in core and not text.isspace()
    ]
    paragraphs = groupby(
        runs[core_indices[0] : core_indices[-1] + 1] if core_indices else runs,
        key=itemgetter(0),
    )
    return " ".join(
        " ".join(
            "".join(run[2] for run in paragraph) for _, paragraph in paragraphs
        ).split()
    )


def _score_containers(
    page: Page, stats: dict[Element, ElementStats], headline_container: Element | None
) -> dict[Element, float]:
    """Return the score of every non-boilerplate container that has text, in document order."""
    block_scores = Counter()
    for _, runs in groupby(
        (run for run in page.runs if not stats[run[1]].is_furniture), key=itemgetter(0)
    ):
        runs = list(runs)
        block = runs[0][1].block
        text = "".join(run[2] for run in runs).strip()
        score = (
            len(text) / _CHARS_PER_POINT
            + sum(map(text.count, _COMMAS))
            + (4 * len(text) >= _CHARS_PER_POINT)
        )
        block_scores[block] += score * (_POST_WEIGHT if stats[block].in_post else 1)

    containers: dict[Element | None, Element | None] = {None: None}
    scores, headline_subtree = {}, set()
    for element in page.elements:
        element_stats = stats[element]
        containers[element] = container = (
            element if element.tag in CONTAINER_TAGS else containers[element.parent]
        )
        if element is headline_container or element.parent in headline_subtree:
            headline_subtree.add(element)
        if (
            container is element
            and element_stats.n_chars
            and not element_stats.is_furniture
        ):
            scores[element] = _ARTICLE_POINTS * element_stats.is_article
        for weight in _ANCESTOR_WEIGHTS if block_scores[element] else ():
            scores[container] += weight * block_scores[element]
            container = containers[container.parent]
            # The body contains everything, so it is scored only on its own paragraphs.
            if not (container and container.parent):
                break
    for element in scores:
        element_stats = stats[element]
        scores[element] *= (1 - element_stats.link_density) * _BOOST_FACTOR ** (
            element_stats.in_article + (element in headline_subtree)
        )
    return scores


def _find_headline_container(
    page: Page, stats: dict[Element, ElementStats]
) -> Element | None:
    """Return the smallest element below the body that contains both the headline and prose, if any.

    The headline is the h1 whose text is a prefix of the page title, falling back to the first h1.
    """
    headlines = [
        (element, " ".join(text.split()))
        for _, element, text in page.runs
        if element.block.tag == "h1"
        and not text.isspace()
        and not stats[element].is_furniture
    ]
    element, _ = max(
        headlines,
        key=lambda headline: page.title.startswith(headline[1]),
        default=(None, ""),
    )
    while element and not stats[element].has_prose:
        element = element.parent
    return element if element and element.parent else None


def _expand_to_wrapper(best: Element, stats: dict[Element, ElementStats]) -> Element:
    """Return the article element enclosing ``best``, or else its outermost wrapper that adds no text."""
    article = best
    while article and article.tag != "article":
        article = article.parent
    while (
        not article
        and best.tag != "main"
        and best.parent
        and stats[best.parent].n_chars == stats[best].n_chars
    ):
        best = best.parent
    return article or best


def _include_siblings(
    best: Element,
    headline_container: Element | None,
    stats: dict[Element, ElementStats],
    scores: dict[Element, float],
) -> set[Element]:
    """Return ``best`` plus siblings that score well, match its tag and class, are prose, or contain the headline."""
    threshold = _sibling_threshold(scores)

    def is_continuation(sibling: Element) -> bool:
        css_class = best.attributes.get("class")
        meets_threshold = scores.get(sibling, 0) >= threshold
        is_similar = (
            sibling.tag == best.tag and sibling.attributes.get("class") == css_class
        )
        if best.tag in ("article", "main"):
            return is_similar and meets_threshold
        is_section = is_similar and (
            bool(css_class)
            or best.parent is headline_container
            or stats[best.parent].in_article
        )
        return meets_threshold or (
            (is_section or sibling.tag in PROSE_TAGS)
            and stats[sibling].link_density < 0.5
        )

    def contains_headline(sibling: Element) -> bool:
        return (
            stats[sibling].evidence > 0
            and stats[sibling].in_article
            and not stats[best].evidence
        )

    siblings = (
        e
        for e in stats
        if e.parent is best.parent and e is not best and not stats[e].is_furniture
    )
    return {
        best,
        *(
            sibling
            for sibling in siblings
            if is_continuation(sibling) or contains_headline(sibling)
        ),
    }


def _find_core_elements(
    page: Page,
    best: Element,
    stats: dict[Element, ElementStats],
    scores: dict[Element, float],
) -> set[Element]:
    """Return the elements in which the extracted text may start or end.

    Excludes user comments and, when ``best`` is the body itself, its low-scoring child containers.
    """
    body = page.elements[0]
    threshold = _sibling_threshold(scores)
    core = {body}
    for element in page.elements:
        element_stats = stats[element]
        is_aside = (
            best is body is element.parent
            and scores.get(element, threshold) < threshold
            and not element_stats.evidence
        )
        if element.parent in core and not element_stats.in_post and not is_aside:
            core.add(element)
    return core


def _sibling_threshold(scores: dict[Element, float]) -> float:
    return max(_SIBLING_POINTS, _SIBLING_SHARE * max(scores.values()))
