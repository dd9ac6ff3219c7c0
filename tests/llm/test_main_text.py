"""Tests for main-text extraction, using pages built from templates with known content. All pages are synthetic."""

import random
import re
import time
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.html_tree import Page
from tallyhouse.llm.jobs import page_texts
from tallyhouse.llm.main_text import extract_main_text, extract_page_text
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_pages_df,
    random_words,
    read_sample_rows,
)
from tests.support import assert_same_rows, get_physical_plan

# {title} and {0} to {2} make up the article. Everything else is boilerplate and must be removed.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><p>{short}</p></header><nav>{menu}</nav><main><article><header><h1>{title}</h1>
        </header><section>{0}</section><aside>{long}</aside><section>{1}{2}</section><footer>{short}</footer></article>
        <section id=comments>{comments}</section></main><footer>{long}</footer>""",
    "classes": """<div id=header><h1>Site</h1>{menu}</div><div class="cookieBanner">{long}</div>
        <div class="wrap has-sidebar"><div class="post tag-cookies"><h1>{title}</h1><div class=entry-content>{0}
        <div class="ad-slot">{long}</div>{1}<form>{short}<button>Go</button></form>{2}</div></div>
        <div class=comment-list>{comments}</div><div class=sidebar>{long}</div></div>""",
    "no names": """<div>{menu}</div><div class=x1>{short}</div><div class=x2><h1>{title}</h1>{0}{1}
        <div><h3>More</h3>{menu}</div>{2}</div><div class=x3><h2>9 Comments</h2>{comments}</div><div>{short}</div>""",
    "no signs": "<div>{short}</div><div><h2>{title}</h2>{0}{1}{2}</div><div>{comments}</div><div>{short}</div>",
    "comments within": "<div>{long}</div><article><h1>{title}</h1>{0}{1}{2}<div>{comments}</div></article>",
    "bare body": "<div>{short}</div>{menu}<h1>{title}</h1>{0}{1}{2}<div>{comments}</div><div>{short}</div>",
    "sections": "<div>{short}</div><div><h1>{title}</h1><section>{0}</section><section>{1}{2}</section></div>",
    "layout names": """<div class=layout-sidebar-right><div class="post comments-open"><h2>{title}</h2>{0}{1}{2}</div>
        <div class=sidebar>{long}</div></div>""",
    "table": "<table><tr><td>{menu}<td><h2>{title}</h2>{0}{1}{2}<td>{short}<tr><td>{short}</table>",
    "split": """<div class=x0>{menu}</div><h1>{title}</h1><div class=x1>{0}</div><div class=promo>{long}</div>
        <div class=x1><div>{1}</div></div><div class=x1>{2}</div><div class=x2>{short}</div>""",
    "wrapped": """<form id=page><nav>{menu}</nav><div class=content-sidebar-wrap><div class=x1><h1>{title}</h1>{0}{1}{2}
        </div><div role=complementary>{long}</div></div><div style="display: none">{long}</div></form>""",
    "unclosed": "<head><nav>{menu}<div class=ad>{long}<article><h1>{title}</h1></span>{0}</p>{1}{2}<footer>{long}",
}


def text_of(html):
    return extract_page_text(Page(html))


def random_sentence(rng, n_words):
    return (
        " ".join(
            word + "," * (rng.random() < 0.1) for word in random_words(rng, n_words)
        )
        + "."
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    rng = random.Random(layout)
    for _ in range(100):
        title = random_sentence(rng, 5)
        sections = [
            [
                random_sentence(rng, rng.choice([30, 90])),
                random_sentence(rng, rng.choice([1, 8, 200])),
            ]
            for _ in range(3)
        ]
        html = LAYOUTS[layout].format(
            *(
                "".join(f"<p>{text}{rng.choice(['</p>', ''])}" for text in section)
                for section in sections
            ),
            title=title,
            menu="<ul>"
            + "".join(
                f"<li><a href=/{word}>{word}</a>" for word in random_words(rng, 9)
            )
            + "</ul>",
            short=random_sentence(rng, 12),
            long=f"<p>{random_sentence(rng, 150)}</p>",
            comments="".join(
                f"<div><b>{name}</b><p>{random_sentence(rng, 120)}</p></div>"
                for name in random_words(rng, 9)
            ),
        )
        assert text_of(f"<title>{title} | Site</title>{html}") == " ".join(
            [title, *sum(sections, [])]
        )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a&amp;b &lt;p&gt; &#233;&#x1F381; &copy c&nbsp;d &amp;lt; &no;",
            "a&b <p> é🎁 © c d &lt; &no;",
        ),
        ("<p>&#" + "0" * 5000 + "65; &#" + "9" * 5000 + ";", "A �"),
        (
            "<P>in<B>line</B> tags<br>and\n\t breaks</P><ul><li>one<li>two</ul>",
            "inline tags and breaks one two",
        ),
        (
            '<p title="a > b">1 < 2 <3<script>x = "</p><p>no";</script><!-- <p>no --><style>p{}</style>',
            "1 < 2 <3",
        ),
        (
            "<article><p>See <a href=a>this</a>.<p><a href=b>A lone link</a></article>",
            "See this. A lone link",
        ),
        (
            "<article><h2 id=related-work>Related work</h2><table><tr><td>a<td>b</table></article>",
            "Related work a b",
        ),
        (
            "<article><p>Hi</article><div>"
            + "An unmarked advert, and a long one. " * 9,
            "Hi",
        ),
        ("<p>cut off in a <a href='tag", "cut off in a"),
        (
            "<nav><a href=/>Home</a></nav><header><h1>Site</h1><p>Motto</header><footer>Imprint</footer>",
            "",
        ),
    ],
    ids=lambda value: value[:20],
)
def test_handles_markup_edge_cases(html, text):
    assert text_of(html) == text


def test_commas_and_link_density_break_ties_between_equal_length_containers():
    def build_page(*texts):
        return "".join(f"<div><div><p>{text}</div>.</div>" for text in texts)

    without_commas = "aaaaa " * 50
    with_commas = "bbbb, " * 50
    assert text_of(build_page(without_commas, with_commas)) == with_commas.strip()
    assert (
        text_of(
            build_page(f"<a href=x>{with_commas}</a>".replace("b", "c"), with_commas)
        )
        == with_commas.strip()
    )


@pytest.mark.parametrize(
    "unit",
    [
        "<div>a ",
        "<b></i>",
        "<",
        "<a x='",
        "<p a=\"b' ",
        "<!--",
        "<h2>Comments",
        "<li>a",
    ],
)
def test_runs_in_linear_time_on_adversarial_html(unit):
    start = time.process_time()
    text_of(unit * 30_000)
    assert time.process_time() - start < 5


@given(
    st.lists(
        st.sampled_from(
            re.findall(r"<[^>]*>|\w+", "".join(LAYOUTS.values()))
            + ["<", " ", "<br>", "</a>"]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = text_of("".join(fragments))
    assert text == " ".join(text.split())


def test_extracts_articles_from_sample_data(spark, samples):
    expected = []
    for page_id, url, html in read_sample_rows(
        samples, "pages", "page_id", "url", "html", scale="sf0.1"
    ):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_texts(spark, str(samples / "sf0.1")).drop("title"), expected)


def test_extracts_edge_case_rows_without_shuffle(spark):
    rows = [(n, None, text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "u", "<title>A &amp; B</title><p>x")
    ] * 2
    extracted_df = extract_main_text(
        pages_df := create_pages_df(spark, rows), keep=["page_id", "url", "score"]
    )
    texts = [" ".join((text or "").split()) for text in EDGE_CASE_TEXTS]
    expected = [(n, None, "extra", text, len(text), "") for n, text in enumerate(texts)]
    assert get_physical_plan(extracted_df).count("Exchange") == get_physical_plan(
        pages_df
    ).count("Exchange")
    assert_same_rows(
        extracted_df, expected + [(None, "u", "extra", "x", 1, "A & B")] * 2
    )
    assert extract_main_text(create_pages_df(spark, [])).collect() == []
