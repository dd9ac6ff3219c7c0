"""Tests for PII detection against reference regular expressions. All addresses and numbers are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.jobs import personal_data_spans
from tallyhouse.llm.personal_data import (
    PII_KINDS,
    find_obfuscated_spans,
    find_personal_data,
    mask_spans,
    find_plain_spans,
)
from tests.llm.support import create_documents_df, make_edge_case_rows, read_sample_rows
from tests.support import assert_same_rows


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            n if position % 2 == 0 else 2 * n - 9 * (n > 4)
            for position, n in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 13 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
FRAGMENTS = [
    *"@.-+ _(a0é",
    "b.c",
    "1.2",
    "256",
    "0255",
    "4111111111111111",
    "+1 555",
    "010 999",
]
FRAGMENTS += [
    " at ",
    " dot ",
    "one ",
    " AT ",
    "&#64;",
    "&#1;",
    "&#xD800;",
    "%2E",
    "\u0336",
]


def find_regex_matches(text):
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_plain_spans_are_leftmost_valid_matches(text):
    plain_spans = find_plain_spans(text)
    assert sorted(plain_spans) == sorted(find_regex_matches(text))
    assert all(
        0 <= start < end <= len(text)
        for _, start, end in find_obfuscated_spans(text, plain_spans)
    )


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jane [at] example [dot] com"),
        ("email", "jane dot doe AT mail dot example DOT org"),
        ("email", "jane(at)example.com"),
        ("email", "j\u0430n\u200be\uff20ex\u0430mple.com"),
        ("email", "j\u043ehn@example.com"),
        ("email", "&#106;ane&#x40;example&period;co&#109;"),
        ("email", "jane%40example.com"),
        ("email", "j&#1072;ne&nbsp;[at]&nbsp;example.com"),
        ("email", "jane AT example.com"),
        ("email", "jane_at_example_dot_com"),
        ("email", "j\u0336a\u0336n\u0336e\u0336@example.com"),
        ("phone", "%2B1 5\ufe0f\u20e35\ufe0f\u20e35 010 9999"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("card", "four one one one 1111 1111 one one one one"),
        ("card", "\uff14\uff11\uff11\uff11 \u0661\u0661\u0661\u0661 1111\u20131111"),
        ("phone", "plus one five five five zero one zero nine nine nine nine"),
        ("phone", "+49 drei null eins zwei 345678"),
        ("phone", "+1 555 \U0001d7ce\U0001d7cf\U0001d7ce nine nine nine\u00ad nine"),
    ],
)
def test_obfuscated_spans_map_to_exact_original_offsets(kind, disguise):
    text = f"\U0001f381 Z\u200be\u200bro one two, [dot] write: {disguise}; thanks"
    spans = find_obfuscated_spans(text, find_plain_spans(text))
    assert [(span_kind, text[start:end]) for span_kind, start, end in spans] == [
        (kind, disguise)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Meet me at home. Look at example.com, or at the dot over the i.",
        "One, two, three, four: version 1 dot 2 is out.",
        "Un chat et deux chiens, plus un oiseau.",
        "Привет, как дела?",
        "SHOP AT example.com or AT&T; 50%40 off at look_at_this.com &#169; Cafe\u0301",
        "un 4111111111111111 one, plus 4111111111111111",
        "un +1 (555) 010-9999 un",
    ],
)
def test_obfuscation_detection_has_no_false_positives_on_ordinary_text(text):
    assert find_obfuscated_spans(text, find_plain_spans(text)) == []


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "1",
        "1.",
        "1 ",
        "+1",
        "a@",
        " ",
        "one ",
        "a dot ",
        " at a",
        "(",
        "&#1",
        "a_at_",
    ],
)
def test_runs_in_linear_time_on_adversarial_text(unit):
    text = unit * 100_000 + "@ [dot]"
    start_time = time.process_time()
    find_obfuscated_spans(text, find_plain_spans(text))
    assert time.process_time() - start_time < 10


def test_overlapping_spans_are_masked_once():
    text = "a +4111111111111111@example.com b 192.0.2.1"
    assert mask_spans(text, find_plain_spans(text)) == "a <EMAIL> b <IP>"


def test_handles_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (1, "mail jane [at] example [dot] com")]
    result_df = find_personal_data(
        create_documents_df(spark, rows), keep=["doc_id", "spans"], mask=True
    )
    span = {"kind": "email", "start": 5, "end": 32, "disguised": True}
    assert_same_rows(
        result_df,
        [
            *((n, [], text or "") for n, text in make_edge_case_rows()),
            (1, [span], "mail <EMAIL>"),
        ],
    )
    assert find_personal_data(create_documents_df(spark, [])).collect() == []


def test_sample_spans_match_reference(spark, samples):
    def build_expected_row(doc_id, text):
        spans = find_regex_matches(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_KINDS]
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
            0,
        )

    expected = [
        build_expected_row(*row)
        for row in read_sample_rows(
            samples, "documents", "doc_id", "text", scale="sf0.1"
        )
    ]
    assert_same_rows(personal_data_spans(spark, str(samples / "sf0.1")), expected)


# These keys, tokens and passwords are fake.
@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("jane@ԁomain.com", "<EMAIL>"),
        ("jane at example dot ru", "<EMAIL>"),
        ("call +1 555 O1O 9999 or l92.O.2.1O", "call <PHONE> or <IP>"),
        ('token = "' + "0f" * 20 + '" here', 'token = "<SECRET>" here'),
        (
            "DB_PASSWORD=hunter2hunter2 {'api_key': 'made-up'}",
            "DB_PASSWORD=<SECRET> {'api_key': '<SECRET>'}",
        ),
        ('tоkеn: "made-up-value"', 'tоkеn: "<SECRET>"'),
        ("Bearer " + "x" * 30 + " and AKIA" + "X" * 16, "Bearer <SECRET> and <SECRET>"),
        (
            "-----BEGIN EC PRIVATE KEY-----\nbWFkZSB1cA==\n-----END EC PRIVATE KEY----- after",
            "<SECRET> after",
        ),
        (
            "The secret: patience. A token of thanks, Oil 10 lO",
            "The secret: patience. A token of thanks, Oil 10 lO",
        ),
    ],
)
def test_masks_secrets_and_uncommon_obfuscations(spark, text, expected):
    assert (
        find_personal_data(
            create_documents_df(spark, [(1, text)]), mask=True, secrets=True
        )
        .first()
        .masked_text
        == expected
    )
