"""Tests for pairing documents with their successors and comparing revisions, against a pure-Python reference."""

import hashlib

import pytest
from pyspark.sql.functions import lit, replace

from tallyhouse.llm.revisions import compare_revisions, with_next_text
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    read_sample_rows,
    words,
)
from tests.support import assert_same_rows


def with_successors(rows):
    sorted_rows = sorted((doc_id is None, doc_id, text or "") for doc_id, text in rows)
    return [
        (doc_id, text, next_row[2])
        for (_, doc_id, text), next_row in zip(
            sorted_rows, sorted_rows[1:] + sorted_rows[:1]
        )
    ]


def likeness(*texts):
    left, right = (set(filter(words, text.split("\n"))) for text in texts)
    return len(left & right) / len(left | right) if left | right else 1.0


@pytest.mark.parametrize(
    "rows",
    [[*make_edge_case_rows(), (1003, "one id, two texts")], [(1, "alone")], []],
    ids=len,
)
def test_pairs_each_document_with_next_and_wraps_around(spark, rows):
    assert_same_rows(
        with_next_text(create_documents_df(spark, rows)), with_successors(rows)
    )


def test_similarity_matches_jaccard_of_paragraph_sets(spark, samples):
    rows = read_sample_rows(
        samples, "documents", "doc_id", "text"
    ) + make_edge_case_rows(first_id=5000)
    edited_col = replace("text", lit(" of "), lit("\n"))
    revisions_df = with_next_text(create_documents_df(spark, rows)).withColumn(
        "edited", edited_col
    )
    expected = []
    for doc_id, text, next_text in with_successors(rows):
        digest = hashlib.sha256(
            (edited_text := text.replace(" of ", "\n")).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                len(text),
                digest,
                likeness(text, edited_text),
                likeness(text, next_text),
                True,
            )
        )
    assert_same_rows(
        compare_revisions(revisions_df).drop("fingerprint", "edited_fingerprint"),
        expected,
    )
