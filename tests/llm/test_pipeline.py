"""Tests for each corpus pipeline stage on a small corpus with known outputs. Its texts and addresses are synthetic."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from corpus_pipeline import COLUMNS, STAGES
from tallyhouse.llm import corpus
from tallyhouse.sources.workspace import materialize
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    random_words,
    read_sample_rows,
    words,
)
from tests.support import assert_same_rows, collect_rows

TEXTS = [
    " ".join(random_words(random.Random(n), 100, "abcde" if n % 2 else "uvwxy"))
    for n in range(60)
]
CLEAN_ROWS = [
    (n, text, "aa" if n % 2 else "xx", "abc"[n % 3], len(text))
    for n, text in enumerate(TEXTS)
]
PLANTED_ROWS = [
    (100, TEXTS[1], "aa", "a", 0),
    (101, TEXTS[2] + " wxy", "xx", "b", 0),
    (
        102,
        "abc dead bed, jane [at] example [dot] com, cab 192.0.2.1 ace dab bead",
        None,
        "c",
        0,
    ),
    (103, "12 34", "aa", "a", 5),
    (104, None, None, None, None),
    CLEAN_ROWS[7],
]


def test_each_stage_produces_expected_output(spark):
    docs = create_documents_df(spark, CLEAN_ROWS + PLANTED_ROWS)
    rows_by_stage = {}
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, "unused"), "test")
        rows_by_stage[name] = collect_rows(docs)
        assert docs.columns == COLUMNS or name == STAGES[-1][0]
    labelled_row = (102, PLANTED_ROWS[2][1], "aa", "c", 0)
    assert_same_rows(
        rows_by_stage["language_id"],
        [*CLEAN_ROWS, *PLANTED_ROWS[:2], labelled_row, CLEAN_ROWS[7]],
    )
    assert_same_rows(rows_by_stage["near_duplicates"], [*CLEAN_ROWS, labelled_row])
    masked_text = "abc dead bed, <EMAIL>, cab <IP> ace dab bead"
    assert_same_rows(
        rows_by_stage["personal_data"],
        [*CLEAN_ROWS, (102, masked_text, "aa", "c", len(masked_text))],
    )

    assert set(rows_by_stage["source_mix"]) <= set(rows_by_stage["personal_data"])
    word_counts = Counter(
        source
        for _, text, _, source, _ in rows_by_stage["source_mix"]
        for _ in words(text)
    )
    assert [word_counts[source] for source in "abc"] == pytest.approx(
        [1000, 2000, 3000], abs=60
    )
    assert Counter(row[0] for row in rows_by_stage["byte_pairs"]) == Counter(
        row[0] for row in rows_by_stage["source_mix"]
    )


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("language_id", 4),
        ("near_duplicates", 9),
        ("personal_data", 10),
        ("source_mix", 10),
        ("byte_pairs", 10),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, name, n_rows):
    rows = [(doc_id, text, "aa") for doc_id, text in make_edge_case_rows()]
    result = dict(STAGES)[name](
        spark, create_documents_df(spark, rows), "unused"
    ).collect()
    assert len(result) == n_rows
    assert name == "byte_pairs" or {row[:3] for row in result} <= set(rows)


def test_handles_empty_input(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_tokenized_sample_has_no_duplicates_secrets_or_emails(spark, samples):
    input_texts = dict(read_sample_rows(samples, "documents", "doc_id", "text"))
    tokenizer = Tokenizer.from_file(
        os.path.join(
            os.environ[corpus.TOKENIZER_DIR_ENV_VAR], corpus.WORD_TOKENIZER_FILE
        )
    )
    rows = corpus_pipeline.run(spark, str(samples / "sf0.01")).collect()
    decoded_texts = {
        row.doc_id: tokenizer.decode(np.frombuffer(row.token_ids, "<u4").tolist())
        for row in rows
    }
    assert (
        len({input_texts[doc_id] for doc_id in decoded_texts})
        == len(decoded_texts)
        > len(input_texts) / 2
    )
    sensitive_values = [
        (doc_id, value)
        for doc_id in decoded_texts
        for value in re.findall(r"[0-9a-f]{40}|\w+@\w+\.\w+", input_texts[doc_id])
    ]
    assert {"@" in value for _, value in sensitive_values} == {True, False}
    assert not any(
        value.lower() in decoded_texts[doc_id].replace(" ", "").lower()
        for doc_id, value in sensitive_values
    )
