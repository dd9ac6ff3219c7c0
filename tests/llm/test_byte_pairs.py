"""Tests for byte-pair encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.byte_pairs import BytePairCodec, decode_documents, encode_documents
from tallyhouse.llm.corpus import TOKENIZER_DIR_ENV_VAR, WORD_TOKENIZER_FILE
from tallyhouse.llm.jobs import token_digests
from tests.llm.support import (
    create_documents_df,
    create_df,
    make_edge_case_rows,
    read_sample_rows,
)
from tests.support import assert_same_rows

TOKENIZER_DIR = Path(os.environ[TOKENIZER_DIR_ENV_VAR])
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_DIR / WORD_TOKENIZER_FILE))
CODEC = BytePairCodec(TOKENIZER_DIR / WORD_TOKENIZER_FILE)

FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "'s",
    "'LL",
    "e\u0301",
    "ΟΣ",
    "İ",
]
FRAGMENTS += ["the", "aa", *" \n\x00\x1c\x85\u00a0\u00ad\u2028\u3000²ªµ1!🎁日"]


def reference_round_trip(text):
    token_ids = REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids
    return (
        len(token_ids),
        np.array(token_ids, "<u4").tobytes(),
        REFERENCE_TOKENIZER.decode(token_ids, skip_special_tokens=False),
    )


def assert_matches_reference(texts):
    encoded = CODEC.encode(pa.array(texts, pa.string()))
    for text, token_ids, decoded in zip(
        texts, encoded.to_pylist(), CODEC.decode(encoded).to_pylist(), strict=True
    ):
        assert (
            len(token_ids),
            np.array(token_ids, "<u4").tobytes(),
            decoded,
        ) == reference_round_trip(text), repr(text[:50])


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
            "".join
        ),
        max_size=8,
    )
)
def test_arbitrary_text_matches_reference(texts):
    assert_matches_reference(texts)


def test_low_code_points_match_reference_alone_and_within_words():
    assert_matches_reference(
        [
            f"{chr(code_point)} A{chr(code_point)}b '{chr(code_point)}"
            for code_point in range(0x600)
        ]
    )


def test_word_lengths_around_heap_merge_threshold_match_reference():
    rng = random.Random(9)
    lengths = [*range(120, 136), 1000, 20_000]
    alphabets = ("a", "theanig", "!.-", "éж")
    assert_matches_reference(
        [
            "".join(rng.choices(alphabet, k=length))
            for alphabet in alphabets
            for length in lengths
        ]
    )


def test_edge_case_rows_encode_and_decode_in_separate_steps(spark):
    encoded_df = encode_documents(
        create_documents_df(spark, make_edge_case_rows()),
        CODEC,
        keep=["doc_id", "n_tokens"],
    )
    decoded_df = decode_documents(encoded_df, CODEC, keep=encoded_df.columns)
    assert_same_rows(
        decoded_df,
        [
            (doc_id, *reference_round_trip(text))
            for doc_id, text in make_edge_case_rows()
        ],
    )
    assert encode_documents(create_documents_df(spark, []), CODEC).collect() == []


def test_null_and_unknown_token_ids_decode_to_empty_string(spark):
    rows = [(1, None), (2, np.array([2**32 - 1, 49_407, 60_000], "<u4").tobytes())]
    encoded_df = create_df(spark, "doc_id long, token_ids binary", rows)
    assert_same_rows(
        decode_documents(encoded_df, CODEC), [(1, ""), (2, "<|endoftext|>")]
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        BytePairCodec(TOKENIZER_DIR / "byte_bpe_50k.json")


def test_sample_data_matches_reference(spark, samples):
    def compute_digests(doc_id, text):
        n_tokens, packed_ids, decoded = reference_round_trip(text)
        return (
            doc_id,
            n_tokens,
            hashlib.sha256(packed_ids).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest(),
        )

    expected = [
        compute_digests(*row)
        for row in read_sample_rows(samples, "documents", "doc_id", "text")
    ]
    assert_same_rows(token_digests(spark, str(samples / "sf0.01")), expected)
