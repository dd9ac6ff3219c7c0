"""Tests for the Jaccard similarity join, using a brute-force all-pairs comparison as the reference."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import jaccard
from tallyhouse.llm.jaccard import drop_near_duplicates, cluster_by_jaccard
from tallyhouse.llm.jobs import near_duplicate_classes
from tallyhouse.llm.shingles import shingle_hashes
from tallyhouse.llm.tiles import bitmap_signatures, fold_bitmaps
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    random_words,
    read_sample_rows,
    words,
)
from tests.support import assert_same_rows

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "n_links"]


def brute_force_components(rows, width=5, min_percent=80):
    def build_shingles(text):
        tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        return (
            {
                tuple(tokens[i : i + width])
                for i in range(max(len(tokens) - width + 1, 1))
            }
            if tokens
            else set()
        )

    shingle_sets = [build_shingles(text) for _, text in rows]
    neighbours = defaultdict(list)
    components = [{i} for i in range(len(rows))]
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            overlap = len(left & right)
            if left and 100 * overlap >= min_percent * (
                len(left) + len(right) - overlap
            ):
                neighbours[i].append(j)
                neighbours[j].append(i)
                for member in (merged := components[i] | components[j]):
                    components[member] = merged
    component_doc_ids = [
        [rows[j][0] for j in component if rows[j][0] is not None]
        for component in components
    ]
    return [
        (
            rows[i][0],
            len(shingle_sets[i]),
            min(component_doc_ids[i], default=None),
            len(neighbours[i]),
        )
        for i in range(len(rows))
    ]


def make_near_duplicate_corpus():
    """Build a corpus of cumulative edits, growing prefixes, a large near-duplicate cluster, a shared passage and short texts."""
    rng, texts = random.Random(1), []
    edited_words, prefix_words, base_words, shared_passage = (
        random_words(rng, n_words) for n_words in (70, 200, 90, 60)
    )
    for step in range(40):
        edited_words[rng.randrange(70)] = f"edit{step}"
        texts += [
            list(edited_words),
            prefix_words[: 20 + step * 4],
            shared_passage + random_words(rng, step),
        ]
    for _ in range(80):
        texts.append([word if rng.random() > 0.012 else "x" for word in base_words])
    texts += [
        ["a"],
        ["A"],
        ["a", "b"],
        ["É"],
        ["é"],
        ["a"] * 5,
        ["a"] * 9,
        texts[0],
        texts[0],
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))


def test_links_are_exact_when_groups_span_many_tiles_and_shingles_are_frequent(
    spark, as_if_large, plans
):
    rows = (
        make_near_duplicate_corpus()
        + make_edge_case_rows()
        + [(None, "a"), (1003, "the same id on another text")]
    )
    clusters_df = cluster_by_jaccard(create_documents_df(spark, rows), block_size=7)
    assert_same_rows(clusters_df.select(RESULT_COLUMNS), brute_force_components(rows))
    assert not re.search("Cartesian|NestedLoop", "".join(plans))


def test_custom_shingle_width_and_threshold_match_reference(spark):
    rows = make_near_duplicate_corpus()
    clusters_df = cluster_by_jaccard(
        create_documents_df(spark, rows), width=2, min_percent=55
    )
    assert_same_rows(
        clusters_df.select(RESULT_COLUMNS), brute_force_components(rows, 2, 55)
    )


def test_task_counts_multiple_buckets_with_single_shuffle(spark, monkeypatch, plans):
    monkeypatch.setattr(jaccard, "_SHINGLES_PER_BUCKET", 500)
    monkeypatch.setattr(jaccard, "_MOST_TASKS", 1)
    rows = make_near_duplicate_corpus()
    assert_same_rows(
        cluster_by_jaccard(create_documents_df(spark, rows)).select(RESULT_COLUMNS),
        brute_force_components(rows),
    )
    assert max(len(re.findall(r"Exchange [^\n]*bucket", plan)) for plan in plans) == 1


@pytest.fixture
def tile_rows(monkeypatch):
    """Record how many rows each join assigns to its tiles."""
    row_counts, original_tiles = [], jaccard._tiles

    def count_tile_rows(*args):
        row_counts.append((tiles_df := original_tiles(*args)).count())
        return tiles_df

    monkeypatch.setattr(jaccard, "_tiles", count_tile_rows)
    return row_counts


def test_tile_rows_scale_linearly_when_shared_paragraphs_connect_all_documents(
    spark, tile_rows
):
    rng = random.Random(2)
    for n_docs in (500, 2000):
        paragraphs = [" ".join(random_words(rng, 50)) for _ in range(n_docs // 4)]
        rows = [
            (doc_id, " ".join(rng.sample(paragraphs, 6))) for doc_id in range(n_docs)
        ]
        clusters_df = cluster_by_jaccard(
            create_documents_df(spark, [*rows, (n_docs, rows[7][1] + " more")]),
            block_size=64,
        )
        assert_same_rows(
            clusters_df.filter("n_links > 0").select("doc_id", "component_id"),
            [(7, 7), (n_docs, 7)],
        )
    assert tile_rows[1] < 4.6 * tile_rows[0]


def test_large_near_duplicate_cluster_is_tiled_roughly_once(spark, tile_rows):
    base_words = random_words(random.Random(3), 150)
    rows = [
        (i, " ".join([*base_words[: i % 150], f"edit{i}", *base_words[i % 150 + 1 :]]))
        for i in range(400)
    ]
    clusters_df = cluster_by_jaccard(create_documents_df(spark, rows), block_size=32)
    assert_same_rows(
        clusters_df.select("component_id", "n_links").distinct(), [(0, 399)]
    )
    assert tile_rows[0] < 1.5 * 400 * 400 / 32


def test_similarity_threshold_is_inclusive(spark):
    tokens = [f"w{i}" for i in range(104)]
    rows = [
        (1, " ".join(tokens)),
        (2, " ".join(tokens[:84])),
        (3, " ".join(tokens[21:])),
    ]
    clusters_df = cluster_by_jaccard(create_documents_df(spark, rows))
    assert_same_rows(
        clusters_df.select(RESULT_COLUMNS),
        [(1, 100, 1, 1), (2, 80, 1, 1), (3, 79, 3, 0)],
    )


def test_finds_links_when_all_unshared_shingles_are_in_prefix(spark):
    rows = []
    for size in range(1, 60):
        sorted_words = sorted(
            (f"w{size}x{i}" for i in range(size)),
            key=lambda word: shingle_hashes(word.encode(), 1)[0],
        )
        rows += [
            (2 * size, " ".join(sorted_words)),
            (2 * size + 1, " ".join(sorted_words[size // 5 :])),
        ]
    assert cluster_by_jaccard(create_documents_df(spark, rows), width=1).filter(
        "n_links = 1"
    ).count() == len(rows)


def test_sample_data_matches_reference(spark, samples):
    expected = brute_force_components(
        read_sample_rows(samples, "documents", "doc_id", "text")
    )
    assert sum(doc_id != component_id for doc_id, _, component_id, _ in expected) > 50
    assert_same_rows(near_duplicate_classes(spark, str(samples / "sf0.01")), expected)


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark, at_both_sizes):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(5, text), (3, text + " more"), (3, text + " more"), (None, text)]
    rows += [(3, "other"), (7, None), (8, ""), (None, "z")]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), [rows[1], *rows[4:]])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_input_and_blank_documents(spark, rows):
    assert_same_rows(
        cluster_by_jaccard(create_documents_df(spark, rows)).select(RESULT_COLUMNS),
        brute_force_components(rows),
    )


@given(
    *[st.sets(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300), min_size=1)] * 2
)
def test_bitmap_hamming_distance_never_exceeds_symmetric_difference(left, right):
    lengths = np.array([len(left), len(right)])
    bitmaps = fold_bitmaps(
        pa.chunked_array(
            [bitmap_signatures(np.array([*left, *right], np.int64), lengths)]
        ),
        lengths,
    )
    assert np.bitwise_count(bitmaps[0] ^ bitmaps[1]).sum() <= len(left ^ right)
