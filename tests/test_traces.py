"""Tests for content-defined chunking and the deduplicated trace archive, using synthetic stack traces."""

import json
import random
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.functions.chunks import chunk_texts
from tallyhouse.plans.activity.traces import archive_traces, restore_traces
from tallyhouse.sources.stored import StoredTable
from tests.support import assert_same_rows, write_input_file


def chunk_text(text, radius=64):
    return chunk_texts([text.encode()], radius)[2].to_pylist()


def random_stack_frames(rng, n_frames):
    return "".join(f" at café.step{rng.randrange(10**6)}()\n" for _ in range(n_frames))


@given(
    st.lists(st.text("abé🎁\0", min_size=1, max_size=200), min_size=1, max_size=4),
    st.integers(1, 20),
)
def test_chunking_round_trips_and_is_independent_of_other_texts_in_batch(texts, radius):
    text_indices, chunk_numbers, chunks = chunk_texts(
        [text.encode() for text in texts], radius
    )
    chunks_per_text = [chunk_text(text, radius) for text in texts]
    assert list(map("".join, chunks_per_text)) == texts
    expected = [
        (text_index, chunk_number, chunk)
        for text_index, text_chunks in enumerate(chunks_per_text)
        for chunk_number, chunk in enumerate(text_chunks, start=1)
    ]
    assert list(zip(text_indices, chunk_numbers, chunks.to_pylist())) == expected


def test_insertion_changes_only_nearby_chunks():
    rng = random.Random(0)
    original_chunks = chunk_text(text := random_stack_frames(rng, 2000))
    assert 100 < len(text) / len(original_chunks) < 160
    for offset in rng.sample(range(len(text)), 50):
        assert (
            1
            <= len(
                set(chunk_text(f"{text[:offset]}inserted{text[offset:]}"))
                - set(original_chunks)
            )
            <= 3
        )


def test_chunk_size_is_bounded_for_repetitive_text():
    assert (
        max(len(chunk.encode()) for chunk in chunk_text("語" * 50_000)) <= 16 * 64 + 3
    )


def test_archive_restores_all_traces_and_reports_shared_chunk_stats(spark, tmp_path):
    rng = random.Random(1)
    store_dir = str(tmp_path / "store")
    common_frames = random_stack_frames(rng, 60)
    traces = {
        n: random_stack_frames(rng, n % 5) + common_frames * (1 + n % 2)
        for n in range(40)
    }
    events = [
        {"event_id": n, "props": json.dumps({"trace": trace})}
        for n, trace in traces.items()
    ]
    props_without_trace = [None, '{"trace": ""}', '{"trace": "cut']
    events += [
        {"event_id": 50 + n, "props": props}
        for n, props in enumerate(props_without_trace)
    ]
    for batch in (events[:25] + events[:3], events[20:]):
        shared_chunks_df = archive_traces(
            spark, write_input_file(tmp_path, "activity_log", batch), store_dir
        )
    assert_same_rows(restore_traces(spark, store_dir), traces.items())
    occurrence_counts, trace_counts = (
        Counter(
            c for trace in traces.values() for c in collection_type(chunk_text(trace))
        )
        for collection_type in (list, set)
    )
    assert_same_rows(
        shared_chunks_df,
        [
            (c, n, occurrence_counts[c], (occurrence_counts[c] - 1) * len(c.encode()))
            for c, n in trace_counts.items()
            if n > 1
        ],
    )
    stored_chunks = [
        row.chunk for row in StoredTable(spark, f"{store_dir}/chunks").read().collect()
    ]
    assert (
        sorted(stored_chunks) == sorted(occurrence_counts)
        and len("".join(stored_chunks)) < len("".join(traces.values())) / 5
    )
