"""Tests for WARC files and their merged index, using round trips and an in-memory sort. All pages are synthetic."""

import gzip
import hashlib
import random
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.llm.captures import (
    read_capture_runs,
    forecast_merge,
    loser_tree_merge,
    merge_runs,
    url_key,
)
from tallyhouse.llm.jobs import archived_pages
from tallyhouse.llm.warc import format_record, parse_archive, write_archives
from tests.llm.support import create_df, create_pages_df, read_sample_rows
from tests.support import assert_same_rows

RESULT_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]
PAGE = {
    "page_id": 1,
    "url": "http://example.com/",
    "date": "2024-03-04T00:00:00Z",
    "payload": b"<p>hello</p>",
}


def reference_warc_records(rows):
    def build_record(page_id, payload):
        matching_ids = [
            other_id
            for other_id, _, html in rows
            if (html or "").encode() == payload and other_id is not None
        ]
        response_id = (
            max(matching_ids, default=None) if len(payload) >= 1000 else page_id
        )
        type_and_ref = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref

    return [build_record(page_id, (html or "").encode()) for page_id, _, html in rows]


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=9))
def test_loser_tree_merge_matches_stable_sort(runs):
    assert list(loser_tree_merge(runs)) == sorted(item for run in runs for item in run)


def test_forecast_merge_buffers_about_one_block_per_run():
    rng, n_read = random.Random(0), 0
    runs = [sorted(rng.choices(range(3_000), k=1_000)) for _ in range(7)]

    def iter_blocks():
        nonlocal n_read
        for block in sorted(
            run[start : start + 10] for run in runs for start in range(0, 1_000, 10)
        ):
            n_read += len(block)
            yield [((key,), key) for key in block]

    merged = []
    for batch in forecast_merge(iter_blocks(), at_once=50):
        assert n_read - len(merged) <= 50 + 10 * (len(runs) + 2)
        merged += batch
    assert merged == sorted(sum(runs, []))


def test_large_pages_respect_max_file_size_and_have_valid_offsets(spark, tmp_path):
    rows = [
        (n, f"x://{n}", random.Random(n).randbytes(20_000).hex()) for n in range(40)
    ]
    write_archives(
        create_pages_df(spark, rows),
        str(archive_dir := tmp_path / "archives"),
        max_file_bytes=100_000,
    )
    files = list(archive_dir.glob("*/part-*"))
    assert (
        10 <= len(files) <= 13 and max(file.stat().st_size for file in files) <= 100_000
    )
    (archive_dir / "plain.warc").write_bytes(
        gzip.decompress(b"".join(file.read_bytes() for file in files))
    )
    captures = merge_runs(read_capture_runs(spark, str(archive_dir))).collect()
    assert len(captures) == 2 * len(rows)
    for capture in captures:
        content = Path(capture.archive.removeprefix("file:")).read_bytes()
        [record] = parse_archive(
            content[capture.offset : capture.offset + capture.length]
        )
        assert record.page_id == capture.page_id


def test_edge_case_pages_round_trip_and_revisits_reference_their_response(
    spark, tmp_path, at_both_sizes
):
    large_html = "é" * 500
    small_html = "a" * 999
    adversarial_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0" * 40
    rows = [(n, "http://example.com/same", large_html) for n in range(30)] + [
        (None, None, large_html),
        (29, "", large_html),
    ]
    rows += [
        (40, "x://a\r\nWARC-Type: revisit", small_html),
        (41, None, small_html),
        *[(42, "no host", None)] * 2,
    ]
    rows += [
        (43, "x://b", adversarial_html),
        (44, "x://c", adversarial_html),
        (45, "x://huge", "ab" * 2**23),
    ]
    rows += [(None, "x://d", "z" * 1000)]
    archive_dir = tmp_path / "archives"
    write_archives(create_pages_df(spark, rows), str(archive_dir), records_per_file=9)
    captures_df = merge_runs(read_capture_runs(spark, str(archive_dir)))
    assert_same_rows(captures_df.select(RESULT_COLUMNS), reference_warc_records(rows))

    files = list(archive_dir.glob("*/part-*"))
    assert len(files) > 4 and all(file.name.endswith(".warc.gz") for file in files)
    records = [
        record
        for file in files
        for record in parse_archive(gzip.decompress(file.read_bytes()))
    ]
    response_ids = {
        record.headers["warc-record-id"]
        for record in records
        if record.headers["warc-type"] == "response"
    }
    assert {
        record.headers["warc-refers-to"]
        for record in records
        if record.refers_to is not None
    } <= response_ids
    # A capture's offset and length allow random access to its record.
    capture = captures_df.filter("page_id = 44").first()
    gzip_member = Path(capture.archive.removeprefix("file:")).read_bytes()[
        capture.offset : capture.offset + capture.length
    ]
    assert gzip.decompress(gzip_member).endswith(
        adversarial_html.encode() + b"\r\n\r\n"
    )


def test_captures_are_globally_sorted_and_hot_url_spans_shards(spark, tmp_path):
    urls = [
        (
            f"https://www.site{n % 37}.example.org/{n % 5}"
            if n % 3
            else "http://example.com/hot"
        )
        for n in range(900)
    ]
    rows = [
        (n, url, "", datetime(2024, 3, 1 + n * 7 % 28, n % 24))
        for n, url in enumerate(urls)
    ]
    pages_df = create_df(
        spark,
        "page_id long, url string, html string, at timestamp_ntz",
        rows,
        partitions=7,
    )
    write_archives(pages_df, str(tmp_path / "archives"), fetched_at=col("at"))
    runs = read_capture_runs(spark, str(tmp_path / "archives"))
    merged = merge_runs(runs, captures_per_shard=60, captures_at_once=9).collect()
    assert merged == sorted(merged, key=lambda row: (row.shard, row.position))
    expected = sorted(
        (url_key(url), f"{fetched_at.isoformat()}Z") for _, url, _, fetched_at in rows
    )
    assert [(row.url_key, row.captured_at) for row in merged] == expected
    assert max(Counter(row.shard for row in merged).values()) < 150


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("HTTP://user@WWW.Example.com:80/A?b=2&a=1#top", "com,example)/a?a=1&b=2"),
        ("https://m.example.org:8080", "org,example,m:8080)/"),
        (None, ""),
    ],
)
def test_url_key_canonicalizes_url(url, key):
    assert url_key(url) == key


def test_corrupt_records_raise_value_error():
    record = format_record(PAGE)
    # Deliberately truncated or corrupted records.
    for corrupted in (
        record[:-6],
        b"junk" + record,
        gzip.compress(record)[:-3],
        gzip.compress(record) + b"junk",
    ):
        with pytest.raises(ValueError, match="offset"):
            list(parse_archive(corrupted))
    with pytest.raises(ValueError, match="digest"):
        next(parse_archive(record.replace(b"hello", b"hallo"))).payload_summary()


def test_empty_input(spark, tmp_path):
    write_archives(create_pages_df(spark, []), str(tmp_path / "archives"))
    assert (
        merge_runs(read_capture_runs(spark, str(tmp_path / "archives"))).collect() == []
    )


def test_sample_data_matches_reference(spark, samples):
    expected = reference_warc_records(
        read_sample_rows(samples, "pages", "page_id", "url", "html")
    )
    assert_same_rows(
        archived_pages(spark, str(samples / "sf0.01")).select(RESULT_COLUMNS), expected
    )
