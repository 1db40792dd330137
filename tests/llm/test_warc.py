"""Tests for lossless WARC round trips and capture index ordering, using synthetic pages."""

import gzip
import hashlib
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from ledgerloom.llm import capture_index, warc
from tests.support import collect_sorted_rows

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
CAPTURE_SCHEMA = "page_id BIGINT, url STRING, date STRING, file STRING, offset BIGINT"


def test_pages_round_trip_and_only_large_duplicates_become_revisits(
    spark, frame, tmp_path
):
    large, small = "é" * 500, "x" * 999
    fake_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"
    html_bodies = [
        large,
        large,
        large,
        small,
        small,
        None,
        "",
        fake_record,
        "ab" * 9_000_000,
    ]
    pages = [
        (page_id, f"http://example.org/{page_id}", html)
        for page_id, html in enumerate(html_bodies)
    ]
    pages += [
        pages[2],
        (None, None, large),
        (20, "http://example.org/é b\r\nPage-ID: 1", "z"),
    ]
    archive_dir = tmp_path / "archives"
    warc.write_archives(frame(pages, PAGE_SCHEMA), str(archive_dir), records_per_file=3)
    captures = warc.read_archives(spark, str(archive_dir), with_payload=True).collect()

    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    assert Counter(capture.page_id for capture in captures) == Counter(
        page[0] for page in pages
    )
    for capture in captures:
        payload = payloads[capture.page_id]
        assert capture.payload_digest == hashlib.sha1(payload).hexdigest()
        assert capture.payload_bytes == len(payload)
        is_revisit = capture.page_id in (None, 0, 1)
        expected = ("revisit", 2, None) if is_revisit else ("response", None, payload)
        assert (capture.record_type, capture.refers_to, capture.payload) == expected
        gzip_member = (archive_dir / capture.file).read_bytes()[capture.offset :][
            : capture.length
        ]
        record = gzip.decompress(gzip_member)
        assert record.startswith(b"WARC/1.1\r\n")
        assert record.endswith(b"\r\n\r\n" + (capture.payload or b"") + b"\r\n\r\n")
    urls = {capture.page_id: capture.url for capture in captures}
    assert urls[None] == warc.UNKNOWN_URL
    assert urls[20] == "http://example.org/%C3%A9%20b%0D%0APage-ID:%201"


def test_timestamps_are_utc_and_reading_truncated_archive_raises(
    spark, frame, tmp_path
):
    archive_dir = tmp_path / "archives"
    capture_time = F.lit("2025-03-09 12:00:00+02:00").cast("timestamp")
    warc.write_archives(
        frame([(1, "a", "text")], PAGE_SCHEMA).coalesce(1),
        str(archive_dir),
        capture_time,
    )
    assert (
        warc.read_archives(spark, str(archive_dir)).first().date
        == "2025-03-09T10:00:00Z"
    )
    (archive,) = archive_dir.glob("*.warc.gz")
    (archive_dir / "cut.warc.gz").write_bytes(archive.read_bytes()[:-9])
    with pytest.raises(PythonException, match="ends inside the record"):
        warc.read_archives(spark, str(archive_dir)).collect()


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=12))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(capture_index.merge_runs(runs)) == sorted(sum(runs, []))


def test_index_is_globally_sorted_when_url_spans_range_partitions(frame):
    url_keys = {
        "https://WWW.Example.org:443/a/?y=1&x=2#top": "org,example)/a?x=2&y=1",
        "http://user@example.org/a?x=2&y=1": "org,example)/a?x=2&y=1",
        "http://example.org": "org,example)/",
        "http://example.org/\U0001f600": "org,example)/\U0001f600",
        "http://example.org/ｚ": "org,example)/ｚ",
        "http://m.example.com:8080/B": "com,example,m:8080)/B",
        None: ")/",
    }
    rng = random.Random(0)
    dates = ["2024-01-01T00:00:00Z", "2025-01-01T00:00:00Z"]
    rows = [
        (i - 150, rng.choice(list(url_keys)), rng.choice(dates), "f", i)
        for i in range(300)
    ]
    rows += rows[:5]
    index_df = capture_index.build_capture_index(
        frame(rows, CAPTURE_SCHEMA), run_rows=16, range_rows=25
    )

    expected, capture_counts = [], Counter()
    for entry in sorted(
        (url_keys[url], date, page_id) for page_id, url, date, _, _ in rows
    ):
        capture_counts[entry[0]] += 1
        expected.append(
            (capture_counts.total(), *entry, capture_counts[entry[0]], "extra")
        )
    assert (
        collect_sorted_rows(
            index_df, "position", "url_key", "date", "page_id", "capture_no", "row"
        )
        == expected
    )


def test_empty_input_returns_empty_index(spark, frame, tmp_path):
    warc.write_archives(frame([], PAGE_SCHEMA), str(tmp_path / "archives"))
    captures_df = warc.read_archives(spark, str(tmp_path / "archives"))
    assert capture_index.build_capture_index(captures_df).collect() == []
