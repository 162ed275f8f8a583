import gzip
import hashlib
import random
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldbook.llm.capture_index import loser_tree_merge, with_capture_history
from fieldbook.llm.queries import archived_pages
from fieldbook.llm.urls import url_key
from fieldbook.llm.warc import read_archives, with_revisits_resolved, write_archives
from tests.llm.support import (
    collect_and_check_conflicting_columns,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
RESULT_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def brute_force(pages):
    first_id_by_payload = {}
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        type_and_reference = (
            ("revisit", first_id_by_payload[payload])
            if len(payload) >= 100 and payload in first_id_by_payload
            else ("response", None)
        )
        first_id_by_payload.setdefault(payload, page_id)
        yield page_id, len(payload), hashlib.sha256(
            payload
        ).hexdigest(), *type_and_reference


@given(st.lists(st.lists(st.binary(max_size=1), max_size=8).map(sorted), max_size=11))
def test_loser_tree_merge_is_stable(runs):
    expected = sorted(
        (key, run_index) for run_index, run in enumerate(runs) for key in run
    )
    assert list(loser_tree_merge(runs)) == [run_index for _, run_index in expected]


def test_url_keys(spark):
    expected_keys = {
        "https://WWW.Example.com:443/A/?b=2&a=1#top": "com,example)/a?a=1&b=2",
        "http://someone@blog.example.com:8080": "com,example,blog:8080)/",
        "http://[::1]/x?": "[::1])/x",
        "not an address": ")/not an address",
        None: "",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert dict(urls_df.select("url", url_key(F.col("url"))).collect()) == expected_keys


def test_sample_matches_brute_force(spark, sample_dir, sample_table, plans):
    rows = archived_pages(spark, sample_dir).collect()
    assert_same_rows(
        [row[:5] for row in rows],
        brute_force(sample_table("pages", "page_id", "url", "html")),
    )
    assert [
        row.position for row in sorted(rows, key=lambda row: (row.url_key, row.page_id))
    ] == list(range(len(rows)))


def test_round_trip_with_revisits_and_edge_case_rows(spark, tmp_path):
    # Synthetic payload that itself looks like a WARC record.
    warc_like_payload = "WARC/1.1\r\nContent-Length: 0\r\n\r\n" * 5
    payloads = ["x" * 99, "é" * 50, warc_like_payload] * 3
    pages = [
        (50 - n, f"http://example.com/{n}", html) for n, html in enumerate(payloads)
    ] + [(None, "a\r\nb: c", warc_like_payload)]
    pages += [(page_id, None, html) for page_id, html in make_edge_case_rows()]
    archive_dir = tmp_path / "crawl"
    pages_df = add_conflicting_columns(spark.createDataFrame(pages, PAGES_SCHEMA))
    manifest = write_archives(pages_df, str(archive_dir), archive_bytes=1500).collect()
    assert len(manifest) > 4 and sum(row.n_records for row in manifest) == len(pages)

    # Orphan files left by a failed task must be ignored.
    (archive_dir / "stray.warc.gz").write_bytes(
        (archive_dir / manifest[0].archive).read_bytes()
    )
    records_df = read_archives(spark, str(archive_dir))
    assert_same_rows(records_df.select(RESULT_COLUMNS), brute_force(pages))
    resolved_df = with_revisits_resolved(records_df).select(
        "page_id", F.col("payload").cast("string")
    )
    assert_same_rows(resolved_df, [(page_id, html or "") for page_id, _, html in pages])

    rows, headers = records_df.collect(), []
    assert {"a%0D%0Ab:%20c", "about:blank"} < {row.url for row in rows}
    for row in rows:
        record = gzip.decompress(
            (archive_dir / row.archive).read_bytes()[
                row.offset : row.offset + row.length
            ]
        )
        header, block = record.split(b"\r\n\r\n", 1)
        headers.append(
            dict(
                line.split(": ", 1)
                for line in header.decode().removeprefix("WARC/1.1\r\n").split("\r\n")
            )
        )
        assert block[int(headers[-1]["Content-Length"]) :] == b"\r\n\r\n"
    digests = {
        header["WARC-Record-ID"]: header["WARC-Payload-Digest"] for header in headers
    }
    assert len(digests) == len(pages) and {
        header["WARC-Date"] for header in headers
    } == {"1970-01-01T00:00:00Z"}
    revisits = [header for header in headers if header["WARC-Type"] == "revisit"]
    assert all(
        digests[header["WARC-Refers-To"]] == header["WARC-Payload-Digest"]
        for header in revisits
    )


def test_timestamps_round_trip_and_truncated_archive_raises(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "http://example.com", generate_text(0, 500))], PAGES_SCHEMA
    )
    (manifest_entry,) = write_archives(
        pages_df, str(tmp_path / "crawl"), F.timestamp_seconds(F.lit(972_797_400))
    ).collect()
    assert (
        read_archives(spark, str(tmp_path / "crawl"))
        .select(F.unix_seconds("captured_at"))
        .first()[0]
        == 972_797_400
    )
    archive_path = tmp_path / "crawl" / manifest_entry.archive
    archive_path.write_bytes(archive_path.read_bytes()[:-20])
    with pytest.raises(Exception, match="cut off"):
        read_archives(spark, str(tmp_path / "crawl")).collect()


def test_capture_history_continues_across_range_partitions(spark):
    rng = random.Random(0)
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    paths = (
        ["hot"] * 400 + [f"p{rng.randrange(150)}" for _ in range(600)] + ["é", "hot/er"]
    )
    captures = [
        (
            f"http://example.com/{path}",
            epoch + timedelta(days=rng.randint(-9, 9)),
            n - 500,
            "a",
            0,
        )
        for n, path in enumerate(paths)
    ]
    captures += [captures[0]] * 2 + [(None, None, None, None, None)]
    schema = "url string, captured_at timestamp, page_id bigint, archive string, offset bigint"
    captures_df = add_conflicting_columns(
        spark.createDataFrame(captures, schema).repartition(7)
    )
    rows = collect_and_check_conflicting_columns(
        with_capture_history(captures_df, captures_per_range=50)
    )
    rows.sort(key=lambda row: row.position)
    assert [row.position for row in rows] == list(range(len(captures)))
    assert [row.page_id for row in rows] == [
        None,
        *(capture[2] for capture in sorted(captures[:-1])),
    ]
    expected_numbering = [
        (n + 1, n_captures)
        for n_captures in Counter(row.url_key for row in rows).values()
        for n in range(n_captures)
    ]
    assert [(row.capture_number, row.n_captures) for row in rows] == expected_numbering
