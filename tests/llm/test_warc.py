"""Test WARC archives with write/read round trips and by parsing the files sequentially."""

import base64
import gzip
import hashlib
import re

import pytest

from loanflow.llm.parts import to_arrow_uri
from loanflow.llm.warc import coalesce_ranges, read_index, read_records, write_archives
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic pages, some of which contain text that mimics WARC syntax.
PAGES = [
    (5, "https://example.org/a", "<p>é</p>"),
    (2, "https://example.org/b c\r\nWARC-Type: revisit", "<p>é</p>"),
    (9, None, "<p>é</p>"),
    (9, None, "<p>é</p>"),
    (None, "https://example.org/", "<p>é</p>"),
    (3, "https://example.org/c", None),
    (4, "", ""),
    (6, "https://example.org/d", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (7, "https://example.org/e", generate_text(1, 400_000)),
]


def expected_records(min_bytes):
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        original_id = min(
            i for i, _, other in PAGES if i and (other or "") == (html or "")
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if page_id not in (None, original_id) and len(payload) >= min_bytes:
            yield page_id, "revisit", original_id, len(payload), digest, None
        else:
            yield page_id, "response", None, len(payload), digest, payload


@pytest.mark.parametrize("min_bytes", [0, 1])
def test_all_pages_round_trip(spark, as_if_large, tmp_path, min_bytes):
    output_dir = str(tmp_path / "web archive")
    pages = with_conflicting_columns(
        create_documents_df(spark, PAGES, PAGE_SCHEMA), "sha1", "original", "offset"
    )
    records = read_records(
        write_archives(pages, output_dir, min_bytes, file_bytes=900), output_dir
    )
    actual = map(tuple, records.drop("url").collect())
    assert sorted(actual, key=repr) == sorted(expected_records(min_bytes), key=repr)


def test_files_contain_valid_warc_records_matching_index(spark, tmp_path):
    write_archives(create_documents_df(spark, PAGES, PAGE_SCHEMA), str(tmp_path))
    headers = []
    for path in (tmp_path / "archives").iterdir():
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            version, *lines = header.decode().split("\r\n")
            headers.append(dict(line.split(": ", 1) for line in lines))
            remaining = remaining[int(headers[-1]["Content-Length"]) :]
            assert (version, remaining[:4]) == ("WARC/1.1", b"\r\n\r\n")
            remaining = remaining[4:]
    headers_by_page = {header.get("Page-ID"): header for header in headers}
    assert (
        headers_by_page["5"]["WARC-Refers-To"] == headers_by_page["2"]["WARC-Record-ID"]
    )
    assert not re.search(r"\s", headers_by_page["2"]["WARC-Target-URI"])

    index = read_index(spark, str(tmp_path))
    assert (
        index.count()
        == sum(header["WARC-Type"] != "warcinfo" for header in headers)
        == len(PAGES)
    )
    selected_df = read_records(
        index.filter("url LIKE '%/d' OR page_id = 2"), str(tmp_path), max_gap=0
    )
    assert {row.payload.decode() for row in selected_df.collect()} == {
        PAGES[1][2],
        PAGES[7][2],
    }


def test_nearby_ranges_are_coalesced_up_to_max_read_size():
    ranges = [(0, 10), (0, 10), (15, 30), (36, 40), (40, 90), (90, 500)]
    reads = list(coalesce_ranges(ranges, max_gap=5, max_read=100))
    assert reads == [ranges[:3], ranges[3:5], ranges[5:]]


def test_hadoop_schemes_for_s3_are_translated():
    assert (
        to_arrow_uri("s3a://crawl/s3a:")
        == to_arrow_uri("s3n://crawl/s3a:")
        == "s3://crawl/s3a:"
    )
    assert to_arrow_uri("hdfs://cluster/crawl") == "hdfs://cluster/crawl"


def test_empty_table(spark, tmp_path):
    index = write_archives(create_documents_df(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert read_records(index, str(tmp_path)).collect() == []
