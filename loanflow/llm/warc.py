"""Write web pages to indexed WARC 1.1 archives, and read selected records using the index.

Each record is a separate gzip member, so it can be read from its offset and length alone. The index
is a regular Parquet table: filter or join it, then pass the result to `read_records`.

Tasks access the archives through `pyarrow.fs`, which must be able to open the folder. Each task
attempt writes its own files, and only files listed in the committed index are part of the archive.
"""

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from loanflow.llm.batches import (
    Batches,
    split_batches,
    map_batches,
    iter_rows,
    encode_utf8,
)
from loanflow.llm.parts import to_arrow_uri
from loanflow.llm.shuffles import shuffle_cleanup, materialize
from loanflow.operators.frames import (
    derive_columns,
    null_safe_join,
    project_columns,
    salted_join,
    summarize,
)
from loanflow.schemas import to_ddl
from loanflow.sources.folders import qualify_path
from loanflow.sources.tables import read_table, store

FILE_BYTES = 1 << 30
FILE_RECORDS = 100_000
STRIPE_BYTES = 4 << 20
MAX_GAP = 64 << 10
MAX_READ = 1 << 20
GZIP_LEVEL = 3
# The WARC 1.1 revisit profile for records whose payload duplicates that of another record.
REVISIT_PROFILE_URI = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URL_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="

INDEX_COLUMNS = {
    "page_id": "bigint",
    "url": "string",
    "payload_digest": "string",
    "record_type": "string",
    "file": "string",
    "offset": "bigint",
    "length": "bigint",
}
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one WARC record per row of integer `page_id`, `url` and `html`, and return the index.

    Payloads of at least `min_revisit_bytes` are deduplicated: rows with the smallest id become
    response records, and the rest become revisit records with no payload. Null `html` is treated as
    empty. Rows with a null id are always responses, duplicate rows produce duplicate records, and
    other columns are ignored. Files roll over at `file_bytes`. A rerun overwrites the index.
    """
    spark = pages.sparkSession
    records = project_columns(
        pages, "html", page_id="bigint(page_id)", url="string(url)"
    )
    records = derive_columns(
        records.withColumn("html", encode_utf8("html")), sha1="unhex(sha1(html))"
    )
    revisits = materialize(_find_revisits(records, min_revisit_bytes))
    write_partition = partial(
        _write_files,
        folder=to_arrow_uri(qualify_path(spark, f"{folder}/archives")),
        date=datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        file_bytes=file_bytes,
    )
    index = map_batches(
        null_safe_join(records, revisits, ["page_id", "sha1"], "left"),
        write_partition,
        to_ddl(INDEX_COLUMNS),
    )
    with shuffle_cleanup(spark):
        return store(index, f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index that `write_archives` wrote to `folder`."""
    return read_table(spark, f"{folder}/index", INDEX_COLUMNS)


def read_records(
    index_entries: DataFrame, folder: str, max_gap: int = MAX_GAP
) -> DataFrame:
    """Read the records referenced by `index_entries`, returning one row per entry.

    Byte ranges are sorted, and those at most `max_gap` apart are coalesced into one read. A
    response's length and digest are computed from its `payload`, and a mismatch with its headers
    raises an error. A revisit has a null payload and reports the length and digest of the record
    identified by `refers_to`.
    """
    stripes = project_columns(
        index_entries, "file", "offset", "length", stripe=f"offset DIV {STRIPE_BYTES}"
    )
    # Index rows are much smaller than their records, so Spark must not coalesce these partitions.
    num_partitions = int(
        index_entries.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sorted_entries = stripes.repartition(
        num_partitions, "file", "stripe"
    ).sortWithinPartitions("file", "offset")
    archives_uri = to_arrow_uri(
        qualify_path(index_entries.sparkSession, f"{folder}/archives")
    )
    return map_batches(
        sorted_entries,
        partial(_read_files, folder=archives_uri, max_gap=max_gap),
        RECORD_SCHEMA,
    )


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap: int, max_read: int = MAX_READ
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (start, end) ranges into reads. Only single-range reads may exceed `max_read`."""
    range_group = []
    for start, end in ranges:
        if range_group and (
            start - range_group[-1][1] > max_gap or end - range_group[0][0] > max_read
        ):
            yield range_group
            range_group = []
        range_group.append((start, end))
    if range_group:
        yield range_group


def _find_revisits(records: DataFrame, min_bytes: int) -> DataFrame:
    """Map each (`page_id`, `sha1`) with a duplicate payload to its lowest-id `original` page."""
    eligible = records.filter(f"page_id IS NOT NULL AND length(html) >= {min_bytes}")
    digests = materialize(eligible.drop("html"))
    originals = summarize(
        digests, ["sha1"], original="min(struct(page_id, url))", last="max(page_id)"
    )
    duplicated_payloads = originals.filter("last > original.page_id")
    revisits = salted_join(
        digests, duplicated_payloads, "sha1", "inner", vary=["page_id"]
    )
    revisits = revisits.filter("page_id > original.page_id")
    return revisits.select("page_id", "sha1", "original").distinct()


def _write_files(batches: Batches, folder: str, date: str, file_bytes: int):
    pages = iter_rows(split_batches(batches, MAX_READ, "html"))
    for first_page in pages:
        fs, path = FileSystem.from_uri(folder)
        fs.create_dir(path)
        filename = f"{uuid.uuid4().hex}.warc.gz"
        entries = []
        with fs.open_output_stream(f"{path}/{filename}", compression=None) as file:
            offset = file.write(_build_warcinfo_record(filename, date))
            for page in chain([first_page], pages):
                record_type = "revisit" if page["original"] else "response"
                length = file.write(_build_page_record(page, record_type, date))
                digest = _encode_base32(page["sha1"])
                entries.append(
                    (
                        page["page_id"],
                        page["url"],
                        digest,
                        record_type,
                        filename,
                        offset,
                        length,
                    )
                )
                offset += length
                if offset >= file_bytes or len(entries) == FILE_RECORDS:
                    break
        yield zip(*entries)


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    warc_headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_record(
        warc_headers, b"software: loanflow\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict, record_type: str, date: str) -> bytes:
    digest = _encode_base32(page["sha1"])
    original = page["original"]
    warc_headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _make_record_id(f"{page['page_id']} {page['url']} {digest}"),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["html"]),
    }
    if not original:
        return _build_gzip_record(
            warc_headers,
            _format_headers("HTTP/1.1 200 OK", http_headers) + page["html"],
        )
    warc_headers |= {
        "WARC-Profile": REVISIT_PROFILE_URI,
        "WARC-Refers-To": _make_record_id(
            f"{original['page_id']} {original['url']} {digest}"
        ),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _build_gzip_record(
        warc_headers, _format_headers("HTTP/1.1 200 OK", http_headers)
    )


def _read_files(batches: Batches, folder: str, max_gap: int):
    for filename, entries in groupby(iter_rows(batches), itemgetter("file")):
        fs, path = FileSystem.from_uri(folder)
        ranges = (
            (entry["offset"], entry["offset"] + entry["length"]) for entry in entries
        )
        with fs.open_input_file(f"{path}/{filename}") as file:
            for range_group in coalesce_ranges(ranges, max_gap):
                yield zip(*_fetch_records(file, range_group))


def _fetch_records(
    file: pa.NativeFile, ranges: list[tuple[int, int]]
) -> Iterator[tuple]:
    base_offset = ranges[0][0]
    data = file.read_at(ranges[-1][1] - base_offset, base_offset)
    for start, end in ranges:
        yield _parse_record(
            gzip.decompress(data[start - base_offset : end - base_offset])
        )


def _parse_record(record: bytes) -> tuple:
    warc_headers, body = _parse_headers(record)
    http_headers, payload = _parse_headers(body[: int(warc_headers["Content-Length"])])
    record_type = warc_headers["WARC-Type"]
    payload_size = int(http_headers["Content-Length"])
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if record_type == "revisit":
        payload = None
    elif (len(payload), _encode_base32(hashlib.sha1(payload).digest())) != (
        payload_size,
        digest,
    ):
        raise ValueError(
            f"record {warc_headers['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(warc_headers[name]) if name in warc_headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return (
        page_id,
        warc_headers["WARC-Target-URI"],
        record_type,
        refers_to,
        payload_size,
        digest,
        payload,
    )


def _build_gzip_record(headers: dict, block: bytes) -> bytes:
    record = (
        _format_headers("WARC/1.1", headers | {"Content-Length": len(block)})
        + block
        + b"\r\n\r\n"
    )
    return gzip.compress(record, GZIP_LEVEL, mtime=0)


def _format_headers(start_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(b"\r\n\r\n")
    return (
        dict(line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]),
        body,
    )


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode URL characters that are unsafe in a header. The index keeps the raw URL."""
    return quote(url or "about:blank", safe=URL_SAFE_CHARS)


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()
