"""Tests that archives are standard WARC and any byte-range split reads each record exactly once."""

import gzip
import hashlib
import io
import random
import tracemalloc

import pytest

from filmloom.errors import TableExistsError
from filmloom.llm.queries import archived_pages
from filmloom.llm.warc import read_warc, write_warc
from filmloom.llm.warc_records import (
    GZIP_MAGIC,
    ArchiveReader,
    CorruptArchiveError,
    gzip_member,
)
from filmloom.session import create_small_df
from filmloom.statements import load_statement
from tests.llm.support import assert_matches_corpus_sql, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_gzip_member(block: bytes, level: int = 6) -> bytes:
    content = gzip.decompress(gzip_member({"WARC-Type": "resource"}, block))
    return gzip.compress(content, level)


def read_blocks_by_range(content: bytes, step: int) -> list[bytes]:
    reader = ArchiveReader("test", io.BytesIO(content), len(content))
    starts = range(0, len(content), step)
    return [
        record.block
        for start in starts
        for record in reader.records(start, start + step)
    ]


@pytest.mark.parametrize("step", [1, 2, 97, 8192, 70_000, 10**6])
def test_each_record_is_read_by_the_split_containing_its_start(step):
    # Synthetic payloads that look like record boundaries: gzip magic bytes, a gzip file and a
    # nested archive, all stored without compression.
    noise = random.Random(1).randbytes(100_000 if step > 2 else 10)
    nested_archive = make_gzip_member(b"inner") * (1500 if step > 100 else 3)
    blocks = [
        b"",
        GZIP_MAGIC * 5,
        gzip.compress(b"no record"),
        nested_archive,
        noise,
        b"\r\n\r\n",
        nested_archive,
    ]
    assert (
        read_blocks_by_range(
            b"".join(make_gzip_member(block, 0) for block in blocks), step
        )
        == blocks
    )


@pytest.mark.parametrize("step", [50, 333, 10**6])
def test_corrupt_archive_raises_for_any_split_size(step):
    # Simulated corruption: a modified byte, a truncated file, and multiple records in one member.
    valid_archive = b"".join(make_gzip_member(b"record %d" % i) for i in range(20))
    single_member = gzip.compress(gzip.decompress(valid_archive))
    for corrupted in (
        valid_archive[:700] + b"?" + valid_archive[701:],
        valid_archive[:-3],
        single_member,
    ):
        with pytest.raises(CorruptArchiveError):
            read_blocks_by_range(corrupted, step)


@pytest.mark.parametrize(
    "head",
    [b"no record", b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 5\r\n\r\n"],
)
def test_gzip_file_in_payload_is_not_decompressed(head):
    # Synthetic decompression bomb: the payload would expand to 60 MB.
    blocks = [gzip.compress(head + bytes(60 << 20), 9), b"after"]
    content = b"".join(make_gzip_member(block, 0) for block in blocks)
    tracemalloc.start()
    try:
        assert read_blocks_by_range(content, 16) == blocks
        assert tracemalloc.get_traced_memory()[1] < 25 << 20
    finally:
        tracemalloc.stop()


def test_header_values_overflowing_int64_are_null(spark, tmp_path):
    # Synthetic headers that a misbehaving server might send.
    headers = {
        "WARC-Type": "revisit",
        "Content-Type": "application/http",
        "Page-ID": 2**63,
    }
    http_head = b"HTTP/1.1 200 OK\r\nContent-Length: 9999999999999999999\r\n\r\n"
    (tmp_path / "crawl.warc.gz").write_bytes(gzip_member(headers, http_head))
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path)), "page_id", "payload_bytes"
    ) == [(None, None)]


def test_edge_case_pages_round_trip(spark, tmp_path, as_if_large):
    large_html = "é" * 500
    small_html = "x" * 999
    long_html = random.Random(2).randbytes(30_000).hex()
    rows = [
        (1, "http://a.example/", large_html, 7),
        (None, "http://b.example/", large_html, 7),
        (7, "http://c.example/", large_html, None),
        (7, "http://c.example/", large_html, None),
        (2, "http://d.example/x y\r\nWARC-Type: forged", small_html, None),
        (3, None, small_html, None),
        (-4, "http://é.example/", None, None),
        (5, "", long_html, None),
    ]
    archive_dir = f"{tmp_path}/an archive"
    write_warc(
        with_conflicting_columns(
            create_small_df(spark, [r[:3] for r in rows], PAGES_SCHEMA)
        ),
        archive_dir,
    )
    records = read_warc(spark, archive_dir, split_bytes=5000).collect()

    def build_expected_row(page_id, url, html, refers_to):
        payload = (html or "").encode()
        type_and_payload = ("revisit", None) if refers_to else ("response", payload)
        return (
            page_id,
            refers_to,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_payload,
        )

    columns = (
        "page_id",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "payload",
    )
    assert_same_rows(
        [[r[name] for name in columns] for r in records],
        [build_expected_row(*r) for r in rows],
    )
    records_by_id = {record.page_id: record for record in records}
    assert (
        records_by_id[1].headers["warc-refers-to"]
        == records_by_id[7].headers["warc-record-id"]
    )
    assert records_by_id[2].url == "http://d.example/x%20y%0D%0AWARC-Type:%20forged"
    assert records_by_id[3].url == "about:blank"


def test_archive_is_standard_gzip_and_is_never_overwritten(spark, tmp_path):
    pages_df = create_small_df(spark, [(1, "http://a.example/", "<p>")], PAGES_SCHEMA)
    assert collect_sorted_rows(write_warc(pages_df, str(tmp_path)), "records") == [(1,)]
    (archive_path,) = tmp_path.iterdir()
    content = gzip.decompress(archive_path.read_bytes())
    assert content.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert content.endswith(b"Content-Length: 3\r\n\r\n<p>\r\n\r\n")
    with pytest.raises(TableExistsError):
        write_warc(pages_df, str(tmp_path))


def test_empty_input_writes_no_records(spark, tmp_path):
    write_warc(create_small_df(spark, [], PAGES_SCHEMA), f"{tmp_path}/none")
    assert read_warc(spark, f"{tmp_path}/none").collect() == []


def test_archived_pages_matches_reference_sql(spark, sample_dir):
    records_df = archived_pages(spark, sample_dir)
    assert_matches_corpus_sql(records_df, load_statement("archived_pages"), sample_dir)
