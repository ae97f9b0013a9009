"""All pages and archive corruption in these tests are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardledger.llm import warc_format
from cardledger.llm.warc import read_archives, resolve_revisits, write_archives
from cardledger.llm.warc_format import (
    CorruptArchiveError,
    CorruptRegion,
    encode_record,
    read_records,
    salvage_records,
)
from tests.support import bag, make_dataframe, rows

PAGE_SCHEMA = "page_id bigint, url string, html string"
RANDOM_BYTES = random.Random(0).randbytes(70_000)
CONTENT_BLOCKS = [
    b"",
    b"\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    gzip.compress(b"inner"),
    RANDOM_BYTES,
]


def make_modified_record(old, new):
    return gzip.compress(
        gzip.decompress(
            encode_record({"WARC-Type": "resource"}, b"some content")
        ).replace(old, new)
    )


@pytest.mark.parametrize(
    ("read_bytes", "inflate_bytes"), [(1, 1 << 20), (1 << 14, 7), (1 << 20, 1 << 20)]
)
def test_records_are_framed_by_content_length_regardless_of_buffer_size(
    monkeypatch, read_bytes, inflate_bytes
):
    monkeypatch.setattr(warc_format, "READ_BYTES", read_bytes)
    monkeypatch.setattr(warc_format, "INFLATE_BYTES", inflate_bytes)
    archive = b"".join(
        encode_record({"WARC-Type": "resource"}, block) for block in CONTENT_BLOCKS
    )
    records = list(read_records(io.BytesIO(archive)))
    assert [record.block for record in records] == CONTENT_BLOCKS
    assert [
        next(read_records(io.BytesIO(archive[record.offset :]))).block
        for record in records
    ] == CONTENT_BLOCKS


def test_verifies_third_party_record_with_folded_headers_and_base32_digest():
    def make_archive(payload):
        block = b"HTTP/1.1 200 OK\r\n\r\n" + payload
        digest = base64.b32encode(hashlib.sha1(b"hello").digest())
        header = b"WARC/1.0\r\ncontent-type: application/http;\r\n\tmsgtype=response\r\nWARC-Payload-Digest: sha1:%s"
        rest = b"\r\nCONTENT-LENGTH: %d\r\n\r\n%s\r\n\r\n" % (len(block), block)
        return io.BytesIO(gzip.compress(header % digest + rest))

    assert [record.payload for record in read_records(make_archive(b"hello"))] == [
        b"hello"
    ]
    with pytest.raises(CorruptArchiveError, match="payload-digest"):
        list(read_records(make_archive(b"jello")))


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (make_modified_record(b"some", b"same"), "block-digest"),
        (make_modified_record(b"Length: 12", b"Length: 11"), "does not end where"),
        (make_modified_record(b"Length: 12", b"Length: 99"), "does not end where"),
        (make_modified_record(b"Length: 12", b"Length: -1"), "no valid Content-Length"),
        (make_modified_record(b"WARC/1.1", b"HTTP/1.1"), "WARC version"),
        (encode_record({}, b"cut short")[:-3], "ends inside"),
        (b"not gzip at all", "header check"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corruption_error_includes_byte_offset(damaged, problem):
    valid_record = encode_record({}, b"fine")
    with pytest.raises(
        CorruptArchiveError, match=f"byte {len(valid_record)}: .*{problem}"
    ):
        list(read_records(io.BytesIO(valid_record + damaged)))


@pytest.mark.parametrize("read_bytes", [1, 1 << 14])
def test_salvage_skips_only_the_truncated_or_corrupted_record(monkeypatch, read_bytes):
    monkeypatch.setattr(warc_format, "READ_BYTES", read_bytes)
    first, middle, last = (
        encode_record({}, block) for block in (b"first", b"middle", b"last")
    )
    # The 10-byte gzip member header is not checksummed, and readers ignore most of it.
    for offset in (1, *range(10, len(middle))):
        for corrupted in (
            middle[:offset],
            middle[:offset] + bytes([middle[offset] ^ 0xFF]) + middle[offset + 1 :],
        ):
            before, corrupt_region, after = salvage_records(
                io.BytesIO(first + corrupted + last)
            )
            assert (before.block, after.block, after.offset) == (
                b"first",
                b"last",
                len(first + corrupted),
            )
            assert isinstance(
                corrupt_region, CorruptRegion
            ) and corrupt_region.offset == len(first)


def test_salvage_read_reports_each_corrupt_region_once_and_default_read_fails(
    spark, tmp_path
):
    valid_record = encode_record({"WARC-Type": "response"}, b"fine")
    invalid_gzip_headers = b"\x1f\x8b\x08\xff" * 5
    (tmp_path / "empty.warc.gz").touch()
    (tmp_path / "damaged.warc.gz").write_bytes(
        invalid_gzip_headers + valid_record + valid_record[:-3]
    )
    records = read_archives(spark, str(tmp_path), salvage=True)
    assert rows(records.select("offset", "payload", F.col("damage").isNotNull())) == [
        (0, None, True),
        (20, b"fine", False),
        (20 + len(valid_record), None, True),
    ]
    assert rows(resolve_revisits(records), "payload") == [(b"fine",)]
    with pytest.raises(Exception, match="damaged.warc.gz: record at byte 0"):
        rows(read_archives(spark, str(tmp_path)))


def test_edge_case_pages_round_trip_with_large_duplicates_stored_as_revisits(
    spark, as_if_large, tmp_path
):
    at_limit = "é" * 50
    below_limit = "x" * 99
    long_html = "<p>\r\n\r\n\x00😀</p>" * 200_000
    revisits = [
        (page_id, "http://a.example/", at_limit, "revisit", 7)
        for page_id in (None, 8, 8, *range(100, 140))
    ]
    expected = [
        *revisits,
        (7, "http://a.example/", at_limit, "response", None),
        (7, "http://a.example/", at_limit, "response", None),
        (1, None, below_limit, "response", None),
        (2, "", below_limit, "response", None),
        (3, "http://a.example/\r\n\r\nWARC-Type: revisit", None, "response", None),
        (4, "http://é.example/a b", "", "response", None),
        (None, None, long_html, "response", None),
    ]
    pages = make_dataframe(
        spark, PAGE_SCHEMA, [page[:3] for page in expected]
    ).withColumns({"digest": F.lit(1), "payload": F.lit(2)})
    folder = str(tmp_path / "a crawl")
    assert write_archives(pages, folder) == len(expected)
    assert bag(
        resolve_revisits(read_archives(spark, folder)),
        "page_id payload record_type refers_to",
    ) == Counter(
        (page_id, (html or "").encode(), record_type, refers_to)
        for page_id, _, html, record_type, refers_to in expected
    )
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "a crawl").glob("*.warc.gz")
    )
    assert archive_bytes.count(at_limit.encode()) == 2
    with pytest.raises(FileExistsError):
        write_archives(pages, folder)


def test_empty_input_writes_no_records(spark, tmp_path):
    assert (
        write_archives(make_dataframe(spark, PAGE_SCHEMA, []), str(tmp_path / "crawl"))
        == 0
    )
    assert rows(resolve_revisits(read_archives(spark, str(tmp_path / "crawl")))) == []
