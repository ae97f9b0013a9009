"""Read and write WARC archives of web pages, with payload deduplication.

Each task streams its own file to or from shared storage, so archive size is not limited by memory.
"""

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.files import create_file, create_folder, open_file
from cardledger.llm.tasks import map_partitions
from cardledger.llm.warc_format import (
    CorruptArchiveError,
    CorruptRegion,
    WarcRecord,
    encode_record,
    read_records,
    salvage_records,
)
from cardledger.operators.joins import skew_lookup_join
from cardledger.sinks.folders import Folder
from cardledger.sinks.scratch import materialize
from cardledger.sinks.task_files import BUFFER_BYTES

MIN_REVISIT_BYTES = 100
# The standard WARC profile for a record whose payload duplicates an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_HEADER = "WARC-Page-ID"

_HEADER_FIELDS = (
    "type",
    "record-id",
    "refers-to",
    "page-id",
    "target-uri",
    "date",
    "payload-digest",
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> int:
    """Write one record per row (`page_id`, `url`, `html`) to a new folder and return the record count.

    The payload is the UTF-8 html, or empty if null. Payloads of at least `min_revisit_bytes` are deduplicated:
    the page with the smallest id is written as a `response` and its duplicates as `revisit` records that
    refer to it. Rows tied for the smallest id are all responses. A page with a null id revisits a duplicate
    with an id, if one exists. A null url is written as `about:blank`. `_SUCCESS` marks a complete folder.

    Args:
        captured_at: the capture date of every record; defaults to the current time.
    """
    spark = pages.sparkSession
    folder = create_folder(spark, folder)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.coalesce(
            F.make_valid_utf8(F.col("url").cast("string")), F.lit("about:blank")
        ).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    by_digest = hashed_pages.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = by_digest.agg(
        F.min("page_id").alias("original_id"), F.count("*").alias("copies")
    ).filter("copies > 1")
    joined = skew_lookup_join(
        hashed_pages,
        materialize(originals.drop("copies"), "originals"),
        ["digest"],
        row_id="page_id",
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    record_counts = map_partitions(
        joined.select(
            F.spark_partition_id(), "page_id", "url", "payload", "digest", "original_id"
        ),
        partial(_write_archive, folder=folder, date=date),
        "records bigint",
    )
    total = record_counts.agg(F.sum("records")).first()[0] or 0
    Folder(spark, folder).mark("_SUCCESS")
    return total


def read_archives(
    spark: SparkSession, folder: str, with_payloads: bool = True, salvage: bool = False
) -> DataFrame:
    """Read all records from the `.warc.gz` files under a folder. A corrupt record raises `CorruptArchiveError`.

    The columns are `path`, `offset`, `record_type`, `record_id`, `refers_to_record`, `page_id` (null in
    third-party archives), `url`, `date`, `payload_digest` (from the header; verified if the record contains the
    payload), `payload_bytes`, `payload` (null unless `with_payloads`) and `damage`. A revisit's payload is empty.

    Args:
        salvage: skip corrupt data instead of raising. Each corrupt region then produces a row with only its
            `path`, its `offset` and an error message in `damage`, which is null for valid records.
    """
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return map_partitions(
        files.select("path"),
        partial(_read_archives, with_payloads=with_payloads, salvage=salvage),
        "path string, offset bigint, record_type string, record_id string, refers_to_record string, page_id string, "
        "url string, date string, payload_digest string, payload_bytes bigint, payload binary, damage string",
    ).withColumn("page_id", F.col("page_id").try_cast("bigint"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response to fill in the payload, its size and `refers_to` (the response's `page_id`).

    These columns are null if no response matches on both record id and digest. Records other than
    responses and revisits are dropped.
    """
    records = materialize(
        records.filter(F.col("record_type").isin("response", "revisit")), "records"
    )
    responses, revisits = (
        records.filter(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    join_keys = ["refers_to_record", "payload_digest"]
    targets = responses.select(
        F.col("record_id").alias(join_keys[0]),
        join_keys[1],
        F.col("page_id").alias("refers_to"),
        "payload_bytes",
        "payload",
    )
    targets = materialize(
        targets.join(
            revisits.select(join_keys).distinct(), join_keys, "left_semi"
        ).distinct(),
        "revisited",
    )
    resolved = skew_lookup_join(
        revisits.drop("payload_bytes", "payload"),
        targets,
        join_keys,
        row_id="record_id",
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _write_archive(rows: Iterator[tuple], folder: str, date: str) -> Iterator[tuple]:
    for partition_id, pages in groupby(rows, key=itemgetter(0)):
        count = 0
        with create_file(f"{folder}/pages-{partition_id:06d}.warc.gz") as archive:
            for _, *page in pages:
                archive.write(_encode_page_record(*page, date))
                count += 1
        yield (count,)


def _encode_page_record(
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: str,
    original_id: int | None,
    date: str,
) -> bytes:
    def make_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{date}/{target_page_id}/{digest}').urn}>"

    is_revisit = original_id not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), url
        ),
        PAGE_ID_HEADER: None if page_id is None else str(page_id),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original_id),
            "WARC-Refers-To-Date": date,
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return encode_record(
        headers, http_header.encode() + (b"" if is_revisit else payload)
    )


def _read_archives(
    files: Iterator[tuple], with_payloads: bool, salvage: bool
) -> Iterator[tuple]:
    read_fn = salvage_records if salvage else read_records
    for (path,) in files:
        with io.BufferedReader(open_file(path), BUFFER_BYTES) as archive:
            try:
                for entry in read_fn(archive):
                    yield path, entry.offset, *_record_to_fields(entry, with_payloads)
            except CorruptArchiveError as error:
                raise CorruptArchiveError(f"{path}: {error}") from error


def _record_to_fields(entry: WarcRecord | CorruptRegion, with_payload: bool) -> tuple:
    """Return the `_HEADER_FIELDS` values, the payload size, the payload and the error message."""
    if isinstance(entry, CorruptRegion):
        return *(None for _ in _HEADER_FIELDS), None, None, entry.problem
    payload = entry.payload
    header_values = (entry.headers.get(f"warc-{name}") for name in _HEADER_FIELDS)
    return *header_values, len(payload), payload if with_payload else None, None
