"""Write documents as checksummed records of token ids, and read them back sequentially or by random access.

The output directory contains the following, using the record format of `cardledger.llm.framing`::

    shard-000000.records   shard-000000.index   ...   one pair per doc_id range
    records/               Parquet: the location of each document's record
    shards/                Parquet: each shard's totals and starting token offset; written last

A shard's content depends only on its rows and is committed atomically, so tasks can safely fail or run
twice. Readers rely on `shards/`, so they never see the output of an incomplete run.
"""

import io
import math
import struct
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.documents import document_id, document_text
from cardledger.llm.files import create_file, create_folder, open_file, qualify_path
from cardledger.llm.framing import (
    INDEX_ENTRY_FORMAT,
    INDEX_ENTRY_BYTES,
    CorruptRecordError,
    encode_frame,
    parse_sequence,
    read_frame,
    serialize_sequence,
)
from cardledger.llm.tasks import chunk_rows, map_partitions
from cardledger.llm.tokenizing import TextEncoder
from cardledger.operators.ordering import with_running_total
from cardledger.sinks.scratch import materialize
from cardledger.sinks.task_files import BUFFER_BYTES

SHARD_TEXT_BYTES = 160 << 20
# Larger batches have a lower proportion of distinct words, each of which needs its own lookup.
ENCODING_BATCH_BYTES = 4 << 20


def write_token_records(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    tag: Column | None = None,
) -> DataFrame:
    """Write one record per row, in ascending `doc_id` order, to a directory that must not already exist.

    Every record ends with `end_id`, so null or empty text produces only that id. Null ids sort first. Rows
    with duplicate ids each get a record, in a deterministic order. Special-token strings in the text are
    encoded as special tokens, which is the tokenizer's default.

    Args:
        tokenizer_file: a `tokenizers` JSON file, which only needs to exist on the driver.
        tag: metadata to store with each record's location, such as its source or position in the training order.

    Returns:
        The locations of the written records, as returned by `list_record_locations`.
    """
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    tag = F.lit(None).cast("string") if tag is None else tag
    texts_df = documents.select(document_id(), "text", tag.alias("tag"))
    text_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard_count = max(
        math.ceil(text_bytes / shard_text_bytes), spark.sparkContext.defaultParallelism
    )

    folder = create_folder(spark, folder)
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = texts_df.repartitionByRange(
        shard_count, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    map_partitions(
        sorted_df.select(F.spark_partition_id(), "doc_id", document_text(), "tag"),
        partial(_write_shard, folder=folder, definition=definition, end_id=end_id),
        "doc_id bigint, shard int, record bigint, offset bigint, length bigint, shard_start bigint, n_tokens bigint, "
        f"tag {texts_df.schema['tag'].dataType.simpleString()}",
    ).write.parquet(f"{folder}/records")

    records_df = spark.read.parquet(f"{folder}/records")
    shards_df = records_df.groupBy("shard").agg(
        F.count("*").alias("n_records"), F.sum("n_tokens").alias("n_tokens")
    )
    shards_df = with_running_total(
        materialize(shards_df, "shards"), F.col("n_tokens"), "ids_before", ["shard"]
    )
    shards_df.withColumn(
        "ids_before", F.col("ids_before") - F.col("n_tokens")
    ).write.parquet(f"{folder}/shards")
    return list_record_locations(spark, folder)


def list_record_locations(spark: SparkSession, folder: str) -> DataFrame:
    """List the location of each record in `folder` without reading the shard files.

    The columns are `doc_id`, `start` (the global token offset), `n_tokens`, `shard`, `record` (the index
    within the shard), `offset` and `length` (in bytes) and `tag`.
    """
    shards_df = spark.read.parquet(f"{folder}/shards").select("shard", "ids_before")
    locations_df = spark.read.parquet(f"{folder}/records").join(shards_df, "shard")
    start = (F.col("ids_before") + F.col("shard_start")).alias("start")
    return locations_df.select(
        "doc_id", start, "n_tokens", "shard", "record", "offset", "length", "tag"
    )


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read every shard sequentially. Raises `CorruptRecordError` on a checksum or index mismatch.

    The columns are `doc_id`, `start`, `n_tokens` and `packed_ids` (little-endian unsigned 32-bit integers).
    """
    shards_df = spark.read.parquet(f"{folder}/shards").select(
        "shard", "n_records", "ids_before"
    )
    return map_partitions(
        shards_df.repartitionByRange(max(shards_df.count(), 1), "shard"),
        partial(_read_shards, folder=qualify_path(spark, folder)),
        "doc_id bigint, start bigint, n_tokens bigint, packed_ids binary",
    )


def fetch_token_records(wanted: DataFrame, folder: str) -> DataFrame:
    """Read only the records identified by `shard` and `record`, preserving row order within each partition.

    Only these two columns need to be shuffled to read a corpus in any order. The result adds `doc_id` and `ids`.
    """
    return map_partitions(
        wanted.select("shard", "record"),
        partial(_fetch, folder=qualify_path(wanted.sparkSession, folder)),
        "shard int, record bigint, doc_id bigint, ids array<bigint>",
    )


def _shard_paths(folder: str, shard: int) -> Sequence[str]:
    return [f"{folder}/shard-{shard:06d}.{suffix}" for suffix in ("records", "index")]


def _write_shard(
    rows: Iterator[tuple], folder: str, definition: Broadcast, end_id: int
) -> Iterator[tuple]:
    if (first_row := next(rows, None)) is None:
        return
    encoder = TextEncoder(definition.value)
    end_id_bytes = np.array([end_id], encoder.id_type).tobytes()
    records_path, index_path = _shard_paths(folder, first_row[0])
    record_idx = byte_offset = token_offset = 0
    with (
        create_file(index_path) as index_file,
        create_file(records_path) as records_file,
    ):
        for chunk in chunk_rows(chain([first_row], rows), ENCODING_BATCH_BYTES):
            for (shard, doc_id, _, tag), ids in zip(
                chunk, encoder.encode([text for _, _, text, _ in chunk])
            ):
                length = records_file.write(
                    encode_frame(
                        serialize_sequence(
                            doc_id, ids + end_id_bytes, len(end_id_bytes)
                        )
                    )
                )
                index_file.write(
                    struct.pack(INDEX_ENTRY_FORMAT, byte_offset, length, token_offset)
                )
                n_tokens = len(ids) // len(end_id_bytes) + 1
                yield doc_id, shard, record_idx, byte_offset, length, token_offset, n_tokens, tag
                record_idx, byte_offset, token_offset = (
                    record_idx + 1,
                    byte_offset + length,
                    token_offset + n_tokens,
                )


def _read_shards(shards: Iterator[tuple], folder: str) -> Iterator[tuple]:
    for shard, n_records, ids_before in shards:
        records_path, index_path = _shard_paths(folder, shard)
        with (
            io.BufferedReader(open_file(records_path), BUFFER_BYTES) as records_file,
            io.BufferedReader(open_file(index_path), BUFFER_BYTES) as index_file,
        ):
            token_offset = 0
            for _ in range(n_records):
                byte_offset = records_file.tell()
                doc_id, ids = parse_sequence(read_frame(records_file))
                if index_file.read(INDEX_ENTRY_BYTES) != struct.pack(
                    INDEX_ENTRY_FORMAT,
                    byte_offset,
                    records_file.tell() - byte_offset,
                    token_offset,
                ):
                    raise CorruptRecordError(
                        f"{index_path} disagrees with the record at byte {byte_offset}"
                    )
                yield doc_id, ids_before + token_offset, len(ids), ids.astype(
                    "<u4"
                ).tobytes()
                token_offset += len(ids)


def _fetch(wanted: Iterator[tuple], folder: str) -> Iterator[tuple]:
    for shard, requests in groupby(wanted, key=itemgetter(0)):
        records_path, index_path = _shard_paths(folder, shard)
        with (
            open_file(records_path) as records_file,
            open_file(index_path) as index_file,
        ):
            for _, record_idx in requests:
                entry = index_file.read_at(
                    INDEX_ENTRY_BYTES, record_idx * INDEX_ENTRY_BYTES
                )
                byte_offset, length, _ = struct.unpack(INDEX_ENTRY_FORMAT, entry)
                doc_id, ids = parse_sequence(
                    read_frame(io.BytesIO(records_file.read_at(length, byte_offset)))
                )
                yield shard, record_idx, doc_id, ids.astype(np.int64)
