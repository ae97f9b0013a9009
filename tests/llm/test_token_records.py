"""The file corruption in these tests is synthetic."""

import io
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardledger.llm import framing, tokenizing
from cardledger.llm.files import create_file
from cardledger.llm.queries import default_tokenizer_file, token_record_round_trip
from cardledger.llm.token_records import (
    fetch_token_records,
    read_token_records,
    write_token_records,
)
from tests.llm.corpus import documents, make_edge_case_records, generate_prose
from tests.support import rows

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u180e\u2003\u3000_.!'7é漢😀\u0301²",
    "  ",
    " ",
    "the",
    "'s",
    "'ll",
    "<|endoftext|>",
    "<|",
]
mixed_texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return tokenizing.TextEncoder(
        Path(default_tokenizer_file()).read_text(encoding="utf-8")
    )


def encode_to_token_ids(encoder, texts):
    return [
        np.frombuffer(packed, encoder.id_type).tolist()
        for packed in encoder.encode(texts)
    ]


@settings(max_examples=500, deadline=None)
@given(st.lists(mixed_texts, max_size=4))
def test_cached_encoding_matches_full_text_tokenization(encoder, library_ids, texts):
    assert encode_to_token_ids(encoder, texts) == list(map(library_ids, texts))


def test_cache_eviction_does_not_change_token_ids(encoder, library_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 0)
    assert [
        encode_to_token_ids(encoder, [generate_prose(seed, 2_000)]) for seed in (1, 1)
    ] == [[library_ids(generate_prose(1, 2_000))]] * 2


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = Path(default_tokenizer_file()).with_name("word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(str(path))
        .encode(generate_prose(1), add_special_tokens=False)
        .ids
    )
    assert encode_to_token_ids(
        tokenizing.TextEncoder(path.read_text(encoding="utf-8")), [generate_prose(1)]
    ) == [expected]


def test_frame_matches_layout_and_detects_bit_flips_and_truncation():
    frame = framing.encode_frame(b"123456789")
    # 0xCBF43926 is the CRC-32 of these digits, and 0x724D97E8 is that value rotated right by 15 bits.
    masked_crc = (0x724D97E8 + 0xA282EAD8 - 2**32).to_bytes(4, "little")
    assert (frame[:8], frame[12:]) == (
        (9).to_bytes(8, "little"),
        b"123456789" + masked_crc,
    )
    for offset in range(len(frame)):
        for corrupted in (
            frame[:offset],
            frame[:offset] + bytes([frame[offset] ^ 0x40]) + frame[offset + 1 :],
        ):
            with pytest.raises(framing.CorruptRecordError):
                framing.read_frame(io.BytesIO(corrupted))


def test_create_file_commits_only_on_success(tmp_path):
    with pytest.raises(OSError, match="lost"), create_file(
        f"{tmp_path}/shard"
    ) as stream:
        stream.write(b"half")
        raise OSError("lost")
    assert not (tmp_path / "shard").exists()
    with create_file(f"file:{tmp_path}/shard") as stream:
        stream.write(b"whole")
    assert (tmp_path / "shard").read_bytes() == b"whole"


def test_edge_case_rows_round_trip_in_id_order_and_support_random_access(
    spark, library_ids, tmp_path
):
    records = [
        *make_edge_case_records(),
        *((200 + seed, generate_prose(seed, 30)) for seed in range(60)),
    ]
    folder = str(tmp_path / "my tokens")
    input_df = documents(spark, records)
    locations_df = write_token_records(
        input_df, folder, default_tokenizer_file(), 50_256, 40_000, F.col("source")
    )
    actual = rows(read_token_records(spark, folder).orderBy("start"))
    expected = Counter(
        (doc_id, (*library_ids(text), 50_256)) for doc_id, text, *_ in records
    )
    assert (
        Counter(
            (doc_id, tuple(np.frombuffer(ids, "<u4").tolist()))
            for doc_id, _, _, ids in actual
        )
        == expected
    )
    assert [doc_id for doc_id, *_ in actual] == [
        None,
        None,
        *sorted(row[0] for row in records if row[0] is not None),
    ]
    assert [start for _, start, _, _ in actual] == [
        0,
        *accumulate(n_tokens for _, _, n_tokens, _ in actual[:-1]),
    ]
    assert rows(locations_df.orderBy("start"), "doc_id start n_tokens") == [
        row[:3] for row in actual
    ]

    shuffled_df = locations_df.orderBy(F.xxhash64("start"))
    fetched = rows(fetch_token_records(shuffled_df, folder))
    assert [row[:3] for row in fetched] == rows(shuffled_df, "shard record doc_id")
    assert Counter((doc_id, tuple(ids)) for _, _, doc_id, ids in fetched) == expected

    index_path = min(Path(folder).glob("*.index"))
    index_path.write_bytes(b"\xff" + index_path.read_bytes()[1:])
    with pytest.raises(Exception, match="disagrees with the record"):
        rows(read_token_records(spark, folder))


def test_round_trip_query_matches_tokenizer_on_sample_data(
    spark, library_ids, data_root
):
    folder = str(data_root / "sf0.001")
    expected = []
    start = 0
    for doc_id, text in sorted(
        rows(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id text")
    ):
        ids = np.array([*library_ids(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(rows(token_record_round_trip(spark, folder))) == expected


def test_empty_input_writes_empty_output_that_cannot_be_overwritten(spark, tmp_path):
    args = documents(spark, []), str(tmp_path / "tokens"), default_tokenizer_file()
    assert (
        rows(write_token_records(*args))
        == rows(read_token_records(spark, args[1]))
        == []
    )
    with pytest.raises(FileExistsError):
        write_token_records(*args)
