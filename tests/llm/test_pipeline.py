"""Corpus pipeline tests. The corpus, including its low-quality texts, duplicates and leaked passage, is synthetic."""

import pytest

import corpus_pipeline
from cardledger.definitions import load_sql_definition
from cardledger.llm import queries
from cardledger.llm.token_records import fetch_token_records, read_token_records
from cardledger.sinks.scratch import materialize
from tests.llm.corpus import documents, make_edge_case_records, generate_prose
from tests.support import assert_matches_sql, make_dataframe, rows

LEAKED_BENCHMARK_TEXT = generate_prose(999, 30)


def write_corpus(spark, folder, records):
    documents(spark, records).write.parquet(f"{folder}/documents.parquet")
    make_dataframe(
        spark, "item_id bigint, text string", [(1, LEAKED_BENCHMARK_TEXT)]
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_drops_expected_rows_and_token_records_reproduce_mixture_order(
    spark, tmp_path
):
    clean_records = [
        (
            doc_id,
            generate_prose(doc_id, 150),
            "en",
            "hot" if doc_id < 64 else f"small{doc_id % 4}",
        )
        for doc_id in range(80)
    ]
    bad_records = [
        (100, "too short"),
        (101, " | ".join(generate_prose(101).split())),
        (102, generate_prose(5, 150)),
        (103, generate_prose(70, 150).replace(" ", "\n", 3)),
        (104, f"{generate_prose(104)} {LEAKED_BENCHMARK_TEXT}"),
    ]
    folder = write_corpus(spark, tmp_path, [*clean_records, *bad_records])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs, folder)
        assert result_df.dtypes == docs.dtypes
        ids_by_stage.append([doc_id for (doc_id,) in rows(result_df, "doc_id")])
        docs = materialize(result_df, name)
    assert [sorted(ids)[80:] for ids in ids_by_stage[:3]] == [
        [102, 103, 104],
        [104],
        [],
    ]
    # The hot source gets half of 80 in the first period, plus three slots in the next before a small source is due.
    assert len(set(ids_by_stage[3])) == 40 + 3 + 16 and set(ids_by_stage[3]) >= set(
        range(64, 80)
    )

    locations_df = corpus_pipeline.write_token_ids(spark, docs, folder).orderBy(
        "read_order"
    )
    assert rows(
        fetch_token_records(locations_df, locations_df.first().folder), "doc_id"
    ) == list(zip(ids_by_stage[3]))


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    records = [
        (doc_id, text, None, None)
        for doc_id, text, *_ in make_edge_case_records()
        if doc_id not in (10, 11, -(2**63))
    ]
    corpus_pipeline.main(
        [
            "--tables",
            write_corpus(spark, tmp_path, records),
            "--output",
            f"{tmp_path}/out",
        ]
    )
    locations_df = spark.read.parquet(f"{tmp_path}/out/locations")
    for output_df in (
        locations_df,
        read_token_records(spark, f"{tmp_path}/out/tokens"),
    ):
        assert rows(output_df.orderBy("start"), "doc_id") == list(
            zip([None, 12, 100, 100, 2**63 - 1])
        )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))) == []


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.web_archive_round_trip]
)
def test_queries_match_sql_definitions(spark, data_root, query):
    folder = data_root / "sf0.01"
    assert_matches_sql(
        query(spark, str(folder)), load_sql_definition(query.__name__), folder
    )
