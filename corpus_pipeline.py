"""Convert raw documents to token records for training: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the Spark session, the previous stage's output and the table directory. All stages except
the last return a subset of their input rows with the same schema. Null and empty texts fail the quality
rules; deduplication keeps one copy of a duplicate row; rows with a null source are mixed as a separate
source; and every stage accepts an empty table. See the operators' docstrings for details.
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.decontamination import drop_contaminated
from cardledger.llm.documents import read_corpus_table
from cardledger.llm.mixing import mix_sources, compute_tempered_targets
from cardledger.llm.quality import drop_low_quality, fit_references
from cardledger.llm.queries import default_tokenizer_file
from cardledger.llm.simhash import drop_near_duplicates
from cardledger.llm.token_records import write_token_records
from cardledger.operators.ordering import with_row_numbers
from cardledger.session import build_session
from cardledger.sinks.scratch import materialize, new_scratch_path, scratch_scope


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or do not resemble any language in the corpus."""
    return drop_low_quality(docs, fit_references(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave the sources, downsampling the largest ones to their temperature-scaled shares."""
    return mix_sources(docs, compute_tempered_targets(docs))


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token records to a new folder (a scratch folder by default) and return each record's location.

    Records are stored by id. `read_order` is each record's position in the input files, so fetching records
    in that order reproduces the mixture.
    """
    folder = folder or new_scratch_path(spark, "tokens")
    input_position = F.struct(
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    locations_df = write_token_records(
        docs, folder, default_tokenizer_file(), tag=input_position
    )
    numbered_df = with_row_numbers(locations_df, "read_order", ["tag"], start=0)
    return numbered_df.drop("tag").withColumn("folder", F.lit(folder))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_to_target_weights),
    ("token_records", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_fn = (
            partial(stage, folder=token_folder) if stage is write_token_ids else stage
        )
        docs = materialize(stage_fn(spark, docs, sf_dir), name)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline, leaving `tokens` and their `locations` in the output folder."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--tables", required=True, help="the folder that holds documents and benchmark"
    )
    parser.add_argument("--output", required=True, help="a new folder")
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    with scratch_scope(spark):
        run(spark, args.tables, f"{args.output}/tokens").write.parquet(
            f"{args.output}/locations"
        )


if __name__ == "__main__":
    main()
