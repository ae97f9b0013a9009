"""Predefined corpus queries. Each applies one operator to a whole table and summarizes the output per row."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.decontamination import find_contamination
from cardledger.llm.documents import is_held_out, read_corpus_table
from cardledger.llm.language import identify_language, train_language_model
from cardledger.llm.licenses import scan_licenses
from cardledger.llm.mixing import schedule_mixture, compute_tempered_targets
from cardledger.llm.pii import BASIC_RECOGNIZERS, detect_pii
from cardledger.llm.quality import assess_quality, fit_references
from cardledger.llm.simhash import find_near_duplicates
from cardledger.llm.token_records import read_token_records, write_token_records
from cardledger.llm.toxicity import score_toxicity, train_toxicity_model
from cardledger.llm.warc import read_archives, resolve_revisits, write_archives
from cardledger.sinks.scratch import new_scratch_path


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer under the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in benchmark 10-grams, and a count and digest of the matched items."""
    contamination_df = find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups_df.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC and read back each one's payload size, digest, record type and revisit target."""
    output_dir = new_scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), output_dir)
    pages_df = resolve_revisits(read_archives(spark, output_dir, with_payloads=False))
    unprefixed_digest = F.substring_index("payload_digest", ":", -1).alias(
        "payload_digest"
    )
    return pages_df.select(
        "page_id", "payload_bytes", unprefixed_digest, "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score from a model trained without the held-out fold's labels."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_df = score_toxicity(
        documents, train_toxicity_model(documents, labels.filter(~is_held_out()))
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and keep flag, using references fitted on the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return assess_quality(documents, fit_references(documents))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of email, IP, card and phone spans, plus a list of all PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    basic_kinds = [recognizer.kind for recognizer in BASIC_RECOGNIZERS]
    return detect_pii(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in basic_kinds
        ),
        F.sha2(format_spans(filter_spans(*basic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's window, slot and selection flag in a mixture that downweights the largest sources."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source"
    )
    schedule_df = schedule_mixture(documents, compute_tempered_targets(documents))
    return schedule_df.select(
        "document.*", "weight", "block", "release", "deadline", "slot", "selected"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licenses, their strictest terms, and all notices with their diffs as JSON."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        "terms",
        "needs_review",
        F.size("notices").cast("bigint").alias("n_notices"),
        F.to_json("notices").alias("notices"),
    )


def token_record_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Write the documents as token records and read back each one's token offset, token count and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    documents = read_corpus_table(spark, data_dir, "documents")
    write_token_records(
        documents, output_dir, tokenizer_file or default_tokenizer_file()
    )
    records_df = read_token_records(spark, output_dir)
    return records_df.select(
        "doc_id", "start", "n_tokens", F.crc32("packed_ids").alias("ids_crc32")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language from a model trained without the held-out fold."""
    documents = read_corpus_table(spark, data_dir, "documents")
    predictions_df = identify_language(
        documents, train_language_model(documents.filter(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )
