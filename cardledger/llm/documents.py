"""Corpus table reader and the document column expressions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_TYPE = "struct<doc_id:bigint, text_hash:bigint>"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_id() -> Column:
    """Return `doc_id` cast to a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def document_text() -> Column:
    """Return `text` with nulls as empty strings and invalid UTF-8 bytes as replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same id."""
    # Make the fields nullable to match keys read from Parquet, so joining the two needs no cast or extra shuffle.
    return F.struct(document_id(), F.xxhash64("text")).cast(KEY_TYPE)


def is_held_out(folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold, which is excluded from training. False for a null id."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0,
        F.lit(False),
    )
