"""Document column expressions shared across operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    md5,
    struct,
    translate,
    unhex,
    xxhash64,
)

from martwright.functions.columns import ColumnOrName


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def assign_fold(n_folds: int) -> Column:
    """Assign a deterministic fold: the CRC-32 of `doc_id` as a string, modulo `n_folds`."""
    return crc32(coalesce(col("doc_id").cast("string"), lit(""))) % n_folds


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` cast to long and `text`, replacing null text with an empty string."""
    return documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def row_key() -> Column:
    """Return a non-null composite key that distinguishes documents with null or duplicate ids."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def text_digest() -> Column:
    """Return the 16-byte MD5 digest of the text, treating null as empty."""
    return unhex(md5(text_or_empty()))
