"""Text normalization. Only ASCII spaces are trimmed; tabs and accents are preserved."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    regexp_extract_all,
    rtrim,
    trim,
)

from martwright.functions.columns import ColumnOrName

# A word is a sequence of Unicode letters and combining marks.
WORD = r"[\p{L}\p{M}]+"


def clean_text(text: ColumnOrName) -> Column:
    """Trim and lowercase a city, payment type or status for storage."""
    return lower(trim(text))


def match_form(text: ColumnOrName) -> Column:
    """Normalize text to match the source database's collation: ignore case and trailing spaces."""
    return lower(rtrim(text))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether text is empty or contains only spaces. Null input returns null."""
    return trim(text) == ""


def distinct_words(text: ColumnOrName) -> Column:
    """Extract the distinct lowercase words from the full text."""
    return array_distinct(regexp_extract_all(lower(text), lit(WORD), 0))
