"""Derived attributes of a product listing."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, try_multiply, when

from martwright.functions.columns import ColumnOrName, as_column
from martwright.functions.text import is_blank
from martwright.schema.star import UNKNOWN

# Inclusive lower bounds, in grams, of the medium and heavy weight classes.
MEDIUM_FROM_G = 500
HEAVY_FROM_G = 5000


def category_or_unknown(category: ColumnOrName) -> Column:
    """Return the source category unchanged, or 'unknown' if it is null or blank."""
    return when(~is_blank(category), as_column(category)).otherwise(UNKNOWN)


def english_category(category: ColumnOrName, translation: ColumnOrName) -> Column:
    """Return the English translation, falling back to the source category."""
    return coalesce(translation, category_or_unknown(category))


def volume_cm3(
    length: ColumnOrName, height: ColumnOrName, width: ColumnOrName
) -> Column:
    """Multiply three integer dimensions; null if any is null or the result overflows 64 bits."""
    return try_multiply(as_column(length).cast("long") * as_column(height), width)


def weight_class(grams: ColumnOrName) -> Column:
    """Classify a weight as 'Light', 'Medium' or 'Heavy', or 'Unknown' if it is null."""
    grams = as_column(grams)
    return (
        when(grams >= HEAVY_FROM_G, "Heavy")
        .when(grams >= MEDIUM_FROM_G, "Medium")
        .when(grams.isNotNull(), "Light")
        .otherwise("Unknown")
    )
