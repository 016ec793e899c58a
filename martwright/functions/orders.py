"""Measures for orders and order items."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from martwright.functions.columns import ColumnOrName, as_column
from martwright.functions.dates import days_between


def delivery_measures(
    purchased_at: ColumnOrName, estimated_date: ColumnOrName, delivered_at: ColumnOrName
) -> dict[str, Column]:
    """Return the signed delivery time and delay in days. Both are null for undelivered orders."""
    return {
        "delivery_days": days_between(purchased_at, delivered_at),
        "delivery_delay_days": days_between(estimated_date, delivered_at),
    }


def late_flag(delay_days: ColumnOrName) -> Column:
    """Return 1 if delivered after the estimated date, else 0 (including with no estimate)."""
    return when(as_column(delay_days) > 0, 1).otherwise(0)


def item_measures(
    line_number: ColumnOrName, price: ColumnOrName, freight: ColumnOrName
) -> dict[str, Column]:
    """Return the item total, item count and a first-item flag used to count each order once."""
    return {
        "item_total": as_column(price) + as_column(freight),
        "item_count": lit(1),
        "is_first_item": as_column(line_number) == 1,
    }
