"""Date keys, labels and differences, all independent of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat,
    date_from_unix_date,
    datediff,
    dayofmonth,
    expr,
    get,
    lit,
    month,
    quarter,
    sequence,
    substring,
    transform,
    unix_date,
    weekday,
    weekofyear,
    year,
)

from martwright.functions.columns import ColumnOrName, as_column, literal
from martwright.schema.star import UNKNOWN_KEY

# Hardcoded because `date_format` converts dates using the session time zone.
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def date_key(time: ColumnOrName) -> Column:
    """Return the yyyymmdd date key, or the unknown member key for null input."""
    key = year(time) * 10000 + month(time) * 100 + dayofmonth(time)
    return coalesce(key, lit(UNKNOWN_KEY))


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed calendar days from `start` to `end`; 23:59 to 00:01 counts as one day."""
    return datediff(end, start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed difference in seconds between two TIMESTAMP_NTZ values."""
    return (as_column(end) - as_column(start)).cast("long")


def year_month(date_col: ColumnOrName) -> Column:
    """Format a date as yyyy-MM, e.g. '2017-03'."""
    return substring(as_column(date_col).cast("string"), 1, 7)


def month_name(date_col: ColumnOrName) -> Column:
    """Return the full English month name, or 'Unknown' for null input."""
    return _lookup_name(MONTHS, month(date_col) - 1)


def day_name(date_col: ColumnOrName) -> Column:
    """Return the full English weekday name, or 'Unknown' for null input."""
    return _lookup_name(WEEKDAYS, weekday(date_col))


def calendar_attributes(date_col: ColumnOrName) -> dict[str, Column]:
    """Return the date dimension attributes, using the ISO week but the calendar year."""
    return {
        "year": year(date_col),
        "quarter_no": quarter(date_col),
        "quarter_name": concat(lit("Q"), quarter(date_col)),
        "month_no": month(date_col),
        "month_name": month_name(date_col),
        "year_month": year_month(date_col),
        "day_of_month": dayofmonth(date_col),
        "day_name": day_name(date_col),
        "week_of_year": weekofyear(date_col),
        "is_weekend": weekday(date_col) >= 5,
    }


def date_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of all dates from `start` to `end`, inclusive."""
    epoch_days = sequence(unix_date(start), unix_date(end))
    return transform(epoch_days, lambda epoch_day: date_from_unix_date(epoch_day))


def month_number(date_col: ColumnOrName) -> Column:
    """Return the number of months since January 1970, for month differences and ranges."""
    return (year(date_col) - 1970) * 12 + month(date_col) - 1


def month_label(epoch_month: ColumnOrName) -> Column:
    """Convert a `month_number` value to its `year_month` label."""
    return year_month(add_months(expr("DATE '1970-01-01'"), as_column(epoch_month)))


def _lookup_name(names: tuple[str, ...], index: Column) -> Column:
    return coalesce(get(literal(names, "array<string>"), index), lit("Unknown"))
