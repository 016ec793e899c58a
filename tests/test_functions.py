"""Tests for business-rule column functions, using hand-calculated boundary cases."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from martwright.functions import columns, dates, geo, orders, products, text
from tests.support import create_df


@pytest.fixture
def evaluate(spark):
    """Provide a helper that applies a column function to input rows and collects results in order."""

    def apply_function(function, types: str, *rows):
        schema = ", ".join(
            f"c{index} {dtype}" for index, dtype in enumerate(types.split())
        )
        df = create_df(
            spark, schema, [row if isinstance(row, tuple) else (row,) for row in rows]
        )
        return df.select(function(*df.columns)).toArrow().column(0).to_pylist()

    return apply_function


def test_clean_text_trims_only_ascii_spaces_and_preserves_accents(evaluate):
    raw = ["  São PAULO ", "rio\t", "rio\N{NO-BREAK SPACE}", None]
    assert evaluate(text.clean_text, "string", *raw) == ["são paulo", *raw[1:]]


def test_matching_ignores_case_and_trailing_spaces_only(evaluate):
    assert evaluate(text.match_form, "string", "VELAS  ", " velas") == [
        "velas",
        " velas",
    ]


def test_distinct_words_preserves_combining_marks_and_does_not_truncate(evaluate):
    decomposed = "na\N{COMBINING TILDE}o"
    message = f"BOM, bom 10x {decomposed}" + " ." * 50_000 + "fim"
    assert evaluate(text.distinct_words, "string", message) == [
        ["bom", "x", decomposed, "fim"]
    ]


def test_weight_classes_change_at_500_and_5000_grams(evaluate):
    actual = evaluate(products.weight_class, "int", None, 0, 499, 500, 4999, 5000)
    assert actual == ["Unknown", "Light", "Light", "Medium", "Medium", "Heavy"]


def test_volume_can_exceed_int32_and_is_null_on_int64_overflow(evaluate):
    sides = [(2000, 2000, 2000), (1, None, 1), (2**31 - 1,) * 3]
    assert evaluate(products.volume_cm3, "int int int", *sides) == [
        8_000_000_000,
        None,
        None,
    ]


def test_category_falls_back_to_untranslated_name_then_unknown(evaluate):
    pairs = [("velas", "candles"), ("x", None), (None, None), ("", None), ("  ", None)]
    actual = evaluate(products.english_category, "string string", *pairs)
    assert actual == ["candles", "x", "unknown", "unknown", "unknown"]


def test_date_key_handles_timestamp_in_dst_gap(evaluate):
    dst_gap_time = datetime(2017, 10, 15, 0, 30)
    assert evaluate(dates.date_key, "timestamp_ntz", dst_gap_time, None) == [
        20171015,
        -1,
    ]


def test_days_between_counts_calendar_days_and_seconds_between_ignores_dst(evaluate):
    interval = (datetime(2017, 10, 14, 23, 59), datetime(2017, 10, 15, 1, 1))
    types = "timestamp_ntz timestamp_ntz"
    assert evaluate(dates.days_between, types, interval, interval[::-1]) == [1, -1]
    assert evaluate(dates.seconds_between, types, interval) == [3720]


def test_day_and_month_names_handle_date_skipped_by_session_time_zone(tuned):
    session = tuned({"spark.sql.session.timeZone": "Pacific/Apia"})
    days_df = create_df(session, "day date", [(date(2011, 12, 30),), (None,)])
    actual = days_df.select(dates.day_name("day"), dates.month_name("day")).collect()
    assert actual == [("Friday", "December"), ("Unknown", "Unknown")]


def test_month_numbers_convert_to_labels(evaluate):
    def to_month_label(day):
        return dates.month_label(dates.month_number(day))

    days = [date(1969, 12, 31), date(2017, 3, 31), None]
    assert evaluate(to_month_label, "date", *days) == ["1969-12", "2017-03", None]


def test_late_flag_is_set_only_for_positive_delay(evaluate):
    assert evaluate(orders.late_flag, "int", 1, 0, -1, None) == [1, 0, 0, 0]


def test_state_region_ignores_case_but_not_spaces(evaluate):
    actual = evaluate(
        geo.state_region, "string", "am", "SE", "Df", "SP", "RS", " SP", "XX", None
    )
    assert actual == [
        "North",
        "Northeast",
        "Central-West",
        "Southeast",
        "South",
        *["Unknown"] * 3,
    ]
    assert (
        len({state for states in geo.REGION_STATES.values() for state in states}) == 27
    )


def test_state_region_is_callable_from_sql(spark):
    geo.register_state_region(spark)
    actual = spark.sql("SELECT state_region('ba'), state_region(NULL)").first()
    assert tuple(actual) == ("Northeast", "Unknown")


def test_great_circle_distances(evaluate):
    point_pairs = [
        (0, 0, 0, 90),
        (10, 20, 10, 20),
        (-12, 34, 12, -146),
        (0, 0, None, 0),
    ]
    half_circumference = math.pi * geo.EARTH_RADIUS_KM
    actual = evaluate(geo.great_circle_km, "double double double double", *point_pairs)
    assert actual == pytest.approx(
        [half_circumference / 2, 0, half_circumference, None]
    )


def test_non_finite_values_become_null(evaluate):
    assert evaluate(geo.finite, "double", -1.5, math.nan, -math.inf) == [
        -1.5,
        None,
        None,
    ]


def test_mean_amount_is_not_rounded_to_decimal_scale(evaluate):
    amounts = [Decimal("0.01"), Decimal(0), Decimal(0)]
    assert evaluate(columns.mean_amount, "decimal(10,2)", *amounts) == [0.01 / 3]
