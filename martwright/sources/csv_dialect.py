"""Strict CSV parsing and field validation for incoming files.

Fields are comma-delimited and may be quoted with `"`, using `""` to escape a quote. Only quoted
fields may contain commas, quotes or line breaks. Empty fields are null and nothing is trimmed.

Spark's CSV reader is permissive: it rounds decimals to their scale, accepts unescaped quotes and
normalizes line endings inside text. Loads must account for every record without silently altering
it, so records are split and validated with column expressions instead.

*Data records*, here and in the loads, are rows with `target_table`, `record_text` and `fields`
(null if the record violates the dialect), plus any source metadata columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    is_valid_utf8,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import DataType

from martwright.schema.layout import DOUBLE, INT, MONEY, TIMESTAMP, Field, TableSpec
from martwright.schema.source import STAGED_TABLES

# Possessive quantifiers keep matching linear and avoid stack overflows on long input.
QUOTED_TEXT = r'(?:[^"]++|"")*+'
FIELD = rf'(?:"{QUOTED_TEXT}"|[^",\r\n]*+)'

# The regex that values of each type must match. Values must also cast to the type successfully.
VALUE_FORMATS = {
    INT: "-?[0-9]+",
    MONEY: "-?[0-9]{1,8}([.][0-9]{1,2})?",
    DOUBLE: "-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?",
    TIMESTAMP: "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def data_records(records: DataFrame) -> DataFrame:
    """Drop headers and empty rows from numbered CSV records and split the rest into `fields`."""
    fields = split_fields(col("record_text"))
    return records.filter(is_data_record("record_no")).withColumn("fields", fields)


def is_data_record(position_col: str) -> Column:
    """Return a predicate that excludes empty records and the header (position 1 in each file)."""
    return (col(position_col) != 1) & ~col("record_text").isin("", "\r")


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields, returning null for malformed CSV or invalid UTF-8."""
    body = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    raw_fields = regexp_extract_all(concat(body, lit(",")), lit(f"({FIELD}),"), 1)
    is_plain = ~(record.contains('"') | record.contains("\n") | body.contains("\r"))
    return (
        when(~is_valid_utf8(record), None)
        .when(is_plain, split(body, ","))
        .when(
            record.rlike(rf"^{FIELD}(?:,{FIELD})*+\r?\z"),
            transform(raw_fields, _unquote),
        )
    )


def parse_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse one table's data records into typed columns by position and add a `conforms` flag.

    A record conforms if its field count matches the spec and every field is null or valid.
    """
    raw_exprs = {
        field: f"nullif(get(fields, {i}), '')" for i, field in enumerate(spec.fields)
    }
    value_exprs = [
        f"{_value_sql(raw, field)} AS {field.name}" for field, raw in raw_exprs.items()
    ]
    checks = [
        f"({raw} IS NULL OR {field.name} IS NOT NULL)"
        for field, raw in raw_exprs.items()
    ]
    conforms = " AND ".join([f"array_size(fields) <=> {len(raw_exprs)}", *checks])
    # Use the `inline` generator so each value is parsed once. With a plain projection, Spark would
    # copy the parsing into every downstream filter, making the scan four times slower.
    return (
        records.filter(col("target_table") == spec.name)
        .selectExpr("*", f"inline(array(struct({', '.join(value_exprs)})))")
        .selectExpr("* EXCEPT (fields)", f"{conforms} AS conforms")
    )


def find_field_errors(
    records: DataFrame, specs: Sequence[TableSpec] = STAGED_TABLES
) -> DataFrame:
    """Return one row per validation error, with `column_name` and `fault`, in a single scan.

    A 'malformed' data record produces only that error. Other records produce one error for each
    field that is 'missing', 'too_long' or a 'bad_value'.
    """
    with_rules = records.withColumn("rules", expr(_rules_sql(specs))).filter(
        "rules IS NOT NULL"
    )
    exploded = with_rules.selectExpr(
        "* EXCEPT (fields, rules)",
        "inline_outer(IF(array_size(fields) = array_size(rules), arrays_zip(fields, rules), NULL))"
        " AS (text, rule)",
    )
    is_bad_value = " OR ".join(
        f"(rule.type = '{data_type.simpleString()}' AND {_parse_sql('text', data_type)} IS NULL)"
        for data_type in VALUE_FORMATS
    )
    error = f"""CASE
        WHEN rule IS NULL THEN 'malformed'
        WHEN text = '' THEN IF(rule.required, 'missing', NULL)
        WHEN length(text) > rule.width THEN 'too_long'
        WHEN {is_bad_value} THEN 'bad_value'
    END"""
    checked = exploded.selectExpr(
        "* EXCEPT (text, rule)", "rule.column_name", f"{error} AS fault"
    )
    return checked.filter("fault IS NOT NULL")


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def _value_sql(raw: str, field: Field) -> str:
    """Build a SQL expression for the field's typed value, or null if the raw text is invalid."""
    if field.width:
        return f"IF(length({raw}) <= {field.width}, {raw}, NULL)"
    return (
        _parse_sql(raw, field.stored_type)
        if field.stored_type in VALUE_FORMATS
        else raw
    )


def _parse_sql(raw: str, data_type: DataType) -> str:
    cast_expr = f"try_cast({raw} AS {data_type.simpleString()})"
    is_valid = rf"{raw} RLIKE r'^{VALUE_FORMATS[data_type]}\z'"
    if data_type == DOUBLE:
        is_valid += f" AND abs({cast_expr}) < double('Infinity')"
    return f"IF({is_valid}, {cast_expr}, NULL)"


def _rules_sql(specs: Sequence[TableSpec]) -> str:
    """Build a SQL expression for the array of column validation rules of a record's target table."""

    def to_rule(field: Field) -> str:
        return (
            f"struct('{field.name}' AS column_name, '{field.stored_type.simpleString()}' AS type,"
            f" int({field.width or 'NULL'}) AS width, {field.required} AS required)"
        )

    cases = [
        f"WHEN '{spec.name}' THEN array({', '.join(map(to_rule, spec.fields))})"
        for spec in specs
    ]
    return f"CASE target_table {' '.join(cases)} END"
