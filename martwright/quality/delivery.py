"""Pre-load validation of the data records in a CSV delivery."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, count, lit

from martwright.errors import RejectedRecordsError
from martwright.operators.constraints import require_no_violations
from martwright.operators.sets import union_all
from martwright.schema.layout import TableSpec
from martwright.schema.source import DATABASE_TABLES
from martwright.sources.csv_dialect import find_field_errors, parse_records


def find_conformance_errors(records: DataFrame, strict: bool = False) -> DataFrame:
    """Return all malformed records and invalid fields. In strict mode, raise if there are any."""
    errors = find_field_errors(records.drop("record_text"))
    if strict:
        require_no_violations(
            errors, "the delivery has faulty records", RejectedRecordsError
        )
    return errors


def find_key_violations(records: DataFrame) -> DataFrame:
    """Return 'duplicate' primary keys and 'orphan' foreign key values.

    All conforming records are included, so rejections do not cascade. Values are pre-aggregated,
    so each window partition has at most two rows: the primary key and the foreign key that
    references it.
    """
    key_values = union_all(
        _extract_key_values(records, spec) for spec in DATABASE_TABLES
    )
    key_exists = bool_or("is_key").over(Window.partitionBy("owner", "key_value"))
    violation_expr = """CASE
        WHEN is_key AND record_count > 1 THEN 'duplicate'
        WHEN NOT is_held THEN 'orphan'
    END AS violation"""
    return (
        key_values.groupBy(key_values.columns)
        .agg(count("*").alias("record_count"))
        .withColumn("is_held", key_exists)
        .selectExpr(
            violation_expr, "table_name", "column_name", "key_value", "record_count"
        )
        .filter("violation IS NOT NULL")
    )


def _extract_key_values(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each conforming record's primary and foreign key values with their owning table."""
    primary_key_expr = " || ',' || ".join(f"string({column})" for column in spec.key)
    key_structs = [
        f"('{spec.name}', '{','.join(spec.key)}', {primary_key_expr}, true)"
    ] + [
        f"('{fk.parent.name}', '{fk.column}', string({fk.column}), false)"
        for fk in spec.foreign_keys
    ]
    inline_expr = f"inline(array({', '.join(key_structs)}))"
    return (
        parse_records(records, spec)
        .filter("conforms")
        .selectExpr(f"{inline_expr} AS (owner, column_name, key_value, is_key)")
        .withColumn("table_name", lit(spec.name))
        .filter("key_value IS NOT NULL")
    )
