"""Compact binary encoding of ids to reduce shuffle size.

Ids account for most of the bytes a load shuffles, and Spark's shuffle compression does not shrink
random hex strings. The encoding is one-to-one for any string, so joins and grouping are
unaffected: lowercase hex is packed two digits per byte, and all other ids keep their raw bytes.
Sort order is not preserved.
"""

from pyspark.sql import DataFrame

ID_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_unique_id",
    "product_id",
    "seller_id",
)

_PACK_ID_SQL = (
    "IF(lower(hex(unhex({0}))) = {0}, X'01' || unhex({0}), X'00' || binary({0}))"
)
_UNPACK_ID_SQL = (
    "IF(substr({0}, 1, 1) = X'01', lower(hex(substr({0}, 2))), string(substr({0}, 2)))"
)


def pack_ids(df: DataFrame) -> DataFrame:
    """Encode any string `ID_COLUMNS` in `df` as binary, preserving nulls."""
    return _convert_id_columns(df, "string", _PACK_ID_SQL)


def unpack_ids(df: DataFrame) -> DataFrame:
    """Decode packed id columns back to their original strings."""
    return _convert_id_columns(df, "binary", _UNPACK_ID_SQL)


def _convert_id_columns(df: DataFrame, from_type: str, template: str) -> DataFrame:
    id_exprs = {
        (name, from_type): f"{template.format(name)} AS {name}" for name in ID_COLUMNS
    }
    return df.selectExpr(
        *(id_exprs.get((name, dtype), f"`{name}`") for name, dtype in df.dtypes)
    )
