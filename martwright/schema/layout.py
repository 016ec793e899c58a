"""Types for defining a table's columns, length limits, keys and foreign keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

ID = VarcharType(32)
ZIP = VarcharType(5)
STATE = VarcharType(2)
NAME = VarcharType(100)
TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(10, 2)
DATE = DateType()
TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True)
class Field:
    """A column definition. Loads validate text against the column width and never truncate it."""

    name: str
    declared_type: DataType
    required: bool = False

    @property
    def width(self) -> int | None:
        return (
            self.declared_type.length
            if isinstance(self.declared_type, VarcharType)
            else None
        )

    @property
    def stored_type(self) -> DataType:
        return TEXT if self.width else self.declared_type


@dataclass(frozen=True)
class ForeignKey:
    """A column whose values must exist in a parent table."""

    column: str
    parent: TableSpec

    @property
    def parent_column(self) -> str:
        return self.parent.surrogate or self.parent.key[0]


@dataclass(frozen=True)
class TableSpec:
    """A table definition. `key` is the business key; `surrogate` names the surrogate key column."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    surrogate: str | None = None
    foreign_keys: tuple[ForeignKey, ...] = ()
    partition_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def schema(self) -> StructType:
        """The storage schema. Parquet enforces no constraints, so every column is nullable."""
        return StructType(
            [StructField(field.name, field.stored_type) for field in self.fields]
        )
