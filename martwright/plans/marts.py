"""Denormalized views over the star schema, including the sales and delivery marts."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from martwright.errors import SchemaError
from martwright.plans.warehouse import Warehouse
from martwright.schema.layout import ForeignKey
from martwright.schema.star import FACT_ORDER_ITEM, UNKNOWN_KEY
from martwright.sources.extracts import Tables

MART_DATABASE = "mart"

# Maps each foreign key of the order item fact table to {view column: dimension column}.
DIMENSION_ATTRIBUTES = {
    "purchase_date_key": {
        "purchase_date": "full_date",
        "year": "year",
        "quarter_name": "quarter_name",
        "month_name": "month_name",
        "year_month": "year_month",
    },
    "delivered_date_key": {"delivered_date": "full_date"},
    "estimated_date_key": {"estimated_date": "full_date"},
    "customer_key": {
        "customer_unique_id": "customer_unique_id",
        "customer_zip": "zip_code_prefix",
        "customer_city": "city",
        "customer_state": "state",
        "customer_region": "region",
        "customer_latitude": "latitude",
        "customer_longitude": "longitude",
    },
    "product_key": {
        "product_id": "product_id",
        "product_category": "category_name_en",
        "weight_g": "weight_g",
        "weight_class": "weight_class",
    },
    "seller_key": {
        "seller_id": "seller_id",
        "seller_zip": "zip_code_prefix",
        "seller_city": "city",
        "seller_state": "state",
        "seller_region": "region",
        "seller_latitude": "latitude",
        "seller_longitude": "longitude",
    },
    "payment_key": {"payment_type": "payment_type"},
    "status_key": {"order_status": "order_status"},
}

_FACT_COLUMNS = {
    **{column: f"fact.{column}" for column in FACT_ORDER_ITEM.columns},
    "is_delivered": f"fact.delivered_date_key != {UNKNOWN_KEY}",
    "is_late": "IF(fact.delivery_delay_days > 0, 1, 0)",
}

# These dimensions grow with data volume, so joining one may shuffle the entire fact table.
_LARGE_DIMENSION_KEYS = ("customer_key", "product_key", "seller_key")


@dataclass(frozen=True)
class StarView:
    """A projection of the order item fact table and its dimensions, with one row per item.

    Spark cannot infer that dimension joins preserve every fact row, so it would run all eight.
    The view therefore joins only the dimensions needed for `columns`. With `prunable`, Spark can
    also eliminate joins to large dimensions that a downstream query does not use.
    """

    columns: Sequence[str]
    delivered_only: bool = False
    prunable: bool = False

    def read(self, warehouse: Tables) -> DataFrame:
        """Query the view against the currently published tables."""
        tables = {name: warehouse[name] for name in self.tables}
        return tables[FACT_ORDER_ITEM.name].sparkSession.sql(self.sql, **tables)

    @property
    def tables(self) -> set[str]:
        return {FACT_ORDER_ITEM.name, *(key.parent.name for key in self._keys)}

    @property
    def sql(self) -> str:
        """The SQL query template, with a `{placeholder}` for each table."""
        column_exprs = dict(_FACT_COLUMNS)
        joins = ["{fact_order_item} fact"]
        for key in self._keys:
            alias = key.column.removesuffix("_key") + "_dim"
            column_exprs |= {
                name: f"{alias}.{dim_col}"
                for name, dim_col in DIMENSION_ATTRIBUTES[key.column].items()
            }
            condition = f"{alias}.{key.parent_column} = fact.{key.column}"
            if key.column == "purchase_date_key":
                # Always true, but lets date filters prune the fact table's year partitions.
                condition += (
                    f" AND int({alias}.date_key DIV 10000) = fact.purchase_year"
                )
            if self.prunable and key.column in _LARGE_DIMENSION_KEYS:
                # As in `skew_safe_join`, the hash forces a dedicated shuffle for this join so that
                # skewed partitions can be split.
                condition += (
                    f" AND hash({alias}.{key.parent_column}) = hash(fact.{key.column})"
                )
                joins.append(
                    f"LEFT JOIN ({_deduplicated_dimension_sql(key)}) {alias} ON {condition}"
                )
            else:
                joins.append(f"JOIN {{{key.parent.name}}} {alias} ON {condition}")
        if missing_columns := [
            column for column in self.columns if column not in column_exprs
        ]:
            raise SchemaError(
                f"the star schema has no {', '.join(missing_columns)}; read staging instead"
            )
        select_list = ", ".join(
            f"{column_exprs[column]} AS {column}" for column in self.columns
        )
        condition = _FACT_COLUMNS["is_delivered"] if self.delivered_only else "true"
        return f"SELECT {select_list} FROM {' '.join(joins)} WHERE {condition}"

    @property
    def _keys(self) -> list[ForeignKey]:
        requested_columns = set(self.columns)
        return [
            key
            for key in FACT_ORDER_ITEM.foreign_keys
            if requested_columns & set(DIMENSION_ATTRIBUTES[key.column])
        ]


MARTS = {
    "sales_mart": StarView(
        (
            "purchase_date",
            "year",
            "quarter_name",
            "month_name",
            "year_month",
            "customer_unique_id",
            "customer_region",
            "customer_state",
            "customer_city",
            "product_category",
            "seller_id",
            "seller_state",
            "payment_type",
            "order_status",
            "order_id",
            "price",
            "freight_value",
            "item_total",
            "payment_installments",
            "review_score",
            "item_count",
            "is_first_item",
        )
    ),
    "delivery_mart": StarView(
        (
            "year",
            "year_month",
            "customer_region",
            "customer_state",
            "seller_state",
            "weight_class",
            "product_category",
            "order_id",
            "freight_value",
            "delivery_days",
            "delivery_delay_days",
            "is_late",
            "review_score",
        ),
        delivered_only=True,
    ),
}


def publish_marts(warehouse: Warehouse, database: str = MART_DATABASE) -> None:
    """Publish both marts as views in a catalog database for BI tools.

    This only needs to run once: the views reference tables by name, so they reflect later loads.
    """
    warehouse_database = warehouse.expose()
    warehouse.create_namespace(database)
    for mart_name, view in MARTS.items():
        qualified_names = {
            table: f"{warehouse_database}.{table}" for table in view.tables
        }
        query = replace(view, prunable=True).sql.format(**qualified_names)
        warehouse.spark.sql(f"CREATE OR REPLACE VIEW {database}.{mart_name} AS {query}")


def create_mart_temp_view(warehouse: Warehouse, mart_name: str) -> DataFrame:
    """Register a mart as a temporary view over the current table versions and return it."""
    MARTS[mart_name].read(warehouse).createOrReplaceTempView(mart_name)
    return warehouse.spark.table(mart_name)


def _deduplicated_dimension_sql(key: ForeignKey) -> str:
    """Build SQL that groups a dimension by key, so Spark knows a left join to it adds no rows."""
    aggregates = ", ".join(
        f"any_value({name}) AS {name}"
        for name in DIMENSION_ATTRIBUTES[key.column].values()
    )
    return f"SELECT {key.parent_column}, {aggregates} FROM {{{key.parent.name}}} GROUP BY ALL"
