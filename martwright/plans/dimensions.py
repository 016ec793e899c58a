"""Build dimension rows from staging tables. Surrogate keys are assigned during the merge."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, to_date, upper, year

from martwright.functions.dates import calendar_attributes, date_key
from martwright.functions.geo import finite, state_region
from martwright.functions.products import (
    english_category,
    category_or_unknown,
    volume_cm3,
    weight_class,
)
from martwright.functions.text import clean_text, match_form
from martwright.operators.joins import skew_safe_join
from martwright.operators.ordered import with_next_row
from martwright.schema.layout import TableSpec
from martwright.schema.source import MILESTONES, PURCHASED
from martwright.schema.star import DIM_DATE, UNKNOWN, UNKNOWN_KEY

STANDARD_YEARS = (2016, 2019)

CUSTOMER_UNIQUE_ID = "customer_unique_id"
ADDRESS_COLUMNS = ("zip_code_prefix", "city", "state")

PRODUCT_NUMERIC_COLUMNS = {
    "product_name_lenght": "name_length",
    "product_description_lenght": "description_length",
    "product_photos_qty": "photos_qty",
    "product_weight_g": "weight_g",
    "product_length_cm": "length_cm",
    "product_height_cm": "height_cm",
    "product_width_cm": "width_cm",
}


def build_date_dimension(
    spark: SparkSession, first_year: int, last_year: int
) -> DataFrame:
    """Build one row per day in the inclusive year range, plus the unknown member."""
    epoch = date(1970, 1, 1)
    start = (date(first_year, 1, 1) - epoch).days
    end = (date(last_year, 12, 31) - epoch).days
    # The extra id after the last day yields a null date, which becomes the unknown member.
    days = spark.range(start, end + 2, numPartitions=1).selectExpr(
        f"IF(id <= {end}, date_from_unix_date(int(id)), NULL) AS full_date"
    )
    calendar = days.withColumns(calendar_attributes("full_date"))
    return calendar.withColumn("date_key", date_key("full_date")).select(
        DIM_DATE.columns
    )


def get_calendar_year_range(
    orders: DataFrame, stored_calendar: DataFrame
) -> tuple[int, int]:
    """Return the standard year range, extended to cover all order timestamps and stored dates."""
    ranges = orders.select(year(least(*MILESTONES)), year(greatest(*MILESTONES)))
    ranges = ranges.union(stored_calendar.select("year", "year")).toDF("low", "high")
    years = [
        *STANDARD_YEARS,
        *filter(None, ranges.agg(F.min("low"), F.max("high")).first()),
    ]
    return min(years), max(years)


def build_unknown_member(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Build the unknown member row that seeds a lookup dimension."""
    return spark.sql(f"SELECT '{UNKNOWN}', bigint({UNKNOWN_KEY})").toDF(*spec.columns)


def build_lookup_members(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct cleaned values of a column, such as the payment types."""
    return df.select(clean_text(column).alias(column)).distinct()


def with_translation(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Add the category's English `translation`: null if missing, the minimum if several match."""
    join_key = match_form("product_category_name").alias("category_match")
    lookup = translations.groupBy(join_key).agg(
        F.min("product_category_name_english").alias("translation")
    )
    return skew_safe_join(
        products.select("*", join_key), lookup, ["category_match"]
    ).drop("category_match")


def build_product_members(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Build product rows with corrected column names, categories, volume and weight class."""
    renamed = with_translation(products, translations).withColumnsRenamed(
        PRODUCT_NUMERIC_COLUMNS
    )
    return renamed.select(
        "product_id",
        category_or_unknown("product_category_name").alias("category_name_pt"),
        english_category("product_category_name", "translation").alias(
            "category_name_en"
        ),
        *PRODUCT_NUMERIC_COLUMNS.values(),
        volume_cm3("length_cm", "height_cm", "width_cm").alias("volume_cm3"),
        weight_class("weight_g").alias("weight_class"),
    )


def compute_zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Average the finite coordinates per zip code prefix, including duplicates and outliers."""
    points = geolocation.withColumnRenamed(
        "geolocation_zip_code_prefix", "zip_code_prefix"
    )
    return (
        points.filter("zip_code_prefix IS NOT NULL")
        .groupBy("zip_code_prefix")
        .agg(
            avg(finite("geolocation_lat")).alias("latitude"),
            avg(finite("geolocation_lng")).alias("longitude"),
        )
    )


def clean_seller_addresses(sellers: DataFrame) -> DataFrame:
    """Return each seller's ID and cleaned address."""
    return _clean_addresses(sellers, "seller", "seller_id")


def clean_customer_addresses(customers: DataFrame) -> DataFrame:
    """Return each per-order customer record with its unique customer ID and cleaned address."""
    return _clean_addresses(customers, "customer", "customer_id", CUSTOMER_UNIQUE_ID)


def with_geography(
    addresses: DataFrame, centroids: DataFrame | None = None
) -> DataFrame:
    """Add each address's region, and its zip code coordinates if available in `centroids`."""
    with_region = addresses.withColumn("region", state_region("state"))
    if centroids is None:
        return with_region.selectExpr(
            "*", "double(NULL) AS latitude", "double(NULL) AS longitude"
        )
    return with_region.join(centroids, "zip_code_prefix", "left")


def build_address_versions(
    customers: DataFrame, orders: DataFrame, partition_by_customer: bool = False
) -> DataFrame:
    """Return each address a customer ordered from, with its order count and first purchase date.

    These are the SCD Type 2 versions of the customer dimension. Reusing an address does not create
    a new version. `partition_by_customer` repartitions by unique customer ID so that ordering the
    versions needs no further shuffle. Use it only when that key is not heavily skewed.
    """
    order_stats = orders.groupBy("customer_id").agg(
        count("*").alias("orders"), to_date(F.min(PURCHASED)).alias("start_date")
    )
    addresses = clean_customer_addresses(customers).join(order_stats, "customer_id")
    return combine_versions(
        addresses.repartition(CUSTOMER_UNIQUE_ID)
        if partition_by_customer
        else addresses
    )


def combine_versions(addresses: DataFrame) -> DataFrame:
    """Aggregate by customer and address, summing `orders` and taking the earliest `start_date`."""
    return addresses.groupBy(CUSTOMER_UNIQUE_ID, *ADDRESS_COLUMNS).agg(
        F.sum("orders").alias("orders"), F.min("start_date").alias("start_date")
    )


def with_next_version(versions: DataFrame, *columns: str) -> DataFrame:
    """Add a `next` struct with `columns` from the customer's next version, or null if none."""
    return with_next_row(
        versions, [CUSTOMER_UNIQUE_ID], "start_date", ADDRESS_COLUMNS, columns
    )


def with_validity_intervals(versions: DataFrame) -> DataFrame:
    """Set `end_date` to the day before the customer's next version and flag the last as current.

    If two addresses are first used on the same day, the first version ends before it starts.
    """
    return with_next_version(versions, "start_date").selectExpr(
        "* EXCEPT (next)",
        "date_sub(next.start_date, 1) AS end_date",
        "next IS NULL AS is_current",
    )


def _clean_addresses(df: DataFrame, prefix: str, *id_columns: str) -> DataFrame:
    return df.select(
        *id_columns,
        col(f"{prefix}_zip_code_prefix").alias("zip_code_prefix"),
        clean_text(f"{prefix}_city").alias("city"),
        upper(f"{prefix}_state").alias("state"),
    )
