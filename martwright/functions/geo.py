"""Column expressions for regions, coordinates and distances."""

import math

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    cos,
    expr,
    lit,
    nanvl,
    radians,
    sin,
    sqrt,
    try_element_at,
    upper,
    when,
)

from martwright.functions.columns import ColumnOrName, as_column

# State codes for each of Brazil's five regions.
REGION_STATES = {
    "North": ("AC", "AM", "AP", "PA", "RO", "RR", "TO"),
    "Northeast": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "Central-West": ("DF", "GO", "MS", "MT"),
    "Southeast": ("ES", "MG", "RJ", "SP"),
    "South": ("PR", "RS", "SC"),
}
UNKNOWN_REGION = "Unknown"

EARTH_RADIUS_KM = 6371.0

_REGION_MAP_SQL = "map({})".format(
    ", ".join(
        f"'{state}', '{name}'"
        for name, states in REGION_STATES.items()
        for state in states
    )
)


def state_region(state: ColumnOrName) -> Column:
    """Map a state code (case-insensitive) to its region, or 'Unknown' if null or unrecognized."""
    region = try_element_at(expr(_REGION_MAP_SQL), upper(state))
    return coalesce(region, lit(UNKNOWN_REGION))


def register_state_region(spark: SparkSession) -> None:
    """Register `state_region(code)` as a temporary SQL function in this session."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION state_region(code STRING) RETURNS STRING "
        f"RETURN coalesce(try_element_at({_REGION_MAP_SQL}, upper(code)), '{UNKNOWN_REGION}')"
    )


def finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < math.inf, as_column(number))


def great_circle_km(
    lat_a: ColumnOrName, lng_a: ColumnOrName, lat_b: ColumnOrName, lng_b: ColumnOrName
) -> Column:
    """Return the haversine distance in km between points in degrees; null if any input is null."""
    lat_a, lng_a, lat_b, lng_b = (
        radians(angle) for angle in (lat_a, lng_a, lat_b, lng_b)
    )
    lat_term = F.pow(sin((lat_b - lat_a) / 2), 2)
    lng_term = cos(lat_a) * cos(lat_b) * F.pow(sin((lng_b - lng_a) / 2), 2)
    half_angle = asin(sqrt(F.abs(lat_term + lng_term)))
    # For antipodal points, rounding can push the `asin` argument just above 1, producing NaN.
    return nanvl(half_angle, lit(math.pi / 2)) * (2 * EARTH_RADIUS_KM)
