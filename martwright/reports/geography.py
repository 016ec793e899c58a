"""Geospatial reports: zip code outliers, median coordinates and delivery hub placement."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc, expr, first

from martwright.functions.columns import integer_divide
from martwright.functions.geo import finite, great_circle_km
from martwright.operators.geometric_median import geometric_medians
from martwright.operators.joins import skew_safe_join
from martwright.operators.kmeans import weighted_kmeans
from martwright.operators.ordered import quantile_rank, values_at_ranks
from martwright.plans.dimensions import compute_zip_centroids
from martwright.plans.sales import placed_orders
from martwright.sources.extracts import Tables
from martwright.sources.scratch import materialize

ZIP = "zip_code_prefix"


def zip_outliers(geolocation: DataFrame, max_km: float = 100.0) -> DataFrame:
    """Return each zip code's exact median coordinates, outlier count and centroid without outliers.

    An outlier is a point more than `max_km` from the median coordinates.
    """
    points = _finite_points(geolocation)
    coordinates = points.unpivot(ZIP, ["lat", "lng"], "axis", "degrees")
    median_ranks = {
        "low": quantile_rank(Fraction(1, 2)),
        "high": lambda n: integer_divide(n, 2) + 1,
    }
    medians = materialize(
        values_at_ranks(coordinates, [ZIP, "axis"], "degrees", median_ranks)
        .groupBy(ZIP)
        .agg(
            expr("max(low / 2 + high / 2) FILTER (WHERE axis = 'lat') AS median_lat"),
            expr("max(low / 2 + high / 2) FILTER (WHERE axis = 'lng') AS median_lng"),
        )
    )
    return (
        skew_safe_join(points, medians, [ZIP], "inner")
        .withColumn(
            "stray", great_circle_km("lat", "lng", "median_lat", "median_lng") > max_km
        )
        .groupBy(ZIP)
        .agg(
            count("*").alias("points"),
            first("median_lat").alias("median_lat"),
            first("median_lng").alias("median_lng"),
            count_if("stray").alias("outliers"),
            expr("avg(lat) FILTER (WHERE NOT stray) AS clean_lat"),
            expr("avg(lng) FILTER (WHERE NOT stray) AS clean_lng"),
        )
    )


def zip_medians(geolocation: DataFrame) -> DataFrame:
    """Return the geometric median of each zip code's points, measuring distance in degrees."""
    medians = geometric_medians(_finite_points(geolocation).toDF(ZIP, "x", "y"), ZIP)
    return medians.withColumnsRenamed({"x": "latitude", "y": "longitude"})


def delivery_hubs(
    tables: Tables, num_hubs: int = 12, iterations: int = 20
) -> DataFrame:
    """Place hubs by order-weighted k-means over zip codes, seeded with the top zips by order count."""
    orders_per_zip = (
        placed_orders(tables).groupBy(col("customer_zip").alias(ZIP)).count()
    )
    geocoded_zips = orders_per_zip.join(
        compute_zip_centroids(tables["geolocation"]).dropna(), ZIP
    )
    points = materialize(geocoded_zips.toDF(ZIP, "weight", "x", "y"))
    initial_centroids = [
        (point.x, point.y)
        for point in points.orderBy(desc("weight"), ZIP).take(num_hubs)
    ]
    centroids = weighted_kmeans(points, initial_centroids, iterations).withColumn(
        "centre", col("centre") + 1
    )
    return centroids.toDF("hub", "latitude", "longitude", "sites", "orders")


def _finite_points(geolocation: DataFrame) -> DataFrame:
    coordinates = [finite("geolocation_lat"), finite("geolocation_lng")]
    points = geolocation.select("geolocation_zip_code_prefix", *coordinates)
    return points.toDF(ZIP, "lat", "lng").dropna()
