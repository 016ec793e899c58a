"""Model jobs. Each trains on one split of the history in `data_dir` and scores the rest."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.models import (
    categories,
    delivery,
    demand,
    recommendations,
    segments,
    sentiment,
)
from martwright.sources.extracts import Extracts
from martwright.sources.layer import Layer

TRAINING_CUTOFF = date(2018, 5, 1)


def late_delivery_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save a late-delivery probability model, then score orders from `cutoff` onwards."""
    store = Layer(spark, out_dir)
    return delivery.backtest(
        Extracts(spark, data_dir), delivery.LATENESS, cutoff, store
    )


def delivery_days_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save a model of delivery time in days, then score orders from `cutoff` onwards."""
    store = Layer(spark, out_dir)
    return delivery.backtest(
        Extracts(spark, data_dir), delivery.DURATION, cutoff, store
    )


def low_review_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Detect negative reviews from their text, including reviews with no score."""
    return sentiment.backtest(Extracts(spark, data_dir)["order_reviews"], cutoff)


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing product categories from size and listing features."""
    return categories.impute(Extracts(spark, data_dir)["products"])


def order_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily orders per region for the last four weeks, alongside the actuals."""
    return demand.backtest(Extracts(spark, data_dir))


def category_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend the three categories each existing buyer is most likely to buy next."""
    return recommendations.backtest(Extracts(spark, data_dir), cutoff)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment buyers by their spending, category, payment and review behaviour."""
    return segments.assign_segments(
        segments.build_buyer_features(Extracts(spark, data_dir))
    )
