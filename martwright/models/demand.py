"""Daily order forecasts per region: an exponentially weighted level times weekday seasonality."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    lit,
    weekday,
    when,
    zeroifnull,
)

from martwright.operators.rollup import fill_missing_dates
from martwright.plans.sales import placed_orders
from martwright.sources.extracts import Tables
from martwright.sources.scratch import materialize_with_metrics

# Half-life of the exponential decay weights used to estimate the level.
LEVEL_HALF_LIFE_DAYS = 21

# Pseudo-count of orders that shrinks each weekday factor towards 1.
WEEKDAY_PRIOR_ORDERS = 10


def backtest(tables: Tables, horizon_days: int = 28) -> DataFrame:
    """Forecast the last `horizon_days` from earlier history and return forecasts with actuals.

    Orders are aggregated first, so later steps process only one row per region and day.
    """
    region = "customer_region"
    daily, date_range = materialize_with_metrics(
        placed_orders(tables)
        .filter("purchase_date IS NOT NULL")
        .groupBy(region, col("purchase_date").alias("full_date"))
        .agg(count("*").alias("actual_orders")),
        first=F.min("full_date"),
        last=F.max("full_date"),
    )
    forecast_start = date_range["last"] and date_range["last"] - timedelta(
        days=horizon_days - 1
    )
    age_days = datediff(lit(forecast_start), "full_date")
    region_window = Window.partitionBy(region)
    weekday_window = Window.partitionBy(region, "weekday")

    expected = avg("seen").over(region_window) * count("seen").over(weekday_window)
    observed = zeroifnull(F.sum("seen").over(weekday_window))
    factor = (observed + WEEKDAY_PRIOR_ORDERS) / (expected + WEEKDAY_PRIOR_ORDERS)
    weight = when(age_days > 0, F.pow(0.5, age_days / LEVEL_HALF_LIFE_DAYS))
    level = F.sum(weight * col("seen")).over(region_window) / F.sum(
        weight * col("factor")
    ).over(region_window)
    return (
        fill_missing_dates(daily, [region], **date_range)
        .withColumn("seen", when(age_days > 0, col("actual_orders")))
        .withColumn("weekday", weekday("full_date"))
        .withColumns(
            {"factor": factor, "earlier_orders": F.sum("seen").over(region_window)}
        )
        .withColumn("forecast_orders", level * col("factor"))
        .filter("seen IS NULL AND earlier_orders > 0")
        .select(region, "full_date", "actual_orders", "forecast_orders")
    )
