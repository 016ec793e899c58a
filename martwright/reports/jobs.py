"""Report jobs.

Each job reads the source tables in `data_dir`. Jobs that need only star schema data also accept
the directory of a loaded warehouse. Jobs that persist a table write it under `out_dir`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martwright.reports import (
    cube,
    customers,
    deliveries,
    geography,
    orders,
    products,
    revenue,
    reviews,
)
from martwright.sources.extracts import Extracts
from martwright.sources.layer import Layer


def revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue per purchase year."""
    return revenue.yearly_revenue(Extracts(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten product categories with the highest revenue."""
    return revenue.top_categories(Extracts(spark, data_dir))


def revenue_date_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue in total and per year, quarter, month and day."""
    return revenue.date_rollup(Extracts(spark, data_dir))


def revenue_geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by region, state and city, for customers and for sellers."""
    return revenue.geography_rollup(Extracts(spark, data_dir))


def revenue_product_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by category and product, with each row's share of its parent."""
    return revenue.product_rollup(Extracts(spark, data_dir))


def hierarchy_rollup(
    spark: SparkSession,
    data_dir: str,
    path: Sequence[str] = ("customer_region", "customer_state", "product_category"),
) -> DataFrame:
    """Roll up revenue along a cross-hierarchy drill path (default: region, state, category)."""
    return revenue.drill_down(Extracts(spark, data_dir), path)


def category_region_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue and its growth per category and region."""
    return revenue.category_region_trend(Extracts(spark, data_dir))


def sales_cube(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the sales cube over year, region, category and payment type."""
    cube_df = cube.sales_cube(Extracts(spark, data_dir))
    return Layer(spark, out_dir).replace("sales_cube", cube_df)


def payment_mix_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payment method mix per customer region."""
    return revenue.payment_mix_by_region(Extracts(spark, data_dir))


def date_role_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the items purchased, delivered and due on each day."""
    return revenue.date_role_activity(Extracts(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top five products by revenue per category and region."""
    return products.top_products(Extracts(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sold products by revenue and classify them as A, B or C."""
    return products.abc_classes(Extracts(spark, data_dir))


def product_basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that are frequently bought together."""
    return products.basket_pairs(Extracts(spark, data_dir)["order_items"])


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer by recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(Extracts(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly customer retention per first-purchase month cohort."""
    return customers.cohort_retention(Extracts(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distinct active customers over a rolling 30-day window, per region and day."""
    return customers.rolling_active_buyers(Extracts(spark, data_dir))


def customer_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer moves between states."""
    tables = Extracts(spark, data_dir)
    return customers.interstate_moves(
        tables["order_customers"], tables["market_orders"]
    )


def repurchase_after_late_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare repurchase rates after late and on-time first orders."""
    return customers.repurchase_by_lateness(Extracts(spark, data_dir))


def approx_customers_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write HLL sketches per month and region, then estimate distinct customers at every level."""
    sketches = customers.buyer_sketches(Extracts(spark, data_dir))
    return customers.buyer_estimates(
        Layer(spark, out_dir).replace("buyer_sketches", sketches)
    )


def delivery_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report average delivery time and late rate per customer region."""
    return deliveries.performance_by_region(Extracts(spark, data_dir))


def late_stage_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute late orders to their most delayed stage, with the affected revenue and reviews."""
    return deliveries.late_orders_by_stage(Extracts(spark, data_dir))


def shipping_lane_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery time, late rate and freight per seller state and customer state pair."""
    return deliveries.lane_performance(Extracts(spark, data_dir))


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report freight and delivery time by weight class and distance band."""
    return deliveries.freight_by_distance(Extracts(spark, data_dir))


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delivery times per region and weight class."""
    return deliveries.duration_percentiles(Extracts(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, missed deadlines, late deliveries and review scores for every seller."""
    return deliveries.seller_scorecard(Extracts(spark, data_dir))


def order_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per order with item, payment and review aggregates, without double counting."""
    return Layer(spark, out_dir).replace(
        "order_summary", orders.summarize_orders(Extracts(spark, data_dir))
    )


def fulfillment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly order counts per milestone and average stage durations."""
    return orders.fulfillment_funnel(Extracts(spark, data_dir)["market_orders"])


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the daily backlog of open and overdue orders per region."""
    return orders.open_backlog(Extracts(spark, data_dir))


def avg_review_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the average review score at order grain, so that large orders are not overweighted."""
    return reviews.average_score_per_order(Extracts(spark, data_dir))


def lateness_vs_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late delivery affects review scores."""
    return reviews.average_score_by_lateness(Extracts(spark, data_dir))


def review_terms_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the terms that distinguish reviews of late deliveries."""
    tables = Extracts(spark, data_dir)
    return reviews.terms_by_lateness(tables["order_reviews"], tables["market_orders"])


def review_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orders that are connected by shared review IDs."""
    return reviews.order_groups(Extracts(spark, data_dir)["order_reviews"])


def geolocation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each zip code's outlier count and its centroid excluding outliers."""
    return geography.zip_outliers(Extracts(spark, data_dir)["geolocation"])


def zip_geometric_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zip code's geometric median, which is robust to outliers."""
    return geography.zip_medians(Extracts(spark, data_dir)["geolocation"])


def delivery_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place twelve delivery hubs near customer demand."""
    return geography.delivery_hubs(Extracts(spark, data_dir))
