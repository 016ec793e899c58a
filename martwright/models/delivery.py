"""Models that predict delivery duration and late delivery at purchase time.

Both models are linear in the same features: distance, parcel attributes, promised days, destination
and the sellers' historical delivery performance. Status, milestones and shipping deadlines are
never used as features.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    bool_and,
    col,
    count,
    datediff,
    expr,
    isnotnull,
    lit,
    when,
    zeroifnull,
    zip_with,
)

from martwright.functions.columns import literal
from martwright.functions.geo import REGION_STATES, great_circle_km
from martwright.plans.sales import COORDINATE_COLUMNS, get_dated_items
from martwright.sources.extracts import Tables
from martwright.sources.layer import Layer
from martwright.sources.scratch import materialize, materialize_with_metrics

# Smoothing strength: at this many orders, a seller's history has the same weight as the prior.
SELLER_PRIOR_ORDERS = 5

# Regularise the unscaled weights. With standardisation, a feature with near-zero variance in
# training could get a huge weight and cause extreme predictions for outlier orders.
_RIDGE_PARAMS = {"regParam": 1e-4, "standardization": False}

FEATURES = {
    "distance": "km / 1000",
    "root_distance": "sqrt(km / 1000)",
    "distance_unknown": "km IS NULL",
    "within_state": "within_state",
    "weight": "log1p(greatest(weight_g, 0))",
    "freight": "log1p(greatest(freight, 0))",
    "sellers": "log(sellers)",
    "promised": "log1p(greatest(promised_days, 0))",
    "promise_unknown": "promised_days IS NULL",
    "holiday_season": "month(purchase_date) >= 11",
    "seller_slowness": "seller_slowness",
    **{
        f"to_{state}": f"customer_state = '{state}'"
        for states in REGION_STATES.values()
        for state in states
    },
}
_INTERCEPT = "intercept"
_ORDER_COLUMNS = ("order_id", "purchase_date", "customer_state", "promised_days")
_OUTCOME_COLUMNS = ("delivered_date", "delivery_days", "is_late")


@dataclass(frozen=True)
class Target:
    """A prediction target. The SQL in `label` and `from_score` maps to and from the model scale."""

    outcome: str
    prediction: str
    label: str
    from_score: str
    estimator: Callable[[], Estimator]
    applies_to: str = "true"


LATENESS = Target(
    outcome="is_late",
    prediction="late_probability",
    label="is_late",
    from_score="1 / (1 + exp(-score))",
    estimator=lambda: LogisticRegression(tol=1e-4, **_RIDGE_PARAMS),
    applies_to="promised_days IS NOT NULL",
)

# Fitting on the log scale targets the median, which is robust to a few very slow deliveries.
DURATION = Target(
    outcome="delivery_days",
    prediction="predicted_days",
    label="log1p(greatest(delivery_days, 0))",
    from_score="expm1(least(greatest(score, 0), 20))",
    estimator=lambda: LinearRegression(solver="normal", **_RIDGE_PARAMS),
)


def build_shipments(tables: Tables) -> DataFrame:
    """Return one row per dated order and seller, with purchase-time attributes and outcomes."""
    shipment_columns = [
        "seller_id",
        "seller_state",
        *COORDINATE_COLUMNS,
        "weight_g",
        "freight_value",
    ]
    items = get_dated_items(
        tables,
        "order_id",
        "customer_state",
        "estimated_date",
        *_OUTCOME_COLUMNS,
        *shipment_columns,
    )
    return (
        items.withColumn("promised_days", datediff("estimated_date", "purchase_date"))
        .withColumn("is_late", when(isnotnull("delivered_date"), col("is_late")))
        .groupBy(*_ORDER_COLUMNS, *_OUTCOME_COLUMNS, "seller_id")
        .agg(
            F.max(great_circle_km(*COORDINATE_COLUMNS)).alias("km"),
            bool_and(col("seller_state") == col("customer_state")).alias(
                "within_state"
            ),
            F.sum("weight_g").alias("weight_g"),
            F.max("freight_value").alias("freight"),
        )
    )


@dataclass(frozen=True)
class DeliveryModel:
    """Feature weights, plus per-seller statistics kept in a distributed table."""

    target: Target
    weights: dict[str, float]
    seller_records: DataFrame

    @classmethod
    def train(cls, target: Target, delivered: DataFrame, store: Layer) -> DeliveryModel:
        """Fit on delivered shipments and save the model. Empty input gives all-zero weights."""
        log_delay_sql = "log1p(greatest(delivery_days, 0)) - log1p(promised_days)"
        delivered = delivered.filter(target.applies_to).withColumn(
            "own", expr(log_delay_sql)
        )
        # Centre on the global mean so that a seller with no history is treated as average.
        mean_log_delay = delivered.agg(avg("own")).first()[0] or 0.0
        delivered = delivered.withColumn("own", col("own") - mean_log_delay)
        seller_stats = delivered.groupBy("seller_id").agg(
            F.sum("own").alias("slowness"), count("own").alias("orders")
        )
        seller_stats = store.replace(f"{target.prediction}_sellers", seller_stats)

        orders = _order_features(delivered, seller_stats, target.outcome)
        examples, metrics = materialize_with_metrics(
            orders.selectExpr(f"double({target.label}) AS label", "features"),
            orders=count("*"),
        )
        weights = dict.fromkeys([_INTERCEPT, *FEATURES], 0.0)
        if metrics["orders"]:
            vectors = examples.withColumn("features", array_to_vector(col("features")))
            model = target.estimator().fit(vectors)
            weights = dict(
                zip(weights, [model.intercept, *model.coefficients], strict=True)
            )
        weights_df = store.spark.tvf.explode(literal(weights, "map<string, double>"))
        store.replace(
            f"{target.prediction}_weights", weights_df.toDF("feature", "weight")
        )
        return cls(target, weights, seller_stats)

    @classmethod
    def load(cls, target: Target, store: Layer) -> DeliveryModel:
        """Load the model most recently saved by `train`."""
        weights = dict(store[f"{target.prediction}_weights"].collect())
        return cls(target, weights, store[f"{target.prediction}_sellers"])

    def predict(self, new_shipments: DataFrame) -> DataFrame:
        """Return one prediction per order the target applies to, with its outcome if known."""
        target = self.target
        eligible = new_shipments.filter(target.applies_to).withColumn(
            "own", expr("double(NULL)")
        )
        weights = literal([self.weights[name] for name in FEATURES], "array<double>")
        terms = zip_with("features", weights, lambda feature, weight: feature * weight)
        score = aggregate(terms, lit(self.weights[_INTERCEPT]), lambda acc, x: acc + x)
        return (
            _order_features(eligible, self.seller_records, target.outcome)
            .withColumn("score", score)
            .selectExpr(
                "order_id",
                target.outcome,
                f"{target.from_score} AS {target.prediction}",
            )
        )


def backtest(tables: Tables, target: Target, cutoff: date, store: Layer) -> DataFrame:
    """Train on orders delivered before `cutoff` and score those purchased on or after it."""
    shipments = materialize(build_shipments(tables))
    is_before_cutoff = col("purchase_date") < cutoff
    train_df = shipments.filter(is_before_cutoff & (col("delivered_date") < cutoff))
    return DeliveryModel.train(target, train_df, store).predict(
        shipments.filter(~is_before_cutoff)
    )


def _order_features(
    shipments: DataFrame, seller_stats: DataFrame, outcome: str
) -> DataFrame:
    """Build each order's `features`, using leave-one-out encoding for `seller_slowness`."""
    leave_one_out_sum = zeroifnull("slowness") - zeroifnull("own")
    smoothed_count = (
        zeroifnull("orders") - isnotnull("own").cast("int") + SELLER_PRIOR_ORDERS
    )
    features_sql = ", ".join(f"zeroifnull(double({sql}))" for sql in FEATURES.values())
    return (
        shipments.join(seller_stats, "seller_id", "left")
        .groupBy(*_ORDER_COLUMNS, outcome)
        .agg(
            F.max("km").alias("km"),
            bool_and("within_state").alias("within_state"),
            F.max("weight_g").alias("weight_g"),
            F.max("freight").alias("freight"),
            count("*").alias("sellers"),
            avg(leave_one_out_sum / smoothed_count).alias("seller_slowness"),
        )
        .selectExpr("order_id", outcome, f"array({features_sql}) AS features")
    )
