"""Product category imputation from size, weight and listing features.

The classifier is a diagonal linear discriminant on log-transformed features. Each category has its
own means, and each feature's variance is pooled so that categories with few products stay usable.
Missing features are excluded from a product's distances.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    nullif,
    pmod,
    struct,
    substring,
    transform,
    var_pop,
    xxhash64,
    zeroifnull,
)

from martwright.functions.text import clean_text
from martwright.plans.dimensions import PRODUCT_NUMERIC_COLUMNS
from martwright.sources.scratch import materialize, materialize_with_metrics

# Approximate number of category profiles sent to the executors at once; more need extra passes.
CATEGORIES_PER_PASS = 5000

# Products whose id ends in one of these are held out from training to measure accuracy.
HELD_OUT_SUFFIXES = ("0", "1", "2")

_NUMERIC_FEATURES = tuple(PRODUCT_NUMERIC_COLUMNS.values())
_MIN_VARIANCE = 1e-4


def build_product_features(products: DataFrame) -> DataFrame:
    """Return each product's cleaned `known_category`, if any, and seven log-scaled features."""
    return products.select(
        "product_id",
        nullif(clean_text("product_category_name"), lit("")).alias("known_category"),
        *(
            log1p(source).alias(name)
            for source, name in PRODUCT_NUMERIC_COLUMNS.items()
        ),
    )


@dataclass(frozen=True)
class CategoryModel:
    """Per-category counts and means, plus each feature's overall mean and pooled variance."""

    profiles: DataFrame
    categories: int
    pooled: dict[str, tuple[float, float]]

    @classmethod
    def train(cls, labelled: DataFrame) -> CategoryModel:
        """Compute category profiles from labelled products in a single aggregation."""

        def weighted_mean(column: str) -> Column:
            return expr(
                f"sum({column} * products) / sum(IF({column} IS NULL, NULL, products))"
            )

        profiles, metrics = materialize_with_metrics(
            labelled.groupBy(col("known_category").alias("category")).agg(
                count("*").alias("products"),
                *(avg(name).alias(name) for name in _NUMERIC_FEATURES),
                *(
                    var_pop(name).alias(f"{name}_variance")
                    for name in _NUMERIC_FEATURES
                ),
            ),
            categories=count("*"),
            **{
                name: array(weighted_mean(name), weighted_mean(f"{name}_variance"))
                for name in _NUMERIC_FEATURES
            },
        )
        pooled = {
            name: tuple(metrics[name])
            for name in _NUMERIC_FEATURES
            if None not in metrics[name]
        }
        return cls(
            profiles.select("category", "products", *_NUMERIC_FEATURES),
            metrics["categories"],
            pooled,
        )

    def predict(
        self, products: DataFrame, per_pass: int = CATEGORIES_PER_PASS
    ) -> DataFrame:
        """Add the most likely category as `predicted_category`; null if the model is empty."""
        num_passes = math.ceil(self.categories / per_pass)
        best = least("best", array_min(transform("profiles", self._cost)))
        scored = products.withColumn(
            "best", lit(None).cast("struct<cost:double,category:string>")
        )
        for pass_index in range(num_passes):
            if pass_index:
                scored = materialize(scored)
            batch = self.profiles.filter(
                pmod(xxhash64("category"), num_passes) == pass_index
            )
            profile_array = batch.agg(collect_list(struct(batch.columns))).scalar()
            scored = (
                scored.withColumn("profiles", profile_array)
                .withColumn("best", best)
                .drop("profiles")
            )
        return scored.select(
            *products.columns, col("best.category").alias("predicted_category")
        )

    def _cost(self, profile: Column) -> Column:
        """Return a category's negative log posterior, up to a constant, and its name."""
        cost = -log(profile["products"])
        for name, (mean, variance) in self.pooled.items():
            deviation = col(name) - coalesce(profile[name], lit(mean))
            cost += zeroifnull(deviation * deviation) / (
                2 * max(variance, _MIN_VARIANCE)
            )
        return struct(cost.alias("cost"), profile["category"].alias("category"))


def impute(products: DataFrame) -> DataFrame:
    """Predict a category for every uncategorised or held-out product."""
    features = build_product_features(products)
    is_held_out = substring("product_id", -1, 1).isin(*HELD_OUT_SUFFIXES)
    is_training = isnotnull("known_category") & ~is_held_out
    predictions = CategoryModel.train(features.filter(is_training)).predict(
        features.filter(~is_training)
    )
    return predictions.select("product_id", "known_category", "predicted_category")
