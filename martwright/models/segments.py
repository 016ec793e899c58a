"""K-means segmentation of buyers by spending, category, payment and review behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    expr,
    get,
    lit,
    stddev_pop,
    zeroifnull,
)

from martwright.functions.columns import literal, ratio, total
from martwright.plans.dimensions import CUSTOMER_UNIQUE_ID
from martwright.plans.sales import sold_items
from martwright.sources.extracts import Tables
from martwright.sources.scratch import materialize, materialize_with_metrics

# Features that are standardised before clustering; spending comes first.
_NUMERIC_FEATURES = {
    "spending": "log1p(greatest(revenue, 0))",
    "loyalty": "log(orders)",
    "breadth": "log(categories)",
    "credit": "log1p(avg_installments)",
    "satisfaction": "avg_review",
}
_CATEGORICAL_FEATURES = ["favourite_category", "favourite_payment"]
_NUM_HASHED_FEATURES = 256
_LABEL_TYPE = "struct<segment:int,segment_traits:string>"


def build_buyer_features(tables: Tables) -> DataFrame:
    """Return one row per buyer with spending, category, payment and review features."""
    order_columns = [
        CUSTOMER_UNIQUE_ID,
        "order_id",
        "payment_type",
        "payment_installments",
        "review_score",
    ]
    items = materialize(sold_items(tables, *order_columns, "product_category", "price"))
    spending_features = (
        items.groupBy(CUSTOMER_UNIQUE_ID, "product_category")
        .agg(total("price").alias("spent"))
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            total("spent").alias("revenue"),
            count("*").alias("categories"),
            expr(
                "max(struct(spent, product_category)).product_category AS favourite_category"
            ),
        )
    )
    avg_columns = {
        "avg_installments": "payment_installments",
        "avg_review": "review_score",
    }
    order_features = (
        items.select(*order_columns)
        .distinct()
        .groupBy(CUSTOMER_UNIQUE_ID, "payment_type")
        .agg(
            count("*").alias("orders"),
            *(F.sum(column).alias(f"{column}_sum") for column in avg_columns.values()),
            *(
                count(column).alias(f"{column}_count")
                for column in avg_columns.values()
            ),
        )
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            F.sum("orders").alias("orders"),
            expr("max(struct(orders, payment_type)).payment_type AS favourite_payment"),
            *(
                ratio(F.sum(f"{column}_sum"), F.sum(f"{column}_count")).alias(name)
                for name, column in avg_columns.items()
            ),
        )
    )
    return spending_features.join(order_features, CUSTOMER_UNIQUE_ID)


def assign_segments(
    buyer_features: DataFrame, segments: int = 6, seed: int = 7
) -> DataFrame:
    """Add each buyer's `segment` and `segment_traits`. Segment 1 has the highest spending."""
    buyer_features, stats = materialize_with_metrics(
        buyer_features,
        buyers=count("*"),
        **{f"{name}_mean": avg(expr(sql)) for name, sql in _NUMERIC_FEATURES.items()},
        **{
            f"{name}_spread": stddev_pop(expr(sql))
            for name, sql in _NUMERIC_FEATURES.items()
        },
    )
    output_columns = [*buyer_features.columns, "label.*"]
    if not stats["buyers"]:
        return buyer_features.withColumn("label", lit(None).cast(_LABEL_TYPE)).select(
            output_columns
        )

    # Impute missing values with the mean, which is zero after standardisation.
    standardised = [
        zeroifnull(
            (expr(sql) - stats[f"{name}_mean"]) / (stats[f"{name}_spread"] or 1.0)
        )
        for name, sql in _NUMERIC_FEATURES.items()
    ]
    hasher = FeatureHasher(
        inputCols=_CATEGORICAL_FEATURES,
        outputCol="likes",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    assembler = VectorAssembler(inputCols=["measures", "likes"], outputCol="features")
    scaled = buyer_features.withColumn("measures", array_to_vector(array(standardised)))
    vectors = assembler.transform(hasher.transform(scaled))

    # The block solver fails when there are fewer distinct feature vectors than segments.
    model = KMeans(k=segments, seed=seed, tol=1e-2, solver="row").fit(vectors)
    centroids = [
        dict(zip(_NUMERIC_FEATURES, centroid, strict=False))
        for centroid in model.clusterCenters()
    ]
    by_spending = sorted(
        range(len(centroids)), key=lambda cluster: -centroids[cluster]["spending"]
    )
    labels = [
        {
            "segment": by_spending.index(cluster) + 1,
            "segment_traits": _describe_centroid(centroid),
        }
        for cluster, centroid in enumerate(centroids)
    ]
    label = get(literal(labels, f"array<{_LABEL_TYPE}>"), "prediction")
    return model.transform(vectors).withColumn("label", label).select(output_columns)


def _describe_centroid(centroid: dict[str, float]) -> str:
    """The two measures in which a segment is furthest from average, like 'high spending'."""
    top_features = sorted(centroid, key=lambda feature: -abs(centroid[feature]))[:2]
    return ", ".join(
        f"{'high' if centroid[name] > 0 else 'low'} {name}" for name in top_features
    )
