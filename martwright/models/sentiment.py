"""Negative review detection from review text, with or without a review score.

The model is naive Bayes on word presence. Training is a single word-count aggregation and the model
is a distributed table, so neither the vocabulary nor the reviews need to fit in memory.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    exp,
    explode,
    explode_outer,
    expr,
    isnotnull,
    lit,
    log,
    monotonically_increasing_id,
    to_date,
    when,
    zeroifnull,
)

from martwright.functions.text import distinct_words, is_blank
from martwright.sources.scratch import materialize, materialize_with_metrics


def tokenize_reviews(reviews: DataFrame) -> DataFrame:
    """Return distinct reviews that have a message, with a `row_id`, `words` and `is_low` label."""
    score = col("review_score")
    text = concat_ws(" ", "review_comment_title", "review_comment_message")
    return materialize(
        reviews.filter(~is_blank("review_comment_message"))
        .distinct()
        .select(
            monotonically_increasing_id().alias("row_id"),
            "review_id",
            "order_id",
            to_date("review_creation_date").alias("created"),
            when(score.between(1, 2), 1).when(score.between(3, 5), 0).alias("is_low"),
            distinct_words(text).alias("words"),
        )
    )


@dataclass(frozen=True)
class LowReviewModel:
    """The prior log odds of a low score, and each word's log-likelihood ratio (`evidence`)."""

    prior: float
    words: DataFrame

    @classmethod
    def train(cls, labelled: DataFrame) -> LowReviewModel:
        """Fit the model from each word's document frequency per class, with add-one smoothing."""
        class_aggs = [
            expr("count_if(is_low = 1) AS low"),
            expr("count_if(is_low = 0) AS other"),
        ]
        tokens = labelled.select("is_low", explode("words").alias("word"))
        word_counts, smoothed_totals = materialize_with_metrics(
            tokens.groupBy("word").agg(*class_aggs),
            low=expr("sum(low + 1)"),
            other=expr("sum(other + 1)"),
        )
        low_rate, other_rate = (
            (col(label) + 1) / lit(smoothed_totals[label]) for label in ("low", "other")
        )
        review_counts = labelled.agg(*class_aggs).first()
        prior = math.log((review_counts.low + 1) / (review_counts.other + 1))
        return cls(
            prior,
            word_counts.select("word", log(low_rate / other_rate).alias("evidence")),
        )

    def predict(self, tokenized: DataFrame) -> DataFrame:
        """Replace each review's `words` with `low_probability`, ignoring out-of-vocabulary words."""
        log_odds = zeroifnull(F.sum("evidence")) + self.prior
        return (
            tokenized.withColumn("word", explode_outer("words"))
            .join(self.words, "word", "left")
            .groupBy([column for column in tokenized.columns if column != "words"])
            .agg((1 / (1 + exp(-log_odds))).alias("low_probability"))
        )


def backtest(reviews: DataFrame, cutoff: date) -> DataFrame:
    """Train on labelled reviews created before `cutoff` and predict on all other reviews."""
    tokenized = tokenize_reviews(reviews)
    is_training = (isnotnull("is_low") & (col("created") < cutoff)).eqNullSafe(True)
    predictions = LowReviewModel.train(tokenized.filter(is_training)).predict(
        tokenized.filter(~is_training)
    )
    return predictions.select("review_id", "order_id", "is_low", "low_probability")
