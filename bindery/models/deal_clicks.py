"""Regression model that predicts the number of US clicks for a deal."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expm1,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log1p,
    when,
)

from bindery.models.linear import fit_predict_regressor
from bindery.plans.deals.values import COMPLETED, latest_campaigns
from bindery.scratch import materialize
from bindery.sources.feeds import read_feed

# Deals featured on or after this date are held out as the test set.
TEST_START_DATE = date(2020, 7, 1)


def predict_clicks(
    campaigns: DataFrame, test_start_date: date = TEST_START_DATE
) -> DataFrame:
    """Train on completed campaigns featured before ``test_start_date`` and score all campaigns.

    Clicks are roughly the audience size times a rate that depends on category and price, so a
    linear model is fitted to log clicks. Only features available at booking time are used.
    """
    clicks = col("total_clicks_us")
    featured_date = col("featured_date")
    is_labelled = (clicks >= 0) & (col("state") == COMPLETED) & isnotnull(featured_date)
    split = when(is_labelled & (featured_date < test_start_date), "train").when(
        is_labelled, "test"
    )
    price = col("deal_price_us")
    numeric_features = {
        "audience": _log_if_positive("estimated_us_subscribers"),
        "cost": _log_if_positive("deal_cost"),
        "price": when(price >= 0, log1p(price)),
    }
    features = numeric_features | {
        f"{name}_unknown": isnull(value) for name, value in numeric_features.items()
    }
    examples = campaigns.select(
        "campaign_id",
        split.otherwise("unlabelled").alias("split"),
        when(is_labelled, clicks).alias("actual_clicks"),
        when(split == "train", log1p(clicks)).alias("label"),
        "category",
        *(value.alias(name) for name, value in features.items()),
    )
    scored = fit_predict_regressor(
        materialize(examples, "click-examples"), ["category", *features], ridge=0.01
    )
    predicted_clicks = greatest(
        expm1(least("prediction", lit(math.log(2**63)))), lit(0.0)
    )
    return scored.withColumn("predicted_clicks", predicted_clicks).select(
        "campaign_id", "split", "actual_clicks", "predicted_clicks"
    )


def deal_clicks_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual US clicks for each campaign in the latest report."""
    return predict_clicks(latest_campaigns(read_feed(spark, data_dir, "deal_rows")))


def _log_if_positive(col_name: str) -> Column:
    return when(col(col_name) > 0, log(col_name))
