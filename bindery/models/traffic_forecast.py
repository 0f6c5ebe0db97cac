"""One-month-ahead forecast of each product's share of views."""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    cos,
    exp,
    floor,
    get,
    isnull,
    lit,
    log,
    posexplode,
    signum,
    sin,
    size,
    sort_array,
    struct,
    when,
)

from bindery.defaults import RUN_DAY
from bindery.models.linear import fit_predict_regressor
from bindery.plans.traffic.products import aggregate_product_shares
from bindery.plans.traffic.reports import get_current_traffic
from bindery.scratch import materialize
from bindery.sources.feeds import make_feed_reader

# Log deviations from a product's baseline beyond this are usually misparsed values.
_MAX_LOG_DEVIATION = 1.0


def forecast_shares(shares: DataFrame, target_month: date) -> DataFrame:
    """Forecast each product's share for ``target_month`` from the preceding months.

    ``shares`` is the output of ``aggregate_product_shares``. A single regression across all
    products predicts the log share from the product's baseline level, its recent deviations from
    that level and seasonality. Each earlier month of each product is a training example. A
    product's history is collected into one array, bounded by the number of months.
    """
    month, share = col("date"), col("gv_share")
    product_history = (
        shares.filter(share > 0)
        .groupBy("asin")
        .agg(
            sort_array(
                collect_list(when(month < target_month, struct(month, share)))
            ).alias("past"),
            F.max(when(month == target_month, share)).alias("actual_share"),
        )
    )
    n_months = col("n_months")
    next_observation = get("past", n_months)
    time_steps = (
        product_history.select(
            "*", posexplode("past.gv_share").alias("place", "last_share")
        )
        .withColumn("n_months", col("place") + 1)
        .withColumn("level", log(_lower_median(F.slice("past.gv_share", 1, n_months))))
    )
    level = col("level")
    season_angle = F.month(coalesce(next_observation["date"], lit(target_month))) * (
        2 * math.pi / 12
    )
    features = {
        "swing": _clipped_log_deviation(col("last_share")),
        "swing_before": _clipped_log_deviation(get("past.gv_share", n_months - 2)),
        "doubt": 1 / n_months,
        "doubtful_level": level / n_months,
        "season_sin": sin(season_angle),
        "season_cos": cos(season_angle),
    }
    examples = time_steps.select(
        "asin",
        n_months.cast("bigint"),
        "last_share",
        "actual_share",
        "level",
        (log(next_observation["gv_share"]) - level).alias("label"),
        *(value.alias(name) for name, value in features.items()),
    )
    scored = fit_predict_regressor(
        materialize(examples, "forecast-examples"), list(features), ridge=0.001
    )
    forecast = exp(level + col("prediction")).alias("forecast_share")
    return scored.filter(isnull("label")).select(
        "asin", "n_months", "last_share", "actual_share", forecast
    )


def traffic_forecast(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Return each product's forecast and actual share for the last complete month."""
    previous_month = (run_day.replace(day=1) - timedelta(days=1)).replace(day=1)
    shares = aggregate_product_shares(
        get_current_traffic(make_feed_reader(spark, data_dir), run_day)
    )
    return forecast_shares(shares, previous_month)


def _lower_median(values: Column) -> Column:
    """Return the lower median, since misparsed values are more often high outliers than low."""
    return get(sort_array(values), floor((size(values) - 1) / 2).cast("int"))


def _clipped_log_deviation(share: Column) -> Column:
    deviation = log(share) - col("level")
    return when(F.abs(deviation) <= _MAX_LOG_DEVIATION, deviation).otherwise(
        signum(deviation) * _MAX_LOG_DEVIATION
    )
