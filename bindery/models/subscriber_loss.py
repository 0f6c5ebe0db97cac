"""Churn model for mailing list subscribers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    equal_null,
    isnull,
    lead,
    lit,
    log1p,
    when,
)

from bindery.functions.dates import parse_date
from bindery.functions.missing import all_nonblank
from bindery.functions.numbers import parse_int
from bindery.models.linear import fit_predict_classifier
from bindery.operators.dedupe import dedupe_keep_first
from bindery.operators.partitioning import repartition_for_parallelism
from bindery.operators.periods import collect_distinct_dates
from bindery.operators.snapshots import date_to_snapshot_index
from bindery.scratch import materialize
from bindery.sources.feeds import read_feed


def score_departures(rows: DataFrame) -> DataFrame:
    """Predict the ``risk`` that each profile in the second-to-last export is absent from the last.

    The model is trained on churn between earlier exports, using opens, account age, signup source
    and country. The last export is only used for ``departed``. Returns no rows if there are fewer
    than three exports.
    """
    export_dates = collect_distinct_dates(rows, "export_date")
    scoring_index = len(export_dates) - 2
    valid_rows = repartition_for_parallelism(
        rows.filter(all_nonblank("profile_id"))
    ).drop("email")
    snapshots = dedupe_keep_first(
        valid_rows, ["profile_id", "export_date"], "row_id"
    ).withColumn("number", date_to_snapshot_index("export_date", export_dates))

    snapshot_index = col("number")
    opens = col("opens")
    profile_window = Window.partitionBy("profile_id").orderBy(snapshot_index)
    age_days = datediff("export_date", parse_date("signup_time", "yyyy-MM-dd HH:mm:ss"))
    features = {
        "engagement": log1p(opens),
        "usual_engagement": avg(log1p(opens)).over(profile_window),
        "silent": opens == 0,
        "opens_unknown": isnull(opens),
        "age": log1p(when(age_days >= 0, age_days)),
        "age_unknown": ~equal_null(age_days >= 0, lit(True)),
        "source": col("signup_source"),
        "market": col("country"),
    }
    parsed_opens = parse_int("opens")
    examples = (
        snapshots.withColumn("opens", when(parsed_opens >= 0, parsed_opens))
        .select(
            "profile_id",
            "number",
            (
                ~equal_null(
                    lead(snapshot_index).over(profile_window), snapshot_index + 1
                )
            ).alias("departed"),
            *(value.alias(name) for name, value in features.items()),
        )
        .filter(snapshot_index <= scoring_index)
        .withColumn(
            "label",
            when(snapshot_index < scoring_index, col("departed").cast("double")),
        )
    )
    scored = fit_predict_classifier(
        materialize(examples, "departure-examples"), list(features), ridge=0.01
    )
    current_scores = scored.filter(
        (snapshot_index == scoring_index) & (snapshot_index > 0)
    )
    return current_scores.select(
        "profile_id", "departed", col("prediction").alias("risk")
    )


def subscriber_loss_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn risk and actual outcome for each profile in the second-to-last export."""
    return score_departures(read_feed(spark, data_dir, "subscriber_rows"))
