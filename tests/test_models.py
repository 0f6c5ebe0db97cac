"""Tests that models outperform their baselines on held-out data without data leakage."""

import math
from collections import Counter
from datetime import date
from functools import partial
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, expr

from bindery import queries
from bindery.concurrency import run_concurrently
from bindery.models import (
    deal_clicks,
    deal_matching,
    subjects,
    subscriber_loss,
    traffic_forecast,
)
from bindery.models.linear import fit_predict_regressor
from bindery.plans.traffic.products import aggregate_product_shares
from bindery.plans.traffic.reports import get_current_traffic
from bindery.sources.feeds import make_feed_reader
from tests.comparing import assert_rows_equal

DECEMBER = date(2020, 12, 1)


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def sample(request, data_root):
    return str(data_root / request.param)


@pytest.fixture
def awkward(spark, data_dirs):
    return make_feed_reader(spark, data_dirs["awkward"])


def assert_same_predictions(left_df, right_df):
    """Assert that the keys (first column) and predictions (last column) match."""
    left_rows, right_rows = (
        [(row[0], row[-1]) for row in df.collect()] for df in (left_df, right_df)
    )
    assert left_rows and None not in dict(left_rows).values()
    assert_rows_equal(left_rows, right_rows)


def test_click_model_outperforms_mean_baseline(spark, sample):
    rows = queries.deal_clicks_model(spark, sample).collect()
    train_mean = fmean(
        math.log1p(row.actual_clicks) for row in rows if row.split == "train"
    )
    actual, predicted = np.log1p([row[2:] for row in rows if row.split == "test"]).T
    assert np.linalg.norm(predicted - actual) <= 0.7 * np.linalg.norm(
        train_mean - actual
    )
    assert all(0 <= row.predicted_clicks < math.inf for row in rows)


def test_predicted_clicks_decrease_across_full_price_range(spark):
    campaigns_df = spark.range(1, 60).selectExpr(
        "id AS campaign_id",
        "id AS deal_price_us",
        "100000 DIV (1 + id) AS total_clicks_us",
        "'Completed' AS state",
        "DATE '2019-01-01' AS featured_date",
        "'Poetry' AS category",
        "500000 AS estimated_us_subscribers",
        "100 AS deal_cost",
    )
    for row in deal_clicks.predict_clicks(campaigns_df).collect():
        assert row.predicted_clicks == pytest.approx(row.actual_clicks, rel=0.05)


@pytest.mark.parametrize("slots, expected", [(1, [1, 1, 1]), (512, [0, 1, 2])])
def test_categories_share_weight_only_on_hash_collision(frame, slots, expected):
    train_df = frame(
        "kind string, size int, label double", *zip("abc", [1] * 3, [0.0, 1.0, 2.0])
    )
    scored_df = fit_predict_regressor(
        train_df, ["kind", "size"], ridge=1e-4, category_slots=slots
    ).orderBy("kind")
    assert [row.prediction for row in scored_df.collect()] == pytest.approx(
        expected, abs=0.01
    )


def test_section_model_outperforms_majority_class_baseline(spark, sample):
    rows = queries.subject_suggestions(spark, sample).collect()
    train_counts = Counter(row.section for row in rows if row.split == "train")
    test_rows = [row for row in rows if row.split == "test"]
    baseline = fmean(
        row.section == max(train_counts, key=train_counts.get) for row in test_rows
    )
    assert (
        fmean(row.section == row.predicted_section for row in test_rows)
        >= baseline + 0.15
    )
    assert {row.predicted_section for row in rows} <= train_counts.keys()


def test_section_predictions_ignore_held_out_labels(awkward):
    books_df = awkward("books")
    relabeled_df = books_df.withColumn(
        "bisacs", expr("if(doc_id % 5 = 0, array('ZZZ000000'), bisacs)")
    )
    assert_same_predictions(*map(subjects.suggest_sections, (books_df, relabeled_df)))


def test_section_model_uses_all_informative_terms_in_large_vocabulary(spark):
    # Each of the 12,000 titles has two terms unique to it and occurs four times in training.
    books_df = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "format_string('a%1$d b%1$d', id DIV 5) AS title",
        "string(NULL) AS description",
        "array(if(id DIV 5 % 2 = 0, 'FIC000000', 'HIS000000')) AS bisacs",
    )
    assert (
        subjects.suggest_sections(books_df)
        .filter("section = predicted_section")
        .count()
        == 60_000
    )


def test_forecast_outperforms_last_value_baseline(spark, sample):
    rows = queries.traffic_forecast(spark, sample).collect()
    baseline, actual, forecast = np.log([row[2:] for row in rows if row.actual_share]).T
    assert np.mean((forecast - actual) ** 2) <= 0.95 * np.mean((baseline - actual) ** 2)
    assert all(0 < row.forecast_share < math.inf for row in rows)


def test_forecast_ignores_target_month_data(awkward):
    shares_df = aggregate_product_shares(get_current_traffic(awkward))
    input_dfs = shares_df, shares_df.filter(col("date") < DECEMBER)
    assert_same_predictions(
        *(traffic_forecast.forecast_shares(df, DECEMBER) for df in input_dfs)
    )


def test_churn_model_meets_auc_and_calibration_thresholds(spark, sample):
    rows = queries.subscriber_loss_model(spark, sample).collect()
    churned = np.array([row.departed for row in rows])
    risk = np.array([row.risk for row in rows])
    pairwise_diffs = risk[churned, None] - risk[None, ~churned]
    assert np.mean(np.sign(pairwise_diffs) + 1) / 2 >= 0.65
    assert abs(risk.mean() - churned.mean()) <= 0.05


def test_churn_scores_ignore_latest_export_and_require_three_exports(awkward):
    subscribers_df = awkward("subscriber_rows")
    modified_profile_id = expr(
        "if(export_date = DATE '2020-12-20', 'other', profile_id)"
    )
    modified_df = subscribers_df.withColumn("profile_id", modified_profile_id)
    assert_same_predictions(
        *map(subscriber_loss.score_departures, (subscribers_df, modified_df))
    )
    assert subscriber_loss.score_departures(
        subscribers_df.filter("month(export_date) >= 10")
    ).isEmpty()


def test_grouped_candidate_links_expand_to_per_book_links(spark, data_dirs, warehouse):
    feeds = make_feed_reader(spark, data_dirs["sample"])
    members_table = warehouse.table("members")
    link_deals = partial(deal_matching.link_unresolved_lines, feeds("deal_rows"), feeds)
    per_book_links, grouped_links = run_concurrently(
        spark,
        lambda: link_deals(crowded_above=10**9).filter("n_books > 0").collect(),
        lambda: link_deals(crowded_above=1, members=members_table)
        .filter("n_books > 0")
        .collect(),
    )
    isbns_by_group = dict(
        members_table.read().groupBy("crowd").agg(collect_list("isbn13")).collect()
    )
    expanded_links = {row[:2]: row for row in grouped_links if not row.crowd}
    assert len(expanded_links) < len(grouped_links) < len(per_book_links)
    for row in (row for row in grouped_links if row.crowd):
        remaining_keys = {
            (row.row_id, isbn) for isbn in isbns_by_group[row.crowd]
        } - expanded_links.keys()
        assert len(remaining_keys) == row.n_books
        expanded_links |= dict.fromkeys(remaining_keys, row)
    assert len(expanded_links) == len(per_book_links)
    for row in per_book_links:
        assert expanded_links[row[:2]].evidence == row.evidence
        assert expanded_links[row[:2]].confidence == pytest.approx(
            row.confidence, abs=0.01
        )
