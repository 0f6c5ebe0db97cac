"""Tests for query plan properties that determine scalability on a cluster."""

import re
from datetime import date, timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    format_string,
    lit,
    overlay,
    spark_partition_id,
)

from bindery import queries, scratch
from bindery.models.deal_matching import link_unresolved_lines
from bindery.operators.dedupe import dedupe_keep_first
from bindery.operators.fuzzy import find_fuzzy_matches
from bindery.operators.joins import inner_lookup, left_lookup, semi_join
from bindery.operators.partitioning import repartition_for_parallelism
from bindery.operators.running import with_exclusive_running_total
from bindery.operators.salting import salted_lookup
from bindery.plans.catalog.links_feed import get_feed_asins, get_feed_links
from bindery.schemas import FEED_SCHEMAS
from bindery.sinks.tables import Warehouse
from bindery.statements import get_statement
from tests.awkward import write_tables
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.settings import configured


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def all_plans(spark, data_dirs, plan):
    """Return a function that captures a query's scratch table plans, then its final plan."""

    def capture_plans(name, mode="simple"):
        with mock.patch("bindery.scratch._stored", wraps=scratch._stored) as stored_spy:
            result_df = getattr(queries, name)(spark, data_dirs["sample"])
        dfs = [*(call.args[0] for call in stored_spy.call_args_list), result_df]
        return "".join(plan(df, mode) for df in dfs)

    return capture_plans


def test_dedupe_keep_first_partially_aggregates_before_shuffle(spark, plan):
    df = spark.range(100).selectExpr("id % 3 AS k", "id", "string(id) AS v")
    assert re.search(
        r"Exchange.*\n.*partial_min_by", plan(dedupe_keep_first(df, "k", "id"))
    )


@pytest.mark.parametrize("join", [left_lookup, inner_lookup, semi_join])
def test_aqe_skew_join_applies_with_aggregated_right_side(spark, plan, join):
    skewed_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "sha1(string(id)) AS v"
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with configured(spark, conf):
        joined_df = join(skewed_df, skewed_df.groupBy("k").count(), "k")
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in plan(joined_df)


def test_salted_lookup_distributes_right_side_hot_key_across_partitions(spark):
    keys_df = spark.range(600_000).selectExpr("id AS k")
    values_df = spark.range(600_000).selectExpr("if(id % 3 = 0, 0, id) AS k", "id AS v")
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, conf):
        joined_df = salted_lookup(keys_df, values_df, "k").withColumn(
            "task", spark_partition_id()
        )
        hot_key_counts = dict(
            joined_df.groupBy("task").agg(count_if(col("k") == 0)).collect()
        ).values()
    assert sum(hot_key_counts) == 200_000 and max(hot_key_counts) <= 120_000


def test_salted_lookup_splits_every_hot_key(spark):
    keys_df = spark.range(400).toDF("k")
    values_df = spark.range(120_000).selectExpr("id % 300 k", "id v")
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, conf):
        joined_df = salted_lookup(keys_df, values_df, "k", min_part_rows=20)
        grouped = joined_df.withColumn("task", spark_partition_id()).groupBy("k")
        actual = grouped.agg(count("v"), count_distinct("task") > 1).collect()
    assert_rows_equal(
        actual, [(k, 400, True) if k < 300 else (k, 0, False) for k in range(400)]
    )


def test_deal_matching_avoids_cartesian_product_for_common_title(spark, feeds):
    n_rows = 20_000
    edition_exprs = [
        "'e' || id AS isbn13",
        "'P' || id AS primary_isbn13",
        "1 AS active",
    ]
    deal_exprs = ["id AS row_id", "'unknown' || id AS isbns", "'a' || id AS asins"]
    catalog = feeds(
        retail_catalog=[{"asin": "a7", "reference_id": "e3", "activate": 1}]
    )

    def generate_feed(name, exprs):
        df = spark.range(n_rows).selectExpr(*exprs, "'Poems' AS title")
        return catalog(name).unionByName(df, allowMissingColumns=True)

    skewed_feeds = {name: catalog(name) for name in FEED_SCHEMAS} | {
        "pricing": generate_feed("pricing", edition_exprs)
    }
    links_df = link_unresolved_lines(
        generate_feed("deal_rows", deal_exprs), skewed_feeds.get
    )
    expected = [
        ("P3", None, "catalog_asin,title_0", 1, 1),
        (None, "P0", "title_0", n_rows - 1, 1),
        (None, "P0", "title_0", n_rows, n_rows - 1),
    ]
    assert_rows_equal(
        links_df.groupBy("isbn13", "crowd", "evidence", "n_books").count(), expected
    )


def test_running_sketches_are_independent_of_partition_boundaries(spark, data_dirs):
    expected = queries.approx_distinct_products(spark, data_dirs["sample"]).collect()
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual_df = queries.approx_distinct_products(spark, data_dirs["sample"])
    assert len(actual_df.inputFiles()) == 8
    assert_rows_equal(actual_df, expected)


def test_running_totals_accumulate_across_range_partitions(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = with_exclusive_running_total(
            spark.range(100).repartition(3), "before", "id", ["id"]
        )
    assert_rows_equal(totals_df, [(n, sum(range(n))) for n in range(100)])


def test_feed_asins_and_links_avoid_cartesian_product_for_skewed_isbn(spark, feeds):
    n_rows = 50_000

    def generate_feed(name, *exprs):
        df = spark.range(n_rows).selectExpr(*exprs)
        return feeds()(name).unionByName(df, allowMissingColumns=True)

    link_expr = "array(named_struct('name', 'Quill', 'url', string(id)))"
    skewed_feeds = {
        "books": generate_feed(
            "books",
            "'1' AS primary_isbn",
            "'own' || id AS asin",
            "if(id % 2 = 0, 'yes', NULL) AS partner_title",
            f"to_json({link_expr}) AS retailer_site_links",
        ),
        "newsletter_books": generate_feed(
            "newsletter_books",
            "'1' AS primary_isbn",
            f"map('1', {link_expr}) AS retailer_links",
        ),
        "retail_catalog": generate_feed(
            "retail_catalog",
            "'listed' || id AS asin",
            "'e' AS reference_id",
            "1 AS activate",
        ),
        "pricing": generate_feed("pricing", "'e' AS isbn13", "'1' AS primary_isbn13"),
        "kep_titles": generate_feed(
            "kep_titles", "'e' AS isbn13", "'retired' AS asin_kep"
        ),
    }
    assert get_feed_asins(skewed_feeds.get).count() == n_rows // 2 + n_rows + 1
    assert get_feed_links(skewed_feeds.get).count() == n_rows // 2 + n_rows


@pytest.mark.parametrize("name", ["book_monthly_traffic"])
def test_salted_lookups_preserve_query_results(spark, data_dirs, name):
    with (
        mock.patch("bindery.operators.salting.is_small", return_value=False),
        mock.patch.dict(salted_lookup.__kwdefaults__, min_part_rows=1),
    ):
        actual_df = getattr(queries, name)(spark, data_dirs["awkward"])
    assert_matches_sql(actual_df, get_statement(name), data_dirs["awkward"])


def test_price_conflicts_do_not_explode_open_ended_promotions_by_day(spark, tmp_path):
    first_day = date(2020, 1, 5)
    last_day = date(9000, 1, 1)
    offers = [
        (date(2020, 1, 1), date.max, "1"),
        (first_day, last_day, "2"),
        (first_day, first_day, "4"),
    ]
    base_row = {"tab": "May 2020", "country": "US", "retailer": "Quill"}
    offer_rows = [
        base_row
        | {"promo_date": str(start), "end_date": str(end), "promo_price": price}
        for start, end, price in offers
    ]
    promo_rows = [
        row | {"primary_isbn": str(isbn)} for isbn in range(500) for row in offer_rows
    ]
    numbered_rows = [row | {"row_id": row_id} for row_id, row in enumerate(promo_rows)]
    actual_df = queries.promo_price_conflicts(
        spark, write_tables(tmp_path, {"promo_rows": numbered_rows})
    )
    conflict = ("US", "Quill", (last_day - first_day).days + 1, first_day, last_day, 3)
    assert_rows_equal(actual_df, [(str(isbn), *conflict) for isbn in range(500)])


def test_daily_calendar_explodes_open_ended_date_ranges_only_once(spark, tmp_path):
    base_row = {"tab": "May 2020", "country": "US", "retailer": "Quill"}
    first_day = date(2020, 1, 1)
    rows = [
        base_row
        | {"row_id": n, "primary_isbn": str(n), "promo_price": str(499 - n)}
        | {
            "promo_date": str(first_day + timedelta(n)),
            "end_date": str(date.max - timedelta(n)),
        }
        for n in range(500)
    ]
    calendar_df = queries.promo_daily_calendar(
        spark, write_tables(tmp_path, {"promo_rows": rows})
    )
    grouped = calendar_df.groupBy("n_books", "n_free", col("lowest_price").cast("int"))
    n_days_all_active = (date.max - first_day).days + 1 - 2 * 499
    expected = [(n, 0, 500 - n, 2, 1) for n in range(1, 500)] + [
        (500, 1, 0, n_days_all_active, 1)
    ]
    assert_rows_equal(grouped.agg(count("*"), F.sum("n_starting")), expected)


def test_fuzzy_matching_avoids_all_pairs_comparison_for_templated_titles(spark):
    names_df = spark.range(20_000).selectExpr("left(md5(string(id)), 10) AS name")
    template = "the collected letters of %s, with notes by the editor"
    candidates_df = names_df.select(format_string(template, "name"))
    probes_df = names_df.select(
        format_string(template, overlay("name", lit("xy"), 4, 2))
    )
    assert_rows_equal(
        find_fuzzy_matches(probes_df, candidates_df).groupBy("distance").count(),
        [(2, 20_000)],
    )


def test_repartitions_only_inputs_with_few_row_groups(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(100_000 * cores, numPartitions=1).selectExpr(
        "sha1(string(id)) AS noise"
    )
    df.write.parquet(str(tmp_path / "whole"))
    df.write.option("parquet.block.size", 1 << 20).parquet(str(tmp_path / "split"))
    few_groups_df, many_groups_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("whole", "split")
    )
    n_nonempty_partitions = (
        repartition_for_parallelism(few_groups_df)
        .select(spark_partition_id())
        .distinct()
        .count()
    )
    assert n_nonempty_partitions >= min(cores, 64)
    assert repartition_for_parallelism(many_groups_df) is many_groups_df


def test_scratch_uses_checkpoint_dir_and_releases_only_tracked_resources(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = scratch.materialize(spark.range(3), "earlier")
    with mock.patch.dict(scratch._resources_by_app_id, clear=True):
        warehouse = Warehouse.scratch(spark)
        assert (
            checkpoint_dir in Path(warehouse.root).parents
            and Path(warehouse.root).exists()
        )
        scratch.release_scratch(spark)
    assert not Path(warehouse.root).exists()
    assert not spark.catalog.databaseExists(warehouse.database)
    assert existing_df.count() == 3


def test_scratch_allocation_raises_on_cluster_without_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.allocate_scratch_dir(mock_spark, "anything")
