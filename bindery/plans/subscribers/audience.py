"""Subscriber retention, identity resolution and audience metrics for the mailing list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    array_remove,
    bool_or,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    min_by,
    sort_array,
    struct,
    substring_index,
    theta_intersection_agg,
    trim,
    trunc,
)

from bindery.functions.dates import parse_date
from bindery.functions.missing import all_nonblank
from bindery.functions.text import fold_ascii
from bindery.operators.graph import connected_components
from bindery.operators.joins import inner_lookup, left_lookup
from bindery.operators.partitioning import repartition_for_parallelism
from bindery.operators.periods import (
    date_array,
    collect_distinct_dates,
    filter_latest_snapshot,
)
from bindery.operators.sketches import (
    build_distinct_sketch,
    estimate_distinct_count,
    merged_sketch,
)
from bindery.plans.subscribers.exports import checked_addresses
from bindery.scratch import materialize
from bindery.sources.feeds import read_feed

# Midway between the 1% share that must be reported and the 0.5% share that must be excluded.
MIN_DOMAIN_SHARE = 0.0075

# This many counters keep the error in a domain's count below 0.1% of all addresses.
_MAX_TRACKED_DOMAINS = 10_000


def subscriber_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention at each export date for cohorts defined by signup month and source."""
    subscribers = read_feed(spark, data_dir, "subscriber_rows")
    export_dates = date_array(collect_distinct_dates(subscribers, "export_date"))
    first_signup = min_by(
        struct("signup_time", "signup_source"), struct("export_date", "row_id")
    )
    profiles = (
        repartition_for_parallelism(subscribers.filter(all_nonblank("profile_id")))
        .groupBy("profile_id")
        .agg(
            first_signup.alias("signup"),
            sort_array(collect_set("export_date")).alias("held_by"),
        )
    )
    signup_date = parse_date("signup.signup_time", "yyyy-MM-dd HH:mm:ss")
    export_date = col("export_date")
    return (
        profiles.groupBy(
            trunc(signup_date, "month").alias("signup_month"),
            "signup.signup_source",
            "held_by",
        )
        .count()
        .withColumn("export_date", explode(export_dates))
        .filter(export_date >= array_min("held_by"))
        .withColumn(
            "present", array_contains("held_by", export_date).cast("int") * col("count")
        )
        .groupBy("signup_month", "signup_source", "export_date")
        .agg(F.sum("count").alias("n_seen"), F.sum("present").alias("n_present"))
        .withColumn("retention", col("n_present") / col("n_seen"))
    )


def subscriber_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve profiles to readers by linking shared valid email addresses across all exports.

    ``reader_id`` is the reader's smallest profile ID; unlinked profiles are excluded.
    ``still_mailed`` is true if any of the reader's profiles appears in the latest export.
    """
    subscribers = read_feed(spark, data_dir, "subscriber_rows")
    valid_subscribers = checked_addresses(
        repartition_for_parallelism(subscribers.filter(all_nonblank("profile_id")))
    ).filter("reason IS NULL")
    address_profiles = materialize(
        valid_subscribers.select("address", "profile_id").distinct(), "address-uses"
    )
    # Link each profile to the smallest profile ID sharing its address to avoid all-pairs edges.
    hubs = address_profiles.groupBy("address").agg(
        F.min("profile_id").alias("hub"), count("*").alias("n")
    )
    edges = inner_lookup(address_profiles, hubs.filter("n > 1"), "address").select(
        "profile_id", "hub"
    )
    components = connected_components(edges.toDF("a", "b")).withColumnRenamed(
        "node", "profile_id"
    )

    current_profiles = filter_latest_snapshot(subscribers, "export_date").selectExpr(
        "profile_id", "true AS subscribed"
    )
    linked_profiles = left_lookup(
        components, current_profiles.distinct(), "profile_id"
    ).fillna(False, "subscribed")
    linked_profiles = materialize(linked_profiles, "linked-profiles")
    readers = linked_profiles.groupBy("component").agg(
        F.min("profile_id").alias("reader_id"),
        count("*").alias("n_profiles"),
        bool_or("subscribed").alias("still_mailed"),
    )
    return inner_lookup(linked_profiles, readers, "component").select(
        "profile_id", "reader_id", "n_profiles", "subscribed", "still_mailed"
    )


def frequent_email_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return email domains that make up about 1% or more of an export, with estimated counts.

    Each task keeps a fixed number of counters, so the long tail of domains is never shuffled.
    """
    email = col("email")
    domain = substring_index(email, "@", -1)
    top_domains = expr(
        f"approx_top_k(domain, {int(1 / MIN_DOMAIN_SHARE) + 1}, {_MAX_TRACKED_DOMAINS})"
    )
    return (
        read_feed(spark, data_dir, "subscriber_rows")
        .filter(email.contains("@") & all_nonblank(trim(domain)))
        .select("export_date", fold_ascii(domain).alias("domain"))
        .groupBy("export_date")
        .agg(count("*").alias("n_addresses"), top_domains.alias("leaders"))
        .select(
            "export_date", inline("leaders").alias("domain", "estimate"), "n_addresses"
        )
        .filter(col("estimate") >= col("n_addresses") * MIN_DOMAIN_SHARE)
    )


def approx_export_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate audience union and intersection sizes per export pair from one sketch per export."""
    subscribers = read_feed(spark, data_dir, "subscriber_rows")
    other_export_dates = array_remove(
        date_array(collect_distinct_dates(subscribers, "export_date")),
        col("export_date"),
    )
    union_count = estimate_distinct_count(merged_sketch("audience"))
    intersection_count = least(
        estimate_distinct_count(theta_intersection_agg("audience")), union_count
    )
    return (
        repartition_for_parallelism(subscribers)
        .groupBy("export_date")
        .agg(build_distinct_sketch(fold_ascii("email")).alias("audience"))
        .withColumn("other", explode(other_export_dates))
        .groupBy(
            least("export_date", "other").alias("earlier_export"),
            greatest("export_date", "other").alias("later_export"),
        )
        .agg(union_count.alias("in_either"), intersection_count.alias("in_both"))
    )
