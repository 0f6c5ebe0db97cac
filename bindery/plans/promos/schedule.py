"""Promotion schedules: continuous periods, daily counts and price conflicts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    equal_null,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from bindery.functions.missing import all_nonblank
from bindery.operators.intervals import (
    covered_until,
    explode_date_ranges,
    start_order_window,
    min_value_per_day,
    assign_period_numbers,
)
from bindery.plans.promos.grid import promotions
from bindery.scratch import materialize
from bindery.sources.feeds import make_feed_reader

_SHOP_KEY = ("country", "retailer")
_LISTING_KEY = ("primaryisbn13", *_SHOP_KEY)
_DATE_COLUMNS = ("start_date", "end_date")
_COUNT_COLUMNS = ("n_books", "n_free", "n_starting")


def promo_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge promotions into continuous periods per book and shop, with the gaps between them."""
    return (
        assign_period_numbers(
            _aggregate_by_date_range(_read_dated_promotions(spark, data_dir)),
            _LISTING_KEY,
        )
        .groupBy(*_LISTING_KEY, "period")
        .agg(
            F.min("start_date").alias("period_start"),
            F.max("end_date").alias("period_end"),
            F.sum("n_promotions").alias("n_promotions"),
            F.min("lowest_price").alias("lowest_price"),
            F.max("gap_days").alias("rest_days"),
        )
        .drop("period")
    )


def promo_daily_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the books that are on promotion, free or starting a promotion, per day and shop.

    To avoid double counting, a range counts its book only on days not covered by an earlier range
    for that book. Counts then change only at range boundaries, so a sweep line over the boundaries
    yields intervals with constant counts, which are exploded into daily rows last.
    """
    start = col("start_date")
    end = col("end_date")
    is_free = col("free")

    def get_first_uncovered_day(condition: Column | None = None) -> Column:
        return greatest(start, date_add(covered_until(_LISTING_KEY, condition), 1))

    ranges = _aggregate_by_date_range(
        _read_dated_promotions(spark, data_dir)
    ).withColumns(
        {
            "counts_from": get_first_uncovered_day(),
            "free_from": when(is_free, get_first_uncovered_day(condition=is_free)),
            "opens": ~equal_null(
                start, lag(start).over(start_order_window(_LISTING_KEY))
            ),
        }
    )
    grouped = ranges.groupBy(
        *_SHOP_KEY, *_DATE_COLUMNS, "counts_from", "free_from", "opens"
    ).agg(count("*").alias("n"), F.min("lowest_price").alias("lowest_price"))
    grouped = materialize(grouped, "promo-ranges")
    intervals = min_value_per_day(
        _build_constant_count_intervals(grouped),
        grouped,
        _SHOP_KEY,
        "start_date",
        "lowest_price",
    )
    return explode_date_ranges(intervals, "promo_day").select(
        "promo_day", *_SHOP_KEY, *_COUNT_COLUMNS, "lowest_price"
    )


def promo_price_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find books scheduled at different prices on the same day in the same shop."""
    start = col("start_date")
    end = col("end_date")
    ranges = _aggregate_by_date_range(
        _read_dated_promotions(spark, data_dir).filter(isnotnull("promo_price"))
    )
    next_start = lead(start).over(start_order_window(_LISTING_KEY))
    has_overlap = (covered_until(_LISTING_KEY) >= start) | (next_start <= end)
    has_multiple_prices = col("highest_price") > col("lowest_price")
    return (
        _explode_comparison_days(
            ranges.withColumn("suspect", has_overlap | has_multiple_prices).filter(
                "suspect"
            )
        )
        .groupBy(*_LISTING_KEY, "day", "until")
        .agg((F.max("highest_price") - F.min("lowest_price")).alias("spread"))
        .filter(col("spread") > 0)
        .groupBy(*_LISTING_KEY)
        .agg(
            F.sum(datediff("until", "day") + 1).alias("n_days"),
            F.min("day").alias("first_day"),
            F.max("until").alias("last_day"),
            F.max("spread").alias("max_spread"),
        )
    )


def _build_constant_count_intervals(ranges: DataFrame) -> DataFrame:
    """Build each shop's intervals with at least one promotion and constant ``_COUNT_COLUMNS``."""

    def build_boundary_events(
        measure: str, first_day: Column, last_day: Column
    ) -> Column:
        """Return a measure's increment and decrement events, or null if the interval is empty."""
        measure_name = lit(measure).alias("measure")
        n_ranges = col("n")
        start_event = struct(
            first_day.alias("day"), measure_name, n_ranges.alias("step")
        )
        end_event = struct(
            date_add(last_day, 1).alias("day"), measure_name, (-n_ranges).alias("step")
        )
        return when(first_day <= last_day, array(start_event, end_event))

    start = col("start_date")
    end = col("end_date")
    events = array(
        build_boundary_events("n_books", col("counts_from"), end),
        build_boundary_events("n_free", col("free_from"), end),
        build_boundary_events("n_starting", when(col("opens"), start), start),
        # A range that leaves the counts unchanged can still lower the price, so it needs boundaries.
        build_boundary_events("lowest_price", start, end),
    )
    shop_window = Window.partitionBy(*_SHOP_KEY).orderBy("day")
    return (
        ranges.select(*_SHOP_KEY, inline(flatten(array_compact(events))))
        .groupBy(*_SHOP_KEY, "day")
        .agg(
            *(
                F.sum(expr(f"if(measure = '{name}', step, 0)")).alias(name)
                for name in _COUNT_COLUMNS
            )
        )
        .select(
            *_SHOP_KEY,
            col("day").alias("start_date"),
            date_sub(lead("day").over(shop_window), 1).alias("end_date"),
            *(F.sum(name).over(shop_window).alias(name) for name in _COUNT_COLUMNS),
        )
        .filter("n_books > 0")
    )


def _explode_comparison_days(ranges: DataFrame) -> DataFrame:
    """Explode ranges into one row per ``day``; ``until`` is the end date of a conflict on that day.

    No range begins after a listing's last start date, so that day's row represents all later days.
    This keeps an open-ended range from exploding into millions of rows.
    """
    listing_window = Window.partitionBy(*_LISTING_KEY)
    end = col("end_date")
    day = col("day")
    final_price = col("final_price")
    price_differs = (col("lowest_price") != final_price) | (
        col("highest_price") != final_price
    )
    return (
        ranges.withColumn("last_start", F.max("start_date").over(listing_window))
        .withColumn("final_price", max_by("lowest_price", end).over(listing_window))
        .withColumn("until", F.max(when(price_differs, end)).over(listing_window))
        .withColumn("day", explode(sequence("start_date", least(end, "last_start"))))
        .withColumn(
            "until", when(day == col("last_start"), col("until")).otherwise(day)
        )
    )


def _read_dated_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    promos = promotions(make_feed_reader(spark, data_dir))
    return promos.filter(
        all_nonblank(*_LISTING_KEY) & (col("start_date") <= col("end_date"))
    )


def _aggregate_by_date_range(promos: DataFrame) -> DataFrame:
    return promos.groupBy(*_LISTING_KEY, *_DATE_COLUMNS).agg(
        count("*").alias("n_promotions"),
        F.min("promo_price").alias("lowest_price"),
        F.max("promo_price").alias("highest_price"),
        bool_or(col("promo_price") == 0).alias("free"),
    )
