"""Publish deal reports from email attachments, for a single run day or a backfill.

Three companion tables are maintained: ``<target>_outcomes`` records each day's status,
``<target>_rejects_by_day`` holds rejected rows, and ``<target>_consumed`` tracks processed messages.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count_if, date_add, date_sub, isnull
from pyspark.sql.types import StructType

from bindery.concurrency import run_concurrently
from bindery.defaults import MAILBOX_START, RUN_DAY
from bindery.jobs.deal_report import TABLE
from bindery.operators.columns import split_rejects
from bindery.operators.partitioning import repartition_for_parallelism
from bindery.operators.periods import collect_distinct_dates
from bindery.plans.catalog.links_feed import get_feed_asins
from bindery.plans.deals.report import DEAL_RESULTS, checked_results
from bindery.plans.deals.resolution import resolve_lines
from bindery.plans.mail import attachments as saved
from bindery.plans.mail.messages import REPORT_SENDER, select_report_messages
from bindery.schemas import (
    DATE,
    DEAL_HEADERS,
    LONG,
    STRING,
    build_schema,
    replace_varchar_with_string,
)
from bindery.scratch import materialize
from bindery.sinks.csv_files import copied_dates, dated_folder, read_copy, write_dated
from bindery.sinks.publish import upsert_rows, replace_table_and_schema
from bindery.sinks.tables import Table, Warehouse
from bindery.sources.feeds import Source, make_feed_reader, open_feed, read_feed
from bindery.sources.literals import create_literal_df

DAILY_RESULTS_SCHEMA = StructType(
    [
        *build_schema(run_day=DATE, message_id=LONG),
        *replace_varchar_with_string(DEAL_RESULTS),
    ]
)
OUTCOMES_SCHEMA = build_schema(
    run_day=DATE, message_id=LONG, n_rows=LONG, reason=STRING
)


def publish_mailed_reports(
    first_day: date,
    last_day: date,
    *,
    mailbox: Source,
    attachments: Source,
    pricing: Source,
    links: DataFrame,
    copies: str,
    target: Table,
    sender: str = REPORT_SENDER,
) -> DataFrame:
    """Resolve the report attached to each run day's message and return the results for all days.

    Each day's rows are exported to a subdirectory of ``copies``. ``target`` is overwritten with the
    latest non-empty day unless it already holds newer data. A day with no rows updates neither and
    leaves its message unconsumed, so a rerun can pick up a late-arriving attachment.
    """
    spark = target.spark
    consumed_table = target.companion("consumed")
    mail_df = open_feed(spark, "mail_messages", mailbox)
    report_messages_df = select_report_messages(mail_df, first_day, last_day, sender)
    consumed_table.create(report_messages_df.schema)
    consumed_days = set(collect_distinct_dates(consumed_table.read(), "run_day"))
    pending_messages = {
        row.run_day: row
        for row in report_messages_df.collect()
        if row.run_day not in consumed_days
    }

    message_ids = [message.message_id for message in pending_messages.values()]
    first_attachments_df = saved.get_first_attachments(
        open_feed(spark, "mail_attachments", attachments), message_ids
    )
    reports = saved.validate_deal_reports(
        materialize(first_attachments_df, "attachments")
    )
    days_df = create_literal_df(
        spark, report_messages_df.schema, list(pending_messages.values())
    ).select("run_day", "message_id")
    lines_df = materialize(
        _to_report_lines(saved.get_report_records(reports).join(days_df, "message_id")),
        "lines",
    )
    resolved_df = resolve_lines(lines_df, open_feed(spark, "pricing", pricing), links)
    results_df = checked_results(lines_df, resolved_df, "report_date")
    daily_results_df = results_df.withColumn(
        "run_day", date_add("report_date", 1)
    ).join(days_df, "run_day")
    materialized_df = materialize(
        daily_results_df.select(*DAILY_RESULTS_SCHEMA.names, "reason"), "deals"
    )
    valid_df, rejected_df = split_rejects(materialized_df)

    valid_counts = dict(
        materialized_df.groupBy("run_day").agg(count_if(isnull("reason"))).collect()
    )
    reject_reasons = dict(reports.described().select("message_id", "reason").collect())
    run_days = {
        first_day + timedelta(n) for n in range((last_day - first_day).days + 1)
    }
    outcomes = [
        _build_outcome_row(day, pending_messages.get(day), valid_counts, reject_reasons)
        for day in run_days - consumed_days
    ]
    outcomes_df = create_literal_df(spark, OUTCOMES_SCHEMA, outcomes)
    published_days = {day for day, n_rows in valid_counts.items() if n_rows}

    def overwrite_target() -> None:
        if published_days and max(published_days | consumed_days) in published_days:
            latest_df = valid_df.filter(col("run_day") == max(published_days))
            replace_table_and_schema(
                latest_df.select(*DEAL_RESULTS.names), target, DEAL_RESULTS
            )

    run_concurrently(
        spark,
        overwrite_target,
        lambda: write_dated(valid_df.hint("rebalance", "run_day"), copies, "run_day"),
        lambda: upsert_rows(
            rejected_df, target.companion("rejects_by_day"), "run_day", touched=days_df
        ),
        lambda: upsert_rows(outcomes_df, target.companion("outcomes"), "run_day"),
    )
    consumed_table.append(
        create_literal_df(
            spark,
            report_messages_df.schema,
            [pending_messages[day] for day in published_days],
        )
    )
    previous_paths = [
        dated_folder(copies, day)
        for day in run_days & consumed_days & copied_dates(spark, copies)
    ]
    return (
        valid_df.union(read_copy(spark, previous_paths, DAILY_RESULTS_SCHEMA))
        if previous_paths
        else valid_df
    )


def deal_report_from_mail(
    spark: SparkSession,
    data_dir: str,
    first_day: date = MAILBOX_START,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Return the deal results for each run day, loaded from that day's email attachment."""
    feeds = make_feed_reader(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return publish_mailed_reports(
        first_day,
        run_day,
        mailbox=feeds("mail_messages"),
        attachments=feeds("mail_attachments"),
        pricing=feeds("pricing"),
        links=get_feed_asins(feeds),
        copies=warehouse.folder(TABLE),
        target=warehouse.table(TABLE),
    )


def read_deal_attachments(
    spark: SparkSession, data_dir: str, rejects_table: Table | None = None
) -> DataFrame:
    """Return attached deal report records as strings; write other attachments to a rejects table."""
    reports = saved.validate_deal_reports(
        repartition_for_parallelism(read_feed(spark, data_dir, "mail_attachments"))
    )
    rejects_table = rejects_table or Warehouse.scratch(spark).table("other_attachments")
    replace_table_and_schema(saved.get_rejected_attachments(reports), rejects_table)
    records_df = saved.get_report_records(reports)
    return records_df.select("attachment_id", "record_no", "message_id", *DEAL_HEADERS)


def _to_report_lines(records_df: DataFrame) -> DataFrame:
    """Convert records to report lines, with ``report_date`` set to the day before ``run_day``."""
    report_date = date_sub("run_day", 1).alias("report_date")
    return records_df.select(
        col("record_no").alias("row_id"), report_date, *DEAL_HEADERS
    )


def _build_outcome_row(
    day: date,
    message: Row | None,
    valid_counts: dict[date, int],
    reject_reasons: dict[int, str | None],
) -> tuple:
    if message is None:
        return day, None, 0, "no_message"
    if day in valid_counts:
        return (
            day,
            message.message_id,
            valid_counts[day],
            None if valid_counts[day] else "all_rejected",
        )
    reason = reject_reasons.get(message.message_id, "no_attachment") or "no_records"
    return day, message.message_id, 0, reason
