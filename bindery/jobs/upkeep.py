"""Idempotent, on-demand maintenance jobs that share the daily run's inputs and targets."""

from bindery.defaults import MAILBOX_START
from bindery.jobs import (
    deal_history,
    deal_mail,
    monthly_traffic,
    promo_grid,
    subscriber_list,
    title_links,
    title_subjects,
)
from bindery.jobs.daily import DailyRun
from bindery.operators.periods import collect_distinct_dates
from bindery.sinks.jdbc import JdbcTable
from bindery.sinks.publish import staged_swap
from bindery.sources.files import filter_by_path
from bindery.streaming import traffic


def reload_subjects(run: DailyRun) -> None:
    """Reload both subject tables from the staged export."""
    staging_dir, targets = run.both_targets(title_subjects.TABLE)
    title_subjects.load_title_subjects(staging_dir, *targets)


def reload_links(run: DailyRun) -> None:
    """Reload both link tables from the staged export."""
    title_links.load_title_links(*run.both_targets(title_links.TABLE))


def book_dumps(run: DailyRun) -> None:
    """Merge the landed book dumps into both link tables."""
    quarantine_table = run.warehouse.table("broken_dump_lines")
    updates_df = title_links.read_updates(run.feeds("landed_files"), quarantine_table)
    _, targets = run.both_targets(title_links.TABLE)
    for target in targets:
        title_links.merge_updated_books(
            updates_df, run.feeds, target, empty_as_null=True
        )


def promo_workbooks(run: DailyRun) -> None:
    """Publish the promotion grid from all landed workbooks."""
    workbooks_df = filter_by_path(run.feeds("landed_files"), suffix=".xlsx")
    promo_grid.publish_promo_workbooks(
        workbooks_df, run.operational(promo_grid.TABLE), run.extra_tabs
    )


def traffic_corrections(run: DailyRun) -> None:
    """Overwrite previously loaded months for which a newer traffic report has landed."""
    monthly_traffic.restate_months(
        run.feeds("traffic_files"),
        run.feeds("traffic_rows"),
        run.warehouse.table(monthly_traffic.TABLE),
        run_day=run.run_day,
        start=run.traffic_start,
        check_period=run.check_period,
        copies=run.warehouse.folder(monthly_traffic.TABLE),
    )
    run.mirrored_traffic()


def product_totals(run: DailyRun) -> None:
    """Publish per-product traffic totals from the output of the 'traffic_totals' stream."""
    stream_table = run.warehouse.table("traffic_totals")
    files_df = run.feeds("traffic_files")
    if stream_table.exists():
        date_range = {"start": run.traffic_start, "run_day": run.run_day}
        totals_df = traffic.product_totals(stream_table, files_df, **date_range)
        staged_swap(totals_df, run.warehouse.table("product_totals"))


def mailed_deals(run: DailyRun) -> None:
    """Publish the deal reports attached to unconsumed messages."""
    deal_mail.publish_mailed_reports(
        MAILBOX_START,
        run.run_day,
        mailbox=run.feeds("mail_messages"),
        attachments=run.feeds("mail_attachments"),
        pricing=run.feeds("pricing"),
        links=run.published_asins(),
        copies=run.warehouse.folder(f"{deal_mail.TABLE}_by_day"),
        target=run.operational(deal_mail.TABLE),
        sender=run.report_sender,
    )


def deal_campaigns(run: DailyRun) -> None:
    """Upsert each campaign's latest state from new deal reports."""
    target = run.warehouse.table(deal_history.CAMPAIGNS_TABLE)
    deal_history.upsert_campaigns(run.feeds("deal_rows"), target)


def deal_archive(run: DailyRun) -> None:
    """Append missing deal lines to the archive table in the SQL database."""
    archive_table = run.operational(deal_history.ARCHIVE_TABLE)
    lines_df = run.feeds("deal_rows")
    if not isinstance(archive_table, JdbcTable):
        raise ValueError("The deal archive needs an operational SQL database")
    for report_date in collect_distinct_dates(lines_df, "report_date"):
        deal_history.archive_report(lines_df, report_date, archive_table)


def list_changes(run: DailyRun) -> None:
    """Apply subscribes, unsubscribes and email address changes from new list exports."""
    target = run.warehouse.table(subscriber_list.PROFILES_TABLE)
    subscriber_list.apply_new_exports(run.feeds("subscriber_rows"), target)


def list_history(run: DailyRun) -> None:
    """Update the profile and email address history from new list exports."""
    target = run.warehouse.table(subscriber_list.HISTORY_TABLE)
    subscriber_list.update_history(run.feeds("subscriber_rows"), target)


def clean_list(run: DailyRun) -> None:
    """Publish the latest export, deduplicated to one row per valid email address."""
    target = run.warehouse.table(subscriber_list.CLEAN_TABLE)
    staged_swap(
        subscriber_list.usable_addresses(run.feeds("subscriber_rows"), target), target
    )


UPDATES = {
    update.__name__: update
    for update in (
        reload_subjects,
        reload_links,
        book_dumps,
        promo_workbooks,
        traffic_corrections,
        product_totals,
        mailed_deals,
        deal_campaigns,
        deal_archive,
        list_changes,
        list_history,
        clean_list,
    )
}
