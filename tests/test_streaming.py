"""Tests for the streaming jobs across incremental deliveries, restarts and batch replays."""

import os
from datetime import date, datetime
from functools import partial

import pytest

from bindery.sources.feeds import watch_feed
from bindery.sources.files import watch_folder
from bindery.streaming import arrivals, deals, mail, subscribers, traffic
from tests.comparing import assert_rows_equal
from tests.faults import stopped_at
from tests.raw_files import build_csv_bytes, build_preamble, write_file

JAN, FEB, MAR = (date(2020, month, 1) for month in (1, 2, 3))
PERIOD = {"start": JAN, "run_day": date(2020, 3, 20)}


@pytest.fixture
def target(warehouse):
    return warehouse.table("target")


@pytest.fixture
def catch_up(target, tmp_path):
    """Run a job over all available input, then rerun it as if it crashed before its last commit."""

    def run(start_query, stream_df):
        checkpoint_dir = tmp_path / "checkpoint"
        start_query(
            stream_df, target=target, checkpoint=str(checkpoint_dir)
        ).awaitTermination()
        last_batch_id = max(
            int(path.name) for path in checkpoint_dir.glob("commits/[0-9]*")
        )
        for file_name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (checkpoint_dir / "commits" / file_name).unlink()
        start_query(
            stream_df, target=target, checkpoint=str(checkpoint_dir)
        ).awaitTermination()

    return run


@pytest.fixture
def deliver(spark, feed, catch_up, tmp_path):
    """Append batches of feed rows to the inbox in order, restarting the job for each batch."""

    def run(start_query, feed_name, *batches):
        for rows in batches:
            feed(feed_name, *rows).write.mode("append").parquet(str(tmp_path / "inbox"))
            catch_up(start_query, watch_feed(spark, str(tmp_path / "inbox"), feed_name))

    return run


def test_loads_report_files_once_and_records_rejected_files(
    spark, catch_up, target, tmp_path
):
    batches = [
        [("a", FEB, FEB), ("b", FEB, JAN)],
        [("a", JAN, JAN), ("c", FEB, FEB), ("a", MAR, MAR)],
    ]
    for files in batches:
        for account, requested_month, preamble_month in files:
            content = build_csv_bytes(
                [["% of Total GVs", "ASIN"], ["1.5%", "x"]],
                build_preamble(preamble_month),
            )
            write_file(
                tmp_path / "inbox" / account / f"t_{requested_month:%Y%m%d}.csv",
                content,
            )
        stream_df = watch_folder(spark, str(tmp_path / "inbox"), files_per_batch=2)
        catch_up(partial(traffic.start_report_loads, **PERIOD), stream_df)
    loaded_df = traffic.read_loaded_records(target).select("date", "total_gv_pct")
    assert_rows_equal(loaded_df, [(JAN, 1.5), (FEB, 1.5), (FEB, 1.5)])
    rejected_df = (
        target.companion("rejected_files").read().select("file_path", "verdict")
    )
    expected_reasons = {
        "b/t_20200201.csv": "wrong_period",
        "a/t_20200301.csv": "no_closed_month",
    }
    assert_rows_equal(rejected_df, expected_reasons.items())


def test_ingests_files_with_old_modification_times(spark, catch_up, target, tmp_path):
    for relative_path, year in (("lists/new.csv", 2021), ("lists/restored.csv", 2018)):
        path = write_file(tmp_path / "inbox" / relative_path, b"x")
        os.utime(path, (0, datetime(year, 1, 1).timestamp()))
        catch_up(
            arrivals.start_arrival_log, watch_folder(spark, str(tmp_path / "inbox"))
        )
    assert target.read().count() == 2


def test_processes_empty_files_once_across_restarts(spark, warehouse, tmp_path):
    log_table = warehouse.table("log")
    reports_table = warehouse.table("reports")
    for folder, content in (("a", b""), ("b", b"x"), ("c", b"")):
        write_file(tmp_path / "inbox" / folder / "t_20200101.csv", content)
        stream_df = watch_folder(spark, str(tmp_path / "inbox"))
        arrivals.start_arrival_log(
            stream_df, log_table, str(tmp_path / "log")
        ).awaitTermination()
        query = traffic.start_report_loads(
            stream_df, reports_table, str(tmp_path / "loads"), **PERIOD
        )
        query.awaitTermination()
    counts_df = arrivals.aggregate_hourly_arrivals(log_table).select(
        "feed", "n_files", "n_empty"
    )
    assert_rows_equal(counts_df, [("a", 1, 1), ("b", 1, 0), ("c", 1, 1)])
    rejected_df = (
        reports_table.companion("rejected_files").read().select("file_path", "verdict")
    )
    assert_rows_equal(
        rejected_df, [(f"{folder}/t_20200101.csv", "bad_preamble") for folder in "abc"]
    )


def test_product_totals_include_late_rows_and_newly_eligible_reports(
    feed, deliver, target
):
    def build_traffic_row(file_id, asin, total_gv_pct):
        return {"file_id": file_id, "asin": asin, "total_gv_pct": total_gv_pct}

    def compute_totals(n_reports, run_day):
        files_df = feed("traffic_files", *reports[:n_reports])
        return traffic.product_totals(target, files_df, start=JAN, run_day=run_day)

    reports = [
        {"file_name": f"t_{m:%Y%m%d}.csv", "preamble": build_preamble(m)}
        for m in (JAN, FEB, MAR)
    ]
    deliver(
        traffic.start_product_totals,
        "traffic_rows",
        [
            build_traffic_row(2, "a", "2%"),
            build_traffic_row(2, "", "n/a"),
            build_traffic_row(3, "a", "9%"),
        ],
        [
            build_traffic_row(1, "a", "1%"),
            build_traffic_row(2, "a", "2%"),
            build_traffic_row(2, None, None),
        ],
    )
    null_asin_row = (None, 2, 1, FEB, FEB, None, None)
    april = date(2020, 4, 1)
    assert_rows_equal(
        compute_totals(3, PERIOD["run_day"]),
        [("a", 3, 2, JAN, FEB, 5.0, 2.0), null_asin_row],
    )
    assert_rows_equal(compute_totals(1, april), [("a", 1, 1, JAN, JAN, 1.0, 1.0)])
    assert_rows_equal(
        compute_totals(3, april), [("a", 4, 3, JAN, MAR, 14.0, 9.0), null_asin_row]
    )


def test_keeps_earliest_message_despite_late_arrival_and_ignores_duplicates(
    deliver, target
):
    def build_message(message_id, hour, subject_suffix=""):
        # Synthetic test data.
        return {
            "message_id": message_id,
            "sender": "marketing@publisher.example",
            "subject": f"FW: Featured Deal Results CSV ({JAN}){subject_suffix}",
            "received": datetime(2020, 1, 2, hour),
            "unread": True,
            "attachments": [f"{message_id}.csv"],
        }

    late_batch = [
        build_message(1, 9),
        build_message(2, 8),
        build_message(3, 7, " again"),
    ]
    deliver(mail.start_report_watch, "mail_messages", [build_message(1, 9)], late_batch)
    assert_rows_equal(target.read(), [(JAN, 2, datetime(2020, 1, 2, 8), "2.csv", 2)])


def test_writes_matched_and_unmatched_deal_rows_to_separate_tables(
    feed, deliver, target
):
    editions = [
        {"isbn13": isbn, "primary_isbn13": "P", "active": 1}
        for isbn in ("e1", "e2", None)
    ]
    deliver(
        partial(deals.start_deal_matching, pricing=feed("pricing", *editions)),
        "deal_rows",
        [{"row_id": 1, "isbns": '="e1,e2,e9"'}, {"row_id": 2, "isbns": " e1"}],
        [{"row_id": 3}],
    )
    assert_rows_equal(target.read().select("row_id"), [(1,), (3,)])
    results_df = deals.read_match_results(target).select("row_id", "isbn13")
    assert_rows_equal(results_df, [(1, "P"), (2, None), (3, "P")])


def test_older_export_rows_never_overwrite_a_newer_email(deliver, target):
    def build_subscriber_row(row_id, export_date, profile_id, email):
        return {
            "row_id": row_id,
            "export_date": export_date,
            "profile_id": profile_id,
            "email": email,
        }

    first_batch = [
        build_subscriber_row(6, FEB, "p", "second"),
        build_subscriber_row(2, JAN, "q", "q"),
    ]
    late_batch = [
        build_subscriber_row(1, JAN, "p", "old"),
        build_subscriber_row(5, FEB, "p", ""),
    ]
    deliver(
        subscribers.start_profile_updates, "subscriber_rows", first_batch, late_batch
    )
    expected = [("p", None, JAN, FEB, 3, True), ("q", "q", JAN, JAN, 1, False)]
    assert_rows_equal(subscribers.read_current_profiles(target), expected)

    deliver(
        subscribers.start_profile_updates,
        "subscriber_rows",
        [build_subscriber_row(9, MAR, "", "nameless")],
    )
    assert subscribers.read_current_profiles(target).filter("subscribed").isEmpty()


def test_buffers_small_batches_until_merge_threshold(
    spark, feed, catch_up, target, tmp_path
):
    inbox_dir = str(tmp_path / "inbox")
    checkpoint_dir = str(tmp_path / "checkpoint")

    def append_export(export_date, profile_ids):
        rows = [
            {
                "export_date": export_date,
                "profile_id": str(n),
                "email": str(export_date),
            }
            for n in profile_ids
        ]
        feed("subscriber_rows", *rows).write.mode("append").parquet(inbox_dir)

    def run_profile_updates(*batches):
        query = subscribers.start_profile_updates(
            stream_df, target, checkpoint_dir, every="0 seconds"
        )
        try:
            query.processAllAvailable()
            for batch in batches:
                append_export(*batch)
                query.processAllAvailable()
        finally:
            query.stop()

    def count_by_last_export(profiles_df):
        return profiles_df.groupBy("last_export").count()

    append_export(JAN, range(20))
    stream_df = watch_feed(spark, inbox_dir, "subscriber_rows")
    run_profile_updates((JAN, range(20, 50)))
    merged_table = target.companion("merged")
    initial_files = merged_table.read().inputFiles()
    run_profile_updates((FEB, [0, 1]), (MAR, [1, 50]))
    assert merged_table.read().inputFiles() == initial_files
    assert_rows_equal(
        count_by_last_export(target.read()), [(JAN, 48), (FEB, 1), (MAR, 2)]
    )

    with stopped_at("bindery.streaming.sinks.staged_swap"):
        run_profile_updates((MAR, [0, 2]))
    run_profile_updates()
    assert_rows_equal(count_by_last_export(merged_table.read()), [(JAN, 47), (MAR, 4)])

    run_profile_updates((FEB, [3, 4]))
    append_export(MAR, [4])
    catch_up(subscribers.start_profile_updates, stream_df)
    assert_rows_equal(
        count_by_last_export(merged_table.read()), [(JAN, 45), (FEB, 1), (MAR, 5)]
    )
    assert target.companion("pending").count() == 0


def test_late_file_reclassifies_previously_logged_duplicate_as_redelivery(
    deliver, target
):
    # Daylight saving time skips 02:00-03:00 on this date in the session time zone.
    one_am = datetime(2020, 3, 8, 1)
    two_am = datetime(2020, 3, 8, 2)

    def build_file_row(path, hour_start, content):
        return {
            "file_path": path,
            "landed_at": hour_start.replace(minute=59),
            "content": content,
        }

    first_batch = [
        build_file_row("lists/a", two_am, b"abc"),
        build_file_row("loose", two_am, b"abc"),
    ]
    late_batch = [
        build_file_row("lists/b", one_am, b"abc"),
        build_file_row("lists/c", two_am, b""),
    ]
    deliver(arrivals.start_arrival_log, "landed_files", first_batch, late_batch)
    assert_rows_equal(
        arrivals.aggregate_hourly_arrivals(target),
        [
            ("lists", one_am, 1, 3, 0, 0),
            ("lists", two_am, 2, 3, 1, 1),
            ("loose", two_am, 1, 3, 0, 0),
        ],
    )
