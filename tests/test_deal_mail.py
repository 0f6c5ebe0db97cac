"""Tests for ingesting deal reports from email attachments. All messages are synthetic."""

from datetime import date, timedelta

import pytest

from bindery import queries
from bindery.jobs.deal_mail import publish_mailed_reports
from bindery.plans.mail.attachments import (
    validate_deal_reports,
    get_rejected_attachments,
)
from bindery.schemas import DEAL_HEADERS, FEED_SCHEMAS
from bindery.statements import with_dependencies
from tests import brute_force
from tests.awkward import write_tables
from tests.comparing import assert_matches_sql, assert_rows_equal, open_duckdb
from tests.raw_files import build_csv_bytes

DAYS = [date(2021, 1, day) for day in range(10, 17)]

DAILY_RESULTS_SQL = """-- uses: deal_resolution, deal_values, report_messages
SELECT DISTINCT
    run_day, message_id, isbn13, featured_date, deal_price_us,
    v.* EXCLUDE (row_id, report_date, featured_date, deal_price_us)
FROM deal_resolution r
JOIN deal_values v ON r.row_id = v.row_id
JOIN report_messages ON run_day = v.report_date + 1
WHERE coalesce(length(isbn13), 0) <= 13
    AND greatest(length(title), length(author), length(category), length(state), 0) <= 255
"""


def report(*titles):
    rows = [{"title": title, "isbns": "e1"} for title in titles]
    return build_csv_bytes(
        [DEAL_HEADERS.values(), *([*map(row.get, DEAL_HEADERS)] for row in rows)]
    )


def test_parsed_attachments_match_stdlib_csv(spark, data_dir):
    expected = [
        (
            attachment["attachment_id"],
            record_no,
            attachment["message_id"],
            *record.values(),
        )
        for attachment in brute_force.read_feed_rows(data_dir, "mail_attachments")
        for record_no, record in enumerate(
            brute_force.parse_deal_report(attachment["content"]), 1
        )
    ]
    assert expected
    assert_rows_equal(queries.read_deal_attachments(spark, data_dir), expected)


def test_invalid_attachments_are_rejected_with_reason(feed):
    # These attachments are intentionally malformed.
    reasons = {
        b"": "empty",
        b"\x89PNG": "not_utf8",
        report("A") + b'1,"cut': "cut_off",
        report("A").replace(b"ISBNS", b"isbns"): "missing_columns",
    }
    attachments_df = feed(
        "mail_attachments", *({"content": content} for content in [*reasons, report()])
    )
    rejected_df = get_rejected_attachments(
        validate_deal_reports(attachments_df)
    ).select("attachment_id", "reason")
    assert_rows_equal(rejected_df, enumerate(reasons.values(), 1))


def test_daily_attachments_resolve_like_standalone_reports(spark, data_dir, tmp_path):
    tables = {name: brute_force.read_feed_rows(data_dir, name) for name in FEED_SCHEMAS}
    attachments = sorted(
        tables["mail_attachments"], key=lambda row: -row["attachment_id"]
    )
    first_attachments = {
        row["message_id"]: row["content"] for row in attachments if row["position"] == 0
    }
    with open_duckdb(data_dir) as conn:
        messages_sql = with_dependencies(
            "-- uses: report_messages\nFROM report_messages"
        )
        records = [
            record | {"report_date": run_day - timedelta(1)}
            for run_day, message_id, *_ in conn.sql(messages_sql).fetchall()
            for record in brute_force.parse_deal_report(
                first_attachments.get(message_id, b"")
            )
        ]
    tables["deal_rows"] = [
        record | {"row_id": row_id} for row_id, record in enumerate(records)
    ]
    actual_df = queries.deal_report_from_mail(spark, data_dir)
    assert records
    reference_dir = write_tables(tmp_path, tables)
    assert_matches_sql(actual_df, with_dependencies(DAILY_RESULTS_SQL), reference_dir)
