"""Monitor the mailbox for deal reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, get, isnotnull
from pyspark.sql.streaming import StreamingQuery

from bindery.operators.dedupe import dedupe_keep_first
from bindery.plans.mail.messages import REPORT_SENDER, REPORT_SUBJECT, report_mentions
from bindery.sinks.tables import CatalogTable
from bindery.streaming.sinks import start_upserts


def start_report_watch(
    mail: DataFrame,
    target: CatalogTable,
    checkpoint: str,
    *,
    sender: str = REPORT_SENDER,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert one row per report date with its earliest notification and total message count.

    Only report notifications enter the state store, so state grows with reports, not mailbox size.
    """
    unread = mail.filter(col("unread") & isnotnull("received"))
    notifications = (
        report_mentions(unread, sender, REPORT_SUBJECT + r"\z")
        .withColumn("attachment", get("attachments", 0))
        .select("report_date", "message_id", "received", "attachment")
        .dropDuplicates(["message_id"])
    )
    message_count = count("*").alias("n_messages")
    reports = dedupe_keep_first(
        notifications, "report_date", ["received", "message_id"], message_count
    )
    return start_upserts(reports, target, "report_date", checkpoint, every)
