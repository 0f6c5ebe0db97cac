"""Track each profile's subscription status from export rows that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, isnotnull, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from bindery.functions.missing import blank_to_null
from bindery.sinks.tables import CatalogTable
from bindery.streaming.sinks import start_upserts


def start_profile_updates(
    rows: DataFrame, target: CatalogTable, checkpoint: str, *, every: str | None = None
) -> StreamingQuery:
    """Upsert each profile's first and last export dates and its first email in its latest export.

    Rows without a profile ID are grouped under a null key, because they still indicate that an
    export has started.
    """
    email_priority = struct("export_date", bitwise_not("row_id"))
    profiles = rows.groupBy(blank_to_null("profile_id").alias("profile_id")).agg(
        max_by(blank_to_null("email"), email_priority).alias("email"),
        F.min("export_date").alias("first_export"),
        F.max("export_date").alias("last_export"),
        count("*").alias("n_rows"),
    )
    return start_upserts(profiles, target, "profile_id", checkpoint, every)


def read_current_profiles(target: CatalogTable) -> DataFrame:
    """Return the stored profiles, flagging those in the latest export as ``subscribed``.

    The flag is derived at read time because an unsubscribed profile is simply missing from the
    export, so no row arrives to update it.
    """
    profiles = target.read()
    is_subscribed = col("last_export") == profiles.agg(F.max("last_export")).scalar()
    return profiles.filter(isnotnull("profile_id")).withColumn(
        "subscribed", is_subscribed
    )
