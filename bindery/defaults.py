"""Default date parameters for queries."""

from datetime import date

# The run date is always passed in rather than read from the clock, so runs are reproducible.
RUN_DAY = date(2021, 1, 20)

# The first month for which the retailer provides a traffic report.
TRAFFIC_START = date(2018, 1, 1)

# The earliest date for which mailbox messages are retained.
MAILBOX_START = date(2020, 10, 1)
