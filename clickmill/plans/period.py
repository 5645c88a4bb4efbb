"""Default reporting period for the built-in queries."""

from datetime import date

FIRST_ORDER_DAY = date(2023, 1, 1)
FIRST_EVENT_DAY = date(2024, 1, 15)
LAST_DAY = date(2024, 2, 25)

# Date of the first nightly run after the period. Synthetic IDs include this date.
RUN_DATE = date(2024, 2, 26)

# File arrivals are monitored from the end of the period through this date.
LAST_DELIVERY_DAY = date(2024, 3, 4)
