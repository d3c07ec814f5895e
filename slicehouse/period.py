"""Default date range and run times for the built-in queries."""

from datetime import date, datetime

FIRST_DAY = date(2022, 1, 1)
LAST_DAY = date(2022, 4, 30)
LAST_MONTH = date(2022, 4, 1)
TODAY = date(2022, 5, 1)

FEED_RUN_TIME = datetime(2022, 5, 1, 2, 0)
DIMENSION_RUN_TIME = datetime(2022, 5, 1, 2, 30)
