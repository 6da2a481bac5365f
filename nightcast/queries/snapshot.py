"""Fixed as-of time for the built-in queries. Plans and jobs take the run time as an argument."""

from datetime import UTC, date, datetime

RUN_TS = datetime(2023, 11, 15, 14, 5, tzinfo=UTC)
TODAY = date(2023, 11, 15)

# First occupancy date for which forecasts are evaluated against actuals.
ACCURACY_SINCE = date(2023, 11, 1)
