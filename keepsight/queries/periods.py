"""Default reporting periods and cutoff dates for the built-in queries."""

from datetime import date

FIRST_MONTH = date(2023, 1, 1)
LAST_MONTH = date(2024, 12, 1)

# Exclusive end dates of the first and last reporting months.
FIRST_CUTOFF = date(2023, 2, 1)
LAST_CUTOFF = date(2025, 1, 1)

# Preprocessing and the explanatory regression are fitted on accounts that signed up before this date.
FITTING_END = date(2024, 7, 1)

FORECAST_CUTOFF = date(2024, 7, 1)
BACKTEST_CUTOFFS = (date(2024, 4, 1), date(2024, 7, 1), date(2024, 10, 1))
