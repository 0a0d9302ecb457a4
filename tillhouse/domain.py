"""Banking domain constants and reporting dates."""

from datetime import date

# Values accepted by the core banking system. Jobs match them exactly: "deposit" does not match "Deposit".
TRANSACTION_TYPES = ("Deposit", "Withdrawal", "Transfer", "Payment")
ACCOUNT_TYPES = ("Checking", "Savings", "Credit")
ACCOUNT_STATUSES = ("Active", "Closed", "Suspended")
LOAN_STATUSES = ("Active", "Paid", "Defaulted")
CHANNELS = ("Branch", "Online", "Mobile", "ATM")

# Start date of the booked transaction history.
HISTORY_START = date(2021, 1, 1)

# Period-end date used as the default `as_of` for jobs. Results never depend on the system clock.
REPORTING_DATE = date(2025, 12, 31)

# Previous period-end date, when the `accounts_prior` snapshot was exported.
PRIOR_EXPORT_DATE = date(2025, 9, 30)

# The feed continues past the reporting date. Freshness is measured at the start of this day.
FEED_CHECK_DATE = date(2026, 8, 1)

# Days of inactivity after which a customer is considered churned.
CHURNED_AFTER_DAYS = 90

# Placeholder ID or key for a customer, account or branch that is not yet known.
UNKNOWN_ID = -1
