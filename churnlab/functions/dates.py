"""Date helpers. Days and months are in UTC, regardless of the session time zone."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, trunc, unix_seconds, when

from churnlab.domain import CHURN_INACTIVITY_MONTHS

SECONDS_PER_DAY = 86_400


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the first day of its UTC month."""
    return trunc(utc_date(timestamp_col), "month")


def months_before(day: date, months: int) -> date:
    """Subtract calendar months from a date, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def churn_label(last_contact: Column, run_date: date) -> Column:
    """Return 1 if the last contact is strictly over three months old, else 0 (including null)."""
    return when(
        last_contact < months_before(run_date, CHURN_INACTIVITY_MONTHS), 1
    ).otherwise(0)
