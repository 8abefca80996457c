"""Date arithmetic in the store's local time, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    lit,
    make_ym_interval,
    month,
    to_date,
    trunc,
    year,
)


def trunc_to_month(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(timestamp), "month")


def trunc_to_week(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday that starts its week."""
    return trunc(to_date(timestamp), "week")


def subtract_months(timestamp: Column, months: int) -> Column:
    """Subtract ``months``, preserving the time of day and clamping to the month's last day."""
    return timestamp - make_ym_interval(months=lit(months))


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two dates or timestamps."""
    return ((year(end) - year(start)) * 12 + month(end) - month(start)).cast("long")


def full_months_between(start: Column, end: Column) -> Column:
    """Count the full months between two timestamps; 31 January to 28 February counts as zero."""
    is_partial_month = _time_since_month_start(end) < _time_since_month_start(start)
    return calendar_months_between(start, end) - is_partial_month.cast("long")


def full_years_between(start: Column, end: Column) -> Column:
    """Count the full years between two dates.

    In non-leap years, the anniversary of 29 February falls on 1 March.
    """
    is_partial_year = _month_day_key(end) < _month_day_key(start)
    return year(end) - year(start) - is_partial_year.cast("int")


def _time_since_month_start(timestamp: Column) -> Column:
    return timestamp - trunc_to_month(timestamp).cast("timestamp_ntz")


def _month_day_key(date: Column) -> Column:
    return month(date) * 100 + dayofmonth(date)
