"""Compare column expressions with pure Python reference implementations."""

import calendar
import math
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.helpers import create_df
from tillroll.functions import dates, money

batch_settings = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)
amounts = st.decimals("-9999999999.99", "9999999999.99", places=2)
timestamps = st.datetimes(datetime(2019, 1, 1), datetime(2025, 1, 1))


def row_batches(*column_strategies):
    return st.lists(st.tuples(*column_strategies), min_size=50, max_size=100)


def evaluate(spark, rows, schema, expression) -> list:
    return [
        row[0] for row in create_df(spark, rows, schema).select(expression).collect()
    ]


@batch_settings
@given(rows=row_batches(amounts, st.integers(-1000, 10**9)))
@example(rows=[(Decimal("2.01"), 2), (Decimal("-2.01"), 2), (Decimal("1.00"), 0)])
def test_safe_divide_rounds_exact_quotient_half_away_from_zero(spark, rows):
    def round_half_up(quotient):
        hundredths = math.floor(abs(quotient) * 100 + Fraction(1, 2))
        return Decimal(hundredths if quotient > 0 else -hundredths) / 100

    expected = [round_half_up(Fraction(a) / b) if b else None for a, b in rows]
    assert (
        evaluate(spark, rows, "a decimal(12,2), b long", money.safe_divide("a", "b"))
        == expected
    )


@batch_settings
@given(rows=row_batches(amounts, st.integers(-1000, 1000)))
def test_cents_arithmetic_preserves_precision(spark, rows):
    product = money.cents_to_decimal(money.to_cents("a") * col("b"))
    assert evaluate(spark, rows, "a decimal(12,2), b int", product) == [
        a * b for a, b in rows
    ]


@batch_settings
@given(
    rows=row_batches(timestamps, timestamps).map(
        lambda rows: [sorted(row) for row in rows]
    )
)
@example(
    rows=[
        (datetime(2021, 1, 31), datetime(2021, 2, 28)),
        (datetime(2021, 1, 31, 12), datetime(2021, 3, 1, 4)),
        (datetime(2021, 1, 15, 12), datetime(2021, 2, 15, 12)),
        (datetime(2021, 1, 15, 12), datetime(2021, 2, 15, 11, 59, 59, 999999)),
    ]
)
def test_full_months_between_increments_at_same_day_and_time(spark, rows):
    expected = [
        12 * (b.year - a.year)
        + b.month
        - a.month
        - ((b.day, b.time()) < (a.day, a.time()))
        for a, b in rows
    ]
    months = dates.full_months_between(col("a"), col("b"))
    assert evaluate(spark, rows, "a timestamp_ntz, b timestamp_ntz", months) == expected


@batch_settings
@given(rows=row_batches(timestamps, st.just(0)))
@example(rows=[(datetime(2024, 8, 31, 20, 15), 0), (datetime(2025, 8, 31), 0)])
def test_subtract_months_preserves_time_and_clamps_day(spark, rows):
    def subtract_six_months(timestamp):
        year, month = divmod(timestamp.year * 12 + timestamp.month - 7, 12)
        day = min(timestamp.day, calendar.monthrange(year, month + 1)[1])
        return timestamp.replace(year, month + 1, day)

    actual = evaluate(
        spark, rows, "a timestamp_ntz, b int", dates.subtract_months(col("a"), 6)
    )
    assert actual == [subtract_six_months(timestamp) for timestamp, _ in rows]


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    as_of_dates = [
        date(2023, 2, 28),
        date(2023, 3, 1),
        date(2024, 2, 29),
        date(2000, 2, 28),
    ]
    rows = [(date(2000, 2, 29), as_of) for as_of in as_of_dates]
    age = dates.full_years_between(col("a"), col("b"))
    assert evaluate(spark, rows, "a date, b date", age) == [22, 23, 24, -1]
