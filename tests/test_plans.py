"""Test the physical query plans that reports produce."""

import re

import pytest

from tests.helpers import get_physical_plan, settings
from tillroll.reports import customers, retention


def test_spending_decline_pushes_date_filter_down_to_scan(spark, sample):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(retention.spending_decline(spark, sample))
    assert "GreaterThanOrEqual(invoice_date," in plan
