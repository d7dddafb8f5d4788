"""Tests that the alert lifecycle is independent of how dates are batched into checks."""

from datetime import date
from unittest.mock import patch

import pytest

from telemetry_marts.functions.times import start_of_day
from telemetry_marts.incremental.health_alerts import HealthAlerts
from telemetry_marts.sinks.saved_table import SavedTable
from tests.comparing import collect_sorted_rows
from tests.feeds import FIXED_SETTINGS, log_event, write_feeds

# Day of January -> (unhealthy observations, total observations).
DAYS = {5: (2, 2), 6: (3, 16), 7: (3, 15), 8: (1, 20), 10: (9, 9), 11: (1, 21)}
DAYS |= {12: (3, 3), 13: (1, 2)}


def january(day):
    return date(2024, 1, day)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    events = [
        log_event(
            "Workspace",
            "Unavailable" if n < bad else "Failed",
            start_of_day(january(day)),
        )
        for day, (bad, total) in DAYS.items()
        for n in range(total)
    ]
    return write_feeds(tmp_path_factory.mktemp("checks"), {"raw_diagnostics": events})


@pytest.fixture
def check(spark, source, tmp_path):
    def check_date_range(first_day, last_day):
        alerts = HealthAlerts(spark, str(tmp_path))
        alerts.check(source, january(first_day), january(last_day), FIXED_SETTINGS)
        return alerts

    return check_date_range


def assert_complete(alerts):
    assert collect_sorted_rows(alerts.read()) == [
        ("workspace", "ws", january(7), january(11), 44, 13),
        ("workspace", "ws", january(12), None, 5, 4),
    ]
    assert collect_sorted_rows(
        alerts.notifications.read().select("event_date", "event", "opened_on")
    ) == [
        (january(7), "opened", january(7)),
        (january(11), "resolved", january(7)),
        (january(12), "opened", january(12)),
    ]


@pytest.mark.parametrize(
    "ranges", [[(5, 14)], [(5, 7), (5, 9), (6, 6), (11, 11), (12, 14), (5, 14)]]
)
def test_overlapping_repeated_and_skipped_days_are_counted_once(check, ranges):
    *_, alerts = (check(first_day, last_day) for first_day, last_day in ranges)
    assert_complete(alerts)


def test_recovers_notifications_after_failed_write(check):
    failing_append = patch.object(SavedTable, "append", side_effect=ConnectionError)
    with failing_append, pytest.raises(ConnectionError):
        check(5, 11)
    assert_complete(check(12, 14))
