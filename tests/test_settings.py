"""Tests for the default as-of time used when a job is not given one."""

from datetime import datetime, timezone

import pytest

from telemetry_marts import Settings, UsageError
from telemetry_marts.plans.previews import filter_lookback
from telemetry_marts.settings import AS_OF_ENV_VAR
from tests.comparing import collect_sorted_rows
from tests.feeds import AS_OF, FIXED_SETTINGS, log_event, make_source


def test_job_without_settings_uses_current_time(spark, monkeypatch):
    monkeypatch.delenv(AS_OF_ENV_VAR)
    now = datetime.now(timezone.utc)
    source = make_source(
        spark, raw_diagnostics=[log_event("Audit", None, t) for t in (AS_OF, now)]
    )
    assert collect_sorted_rows(
        filter_lookback(spark, source).select("time_generated")
    ) == [(now,)]


def test_as_of_advances_only_for_live_settings():
    live_settings = Settings.now()
    assert live_settings.current().as_of > live_settings.as_of
    assert Settings.default().current() == FIXED_SETTINGS


def test_invalid_as_of_env_var_raises_usage_error(monkeypatch):
    monkeypatch.setenv(AS_OF_ENV_VAR, "yesterday")
    with pytest.raises(UsageError, match=AS_OF_ENV_VAR):
        Settings.default()
