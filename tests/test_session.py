"""Tests for settings, scratch space and concurrent actions."""

import time
from datetime import datetime
from unittest.mock import Mock

import pytest

from telemetry_marts import MartsError, Settings
from telemetry_marts.frames import materialize
from telemetry_marts.session import run_actions_concurrently, scratch_path
from tests.feeds import at


def test_settings_normalize_to_utc_and_round_trip():
    settings = Settings(
        datetime.fromisoformat("2024-02-03 05:45+05:45"), active_states=["A", "B"]
    )
    assert (
        settings.as_of.isoformat() == Settings(datetime(2024, 2, 3)).as_of.isoformat()
    )
    assert (settings.lookback_start, settings.stale_before) == (
        at("2024-01-04"),
        at("2024-01-27"),
    )
    assert Settings.from_dict(settings.to_dict()) == settings


@pytest.mark.parametrize(
    "threshold", [{"lookback_days": 0}, {"stale_days": -1}, {"slow_ms": -1}]
)
def test_rejects_invalid_thresholds(threshold):
    with pytest.raises(MartsError):
        Settings.now(**threshold)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(MartsError, match=r"spark\.checkpoint\.dir"):
        scratch_path(mock_spark, "step")


def test_failure_is_raised_only_after_other_actions_complete(spark):
    completed = []

    def slow_action():
        time.sleep(0.2)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_actions_concurrently(spark, lambda: 1 / 0, slow_action)
    assert completed == ["slow"]
