"""Health marts, reports and alerts built from data platform telemetry with Apache Spark."""

from telemetry_marts.errors import (
    FeedError,
    MartsError,
    MissingTableError,
    RefreshStopped,
    UsageError,
)
from telemetry_marts.plans.refresh import Refresh, resume_full_refresh, run_full_refresh
from telemetry_marts.session import build_session
from telemetry_marts.settings import Settings
from telemetry_marts.sinks.marts import Marts, WriteResult
from telemetry_marts.sinks.publishing import LiveResults
from telemetry_marts.sources.feeds import read_feed

__all__ = [
    "FeedError",
    "LiveResults",
    "Marts",
    "MartsError",
    "MissingTableError",
    "Refresh",
    "RefreshStopped",
    "Settings",
    "UsageError",
    "WriteResult",
    "build_session",
    "read_feed",
    "resume_full_refresh",
    "run_full_refresh",
]
