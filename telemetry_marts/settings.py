"""The reference time and thresholds shared by all jobs in a run."""

from __future__ import annotations

import os
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timedelta, timezone
from typing import Any

from telemetry_marts.errors import UsageError

# A scheduler can set this to an ISO date or timestamp to give all its jobs the same reference time.
AS_OF_ENV_VAR = "TELEMETRY_MARTS_AS_OF"


@dataclass(frozen=True)
class Settings:
    """The reference time, lookback window, and staleness and slow-query thresholds for a run.

    The reference time is captured once and used for every table, so a rerun or resumed run
    produces the same result.

    Attributes:
        as_of: The run's reference time. A naive datetime is interpreted as UTC.
        lookback_days: The number of days of history and logs to read.
        stale_days: A table with no activity for longer than this is stale.
        slow_ms: A statement that takes longer than this is slow.
        active_states: The states in which a declarative pipeline counts as active.
        live_views: Whether published views evaluate staleness at query time rather than
            at ``as_of``.
    """

    as_of: datetime
    lookback_days: int = 30
    stale_days: int = 7
    slow_ms: int = 30_000
    active_states: tuple[str, ...] = ("ACTIVE",)
    live_views: bool = False

    def __post_init__(self) -> None:
        if self.lookback_days < 1:
            raise UsageError(
                f"lookback_days must be at least 1, got {self.lookback_days}"
            )
        if self.stale_days < 0 or self.slow_ms < 0:
            raise UsageError("stale_days and slow_ms must not be negative")
        aware_as_of = (
            self.as_of if self.as_of.tzinfo else self.as_of.replace(tzinfo=timezone.utc)
        )
        object.__setattr__(self, "as_of", aware_as_of.astimezone(timezone.utc))
        object.__setattr__(self, "active_states", tuple(self.active_states))

    @classmethod
    def now(cls, **thresholds: Any) -> Settings:
        """Create settings with ``as_of`` set to the current time and live views enabled."""
        return cls(as_of=datetime.now(timezone.utc), live_views=True, **thresholds)

    @classmethod
    def default(cls, **thresholds: Any) -> Settings:
        """Create default settings from TELEMETRY_MARTS_AS_OF, falling back to :meth:`now`."""
        env_value = os.environ.get(AS_OF_ENV_VAR)
        if not env_value:
            return cls.now(**thresholds)
        try:
            as_of = datetime.fromisoformat(env_value)
        except ValueError:
            raise UsageError(
                f"{AS_OF_ENV_VAR} is no ISO date or time: {env_value!r}"
            ) from None
        return cls(as_of, **thresholds)

    def current(self) -> Settings:
        """Return settings for a long-running job, refreshing ``as_of`` if ``live_views`` is set."""
        return (
            replace(self, as_of=datetime.now(timezone.utc)) if self.live_views else self
        )

    @property
    def lookback_start(self) -> datetime:
        """The inclusive start of the lookback window."""
        return self.as_of - timedelta(days=self.lookback_days)

    @property
    def stale_before(self) -> datetime:
        """The staleness cutoff: anything last active strictly before this time is stale."""
        return self.as_of - timedelta(days=self.stale_days)

    def days_earlier(self, days: int) -> Settings:
        """Return a copy with ``as_of`` moved back by ``days``."""
        return replace(self, as_of=self.as_of - timedelta(days=days))

    def to_dict(self) -> dict[str, Any]:
        """Return the settings as a JSON-serializable dict."""
        return {**asdict(self), "as_of": self.as_of.isoformat()}

    @classmethod
    def from_dict(cls, data: dict[str, Any]) -> Settings:
        """Deserialize settings from the output of :meth:`to_dict`."""
        return cls(**{**data, "as_of": datetime.fromisoformat(data["as_of"])})
