"""Run parameters shared by every model of one build."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date, datetime, timezone

UTC = timezone.utc


def utc(*parts: int) -> datetime:
    """A timezone-aware UTC datetime, so Spark literals never depend on the host clock zone."""
    return datetime(*parts, tzinfo=UTC)


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one build.

    ``as_of`` replaces the wall clock: it is captured once per run and every
    model that needs "now" or "today" reads it, so a rerun with the same
    config reproduces the same tables.
    """

    start_date: date = date(2019, 1, 1)
    end_date: date = date(2024, 12, 31)
    as_of: datetime = field(default_factory=lambda: utc(2025, 1, 1))
    vip_threshold: float = 1000.0
    active_days: int = 90
    high_value_order: float = 200.0
    max_records: int | None = None
    revenue_tolerance: float = 0.01
    freshness_warn_hours: int = 24
    freshness_error_hours: int = 168
    lookback_days: int = 3

    @property
    def today(self) -> date:
        return self.as_of.astimezone(UTC).date()

    @property
    def window_start(self) -> datetime:
        return utc(self.start_date.year, self.start_date.month, self.start_date.day)

    @property
    def window_end(self) -> datetime:
        """The end date at midnight: later times on the last day fall outside the window."""
        return utc(self.end_date.year, self.end_date.month, self.end_date.day)

    def with_as_of(self, as_of: datetime) -> "RunConfig":
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=UTC)
        return replace(self, as_of=as_of)


DEFAULT_CONFIG = RunConfig()
