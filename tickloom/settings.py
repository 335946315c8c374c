"""Shared job settings and their defaults."""

from dataclasses import dataclass
from datetime import timedelta

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}

# Topic names and message size shared by producers and consumers.
TICK_TOPIC = "tick"
AGGREGATE_TOPIC = "aggregate"
TICKS_PER_MESSAGE = 10


@dataclass(frozen=True)
class WindowRule:
    """Tumbling window length, allowed lateness and commit interval.

    Windows are epoch-aligned intervals of `length` in event time. Commits are epoch-aligned
    intervals of `commit` in arrival time. A window closes with the first commit containing a tick,
    for any symbol, whose event time is at least `cutoff` past the window's end. Ticks for that
    window in subsequent commits are late.
    """

    length: timedelta = SECOND
    cutoff: timedelta = 10 * SECOND
    commit: timedelta = 10 * MILLISECOND

    def __post_init__(self) -> None:
        if min(self.length, self.commit) <= timedelta(0):
            raise ValueError("window length and commit interval must be positive")
        if self.cutoff < timedelta(0):
            raise ValueError("the cutoff must not be negative")


@dataclass(frozen=True)
class DelayLimits:
    """Latency thresholds for classifying updates, in milliseconds after the window's end."""

    prompt: float = 50.0
    slow: float = 100.0
    outlier: float = 200.0
    cutoff: float = 10000.0


DEFAULT_WINDOW_CONFIG = WindowRule()
DEFAULT_LIMITS = DelayLimits()
