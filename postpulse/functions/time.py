"""Event-time arithmetic on epoch milliseconds.

Windows are epoch-aligned: a window of size S starting every H covers
``[k*H, k*H + S)``.  All arithmetic here is exact 64-bit integer arithmetic.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS_MS = {
    "ms": 1,
    "millisecond": 1,
    "milliseconds": 1,
    "s": 1000,
    "sec": 1000,
    "second": 1000,
    "seconds": 1000,
    "min": 60_000,
    "minute": 60_000,
    "minutes": 60_000,
    "h": 3_600_000,
    "hour": 3_600_000,
    "hours": 3_600_000,
    "day": 86_400_000,
    "days": 86_400_000,
}


def to_ms(duration) -> int:
    """Milliseconds of a duration given as an int (ms) or text such as '10 minutes'."""
    if isinstance(duration, int):
        return duration
    m = re.fullmatch(r"\s*(\d+)\s*([a-zA-Z]+)\s*", str(duration))
    if not m or m.group(2).lower() not in _UNITS_MS:
        raise ValueError(f"cannot read duration {duration!r}")
    return int(m.group(1)) * _UNITS_MS[m.group(2).lower()]


def interval_text(ms: int) -> str:
    """Text form of a duration accepted by ``window`` and ``withWatermark``."""
    return f"{ms} milliseconds"


def epoch_ms(ts: Column | str) -> Column:
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)


def epoch_us(ts: Column | str) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def floor_to(x: Column, step: int) -> Column:
    """Largest multiple of ``step`` that is <= x (x a long column)."""
    return x - F.pmod(x, F.lit(step))


def ceil_to(x: Column, step: int) -> Column:
    """Smallest multiple of ``step`` that is >= x."""
    return x + F.pmod(-x, F.lit(step))


def pane_size(size_ms: int, hop_ms: int) -> int:
    """Length of the panes that tile every window: all rows of a pane share windows."""
    return math.gcd(size_ms, hop_ms)


def window_ends_of_pane(pane_start: Column, size_ms: int, hop_ms: int) -> Column:
    """Array of the ends of all windows (size, hop) that contain the pane at ``pane_start``.

    A window starting at s contains the pane [p, p+g) when s <= p and s + size >= p + g.
    """
    return F.sequence(
        first_window_end(pane_start, size_ms, hop_ms), last_window_end(pane_start, size_ms, hop_ms), F.lit(hop_ms)
    )


def first_window_end(pane_start: Column, size_ms: int, hop_ms: int) -> Column:
    """End of the earliest window (size, hop) that contains the pane at ``pane_start``."""
    g = pane_size(size_ms, hop_ms)
    return ceil_to(pane_start + F.lit(g - size_ms), hop_ms) + F.lit(size_ms)


def last_window_end(pane_start: Column, size_ms: int, hop_ms: int) -> Column:
    """End of the latest window (size, hop) that contains the pane at ``pane_start``."""
    return floor_to(pane_start, hop_ms) + F.lit(size_ms)
