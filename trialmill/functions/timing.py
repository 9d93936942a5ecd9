"""SQL expressions for trial timing and recording dates. Logs use ms; events use seconds."""

from __future__ import annotations

# ``time_elapsed`` is logged when a screen ends.
TRIAL_START = "(time_elapsed - block_duration)"
MOVEMENT_TIME = f"({TRIAL_START} + rt)"
# Logs encode a missing response as rt = -1.
RESPONSE_TIME = "nullif(rt, -1)"
# A screen is included if it ends after the scan starts, so its onset can be negative.
DURING_SCAN = "time_elapsed > 0"


def to_seconds(milliseconds: str) -> str:
    return f"({milliseconds}) / 1000"


def utc_day(timestamp: str) -> str:
    """Return the UTC date, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def utc_month(timestamp: str) -> str:
    """Return the UTC month as ``YYYY-MM``."""
    return f"left(string({utc_day(timestamp)}), 7)"
