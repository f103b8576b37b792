"""Column expressions for dates and TIMESTAMP_NTZ values, all independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_sub,
    floor,
    lit,
    regexp_replace,
    weekday,
    when,
)

# Output format pattern for each date style.
DATE_PATTERNS = {"US": "MM/dd/yyyy", "EU": "dd/MM/yyyy"}

_SLASH_DATE_REGEX = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
_ISO_DATE_REPLACEMENTS = {"US": "$3-$1-$2", "EU": "$3-$2-$1"}


def check_date_style(style: str) -> str:
    """Return ``style`` if it is a known date style, and raise ``ValueError`` otherwise."""
    if style not in DATE_PATTERNS:
        raise ValueError(
            f"date style must be {' or '.join(DATE_PATTERNS)}, not {style!r}"
        )
    return style


def parse_date(text: Column, style: str) -> Column:
    """Parse a date in the given style, allowing an unpadded day and month. Returns null for invalid dates."""
    iso_text = regexp_replace(
        text, _SLASH_DATE_REGEX, _ISO_DATE_REPLACEMENTS[check_date_style(style)]
    )
    return when(text.rlike(_SLASH_DATE_REGEX), iso_text.try_cast("date"))


def format_date(date_col: Column, style: str) -> Column:
    """Format a date in the given style, with a zero-padded day and month."""
    return date_format(date_col, DATE_PATTERNS[check_date_style(style)])


def lookback_bounds(run_date: date, lag_days: int) -> tuple[datetime, datetime]:
    """Return the inclusive bounds of a run's lookback window, which ends at the midnight following the run date."""
    midnight = datetime.combine(run_date, time.min)
    return midnight - timedelta(days=lag_days), midnight + timedelta(days=1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def period_start(timestamp: Column, length: timedelta) -> Column:
    """Return the start of the tumbling window containing ``timestamp``. ``length`` must be in whole seconds."""
    origin = timestamp_ntz_literal(datetime.min)
    seconds = (timestamp - origin).cast("long")
    return origin + lit(length) * floor(seconds / int(length.total_seconds()))


def week_start(date_col: Column) -> Column:
    """Return the Monday on or before ``date_col``."""
    return date_sub(date_col, weekday(date_col))
