"""Calendar period expressions for wall-clock timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_start(timestamp: str) -> Column:
    """Truncate a timestamp to the hour, as a ``timestamp_ntz``."""
    return F.expr(
        f"timestampadd(HOUR, hour({timestamp}), CAST(date({timestamp}) AS timestamp_ntz))"
    )


def week_start(timestamp: str) -> Column:
    """Return the date of the Monday on or before the timestamp."""
    return F.expr(f"trunc(date({timestamp}), 'week')")


def month_start(timestamp: str) -> Column:
    """Return the date of the first day of the timestamp's month."""
    return F.expr(f"trunc(date({timestamp}), 'month')")


def format_month(timestamp: str) -> Column:
    """Format a timestamp as 'yyyy-MM'."""
    return F.expr(f"substring_index(string(date({timestamp})), '-', 2)")
