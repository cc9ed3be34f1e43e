"""Column -> Column helpers; all of them are native Spark expressions (no Python workers)."""

from fareline.functions.columns import (
    address_borough,
    duration_seconds,
    geocode_query,
    is_weekend,
    reply_hit,
    week_of_month,
)

__all__ = ["address_borough", "duration_seconds", "geocode_query", "is_weekend",
           "reply_hit", "week_of_month"]
