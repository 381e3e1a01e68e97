"""Column expressions shared by the operators: parsing, dates, labels, keys."""

from costlens.functions.columns import (
    cost_trend,
    joined_key,
    landing_key,
    lenient_double,
    minute_text,
    next_midnight,
    parse_minute,
    pct_change_expr,
    provider,
    resource_name,
    subscription_id,
    utc_day,
    yyyymmdd_to_date,
)

__all__ = [
    "cost_trend",
    "joined_key",
    "landing_key",
    "lenient_double",
    "minute_text",
    "next_midnight",
    "parse_minute",
    "pct_change_expr",
    "provider",
    "resource_name",
    "subscription_id",
    "utc_day",
    "yyyymmdd_to_date",
]
