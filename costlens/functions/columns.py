"""Scalar column expressions.

Every function takes and returns a ``Column`` and uses built-in Spark
expressions only, so the operators that use them stay inside whole-stage code
generation. Times are interpreted in the session time zone, which the jobs pin
to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from costlens import schemas

# Text form of a poll minute in messages and bronze.
MINUTE_FORMAT = "yyyy-MM-dd'T'HH:mm"

# Resource id patterns: the subscription between '/subscriptions/' and
# '/resourcegroups' (case-sensitive), and the segment after the first
# '/providers/' that is followed by another '/'.
SUBSCRIPTION_PATTERN = r"/subscriptions/([^/]+)/resourcegroups"
NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
PROVIDER_PATTERN = r"/providers/([^/]+)/"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_minute(c: Column | str) -> Column:
    """Poll minute text ``yyyy-MM-dd'T'HH:mm`` as a timestamp; any other form is NULL."""
    return F.try_to_timestamp(_col(c), F.lit(MINUTE_FORMAT))


def minute_text(c: Column | str) -> Column:
    """A timestamp cut to the minute, written as ``yyyy-MM-dd'T'HH:mm``."""
    return F.date_format(_col(c), MINUTE_FORMAT)


def utc_day(c: Column | str) -> Column:
    """Calendar day of a timestamp."""
    return F.to_date(_col(c))


def next_midnight(c: Column | str) -> Column:
    """The midnight that starts the day after the timestamp's day."""
    return F.date_add(F.to_date(_col(c)), 1).cast("timestamp")


def yyyymmdd_to_date(c: Column | str) -> Column:
    """An integer or text day ``yyyyMMdd`` as a date; NULL if it is not a valid day."""
    text = _col(c).cast("string")
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def lenient_double(c: Column | str) -> Column:
    """Text or number as a double (decimal or exponent text); NULL if not a number.

    Forms that only a programming language reads as numbers (``1d``, ``0x1p3``,
    ``NaN``, ``Infinity``) are not numbers.
    """
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def resource_name(resource_id: Column | str) -> Column:
    """Text after the last '/' of a resource id; '' if it ends in '/' or has no '/'."""
    rid = _col(resource_id)
    return F.when(rid.contains("/"), F.substring_index(rid, "/", -1)).when(rid.isNotNull(), F.lit(""))


def subscription_id(resource_id: Column | str) -> Column:
    """Subscription segment of a resource id; '' when the pattern does not match."""
    return F.regexp_extract(_col(resource_id), SUBSCRIPTION_PATTERN, 1)


def provider(resource_id: Column | str) -> Column:
    """Provider namespace after the first '/providers/'; '' when there is none."""
    return F.regexp_extract(_col(resource_id), PROVIDER_PATTERN, 1)


def landing_key(resource_id: Column | str, usage_date: Column | str) -> Column:
    """Object name of a message in the landing folder.

    ``inbound/<last id segment>_<UsageDate with '-', 'T' and ':' as '_'>.json``;
    unlike :func:`resource_name`, an id without '/' is kept whole.
    """
    return F.concat(
        F.lit("inbound/"),
        F.substring_index(_col(resource_id), "/", -1),
        F.lit("_"),
        F.translate(_col(usage_date), "-T:", "___"),
        F.lit(".json"),
    )


def joined_key(*parts: Column | str) -> Column:
    """Parts joined with '_', NULL parts skipped; the text surrogate ids are ordered by."""
    return F.concat_ws("_", *[_col(p) for p in parts])


def cost_trend(pct_change: Column | str) -> Column:
    """Rising above zero, falling below zero, stable otherwise (zero and NULL included)."""
    pct = _col(pct_change)
    return (
        F.when(pct > 0, F.lit(schemas.RISING))
        .when(pct < 0, F.lit(schemas.FALLING))
        .otherwise(F.lit(schemas.STABLE))
    )


def pct_change_expr(cost: Column | str, previous: Column | str) -> Column:
    """Percent change against the previous cost, rounded half away from zero to 2 places.

    0.0 when there is no previous cost or it is 0; NULL when the cost is NULL.
    """
    cur, prev = _col(cost), _col(previous)
    return (
        F.when(prev.isNull() | (prev == 0), F.lit(0.0))
        .when(cur.isNull(), F.lit(None).cast("double"))
        .otherwise(F.round((cur - prev) / prev * 100, 2))
    )
