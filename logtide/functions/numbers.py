"""Strict integer parsing and status-code classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign then ASCII digits, nothing else (\z: no final newline allowed).
STRICT_INTEGER = r"\A[+-]?[0-9]+\z"


def strict_long(text: Column) -> Column:
    """64-bit integer value of text that is an optional sign and ASCII digits,
    else null (also null on overflow). Spark's own cast would accept spaces."""
    return F.when(text.rlike(STRICT_INTEGER), text.try_cast("bigint"))


def _status_digits(status: Column) -> Column:
    """Status digits without leading zeros ('' for zero)."""
    return F.regexp_replace(status, r"\A0+", "")


def status_at_least(status: Column, floor: int) -> Column:
    """True when the status digits, read as a non-negative integer of any
    length, are at least ``floor`` (a three-digit number). False for text that
    is not all digits."""
    digits = _status_digits(status)
    width = len(str(floor))
    return (
        status.rlike(r"\A[0-9]+\z")
        & ((F.length(digits) > width) | ((F.length(digits) == width) & (digits >= F.lit(str(floor)))))
    )


def status_between(status: Column, low: int, high: int) -> Column:
    """True when the status value lies in [low, high] (three-digit bounds)."""
    return status_at_least(status, low) & ~status_at_least(status, high + 1)


def is_error(status: Column) -> Column:
    """Client or server error: status at least 400."""
    return status_at_least(status, 400)


def is_server_error(status: Column) -> Column:
    """Server error: status at least 500."""
    return status_at_least(status, 500)
