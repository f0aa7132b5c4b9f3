"""Instants: strict RFC 3339 parsing to epoch nanoseconds, and rendering.

Everything here is independent of the session time zone: instants are built
from epoch arithmetic and rendered from dates, never from zone-aware casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NANOS_PER_SECOND = 1_000_000_000
MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400
SEOUL_OFFSET_SECONDS = 9 * 3600

# yyyy-MM-ddTHH:mm:ss, optional .fraction of 1-9 digits, then Z or +-hh:mm.
RFC3339 = (
    r"\A([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})"
    r"(?:\.([0-9]{1,9}))?(Z|[+-]([0-9]{2}):([0-9]{2}))\z"
)
# Largest zone offset accepted, in minutes (18 hours).
MAX_OFFSET_MINUTES = 18 * 60


def floor_div(x: Column, d: int) -> Column:
    """Integer floor division, exact for 64-bit values (no double rounding)."""
    return F.call_function("div", x, F.lit(d)) - F.when(x % d < 0, 1).otherwise(0)


def rfc3339_parts(text: Column) -> Column:
    """Struct (instant, frac_ns) of a strict RFC 3339 text, or null.

    One regex checks the whole shape; the fixed-width pieces are then cut
    with plain substring functions. ``instant`` is whole seconds (offset
    applied), ``frac_ns`` the fraction padded to nanoseconds."""
    shaped = text.rlike(RFC3339)
    zulu = text.endswith("Z")
    zone = F.when(zulu, F.lit("Z")).otherwise(F.substring(text, -6, 6))
    frac_len = F.length(text) - F.lit(19) - F.length(zone) - F.lit(1)
    frac = F.when(frac_len > 0, F.substring(text, 21, 9)).otherwise(F.lit(""))
    frac = F.when(frac_len > 0, frac.substr(F.lit(1), frac_len)).otherwise(F.lit(""))
    off_minutes = F.substring(zone, 2, 2).try_cast("int") * 60 + F.substring(zone, 5, 2).try_cast("int")
    offset_ok = zulu | ((F.substring(zone, 5, 2).try_cast("int") < 60) & (off_minutes <= MAX_OFFSET_MINUTES))
    instant = F.try_to_timestamp(F.concat(F.substring(text, 1, 19), zone), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    frac_ns = F.when(frac == "", F.lit(0).cast("bigint")).otherwise(F.rpad(frac, 9, "0").try_cast("bigint"))
    return F.when(shaped & offset_ok, F.struct(instant.alias("instant"), frac_ns.alias("frac_ns")))


def parts_to_epoch_ns(parts: Column) -> Column:
    """Exact epoch nanoseconds from ``rfc3339_parts`` (null on overflow)."""
    seconds = F.unix_seconds(parts["instant"])
    frac_ns = parts["frac_ns"]
    billion = F.lit(NANOS_PER_SECOND).cast("bigint")
    # Split the sum so that neither end of the 64-bit range overflows early.
    return F.when(
        seconds >= 0, F.try_add(F.try_multiply(seconds, billion), frac_ns)
    ).otherwise(F.try_add(F.try_multiply(seconds + 1, billion), frac_ns - billion))


def rfc3339_to_epoch_ns(text: Column) -> Column:
    """Exact nanoseconds since the epoch of a strict RFC 3339 text, else null.

    Needs upper-case 'T', and 'Z' or an offset of at most 18 hours; the date
    must exist, the hour be below 24 and the second below 60. Fraction digits
    beyond microseconds are kept. Instants outside the signed 64-bit
    nanosecond range give null. (On DataFrames prefer ``with_epoch_ns``,
    which evaluates the parse once per row.)"""
    return parts_to_epoch_ns(rfc3339_parts(text))


def with_epoch_ns(df, text_col: str, out_col: str):
    """Add ``out_col`` = strict RFC 3339 epoch nanoseconds of ``text_col``,
    parsing once per row: the parsed parts are their own column, which the
    optimizer keeps rather than re-inlining into each use."""
    tmp = f"__{out_col}_parts"
    return df.withColumn(tmp, rfc3339_parts(F.col(text_col))).withColumn(
        out_col, parts_to_epoch_ns(F.col(tmp))
    ).drop(tmp)


def epoch_ns_to_timestamp(ns: Column) -> Column:
    """The instant of epoch nanoseconds, truncated to microseconds."""
    return F.timestamp_micros(floor_div(ns, 1000))


def floor_timestamp(ts: Column, seconds: int) -> Column:
    """Floor an instant to a multiple of ``seconds`` since the epoch (UTC)."""
    micros = F.unix_micros(ts)
    step = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    days = floor_div(F.unix_micros(ts), SECONDS_PER_DAY * MICROS_PER_SECOND)
    return F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))


def offset_date(ts: Column, offset_seconds: int) -> Column:
    """Calendar date of an instant at a fixed UTC offset (no daylight saving)."""
    micros = F.unix_micros(ts) + F.lit(offset_seconds * MICROS_PER_SECOND)
    days = floor_div(micros, SECONDS_PER_DAY * MICROS_PER_SECOND)
    return F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))


def _wall_clock(seconds: Column) -> tuple[Column, Column, Column, Column]:
    """Date text, hour, minute and second of epoch seconds read as UTC."""
    days = floor_div(seconds, SECONDS_PER_DAY)
    sod = F.pmod(seconds, F.lit(SECONDS_PER_DAY))
    day = F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int")).cast("string")
    return day, (sod / 3600).cast("int"), (F.pmod(sod, F.lit(3600)) / 60).cast("int"), F.pmod(sod, F.lit(60)).cast("int")


def render_seoul(ns: Column) -> Column:
    """Seoul time to the whole second with '+09:00', e.g. 2026-03-02T09:00:00+09:00."""
    local = floor_div(ns, NANOS_PER_SECOND) + F.lit(SEOUL_OFFSET_SECONDS)
    day, h, m, s = _wall_clock(local)
    return F.format_string("%sT%02d:%02d:%02d+09:00", day, h, m, s)


def render_utc_micros(ns: Column) -> Column:
    """UTC with six fraction digits and 'Z', e.g. 2026-03-02T00:00:00.000000Z."""
    micros = floor_div(ns, 1000)
    seconds = floor_div(micros, MICROS_PER_SECOND)
    frac = F.pmod(micros, F.lit(MICROS_PER_SECOND))
    day, h, m, s = _wall_clock(seconds)
    return F.format_string("%sT%02d:%02d:%02d.%06dZ", day, h, m, s, frac)


def instant(text: str) -> Column:
    """A literal UTC instant from 'yyyy-MM-dd HH:mm:ss[.ffffff]' or ISO text
    with 'T' and an optional 'Z', independent of the session zone."""
    t = text.strip().replace("T", " ")
    if t.endswith("Z"):
        t = t[:-1]
    return F.to_timestamp(F.lit(t + "+00:00"), "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX")
