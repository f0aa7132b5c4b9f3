"""The access-log line grammar and its parse into seven string fields.

A line is ``<ip> - - [<timestamp>] "<method> <url> HTTP/<d.d>" <status> <byte>``
with runs of white space between tokens and at most one final newline. The
pattern is anchored at both ends and uses ASCII classes only, so one pattern
means the same in Spark (Java regex) and DuckDB.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtide.schema import RECORD_FIELDS

# White space between tokens.
SEPARATOR = r"[ \t\n\r\f]+"

# Grammar tokens, in order; joined with SEPARATOR.
_IP = r"\A((?:[0-9]{1,3}\.){3}[0-9]{1,3})"
_DASH = "-"
_TIMESTAMP = r"\[([^\]]+)\]"
_METHOD = r'"([A-Za-z0-9_]+)'
_ABSOLUTE_URL = r"(https?://[^/]+/[^ ]*?)"
_ABSOLUTE_OR_RELATIVE_URL = r"((?:https?://[^/]+)?/[^ ]*?)"
_VERSION = r'HTTP/([0-9]\.[0-9])"'
_STATUS = r"([0-9]+)"
_BYTE = r"([0-9]+)\n?\z"


def line_pattern(relative_urls: bool = False) -> str:
    """The full line pattern; with ``relative_urls`` a url may start with '/'."""
    url = _ABSOLUTE_OR_RELATIVE_URL if relative_urls else _ABSOLUTE_URL
    return SEPARATOR.join([_IP, _DASH, _DASH, _TIMESTAMP, _METHOD, url, _VERSION, _STATUS, _BYTE])


LINE_PATTERN = line_pattern(False)


def line_matches(log: Column, relative_urls: bool = False) -> Column:
    """True when the whole text fits the grammar; null for null text."""
    return log.rlike(line_pattern(relative_urls))


# Markers used to cut one regex replacement into the seven captures: each
# capture is followed by _CUT and the last by _END. A line holding _CUT
# itself is parsed by the per-field fallback instead.
_CUT = "\u0002"
_END = "\u0003"


def split_line(log: Column, relative_urls: bool = False) -> Column:
    """Array of the seven captures followed by the end marker when the line
    matches (one regex pass), else an array of another shape."""
    pattern = line_pattern(relative_urls)
    template = "".join(f"${i + 1}{_CUT}" for i in range(len(RECORD_FIELDS))) + _END
    return F.split(F.regexp_replace(log, pattern, template), _CUT)


def fields_from_split(log: Column, parts: Column, relative_urls: bool = False) -> list[Column]:
    """``matched`` and the seven fields from ``split_line``'s array column.

    The split is exact when the line holds no marker; a marker inside a
    line falls back to a guarded ``regexp_extract`` per field."""
    pattern = line_pattern(relative_urls)
    n = len(RECORD_FIELDS)
    plain = ~log.contains(_CUT)
    clean = plain & (F.size(parts) == n + 1) & (F.element_at(parts, n + 1) == _END)
    fallback = ~plain & log.rlike(pattern)
    matched = F.coalesce(clean | fallback, F.lit(False))
    fields = [
        F.when(clean, F.element_at(parts, i + 1)).when(fallback, F.regexp_extract(log, pattern, i + 1)).alias(name)
        for i, name in enumerate(RECORD_FIELDS)
    ]
    return [matched.alias("matched")] + fields


def parse_fields(log: Column, relative_urls: bool = False) -> list[Column]:
    """Seven string columns (ip ... byte); all null when the text does not
    match. For DataFrames, ``logtide.operators.parse.with_fields`` does the
    same with the regex pass kept in its own column."""
    return fields_from_split(log, split_line(log, relative_urls), relative_urls)[1:]
