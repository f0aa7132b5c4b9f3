"""URL pieces: path, query and authority parts of a request URL.

Request URLs are ``scheme://authority/rest`` (absolute) or ``/rest``
(relative, accepted only by the lenient parser). Nothing is percent-decoded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional scheme://authority, then the rest starting at the first '/'.
_SPLIT = r"(?s)\A(?:([A-Za-z][A-Za-z0-9+.\-]*)://([^/]*))?(/.*)\z"


def _rest(url: Column) -> Column:
    return F.regexp_extract(url, _SPLIT, 3)


def url_path(url: Column) -> Column:
    """The url after scheme and host, up to (not including) the first '?'."""
    return F.substring_index(_rest(url), "?", 1)


def url_query(url: Column) -> Column:
    """Text after the first '?' of the part after scheme and host; null when
    there is no '?', '' when nothing follows it."""
    rest = _rest(url)
    pos = F.instr(rest, "?")
    return F.when(pos > 0, rest.substr(pos + 1, F.length(rest)))


def url_scheme(url: Column) -> Column:
    """Scheme before '://', lower-cased."""
    return F.lower(F.regexp_extract(url, _SPLIT, 1))


def url_authority(url: Column) -> Column:
    """Authority: text between '://' and the next '/'."""
    return F.regexp_extract(url, _SPLIT, 2)


def url_host(url: Column) -> Column:
    """Host: authority without a final ':digits' port, lower-cased."""
    return F.lower(F.regexp_replace(url_authority(url), r":[0-9]+\z", ""))


def url_port(url: Column) -> Column:
    """Port digits after a final ':' of the authority, as int; null if none."""
    digits = F.regexp_extract(url_authority(url), r":([0-9]+)\z", 1)
    return F.when(digits != "", digits.try_cast("int"))
