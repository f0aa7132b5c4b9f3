"""A plain-Python restatement of line parsing and typing, used as a
brute-force second implementation on small tables."""

from __future__ import annotations

import datetime as dt
import re

from logtide.functions.grammar import line_pattern
from logtide.functions.timefmt import RFC3339

LINE = re.compile(line_pattern(False).replace(r"\z", r"\Z"))
TS = re.compile(RFC3339.replace(r"\z", r"\Z"))
INT = re.compile(r"\A[+-]?[0-9]+\Z")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
I64 = (-(1 << 63), (1 << 63) - 1)


def epoch_ns(text):
    if text is None:
        return None
    m = TS.match(text)
    if not m:
        return None
    base, frac, zone, oh, om = m.groups()
    try:
        t = dt.datetime.strptime(base, "%Y-%m-%dT%H:%M:%S").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    offset = 0
    if zone != "Z":
        if int(om) >= 60 or int(oh) * 60 + int(om) > 18 * 60:
            return None
        offset = (int(oh) * 3600 + int(om) * 60) * (1 if zone[0] == "+" else -1)
    secs = (t - EPOCH) // dt.timedelta(seconds=1) - offset
    ns = secs * 10**9 + int((frac or "").ljust(9, "0") or 0)
    return ns if I64[0] <= ns <= I64[1] else None


def strict_int(text):
    if text is None or not INT.match(text):
        return None
    v = int(text)
    return v if I64[0] <= v <= I64[1] else None


def accepted(rows):
    """rows: (topic, partition, offset, value bytes). Returns typed tuples
    (topic, partition, offset, service, ip, timestamp, method, url,
    http_version, status, byte), one per distinct key."""
    seen = {}
    for topic, partition, offset, value in rows:
        seen[(topic, partition, offset)] = value
    out = []
    for (topic, partition, offset), value in seen.items():
        if value is None:
            continue
        text = bytes(value).decode("utf-8", "replace")
        m = LINE.match(text)
        if not m:
            continue
        ip, ts, method, url, ver, status, byte = m.groups()
        ns, b = epoch_ns(ts), strict_int(byte)
        if ns is None or b is None:
            continue
        out.append((topic, partition, offset, topic, ip, ns, method, url, ver, status, b))
    return out
