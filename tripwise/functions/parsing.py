"""Strict text parsers for dirty trip and request fields.

Every parser returns NULL for text it cannot read, so a bad value turns
into a dropped or rejected row instead of a failed job (ANSI casts raise).
Each parser reads its input exactly once -- an anchored ``regexp_extract``
whose empty result ``try_cast`` turns into NULL -- so the optimizer can
inline parsed columns into filters without repeating the work.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, a space or 'T', HH:mm:ss, an optional fraction of a second.
TRIP_TIME = r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(?:\.\d+)?"
TRIP_TIME_PATTERN = rf"^({TRIP_TIME})\z"
# The same wall clock, optionally followed by 'Z' or a +hh:mm / -hh:mm offset (dropped).
REQUEST_TIME_PATTERN = rf"^({TRIP_TIME})(?:Z|[+-]\d{{2}}:\d{{2}})?\z"
# A plain decimal number with an optional exponent: no NaN, Infinity, hex or type suffix.
# Surrounding white space is allowed.
DECIMAL = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
DECIMAL_PATTERN = rf"^\s*({DECIMAL})\s*$"
# Leading or trailing white space of any kind, Unicode spaces included.
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"


def strip_space(c: Column) -> Column:
    """Remove surrounding white space of any kind (``trim`` removes only spaces)."""
    return F.regexp_replace(c, EDGE_SPACE_PATTERN, "")


def parse_trip_time(c: Column) -> Column:
    """Text to ``timestamp_ntz`` when it is a real date and time in the strict layout."""
    return F.regexp_extract(c, TRIP_TIME_PATTERN, 1).try_cast("timestamp_ntz")


def parse_request_time(c: Column) -> Column:
    """Request time text to ``timestamp_ntz``; the written wall clock is kept, any offset dropped."""
    return F.regexp_extract(c, REQUEST_TIME_PATTERN, 1).try_cast("timestamp_ntz")


def _only(value: Column, test) -> Column:
    """``value`` where it passes ``test``, else NULL, with ``value`` written once in the plan."""
    return F.get(F.filter(F.array(value), test), 0)


def parse_decimal(c: Column) -> Column:
    """Finite decimal text (surrounding white space ignored) to the nearest double."""
    value = F.regexp_extract(c, DECIMAL_PATTERN, 1).try_cast("double")
    return _only(value, lambda v: F.abs(v) < float("inf"))


def parse_integral(c: Column) -> Column:
    """Text holding an integral number ('2.0', ' 1', '1e3') to bigint; '1.5' and 'NaN' give NULL."""
    value = F.regexp_extract(c, DECIMAL_PATTERN, 1).try_cast("decimal(38,18)")
    return _only(value, lambda v: v == F.floor(v)).try_cast("bigint")
