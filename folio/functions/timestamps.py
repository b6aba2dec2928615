"""Lenient ISO-8601 parsing of the source's modified-time text, as a Spark expression.

Accepted forms:
  yyyy-MM-dd                                   (midnight)
  yyyy-MM-dd{T| }HH:mm[:ss[.f{1,6}]][zone]
  yyyyMMddTHHmmss[zone]
where zone is 'Z' or +hh:mm / -hh:mm; without a zone the time is UTC.
Anything else - surrounding spaces, impossible dates, year 0000, partial dates,
bare times, words, empty text - gives NULL. Parsing never throws, even with
ANSI mode on, because every part is guarded before it is assembled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z anchors at the very end (Java's $ would also accept a trailing newline).
_ZONE = r"(?:Z|[+-]\d{2}:\d{2})?"
EXTENDED = r"^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?" + _ZONE + r")?\z"
COMPACT = r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})(Z|[+-]\d{2}:\d{2})?\z"
# The compact form rewritten as the extended one.
COMPACT_AS_EXTENDED = "$1-$2-$3T$4:$5:$6$7"


def parse_timestamp(text: Column | str) -> Column:
    """The instant (UTC) written in `text`, or NULL when it is not an accepted form.

    One regex rewrites the compact form as the extended one and one checks the
    extended form; once the shape is known, every field sits at a fixed
    position (the fraction and zone are told apart by their first character),
    so the rest is plain substrings.
    """
    t = F.col(text) if isinstance(text, str) else text
    s = F.regexp_replace(t, COMPACT, COMPACT_AS_EXTENDED)
    shaped = s.rlike(EXTENDED)
    n = F.length(s)

    def num(start: int, length: int, present: Column | None = None) -> Column:
        v = F.substring(s, start, length).try_cast("int")
        return v if present is None else F.when(present, v).otherwise(F.lit(0))

    has_time = n > 10
    has_sec = has_time & (F.substring(s, 17, 1) == ":")
    has_frac = has_sec & (F.substring(s, 20, 1) == ".")
    zulu = s.endswith("Z")
    has_offset = has_time & F.substring(s, -6, 1).isin("+", "-")
    zone_len = F.when(zulu, F.lit(1)).when(has_offset, F.lit(6)).otherwise(F.lit(0))
    frac = F.when(has_frac, F.substr(s, F.lit(21), n - zone_len - F.lit(20))).otherwise(F.lit(""))
    micros = F.rpad(frac, 6, "0").try_cast("long")

    year, month, day = num(1, 4), num(6, 2), num(9, 2)
    hour, minute, sec = num(12, 2, has_time), num(15, 2, has_time), num(18, 2, has_sec)
    valid = shaped & (year >= 1) & (hour <= 23) & (minute <= 59) & (sec <= 59)
    whole = F.try_make_timestamp(year, month, day, hour, minute, sec, F.lit("UTC"))
    local = F.timestamp_micros(F.unix_micros(whole) + micros)
    off_h = F.substring(s, -5, 2).try_cast("int")
    off_m = F.substring(s, -2, 2).try_cast("int")
    sign = F.when(F.substring(s, -6, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_ok = ~has_offset | ((off_h <= 23) & (off_m <= 59))
    shift = F.make_dt_interval(F.lit(0), sign * off_h, sign * off_m, F.lit(0))
    instant = F.when(has_offset, local - shift).otherwise(local)
    return F.when(valid & offset_ok, instant).cast("timestamp")
