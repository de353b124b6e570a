"""Parsing order times sent as text into UTC timestamps.

Accepted forms, everything else (including impossible dates and out-of-range
fields) becoming null:

* ``YYYY-MM-DDTHH:MM:SS[.fraction]`` followed by ``Z`` or ``±HH:MM``, shifted to UTC;
* the same without a zone, with ``T`` or a space, read as UTC;
* a bare ``YYYY-MM-DD``, read as midnight UTC.

The fields are cut out with a regular expression and assembled with
``try_make_timestamp_ntz``, so the result never depends on the session time
zone and bad text yields null instead of an error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# year month day, then optional time with optional fraction and optional zone;
# \z anchors at the very end, so a trailing line break is not accepted.
_LAYOUT = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:(T|[ ])([0-9]{2}):([0-9]{2}):([0-9]{2})(?:[.]([0-9]{1,9}))?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)


def parse_utc(text: Column) -> Column:
    """UTC ``TIMESTAMP_NTZ`` for an order time text, or null when it is no valid time."""
    fields = F.split(F.regexp_replace(text, _LAYOUT, ",".join(f"${i}" for i in range(1, 10))), ",")
    # As the argument of a function the fields are cut out once, however often they are named in it.
    return F.get(F.transform(F.array(F.when(text.rlike(_LAYOUT), fields)), _assembled), F.lit(0))


def _assembled(fields: Column) -> Column:
    """The UTC time of the nine fields of a text, empty where it lacks them; null if they are no valid time."""
    def part(i: int) -> Column:
        return F.get(fields, F.lit(i - 1))

    year, month, day = (part(i).try_cast("int") for i in (1, 2, 3))
    sep, zone = part(4), part(9)
    has_time = sep != ""
    hour = F.when(has_time, part(5).try_cast("int")).otherwise(F.lit(0))
    minute = F.when(has_time, part(6).try_cast("int")).otherwise(F.lit(0))
    whole = F.when(has_time, part(7).try_cast("int")).otherwise(F.lit(0))
    frac = F.rpad(F.substring(part(8), 1, 6), 6, "0")
    seconds = (F.concat(whole.cast("string"), F.lit("."), frac)).try_cast("decimal(8,6)")
    local = F.try_make_timestamp_ntz(year, month, day, hour, minute, seconds)
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_h = F.substring(zone, 2, 2).try_cast("int")
    off_m = F.substring(zone, 5, 2).try_cast("int")
    offset_minutes = F.when(zone.isin("", "Z"), F.lit(0)).otherwise(sign * (off_h * 60 + off_m))
    valid = (
        (year >= 1)
        & (whole < 60)
        # A zone is only accepted after the T form, and offsets stay within ±18:00.
        & ((zone == "") | (sep == "T"))
        & (F.coalesce(off_h, F.lit(0)) <= 18)
        & (F.coalesce(off_m, F.lit(0)) < 60)
    )
    shifted = local - F.make_dt_interval(F.lit(0), F.lit(0), offset_minutes)
    return F.when(valid, shifted)
