"""Clock arithmetic on zone-less event times.

Event times are ``timestamp_ntz``. Differences are taken in whole microseconds
(``timestamp_diff``), so no value passes through a time zone, and hour
ceilings are exact integer results.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ceil_hour(ts) -> Column:
    """Add 59 minutes and truncate to the hour: 10:00:30 gives 10:00, 10:01 gives 11:00.

    Works on the clock reading alone, so the session's time zone has no say.
    """
    shifted = _col(ts).cast("timestamp_ntz") + F.expr("INTERVAL 59 MINUTES")
    past = F.make_dt_interval(F.lit(0), F.lit(0), F.minute(shifted), F.extract(F.lit("SECOND"), shifted))
    return (shifted - past).cast("timestamp_ntz")


def elapsed_micros(start, end) -> Column:
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def relative_hour(ts, anchor) -> Column:
    """Ceiling of the hours from ``anchor`` to ``ts``; negative before the anchor.

    Hour h holds the events in (anchor + h - 1 h, anchor + h h].
    """
    return F.ceil(elapsed_micros(anchor, ts) / F.lit(MICROS_PER_HOUR)).cast("int")


def hours_between(start, end) -> Column:
    """Ceiling of the hours from ``start`` to ``end`` as a bigint (NULL if either is NULL)."""
    return F.ceil(elapsed_micros(start, end) / F.lit(MICROS_PER_HOUR)).cast("bigint")


def elapsed_hours(start, end) -> Column:
    """Exact fractional hours from ``start`` to ``end``."""
    return elapsed_micros(start, end) / F.lit(float(MICROS_PER_HOUR))


def elapsed_days(start, end) -> Column:
    """Exact fractional days from ``start`` to ``end``."""
    return elapsed_micros(start, end) / F.lit(float(MICROS_PER_DAY))


def age_years(at, dob) -> Column:
    """Calendar days from birth date to ``at``'s date over 365.242, rounded to 4 places.

    The division and rounding run in decimal arithmetic, so halves round away
    from zero exactly; the result is returned as a double.
    """
    days = F.datediff(F.to_date(_col(at)), F.to_date(_col(dob))).cast("decimal(12,0)")
    return F.round(days / F.lit(365.242).cast("decimal(6,3)"), 4).cast("double")
