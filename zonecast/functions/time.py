"""Wall-clock time expressions.

Trip times are naive wall-clock values (``timestamp_ntz``). Every expression
here keeps them naive, so results do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hours of the morning and evening peaks, on any day.
PEAK_HOURS = (7, 8, 9, 17, 18, 19)
# Saturday and Sunday in the Monday-0 numbering.
WEEKEND_DAYS = (5, 6)

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def ntz(value) -> Column:
    """A naive timestamp literal from text ('2024-01-15' reads as midnight)."""
    if isinstance(value, (_dt.datetime, _dt.date)):
        value = value.isoformat(sep=" ") if isinstance(value, _dt.datetime) else value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def hour_floor(ts: Column | str) -> Column:
    """Truncate a naive timestamp to its hour without any time-zone shift."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def day_of_week(ts: Column | str) -> Column:
    """Weekday with Monday 0 to Sunday 6."""
    return F.weekday(ts)


def is_weekend(ts: Column | str) -> Column:
    return F.weekday(ts).isin(*WEEKEND_DAYS).cast("int")


def is_peak_hour(ts: Column | str) -> Column:
    return F.hour(ts).isin(*PEAK_HOURS).cast("int")


def wallclock_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 on the wall clock."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), ts)
