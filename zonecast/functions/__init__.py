"""Column expressions shared by the operators, all JVM-side built-ins."""

from zonecast.functions.time import (
    day_of_week,
    hour_floor,
    is_peak_hour,
    is_weekend,
    ntz,
    wallclock_micros,
)
from zonecast.functions.predicates import (
    clean_trip_condition,
    clean_trip_filter,
    valid_amount,
)
