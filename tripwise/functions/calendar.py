"""Calendar parts and flags on wall-clock timestamps (no zone conversion)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hours counted as rush hour, on every day of the week.
RUSH_HOURS = (7, 8, 9, 16, 17, 18, 19)
# Day-of-week values (Monday = 0) counted as the weekend: Saturday and Sunday.
WEEKEND_DAYS = (5, 6)


def pickup_hour(ts: Column) -> Column:
    return F.hour(ts).cast("int")


def pickup_dayofweek(ts: Column) -> Column:
    """Monday = 0 through Sunday = 6 (``dayofweek`` would start at Sunday = 1)."""
    return F.weekday(ts).cast("int")


def pickup_month(ts: Column) -> Column:
    return F.month(ts).cast("int")


def is_weekend(dayofweek: Column) -> Column:
    return F.coalesce(dayofweek.isin(*WEEKEND_DAYS).cast("int"), F.lit(0))


def is_rush_hour(hour: Column) -> Column:
    return F.coalesce(hour.isin(*RUSH_HOURS).cast("int"), F.lit(0))


def hour_sin(hour: Column) -> Column:
    return F.sin(F.lit(2 * math.pi) * hour / F.lit(24.0))


def hour_cos(hour: Column) -> Column:
    return F.cos(F.lit(2 * math.pi) * hour / F.lit(24.0))
