"""Date functions over SAS day numbers (days since 1960-01-01)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SAS_EPOCH_NTZ = "TIMESTAMP_NTZ'1960-01-01 00:00:00'"
SAS_EPOCH_DATE = "DATE'1960-01-01'"

# Day numbers beyond this, in either direction, don't fit a timestamp.
MOST_DAYS = 100_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_nan(c: Column | str) -> Column:
    """NaN becomes NULL; other values pass through."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def _whole_days(c: Column | str) -> Column:
    days = F.floor(not_nan(c))
    return F.when(F.abs(days) <= MOST_DAYS, days).cast("int")


def sas_days_to_timestamp(c: Column | str) -> Column:
    """Days since 1960-01-01 to a TIMESTAMP_NTZ, fractional days kept.

    NULL, NaN and numbers beyond ``MOST_DAYS`` give NULL. Pure NTZ arithmetic, so the session time zone
    plays no part.
    """
    days = _whole_days(c)
    secs = ((not_nan(c) - days) * F.lit(86400.0)).cast("decimal(18,6)")
    return F.expr(SAS_EPOCH_NTZ) + F.make_dt_interval(days, F.lit(0), F.lit(0), secs)


def date_to_string(c: Column | str) -> Column:
    """Render a timestamp as its ``yyyy-MM-dd`` day; quicker than a format with a pattern, which looks at the time zone."""
    return _col(c).cast("date").cast("string")


def sas_whole_day(c: Column | str) -> Column:
    """The calendar date of a day number with its fraction dropped; NULL where there is no timestamp."""
    return F.date_add(F.expr(SAS_EPOCH_DATE), _whole_days(c))


def parse_mmddyyyy(c: Column | str) -> Column:
    """``MMddyyyy`` text to a date when it is eight digits forming a real date, else NULL."""
    c = _col(c)
    return F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, "MMddyyyy"))
