"""Date parts and ``year_month`` (year × 100 + month), the partition key of every table."""

import datetime
import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_parts(time: Column) -> dict[str, Column]:
    """Extract year, month, day and hour as integers."""
    return {
        "year": F.year(time),
        "month": F.month(time),
        "day": F.dayofmonth(time),
        "hour": F.hour(time),
    }


def date_parts_padded(time: Column) -> dict[str, Column]:
    """Extract year, month, day and hour as zero-padded strings."""
    return {
        name: F.lpad(part.cast("string"), 4 if name == "year" else 2, "0")
        for name, part in date_parts(time).items()
    }


def month_key(time: Column) -> Column:
    """Return the ``year_month`` key of a date or timestamp."""
    return F.year(time) * 100 + F.month(time)


def split_month_key(year_month: Column) -> dict[str, Column]:
    """Split a ``year_month`` key into year and month."""
    return {"year": (year_month / 100).cast("int"), "month": year_month % 100}


def month_number(year_month: Column) -> Column:
    """Convert a ``year_month`` key to a month index, for arithmetic across year boundaries."""
    parts = split_month_key(year_month)
    return parts["year"] * 12 + parts["month"] - 1


def month_key_from_number(month_index: Column) -> Column:
    """Convert a month index to a ``year_month`` key; the inverse of :func:`month_number`."""
    return (month_index / 12).cast("int") * 100 + month_index % 12 + 1


def first_day_of_month(year_month: Column) -> Column:
    """Return the first day of the month as a date."""
    parts = split_month_key(year_month)
    return F.make_date(parts["year"], parts["month"], F.lit(1))


def month_start(year_month: Column) -> Column:
    """Return the timestamp of midnight on the first day of the month."""
    return first_day_of_month(year_month).cast("timestamp_ntz")


def days_in_month(year_month: Column) -> Column:
    """Return the number of days in the month, using the Gregorian calendar."""
    return F.dayofmonth(F.last_day(first_day_of_month(year_month)))


def year_angle(date: Column) -> Column:
    """Return the day of year of ``date`` as an angle in radians."""
    return F.dayofyear(date) * (2 * math.pi / 365.25)


def previous_month(as_of: Column) -> Column:
    """Return the ``year_month`` key of the month before the one containing ``as_of``."""
    return month_key(F.add_months(as_of.cast("date"), -1))


def last_finished_month(run_date: datetime.date) -> Column:
    """Return :func:`previous_month` of the run date as a constant, enabling partition pruning."""
    return previous_month(F.lit(run_date.isoformat()))
