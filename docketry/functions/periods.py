"""Reporting periods and timezone-naive timestamp arithmetic.

Source timestamps have no time zone and are never converted to one here, so results are independent of the
session time zone and its daylight-saving transitions.
"""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.errors import DateTimeException, SparkUpgradeException
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    add_months,
    call_function,
    col,
    date_format,
    expr,
    lit,
    to_date,
    trunc,
)

# Source timestamps have a resolution of 1/300 s (one tick), so the last timestamp of a day is 23:59:59.997.
TICK = timedelta(milliseconds=3)

DOTTED_DATE = "dd.MM.yyyy"


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of ``day``."""
    return datetime(day.year, day.month, day.day)


def month_start(day: date, offset: int = 0) -> date:
    """Return the first day of the month ``offset`` months from ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + offset, 12)
    return date(year, month + 1, 1)


def month_starts(start_date: date, end_date: date) -> list[date]:
    """Return the first day of each month from the month of ``start_date`` through the month of ``end_date``."""
    num_months = (
        (end_date.year - start_date.year) * 12 + end_date.month - start_date.month + 1
    )
    return [month_start(start_date, offset) for offset in range(num_months)]


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. A plain ``lit`` would apply the system time zone."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def interval_literal(value: timedelta) -> Column:
    """Build an interval literal from a ``timedelta``."""
    return expr(f"INTERVAL '{value.total_seconds():.6f}' SECOND")


@dataclass(frozen=True)
class Period:
    """A timezone-naive time range with inclusive bounds."""

    start: datetime
    end: datetime

    @classmethod
    def of_days(cls, start_date: date, end_date: date) -> "Period":
        """Create a period from the start of ``start_date`` through the last tick of ``end_date``."""
        return cls(
            start_of_day(start_date), start_of_day(end_date) + timedelta(days=1) - TICK
        )

    @classmethod
    def of_months(cls, start_date: date, end_date: date) -> "Period":
        """Create a period of full calendar months covering ``start_date`` through ``end_date``."""
        return cls(
            start_of_day(month_start(start_date)),
            start_of_day(month_start(end_date, 1)) - TICK,
        )

    def covers(self, time_col: str) -> Column:
        """Return a range predicate on ``time_col`` that can be pushed down to the Parquet scan."""
        return col(time_col).between(
            timestamp_ntz_literal(self.start), timestamp_ntz_literal(self.end)
        )


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return trunc(to_date(timestamp), "month")


def previous_month_start(timestamp: Column | str) -> Column:
    """Return midnight on the first day of the previous month."""
    return add_months(truncate_to_month(timestamp), -1).cast("timestamp_ntz")


def previous_month_end(timestamp: Column | str) -> Column:
    """Return the last tick of the previous month."""
    return truncate_to_month(timestamp).cast("timestamp_ntz") - interval_literal(TICK)


def in_months(time_col: str, months: list[date]) -> Column:
    """Check whether ``time_col`` falls in one of ``months``, up to and including that month's last tick."""
    month_end = previous_month_end(add_months(truncate_to_month(time_col), 1))
    period = Period.of_months(min(months), max(months))
    return (
        period.covers(time_col)
        & truncate_to_month(time_col).isin(months)
        & (col(time_col) <= month_end)
    )


def elapsed_units(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the number of whole ``unit`` intervals between two timestamps."""
    return call_function("div", end - start, interval_literal(unit))


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing ``timestamp``."""
    return elapsed_units(timestamp_ntz_literal(datetime.min), timestamp, width)


def format_dotted_date(timestamp: Column | str) -> Column:
    """Format a date or timestamp as ``dd.mm.yyyy``."""
    return date_format(to_date(timestamp), DOTTED_DATE)


def parse_dotted_date(text: Column | str) -> Column:
    """Parse a ``dd.mm.yyyy`` string column into a date."""
    return to_date(text, DOTTED_DATE)


def parse_date_parameter(spark: SparkSession, text: str) -> date:
    """Parse a ``dd.mm.yyyy`` parameter with the same rules as a column. Raise ``ValueError`` for an invalid date."""
    try:
        return (
            spark.range(1, numPartitions=1)
            .select(parse_dotted_date(lit(text)))
            .first()[0]
        )
    except (DateTimeException, SparkUpgradeException) as error:
        raise ValueError(f"{text!r} is not a day written as dd.mm.yyyy") from error
