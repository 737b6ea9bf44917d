"""Filing deadlines and violation classification."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    lit,
    make_date,
    nullif,
    to_date,
    trunc,
    when,
)

from docketry.functions.periods import format_dotted_date, timestamp_ntz_literal

FILING_DEADLINE_DAYS = 25

# Sentinel confirmation timestamp that the sources store for unconfirmed documents.
UNCONFIRMED_SENTINEL = datetime(1900, 1, 1)

ON_TIME, NOT_FILED, UNCONFIRMED, LATE = 0, 1, 2, 3


def confirmed_at(timestamp: Column | str = "statconfirmdate") -> Column:
    """Return the confirmation timestamp, or null if the document is unconfirmed."""
    return nullif(timestamp, timestamp_ntz_literal(UNCONFIRMED_SENTINEL))


def reporting_day(year: Column | str) -> Column:
    """Return 31 December of the reporting year."""
    return make_date(year, lit(12), lit(31))


def filing_deadline(period_end: Column | str) -> Column:
    """Return the due date for confirming a filing, e.g. 25 January for a period ending on 31 December."""
    return date_add(to_date(period_end), FILING_DEADLINE_DAYS)


def yearly_deadline(year: Column | str) -> Column:
    """Return the filing deadline for a reporting year's statement."""
    return filing_deadline(reporting_day(year))


def year_label(year: Column | str) -> Column:
    """Format the reporting year as ``01.01.yyyy - 31.12.yyyy``."""
    last_day = reporting_day(year)
    return concat(
        format_dotted_date(trunc(last_day, "year")),
        lit(" - "),
        format_dotted_date(last_day),
    )


def violation_type(confirmed_ts: Column, deadline: Column) -> Column:
    """Classify an existing filing as unconfirmed, late or on time. The deadline date is inclusive."""
    return (
        when(confirmed_ts.isNull(), UNCONFIRMED)
        .when(to_date(confirmed_ts) > deadline, LATE)
        .otherwise(ON_TIME)
    )


def severity_points(violation: Column) -> Column:
    """Return the severity score: 3 for a missing filing, 1 for an unconfirmed or late one, otherwise 0."""
    return (
        when(violation == NOT_FILED, 3)
        .when(violation.isin(UNCONFIRMED, LATE), 1)
        .otherwise(0)
    )


def severity(violation: Column) -> Column:
    """Return the severity score as the string code used in reports, or null if there is no violation."""
    return nullif(severity_points(violation), lit(0)).cast("string")
