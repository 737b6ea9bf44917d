"""Default dates for jobs. The CLI defaults ``as_of`` to the current time instead."""

from datetime import date, datetime

AS_OF = datetime(2024, 2, 15, 9, 0)

# Start of the available history for each source.
FIRST_LOG_DAY = date(2023, 1, 1)
FIRST_EQUIPMENT_DAY = date(2022, 1, 1)
FIRST_REPORTING_YEAR = 2020

# Earliest month included in the monthly report tables.
FIRST_REPORT_MONTH = date(2022, 12, 1)

# Number of days after a period ends during which late data may still arrive.
LATE_DAYS = 90
