"""Constants and filters shared by the status log jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from docketry.functions.text import is_not_blank

ACTIVATED = 20
PUT_IN_FORCE = 190

EVENT_TIME_COL = "server_time_at_create"
DOCUMENT_COL = "parentdocunids"
EDITOR_COL = "user_name_creator_fio"


def filter_complete_events(events: DataFrame) -> DataFrame:
    """Keep events that have a document id, status code and event time. Duplicates are not removed."""
    return events.filter(
        is_not_blank(DOCUMENT_COL) & isnotnull("statuscode") & isnotnull(EVENT_TIME_COL)
    )
