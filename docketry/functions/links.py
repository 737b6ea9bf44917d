"""URLs and HTML links that open a document in its source database."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit

LINK_COLUMNS = ("server_name", "dbreplicaid", "universalid")


def document_url(
    server: Column | str = "server_name",
    replica_id: Column | str = "dbreplicaid",
    document_id: Column | str = "universalid",
) -> Column:
    """Build a ``Notes://server/replica_id/0/document_id`` URL, or null if any input is null."""
    return concat(
        lit("Notes://"), server, lit("/"), replica_id, lit("/0/"), document_id
    )


def anchor(url: Column | str, caption: Column | str) -> Column:
    """Build an HTML anchor for the reporting tool, or null if any input is null. Inputs are not escaped."""
    return concat(lit('<A HRef="'), url, lit('">'), caption, lit("</A>"))


def document_anchor(caption: Column | str) -> Column:
    """Build an HTML anchor linking to the current row's document."""
    return anchor(document_url(), caption)
