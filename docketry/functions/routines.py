"""SQL UDF versions of the link and period builders, for analysts using Spark SQL."""

from pyspark.sql import SparkSession

SQL_UDFS = (
    """document_url(server STRING, replica STRING, document STRING) RETURNS STRING
       RETURN concat('Notes://', server, '/', replica, '/0/', document)""",
    """document_anchor(server STRING, replica STRING, document STRING, caption STRING) RETURNS STRING
       RETURN concat('<A HRef="', document_url(server, replica, document), '">', caption, '</A>')""",
    """previous_month_start(as_of DATE) RETURNS TIMESTAMP_NTZ
       RETURN CAST(add_months(trunc(as_of, 'month'), -1) AS TIMESTAMP_NTZ)""",
    """previous_month_end(as_of DATE) RETURNS TIMESTAMP_NTZ
       RETURN CAST(trunc(as_of, 'month') AS TIMESTAMP_NTZ) - INTERVAL '0.003' SECOND""",
)


def register_sql_udfs(spark: SparkSession) -> None:
    """Register the UDFs for this session. They are defined in SQL, so Spark inlines them into the query plan."""
    for definition in SQL_UDFS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
