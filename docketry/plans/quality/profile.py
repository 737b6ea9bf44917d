"""Column-level profiling of the extracts."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    get,
    isnull,
    length,
    lit,
    rtrim,
    when,
)

from docketry.functions.deadlines import UNCONFIRMED_SENTINEL, confirmed_at
from docketry.functions.periods import timestamp_ntz_literal
from docketry.functions.text import fold_case
from docketry.operators.placeholders import values_to_dataframe
from docketry.sources.catalog import Sources, read_source
from docketry.sources.schemas import SCHEMAS, declared_schema
from docketry.sources.sinks import write_and_read_back

# Maps each data type to the struct field that holds its values after unpivoting.
_FIELD_BY_TYPE = {
    "string": "text",
    "int": "number",
    "bigint": "number",
    "timestamp_ntz": "time",
}
_FIELD_TYPES = {"text": "string", "number": "bigint", "time": "timestamp_ntz"}


def _build_cell_struct_sql(column_no: int, column_name: str, value_field: str) -> str:
    fields = (
        f"CAST({column_name if f == value_field else 'NULL'} AS {dtype}) AS {f}"
        for f, dtype in _FIELD_TYPES.items()
    )
    return f"struct({column_no} AS column_no, {', '.join(fields)})"


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))


def source_column_profile(
    spark: SparkSession, sources: Sources, *, output: str | None = None
) -> DataFrame:
    """Compute exact row, null and distinct counts and min/max statistics for every column of the ten extracts.

    ``folded_values`` counts distinct values ignoring case and trailing spaces. ``sentinel_rows`` counts the sentinel
    for a missing timestamp, which ``earliest`` and ``latest`` exclude. Metrics that don't apply to a column's type
    are null. Each extract is scanned once, and value counts are pre-aggregated before the shuffle.
    """
    columns = [
        (t, f.name, _FIELD_BY_TYPE[f.dataType.simpleString()])
        for t in SCHEMAS
        for f in declared_schema(t)
    ]

    def unpivot_table(table: str) -> DataFrame:
        structs = (
            _build_cell_struct_sql(column_no, name, field)
            for column_no, (source, name, field) in enumerate(columns)
            if source == table
        )
        return read_source(spark, sources, table).selectExpr(
            f"inline(array({', '.join(structs)}))"
        )

    value_counts = (
        reduce(DataFrame.union, map(unpivot_table, SCHEMAS))
        .groupBy("column_no", *_FIELD_TYPES)
        .count()
    )
    # Add a zero-count row per column so that empty extracts still appear in the profile.
    zero_counts = values_to_dataframe(
        spark, "column_no", range(len(columns))
    ).withColumn("count", lit(0))
    value_counts = value_counts.unionByName(zero_counts, allowMissingColumns=True)

    table, name, field = (
        get(lit(list(lookup)), "column_no") for lookup in zip(*columns)
    )
    is_null = isnull("text") & isnull("number") & isnull("time")
    metrics = {
        "source_table": table,
        "column_name": name,
        "row_count": F.sum("count"),
        "null_rows": _count_rows_where(is_null),
        "distinct_values": count_if(~is_null),
        "top_value_rows": F.max(when(is_null, 0).otherwise(col("count"))),
        "empty_rows": when(field == "text", _count_rows_where(rtrim("text") == "")),
        "max_length": F.max(length("text")),
        "folded_values": when(field == "text", count_distinct(fold_case("text"))),
        "sentinel_rows": when(
            field == "time",
            _count_rows_where(
                col("time") == timestamp_ntz_literal(UNCONFIRMED_SENTINEL)
            ),
        ),
        "earliest": F.min(confirmed_at("time")),
        "latest": F.max(confirmed_at("time")),
    }
    profile = value_counts.groupBy("column_no").agg(
        *(expr.alias(metric_name) for metric_name, expr in metrics.items())
    )
    return write_and_read_back(profile.drop("column_no"), output)
