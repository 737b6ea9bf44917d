"""Shared helpers for document operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64


def select_texts(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` normalized to non-null valid UTF-8, and any ``extra_cols``."""
    text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
    return documents.select(
        col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"), *extra_cols
    )


def first_row_per_document(
    documents: DataFrame, *order_by: Column, **keys: Column
) -> DataFrame:
    """Deduplicate by ``doc_id`` and ``keys``, returning those columns and the first row as the struct ``document``.

    Rows are sorted by ``order_by``, with a hash of all columns as a deterministic tie-breaker. Duplicates are dropped
    before the shuffle. If ``doc_id`` is already unique, deduplication is skipped and the ``keys`` columns are omitted.
    """
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    document = struct("*")
    if documents.groupBy(doc_id).count().filter(col("count") > 1).isEmpty():
        return documents.select(doc_id, document.alias("document"))
    sort_key = struct(*order_by, xxhash64(document.cast("string")))
    key_cols = (key.alias(name) for name, key in keys.items())
    keyed_df = documents.select(
        doc_id, *key_cols, sort_key.alias("order"), document.alias("document")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", *keys).orderBy("order")
    )
    return (
        keyed_df.withColumn("place", row_number)
        .filter(col("place") == 1)
        .drop("order", "place")
    )


def select_documents_by_keys(
    documents: DataFrame, keys_df: DataFrame, **keys: Column
) -> DataFrame:
    """Return the first matching document, with all columns, for each ``doc_id`` and ``keys`` row in ``keys_df``."""
    deduplicated_df = first_row_per_document(documents, **keys)
    join_keys = deduplicated_df.drop("document").columns
    return deduplicated_df.join(keys_df.select(*join_keys), join_keys).select(
        "document.*"
    )
