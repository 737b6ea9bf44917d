"""Parquet key lookups that use Bloom filters and predicate pushdown to avoid full scans."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from docketry.sources.locations import count_input_files
from docketry.sources.scratch import new_scratch_folder

# Maximum number of keys to push down into a scan. Above this, filtering is left to the downstream join.
MAX_PUSHED_KEYS = 1000


def bloom_filter_options(key: str) -> dict[str, bool]:
    """Return write options that enable an adaptively sized Bloom filter on ``key`` in each row group."""
    return {
        f"parquet.bloom.filter.enabled#{key}": True,
        "parquet.bloom.filter.adaptive.enabled": True,
    }


def materialize_by_key(df: DataFrame, key: str) -> DataFrame:
    """Materialize ``df`` to a scratch table optimized for ``prune_by_keys``."""
    folder = new_scratch_folder(df.sparkSession)
    df.sortWithinPartitions(key).write.options(**bloom_filter_options(key)).parquet(
        folder
    )
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def prune_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Push down a filter on the keys in ``keys_df`` where possible. The result may still include unmatched rows."""
    if not count_input_files(df):
        return df
    key_rows = keys_df.select(key).dropna().distinct().take(MAX_PUSHED_KEYS + 1)
    return (
        df
        if len(key_rows) > MAX_PUSHED_KEYS
        else df.filter(col(key).isin([value for (value,) in key_rows]))
    )
