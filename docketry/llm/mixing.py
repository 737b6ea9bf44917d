"""Weighted source interleaving in which every prefix of the mix is less than one block from the target weights.

Uses proportionate-fair scheduling (Baruah et al., Algorithmica 1996). Block j of a source with weight w is released
at slot floor(j / w) and due before slot ceil((j + 1) / w). Each slot takes the released block with the earliest
deadline. Weights and blocks are both DataFrames, so each source has its own target and error bound regardless of the
number of sources.
"""

import heapq
import math
from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    rint,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from docketry.llm.documents import first_row_per_document
from docketry.llm.slots import assign_slots
from docketry.llm.totals import running_total
from docketry.operators.numbering import number_rows
from docketry.operators.skew import spread_join
from docketry.session import get_shuffle_partitions
from docketry.sources.scratch import materialize

# Weights are scaled to integers: the largest is roughly this value, and every positive weight is at least 1.
# Percentages, thirds, sevenths and ninths stay exact.
WEIGHT_SCALE = 50_400 << 32
# Each source's blocks are generated in runs of this length to distribute large sources across tasks.
BLOCKS_PER_RUN = 256

# Weights by source, as a mapping or a DataFrame of ``source`` and ``weight``. The None (or null) entry covers all
# unlisted sources together, including the null source.
Weights = Mapping[str | None, float] | DataFrame


def _document_sizes(documents: DataFrame, size: Column | None) -> DataFrame:
    doc_size = greatest(lit(1) if size is None else size, lit(1)).cast("bigint")
    rows = documents.select(
        "doc_id", col("source").cast("string"), doc_size.alias("size")
    ).filter(isnotnull("doc_id"))
    return rows.groupBy("doc_id").agg(
        F.min("source").alias("source"), F.max("size").alias("size")
    )


def tempered_weight_table(
    documents: DataFrame,
    temperature: float = 2.0,
    *,
    max_boost: float = 2.0,
    size: Column | None = None,
) -> DataFrame:
    """Return each ``source`` with its ``share`` and a ``weight`` proportional to share ** (1 / ``temperature``).

    Temperatures above 1 flatten the source distribution. Each weight is capped at ``max_boost`` times the source's
    share, so that a small source cannot run out and end the mix early.
    """
    if temperature <= 0 or max_boost < 1:
        raise ValueError("temperature must be positive, and max_boost at least 1")
    sources = materialize(
        _document_sizes(documents, size)
        .groupBy("source")
        .agg(F.sum("size").alias("size"))
    )
    # Safe to collect: there are fewer than sqrt(2 * total size) distinct integer sizes.
    counts = dict(sorted(sources.groupBy("size").count().collect()))
    total_size = sum(source_size * count for source_size, count in counts.items()) or 1
    exponent = 1 / temperature

    # The most upsampled sources reach the cap first, and their excess weight is redistributed to the others.
    source_sizes = sorted(counts, key=lambda source_size: source_size ** (1 - exponent))
    raw_weight_sums = list(
        accumulate(
            counts[source_size] * source_size**exponent
            for source_size in reversed(source_sizes)
        )
    )
    remaining_weight, scale = 1.0, 0.0
    for source_size in source_sizes:
        scale = remaining_weight / raw_weight_sums.pop()
        weight_cap = max_boost * source_size / total_size
        if scale * source_size**exponent <= weight_cap:
            break
        remaining_weight -= counts[source_size] * weight_cap
    share = col("size") / total_size
    weight = least(scale * F.pow("size", exponent), max_boost * share)
    return sources.select("source", share.alias("share"), weight.alias("weight"))


def tempered_weights(
    documents: DataFrame, temperature: float = 2.0, *, min_share: float = 0.0, **options
) -> dict[str | None, float]:
    """Collect ``tempered_weight_table`` into a dict for inspection or manual adjustment.

    To keep the dict small, sources below ``min_share`` are summed with the null source under the None key.
    """
    table = tempered_weight_table(documents, temperature, **options)
    return dict(
        table.groupBy(when(col("share") >= min_share, col("source")))
        .agg(F.sum("weight"))
        .collect()
    )


def _stream_quotas(spark: SparkSession, weights: Weights) -> DataFrame:
    """Return each ``source`` with its weight as an integer ``quota`` and a ``stream`` id for breaking ties.

    Stream ids are ordered by source name, with null last.
    """
    if not isinstance(weights, DataFrame):
        values = pa.array([float(weight) for weight in weights.values()], pa.float64())
        weights = spark.createDataFrame(
            pa.table({"source": pa.array(list(weights), pa.string()), "weight": values})
        )
    weight = col("weight").cast("double")
    weights_with_default = weights.select(col("source").cast("string"), weight).union(
        spark.sql("SELECT STRING(NULL), 0D")
    )
    weight_or_inf = when(weight >= 0, weight).otherwise(math.inf)
    source_weights = weights_with_default.groupBy("source").agg(
        F.sum(weight_or_inf).alias("weight")
    )
    streams = number_rows(source_weights, [asc_nulls_last("source")], "stream")
    if not math.isfinite(max_weight := streams.agg(F.max("weight")).first()[0]):
        raise ValueError("weights must be finite and not negative")
    # Dividing by a power of two keeps the ratios of integer weights exact.
    scaled_weight = rint(
        weight / 2.0 ** (math.frexp(max_weight)[1] - 1) * WEIGHT_SCALE
    ).cast("bigint")
    quota = when(weight > 0, greatest(scaled_weight, lit(1))).otherwise(0)
    return streams.select("source", "stream", quota.alias("quota"))


def build_fair_schedule(quotas: Sequence[int]) -> list[tuple[int, int, int, int]]:
    """Return ``(stream, block, release, deadline)`` for each slot in one scheduling period."""
    period = sum(quotas)
    pending_heap = [(0, stream, 0) for stream, quota in enumerate(quotas) if quota]
    ready_heap, slots = [], []
    for slot in range(period):
        while pending_heap and pending_heap[0][0] <= slot:
            release, stream, block = heapq.heappop(pending_heap)
            heapq.heappush(
                ready_heap,
                (-(-(block + 1) * period // quotas[stream]), stream, block, release),
            )
        deadline, stream, block, release = heapq.heappop(ready_heap)
        heapq.heappush(
            pending_heap, ((block + 1) * period // quotas[stream], stream, block + 1)
        )
        slots.append((stream, block, release, deadline))
    return slots


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _block_windows(streams: DataFrame, total_quota: Decimal) -> DataFrame:
    """Compute the ``release`` and ``deadline`` of each stream's available blocks (``supply``).

    One extra block per stream, flagged as ``lacking``, marks where the stream is exhausted.
    """
    block = col("block")
    quota = col("quota")
    num_blocks = col("supply")
    runs = streams.filter(quota > 0).withColumn(
        "run", explode(sequence(lit(0), num_blocks, lit(BLOCKS_PER_RUN)))
    )
    runs = runs.repartition(
        get_shuffle_partitions(streams.sparkSession), "stream", "run"
    )
    blocks = runs.withColumn(
        "block",
        explode(sequence("run", least(col("run") + BLOCKS_PER_RUN - 1, num_blocks))),
    )
    return blocks.select(
        "stream",
        "block",
        _integer_divide(block * lit(total_quota), quota).alias("release"),
        _integer_divide((block + 1) * lit(total_quota) + quota - 1, quota).alias(
            "deadline"
        ),
        (block == num_blocks).alias("lacking"),
    )


def mixing_schedule(
    documents: DataFrame,
    weights: Weights,
    block_size: int = 8,
    *,
    size: Column | None = None,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return each document's ``source``, ``weight``, ``epoch``, ``block``, ``release``, ``deadline``, ``slot``,
    ``position`` and ``selected`` flag.

    Each source is shuffled and split into blocks of ``block_size`` documents, or ``block_size`` units of ``size``
    (e.g. tokens). A document belongs to the block in which it starts, and sizes that are null or below 1 count as 1.
    ``position`` is the sort key of the mix, and ``weight`` is the source's weight after rounding. The mix ends at the
    first slot whose source has completed ``epochs`` passes over its documents. Later documents are not selected, nor
    are those from zero-weight sources, whose schedule columns are null. Each document has one row, plus one for each
    selected repeat. After the mix ends, exhausted sources get no more slots and the other blocks keep their windows.

    Deadline ties are broken by source name. Rows with a null id are dropped. Rows with the same id count as one
    document, assigned to the source that sorts first.
    """
    if block_size < 1 or epochs < 1:
        raise ValueError("block_size and epochs must be positive")
    streams = _stream_quotas(documents.sparkSession, weights)
    default_stream, total_quota = streams.agg(
        F.max("stream"), F.sum(col("quota").cast("decimal(38)"))
    ).first()

    sources = documents.select(col("source").cast("string"))
    rows = spread_join(
        _document_sizes(documents, size),
        streams.drop("quota"),
        ["source"],
        "left",
        probe=sources,
    )
    rows = rows.fillna({"stream": default_stream})
    rows = running_total(
        rows, ["stream", xxhash64(lit(seed), "doc_id"), "doc_id"], "size", "before"
    )
    stream_stats = rows.groupBy("stream").agg(
        F.min("before").alias("start"), F.sum("size").alias("total")
    )
    num_blocks = _integer_divide(
        coalesce("total", lit(0)) * epochs + block_size - 1, block_size
    )
    streams = materialize(
        streams.drop("source")
        .join(stream_stats, "stream", "left")
        .withColumn("supply", num_blocks)
    )
    max_position = try_divide(
        (col("supply") + 1) * float(total_quota * block_size), col("quota")
    )
    if not streams.filter(max_position >= 2.0**62).isEmpty():
        raise ValueError(
            "a weight is too small for its source's positions to fit in 64 bits"
        )

    block_slots = assign_slots(
        _block_windows(streams, total_quota), ["stream", "block"]
    )
    end_slot = block_slots.filter("lacking").agg(F.min("slot")).first()[0] or 0

    offset = col("before") - col("start") + col("epoch") * col("total")
    rows = spread_join(rows, streams, ["stream"], probe=rows)
    rows = rows.withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
    scheduled = rows.withColumn("block", _integer_divide(offset, block_size)).join(
        block_slots, ["stream", "block"], "left"
    )
    is_selected = coalesce(col("slot") < end_slot, lit(False))
    return scheduled.filter(is_selected | (col("epoch") == 0)).select(
        "doc_id",
        "source",
        (col("quota") / float(total_quota or 1)).alias("weight"),
        *("epoch", "block", "release", "deadline", "slot"),
        (col("slot") * block_size + offset % block_size).alias("position"),
        is_selected.alias("selected"),
    )


def mix_sources(
    documents: DataFrame, weights: Weights, block_size: int = 8, **options
) -> DataFrame:
    """Return the documents selected by ``mixing_schedule``, with all input columns, sorted by position in the mix."""
    selected = (
        mixing_schedule(documents, weights, block_size, **options)
        .filter("selected")
        .select("doc_id", "position")
    )
    deduplicated = first_row_per_document(
        documents, isnull("source"), col("source").cast("string")
    )
    return (
        deduplicated.join(selected, "doc_id").orderBy("position").select("document.*")
    )
