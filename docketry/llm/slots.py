"""Distributed earliest-deadline-first (EDF) scheduling of unit-length jobs, with no single-task bottleneck.

EDF is equivalent to processing jobs in deadline order and assigning each the first free slot at or after its release
time. The timeline is partitioned into intervals (following Dekel and Sahni, "Binary Trees and Parallel Scheduling
Algorithms", 1983), and jobs are scheduled in three grouped passes:

1. By release interval: defer a job to the next interval if the jobs released in its own leave it no slot there.
2. By deadline interval: assign each job to the first interval with capacity. The capacity left by jobs with earlier
   deadlines is derived from counts.
3. By assigned interval: assign each job its slot.

The interval boundaries affect only how the work is partitioned, never the result.
"""

from collections import Counter
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from docketry.llm.batches import Batches, map_batches, map_groups
from docketry.session import get_shuffle_partitions
from docketry.sources.scratch import materialize

# Limits what is collected to the driver: at most one count per pair of intervals.
MAX_INTERVALS = 512


def _first_free_slots(
    earliest: np.ndarray, capacity: Callable[[int], int] = lambda _: 1
) -> np.ndarray:
    """Assign each job, in order, the first slot at or after its ``earliest`` that still has capacity."""
    next_slot, occupancy, slots = {}, Counter(), []
    for slot in earliest.tolist():
        full_slots = []
        while occupancy[slot] >= capacity(slot):
            full_slots.append(slot)
            slot = next_slot.get(slot, slot + 1)
        next_slot.update(dict.fromkeys(full_slots, slot))
        occupancy[slot] += 1
        slots.append(slot)
    return np.array(slots, np.int64)


def _remaining_capacities(jobs: DataFrame, interval_starts: np.ndarray) -> np.ndarray:
    """For each deadline interval, return every interval's capacity after scheduling the jobs due in earlier ones."""
    arrivals = np.zeros((len(interval_starts), len(interval_starts)), np.int64)
    for deadline_interval, interval, count in (
        jobs.groupBy("due", "stretch").count().collect()
    ):
        arrivals[deadline_interval + 1 :, interval] += count
    capacities = np.full_like(arrivals, np.iinfo(np.int64).max)
    backlog = 0
    for interval, length in enumerate(np.diff(interval_starts)):
        slack = length - backlog - arrivals[:, interval]
        capacities[:, interval], backlog = np.maximum(slack, 0), np.maximum(-slack, 0)
    return capacities


def assign_slots(jobs: DataFrame, tiebreakers: Sequence[str]) -> DataFrame:
    """Add a ``slot`` column to jobs with non-negative integer ``release`` and ``deadline`` columns.

    The ``tiebreakers`` columns must uniquely identify each job.
    """
    jobs = materialize(jobs)
    num_intervals = min(get_shuffle_partitions(jobs.sparkSession), MAX_INTERVALS)
    quantiles = jobs.approxQuantile(
        "release",
        [i / num_intervals for i in range(num_intervals)],
        0.25 / num_intervals,
    )
    interval_starts = np.unique(np.array([0, *quantiles], np.int64))
    sort_keys = [(name, "ascending") for name in ("deadline", *tiebreakers)]
    schema = f"{jobs.schema.toDDL()}, due bigint, stretch bigint"

    def find_intervals(times: np.ndarray) -> np.ndarray:
        return np.searchsorted(interval_starts, times, "right") - 1

    def with_intervals(group: pa.Table, intervals: np.ndarray) -> pa.Table:
        return group.drop_columns("stretch").append_column(
            "stretch", pa.array(intervals)
        )

    def add_interval_columns(batches: Batches) -> Batches:
        for batch in batches:
            batch = batch.append_column(
                "due", pa.array(find_intervals(batch["deadline"].to_numpy()))
            )
            yield batch.append_column(
                "stretch", pa.array(find_intervals(batch["release"].to_numpy()))
            )

    def defer_overflow(group: pa.Table) -> pa.Table:
        group = group.sort_by(sort_keys)
        tentative_intervals = find_intervals(
            _first_free_slots(group["release"].to_numpy())
        )
        return with_intervals(
            group, np.minimum(tentative_intervals, group["stretch"].to_numpy() + 1)
        )

    def assign_intervals(group: pa.Table) -> pa.Table:
        group, capacity = group.sort_by(sort_keys), capacities[group["due"][0].as_py()]
        return with_intervals(
            group, _first_free_slots(group["stretch"].to_numpy(), capacity.item)
        )

    def assign_group_slots(group: pa.Table) -> pa.Table:
        group = group.sort_by(sort_keys)
        earliest = np.maximum(
            group["release"].to_numpy(), interval_starts[group["stretch"].to_numpy()]
        )
        return group.append_column("slot", pa.array(_first_free_slots(earliest)))

    ready_jobs = materialize(
        map_groups(
            map_batches(jobs, add_interval_columns, schema),
            ["stretch"],
            defer_overflow,
            schema,
        )
    )
    capacities = _remaining_capacities(ready_jobs, interval_starts)
    assigned_jobs = map_groups(ready_jobs, ["due"], assign_intervals, schema)
    return materialize(
        map_groups(
            assigned_jobs, ["stretch"], assign_group_slots, f"{schema}, slot bigint"
        ).drop("due", "stretch")
    )
