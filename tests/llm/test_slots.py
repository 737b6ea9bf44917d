import random

import pytest

from docketry.llm.mixing import build_fair_schedule
from docketry.llm.slots import assign_slots
from tests.support import assert_rows_equal, make_df, settings


@pytest.mark.parametrize("stretches", [1, 7, 150])
def test_slots_match_sequential_schedule_regardless_of_partition_count(
    spark, stretches
):
    quotas = random.Random(stretches).choices([1, 1, 1, 2, 3, 7, 40, 211], k=60)
    expected = [(*job, slot) for slot, job in enumerate(build_fair_schedule(quotas))]
    schema = "stream bigint, block bigint, release bigint, deadline bigint"
    jobs = make_df(spark, schema, sorted(job[:-1] for job in expected))
    with settings(spark, {"spark.sql.shuffle.partitions": stretches}):
        assert_rows_equal(assign_slots(jobs, ["stream", "block"]), expected)
