"""Signer workload: totals, rankings, approximate distinct counts and audit sampling."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    xxhash64,
)

from docketry.operators.count_once import flag_first_occurrences
from docketry.operators.skew import spread_join
from docketry.plans.approvals.visas import (
    PROJECT,
    SIGNER,
    with_report_month,
    filter_first_level,
)
from docketry.sources.catalog import Sources, read_source
from docketry.sources.scratch import materialize
from docketry.sources.sinks import write_and_read_back

# HyperLogLog sketches use 2 ** 13 registers, giving a standard error of about 1.2% in at most 8 KB.
SKETCH_BITS = 13


def visa_count_once_totals(spark: SparkSession, sources: Sources) -> DataFrame:
    """Flag the first signature per project and per person, crediting each project to its first signer.

    The flags sum to the distinct project and person counts. Signatures with a null timestamp sort last.
    """
    visas = read_source(spark, sources, "visa").select(
        "id", PROJECT, "author_fio", "created"
    )
    order_cols = [isnull("created"), "created"]
    flagged = flag_first_occurrences(
        visas.distinct(),
        item=PROJECT,
        owner="author_fio",
        row_id="id",
        order=order_cols,
        probe=visas,
    )
    return flagged.drop("created").withColumnsRenamed(
        {
            "item_flag": "project_flag",
            "owner_flag": "person_flag",
            "owner_items": "person_projects",
            "total_items": "total_projects",
        }
    )


def signer_monthly_ranking(
    spark: SparkSession, sources: Sources, *, places: int = 10
) -> DataFrame:
    """Rank each month's signers by distinct first-level projects, keeping the top ``places`` including ties.

    ``shared_credit`` splits the credit for each project equally among its signers.
    """
    visas = with_report_month(
        filter_first_level(read_source(spark, sources, "visa"))
    ).filter(isnotnull(PROJECT))
    signer_projects = visas.select("report_month", PROJECT, SIGNER).distinct()
    shared_projects = (
        signer_projects.groupBy("report_month", PROJECT)
        .count()
        .filter(col("count") > 1)
    )
    credit = 1 / coalesce("count", lit(1))
    signer_totals = materialize(
        spread_join(
            signer_projects,
            shared_projects,
            ["report_month", PROJECT],
            "left",
            probe=visas,
        )
        .groupBy("report_month", SIGNER)
        .agg(count("*").alias("projects"), F.sum(credit).alias("shared_credit"))
    )
    # Compute ranks from a histogram of scores. N signatures yield at most √(2N) distinct scores.
    higher_scores_window = (
        Window.partitionBy("report_month")
        .orderBy(desc("projects"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = coalesce(F.sum("count").over(higher_scores_window), lit(0)) + 1
    score_ranks = (
        signer_totals.groupBy("report_month", "projects")
        .count()
        .withColumn("place", rank)
    )
    # The broadcast side has at most ``places`` rows per calendar month.
    top_signers = signer_totals.join(
        broadcast(score_ranks.filter(col("place") <= places)),
        ["report_month", "projects"],
    )
    return top_signers.select(
        "report_month", SIGNER, col("place").cast("int"), "projects", "shared_credit"
    )


def project_sketches(visas: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of signed projects for each signer and month."""
    # Hash the project id first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64(PROJECT), SKETCH_BITS)
    return (
        with_report_month(visas)
        .filter(isnotnull(PROJECT))
        .groupBy(SIGNER, "report_month")
        .agg(sketch.alias("sketch"))
    )


def estimate_projects(sketches: DataFrame) -> DataFrame:
    """Estimate distinct projects per signer and month from one or more runs' sketches. Subtotals have null keys."""
    return sketches.cube(SIGNER, "report_month").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("projects")
    )


def approx_signed_projects(
    spark: SparkSession, sources: Sources, *, output: str | None = None
) -> DataFrame:
    """Write project sketches and use them to estimate distinct projects per signer and month, with all subtotals."""
    return estimate_projects(
        write_and_read_back(
            project_sketches(read_source(spark, sources, "visa")), output
        )
    )


def visa_audit_sample(
    spark: SparkSession, sources: Sources, *, size: int = 5, seed: int = 0
) -> DataFrame:
    """Take a stratified random sample of up to ``size`` first-level visas per signer and month for manual audit.

    Visas are ordered by a seeded hash of their id, so the sample is deterministic for a given seed.
    """
    group_cols = [SIGNER, "report_month"]
    visas = (
        with_report_month(filter_first_level(read_source(spark, sources, "visa")))
        .select(*group_cols, "id")
        .distinct()
    )
    # Spark also applies the row_number limit before the shuffle, so large groups are pruned on the map side.
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(xxhash64(lit(seed), "id"), "id")
    )
    sampled = visas.withColumn("draw_no", row_number).filter(col("draw_no") <= size)
    population_sizes = visas.groupBy(*group_cols).agg(count("*").alias("population"))
    return sampled.join(population_sizes, group_cols).select(
        *group_cols, "draw_no", col("id").alias("visa_id"), "population"
    )
