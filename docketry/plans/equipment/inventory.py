"""Inventory reports and summaries of current parking equipment, classified by category and function."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, pmod

from docketry.defaults import AS_OF
from docketry.functions.links import document_anchor
from docketry.functions.periods import start_of_day, timestamp_ntz_literal, month_start
from docketry.functions.text import first_match, is_blank
from docketry.operators.placeholders import (
    with_placeholder_if_empty,
    with_group_placeholders,
)
from docketry.operators.tabulation import crosstab, subtotals, with_total_row
from docketry.operators.versions import latest_per_key
from docketry.plans.equipment.current import ITEM_KEY, VERSION_ORDER, item_versions
from docketry.rules import TextRules
from docketry.sources.catalog import Sources, read_source
from docketry.sources.sinks import write_and_read_back

OWNER = "enterprise_owner_unit"
OWNER_BUCKETS = 32


@dataclass(frozen=True)
class UnitType:
    """An equipment type, defined by a category and optionally restricted to the given ``functions``."""

    label: str
    column: str
    category: str
    functions: Sequence[str] = ()

    def applies(self, rules: TextRules) -> Column:
        """Return a predicate that matches equipment of this type."""
        in_category = rules.is_any("category", self.category)
        return (
            in_category & rules.is_any("function_unit", *self.functions)
            if self.functions
            else in_category
        )


# Parking equipment types: report label, crosstab column, source category, functions.
_PARKING = "Оборудование АПС/"
_GATE = _PARKING + "Терминал въезда-выезда"
PARKING_UNIT_TYPES = (
    UnitType(
        "Терминал въезда",
        "entry_terminals",
        _GATE,
        ("Контроль въезда", "Въездной парковочный терминал"),
    ),
    UnitType(
        "Терминал выезда",
        "exit_terminals",
        _GATE,
        ("Контроль выезда", "Выездной парковочный терминал"),
    ),
    UnitType("Кассовый терминал", "pay_terminals", _PARKING + "Кассовый автомат"),
    UnitType("Шлагбаум", "barriers", _PARKING + "Шлагбаум"),
    UnitType(
        "Видеокамера СРНЗ",
        "cameras",
        _PARKING + "Видеокамера (распознавание номерных знаков автомобилей)",
    ),
    UnitType("Мультикон", "ticket_units", _PARKING + "Мультикон"),
    UnitType("Банкнотоприемник", "note_acceptors", _PARKING + "Банкнотоприемник"),
    UnitType("Эквайринг", "card_units", _PARKING + "Эквайринг"),
)


@dataclass(frozen=True)
class InventoryRules(TextRules):
    """The owner and unit types to report on. Each row is assigned the first matching type."""

    owner: str = "Орвенталь"
    unit_types: Sequence[UnitType] = PARKING_UNIT_TYPES
    empty_label: str = "Документы не найдены"

    @property
    def placeholder(self) -> dict[str, object]:
        """The placeholder row for an owner with no matching equipment."""
        return {"unit_type": self.empty_label, "cnt": 0}


def _unit_type(rules: InventoryRules) -> Column:
    return first_match(
        (unit_type.applies(rules), unit_type.label) for unit_type in rules.unit_types
    )


def listing_conditions(rules: InventoryRules) -> dict[str, Column]:
    """Return the inventory's filter predicates by name: flagged as current, not deleted and of a configured type."""
    return {
        "last_version": col("last_version") == 1,
        "delete_mark": is_blank("delete_mark"),
        # Redundant with the unit type check, but this predicate can be pushed down to the Parquet scan.
        "category": rules.is_any(
            "category", *sorted({unit_type.category for unit_type in rules.unit_types})
        ),
        "function": isnotnull(_unit_type(rules)),
    }


def inventory_lines(equipment: DataFrame, rules: InventoryRules) -> DataFrame:
    """Return one report row, including the owner, per version that satisfies ``listing_conditions``."""
    return equipment.filter(
        reduce(operator.and_, listing_conditions(rules).values())
    ).select(
        OWNER,
        _unit_type(rules).alias("unit_type"),
        "category",
        document_anchor("unit").alias("link"),
        "status_unit_name",
        "location_unit",
        lit(1).alias("cnt"),
    )


def _owner_lines(
    spark: SparkSession, sources: Sources, rules: InventoryRules
) -> DataFrame:
    owner_equipment = read_source(spark, sources, "equipment").filter(
        rules.is_any(OWNER, rules.owner)
    )
    return inventory_lines(owner_equipment, rules).drop(OWNER)


def equipment_inventory_report(
    spark: SparkSession,
    sources: Sources,
    *,
    output: str | None = None,
    rules: InventoryRules = InventoryRules(),
) -> DataFrame:
    """List one owner's current, non-deleted equipment by unit type; ``cnt`` sums to the number of units."""
    return write_and_read_back(
        with_placeholder_if_empty(
            _owner_lines(spark, sources, rules), rules.placeholder
        ),
        output,
    )


def equipment_inventory_at_month_end(
    spark: SparkSession,
    sources: Sources,
    *,
    output: str | None = None,
    as_of: datetime = AS_OF,
    rules: InventoryRules = InventoryRules(),
) -> DataFrame:
    """Build a point-in-time inventory report for the end of the month before ``as_of``.

    The ``last_version`` flag only reflects the present, so each item's latest version before the cutoff is used instead.
    """
    versions_before_cutoff = read_source(spark, sources, "equipment").filter(
        col("modified") < timestamp_ntz_literal(start_of_day(month_start(as_of)))
    )
    snapshot = latest_per_key(
        item_versions(versions_before_cutoff).drop("last_version"),
        [ITEM_KEY],
        VERSION_ORDER,
    )
    equipment = snapshot.withColumn("last_version", lit(1))
    return equipment_inventory_report(
        spark, {"equipment": equipment}, output=output, rules=rules
    )


def equipment_inventory_subtotals(
    spark: SparkSession,
    sources: Sources,
    *,
    levels: Sequence[str] = ("unit_type", "location_unit", "status_unit_name"),
    rules: InventoryRules = InventoryRules(),
) -> DataFrame:
    """Roll up the inventory report by each prefix of ``levels``, including a grand total at depth 0."""
    return subtotals(
        with_placeholder_if_empty(
            _owner_lines(spark, sources, rules), rules.placeholder
        ),
        levels,
        "cnt",
        "units",
    )


def equipment_inventory_crosstab(
    spark: SparkSession, sources: Sources, *, rules: InventoryRules = InventoryRules()
) -> DataFrame:
    """Pivot unit counts by location and type, with a total per location and a grand total row."""
    pivot_cols = {unit_type.label: unit_type.column for unit_type in rules.unit_types}
    location_counts = crosstab(
        _owner_lines(spark, sources, rules),
        "location_unit",
        "unit_type",
        pivot_cols,
        "cnt",
        "units",
    )
    return with_total_row(location_counts, "location_unit")


def _owner_bucket(owner: Column) -> Column:
    return pmod(F.hash(owner), lit(OWNER_BUCKETS))


def equipment_inventory_all_owners(
    spark: SparkSession,
    sources: Sources,
    *,
    output: str | None = None,
    rules: InventoryRules = InventoryRules(),
) -> DataFrame:
    """Build every owner's inventory report in one run, with a placeholder row for owners with no matching equipment.

    The table is partitioned by owner hash and sorted by owner to support ``read_owner_inventory``. Partitioning
    directly by owner would create many small files and could not handle empty or very long names.
    """
    equipment = read_source(spark, sources, "equipment").filter(isnotnull(OWNER))
    report_rows = inventory_lines(equipment, rules)
    reports = with_group_placeholders(
        report_rows, equipment.select(OWNER).distinct(), rules.placeholder
    )
    bucketed = reports.withColumn("owner_bucket", _owner_bucket(col(OWNER)))
    # Adding link to the sort key lets a large owner's rows be split across multiple tasks.
    inventory = write_and_read_back(
        bucketed.orderBy("owner_bucket", OWNER, "link"),
        output,
        partition_by=["owner_bucket"],
    )
    return inventory.drop("owner_bucket")


def read_owner_inventory(inventory: DataFrame, owner: str) -> DataFrame:
    """Read one owner's report from the all-owners table, using partition pruning to scan only that owner's bucket."""
    owner_filter = (col("owner_bucket") == _owner_bucket(lit(owner))) & (
        col(OWNER) == owner
    )
    return inventory.filter(owner_filter).drop("owner_bucket", OWNER)
