"""Test collated reports against exact-match reports run on normalized extracts.

The collation ignores case and trailing spaces. All names are fictional.
"""

import random
from collections import Counter

import pytest

from docketry import jobs
from docketry.plain_sql import plain_sql
from docketry.plans.approvals.productivity import (
    ACCESS_DESK_PATHS,
    ACCESS_DOCUMENT_TYPES,
)
from docketry.plans.equipment.inventory import PARKING_UNIT_TYPES, InventoryRules
from docketry.plans.filings.staging import ReserveRules
from tests.awkward import generate_edge_case_tables, write_extracts
from tests.support import assert_rows_equal, connect_duckdb, source

RULES = ReserveRules()
REPORTING_ENTITY_DEFAULTS = {
    "act": "1",
    "flagcategory": "",
    "positionstr": "1",
    "status": "",
    "country": "Россия",
    "codcategory": "NA",
}
STATEMENT_DEFAULTS = {
    "type_project": RULES.filing_type,
    "period_date": "2023-12-31",
    "statconfirmdate": "2024-01-10",
}
SUBJECTS_AND_HEADLINES = {
    "access_update_report": ("user_name_creator_fio", "sum(cnt)"),
    "equipment_inventory_report": ("location_unit", "sum(cnt)"),
    "reserve_deadline_report": ("predpr", "max(qty_vio)"),
    "specialist_productivity_report": ("fio", "sum(cnt)"),
}


def normalize_text(text):
    return text and text.rstrip(" ").lower().upper()


def respell_tables(tables, transform):
    def transform_row(row):
        return {
            name: transform(name, value) if isinstance(value, str) else value
            for name, value in row.items()
        }

    return {name: [transform_row(row) for row in rows] for name, rows in tables.items()}


def query_report_metrics(data_dir, report):
    subject_column, metric_expr = SUBJECTS_AND_HEADLINES[report]
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(plain_sql(report))
        row_counts = Counter(
            normalize_text(name)
            for (name,) in relation.select(subject_column).fetchall()
        )
        return row_counts, relation.aggregate(metric_expr).fetchall()[0][0]


def test_collated_metrics_match_exact_metrics_on_normalized_extracts(
    spark, tmp_path_factory, full_probe
):
    constants = [
        *ACCESS_DESK_PATHS,
        *ACCESS_DOCUMENT_TYPES,
        *RULES.countries,
        *RULES.exempt_forms,
    ]
    constants += [RULES.filing_type, RULES.head_role, InventoryRules.owner]
    constants += [
        text
        for unit_type in PARKING_UNIT_TYPES
        for text in (unit_type.category, *unit_type.functions)
    ]
    canonical_values = {normalize_text(text): text for text in constants}
    rng = random.Random(0)
    tables = generate_edge_case_tables(seed=3)

    def randomize_case_and_padding(column, text):
        padding = (
            " " * rng.choice([0, 0, 2])
            if column in ("unid", "parentdocunid", "jur_person_name")
            else ""
        )
        return (
            rng.choice([text, text, text, text, text.lower(), text.upper()]) + padding
        )

    def canonicalize(column, text):
        # Concatenated values are normalized as a whole: an unnamed entity is its legal form followed by a space.
        if column == "jur_person_name" and normalize_text(text) in ("ООО", "АО"):
            return normalize_text(text) + " "
        is_concat_input = column in (
            "server_name",
            "dbreplicaid",
            "initiator_fio",
            "initiator_path",
        )
        return (
            text.upper()
            if is_concat_input
            else canonical_values.get(normalize_text(text), normalize_text(text))
        )

    noisy_dir, normalized_dir = (
        write_extracts(
            tmp_path_factory.mktemp("spelled"), respell_tables(tables, transform)
        )
        for transform in (randomize_case_and_padding, canonicalize)
    )
    expected = []
    for report in SUBJECTS_AND_HEADLINES:
        (exact_counts, exact_metric), (collated_counts, collated_metric) = (
            query_report_metrics(noisy_dir, report),
            query_report_metrics(normalized_dir, report),
        )
        assert exact_counts != collated_counts
        expected += [
            (
                report,
                s,
                exact_counts[s],
                collated_counts[s],
                exact_metric,
                collated_metric,
            )
            for s in exact_counts | collated_counts
        ]
    output_dir = tmp_path_factory.mktemp("reconciled")
    assert_rows_equal(
        jobs.report_collation_reconciliation(spark, noisy_dir, output=str(output_dir)),
        expected,
    )
    assert {path.name for path in output_dir.iterdir()} == {
        *SUBJECTS_AND_HEADLINES,
        "reconciliation",
    }


def test_collated_deadline_report_keeps_min_variant_and_sorts_by_normalized_value(
    spark,
):
    entities = [
        ("e1", "b", "North"),
        ("E1" + " " * 40, "B ", "north"),
        ("e2", "a", "NORTH "),
        ("e3", "ё", "South"),
    ]
    unit_heads = [("adams", "x"), ("Brown", "x"), ("BROWN ", "X")]
    position = {
        "typeunit": "2 ",
        "stfuid": "1",
        "matrixunid": "..ab..",
        "unitpredpr": "nOrth",
    }
    sources = {
        "legal_entity": source(
            spark,
            "legal_entity",
            *(
                {"unid": unid, "name_jur": name, "predpr": predpr}
                for unid, name, predpr in entities
            ),
            **{**REPORTING_ENTITY_DEFAULTS, "country": "РОССИЯ ", "forma": "АО"},
        ),
        "filing": source(
            spark, "filing", {"unid": "f"}, {"unid": "F "}, **STATEMENT_DEFAULTS
        ),
        "filing_party": source(
            spark,
            "filing_party",
            *({"jur_person_name": name} for name in ("ао b", "АО b ", "АО е")),
            parentdocunid="F",
        ),
        "org_structure": source(
            spark,
            "org_structure",
            {"typeunit": "3", "unid": "AB ", "unitname": RULES.head_role.upper()},
            *(
                {"personfio": name, "shortpath": path, **position}
                for name, path in unit_heads
            ),
            active="1 ",
        ),
    }
    report = jobs.reserve_deadline_report_collated(spark, sources)
    assert_rows_equal(
        report.select(
            "row_no", "predpr", "jur_person_name", "responsible", "qty_vio", "qty_nrm"
        ),
        [
            (1, "NORTH ", "Нет данных", "adams (x),\nBROWN  (X)", 2, 1),
            (2, "north", "АО b ", None, 2, 1),
            (3, "South", "Нет данных", None, 2, 1),
        ],
    )


@pytest.mark.parametrize("name", ["İZMİR", "STRAẞE"])
def test_unicode_name_matches_its_lowercase_form(spark, name):
    sources = {
        "legal_entity": source(
            spark,
            "legal_entity",
            {"unid": "e", "forma": "АО", "name_jur": name},
            **REPORTING_ENTITY_DEFAULTS,
        ),
        "filing": source(spark, "filing", {"unid": "f"}, **STATEMENT_DEFAULTS),
        "filing_party": source(
            spark,
            "filing_party",
            {"parentdocunid": "f", "jur_person_name": f"ао {name.lower()}"},
        ),
    }
    assert_rows_equal(
        jobs.entity_party_collated_match(spark, sources), [("e", f"АО {name}", 0, 1)]
    )
