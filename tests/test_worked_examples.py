"""Test jobs on small datasets with hand-computed results for nulls, ties and boundaries. All names are fictional."""

from collections import Counter
from datetime import date

from docketry import jobs
from docketry.plans.approvals.productivity import (
    ACCESS_DESK_PATHS,
    ACCESS_DOCUMENT_TYPES,
)
from docketry.plans.filings.staging import ReserveRules
from docketry.sources.schemas import declared_schema
from tests.awkward import generate_edge_case_tables, write_extracts
from tests.support import assert_rows_equal, at, source

REPORTING_ENTITY_DEFAULTS = {
    "act": "1",
    "flagcategory": "",
    "positionstr": "1",
    "status": "",
    "country": "Россия",
    "codcategory": "NA",
}
STATEMENT_DEFAULTS = {
    "type_project": ReserveRules.filing_type,
    "period_date": "2023-12-31",
}
JANUARY = date(2024, 1, 1)


def make_sources(spark, name, columns, *rows, **defaults):
    """Build a sources dict for one extract from rows of values for the space-separated columns."""
    return {
        name: source(
            spark,
            name,
            *(dict(zip(columns.split(), row, strict=True)) for row in rows),
            **defaults
        )
    }


def test_staged_entities(spark):
    exempt_rows = [
        {"status": None},
        {"status": "80"},
        {"forma": "  "},
        {"forma": "Филиал"},
        {"country": "россия"},
    ]
    invalid_id_rows = [{"unid": " "}, {"unid": "e" * 33}]
    valid_rows = [
        {"unid": "e" * 32, "name_jur": None},
        {"unid": "e" * 32, "name_jur": None},
        {"forma": "Филиал "},
    ]
    defaults = {
        "unid": "e",
        "forma": "АО",
        "name_jur": "Луч",
        **REPORTING_ENTITY_DEFAULTS,
    }
    sources = {
        "legal_entity": source(
            spark,
            "legal_entity",
            *exempt_rows,
            *invalid_id_rows,
            *valid_rows,
            **defaults
        )
    }
    expected = [
        ("e" * 32, None, None, "АО", None, None),
        ("e", None, None, "Филиал ", "Луч", "Филиал  Луч"),
    ]
    assert_rows_equal(jobs.stage_reporting_entities(spark, sources), expected)


def test_staged_filings(spark):
    filings = [
        ("last tick", "2023-12-31 23:59:59.999", "1900-01-01", "desk"),
        ("near sentinel", "2023-12-31", "1900-01-01 00:00:00.003", None),
        ("next day", "2024-01-01", None, None),
        ("no party", "2023-12-31", None, None),
    ]
    parties = [
        ("last tick", "A"),
        ("last tick", "A"),
        ("near sentinel", None),
        ("next day", "A"),
    ]
    columns = "unid period_date statconfirmdate initiator_path"
    sources = make_sources(
        spark, "filing", columns, *filings, initiator_fio="Kim", **STATEMENT_DEFAULTS
    )
    sources |= make_sources(
        spark, "filing_party", "parentdocunid jur_person_name", *parties
    )
    assert_rows_equal(
        jobs.stage_reserve_filings(spark, sources).select(
            "statconfirmdate", "initiator_fio", "jur_person_name"
        ),
        [(None, "Kim (desk)", "A"), (at("1900-01-01 00:00:00.003"), None, None)],
    )


def test_staged_finance_heads(spark):
    roles = [
        {"unid": "AB"},
        {"unid": "CD"},
        {"unid": " "},
        {"unid": "EF", "active": "0"},
    ]
    role_assignments = [
        ("Kim", "xABCDx"),
        ("Kim", "CD"),
        ("Lee", "ab; EF"),
        ("Lee", None),
        ("  ", "AB"),
    ]
    positions = [
        {"typeunit": "2", "personfio": name, "matrixunid": role_ids}
        for name, role_ids in role_assignments
    ]
    defaults = {
        "typeunit": "3",
        "active": "1",
        "unitname": ReserveRules.head_role,
        "stfuid": "7",
        "shortpath": "a||b",
    }
    sources = {
        "org_structure": source(spark, "org_structure", *roles, *positions, **defaults)
    }
    assert_rows_equal(
        jobs.stage_finance_heads(spark, sources), [(None, "Kim", "a\\\\b", None)]
    )


def test_equipment_history(spark):
    versions = [
        ("2023-01-01", None, None),
        ("2023-02-01", "lost tie", None),
        ("2023-02-01", None, "  "),
    ]
    versions += [
        ("2023-03-01", None, "x"),
        ("2023-04-01", None, ""),
        (None, "undated", None),
    ]
    sources = make_sources(
        spark,
        "equipment",
        "modified location_unit delete_mark",
        *versions,
        inventory_number="i"
    )
    january = at("2023-01-01")
    march = at("2023-03-01")
    april = at("2023-04-01")
    assert_rows_equal(
        jobs.equipment_state_history(spark, sources).select(
            "valid_from", "valid_to", "deleted", "versions"
        ),
        [(january, march, False, 2), (march, april, True, 1), (april, None, False, 1)],
    )


def test_inventory_at_month_end(spark):
    versions = [
        ("a", "2024-01-31 23:59:59.999", "old site", None),
        ("a", "2024-02-01", "new site", None),
    ]
    versions += [("b", "2024-01-05", "tie", None), ("b", "2024-01-05", "tie", "x")]
    defaults = {
        "enterprise_owner_unit": "Орвенталь",
        "category": "Оборудование АПС/Шлагбаум",
        "last_version": 0,
    }
    sources = make_sources(
        spark,
        "equipment",
        "inventory_number modified location_unit delete_mark",
        *versions,
        **defaults
    )
    assert_rows_equal(
        jobs.equipment_inventory_at_month_end(spark, sources).select(
            "location_unit", "cnt"
        ),
        [("old site", 1)],
    )


def test_repeat_violators(spark):
    entities = [("a", "A"), ("b", "B"), ("c", None)]
    filings = [
        ("21", "2021-12-31", "2022-01-25 23:59:59"),
        ("22", "2022-12-31", "2023-01-26"),
    ]
    filings += [("23", "2023-12-31", "2024-01-02")]
    sources = make_sources(
        spark,
        "legal_entity",
        "unid name_jur",
        *entities,
        forma="АО",
        **REPORTING_ENTITY_DEFAULTS
    )
    sources |= make_sources(
        spark,
        "filing",
        "unid period_date statconfirmdate",
        *filings,
        **STATEMENT_DEFAULTS
    )
    parties = [("21", "АО A"), ("22", "АО A"), ("21", "АО B"), ("23", "АО B")]
    sources |= make_sources(
        spark, "filing_party", "parentdocunid jur_person_name", *parties
    )
    expected = [
        ("a", "АО A", [2020, 2022, 2023], 2, 2),
        ("c", None, [2020, 2021, 2022, 2023], 4, 4),
    ]
    assert_rows_equal(jobs.repeat_violators(spark, sources), expected)


def test_conflicting_copies(spark):
    copies = [
        ("now", "2023-12-31", "2024-01-25 23:59"),
        ("now", "2023-12-31", "2024-01-26"),
    ]
    copies += [("old", "2022-12-31", None), ("old", "2022-12-31", "2023-01-01")]
    copies += [("agreed", "2023-12-31", None), ("agreed", "2023-12-31", "1900-01-01")]
    sources = make_sources(
        spark,
        "filing",
        "unid period_date statconfirmdate",
        *copies,
        **STATEMENT_DEFAULTS
    )
    expected = [
        ("now", 2, 1, 0, 1, at("2024-01-25 23:59"), True),
        ("old", 2, 1, 1, 0, at("2023-01-01"), False),
    ]
    assert_rows_equal(jobs.filing_copy_conflicts(spark, sources), expected)


def test_daily_backlog(spark):
    approvals = [
        ("2022-06-01", "1900-01-01"),
        ("2023-01-02", "2023-01-01"),
        ("2023-01-02 23:59", "2023-01-03"),
    ]
    sources = make_sources(
        spark, "approval", "created statconfirmdate", *approvals, (None, "2023-01-02")
    )
    backlog_df = jobs.approval_daily_backlog(
        spark, sources, as_of=at("2023-01-05 09:00")
    )
    counts = [(0, 0, 1), (2, 1, 2), (0, 1, 1), (0, 0, 1)]
    assert_rows_equal(
        backlog_df,
        [(date(2023, 1, day), None, *row) for day, row in enumerate(counts, 1)],
    )


def test_turnaround(spark):
    confirmation_times = [
        "2024-01-01",
        "2024-01-01 00:00:01.999",
        "2024-01-01 00:00:05",
        "2024-01-01 00:00:10",
        "2023-12-31",
        None,
    ]
    sources = make_sources(
        spark,
        "approval",
        "statconfirmdate",
        *zip(confirmation_times),
        created="2024-01-01"
    )
    assert_rows_equal(
        jobs.approval_turnaround(spark, sources), [(None, JANUARY, 4, 1, 10, 4.0)]
    )


def test_signer_ranking(spark):
    visas = [
        ("a", "p"),
        ("a", "p"),
        ("a", "q"),
        ("b", "p"),
        ("b", "r"),
        ("c", "p"),
        ("c", None),
        (None, "q"),
    ]
    sources = make_sources(
        spark,
        "visa",
        "author_ln_edit mostparentdocunid",
        *visas,
        currentlevel=1,
        created="2024-01-31"
    )
    top_ranked = [(JANUARY, "a", 1, 2, 4 / 3), (JANUARY, "b", 1, 2, 4 / 3)]
    assert_rows_equal(
        jobs.signer_monthly_ranking(spark, sources),
        [*top_ranked, (JANUARY, "c", 3, 1, 1 / 3)],
    )
    assert_rows_equal(jobs.signer_monthly_ranking(spark, sources, places=1), top_ranked)


def test_monthly_indicator(spark):
    events = [
        ("busy", 20),
        ("busy", 20),
        ("busy", 190),
        ("calm", 20),
        ("calm", 190),
        (None, 20),
    ]
    sources = make_sources(
        spark,
        "status_event",
        "parentdocunids statuscode",
        *events,
        server_time_at_create="2024-01-31"
    )
    sources |= make_sources(
        spark, "resource_card", "unid", ["busy"], ["calm"], [None], resourcetypecode="2"
    )
    assert_rows_equal(
        jobs.access_update_monthly_indicator(spark, sources),
        [(JANUARY, "Объектовый доступ", 4, 2, 0.75)],
    )


def test_lost_projects(spark):
    document_type = ACCESS_DOCUMENT_TYPES[0]
    approvals = [
        ("saved", document_type),
        ("saved", document_type),
        ("unlisted", document_type),
        ("shouted", document_type.upper()),
        ("other", "memo"),
    ]
    sources = make_sources(
        spark, "approval", "unid type_project", *approvals, statconfirmdate="2024-01-31"
    )
    sources |= make_sources(spark, "approval_index", "id", [1], [4])
    sources |= make_sources(
        spark, "org_structure", "acl_staffln shortpath", ("kim", ACCESS_DESK_PATHS[0])
    )
    sources |= make_sources(
        spark,
        "visa",
        "mostparentdocunid author_fio",
        *approvals,
        author_ln_edit="kim",
        currentlevel=1
    )
    expected = [("unlisted", True, False, 1), ("shouted", False, True, 1)]
    assert_rows_equal(jobs.productivity_lost_projects(spark, sources), expected)


def test_path_audit(spark):
    rows = [
        ("top", None, "B"),
        ("top", None, "A"),
        ("fits", "top", "B|x"),
        ("skips", "top", "A|x|y"),
    ]
    rows += [("blank", "top", " "), ("orphan", "gone", "A|z")]
    sources = make_sources(
        spark, "org_structure", "unid parentdocunid shortpath", *rows, typeunit="1"
    )
    expected = [
        (4, "other_path", "A|x|y", "A"),
        (5, "no_path", " ", "A"),
        (6, "unknown_parent", "A|z", None),
    ]
    assert_rows_equal(jobs.org_path_audit(spark, sources), expected)


def test_column_profile_matches_python_reference(spark, tmp_path):
    tables = generate_edge_case_tables(seed=4) | {"visa": []}
    expected = []
    sentinel = at("1900-01-01")
    for table, rows in tables.items():
        for field in declared_schema(table):
            value_counts = Counter(row[field.name] for row in rows)
            null_count = value_counts.pop(None, 0)
            string_stats = [None] * 3
            timestamp_stats = [None] * 3
            if field.dataType.simpleString() == "string":
                normalized_counts = Counter(
                    text.rstrip(" ").lower().upper() for text in value_counts.elements()
                )
                string_stats = [
                    normalized_counts[""],
                    max(map(len, value_counts), default=None),
                    len(normalized_counts),
                ]
            if field.dataType.simpleString() == "timestamp_ntz":
                valid_timestamps = value_counts.keys() - {sentinel}
                timestamp_stats = [
                    value_counts[sentinel],
                    min(valid_timestamps, default=None),
                    max(valid_timestamps, default=None),
                ]
            counts = [
                len(rows),
                null_count,
                len(value_counts),
                max(value_counts.values(), default=0),
            ]
            expected.append(
                (table, field.name, *counts, *string_stats, *timestamp_stats)
            )
    assert_rows_equal(
        jobs.source_column_profile(spark, write_extracts(tmp_path, tables)), expected
    )
