"""Tests for the four reports, using small synthetic datasets and hand-computed results. All names are fictional."""

import logging
from dataclasses import replace
from datetime import date

import pytest

from docketry import jobs
from docketry.functions.periods import Period
from docketry.plans.access.report import AccessRules
from docketry.plans.approvals.productivity import ProductivityRules
from docketry.plans.equipment.inventory import InventoryRules, UnitType
from docketry.plans.filings.staging import ReserveRules
from docketry.sources.catalog import read_source
from docketry.sources.schemas import SCHEMAS
from tests.support import assert_rows_equal, at, make_df, collect_row_counts, source

LINK_FIELDS = {"server_name": "s", "dbreplicaid": "R", "universalid": "U"}


def link(caption: str) -> str:
    return f'<A HRef="Notes://s/R/0/U">{caption}</A>'


@pytest.fixture
def access_sources(spark):
    type_codes = {"twice": "1", "once": "2", "remote": "3", "untyped": None}
    cards = (
        {"unid": unid, "resourcetypecode": code, "resourcename": unid}
        for unid, code in type_codes.items()
    )
    events = [
        ("twice", 20, "2024-01-01", "on the first tick"),
        ("twice", 20, "2024-02-01 23:59:59.997", "on the last tick"),
        ("twice", 190, "2024-01-10", "admitted"),
        ("once", 20, "2023-12-31 23:59:59.997", "too early"),
        ("once", 20, "2024-01-10", "alone"),
        ("once", 20, "2024-02-02", "too late"),
        ("once", 190, "2024-01-10", "not admitted"),
        ("remote", 20, "2024-01-10", "remote"),
        ("remote", 20, "2024-01-11", "remote"),
        ("remote", 190, "2024-01-10", "not tracked"),
        ("untyped", 20, "2024-01-10", "untyped"),
    ]
    columns = (
        "parentdocunids",
        "statuscode",
        "server_time_at_create",
        "user_name_creator_fio",
    )
    return {
        "resource_card": source(spark, "resource_card", *cards, **LINK_FIELDS),
        "status_event": source(
            spark, "status_event", *(dict(zip(columns, event)) for event in events)
        ),
    }


def test_type_filter_applies_only_to_decisions_unless_strict(spark, access_sources):
    columns = ["resource_type", "link", "user_name_creator_fio"]
    editors = ("on the first tick", "on the last tick", "admitted")
    tracked_rows = [
        ("Информационный доступ", link("twice"), editor) for editor in editors
    ]
    tracked_rows += [("Объектовый доступ", link("once"), "alone")]
    untracked_rows = [(" Удаленный доступ", link("remote"), "remote")] * 2
    untracked_rows += [("Вкладка тип ресурса отсутсвует", link("untyped"), "untyped")]
    assert_rows_equal(
        jobs.access_update_report(spark, access_sources).select(*columns),
        tracked_rows + untracked_rows,
    )
    assert_rows_equal(
        jobs.access_update_report_strict(spark, access_sources).select(*columns),
        tracked_rows,
    )


def test_access_period_codes_and_labels_are_configurable(spark, access_sources):
    rules = AccessRules(
        activated=190,
        put_in_force=20,
        type_labels={"2": "B"},
        unknown_type_label="?",
        empty_label="-",
    )
    one_day = Period.of_days(date(2024, 1, 10), date(2024, 1, 10))
    report_df = jobs.access_update_report(
        spark, access_sources, period=one_day, rules=rules
    )
    assert_rows_equal(
        report_df.select("resource_type", "cnt"), [("B", 1), ("?", 1), ("?", 1)]
    )
    empty_period_df = jobs.access_update_report(
        spark, access_sources, as_of=at("2031-01-05"), rules=rules
    )
    assert_rows_equal(empty_period_df, [("-", None, None, None, 0)])


def test_inventory_lists_current_undeleted_equipment_of_configured_types(spark):
    defaults = {
        "enterprise_owner_unit": "Owner",
        "last_version": 1,
        "category": "gate",
        "function_unit": "in",
        **LINK_FIELDS,
    }
    equipment_df = source(
        spark,
        "equipment",
        {"unit": "never marked"},
        {"unit": "marked with spaces", "delete_mark": "  "},
        {"unit": "any function", "category": "till", "function_unit": None},
        {"unit": "deleted", "delete_mark": "1"},
        {"unit": "old version", "last_version": 0},
        {"unit": "unlisted function", "function_unit": "out"},
        {"unit": "other owner", "enterprise_owner_unit": "owner"},
        **defaults,
    )
    rules = InventoryRules(
        "Owner",
        [
            UnitType("Entry", "entries", "gate", ["in"]),
            UnitType("Till", "tills", "till"),
        ],
    )
    report_df = jobs.equipment_inventory_report(
        spark, {"equipment": equipment_df}, rules=rules
    )
    expected = [
        ("Entry", link("never marked")),
        ("Entry", link("marked with spaces")),
        ("Till", link("any function")),
    ]
    assert_rows_equal(report_df.select("unit_type", "link"), expected)
    crosstab_df = jobs.equipment_inventory_crosstab(
        spark, {"equipment": equipment_df}, rules=rules
    )
    assert crosstab_df.columns == [
        "is_total",
        "location_unit",
        "entries",
        "tills",
        "units",
    ]
    assert_rows_equal(crosstab_df, [(False, None, 2, 1, 3), (True, None, 2, 1, 3)])


RESERVE_RULES = ReserveRules(
    filing_type="reserve", head_role="head", no_data_label="n/a"
)


@pytest.fixture
def filing_sources(spark):
    entity_defaults = dict(
        act="1",
        flagcategory="",
        positionstr="1",
        status="",
        country="Россия",
        codcategory="NA",
    )
    entities = [
        {"unid": f"e{name}", "name_jur": name} for name in ("A", "B", "C", "D", None)
    ]
    entities += [{"unid": "e" * 33, "name_jur": "Too long"}]
    filings = [
        {
            "unid": "timely",
            "statconfirmdate": "2022-01-25 23:59:59",
            "registration_number": "N1",
        },
        {"unid": "late", "statconfirmdate": "2022-01-26", "initiator_path": None},
        {"unid": "open", "statconfirmdate": "1900-01-01", "initiator_ln_edit": " "},
        {"unid": "mistyped", "statconfirmdate": "2022-01-20"},
    ]
    filing_defaults = {
        "type_project": "reserve",
        "period_date": "2021-12-31 18:00",
        "initiator_ln_edit": "author",
        **LINK_FIELDS,
    }
    parties = [
        ("timely", "ООО A"),
        ("timely", "ООО A"),
        ("late", "ООО B"),
        ("open", "ООО B"),
        ("mistyped", "ооо c "),
    ]
    position_defaults = {
        "typeunit": "2",
        "stfuid": "T",
        "unitpredpr": "P",
        "matrixunid": "xxROLE1yy",
    }
    org_units = [
        {"typeunit": "3", "unid": "ROLE1", "unitname": "head"},
        {"typeunit": "3", "unid": "", "unitname": "head"},
        {**position_defaults, "personfio": "Zed", "shortpath": "P|F&A"},
        {**position_defaults, "personfio": "Amy", "shortpath": "P"},
        {**position_defaults, "personfio": "No path"},
        {
            **position_defaults,
            "personfio": "Other role",
            "shortpath": "P",
            "matrixunid": "role1",
        },
    ]
    return {
        "legal_entity": source(
            spark,
            "legal_entity",
            *entities,
            forma="ООО",
            predpr="P",
            **entity_defaults,
            **LINK_FIELDS,
        ),
        "filing": source(
            spark,
            "filing",
            *filings,
            initiator_fio="Author",
            initiator_path="Desk",
            **filing_defaults,
        ),
        "filing_party": make_df(spark, SCHEMAS["filing_party"], parties),
        "org_structure": source(spark, "org_structure", *org_units, active="1"),
    }


def test_deadline_report_classifies_rows_and_lists_responsible_people(
    spark, filing_sources, tmp_path, caplog
):
    as_of = at("2022-03-01 08:30")
    with caplog.at_level(logging.WARNING):
        report_df = jobs.reserve_deadline_report(
            spark,
            filing_sources,
            as_of=as_of,
            rules=RESERVE_RULES,
            staging=str(tmp_path),
        )
    expected_heads = "Amy (P),\nZed (P\\F&amp;A)"
    columns = "row_no name_jur responsible registration_number statconfirmdate violation_type severity".split()
    assert_rows_equal(
        report_df.select(*columns),
        [
            (1, None, expected_heads, "n/a", "n/a", 1, "3"),
            (2, link("ООО A"), "Author (Desk)", link("N1"), "25.01.2022", 0, None),
            (3, link("ООО B"), None, "n/a", "26.01.2022", 3, "1"),
            (4, link("ООО B"), "Author (Desk)", "n/a", "n/a", 2, "1"),
            (5, link("ООО C"), expected_heads, "n/a", "n/a", 1, "3"),
            (6, link("ООО D"), expected_heads, "n/a", "n/a", 1, "3"),
        ],
    )
    header_df = report_df.select(
        "qty_vio",
        "qty_nrm",
        "cur_day",
        "vio_day",
        "nrm_prd",
        "period_date",
        "norm_date",
    ).distinct()
    assert_rows_equal(
        header_df,
        [
            (
                5,
                1,
                as_of,
                date(2022, 1, 26),
                "01.01.2021 - 31.12.2021",
                "31.12.2021",
                "25.01.2022",
            )
        ],
    )

    rejected_df = spark.read.parquet(f"{tmp_path}/reporting_entities_rejected")
    assert_rows_equal(
        rejected_df.select("unid", "broken_rules"), [("e" * 33, ["long_unid"])]
    )
    assert "reporting_entities: 1 rows were quarantined" in caplog.text


def test_collated_names_match_filings_case_insensitively(spark, filing_sources):
    rules = replace(RESERVE_RULES, collate_names=True)
    report_df = jobs.reserve_deadline_report(
        spark, filing_sources, as_of=at("2022-03-01"), rules=rules
    )
    assert_rows_equal(
        report_df.filter("row_no = 5").select(
            "jur_person_name", "violation_type", "qty_nrm"
        ),
        [("ооо c ", 0, 2)],
    )


def test_violations_without_recipients_are_written_separately(
    spark, filing_sources, tmp_path
):
    notices_df = jobs.violation_notices(
        spark,
        filing_sources,
        output=str(tmp_path),
        as_of=at("2022-03-01"),
        rules=RESERVE_RULES,
    )
    assert_rows_equal(notices_df, [("author", 1, 0, "ООО B")])
    unaddressed_df = spark.read.parquet(f"{tmp_path}/unaddressed").select(
        "full_name", "violation_type"
    )
    assert_rows_equal(
        unaddressed_df, [("ООО B", 2), ("ООО C", 1), ("ООО D", 1), (None, 1)]
    )


def test_productivity_counts_each_project_and_person_once(spark):
    positions = [
        ("amy", "desk"),
        ("bob", "desk"),
        ("bob", "desk"),
        ("eve", "elsewhere"),
    ]
    confirmations = dict(
        p1="2023-02-01",
        p2="2023-02-28 23:59:59.997",
        later="2023-03-01",
        unindexed="2023-02-09",
    )
    visas = [
        ("p1", "amy", 1, "2023-01-20"),
        ("p1", "bob", 1, "2023-01-21"),
        ("p2", "amy", 1, "2023-01-22"),
        ("p2", "bob", 2, "2023-01-01"),
        ("p2", "eve", 1, "2023-01-01"),
        ("later", "amy", 1, "2023-01-01"),
        ("unindexed", "amy", 1, "2023-01-01"),
    ]
    approval_rows = (
        {"unid": unid, "statconfirmdate": confirmed_at}
        for unid, confirmed_at in confirmations.items()
    )
    visa_rows = (
        {
            "mostparentdocunid": project,
            "author_ln_edit": signer,
            "author_fio": signer,
            "currentlevel": level,
            "created": signed_at,
        }
        for project, signer, level, signed_at in visas
    )
    sources = {
        "org_structure": source(
            spark,
            "org_structure",
            *({"acl_staffln": login, "shortpath": path} for login, path in positions),
            **LINK_FIELDS,
        ),
        "approval": source(spark, "approval", *approval_rows, type_project="pass"),
        "approval_index": source(spark, "approval_index", {}, {}, {}),
        "visa": source(spark, "visa", *visa_rows),
    }
    rules = ProductivityRules(["desk"], ["pass"])
    report_df = jobs.specialist_productivity_report(
        spark, sources, as_of=at("2023-03-31"), rules=rules
    )
    assert_rows_equal(
        report_df.select(
            "link_plus_fio",
            "project_unid",
            "cnt",
            "cnt2",
            "person_projects",
            "total_projects",
        ),
        [
            (link("amy desk"), "p1", 1, 1, 2, 2),
            (link("amy desk"), "p2", 1, 0, 2, 2),
            (link("bob desk"), "p1", 0, 1, 0, 2),
            (link("bob desk"), "p1", 0, 0, 0, 2),
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.specialist_productivity_report,
        jobs.reserve_deadline_report,
        jobs.visa_audit_sample,
    ],
)
def test_tie_breaking_is_independent_of_input_order(spark, awkward, job):
    shuffled_sources = {
        name: read_source(spark, awkward, name).repartition(5) for name in SCHEMAS
    }
    assert collect_row_counts(job(spark, shuffled_sources)) == collect_row_counts(
        job(spark, awkward)
    )
