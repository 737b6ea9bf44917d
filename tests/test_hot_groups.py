"""Tests that summary jobs stay exact when a hot key holds a third of the rows on both sides of a join."""

import pytest

from docketry import jobs
from tests.awkward import generate_edge_case_tables, write_extracts
from tests.support import assert_matches_sql

HOT_KEY_COLUMNS = {
    "status_event": ["parentdocunids"],
    "resource_card": ["unid"],
    "filing": ["unid"],
    "filing_party": ["parentdocunid"],
    "org_structure": ["unid", "parentdocunid", "acl_staffln", "stfuid", "matrixunid"],
    "visa": ["author_ln_edit"],
}


@pytest.fixture
def hub(spark, tmp_path, full_probe) -> str:
    tables = generate_edge_case_tables(seed=2)
    for table_name, columns in HOT_KEY_COLUMNS.items():
        for column_index, column in enumerate(columns):
            for row_index, row in enumerate(tables[table_name]):
                if row_index // 3**column_index % 3 == 0:
                    row[column] = "HUB"
    return write_extracts(tmp_path, tables)


@pytest.mark.parametrize(
    "name",
    [
        "access_update_editor_crosstab",
        "access_update_monthly_indicator",
        "enterprise_compliance_scorecard",
        "inherited_role_holders",
        "multi_position_accounts",
        "org_subtree_headcount",
        "productivity_by_org_path",
        "staff_identity_clusters",
        "status_event_register",
    ],
)
def test_job_matches_sql_with_hot_key_on_both_join_sides(spark, hub, name):
    assert_matches_sql(getattr(jobs, name)(spark, hub), name, hub)
