"""Declared schemas and schema validation for the ten source extracts."""

from functools import cache

from pyspark.sql.types import StructType

_LINK_SCHEMA = "server_name string, dbreplicaid string, universalid string"

SCHEMAS = {
    "status_event": """
        id bigint, parentdocunids string, statuscode int, server_time_at_create timestamp_ntz,
        user_name_creator_fio string, loaded_at timestamp_ntz""",
    "resource_card": f"""
        id bigint, unid string, resourcetypecode string, resourcetypename string, resourcename string,
        modified timestamp_ntz, {_LINK_SCHEMA}""",
    "equipment": f"""
        id bigint, inventory_number string, modified timestamp_ntz, last_version int, delete_mark string,
        category string, function_unit string, unit string, status_unit_name string, location_unit string,
        enterprise_owner_unit string, {_LINK_SCHEMA}""",
    "legal_entity": f"""
        id bigint, unid string, predpr string, forma string, name_jur string, act string, flagcategory string,
        positionstr string, status string, country string, codcategory string, {_LINK_SCHEMA}""",
    "filing": f"""
        id bigint, unid string, type_project string, period_date timestamp_ntz, created timestamp_ntz,
        statconfirmdate timestamp_ntz, account_number string, registration_number string,
        initiator_ln_edit string, initiator_fio string, initiator_path string, {_LINK_SCHEMA}""",
    "filing_party": "parentdocunid string, jur_person_name string",
    "org_structure": f"""
        id bigint, unid string, parentdocunid string, matrixunid string, active string, typeunit string,
        unitname string, acl_staffln string, personfio string, stfuid string, shortpath string,
        unitpredpr string, {_LINK_SCHEMA}""",
    "approval": f"""
        id bigint, unid string, type_project string, registration_number string, created timestamp_ntz,
        statconfirmdate timestamp_ntz, {_LINK_SCHEMA}""",
    "approval_index": "id bigint",
    "visa": """
        id bigint, mostparentdocunid string, author_fio string, author_ln_edit string, currentlevel int,
        created timestamp_ntz, comment_text string""",
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a source or has the wrong type."""


@cache
def declared_schema(source: str) -> StructType:
    """Return the required schema for ``source``."""
    return StructType.fromDDL(SCHEMAS[source])


def check_schema(source: str, actual_schema: StructType) -> None:
    """Raise ``SchemaMismatch`` listing all validation errors. Extra columns and column name case are ignored."""
    dtypes = {field.name.lower(): field.dataType for field in actual_schema}
    errors = []
    for field in declared_schema(source):
        if field.name not in dtypes:
            errors.append(f"{field.name} is missing")
        elif dtypes[field.name] != field.dataType:
            errors.append(
                f"{field.name} is {dtypes[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaMismatch(f"{source}: {'; '.join(errors)}")
