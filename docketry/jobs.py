"""Registry of all runnable jobs. Each job is called as ``job(spark, sources, **options)``."""

from docketry.plans.access.analysis import (
    access_update_editor_crosstab,
    access_update_monthly_indicator,
    access_update_restatement,
)
from docketry.plans.access.cards import (
    overdue_resource_cards,
    resource_card_replica_merge,
    resource_status_month_end,
)
from docketry.plans.access.report import (
    access_update_backfill,
    access_update_report,
    access_update_report_strict,
)
from docketry.plans.approvals.documents import approval_signer_lists, cited_approvals
from docketry.plans.approvals.org_paths import productivity_by_org_path
from docketry.plans.approvals.productivity import (
    productivity_backfill,
    productivity_lost_projects,
    specialist_productivity_report,
    stage_confirmed_approvals,
)
from docketry.plans.approvals.signers import (
    approx_signed_projects,
    signer_monthly_ranking,
    visa_audit_sample,
    visa_count_once_totals,
)
from docketry.plans.approvals.timing import (
    approval_daily_backlog,
    approval_turnaround,
    approx_visa_wait_quantiles,
)
from docketry.plans.equipment.current import (
    equipment_current_upsert,
    equipment_version_flag_audit,
)
from docketry.plans.equipment.history import (
    equipment_month_end_stock,
    equipment_movements,
    equipment_state_history,
)
from docketry.plans.equipment.inventory import (
    equipment_inventory_all_owners,
    equipment_inventory_at_month_end,
    equipment_inventory_crosstab,
    equipment_inventory_report,
    equipment_inventory_subtotals,
)
from docketry.plans.filings.compliance import (
    enterprise_compliance_scorecard,
    filing_copy_conflicts,
    filing_deadline_classes,
    repeat_violators,
    violation_notices,
)
from docketry.plans.filings.names import (
    entity_party_collated_match,
    party_name_fuzzy_match,
)
from docketry.plans.filings.report import (
    deadline_report_csv_export,
    reserve_deadline_backfill,
    reserve_deadline_report,
    reserve_deadline_report_collated,
)
from docketry.plans.filings.staging import (
    enterprise_responsible_lists,
    stage_finance_heads,
    stage_reporting_entities,
    stage_reserve_filings,
)
from docketry.plans.models.approval_durations import approval_duration_estimates
from docketry.plans.models.editor_anomalies import unusual_editor_activity
from docketry.plans.models.equipment_categories import equipment_category_suggestions
from docketry.plans.models.late_filings import late_filing_risk
from docketry.plans.models.workload import visa_workload_forecast
from docketry.plans.organisation.hierarchy import org_path_audit, org_subtree_headcount
from docketry.plans.organisation.people import (
    multi_position_accounts,
    person_monthly_activity,
    staff_identity_clusters,
)
from docketry.plans.organisation.roles import (
    inherited_role_holders,
    role_holder_pairs,
    vacant_roles,
)
from docketry.plans.publishing.lookups import (
    document_link_catalog,
    report_period_calendar,
)
from docketry.plans.publishing.requests import publish_requested_reports
from docketry.plans.publishing.run import report_run_publish
from docketry.plans.quality.exclusions import report_exclusion_trace
from docketry.plans.quality.links import source_reference_audit
from docketry.plans.quality.profile import source_column_profile
from docketry.plans.quality.reconciliation import report_collation_reconciliation
from docketry.plans.quality.validation import source_validation_quarantine
from docketry.plans.status_log.load import status_log_incremental_load
from docketry.plans.status_log.monthly import (
    approx_busiest_documents,
    repeat_activation_documents,
)
from docketry.plans.status_log.sequences import (
    in_force_to_activation_lag,
    status_event_register,
    status_transition_times,
)
from docketry.streaming.access import stream_access_updates
from docketry.streaming.approvals import (
    stream_signer_productivity,
    stream_unsigned_approvals,
)
from docketry.streaming.equipment import stream_inventory_counts
from docketry.streaming.filings import stream_deadline_board
from docketry.streaming.status_log import (
    stream_current_status,
    stream_daily_status_counts,
    stream_editor_sessions,
)

__all__ = [
    "access_update_backfill",
    "access_update_editor_crosstab",
    "access_update_monthly_indicator",
    "access_update_report",
    "access_update_report_strict",
    "access_update_restatement",
    "approval_daily_backlog",
    "approval_duration_estimates",
    "approval_signer_lists",
    "approval_turnaround",
    "approx_busiest_documents",
    "approx_signed_projects",
    "approx_visa_wait_quantiles",
    "cited_approvals",
    "deadline_report_csv_export",
    "document_link_catalog",
    "enterprise_compliance_scorecard",
    "enterprise_responsible_lists",
    "entity_party_collated_match",
    "equipment_category_suggestions",
    "equipment_current_upsert",
    "equipment_inventory_all_owners",
    "equipment_inventory_at_month_end",
    "equipment_inventory_crosstab",
    "equipment_inventory_report",
    "equipment_inventory_subtotals",
    "equipment_month_end_stock",
    "equipment_movements",
    "equipment_state_history",
    "equipment_version_flag_audit",
    "filing_copy_conflicts",
    "filing_deadline_classes",
    "in_force_to_activation_lag",
    "inherited_role_holders",
    "late_filing_risk",
    "multi_position_accounts",
    "org_path_audit",
    "org_subtree_headcount",
    "overdue_resource_cards",
    "party_name_fuzzy_match",
    "person_monthly_activity",
    "productivity_backfill",
    "productivity_by_org_path",
    "productivity_lost_projects",
    "publish_requested_reports",
    "repeat_activation_documents",
    "repeat_violators",
    "report_collation_reconciliation",
    "report_exclusion_trace",
    "report_period_calendar",
    "report_run_publish",
    "reserve_deadline_backfill",
    "reserve_deadline_report",
    "reserve_deadline_report_collated",
    "resource_card_replica_merge",
    "resource_status_month_end",
    "role_holder_pairs",
    "signer_monthly_ranking",
    "source_column_profile",
    "source_reference_audit",
    "source_validation_quarantine",
    "specialist_productivity_report",
    "staff_identity_clusters",
    "stage_confirmed_approvals",
    "stage_finance_heads",
    "stage_reporting_entities",
    "stage_reserve_filings",
    "status_event_register",
    "status_log_incremental_load",
    "status_transition_times",
    "stream_access_updates",
    "stream_current_status",
    "stream_daily_status_counts",
    "stream_deadline_board",
    "stream_editor_sessions",
    "stream_inventory_counts",
    "stream_signer_productivity",
    "stream_unsigned_approvals",
    "unusual_editor_activity",
    "vacant_roles",
    "violation_notices",
    "visa_audit_sample",
    "visa_count_once_totals",
    "visa_workload_forecast",
]
