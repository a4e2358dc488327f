"""Registry of the reports, data quality checks and analyses exposed by the CLI. None of them modifies the warehouse."""

from hourledger.analytics import estimates, forecast, networks, people, rate_card
from hourledger.audit import replay, staff_lists
from hourledger.plans import pricing, state
from hourledger.quality import inputs, mart, stored, timesheets
from hourledger.reports import headcount, hours, lifecycle, work

_QUERIES = (
    pricing.monthly_hours,
    pricing.position_on_work_date,
    state.read_load_state,
    state.export_load_state,
    work.reports_from_mart,
    work.employee_hours,
    work.topic_hours,
    work.month_topics,
    work.work_detail,
    lifecycle.current_versions,
    lifecycle.lifecycle_flags,
    lifecycle.lifecycle_events,
    lifecycle.lifecycle_event_counts,
    lifecycle.employee_lifespans,
    headcount.monthly_headcount,
    headcount.position_transitions,
    headcount.cohort_retention,
    headcount.headcount_projection,
    hours.hours_rollup,
    hours.top_employees_per_topic,
    hours.employee_hours_trend,
    hours.weekly_overload,
    hours.rate_change_impact,
    inputs.validate_inputs,
    inputs.reconcile_log_outcomes,
    inputs.missing_keys,
    inputs.lost_staff_changes,
    inputs.match_unknown_employees,
    timesheets.duplicate_entries,
    timesheets.reporting_delay,
    timesheets.missing_timesheets,
    timesheets.unusual_entries,
    stored.check_stored_rows,
    stored.check_unique_keys,
    stored.check_references,
    stored.check_version_history,
    stored.work_outside_validity,
    mart.validate_mart,
    replay.audit_field_changes,
    replay.audit_point_in_time,
    replay.audit_drift,
    staff_lists.staff_snapshot_diff,
    staff_lists.rebuild_staff_history,
    networks.work_teams,
    networks.topic_spelling_groups,
    networks.topic_staff_overlap,
    estimates.approx_active_staff,
    estimates.approx_hours_quantiles,
    estimates.frequent_work_texts,
    rate_card.suggest_standard_point,
    rate_card.calibrate_rates,
    forecast.forecast_topic_hours,
    people.attrition_risk,
    people.work_profile_clusters,
)

READING_QUERIES = {query.__name__: query for query in _QUERIES}
