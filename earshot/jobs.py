"""Registry of CLI jobs. Each job takes (spark, source, options) and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from earshot.analytics import (
    accounts,
    conversation,
    devices,
    estimates,
    growth,
    history,
    service,
    skills,
)
from earshot.models import commands, forecast, recommend, topics, users
from earshot.plans import (
    business_cases,
    conditions,
    deletes,
    device_upkeep,
    erasure,
    extracts,
    inserts,
    key_changes,
    merges,
    recovery,
    refresh,
    renumber,
    replay,
    reverts,
    scripts,
    typed_inserts,
    updates,
    upserts,
)
from earshot.quality import consistency, differences, gate, profile, violations
from earshot.reports import standard, views
from earshot.streaming import catalogue, handling, health, ingest, sessions

Job = Callable[..., DataFrame]

JOBS: tuple[Job, ...] = (
    business_cases.rebuild_and_report,
    business_cases.run_business_cases,
    refresh.load_full_refresh,
    refresh.load_typed_table,
    inserts.load_append,
    inserts.append_user_signups,
    typed_inserts.load_literal_rows,
    typed_inserts.load_coerce_types,
    typed_inserts.load_fill_defaults,
    typed_inserts.load_sequence_ids,
    typed_inserts.load_explicit_ids,
    upserts.upsert_user_skills,
    upserts.upsert_device_command_counts,
    updates.apply_user_updates,
    updates.apply_device_updates,
    updates.audit_user_updates,
    updates.audit_device_usage,
    device_upkeep.retire_device,
    device_upkeep.touch_device,
    device_upkeep.sync_device_last_used,
    deletes.delete_cascade,
    deletes.delete_set_null,
    deletes.delete_all_rows,
    deletes.purge_expired_commands,
    conditions.update_by_condition,
    conditions.delete_by_condition,
    scripts.run_change_script,
    reverts.revert_audited_changes,
    recovery.reload_quarantined_rows,
    extracts.extract_closed_store,
    erasure.erase_deleted_users,
    erasure.list_obsolete_folders,
    merges.merge_duplicate_accounts,
    key_changes.apply_key_changes,
    renumber.renumber_keys,
    replay.replay_statement_log,
    views.user_devices,
    views.user_device_info,
    standard.all_users,
    standard.marketing_contacts,
    standard.users_with_devices,
    standard.skills_by_rating,
    standard.interaction_sample,
    standard.distinct_user_device_commands,
    standard.device_command_pairs,
    standard.devices_in_locations,
    standard.model_name_lengths,
    standard.device_lookup,
    standard.model_counts_by_location,
    standard.users_by_command,
    profile.profile_delivery,
    gate.check_all_constraints,
    violations.check_primary_key,
    violations.check_composite_key,
    violations.check_unique,
    violations.check_not_null,
    violations.check_foreign_keys,
    violations.check_string_length,
    violations.check_key_update,
    consistency.check_owner_consistency,
    consistency.reconcile_skill_links,
    differences.diff_store_versions,
    devices.top_model_per_location,
    devices.top_commands_by_device_model,
    devices.user_device_engagement,
    devices.dormant_devices,
    skills.top_skills_per_category,
    skills.skill_scorecard,
    skills.related_skills,
    skills.frequent_skill_sets,
    skills.skill_handoff_rank,
    accounts.user_activity_profile,
    accounts.export_user_documents,
    accounts.household_groups,
    accounts.duplicate_account_groups,
    growth.rolling_active_users,
    growth.cohort_retention,
    growth.onboarding_funnel,
    growth.usage_cube,
    service.daily_service_health,
    service.sample_commands_for_review,
    conversation.command_transitions,
    conversation.failed_command_retries,
    conversation.similar_command_texts,
    history.user_name_history,
    history.device_ownership_history,
    history.commands_by_location_as_of,
    estimates.approx_active_users,
    estimates.approx_response_percentiles,
    estimates.approx_frequent_commands,
    recommend.recommend_skills,
    commands.classify_command_category,
    commands.predict_command_failure,
    commands.predict_response_time,
    users.predict_user_churn,
    users.segment_users,
    forecast.forecast_command_volume,
    topics.discover_unmet_request_topics,
    ingest.load_command_files,
    ingest.stream_ingest_commands,
    health.stream_hourly_health_by_location,
    health.stream_failure_alerts,
    sessions.stream_command_sessions,
    handling.stream_command_interaction_join,
    catalogue.stream_device_last_used,
    catalogue.stream_skill_launch_counts,
)
