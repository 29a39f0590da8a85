"""Test every job that can be expressed in SQL against its reference query, on generated and edge-case inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tablecraft.jobs import (
    checks,
    checks_sql,
    drills,
    drills_sql,
    history,
    history_sql,
    incremental,
    incremental_sql,
    models,
    models_sql,
    projects,
    projects_sql,
    seeds,
    seeds_sql,
    snapshots,
    snapshots_sql,
    streams,
    streams_sql,
    tables,
    tables_sql,
    warehouse,
    warehouse_sql,
)
from tablecraft.operators.ordering import MIN_SLICE_ROWS_SETTING
from tests.helpers import assert_matches_sql, data_dir
from tests.odd_inputs import write_edge_case_inputs

JOBS_WITH_SQL = {
    projects.project_build: projects_sql.USAGE_PROJECT_OUTCOMES,
    seeds.seed_load: seeds_sql.TARIFFS_WITH_INFERRED_TYPES,
    seeds.seed_reload: seeds_sql.CONTACTS_AFTER_EACH_LOAD,
    seeds.seed_to_snapshot: seeds_sql.CONTACT_HISTORY,
    seeds.seed_infer_types: seeds_sql.INFERRED_COLUMN_TYPES,
    seeds.seed_column_types: seeds_sql.TARIFFS_WITH_DECLARED_TYPES,
    seeds.seed_rejected_records: seeds_sql.REJECTED_DEPOTS,
    models.table_model: models_sql.MONTHLY_BILLED_USAGE,
    models.view_model: models_sql.USAGE_PER_METER_AND_STATUS,
    models.ephemeral_model: models_sql.CURRENT_MEMBER_SPEND,
    models.relation_kind_switch: models_sql.ROWS_PER_METER_BY_STAGE,
    models.sql_model_variables: models_sql.ORDERS_PER_NATION_AND_YEAR,
    models.timestamp_shift_model: models_sql.SHIFTED_TIMES,
    models.calendar_parts_model: models_sql.HOURLY_POSTED_USAGE,
    models.staging_expressions_model: models_sql.STAGED_USAGE,
    tables.create_like_and_insert: tables_sql.MEMBER_ARCHIVE,
    tables.insert_overwrite_table: tables_sql.CLEANED_USAGE,
    tables.insert_partitioned: tables_sql.USAGE_PER_PARTITION,
    tables.clustered_join_model: tables_sql.ORDER_TOTALS,
    tables.table_metadata_persist: tables_sql.BILLED_USAGE_METADATA,
    tables.lifecycle_expire_tables: tables_sql.BATCH_TABLES_AFTER_EXPIRY,
    tables.lifecycle_expire_partitions: tables_sql.READING_DAYS_AFTER_EXPIRY,
    incremental.incremental_append: incremental_sql.APPENDED_USAGE,
    incremental.incremental_partition_overwrite: incremental_sql.CURRENT_READINGS,
    incremental.incremental_merge: incremental_sql.MERGED_USAGE,
    incremental.incremental_merge_composite_key: incremental_sql.MERGED_READINGS,
    incremental.incremental_merge_partitioned: incremental_sql.MERGED_USAGE_BY_DAY,
    incremental.incremental_high_water_mark: incremental_sql.USAGE_AFTER_WATERMARK,
    incremental.incremental_lookback_merge: incremental_sql.USAGE_MERGED_WITH_LOOKBACK,
    incremental.incremental_full_refresh: incremental_sql.ROWS_AROUND_FULL_REFRESH,
    incremental.incremental_add_columns: incremental_sql.MERGED_USAGE_WITH_CHANNEL,
    incremental.incremental_daily_aggregate: incremental_sql.DAILY_POSTED_USAGE,
    incremental.checked_merge: incremental_sql.ROW_OUTCOMES,
    snapshots.snapshot_timestamp_run: snapshots_sql.MEMBER_HISTORY_BY_TIME,
    snapshots.snapshot_check_columns_run: snapshots_sql.MEMBER_HISTORY_BY_NAME_AND_TIER,
    snapshots.snapshot_check_all_run: snapshots_sql.MEMBER_HISTORY_BY_ALL_COLUMNS,
    snapshots.snapshot_hard_deletes_run: snapshots_sql.MEMBER_HISTORY_WITH_DELETES,
    snapshots.snapshot_partitioned_run: snapshots_sql.MEMBER_HISTORY_BY_YEAR,
    snapshots.snapshot_schema_change_run: snapshots_sql.MEMBER_HISTORY_WITH_CHANGING_COLUMNS,
    snapshots.snapshot_composite_key_run: snapshots_sql.READING_HISTORY,
    snapshots.snapshot_nested_columns_run: snapshots_sql.MEMBER_HISTORY_OF_NESTED_COLUMNS,
    snapshots.snapshot_next_run: snapshots_sql.LEASE_HISTORY_AFTER_NEXT_RUN,
    snapshots.snapshot_change_set: snapshots_sql.LEASE_CHANGE_SET,
    snapshots.snapshot_initial_load: snapshots_sql.FIRST_MEMBER_VERSIONS,
    snapshots.snapshot_missed_changes: snapshots_sql.MISSED_MEMBER_CHANGES,
    snapshots.snapshot_user_activity: snapshots_sql.WEEKLY_USER_ACTIVITY,
    history.history_current_versions: history_sql.CURRENT_LEASE_VERSIONS,
    history.history_as_of: history_sql.LEASES_AT_REPORTING_TIMES,
    history.history_point_in_time_join: history_sql.USAGE_WITH_LEASE_VERSIONS,
    history.history_integrity_check: history_sql.LEASE_HISTORY_ISSUES,
    history.history_daily_totals: history_sql.DAILY_PLAN_TOTALS,
    history.history_column_changes: history_sql.LEASE_COLUMN_CHANGES,
    history.history_compact: history_sql.COMPACT_LEASE_HISTORY,
    history.history_backfill: history_sql.USAGE_HISTORY,
    drills.snapshot_restart: drills_sql.MEMBER_HISTORY,
    drills.incremental_restart: drills_sql.TOTALS_PER_BATCH_AND_ORG,
    checks.check_suite_run: checks_sql.USAGE_TEST_RESULTS,
    checks.check_not_null: checks_sql.MISSING_REQUIRED_VALUES,
    checks.check_unique: checks_sql.DUPLICATE_ORDER_LINES,
    checks.check_accepted_values: checks_sql.UNACCEPTED_VALUES,
    checks.check_relationships: checks_sql.ORPHANED_USAGE,
    checks.check_singular: checks_sql.BUSINESS_RULE_VIOLATIONS,
    checks.check_relations_equal: checks_sql.LAST_EXTRACT_DIFFERENCES,
    checks.check_row_count: checks_sql.RESTATED_ROW_COUNTS,
    checks.check_snapshot_keys: checks_sql.MEMBER_KEY_VIOLATIONS,
    checks.check_source_freshness: checks_sql.FEED_FRESHNESS,
    warehouse.catalog_report: warehouse_sql.DATA_DICTIONARY,
    warehouse.contract_drift_report: warehouse_sql.CONTRACT_DRIFT,
    warehouse.schema_evolution_plan: warehouse_sql.SCHEMA_EVOLUTION_PLAN,
    warehouse.persist_docs_plan: warehouse_sql.COMMENTS_TO_WRITE,
    warehouse.lifecycle_overdue_report: warehouse_sql.EXPIRED_TABLES,
    warehouse.lineage_expiry_impact: warehouse_sql.MODELS_AFFECTED_BY_EXPIRY,
    warehouse.lineage_view_base_tables: warehouse_sql.VIEW_BASE_TABLES,
    warehouse.lineage_build_levels: warehouse_sql.BUILD_LEVELS,
    streams.stream_append: streams_sql.LANDED_USAGE,
    streams.stream_merge: streams_sql.MERGED_USAGE,
    streams.stream_snapshot: streams_sql.MEMBER_HISTORY,
    streams.stream_snapshot_in_pieces: streams_sql.MEMBER_HISTORY,
    streams.stream_check_counts: streams_sql.HOURLY_FAILURES,
}

# Results must not depend on the session time zone or on the slice size used to split hot keys.
EDGE_CASE_SPARK_CONF = {
    "spark.sql.session.timeZone": "America/New_York",
    MIN_SLICE_ROWS_SETTING: "4",
}


@pytest.fixture(scope="module", params=["generated", "odd"])
def comparisons(request, spark, tmp_path_factory):
    """Run the selected jobs concurrently in separate sessions, since they mostly wait on small Spark stages."""
    if request.param == "generated":
        input_dir, spark_conf = data_dir("sf0.001"), {}
    else:
        input_dir, spark_conf = (
            write_edge_case_inputs(tmp_path_factory.mktemp("odd"), seed=1),
            EDGE_CASE_SPARK_CONF,
        )

    def run_and_compare(job):
        session = spark.newSession()
        for name, value in spark_conf.items():
            session.conf.set(name, value)
        assert_matches_sql(job(session, input_dir), JOBS_WITH_SQL[job], input_dir)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    jobs = [
        params["job"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {job: pool.submit(run_and_compare, job) for job in jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITH_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(job, comparisons):
    comparisons[job].result()
