import pytest

from cohortsync.plans import merging as M
from cohortsync.plans import reverting as R
from cohortsync.plans.reference_sql import reference_sql
from tests.oracle import assert_matches

MERGE_JOBS = [
    "next_migration_id",
    "newest_informant",
    "latest_visit_year_rows",
    "max_visit_year_per_subject",
    "master_with_children",
    "subjects_without_screen",
    "version_rows",
    "informant_contacts",
    "master_with_informants",
    "batch_master_rows",
    "resolve_staged_subject_ids",
    "unknown_staged_subjects",
    "duplicate_staged_keys",
    "patch_master",
    "insert_missing_screens",
    "upsert_screens",
    "patch_recruitment",
    "patch_informants",
    "patch_visits",
    "staged_visits_without_match",
    "batch_change_preview",
    "clear_staging_after_merge",
    "batch_change_counts",
]
REVERT_JOBS = [
    "revert_screen",
    "revert_recruitment",
    "revert_informants",
    "revert_newest_informant",
    "revert_visits",
    "revert_visits_extended",
    "diff_latest_version",
    "export_latest_diff_csv",
    "history_version_summary",
]


def test_full_restore_keeps_row_counts(spark, sf001):
    assert_matches(R.revert_to_version(spark, sf001), sf001, reference_sql("revert_to_version"))


def test_diff_baseline_matches_reference_sql(spark, sf001):
    assert_matches(R.diff_baseline(spark, sf001), sf001, reference_sql("diff_baseline"))


def test_snapshot_matches_reference_sql_at_a_fixed_time(spark, sf001):
    import datetime as dt

    got = M.snapshot_before_merge(spark, sf001, archived_at=dt.datetime(2020, 1, 1))
    assert_matches(got, sf001, reference_sql("snapshot_at_fixed_time"))
