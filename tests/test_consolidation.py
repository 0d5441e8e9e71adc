import pytest

from cohortsync.plans import consolidation as C

JOBS = [
    "clean_form_exports",
    "family_history_flags",
    "latest_medical_history",
    "visit_ordinals",
    "latest_demographics_visit",
    "join_demographics_neuropsych",
    "attach_roster",
    "consolidate_latest_visit",
    "participants_without_registry_id",
    "duplicate_visit_entries",
    "roster_id_conflicts",
    "parse_visit_dates",
    "sentinel_value_counts",
]


def test_site_estimates_within_tolerance(spark, sf001):
    from tests.oracle import duck

    est = {(r.SITEID, r.VISCODE): r.participants for r in C.participants_per_site_approx(spark, sf001).collect()}
    _, exact = duck(sf001, "SELECT SITEID, VISCODE, count(DISTINCT RID) FROM uds_a3xfhs GROUP BY ALL")
    assert len(est) == len(exact)
    close = sum(1 for s, v, n in exact if abs(est[(s, v)] - n) <= 0.05 * n)
    assert close >= 0.95 * len(exact)
