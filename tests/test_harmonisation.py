import pytest

from cohortsync.plans import harmonisation as H
from cohortsync.plans.reference_sql import reference_sql
from tests.oracle import assert_matches

JOBS = [
    "decode_demographic_codes",
    "decode_memory_and_referral",
    "decode_medical_history",
    "gender_first_token",
    "race_singleton_array",
    "dob_from_birth_parts",
    "moca_memory_index",
    "family_history_label",
    "moca_text_to_int",
    "truncate_cdr_code",
    "whole_number_columns",
    "write_staging_csv",
    "load_staging_file",
    "staging_contract_check",
]


def test_staging_csv_round_trip(spark, sf001):
    from cohortsync.sources.files import read_staging_csv, write_csv
    from cohortsync.workspace import run_folder
    from tests.oracle import rows_of

    loaded = H.load_staging_file(spark, sf001)
    path = write_csv(H.staged_rows(spark, sf001), run_folder(spark, "test_round_trip") + "/staging.csv")
    assert rows_of(read_staging_csv(spark, path)) == rows_of(loaded)


def test_harmonised_staging_has_layout(spark, sf0001):
    from cohortsync.sources.schemas import STAGING_SCHEMA

    df = H.harmonise_staging(spark, sf0001)
    assert [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in STAGING_SCHEMA.fields]
    rows = df.collect()
    assert rows and all(r.adrc_long_id is not None for r in rows)
    assert len({r.adrc_long_id for r in rows}) <= len(rows)


def test_build_staging_export_reads_back(spark, sf0001):
    from tests.oracle import rows_of

    assert rows_of(H.build_staging_export(spark, sf0001)) == rows_of(H.harmonise_staging(spark, sf0001))


def test_load_fails_whole_on_long_value(spark, tmp_path):
    from pyspark.sql import functions as F

    from cohortsync.sources.schemas import STAGING_SCHEMA

    row = {f.name: None for f in STAGING_SCHEMA.fields}
    row["adrc_long_id"] = 1
    good = spark.createDataFrame([row], STAGING_SCHEMA)
    bad = good.withColumn("naccid", F.lit("X" * 16))
    table = str(tmp_path / "staging")
    with pytest.raises(Exception):
        H.load_staging(good.unionByName(bad), table)
    assert not (tmp_path / "staging").exists() or not list((tmp_path / "staging").glob("*.parquet"))


def test_family_history_label_inside_harmonisation_matches_the_flags_job(spark, sf001):
    from pyspark.sql import functions as F

    derived = H.derive_columns_rules(spark, sf001).select("RID", F.col("ms_famhxad").alias("derived"))
    label = H.family_history_label(spark, sf001)
    joined = derived.join(label, "RID", "left")
    assert joined.where(F.col("ms_famhxad").isNotNull() & (F.col("derived") != F.col("ms_famhxad"))).count() == 0
    assert joined.where(F.col("ms_famhxad").isNull() & (F.col("derived") != "Unknown")).count() == 0


def test_small_exports_reach_the_staging_rows(spark, sf001):
    rows = H.harmonise_staging(spark, sf001)
    for column in ("yr_in_study", "visit_date", "cdrglob", "relationship_with_subject", "ad_symptomatic", "subject_status_adrc_xfer_name", "demographic_language_1"):
        assert rows.where(f"{column} is not null").count(), column


def test_crosswalk_projection_matches_reference_sql(spark, sf001):
    assert_matches(H.crosswalk_projection(spark, sf001), sf001, reference_sql("crosswalk_projection"))
