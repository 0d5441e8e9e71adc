"""Small made-up frames for the generic operators."""

import pytest
from pyspark.sql import functions as F

from cohortsync.operators import relational as R
from cohortsync.operators.crosswalk import contract_check, narrow_whole_numbers, parse_crosswalk, rules_in_order
from cohortsync.operators.history import latest_year_visits, newest_informants
from tests.oracle import rows_of

MASTER = [(1, 10), (2, 20), (3, 30)]


@pytest.fixture
def master(spark):
    return spark.createDataFrame(MASTER, "id long, adrc_long_id long")


def test_project_ordered_requires_columns(spark, master):
    assert R.project_ordered(master, ["adrc_long_id", "id"]).columns == ["adrc_long_id", "id"]
    with pytest.raises(ValueError):
        R.project_ordered(master, ["nope"])


def test_filters(spark):
    df = spark.createDataFrame([(1, "Informant", 1), (2, "informant", 2), (3, None, 1), (4, "Informant", None)], "id int, t string, v int")
    assert [r.id for r in R.filter_equals(df, {"t": "Informant", "v": 1}).collect()] == [1]
    assert sorted(r.id for r in R.filter_in_codes(df, "v", [1]).collect()) == [1, 3]
    assert R.require_keys(df, ["t", "v"]).count() == 2
    pairs = spark.createDataFrame([(1, None, None), (2, None, "b"), (3, "a", "a")], "id int, x string, y string")
    assert [r.id for r in R.filter_any_distinct(pairs, [("x", "y")]).collect()] == [2]


def test_child_joins(spark, master):
    screen = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (9, "d")], "subject_id long, s string")
    wide = R.left_join_children(master, [screen])
    assert sorted((r.id, r.s) for r in wide.collect()) == [(1, "a"), (1, "b"), (2, None), (3, None)]
    contacts = spark.createDataFrame([(3, 1, "Informant"), (5, 1, "Informant"), (8, 1, "Emergency"), (6, 2, "informant")], "cid long, subject_id long, contact_type string")
    informants = R.left_join_filtered(master, contacts, F.col("contact_type") == "Informant")
    assert sorted((r.id, r.cid) for r in informants.collect()) == [(1, 3), (1, 5), (2, None), (3, None)]
    assert sorted(r.id for r in R.anti_join(master, screen, "id", "subject_id").collect()) == [2, 3]
    assert sorted(r.id for r in R.semi_join(master, screen, "id", "subject_id").collect()) == [1]


def test_resolve_keys_keeps_shared_business_keys(spark):
    master = spark.createDataFrame([(1, 10), (2, 10), (3, 30)], "id long, adrc_long_id long")
    staged = spark.createDataFrame([(10,), (99,)], "adrc_long_id long")
    assert sorted(r.subject_id for r in R.resolve_keys(staged, master).collect()) == [1, 2]


def test_newest_informant_and_latest_year(spark):
    contacts = spark.createDataFrame(
        [(3, 1, "Informant", "a"), (5, 1, "Informant", "b"), (8, 1, "Emergency", "c"), (9, None, "Informant", "d")],
        "id long, subject_id long, contact_type string, relationship_with_subject string",
    )
    assert [r.id for r in newest_informants(contacts).collect()] == [5]
    visits = spark.createDataFrame([(1, 2, "x"), (1, 3, "y"), (1, 3, "z"), (1, None, "n"), (2, None, "m")], "subject_id long, yr_in_study int, v string")
    assert sorted(r.v for r in latest_year_visits(visits).collect()) == ["y", "z"]


def test_aggregates(spark):
    flags = spark.createDataFrame([(1, 4), (1, 11), (2, 4), (2, None), (3, 9), (4, None), (None, 1)], "k int, c int")
    got = {r.k: r.c for r in R.tristate_any(flags, "k", ["c"], [1, 2, 3, 5, 6, 11]).collect()}
    assert got == {1: 1, 2: 0, 3: 0, 4: 9}
    empty = spark.createDataFrame([], "migration_id int")
    assert R.next_version(empty).first()[0] == 1
    hist = spark.createDataFrame([(1,), (4,)], "migration_id int")
    assert R.next_version(hist).first()[0] == 5
    assert {r.k: r.c for r in R.max_per_key(flags, "k", "c").collect()}[2] == 4
    assert R.distinct_keys(flags, "k").count() == 5
    nums = spark.createDataFrame([(1.0, 0.5), (2.0, None)], "a double, b double")
    assert {r.column_name: r.all_whole for r in R.all_whole(nums, ["a", "b"]).collect()} == {"a": True, "b": False}
    assert [f.dataType.simpleString() for f in narrow_whole_numbers(nums).schema.fields] == ["bigint", "double"]


def test_append_rows_fills_missing_columns(spark):
    table = spark.createDataFrame([(1, "a", "x")], "id int, v string, w string")
    rows = spark.createDataFrame([(2, "b")], "id int, v string")
    assert rows_of(R.append_rows(table, rows)) == [(1, "a", "x"), (2, "b", None)]


def test_crosswalk_parsing_and_rules(spark):
    # Made-up mapping table: a target with two rows of which one lacks a rule is not derived.
    text = "target_table,target,target_type,rule,source_table,source,notes\n,,,,,,\nt,x,int,x + 1,f,X,\nt,y,int,,f,Y,\nt,y,int,y * 2,,,\n"
    cw = parse_crosswalk(text)
    assert len(cw) == 3
    assert rules_in_order(cw) == [("x", "x + 1")]


def test_contract_check_reports_status(spark):
    from cohortsync.sources.schemas import struct

    layout = struct([("a", "string"), ("b", "int"), ("naccid", "string")])
    df = spark.createDataFrame([("x" * 300, "1", "y" * 16)], "a string, b string, naccid string").withColumn("extra", F.lit(1))
    got = {r.column_name: (r.status, r.n_too_long) for r in contract_check(df, layout).collect()}
    assert got == {"a": ("ok", 1), "b": ("type", 0), "naccid": ("ok", 1), "extra": ("unexpected", 0)}


def test_form_csv_reader_nulls_sentinels_then_types(spark, tmp_path):
    from cohortsync.sources.forms import read_form_csv

    # Made-up export rows: quoted and bare -4, missing-value tokens, a quoted comma.
    text = (
        '"ID","RID","SITEID","VISCODE","ENTRY","VERIFY","USERID","USERDATE","TRTBIOMARK","ADVEVENT"\n'
        '1,10,3,"y1",1,1,"u","2020-01-02 03:04:05","-4",-4\n'
        '2,11,3,"y2",1,1,"NA","2020-01-02 03:04:05",1,"0"\n'
        '3,12,3,"",1,1,"a,b",,N/A,\n'
    )
    path = tmp_path / "uds_a4ard.csv"
    path.write_text(text)
    rows = sorted(read_form_csv(spark, str(path), "a4a").collect(), key=lambda r: r.ID)
    assert [(r.TRTBIOMARK, r.ADVEVENT) for r in rows] == [(None, None), (1, 0), (None, None)]
    assert [r.USERID for r in rows] == ["u", None, "a,b"]
    assert rows[2].VISCODE is None and rows[2].USERDATE is None


def test_scalar_helpers(spark):
    from cohortsync.functions import codes
    from cohortsync.functions import scalar as S

    df = spark.createDataFrame([(12.0, 3, "Welsh", 7), (12.05, 1, None, 9), (None, None, "Welsh", None)], "x double, c int, t string, p int")
    got = df.select(
        S.integer_text("x").alias("i"),
        S.decode_or_text("c", codes.LANG_MAP, "Other", "t").alias("d"),
        S.level("p", codes.LANGUAGE_PROFICIENCY_MAP).alias("l"),
        S.tristate_label("c").alias("y"),
    ).collect()
    assert [(r.i, r.d, r.l) for r in got] == [("12", "Welsh", "Like Native"), ("12.05", "English", None), (None, "Welsh", None)]
    assert [r.y for r in got] == ["Unknown", "Yes", "Unknown"]


def test_jobs_read_catalog_tables(spark, sf0001):
    from cohortsync.plans import merging
    from cohortsync.sources.forms import read_table
    from tests.oracle import rows_of as rows

    for name in ("tbl_subject", "staged_subjects"):
        read_table(spark, sf0001, name).createOrReplaceTempView(name)
    assert rows(merging.batch_master_rows(spark, "catalog:")) == rows(merging.batch_master_rows(spark, sf0001))
