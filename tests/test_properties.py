"""Hand-worked cases and laws for consolidation, patching, restarts and plans.

Every row here is made up for the test.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortsync.operators.consolidate import FormStep, consolidate
from cohortsync.operators.merge import patch, prepare_batch
from cohortsync.operators.relational import join_chain, outer_join, top_per_key
from cohortsync.sources.schemas import FORM_SCHEMAS
from tests.oracle import key as row_key
from tests.oracle import rows_of

STAMP = dt.datetime(2020, 1, 1)


def form(spark, name, rows):
    schema = FORM_SCHEMAS[name]
    full = []
    for i, r in enumerate(rows):
        base = {"ID": r.get("ID", i + 1), "SITEID": 1, "ENTRY": 1, "VERIFY": 1, "USERID": "u", "USERDATE": STAMP}
        base.update(r)
        full.append(tuple(base.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


CHAIN = [
    FormStep("a1", "visit", ("MARISTAT",)),
    FormStep("a5", "participant", ("CANCERACTV",), "latest"),
    FormStep("registry", "visit", ("ADRCVIS",)),
    FormStep("roster", "participant", ("REGTRYID",)),
]


def run_chain(spark, a1=(), a5=(), registry=(), roster=()):
    forms = {
        "a1": form(spark, "a1", list(a1)),
        "a5": form(spark, "a5", list(a5)),
        "registry": form(spark, "registry", list(registry)),
        "roster": form(spark, "roster", list(roster)),
    }
    return {r.RID: r for r in consolidate(forms, CHAIN).collect()}


def test_latest_visit_is_numeric(spark):
    out = run_chain(spark, a1=[{"RID": 1, "VISCODE": "y9", "MARISTAT": 1}, {"RID": 1, "VISCODE": "y10", "MARISTAT": 2}], roster=[{"RID": 1, "REGTRYID": 7}])
    assert out[1].VISCODE == "y10" and out[1].MARISTAT == 2


def test_later_visit_without_form_gives_nulls(spark):
    out = run_chain(
        spark,
        a1=[{"RID": 1, "VISCODE": "y1", "MARISTAT": 1}],
        a5=[{"RID": 1, "VISCODE": "y1", "CANCERACTV": 0}],
        registry=[{"RID": 1, "VISCODE": "y2", "ADRCVIS": 2}],
        roster=[{"RID": 1, "REGTRYID": 7}],
    )
    row = out[1]
    assert (row.VISCODE, row.MARISTAT, row.CANCERACTV, row.ADRCVIS) == ("y2", None, None, 2)


def test_participant_form_reaches_earlier_forms_visits(spark):
    out = run_chain(
        spark,
        a1=[{"RID": 1, "VISCODE": "y2", "MARISTAT": 3}],
        a5=[{"RID": 1, "VISCODE": "y1", "CANCERACTV": 1}],
        roster=[{"RID": 1, "REGTRYID": 7}],
    )
    assert (out[1].VISCODE, out[1].CANCERACTV) == ("y2", 1)


def test_participants_without_visits_or_registry_id_are_absent(spark):
    out = run_chain(
        spark,
        a1=[{"RID": 2, "VISCODE": "y1", "MARISTAT": 1}],
        roster=[{"RID": 1, "REGTRYID": 7}, {"RID": 2, "REGTRYID": None}],
    )
    assert out == {}


def brute_force(spark, a1, c1, roster):
    """The literal chain of full outer joins, then a window top-1 (test only)."""
    chain = join_chain(
        a1.select("RID", "VISCODE", F.col("ID").alias("a1_id"), "MARISTAT"),
        [
            (c1.select("RID", "VISCODE", F.col("ID").alias("c1_id"), "MMSE"), ["RID", "VISCODE"]),
            (roster.select("RID", F.col("ID").alias("roster_id"), "REGTRYID"), ["RID"]),
        ],
    )
    ordinal = F.regexp_extract("VISCODE", r"y(\d+)", 1).cast("int")
    w = Window.partitionBy("RID").orderBy(ordinal.desc(), F.col("a1_id").desc_nulls_last(), F.col("c1_id").desc_nulls_last(), F.col("roster_id").desc_nulls_last())
    ranked = chain.where(F.col("VISCODE").isNotNull()).withColumn("rn", F.row_number().over(w))
    return ranked.where((F.col("rn") == 1) & F.col("REGTRYID").isNotNull()).select("RID", "VISCODE", "REGTRYID", "MARISTAT", "MMSE")


def test_consolidation_equals_literal_join_chain_with_a_hot_participant(spark):
    rng = random.Random(7)
    codes = ["y1", "y2", "y3", "y03", "y10", None]
    a1, c1, roster = [], [], []
    next_id = 1
    for rid in range(1, 40):
        n = 60 if rid == 1 else rng.randint(0, 4)  # participant 1 is hot
        for _ in range(n):
            a1.append({"ID": next_id, "RID": rid, "VISCODE": rng.choice(codes), "MARISTAT": rng.choice([1, 2, None])})
            next_id += 1
        for _ in range(rng.randint(0, 3) if rid != 1 else 40):
            c1.append({"ID": next_id, "RID": rid, "VISCODE": rng.choice(codes), "MMSE": rng.randint(0, 30)})
            next_id += 1
        for _ in range(rng.randint(0, 2)):
            roster.append({"ID": next_id, "RID": rid, "REGTRYID": rng.choice([rid + 100, None])})
            next_id += 1
    fa1, fc1, fro = form(spark, "a1", a1), form(spark, "c1", c1), form(spark, "roster", roster)
    chain = [FormStep("a1", "visit", ("MARISTAT",)), FormStep("c1", "visit", ("MMSE",)), FormStep("roster", "participant", ("REGTRYID",))]
    got = consolidate({"a1": fa1, "c1": fc1, "roster": fro}, chain).select("RID", "VISCODE", "REGTRYID", "MARISTAT", "MMSE")
    assert rows_of(got) == rows_of(brute_force(spark, fa1, fc1, fro))


@pytest.mark.parametrize("null_safe", [False, True])
def test_outer_join_with_hot_keys_equals_nested_loops(spark, null_safe):
    """Keys 1 and NULL are hot on the left, 2 on the right, 3 on both; 4 and 5 have one side only."""
    left = [(k, f"l{i}") for i, k in enumerate([1] * 9 + [None] * 7 + [3] * 8 + [2, 4, 4])]
    right = [(k, f"r{i}") for i, k in enumerate([2] * 9 + [3] * 5 + [1, 1, None, None, 5] + [6] * 6)]

    def meet(a, b):
        return a == b and (null_safe or a is not None)

    want = [(a, x, y) for a, x in left for b, y in right if meet(a, b)]
    want += [(a, x, None) for a, x in left if not any(meet(a, b) for b, _ in right)]
    want += [(b, None, y) for b, y in right if not any(meet(a, b) for a, _ in left)]
    lhs, rhs = spark.createDataFrame(left, "k int, l string"), spark.createDataFrame(right, "k int, r string")
    for hot_rows in (4, 1000):
        got = outer_join(lhs, rhs, "k", null_safe, hot_rows=hot_rows)
        assert got.columns == ["k", "l", "r"] and rows_of(got) == sorted(want, key=row_key)


def test_outer_join_reads_and_shuffles_each_side_once(spark, sf0001):
    sides = [spark.read.parquet(f"{sf0001}/{t}.parquet").select("RID", F.col("ID").alias(t)) for t in ("uds_a1subdemo", "uds_c1npsyb")]
    for hot_rows in (2, 10**6):
        plan = outer_join(*sides, "RID", hot_rows=hot_rows)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan") == plan.count("Exchange hashpartitioning") == 2


def test_outer_join_spreads_a_hot_key_over_tasks(spark):
    hot = spark.range(500).select(F.lit(1).alias("k"), F.col("id").alias("l"))
    one = spark.createDataFrame([(1, "x")], "k int, r string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = outer_join(hot, one, "k", hot_rows=100).select(F.spark_partition_id().alias("task")).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert tasks > 3


def test_top_per_key_ties_and_nulls(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, 2, "b"), (1, 2, "c"), (2, None, "d")], "k int, o int, v string")
    got = {r.k: r.v for r in top_per_key(df, "k", ["o", "v"]).collect()}
    assert got == {1: "c", 2: "d"}


# -- Patch laws ---------------------------------------------------------------------------

MASTER = "id long, adrc_long_id long, a string, b string"


def test_patch_never_erases_and_unknown_overwrites(spark):
    master = spark.createDataFrame([(1, 10, "a", None), (2, 20, "a", "x"), (3, 30, "k", "k")], MASTER)
    batch = spark.createDataFrame([(10, None, "b"), (20, "Unknown", None), (99, "z", "z")], "adrc_long_id long, a string, b string")
    out = {r.id: (r.a, r.b) for r in patch(master, batch, ["adrc_long_id"], {"a": "a", "b": "b"}).collect()}
    assert out == {1: ("a", "b"), 2: ("Unknown", "x"), 3: ("k", "k")}


def test_patch_is_idempotent(spark):
    master = spark.createDataFrame([(1, 10, None, "q"), (2, 10, "p", None), (3, 30, None, None)], MASTER)
    batch = spark.createDataFrame([(10, "n", None), (30, None, "m")], "adrc_long_id long, a string, b string")
    once = patch(master, batch, ["adrc_long_id"], {"a": "a", "b": "b"})
    twice = patch(once, batch, ["adrc_long_id"], {"a": "a", "b": "b"})
    assert rows_of(once) == rows_of(twice)
    assert once.count() == master.count()


def test_conflicting_batch_fails_and_duplicates_count_once(spark):
    same = spark.createDataFrame([(1, "a"), (1, "a"), (2, "")], "adrc_long_id long, v string")
    assert sorted(rows_of(prepare_batch(same))) == [(1, "a"), (2, None)]
    clash = spark.createDataFrame([(1, "a"), (1, "b")], "adrc_long_id long, v string")
    with pytest.raises(Exception):
        prepare_batch(clash).collect()


# -- Merge, restart and plans on the test tables ------------------------------------------


def test_restart_equals_one_run(spark, sf001):
    from cohortsync.plans import merging as M

    at = dt.datetime(2024, 5, 1, 12, 0, 0)
    one = {r.table_name: r.n_rows for r in M.migrate_batch(spark, sf001, archived_at=at).collect()}
    rerun = {r.table_name: r.n_rows for r in M.migrate_batch_restart(spark, sf001, archived_at=at).collect()}
    assert one == rerun
    assert one["staged_subjects"] == 0
    assert one["version_control_new"] == M.snapshot_before_merge(spark, sf001, archived_at=at).count()


def test_snapshot_archives_every_staged_master_row(spark, sf001):
    from cohortsync.plans import merging as M

    snap = M.snapshot_before_merge(spark, sf001, archived_at=STAMP)
    ids = {r.subject_id for r in snap.select("subject_id").distinct().collect()}
    staged = {r.id for r in M.batch_master_rows(spark, sf001).select("id").collect()}
    assert ids == staged
    assert {r.migration_id for r in snap.select("migration_id").distinct().collect()} == {M.next_migration_id(spark, sf001).first()[0]}


def test_restored_visits_come_from_one_archived_image(spark, sf001):
    from cohortsync.plans import merging as M
    from cohortsync.plans import reverting as R

    current = M.read_tables(spark, sf001)["tbl_visits"]
    restored = R.revert_visits(spark, sf001)
    assert restored.count() == current.count()
    master = M.read_tables(spark, sf001)["tbl_subject"].select(F.col("id").alias("mid"), F.col("adrc_long_id").alias("bk"))
    images = (
        M.read_history(spark, sf001)
        .where("migration_id = 1")
        .join(master, F.col("adrc_long_id") == F.col("bk"))
        .select("mid", F.col("yr_in_study").alias("iyr"), F.col("contact_memory_prob").alias("icmp"))
    )
    before = current.select(F.col("subject_id").alias("sid"), F.col("yr_in_study").alias("yr"), F.col("contact_memory_prob").alias("old"))
    after = restored.select("subject_id", "yr_in_study", F.col("contact_memory_prob").alias("new"))
    same = F.col("subject_id").eqNullSafe(F.col("sid")) & F.col("yr_in_study").eqNullSafe(F.col("yr")) & F.col("new").eqNullSafe(F.col("old"))
    changed = after.join(before, same, "left_anti")
    unexplained = changed.join(
        images,
        (F.col("subject_id") == F.col("mid")) & (F.col("yr_in_study") == F.col("iyr")) & F.col("new").eqNullSafe(F.col("icmp")),
        "left_anti",
    )
    assert unexplained.count() == 0


@pytest.mark.parametrize(
    "job",
    ["consolidated_rows", "harmonise_staging", "batch_change_preview", "diff_baseline", "latest_demographics_visit"],
)
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, sf0001, job):
    from cohortsync.plans import consolidation, harmonisation, merging, reverting

    fn = next(getattr(m, job) for m in (consolidation, harmonisation, merging, reverting) if hasattr(m, job))
    plan = fn(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_strict_checks_fail_even_when_the_column_is_not_read(spark, odd):
    """The odd table set has NULL visit codes in the medical-history form."""
    from cohortsync.plans import consolidation

    with pytest.raises(Exception):
        consolidation.latest_medical_history(spark, odd).count()
    with pytest.raises(Exception):
        consolidation.consolidated_rows(spark, odd).select("RID").count()


def test_conflicting_staged_rows_stop_the_merge_before_any_write(spark, odd, tmp_path):
    from cohortsync.plans import merging as M

    target = str(tmp_path / "run")
    with pytest.raises(Exception):
        M.write_migration(spark, M.read_tables(spark, odd), M.read_staged(spark, odd), M.read_history(spark, odd), target)
    assert not list((tmp_path / "run").glob("attempt-*/tbl_subject"))
    assert not (tmp_path / "run" / "_MIGRATION_COMMITTED").exists()


def test_full_restore_agrees_with_single_table_restores(spark, sf001):
    from cohortsync.operators.history import version_rows_of
    from cohortsync.plans import merging as M
    from cohortsync.plans import reverting as R

    tables = M.read_tables(spark, sf001)
    restored = R.restored_tables(tables, version_rows_of(M.read_history(spark, sf001), 1))
    assert rows_of(restored["tbl_subject_screen"]) == rows_of(R.revert_screen(spark, sf001))
    assert rows_of(restored["tbl_recruitment"]) == rows_of(R.revert_recruitment(spark, sf001))
    assert rows_of(restored["tbl_subject_contacts"]) == rows_of(R.revert_informants(spark, sf001))
    assert restored["tbl_visits"].count() == tables["tbl_visits"].count()
    assert restored["tbl_subject"].count() == tables["tbl_subject"].count()


def test_null_participant_ids_never_consolidate(spark):
    out = run_chain(
        spark,
        a1=[{"RID": None, "VISCODE": "y1", "MARISTAT": 1}],
        roster=[{"RID": None, "REGTRYID": 7}],
    )
    assert out == {}


def test_streams_survive_split_late_arrivals_and_restart(spark, sf001, tmp_path):
    from cohortsync.plans import consolidation
    from cohortsync.sources.forms import read_form
    from cohortsync.streaming import incremental

    landing = tmp_path / "landing"
    for form, table in (("a1", "uds_a1subdemo"), ("a3", "uds_a3xfhs")):
        rows = read_form(spark, sf001, form)
        # Later visits land first; each part is its own export file.
        parts = [rows.where(F.col("ID") % 3 == k) for k in (2, 0, 1)]
        for i, part in enumerate(parts[:2]):
            part.coalesce(1).write.parquet(str(tmp_path / f"{table}-{i}"))
            src = next((tmp_path / f"{table}-{i}").glob("*.parquet"))
            landing.mkdir(exist_ok=True)
            src.rename(landing / f"{table}-part{i}.parquet")
    state_flags, state_latest = str(tmp_path / "flags"), str(tmp_path / "latest")
    incremental.maintain_family_history_flags(spark, str(landing), state_flags, max_files_per_trigger=1)
    incremental.maintain_latest_demographics(spark, str(landing), state_latest, max_files_per_trigger=1)
    for form, table in (("a1", "uds_a1subdemo"), ("a3", "uds_a3xfhs")):
        rows = read_form(spark, sf001, form)
        rows.where(F.col("ID") % 3 == 1).coalesce(1).write.parquet(str(tmp_path / f"{table}-2"))
        src = next((tmp_path / f"{table}-2").glob("*.parquet"))
        src.rename(landing / f"{table}-part2.parquet")
    flags = incremental.maintain_family_history_flags(spark, str(landing), state_flags, max_files_per_trigger=1)
    latest = incremental.maintain_latest_demographics(spark, str(landing), state_latest, max_files_per_trigger=1)
    assert rows_of(flags) == rows_of(consolidation.family_history_flags(spark, sf001))
    assert rows_of(latest) == rows_of(consolidation.latest_demographics_visit(spark, sf001))


@pytest.mark.parametrize("job", ["harmonise_staging", "consolidated_rows", "latest_demographics_visit", "participants_per_site_approx"])
def test_every_shuffle_is_fed_by_a_map_side_aggregation(spark, sf0001, job):
    """A hot participant must not ship all of its rows through a shuffle."""
    from cohortsync.plans import consolidation, harmonisation

    fn = getattr(consolidation, job, None) or getattr(harmonisation, job)
    lines = fn(spark, sf0001)._jdf.queryExecution().executedPlan().toString().splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert exchanges
    for i in exchanges:
        assert "functions=[partial_" in lines[i + 1], lines[i + 1]
