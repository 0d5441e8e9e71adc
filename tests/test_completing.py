"""Export checks, undoing one merge, new participants and gaps, against plain Python."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortsync.functions import codes
from cohortsync.functions.scalar import parse_date
from cohortsync.operators import images
from cohortsync.plans import backfill, export_checks, harmonisation, merging, registration, reverting, undoing
from cohortsync.plans.study import read_forms
from cohortsync.sources.forms import read_table
from cohortsync.sources.schemas import FORM_TABLES, ROW_IMAGE_COLUMNS, TABLE_ROW_COLUMNS
from tests.oracle import key as row_key
from tests.oracle import norm, rows_of

NAMES = [c for c, _ in TABLE_ROW_COLUMNS]


def undo_by_hand(rows, old, run):
    """Rows and images as dictionaries; one key at a time."""

    def of(row):
        return tuple(row[c] for c in images.ROW_KEY)

    now, then = defaultdict(list), defaultdict(lambda: defaultdict(list))
    for row in rows:
        now[of(row)].append(row)
    for image in old:
        if image["migration_id"] >= run:
            then[of(image)][image["migration_id"]].append(image)
    out = []
    for key, here in now.items():
        runs = then[key]
        if len(here) == 1:
            runs = {r: [x for i, x in enumerate(xs) if x not in xs[:i]] for r, xs in runs.items()}
        mine, later = runs.get(run, []), [xs for r, xs in runs.items() if r > run]
        if len(here) == 1 and len(mine) == 1 and all(len(xs) == 1 for xs in later):
            row = dict(here[0])
            for c in images.MERGED_COLUMNS:
                if all(xs[0][c] == here[0][c] for xs in later):
                    row[c] = mine[0][c]
            if not (mine[0]["inserted"] and all(row[c] is None for c in images.MERGED_COLUMNS)):
                out.append(row)
        elif len(here) > 1 and not later and len(mine) == len(here):
            out += [x for x in mine if not x["inserted"]]
        else:
            out += here
    return sorted((tuple(norm(r[c]) for c in NAMES) for r in out), key=row_key)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_one_merge_undone_equals_doing_it_by_hand(spark, request, folder):
    data = request.getfixturevalue(folder)
    rows = [r.asDict() for r in images.table_rows(merging.read_tables(spark, data)).collect()]
    old = [r.asDict() for r in read_table(spark, data, "row_images").drop("archived_at").collect()]
    got = rows_of(undoing.undo_single_merge(spark, data))
    assert got == undo_by_hand(rows, old, 2)
    assert got != sorted((tuple(norm(r[c]) for c in NAMES) for r in rows), key=row_key)


@pytest.mark.parametrize("run", [1, 2, 3])
def test_undo_cases(spark, run):
    """Made-up visits: changed later, equal copies, rows that share a key, and inserted screens."""

    def row(table, subject, **values):
        return {c: None for c in NAMES} | {"table_name": table, "subject_id": subject} | values

    def image(number, table, subject, inserted=False, **values):
        return row(table, subject, **values) | {"migration_id": number, "archived_at": None, "inserted": inserted}

    v, s = "tbl_visits", "tbl_subject_screen"
    rows = [row(v, 1, mmse=5, moca=7), row(v, 2, mmse=1), row(v, 2, mmse=2), row(v, 3, mmse=3), row(s, 4, ms_stroke="Yes"), row(s, 5), row(v, None, mmse=4)]
    old = [
        image(1, v, 1, mmse=3), image(2, v, 1, mmse=4, moca=6), image(2, v, 1, mmse=4, moca=6), image(3, v, 1, mmse=5, moca=6),
        image(2, v, 2, mmse=8), image(2, v, 2, mmse=9), image(1, v, 3, mmse=1), image(1, v, 3, mmse=2),
        image(2, s, 4, True), image(3, s, 5, True), image(3, v, None),
    ]
    schema = ", ".join(f"{c} {t}" for c, t in TABLE_ROW_COLUMNS)
    image_schema = ", ".join(f"{c} {t}" for c, t in ROW_IMAGE_COLUMNS)
    table = spark.createDataFrame([tuple(r[c] for c in NAMES) for r in rows], schema)
    archive = spark.createDataFrame([tuple(r[c] for c, _ in ROW_IMAGE_COLUMNS) for r in old], image_schema)
    undone, stuck = images.undo_merge(table, archive, run)
    assert rows_of(undone) == undo_by_hand(rows, old, run)
    assert sorted(r.subject_id for r in stuck.collect()) == {1: [3], 2: [], 3: []}[run]


def test_undone_and_unclear_rows_are_computed_once(spark, sf0001, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def store(df):
        df.write.parquet(f"{tmp_path}/rows")
        return spark.read.parquet(f"{tmp_path}/rows")

    archive = read_table(spark, sf0001, "row_images")
    undone, stuck = images.undo_merge(images.table_rows(merging.read_tables(spark, sf0001)), archive.mapInArrow(counted, archive.schema), 2, store)
    once = read.value
    assert undone.count() >= stuck.count() and read.value == once > 0


def test_a_merge_undone_at_once_leaves_no_trace(spark, sf001):
    tables, staged = merging.read_tables(spark, sf001), merging.read_staged(spark, sf001)
    before = images.touched_rows(tables, staged, 5, merging.run_stamp())
    merged = images.table_rows(merging.migrate(tables, staged, merging.read_history(spark, sf001)).tables)
    assert rows_of(images.undo_merge(merged, before, 5)[0]) == rows_of(images.table_rows(tables))


def test_registered_participants_are_new_and_complete(spark, sf001):
    got = registration.register_new_participants(spark, sf001).cache()
    staged = {r.adrc_long_id: r for r in merging.prepare_batch(merging.read_staged(spark, sf001)).collect()}
    known = {r.adrc_long_id for r in read_table(spark, sf001, "tbl_subject").collect()}
    want = {k for k in staged if k is not None and k not in known}
    by_table = defaultdict(dict)
    for r in got.collect():
        by_table[r.table_name][r.adrc_long_id] = r
    assert got.count() == sum(map(len, by_table.values()))
    for name in ("tbl_subject", "tbl_subject_screen", "tbl_recruitment"):
        assert set(by_table[name]) == want
    assert set(by_table["tbl_subject_contacts"]) == {k for k in want if staged[k].relationship_with_subject is not None}
    assert set(by_table["tbl_visits"]) == {k for k in want if staged[k].yr_in_study is not None}
    for k, r in by_table["tbl_subject"].items():
        assert all(norm(r[c]) == norm(staged[k][c]) for c in merging.SUBJECT_COLUMNS)
        assert by_table["tbl_subject_screen"][k].subject_id == r.subject_id
    for k, r in by_table["tbl_visits"].items():
        assert (r.mmse, r.mmse_date, r.drs_date) == (staged[k].mmse, staged[k].c1_visit_date, staged[k].c1_visit_date)
    taken = merging.read_history(spark, sf001).agg(F.max("subject_id")).first()[0]
    ids = {r.subject_id for r in by_table["tbl_subject"].values()}
    assert len(ids) == len(want) and min(ids) > taken


def test_merging_after_registration_changes_no_new_row(spark, sf001):
    new = registration.register_new_participants(spark, sf001)
    batch = merging.prepare_batch(merging.read_staged(spark, sf001))
    tables = images.tables_of(new)
    merged = merging.migrate(tables, batch, merging.read_history(spark, sf001), batch=batch).tables
    assert rows_of(images.table_rows(merged)) == rows_of(images.table_rows(tables))


def test_numbers_have_no_gaps(spark, tmp_path):
    got = registration.numbered(spark.range(0, 100, 1, 7).where("id % 3 = 0"), f"{tmp_path}/rows")
    assert sorted(r.number for r in got.collect()) == list(range(1, 35))


def test_gaps_take_the_last_known_value(spark, sf001):
    """Each form's columns come from the jobs of single rules; the choice is made by hand."""
    forms = read_forms(spark, sf001, names := ["a1", "a2", "b4", "c1", "enroll", "lhq", "roster"], exports=names)
    plain = {
        "a1": {"education_level": "EDUC", "subject_occupation": "PRIOCC"}, "b4": {"cdrglob": "CDRGLOB"}, "roster": {"naccid": "NACCID"},
        "c1": {"mmse": "MMSE", "lst_moca": "MOCATOTS", "lst_drs": "XPBS01DTO", "demographic_language_testing": "MMSELAN"},
        "a2": {"demographic_language_caregiver": "LANG"},
        "enroll": {"subject_status_adrc_xfer": "OLDADCID", "subject_status_adrc_xfer_name": "PREVENRL"},
    }
    values = {f: {r.ID: {c: r[s] for c, s in plain.get(f, {}).items()} for r in df.collect()} for f, df in forms.items()}
    renamed = {
        "marital": "demographic_marital_status_combo", "sex_at_birth": "demographic_sex_at_birth",
        "gender": "demographic_gender", "race": "demographic_race",
    }
    for job in ("decode_demographic_codes", "gender_first_token", "race_singleton_array", "dob_from_birth_parts", "language_slots"):
        for r in getattr(harmonisation, job)(spark, sf001).collect():
            row = {renamed.get(c, c): v for c, v in r.asDict().items()}
            values["lhq" if job == "language_slots" else "a1"][r.ID].update({c: v for c, v in row.items() if c in merging.SUBJECT_COLUMNS})
    last, registry = defaultdict(dict), {}
    for form, df in forms.items():
        for r in df.collect():
            visits = form not in ("enroll", "roster")
            if visits and r.VISCODE is None:
                continue
            at = (int("".join(x for x in r.VISCODE if x.isdigit())) if visits else 0, r.ID)
            row = values[form][r.ID]
            if form == "roster":
                registry[r.RID] = max(registry.get(r.RID, ((-1, -1), None)), (at, r.REGTRYID), key=lambda x: x[0])
            units = [harmonisation.LANGUAGE_SLOTS] if form == "lhq" else [[c] for c in row]
            for unit in units:
                found = [row[c] for c in unit]
                if any(v is not None for v in found) and at > last[r.RID].get(unit[0], ((-1, -1),))[0]:
                    last[r.RID][unit[0]] = (at, dict(zip(unit, found)))
    people = defaultdict(list)
    for rid, (_, registry_id) in registry.items():
        people[registry_id].append(rid)
    want, filled = [], 0
    for r in read_table(spark, sf001, "tbl_subject").collect():
        row = r.asDict()
        mine = last[people[r.adrc_long_id][0]] if r.adrc_long_id is not None and len(people.get(r.adrc_long_id, [])) == 1 else {}
        for _, unit in mine.values():
            if all(r[c] is None for c in unit):
                for c, v in unit.items():
                    if c in ("demographic_language_caregiver", "demographic_language_testing") and v is not None:
                        v = codes.LANG_MAP.get(v, "Unknown")
                    row[c] = str(v) if v is not None and c in ("lst_moca", "subject_status_adrc_xfer", "subject_status_adrc_xfer_name") else v
                    filled += v is not None
        want.append(tuple(norm(v) for v in row.values()))
    assert filled > 0
    got = backfill.fill_master_gaps(spark, sf001)
    assert rows_of(got) == sorted(want, key=row_key)


def test_export_check_finds_every_faulty_entry(spark, sf001, odd):
    """Judged row by row; the number of checked columns with a value outside its codes is not zero."""
    for folder in (sf001, odd):
        forms = read_forms(spark, folder, export_checks.CHECKED_FORMS, exports=export_checks.CHECKED_FORMS)
        want = set()
        for form, df in forms.items():
            name = FORM_TABLES[form].removeprefix("uds_")
            dated = {} if "VISITDATE" not in df.columns else {
                r.VISITDATE: r.day for r in df.select("VISITDATE", parse_date("VISITDATE", strict=False).alias("day")).distinct().collect()
            }
            for r in df.collect():
                for c, v in r.asDict().items():
                    problem = None
                    if c == "REGTRYID" and v is None:
                        problem = "no id"
                    elif c == "VISCODE" and (v is None or not re.search(r"y\d", v)):
                        problem = "no visit" if v is None else "bad visit"
                    elif c == "VISITDATE" and v is not None and dated[v] is None:
                        problem = "bad date"
                    elif v is not None and v not in export_checks.VALID_VALUES.get(c, [v]):
                        problem = "bad value"
                    if problem:
                        want.add((name, r.ID, c, None if v is None else str(v), problem))
        got = [tuple(r) for r in export_checks.check_exports_before_sync(spark, folder).collect()]
        assert len(got) == len(want) > 0 and set(got) == want


def test_baseline_pairs_hold_the_values_of_the_flat_report(spark, sf001):
    got = reverting.diff_baseline_columns(spark, sf001)
    flat = reverting.diff_baseline(spark, sf001)
    assert len(got.columns) == 38 and got.columns[17:20] == ["cdrglob", "naccid", "screen_ad_disease_modifying"]
    order = [c for pair in reverting.baseline_pairs().values() for c in pair]
    assert sorted(order) == sorted(flat.columns[2:])
    pairs = [F.col(f"{c}.{side}").alias(f"{c}_{side}") for c in got.columns[1:] for side in ("subject", "version")]
    assert rows_of(got.select("adrc_long_id", *pairs)) == rows_of(flat.select("adrc_long_id", *order))
