"""Jobs that restore archived values and compare current tables with a version.

A restore sets the restored columns to the archived values, NULLs included; a diff
reports rows whose compared columns differ, NULL equal to NULL.  Both reach a target row
through its master row: the archived rows of the version that share the master's
business key, preferring those archived under the master's own id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsync.operators.history import (
    CONTACT_RESTORE,
    CORE_SUBJECT,
    EXTENDED_SUBJECT,
    RECRUITMENT_RESTORE,
    SCREEN_RESTORE,
    VISIT_RESTORE,
    VISIT_RESTORE_EXTENDED,
    chosen_images,
    diff_pairs,
    is_informant,
    latest_year_visits,
    newest_informants,
    restore,
    version_rows_of,
)
from cohortsync.plans.merging import latest_version, read_history, read_tables
from cohortsync.sources.files import write_all, write_csv, write_parquet
from cohortsync.sources.forms import read_table
from cohortsync.workspace import run_folder

KEY = "adrc_long_id"


def _inputs(spark: SparkSession, data_dir: str, version: int | None, default_first: bool = True):
    history = read_history(spark, data_dir)
    if version is None:
        version = 1 if default_first else latest_version(history)
    return read_tables(spark, data_dir), version_rows_of(history, version)


def restore_subjects(master: DataFrame, archived: DataFrame, columns) -> DataFrame:
    mapping = {c: c for c in columns}
    return restore(master, chosen_images(master, archived, mapping), mapping, "id")


def restore_screens(screen: DataFrame, master: DataFrame, archived: DataFrame) -> DataFrame:
    return restore(screen, chosen_images(master, archived, SCREEN_RESTORE), SCREEN_RESTORE, "subject_id")


def restore_recruitment(recruitment: DataFrame, master: DataFrame, archived: DataFrame) -> DataFrame:
    return restore(recruitment, chosen_images(master, archived, RECRUITMENT_RESTORE), RECRUITMENT_RESTORE, "subject_id")


def restore_informants(contacts: DataFrame, master: DataFrame, archived: DataFrame, newest_only: bool = False) -> DataFrame:
    images = chosen_images(master, archived, CONTACT_RESTORE)
    predicate = is_informant()
    if newest_only:
        newest = newest_informants(contacts).select(F.col("id").alias("__newest"))
        contacts_marked = contacts.join(newest, contacts["id"] == newest["__newest"], "left")
        restored = restore(contacts_marked, images, CONTACT_RESTORE, "subject_id", predicate=F.col("__newest").isNotNull())
        return restored.select(*contacts.columns)
    return restore(contacts, images, CONTACT_RESTORE, "subject_id", predicate=predicate)


def restore_visits(visits: DataFrame, master: DataFrame, archived: DataFrame, extended: bool = False) -> DataFrame:
    mapping = VISIT_RESTORE_EXTENDED if extended else VISIT_RESTORE
    return restore(visits, chosen_images(master, archived, mapping, by_year=True), mapping, "subject_id", by_year=True)


def _write_back(spark: SparkSession, df: DataFrame, job: str, table: str) -> DataFrame:
    return spark.read.parquet(write_parquet(df, f"{run_folder(spark, job)}/{table}"))


def revert_screen(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Eight screening columns restored from a version (default 1); ms_famhxad stays."""
    tables, archived = _inputs(spark, data_dir, version)
    out = restore_screens(tables["tbl_subject_screen"], tables["tbl_subject"], archived)
    return _write_back(spark, out, "revert_screen", "tbl_subject_screen")


def revert_recruitment(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Referral source and comments restored from a version (default 1)."""
    tables, archived = _inputs(spark, data_dir, version)
    out = restore_recruitment(tables["tbl_recruitment"], tables["tbl_subject"], archived)
    return _write_back(spark, out, "revert_recruitment", "tbl_recruitment")


def revert_informants(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """The relationship of every informant contact restored from a version (default 1)."""
    tables, archived = _inputs(spark, data_dir, version)
    out = restore_informants(tables["tbl_subject_contacts"], tables["tbl_subject"], archived)
    return _write_back(spark, out, "revert_informants", "tbl_subject_contacts")


def revert_newest_informant(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """The relationship of each subject's newest informant restored; older ones stay."""
    tables, archived = _inputs(spark, data_dir, version)
    out = restore_informants(tables["tbl_subject_contacts"], tables["tbl_subject"], archived, newest_only=True)
    return _write_back(spark, out, "revert_newest_informant", "tbl_subject_contacts")


def revert_visits(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Memory-concern fields of the archived visit year restored, NULLs included."""
    tables, archived = _inputs(spark, data_dir, version)
    out = restore_visits(tables["tbl_visits"], tables["tbl_subject"], archived)
    return _write_back(spark, out, "revert_visits", "tbl_visits")


def revert_visits_extended(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Memory-concern fields and the six visit scores and dates of the archived year."""
    tables, archived = _inputs(spark, data_dir, version)
    out = restore_visits(tables["tbl_visits"], tables["tbl_subject"], archived, extended=True)
    return _write_back(spark, out, "revert_visits_extended", "tbl_visits")


def restored_tables(tables, archived: DataFrame, extended: bool = False) -> dict[str, DataFrame]:
    """All five tables restored from one version's images (the core or extended preset).

    The image of each master row is chosen once, over every restored column, and shared
    by the five tables (visits choose per study year), so each table's values come from
    the same archived row and the history is joined to the master only twice.
    """
    master = tables["tbl_subject"]
    subject_cols = EXTENDED_SUBJECT if extended else CORE_SUBJECT
    visit_map = VISIT_RESTORE_EXTENDED if extended else VISIT_RESTORE
    wide = {c: c for c in [*subject_cols, *SCREEN_RESTORE.values(), *RECRUITMENT_RESTORE.values(), *CONTACT_RESTORE.values()]}
    images = chosen_images(master, archived, wide)
    year_images = chosen_images(master, archived, visit_map, by_year=True)
    contacts = tables["tbl_subject_contacts"]
    if extended:
        newest = newest_informants(contacts).select(F.col("id").alias("__newest"))
        marked = contacts.join(newest, contacts["id"] == newest["__newest"], "left")
        restored_contacts = restore(marked, images, CONTACT_RESTORE, "subject_id", predicate=F.col("__newest").isNotNull()).select(*contacts.columns)
    else:
        restored_contacts = restore(contacts, images, CONTACT_RESTORE, "subject_id", predicate=is_informant())
    return {
        "tbl_subject": restore(master, images, {c: c for c in subject_cols}, "id"),
        "tbl_subject_screen": restore(tables["tbl_subject_screen"], images, SCREEN_RESTORE, "subject_id"),
        "tbl_recruitment": restore(tables["tbl_recruitment"], images, RECRUITMENT_RESTORE, "subject_id"),
        "tbl_subject_contacts": restored_contacts,
        "tbl_visits": restore(tables["tbl_visits"], year_images, visit_map, "subject_id", by_year=True),
    }


def _write_tables(spark: SparkSession, tables: dict[str, DataFrame], job: str) -> DataFrame:
    folder = run_folder(spark, job)
    write_all([(df, f"{folder}/{name}", {}) for name, df in tables.items()])
    parts = [
        spark.read.parquet(f"{folder}/{name}").agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def revert_to_version(spark: SparkSession, data_dir: str, version: int | None = None, extended: bool = False) -> DataFrame:
    """All five operational tables restored from a version (default 1), NULLs included.

    The core preset restores 27 columns (every informant); the extended preset 37
    (newest informant only).  Writes the restored tables; returns their row counts.
    """
    tables, archived = _inputs(spark, data_dir, version)
    return _write_tables(spark, restored_tables(tables, archived, extended), "revert_to_version")


# -- Diffs --------------------------------------------------------------------------------

# (master column, history column, short name) of the latest-version diff.
LATEST_DIFF = [
    ("demographic_language_caregiver", "language_caregiver"),
    ("demographic_language_testing", "language_testing"),
    ("demographic_marital_status_combo", "marital_status"),
    ("demographic_sex_at_birth", "sex_at_birth"),
    ("dob", "dob"),
    ("education_highest", "education_highest"),
    ("demographic_race", "race"),
    ("subject_occupation", "occupation"),
    ("veteran", "veteran"),
    ("demographic_gender", "gender"),
    ("education_level", "education_level"),
    ("mmse", "mmse"),
    ("lst_moca", "lst_moca"),
    ("lst_drs", "lst_drs"),
]


def diff_master(master: DataFrame, archived: DataFrame) -> DataFrame:
    """Master rows differing from the archived rows on the 14 compared columns."""
    arch = archived.select(F.col(KEY).alias("__bk"), *[F.col(c).alias(f"__v_{c}") for c, _ in LATEST_DIFF])
    joined = master.join(arch, master[KEY] == arch["__bk"], "inner")
    pairs = []
    for col, short in LATEST_DIFF:
        cur_alias = "subject_occupation" if short == "occupation" else f"subject_{short}"
        pairs.append((col, f"__v_{col}", cur_alias, f"version_{short}"))
    return diff_pairs(joined, pairs, [KEY])


def diff_latest_version(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Master rows that differ from a version (default the latest) on 14 columns."""
    history = read_history(spark, data_dir)
    version = latest_version(history) if version is None else version
    return diff_master(read_table(spark, data_dir, "tbl_subject"), version_rows_of(history, version))


def export_latest_diff_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest-version diff, written as a headed CSV report and returned."""
    report = diff_latest_version(spark, data_dir)
    folder = run_folder(spark, "export_latest_diff_csv")
    rows = spark.read.parquet(write_parquet(report, f"{folder}/report"))
    write_csv(rows, f"{folder}/report.csv")
    return rows


def diff_baseline(spark: SparkSession, data_dir: str, version: int = 1) -> DataFrame:
    """All five tables against a version (default 1) on 37 columns.

    Every informant and every visit row of the subject's current latest year is compared
    with the one archived value; a row per combination that differs anywhere.
    """
    tables = read_tables(spark, data_dir)
    archived = version_rows_of(read_history(spark, data_dir), version)
    master = tables["tbl_subject"]
    screen = tables["tbl_subject_screen"].select(F.col("subject_id").alias("__s"), *[F.col(c).alias(f"screen_{c}") for c in SCREEN_RESTORE])
    recruit = tables["tbl_recruitment"].select(F.col("subject_id").alias("__r"), *[F.col(c).alias(f"recruitment_{c}") for c in RECRUITMENT_RESTORE])
    contacts = tables["tbl_subject_contacts"].where(is_informant()).select(
        F.col("subject_id").alias("__c"), F.col("relationship_with_subject").alias("contact_relationship_with_subject")
    )
    visits = latest_year_visits(tables["tbl_visits"]).select(
        F.col("subject_id").alias("__v"), *[F.col(c).alias(f"visit_{c}") for c in VISIT_RESTORE_EXTENDED]
    )
    hist_cols = list(EXTENDED_SUBJECT) + list(SCREEN_RESTORE.values()) + list(RECRUITMENT_RESTORE.values()) + list(CONTACT_RESTORE.values()) + list(VISIT_RESTORE_EXTENDED.values())
    arch = archived.select(F.col(KEY).alias("__bk"), *[F.col(c).alias(f"archived_{c}") for c in dict.fromkeys(hist_cols)])
    joined = (
        master.join(arch, master[KEY] == arch["__bk"], "inner")
        .join(screen, F.col("id") == F.col("__s"), "left")
        .join(recruit, F.col("id") == F.col("__r"), "left")
        .join(contacts, F.col("id") == F.col("__c"), "left")
        .join(visits, F.col("id") == F.col("__v"), "left")
    )
    pairs = [(c, f"archived_{c}", f"current_{c}", f"archived_{c}") for c in EXTENDED_SUBJECT]
    pairs += [(f"screen_{t}", f"archived_{h}", f"current_screen_{t}", f"archived_screen_{t}") for t, h in SCREEN_RESTORE.items()]
    pairs += [(f"recruitment_{t}", f"archived_{h}", f"current_{t}", f"archived_{h}") for t, h in RECRUITMENT_RESTORE.items()]
    pairs += [("contact_relationship_with_subject", "archived_relationship_with_subject", "current_relationship_with_subject", "archived_relationship")]
    pairs += [(f"visit_{t}", f"archived_{h}", f"current_visit_{t}", f"archived_visit_{t}") for t, h in VISIT_RESTORE_EXTENDED.items()]
    pairs = [(a, b, c, d if d != c else d + "_archived") for a, b, c, d in pairs]
    return diff_pairs(joined, pairs, ["id", KEY])


def baseline_pairs() -> dict[str, tuple[str, str]]:
    """Report name of each compared value -> its current and archived column in ``diff_baseline``."""
    short = dict(LATEST_DIFF)
    last = [c for c in EXTENDED_SUBJECT if c not in short and c != "naccid"]
    names = {short.get(c, c): (f"current_{c}", f"archived_{c}") for c in [*short, *last, "naccid"]}
    names |= {f"screen_{c}": (f"current_screen_{c}", f"archived_screen_{c}") for c in SCREEN_RESTORE}
    names |= {f"recruitment_{c.removesuffix('_combo')}": (f"current_{c}", f"archived_{h}") for c, h in RECRUITMENT_RESTORE.items()}
    names["contact_relationship"] = ("current_relationship_with_subject", "archived_relationship")
    return names | {f"visits_{c}": (f"current_visit_{c}", f"archived_visit_{c}") for c in VISIT_RESTORE_EXTENDED}


def diff_baseline_columns(spark: SparkSession, data_dir: str, version: int = 1) -> DataFrame:
    """``diff_baseline`` with one column per compared value: a pair of its current and archived state.

    Also writes the rows flat, with two columns per value, for tools that read no nested columns.
    """
    rows, names = diff_baseline(spark, data_dir, version), baseline_pairs()
    flat = [F.col(c).alias(f"{side}_{name}") for name, pair in names.items() for side, c in zip(("subject", "version"), pair, strict=True)]
    report = _write_back(spark, rows.select(KEY, *flat), "diff_baseline_columns", "report")
    return report.select(KEY, *[
        F.struct(F.col(f"subject_{name}").alias("subject"), F.col(f"version_{name}").alias("version")).alias(name) for name in names
    ])


def history_version_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per archived run: its time, rows, distinct subjects and registry ids, and
    subjects archived more than once (tied latest visit years), to choose a version to
    compare with or restore."""
    history = read_history(spark, data_dir)
    per_subject = history.groupBy("migration_id", "subject_id").agg(
        F.count(F.lit(1)).alias("__n"), F.max("archived_at").alias("__at"), F.max(KEY).alias("__bk")
    )
    return per_subject.groupBy("migration_id").agg(
        F.max("__at").alias("archived_at"),
        F.sum("__n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_subjects"),
        F.count_if(F.col("__n") > 1).cast("bigint").alias("n_subjects_repeated"),
    )
