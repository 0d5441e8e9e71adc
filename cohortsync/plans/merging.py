"""Jobs of the second half: the staged batch merged into the operational tables.

The merge archives before-images, then patches the master, screening, recruitment,
informant and visit tables from the batch, all or nothing, and clears staging last.
Operational tables are never changed in place: a run writes every new table to a fresh
folder and marks the folder committed only after the last write succeeded.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsync.functions.scalar import text_to_int
from cohortsync.operators.history import is_informant, latest_year_visits, newest_informants, snapshot
from cohortsync.operators.images import touched_rows
from cohortsync.operators.merge import change_preview, insert_missing, patch, prepare_batch, resolve_batch, upsert
from cohortsync.operators.relational import anti_join, left_join_children, left_join_filtered, next_version, require, semi_join
from cohortsync.sources.files import empty_table, write_all, write_parquet
from cohortsync.sources.forms import read_table
from cohortsync.sources.schemas import (
    HISTORY_NAMES,
    OPERATIONAL_TABLES,
    RECRUITMENT_VALUES,
    SCREEN_VALUES,
    STAGING_NAMES,
    STAGING_SCHEMA,
    SUBJECT_VALUES,
)
from cohortsync.workspace import run_folder

KEY = "adrc_long_id"
SUBJECT_COLUMNS = [c for c, _ in SUBJECT_VALUES]
SCREEN_COLUMNS = [c for c, _ in SCREEN_VALUES]
RECRUITMENT_COLUMNS = [c for c, _ in RECRUITMENT_VALUES]

# Visit column -> staged column or expression that patches it.
VISIT_ASSIGNMENTS = {
    "contact_memory_prob": "contact_memory_prob",
    "contact_memory_prob_onset_yr": "visit_date",
    "mmse": "mmse",
    "mmse_date": "c1_visit_date",
    "moca": "__moca",
    "moca_date": "c1_visit_date",
    "drs": "lst_drs",
    "drs_date": "c1_visit_date",
    "moca_mis": "moca_mis",
}


def read_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in OPERATIONAL_TABLES}


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_subjects")


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "version_control")


def latest_version(history: DataFrame) -> int | None:
    """The highest run id present (one scalar, from a global aggregate)."""
    return history.agg(F.max("migration_id")).first()[0]


# -- Lookups and reports ------------------------------------------------------------------


def next_migration_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id of the next merge run: highest id plus one, 1 for an empty history."""
    return next_version(read_history(spark, data_dir))


def newest_informant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subject's informant contact with the highest contact id."""
    return newest_informants(read_table(spark, data_dir, "tbl_subject_contacts"))


def latest_visit_year_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subject's visit rows of its highest study year, ties kept."""
    return latest_year_visits(read_table(spark, data_dir, "tbl_visits"))


def max_visit_year_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest non-NULL study year per subject (NULL subject ids form one group)."""
    visits = read_table(spark, data_dir, "tbl_visits")
    return visits.groupBy("subject_id").agg(F.max("yr_in_study").alias("max_yr"))


def master_with_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master rows widened with their screening and recruitment rows."""
    tables = read_tables(spark, data_dir)
    master = tables["tbl_subject"].select("id", KEY)
    return left_join_children(master, [tables["tbl_subject_screen"], tables["tbl_recruitment"]])


def subjects_without_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master subjects with no screening row; a NULL screening subject id hides nobody."""
    tables = read_tables(spark, data_dir)
    return anti_join(tables["tbl_subject"].select("id", KEY), tables["tbl_subject_screen"], "id", "subject_id")


def version_rows(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Master rows joined to the history rows of one version (default the latest)."""
    history = read_history(spark, data_dir)
    version = latest_version(history) if version is None else version
    archived = history.where(F.col("migration_id") == F.lit(version)).select(
        F.col(KEY).alias("__bk"), F.col("subject_id").alias("archived_subject_id"), "archived_at"
    )
    master = read_table(spark, data_dir, "tbl_subject").select("id", KEY)
    return master.join(archived, master[KEY] == archived["__bk"], "inner").select("id", KEY, "archived_subject_id", "archived_at")


def informant_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts whose type is exactly 'Informant'."""
    return read_table(spark, data_dir, "tbl_subject_contacts").where(is_informant())


def master_with_informants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master rows widened with all their informants; masters without one are kept."""
    tables = read_tables(spark, data_dir)
    contacts = tables["tbl_subject_contacts"].select(F.col("id").alias("contact_id"), "subject_id", "contact_type", "relationship_with_subject")
    joined = left_join_filtered(tables["tbl_subject"].select("id", KEY), contacts, is_informant())
    return joined.select("id", KEY, "contact_id", "relationship_with_subject")


def batch_master_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master rows named by the staged batch, once each."""
    return semi_join(read_table(spark, data_dir, "tbl_subject"), read_staged(spark, data_dir), KEY)


def resolve_staged_subject_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (staged registry id, master id) pairs; unknown keys give none."""
    keys = read_staged(spark, data_dir).select(KEY).distinct()
    return resolve_batch(keys, read_table(spark, data_dir, "tbl_subject")).select(KEY, "subject_id").distinct()


def unknown_staged_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged registry ids the master does not know, with their staged row counts.

    Writes the staged rows carrying them to a quarantine folder.
    """
    staged = read_staged(spark, data_dir)
    unknown_rows = anti_join(staged, read_table(spark, data_dir, "tbl_subject"), KEY)
    path = write_parquet(unknown_rows, f"{run_folder(spark, 'unknown_staged_subjects')}/quarantine")
    quarantined = spark.read.parquet(path)
    return quarantined.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_rows"))


def duplicate_staged_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry ids staged more than once: row count and distinct-row count.

    A distinct count above 1 is a conflict; ``prepare_batch`` stops any merge on it.
    """
    staged = read_staged(spark, data_dir)
    distinct_rows = staged.groupBy(*staged.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (
        distinct_rows.groupBy(KEY)
        .agg(F.sum("__n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_distinct"))
        .where(F.col("n_rows") > 1)
    )


def staged_visits_without_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged (registry id, master id, study year) with no visit row of that id and year."""
    staged = read_staged(spark, data_dir).select(KEY, "yr_in_study").distinct()
    resolved = resolve_batch(staged, read_table(spark, data_dir, "tbl_subject"))
    visits = read_table(spark, data_dir, "tbl_visits").select(F.col("subject_id").alias("__sid"), F.col("yr_in_study").alias("__yr"))
    cond = (F.col("subject_id") == F.col("__sid")) & (F.col("yr_in_study") == F.col("__yr"))
    return resolved.join(visits, cond, "left_anti").select(KEY, "subject_id", "yr_in_study").distinct()


# -- Patches ------------------------------------------------------------------------------


def batch_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_batch(read_staged(spark, data_dir), KEY)


def patch_master_table(master: DataFrame, batch: DataFrame) -> DataFrame:
    """Every master row once; staged non-NULL values overwrite, 'Unknown' included."""
    return patch(master, batch.select(KEY, *SUBJECT_COLUMNS), [KEY], {c: c for c in SUBJECT_COLUMNS})


def screens_to_insert(screen: DataFrame, batch: DataFrame, master: DataFrame) -> DataFrame:
    return insert_missing(screen, resolve_batch(batch, master), SCREEN_COLUMNS)


def upsert_screen_table(screen: DataFrame, batch: DataFrame, master: DataFrame) -> DataFrame:
    return upsert(screen, resolve_batch(batch, master), SCREEN_COLUMNS)


def patch_recruitment_table(recruitment: DataFrame, batch: DataFrame, master: DataFrame) -> DataFrame:
    resolved = resolve_batch(batch, master).select("subject_id", *RECRUITMENT_COLUMNS)
    return patch(recruitment, resolved, ["subject_id"], {c: c for c in RECRUITMENT_COLUMNS})


def patch_contact_table(contacts: DataFrame, batch: DataFrame, master: DataFrame) -> DataFrame:
    resolved = resolve_batch(batch, master).select("subject_id", "relationship_with_subject")
    return patch(contacts, resolved, ["subject_id"], {"relationship_with_subject": "relationship_with_subject"}, predicate=is_informant())


def patch_visit_table(visits: DataFrame, batch: DataFrame, master: DataFrame) -> DataFrame:
    """Visits matching the staged study year take the staged values; one staged test date
    feeds all three test-date columns even when the score is NULL."""
    readable = F.col("lst_moca").isNull() | (F.col("lst_moca") == F.lit("")) | text_to_int("lst_moca", strict=False).isNotNull()
    resolved = (
        require(resolve_batch(batch, master), readable, F.concat(F.lit("not an integer: "), F.col("lst_moca")))
        .where(F.col("yr_in_study").isNotNull())
        .withColumn("__moca", text_to_int("lst_moca", strict=False))
        .select("subject_id", "yr_in_study", *dict.fromkeys(VISIT_ASSIGNMENTS.values()))
    )
    return patch(visits, resolved, ["subject_id", "yr_in_study"], VISIT_ASSIGNMENTS)


def patch_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master table patched from the staged batch, written and read back."""
    patched = patch_master_table(read_table(spark, data_dir, "tbl_subject"), batch_of(spark, data_dir))
    return spark.read.parquet(write_parquet(patched, f"{run_folder(spark, 'patch_master')}/tbl_subject"))


def insert_missing_screens(spark: SparkSession, data_dir: str) -> DataFrame:
    """New screening rows for staged subjects that have none."""
    tables = read_tables(spark, data_dir)
    return screens_to_insert(tables["tbl_subject_screen"], batch_of(spark, data_dir), tables["tbl_subject"])


def upsert_screens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The screening table with missing rows inserted and staged subjects' rows patched."""
    tables = read_tables(spark, data_dir)
    out = upsert_screen_table(tables["tbl_subject_screen"], batch_of(spark, data_dir), tables["tbl_subject"])
    return spark.read.parquet(write_parquet(out, f"{run_folder(spark, 'upsert_screens')}/tbl_subject_screen"))


def patch_recruitment(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_tables(spark, data_dir)
    out = patch_recruitment_table(tables["tbl_recruitment"], batch_of(spark, data_dir), tables["tbl_subject"])
    return spark.read.parquet(write_parquet(out, f"{run_folder(spark, 'patch_recruitment')}/tbl_recruitment"))


def patch_informants(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_tables(spark, data_dir)
    out = patch_contact_table(tables["tbl_subject_contacts"], batch_of(spark, data_dir), tables["tbl_subject"])
    return spark.read.parquet(write_parquet(out, f"{run_folder(spark, 'patch_informants')}/tbl_subject_contacts"))


def patch_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_tables(spark, data_dir)
    out = patch_visit_table(tables["tbl_visits"], batch_of(spark, data_dir), tables["tbl_subject"])
    return spark.read.parquet(write_parquet(out, f"{run_folder(spark, 'patch_visits')}/tbl_visits"))


def batch_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which master values the batch would change, from what to what; writes nothing."""
    return change_preview(read_table(spark, data_dir, "tbl_subject"), batch_of(spark, data_dir), SUBJECT_COLUMNS)


# -- Snapshot and the whole merge ---------------------------------------------------------


def run_stamp(archived_at=None) -> dt.datetime:
    """The run's audit time, fixed once (whole seconds, local wall-clock time)."""
    return (archived_at or dt.datetime.now()).replace(microsecond=0)


def snapshot_rows(spark: SparkSession, data_dir: str, archived_at=None, migration_id: int | None = None) -> DataFrame:
    tables = read_tables(spark, data_dir)
    history = read_history(spark, data_dir)
    run_id = migration_id if migration_id is not None else (latest_version(history) or 0) + 1
    return snapshot(tables, read_staged(spark, data_dir).select(KEY), run_id, run_stamp(archived_at))


def snapshot_before_merge(spark: SparkSession, data_dir: str, archived_at=None) -> DataFrame:
    """Before-images of the staged subjects, appended to a new history partition.

    The run id and time are fixed before anything is written; the rows are written as
    the run's partition of the history and read back.
    """
    rows = snapshot_rows(spark, data_dir, archived_at)
    path = write_parquet(rows, f"{run_folder(spark, 'snapshot_before_merge')}/version_control", partition_by=["migration_id"])
    return spark.read.parquet(path).select(*HISTORY_NAMES)


def append_history(spark: SparkSession, data_dir: str, archived_at=None, history_path: str | None = None) -> DataFrame:
    """The history with this run's rows appended; earlier versions are never rewritten.

    Only the run's own partition is written (to ``history_path``, partitioned by run id,
    default a fresh run folder); the result is the existing history plus the rows read
    back from that partition, so no earlier row is copied.
    """
    history = read_history(spark, data_dir).select(*HISTORY_NAMES)
    run_id = (latest_version(history) or 0) + 1
    rows = snapshot_rows(spark, data_dir, archived_at, migration_id=run_id)
    path = history_path or f"{run_folder(spark, 'append_history')}/version_control"
    write_parquet(rows, path, mode="append", partition_by=["migration_id"])
    appended = spark.read.parquet(path).where(F.col("migration_id") == F.lit(run_id))
    return history.unionByName(appended.select(*HISTORY_NAMES))


@dataclass
class Migration:
    migration_id: int
    archived_at: dt.datetime
    history_rows: DataFrame
    images: DataFrame
    tables: dict[str, DataFrame]
    staging: DataFrame


def migrate(
    tables: Mapping[str, DataFrame],
    staged: DataFrame,
    history: DataFrame,
    archived_at=None,
    migration_id: int | None = None,
    batch: DataFrame | None = None,
) -> Migration:
    """The whole merge as DataFrames: history rows and row images to append, and the five new tables.

    Every output is computed from the same unchanged inputs, so the archive sees the old
    values whatever order the writes run in.  The batch check runs inside every plan that
    uses the batch: a conflicting batch fails the first write, before anything commits.
    ``batch`` may be given already validated (one row per key), e.g. read back from disk.
    """
    run_id = migration_id if migration_id is not None else (latest_version(history) or 0) + 1
    at = run_stamp(archived_at)
    batch = prepare_batch(staged, KEY) if batch is None else batch
    master = tables["tbl_subject"]
    new_tables = {
        "tbl_subject": patch_master_table(master, batch),
        "tbl_subject_screen": upsert_screen_table(tables["tbl_subject_screen"], batch, master),
        "tbl_recruitment": patch_recruitment_table(tables["tbl_recruitment"], batch, master),
        "tbl_subject_contacts": patch_contact_table(tables["tbl_subject_contacts"], batch, master),
        "tbl_visits": patch_visit_table(tables["tbl_visits"], batch, master),
    }
    history_rows = snapshot(dict(tables), batch.select(KEY), run_id, at)
    empty = staged.sparkSession.createDataFrame([], STAGING_SCHEMA)
    return Migration(run_id, at, history_rows, touched_rows(tables, batch, run_id, at), new_tables, empty)


COMMIT_MARKER = "_MIGRATION_COMMITTED"
MANIFEST_SCHEMA = "migration_id int, archived_at string"
MARKER_SCHEMA = "migration_id int, attempt string"


def _read_marker(spark: SparkSession, path: str, schema: str) -> dict | None:
    """A marker's record; None if it is absent or its writer stopped before it was done."""
    try:
        row = spark.read.schema(schema).json(path).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return None if row is None else row.asDict()


def _manifest(spark: SparkSession, target: str) -> dict | None:
    return _read_marker(spark, f"{target}/_manifest", MANIFEST_SCHEMA)


def committed_folder(spark: SparkSession, target: str) -> str | None:
    """The folder holding a committed merge's outputs, or None if nothing committed."""
    marker = _read_marker(spark, f"{target}/{COMMIT_MARKER}", MARKER_SCHEMA)
    return None if marker is None else f"{target}/{marker['attempt']}"


def _write_json(spark: SparkSession, record: dict, path: str) -> None:
    """A one-record JSON marker, added beside what a stopped writer may have left there."""
    spark.createDataFrame([record]).coalesce(1).write.mode("append").json(path)


def write_migration(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    staged: DataFrame,
    history: DataFrame,
    target: str,
    archived_at=None,
    checked: bool = False,
) -> DataFrame:
    """Run a merge into ``target``; returns the row counts of the committed outputs.

    ``checked`` says that ``staged`` is a stored table of one row per key already.

    The manifest (run id and time) is written once, before any data.  Each attempt
    writes the validated batch, the five new tables, the history partition, the row
    images for an exact undo and the emptied staging table into its own new folder ``target/attempt-<id>``; the commit
    marker, written last and never replaced, names the attempt that completed.  A rerun
    after a stop or failure reuses the manifest and writes a new attempt, so the result is
    that of one successful run and the committed history holds each archived row once.
    Nothing is ever deleted: a stopped attempt's folder stays, unreferenced.
    """
    done = committed_folder(spark, target)
    if done is not None:
        return summary(spark, done)
    manifest = _manifest(spark, target)
    run_id = manifest["migration_id"] if manifest else None
    at = dt.datetime.fromisoformat(manifest["archived_at"]) if manifest else archived_at
    attempt = f"attempt-{uuid.uuid4().hex}"
    out = f"{target}/{attempt}"
    # Validate the batch once and keep it: every output reads the same one-row-per-key
    # batch, and a conflicting batch fails here, before any table is written.
    batch = staged if checked else spark.read.parquet(write_parquet(prepare_batch(staged, KEY), f"{out}/_batch"))
    plan = migrate(tables, staged, history, archived_at=at, migration_id=run_id, batch=batch)
    if manifest is None:
        _write_json(spark, {"migration_id": plan.migration_id, "archived_at": plan.archived_at.isoformat()}, f"{target}/_manifest")
    writes = [(df, f"{out}/{name}", {}) for name, df in plan.tables.items()]
    writes.append((plan.history_rows, f"{out}/version_control_new", {"partition_by": ["migration_id"]}))
    writes.append((plan.images, f"{out}/row_images_new", {"partition_by": ["migration_id"]}))
    write_all(writes)
    empty_table(spark, f"{out}/staged_subjects", STAGING_SCHEMA)
    _write_json(spark, {"migration_id": plan.migration_id, "attempt": attempt}, f"{target}/{COMMIT_MARKER}")
    return summary(spark, out)


def summary(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of a merge's outputs."""
    parts = []
    for name in [*OPERATIONAL_TABLES, "version_control_new", "staged_subjects"]:
        parts.append(spark.read.parquet(f"{folder}/{name}").agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def migrate_batch(spark: SparkSession, data_dir: str, archived_at=None) -> DataFrame:
    """Archive, patch all five tables from staging, clear staging: all or nothing.

    Returns the row count of every table the run wrote.
    """
    target = run_folder(spark, "migrate_batch")
    return write_migration(spark, read_tables(spark, data_dir), read_staged(spark, data_dir), read_history(spark, data_dir), target, archived_at)


def migrate_batch_restart(spark: SparkSession, data_dir: str, archived_at=None) -> DataFrame:
    """A merge stopped after some writes, then rerun into the same folder.

    The first attempt writes its manifest, new master table and history partition and
    stops before the commit marker; the rerun reuses the manifest and ends exactly as one
    successful run, with each archived row committed once.
    """
    target = run_folder(spark, "migrate_batch_restart")
    tables, staged, history = read_tables(spark, data_dir), read_staged(spark, data_dir), read_history(spark, data_dir)
    plan = migrate(tables, staged, history, archived_at=archived_at)
    _write_json(spark, {"migration_id": plan.migration_id, "archived_at": plan.archived_at.isoformat()}, f"{target}/_manifest")
    stopped = f"{target}/attempt-{uuid.uuid4().hex}"
    write_parquet(plan.tables["tbl_subject"], f"{stopped}/tbl_subject")
    write_parquet(plan.history_rows, f"{stopped}/version_control_new", partition_by=["migration_id"])
    return write_migration(spark, tables, staged, history, target)


def clear_staging_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging table after a successful merge: no rows, the 41 columns unchanged."""
    target = run_folder(spark, "clear_staging_after_merge")
    write_migration(spark, read_tables(spark, data_dir), read_staged(spark, data_dir), read_history(spark, data_dir), target)
    return spark.read.parquet(f"{committed_folder(spark, target)}/staged_subjects").select(*STAGING_NAMES)


def batch_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per master column: how many master rows the staged batch would change, and how many
    of those changes fill a value that is NULL today."""
    preview = batch_change_preview(spark, data_dir)
    return preview.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_changes"),
        F.count_if(F.col("old_value").isNull()).cast("bigint").alias("n_filled"),
    )
