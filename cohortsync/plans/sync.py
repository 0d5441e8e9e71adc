"""The whole job: form exports to staging, staging merged into the operational tables."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsync.operators.images import table_rows
from cohortsync.operators.merge import staged_rows_per_key, unpack_batch
from cohortsync.plans.harmonisation import harmonise_staging, load_staging
from cohortsync.plans.merging import (
    COMMIT_MARKER,
    MARKER_SCHEMA,
    latest_version,
    read_history,
    read_staged,
    read_tables,
    write_migration,
)
from cohortsync.sources.files import write_parquet
from cohortsync.sources.schemas import HISTORY_COLUMNS, HISTORY_NAMES, OPERATIONAL_TABLES, TABLE_ROW_COLUMNS
from cohortsync.workspace import run_folder


def split_batch(staged: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """(rows to merge, rows set aside), stored under ``folder``.

    Keys staged in two or more different rows are set aside whole, for review.
    """
    checked = staged.sparkSession.read.parquet(write_parquet(staged_rows_per_key(staged), f"{folder}/batch"))
    conflicts = checked.where("conflict").select("adrc_long_id")
    aside = write_parquet(staged.join(conflicts, "adrc_long_id", "left_semi"), f"{folder}/quarantine_conflicts")
    return unpack_batch(checked), staged.sparkSession.read.schema(staged.schema).parquet(aside)


def sync(spark: SparkSession, data_dir: str, target: str, archived_at=None, on_conflict: str = "quarantine") -> DataFrame:
    """Exports in ``data_dir`` harmonised, loaded into a typed staging table under
    ``target``, and merged with history into new operational tables under ``target``.

    Two participants can carry the same registry id in the roster, which stages that id
    twice with different values.  With ``on_conflict="quarantine"`` those staged rows are
    written to a ``quarantine_conflicts`` folder under ``target`` for review, counted in the
    result, and the rest is merged; with ``"fail"`` the merge stops.  The staging table is
    written once and shared by every output, which also cuts the lineage between the halves.
    """
    work = f"{target}/sync-{uuid.uuid4().hex}"
    staged = load_staging(harmonise_staging(spark, data_dir), f"{work}/staging_loaded")
    tables, history = read_tables(spark, data_dir), read_history(spark, data_dir)
    if on_conflict != "quarantine":
        return write_migration(spark, tables, staged, history, target, archived_at)
    batch, aside = split_batch(staged, work)
    done = write_migration(spark, tables, batch, history, target, archived_at, checked=True)
    return done.unionByName(aside.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("quarantine_conflicts").alias("table_name"), "n_rows"))


def sync_exports_to_operational(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job into a fresh run folder; returns the row count of every written table."""
    return sync(spark, data_dir, run_folder(spark, "sync_exports_to_operational"))


# -- Merges in turn -----------------------------------------------------------------------


def committed_runs(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(run id, folder) of every committed merge under ``root``, in order.

    Runs live in ``<root>/run-<id>``; each one's commit marker names the folder to read.
    """
    try:
        rows = spark.read.schema(MARKER_SCHEMA).json(f"{root}/run-*/{COMMIT_MARKER}").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted((r["migration_id"], f"{root}/run-{r['migration_id']}/{r['attempt']}") for r in rows)


def current_state(spark: SparkSession, data_dir: str, root: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """The operational tables of the last committed merge, and the history of all merges.

    Before the first merge these are the tables of ``data_dir``.
    """
    runs = committed_runs(spark, root)
    history = read_history(spark, data_dir).select(*HISTORY_NAMES)
    for _, folder in runs:
        history = history.unionByName(spark.read.parquet(f"{folder}/version_control_new").select(*HISTORY_NAMES))
    if not runs:
        return read_tables(spark, data_dir), history
    return {name: spark.read.parquet(f"{runs[-1][1]}/{name}") for name in OPERATIONAL_TABLES}, history


def merge_next(spark: SparkSession, data_dir: str, root: str, staged: DataFrame, archived_at=None) -> DataFrame:
    """Merge a batch into the state that earlier merges under ``root`` left.

    Returns the row counts of the run's outputs; ``quarantine_conflicts`` counts the staged
    rows set aside.  A merge that fails commits nothing, so the next one starts from the same
    state and takes the same run id.
    """
    tables, history = current_state(spark, data_dir, root)
    target = f"{root}/run-{(latest_version(history) or 0) + 1}"
    work = f"{target}/batch-{uuid.uuid4().hex}"
    # The batch is read twice below, and may be the outcome of a long plan.
    stored = spark.read.schema(staged.schema).parquet(write_parquet(staged, f"{work}/staged"))
    batch, aside = split_batch(stored, work)
    done = write_migration(spark, tables, batch, history, target, archived_at, checked=True)
    return done.unionByName(aside.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("quarantine_conflicts").alias("table_name"), "n_rows"))


ALL_ROW_COLUMNS = list(dict.fromkeys([
    TABLE_ROW_COLUMNS[0], *HISTORY_COLUMNS[:2], *TABLE_ROW_COLUMNS[1:], *HISTORY_COLUMNS,
]))


def merge_batches_in_turn(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged batch merged first, then the staging rows of the exports into its result.

    Returns every row of the five operational tables and of the history after both merges.
    """
    root = run_folder(spark, "merge_batches_in_turn")
    merge_next(spark, data_dir, root, read_staged(spark, data_dir))
    merge_next(spark, data_dir, root, harmonise_staging(spark, data_dir))
    tables, history = current_state(spark, data_dir, root)
    return table_rows({**tables, "version_control": history}, ALL_ROW_COLUMNS)
