"""Jobs on archived row images and versions: archive, undo exactly, and list what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortsync.functions.scalar import value_text
from cohortsync.operators.images import table_rows, tables_of, touched_rows, undo_merge, undo_merges
from cohortsync.plans.merging import SUBJECT_COLUMNS, latest_version, read_history, read_staged, read_tables, run_stamp
from cohortsync.sources.files import write_all, write_parquet
from cohortsync.sources.forms import read_table
from cohortsync.workspace import run_folder


def archive_touched_rows(spark: SparkSession, data_dir: str, archived_at=None) -> DataFrame:
    """Images of every table row that merging the staged batch may overwrite or will insert.

    The rows are written as the run's partition of the row images and read back; run id and
    time are fixed before.
    """
    run_id = (latest_version(read_history(spark, data_dir)) or 0) + 1
    rows = touched_rows(read_tables(spark, data_dir), read_staged(spark, data_dir), run_id, run_stamp(archived_at))
    path = write_parquet(rows, f"{run_folder(spark, 'archive_touched_rows')}/row_images", partition_by=["migration_id"])
    return spark.read.parquet(path).select(*rows.columns)


def revert_to_version_exact(spark: SparkSession, data_dir: str, version: int = 0) -> DataFrame:
    """Every row of the five tables as it was before the first merge after ``version``.

    Writes the five tables and returns their rows in one layout.
    """
    rows = table_rows(read_tables(spark, data_dir))
    undone = undo_merges(rows, read_table(spark, data_dir, "row_images"), version)
    folder = run_folder(spark, "revert_to_version_exact")
    return write_tables(store_rows(undone, folder), folder)


def store_rows(rows: DataFrame, folder: str) -> DataFrame:
    """Rows of all five tables, written once, since each table is then taken from them."""
    return rows.sparkSession.read.parquet(write_parquet(rows, f"{folder}/all_rows"))


def write_tables(stored: DataFrame, folder: str) -> DataFrame:
    """Write stored rows in the shared layout as the five tables, and read them back."""
    read = stored.sparkSession.read
    write_all([(df, f"{folder}/{name}", {}) for name, df in tables_of(stored).items()])
    return table_rows({name: read.parquet(f"{folder}/{name}") for name in tables_of(stored)})


def undo_single_merge(spark: SparkSession, data_dir: str, run: int = 2) -> DataFrame:
    """Every row of the five tables without what one faulty merge wrote; later changes stay.

    Writes the five tables, and the rows of that merge that could not be told apart.
    """
    rows = table_rows(read_tables(spark, data_dir))
    folder = run_folder(spark, "undo_single_merge")
    undone, stuck = undo_merge(rows, read_table(spark, data_dir, "row_images"), run, lambda df: store_rows(df, folder))
    write_parquet(stuck, f"{folder}/not_told_apart")
    return write_tables(undone, folder)


def value_changes(history: DataFrame, master: DataFrame) -> DataFrame:
    """Each master value that differs between a subject's archived state and its next one.

    The current master row is a subject's last state.  Where a run archived a subject several
    times, the highest text of a column counts.
    """
    types = {f.name: f.dataType.simpleString() for f in master.schema.fields}
    texts = [value_text(F.col(c), types[c]).alias(c) for c in SUBJECT_COLUMNS]
    archived = history.select("subject_id", "migration_id", *texts).groupBy("subject_id", "migration_id")
    states = archived.agg(*[F.max(c).alias(c) for c in SUBJECT_COLUMNS])
    current = master.select(F.col("id").alias("subject_id"), F.lit(None).cast("int").alias("migration_id"), *texts)
    # The values move as one column: a struct made for the window would be shuffled beside them.
    packed = [df.select("subject_id", "migration_id", F.struct(*SUBJECT_COLUMNS).alias("__state")) for df in (states, current)]
    in_order = Window.partitionBy("subject_id").orderBy(F.col("migration_id").asc_nulls_last())
    pairs = packed[0].unionByName(packed[1]).withColumn("__next", F.lead("__state").over(in_order))
    pairs = pairs.where("migration_id IS NOT NULL AND __next IS NOT NULL")
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__state.{c}").alias("old_value"), F.col(f"__next.{c}").alias("new_value")) for c in SUBJECT_COLUMNS
    ])
    rows = pairs.select("subject_id", "migration_id", F.inline(entries))
    return rows.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def value_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a master value over all archived merges up to now, from what to what."""
    return value_changes(read_history(spark, data_dir), read_table(spark, data_dir, "tbl_subject"))
