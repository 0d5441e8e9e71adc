"""Creating the operational records of staged participants whom the master does not know yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortsync.operators.history import INFORMANT
from cohortsync.operators.images import table_rows, tables_of
from cohortsync.operators.relational import anti_join, union_by_name
from cohortsync.plans.merging import (
    KEY,
    patch_contact_table,
    patch_master_table,
    patch_recruitment_table,
    patch_visit_table,
    read_history,
    read_staged,
    read_tables,
    upsert_screen_table,
)
from cohortsync.plans.sync import split_batch
from cohortsync.sources.files import write_all, write_parquet
from cohortsync.sources.forms import read_table
from cohortsync.sources.schemas import TABLE_ROW_COLUMNS
from cohortsync.workspace import run_folder


def numbered(df: DataFrame, path: str, name: str = "number") -> DataFrame:
    """The rows stored at ``path`` and numbered from 1 without gaps.

    Each task numbers its own rows; only the row counts of the tasks are added up in one place.
    """
    write_parquet(df.withColumn("__place", F.monotonically_increasing_id()), path)
    rows = df.sparkSession.read.parquet(path).withColumn("__task", F.shiftright("__place", 33))
    counts = rows.groupBy("__task").agg(F.count(F.lit(1)).alias("__n"))
    before = F.sum("__n").over(Window.orderBy("__task")) - F.col("__n")
    starts = counts.select("__task", before.alias("__before"))
    place = F.col("__place").bitwiseAND(F.lit((1 << 33) - 1))
    return rows.join(starts, "__task").withColumn(name, F.col("__before") + place + 1).drop("__task", "__place", "__before")


def new_records(people: DataFrame, batch: DataFrame) -> DataFrame:
    """The rows to add for new participants, in the shared layout of all five tables.

    ``people`` has their ``subject_id`` and ``contact_id``.  Rows without values are made first and
    then patched by the merge's own rules, so merging the batch later changes none of them.
    """
    ids = people.select(
        *[(F.col(c) if c in ("subject_id", "contact_id", KEY, "yr_in_study") else F.lit(None).cast(kind)).alias(c) for c, kind in TABLE_ROW_COLUMNS[1:]],
        F.col("relationship_with_subject").isNotNull().alias("__informant"),
    )
    blank = tables_of(ids.withColumn("contact_type", F.lit(INFORMANT)).withColumn("table_name", F.explode(F.array(
        F.lit("tbl_subject"), F.lit("tbl_subject_screen"), F.lit("tbl_recruitment"),
        F.when(F.col("__informant"), F.lit("tbl_subject_contacts")), F.when(F.col("yr_in_study").isNotNull(), F.lit("tbl_visits")),
    ))))
    master = blank["tbl_subject"]
    rows = table_rows({
        "tbl_subject": patch_master_table(master, batch),
        "tbl_subject_screen": upsert_screen_table(blank["tbl_subject_screen"], batch, master),
        "tbl_recruitment": patch_recruitment_table(blank["tbl_recruitment"], batch, master),
        "tbl_subject_contacts": patch_contact_table(blank["tbl_subject_contacts"], batch, master),
        "tbl_visits": patch_visit_table(blank["tbl_visits"], batch, master),
    })
    names = people.select("subject_id", F.col(KEY).alias("__key"))
    return rows.join(names, "subject_id").withColumn(KEY, F.col("__key")).select(*[c for c, _ in TABLE_ROW_COLUMNS])


def register_new_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows added to the five tables for staged participants that the master lacks.

    New ids are above all ids in the tables, the history and the row images.  Writes the five
    tables with the new rows, and the staged rows set aside because their registry id is staged
    with different values.
    """
    tables, folder = read_tables(spark, data_dir), run_folder(spark, "register_new_participants")
    batch, _ = split_batch(read_staged(spark, data_dir), folder)
    batch = batch.where(F.col(KEY).isNotNull())
    used = union_by_name([
        table_rows(tables).select("subject_id", "contact_id"),
        read_history(spark, data_dir).select("subject_id"),
        read_table(spark, data_dir, "row_images").select("subject_id", "contact_id"),
    ])
    last = used.agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in used.columns]).first()
    people = numbered(anti_join(batch, tables["tbl_subject"], KEY), f"{folder}/participants")
    people = people.withColumns({c: F.col("number") + F.lit(last[c]) for c in used.columns})
    new = spark.read.parquet(write_parquet(new_records(people, batch), f"{folder}/new_rows"))
    added = tables_of(new)
    write_all([(df.unionByName(added[name].select(*df.columns)), f"{folder}/{name}", {}) for name, df in tables.items()])
    return new
