"""Completing the operational tables from every visit in the exports, not only each latest one."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortsync.functions import codes
from cohortsync.functions.scalar import decode_codes, parse_date, visit_ordinal, weighted_score
from cohortsync.operators.crosswalk import CrosswalkRow, derive_columns, rules_in_order
from cohortsync.operators.merge import resolve_batch
from cohortsync.operators.relational import top_per_key, union_by_name
from cohortsync.plans.harmonisation import LANGUAGE_SLOTS, conform
from cohortsync.plans.merging import SUBJECT_COLUMNS, patch_visit_table
from cohortsync.plans.study import KEY, ROW_ID, VISIT, read_forms, study_crosswalk
from cohortsync.sources.files import write_all, write_parquet
from cohortsync.sources.forms import read_table
from cohortsync.sources.schemas import SUBJECT_VALUES, struct
from cohortsync.workspace import run_folder

FORMS = ["registry", "c1", "a1", "roster"]


def every_visit(forms: Mapping[str, DataFrame]) -> DataFrame:
    """The staged visit values of each registry id and study year.

    Of rows entered again for a participant and visit, and of two visits in one study year, the
    one with the highest row id counts.
    """

    def last_entry(form: str, keys: list[str], columns: dict[str, F.Column]) -> DataFrame:
        rows = forms[form].select(*keys, ROW_ID, *[c.alias(name) for name, c in columns.items()])
        return top_per_key(rows, keys, [ROW_ID], columns=[ROW_ID, *columns] if form == "registry" else list(columns))

    per_visit = [KEY, VISIT]
    tests = {
        "mmse": F.col("MMSE"),
        "lst_moca": F.col("MOCATOTS").cast("string"),
        "lst_drs": F.col("XPBS01DTO"),
        "tested": F.col("VISITDATE"),
        "moca_mis": weighted_score(["MOCARECN", "MOCARECC", "MOCARECR"], [3, 2, 1], sentinels={0: 88, 2: 88}).cast("int"),
    }
    visits = last_entry("registry", per_visit, {"yr_in_study": F.col("ADRCVIS"), "visited": F.col("VISITDATE")})
    visits = visits.where(F.col(VISIT).isNotNull() & F.col("yr_in_study").isNotNull())
    visits = visits.join(last_entry("roster", [KEY], {"adrc_long_id": F.col("REGTRYID")}).where("adrc_long_id IS NOT NULL"), KEY)
    visits = visits.join(last_entry("c1", per_visit, tests), per_visit, "left")
    visits = visits.join(last_entry("a1", per_visit, {"contact_memory_prob": decode_codes("MEMWORS", codes.MEMWORS_MAP)}), per_visit, "left")
    values = ["visited", "contact_memory_prob", *tests]
    one = top_per_key(visits, ["adrc_long_id", "yr_in_study"], [ROW_ID], columns=values)
    dates = {"visit_date": parse_date(F.col("visited"), strict=True), "c1_visit_date": parse_date(F.col("tested"), strict=True)}
    return one.withColumns(dates).drop("visited", "tested")


def backfill_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visit row, patched from the export visit of its subject and study year.

    Missing values never erase known ones, so doing it twice changes nothing more.  Writes the
    new visits table, and the export visits that match no row of it.
    """
    visits, master = read_table(spark, data_dir, "tbl_visits"), read_table(spark, data_dir, "tbl_subject")
    folder = run_folder(spark, "backfill_visits")
    every_visit(read_forms(spark, data_dir, FORMS, exports=FORMS)).write.parquet(f"{folder}/export_visits")
    batch = spark.read.parquet(f"{folder}/export_visits")
    known = visits.select(F.col("subject_id").alias("__id"), F.col("yr_in_study").alias("__yr"))
    lost = resolve_batch(batch, master).join(known, (F.col("subject_id") == F.col("__id")) & (F.col("yr_in_study") == F.col("__yr")), "left_anti")
    write_all([(patch_visit_table(visits, batch, master), f"{folder}/tbl_visits", {}), (lost, f"{folder}/unmatched_visits", {})])
    return spark.read.parquet(f"{folder}/tbl_visits")


# -- Gaps of the master -------------------------------------------------------------------

#: Forms without visits: the highest row id alone says which row is the last.
PARTICIPANT_FORMS = ("enroll", "roster")
#: Master columns that rules form from helper columns, and the form that has those.
DERIVED_COLUMNS = {"dob": "a1", **dict.fromkeys(LANGUAGE_SLOTS, "lhq")}


def last_known_values(forms: Mapping[str, DataFrame], crosswalk: Sequence[CrosswalkRow]) -> DataFrame:
    """Per participant, the last non-NULL value of each master column over all visits.

    The columns of the three languages belong together and come from one row.  ``adrc_long_id``
    is that of the newest roster row.  All forms are reduced in one aggregation.
    """
    sources = {r.target: r.source_table for r in crosswalk if r.source_table and r.target in SUBJECT_COLUMNS} | DERIVED_COLUMNS
    layout = {f.name: f for f in struct(SUBJECT_VALUES).fields}
    parts = []
    for form, df in forms.items():
        columns = [c for c in SUBJECT_COLUMNS if sources[c] == form]
        visited = F.lit(0) if form in PARTICIPANT_FORMS else visit_ordinal(VISIT)
        rows = df if form in PARTICIPANT_FORMS else df.where(F.col(VISIT).isNotNull())
        rows = rows.withColumns({"__at": F.struct(visited.alias("visit"), F.col(ROW_ID).alias("row")), "__person": F.col(KEY)})
        pairs = {r.source: r.target for r in crosswalk if r.source_table == form and r.source and r.target in (*columns, "adrc_long_id")}
        derived = derive_columns(rows.withColumnsRenamed(pairs), [(t, rule) for t, rule in rules_in_order(crosswalk) if t in columns])
        values = conform(derived, T.StructType([layout[c] for c in columns] + [f for f in derived.schema.fields if f.name in ("__at", "__person", "adrc_long_id")]))
        parts.append(values.withColumn("__roster", F.lit(form == "roster")))
    rows = union_by_name(parts)
    spoken = F.coalesce(*LANGUAGE_SLOTS).isNotNull()
    last = [F.max(F.when(F.col(c).isNotNull(), F.struct("__at", c))).getField(c).alias(c) for c in SUBJECT_COLUMNS if c not in LANGUAGE_SLOTS]
    languages = F.max(F.when(spoken, F.struct("__at", *LANGUAGE_SLOTS))).alias("__languages")
    registry_id = F.max(F.when(F.col("__roster"), F.struct("__at", "adrc_long_id"))).getField("adrc_long_id").alias("adrc_long_id")
    people = rows.where("__person IS NOT NULL").groupBy(F.col("__person").alias(KEY)).agg(registry_id, *last, languages)
    return people.select("*", *[F.col(f"__languages.{c}").alias(c) for c in LANGUAGE_SLOTS]).drop("__languages")


def fill_gaps(master: DataFrame, known: DataFrame) -> DataFrame:
    """Every master row once, its NULLs filled; ``known`` has one row per ``adrc_long_id``.

    The languages are filled only where all their columns are NULL.
    """
    found = known.select(F.col("adrc_long_id").alias("__key"), *[F.col(c).alias(f"__{c}") for c in SUBJECT_COLUMNS])
    silent = F.coalesce(*LANGUAGE_SLOTS).isNull()

    def filled(c: str) -> F.Column:
        new = F.when(silent, F.col(f"__{c}")) if c in LANGUAGE_SLOTS else F.col(f"__{c}")
        return F.coalesce(F.col(c), new).alias(c)

    joined = master.join(found, F.col("adrc_long_id") == F.col("__key"), "left")
    return joined.select(*[filled(c) if c in SUBJECT_COLUMNS else F.col(c) for c in master.columns])


def fill_master_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every master row, its missing values filled with the participant's last known ones.

    Writes the filled table, and the participants set aside because they share a registry id.
    """
    folder, forms = run_folder(spark, "fill_master_gaps"), ["a1", "a2", "b4", "c1", "enroll", "lhq", "roster"]
    known = last_known_values(read_forms(spark, data_dir, forms, exports=forms), study_crosswalk())
    known = spark.read.parquet(write_parquet(known.where("adrc_long_id IS NOT NULL"), f"{folder}/last_known"))
    shared = known.groupBy("adrc_long_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    write_parquet(known.select(KEY, "adrc_long_id").join(shared, "adrc_long_id", "left_semi"), f"{folder}/shared_registry_ids")
    filled = fill_gaps(read_table(spark, data_dir, "tbl_subject"), known.join(shared, "adrc_long_id", "left_anti"))
    return spark.read.parquet(write_parquet(filled, f"{folder}/tbl_subject"))
