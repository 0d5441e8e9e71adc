"""Jobs of the first half: form exports in, cleaned, reduced and consolidated rows out.

Each job is a function of ``(spark, data_dir)`` that reads the exports it needs from
``<data_dir>/<table>.parquet`` and returns a DataFrame.  Jobs that must leave a file
behind (debug dumps, quarantine lists) write it under a fresh run folder of the shared
work area and return the rows read back from it, which also cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsync.functions.scalar import is_sentinel, parse_date, visit_ordinal
from cohortsync.operators.consolidate import FormStep, consolidate
from cohortsync.operators.relational import latest_row, outer_join, require, tristate_any, union_all
from cohortsync.plans.study import FAMILY_HISTORY_CODES, KEY, ROW_ID, VISIT, chain_for, read_forms, study_crosswalk
from cohortsync.sources.files import write_parquet
from cohortsync.sources.forms import read_clean_form, read_form, sentinel_counts
from cohortsync.workspace import run_folder

FLAG_COLUMNS = ["FHS01ETPR", "FHS01ETSEC"]


def _write_and_read(spark: SparkSession, df: DataFrame, job: str, name: str) -> DataFrame:
    path = write_parquet(df, f"{run_folder(spark, job)}/{name}")
    return spark.read.parquet(path)


def clean_form_exports(spark: SparkSession, data_dir: str, form: str = "a1") -> DataFrame:
    """A form export read with its declared schema, every sentinel turned into NULL."""
    return read_clean_form(spark, data_dir, form)


def compute_family_history_flags(a3: DataFrame) -> DataFrame:
    """Per participant, two three-state flags over all family-history rows and visits."""
    return tristate_any(a3, KEY, FLAG_COLUMNS, FAMILY_HISTORY_CODES)


def family_history_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family-history flags per participant, written as a debug file and read back."""
    flags = compute_family_history_flags(read_clean_form(spark, data_dir, "a3"))
    return _write_and_read(spark, flags, "family_history_flags", "flags")


def latest_visit_rows(df: DataFrame, strict: bool = True, require_codes: bool = False) -> DataFrame:
    """One whole row per participant: highest visit ordinal, ties to the highest row id.

    Rows with a NULL visit code are dropped, or fail the job with ``require_codes``.
    The ordinal is returned as ``visit``.
    """
    if require_codes:
        df_checked = require(df, F.col(VISIT).isNotNull(), F.lit("NULL visit code"))
    else:
        df_checked = df.where(F.col(VISIT).isNotNull())
    if strict:
        df_checked = require(df_checked, visit_ordinal(VISIT, strict=False).isNotNull(), F.concat(F.lit("visit code without an ordinal: "), F.col(VISIT)))
    rows = df_checked.withColumn("visit", visit_ordinal(VISIT, strict=False)).where(F.col("visit").isNotNull())
    return latest_row(rows, KEY, "visit", [ROW_ID]).select(*df.columns, "visit")


def latest_medical_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The medical-history form cut to each participant's latest visit, visit code dropped."""
    a5 = read_clean_form(spark, data_dir, "a5")
    latest = latest_visit_rows(a5, strict=True, require_codes=True)
    return latest.select(KEY, ROW_ID, "visit", "CANCERACTV", "DIABETES", "HEADINJURY", "PSYCDIS", "CBSTROKE")


def visit_ordinals(spark: SparkSession, data_dir: str, strict: bool = True) -> DataFrame:
    """Visit codes as integer ordinals (y9 -> 9, y10 -> 10, y03 -> 3)."""
    a1 = read_form(spark, data_dir, "a1").where(F.col(VISIT).isNotNull())
    if strict:
        a1 = require(a1, visit_ordinal(VISIT, strict=False).isNotNull(), F.concat(F.lit("visit code without an ordinal: "), F.col(VISIT)))
    out = a1.select(ROW_ID, KEY, VISIT, visit_ordinal(VISIT, strict=False).alias("visit"))
    return out.where(F.col("visit").isNotNull())


def latest_demographics_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole demographics row per participant, the one of its latest visit."""
    return latest_visit_rows(read_form(spark, data_dir, "a1"))


def join_demographics_neuropsych(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of demographics and neuropsychology rows on (participant, visit code)."""
    a1 = read_form(spark, data_dir, "a1").select(KEY, VISIT, F.col(ROW_ID).alias("a1_id"))
    c1 = read_form(spark, data_dir, "c1").select(KEY, VISIT, F.col(ROW_ID).alias("c1_id"))
    return outer_join(a1, c1, [KEY, VISIT])


def attach_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of demographics rows with the roster on the participant."""
    a1 = read_clean_form(spark, data_dir, "a1").select(KEY, F.col(ROW_ID).alias("a1_id"), VISIT)
    roster = read_clean_form(spark, data_dir, "roster").select(KEY, F.col(ROW_ID).alias("roster_id"), "REGTRYID")
    return outer_join(a1, roster, KEY).select(KEY, "a1_id", "roster_id", VISIT, "REGTRYID")


def consolidated_rows(spark: SparkSession, data_dir: str, flags: DataFrame | None = None, strict: bool = True) -> DataFrame:
    """Demographics, neuropsychology, medical history, family-history flags and roster,
    consolidated to one latest-visit row per participant with a registry id."""
    crosswalk = study_crosswalk()
    forms = read_forms(spark, data_dir, ["a1", "c1", "a5", "roster"])
    steps = {s.form: s for s in chain_for(crosswalk)}
    if flags is None:
        flags = compute_family_history_flags(read_clean_form(spark, data_dir, "a3"))
    forms["flags"] = flags
    chain = [
        steps["a1"],
        steps["c1"],
        steps["a5"],
        FormStep("flags", "participant", tuple(FLAG_COLUMNS)),
        steps["roster"],
    ]
    return consolidate(forms, chain, key=KEY, visit_code=VISIT, row_id=ROW_ID, strict=strict)


def consolidate_latest_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports joined and cut to each participant's latest visit, keyed by registry id.

    Writes the family-history flags and the consolidated rows as debug files; the
    consolidation reads the flags back from their file instead of recomputing them.
    """
    folder = run_folder(spark, "consolidate_latest_visit")
    flags_path = write_parquet(compute_family_history_flags(read_clean_form(spark, data_dir, "a3")), f"{folder}/flags")
    rows = consolidated_rows(spark, data_dir, flags=spark.read.parquet(flags_path))
    return spark.read.parquet(write_parquet(rows, f"{folder}/consolidated"))


def visit_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct participants with at least one demographics or neuropsychology visit row."""
    frames = [read_clean_form(spark, data_dir, f).where(F.col(VISIT).isNotNull()).select(KEY) for f in ("a1", "c1")]
    return union_all(frames).distinct()


def participants_without_registry_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit-form participants that consolidation drops for lack of a registry id.

    Writes the list to a quarantine folder and returns it.
    """
    roster = (
        read_clean_form(spark, data_dir, "roster")
        .groupBy(KEY)
        .agg(F.bool_or(F.col("REGTRYID").isNotNull()).alias("__has_id"))
    )
    listed = (
        visit_participants(spark, data_dir)
        .join(roster, KEY, "left")
        .where(~F.coalesce(F.col("__has_id"), F.lit(False)))
        .select(
            KEY,
            F.when(F.col("__has_id").isNull(), F.lit("no roster row")).otherwise(F.lit("no registry id")).alias("reason"),
        )
    )
    return _write_and_read(spark, listed, "participants_without_registry_id", "quarantine")


def duplicate_visit_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits entered more than once (distinct row ids) in the a1, c1 and a5 forms."""
    frames = []
    for form in ("a1", "c1", "a5"):
        df = read_form(spark, data_dir, form).where(F.col(VISIT).isNotNull())
        frames.append(
            df.select(KEY, VISIT, ROW_ID)
            .distinct()
            .groupBy(KEY, VISIT)
            .agg(F.count(ROW_ID).alias("n_ids"))
            .where(F.col("n_ids") > 1)
            .select(F.lit(form).alias("form"), KEY, VISIT, F.col("n_ids").cast("bigint").alias("n_ids"))
        )
    return union_all(frames)


def roster_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants whose roster rows give two or more distinct registry ids."""
    pairs = read_clean_form(spark, data_dir, "roster").where(F.col("REGTRYID").isNotNull()).select(KEY, "REGTRYID").distinct()
    return (
        pairs.groupBy(KEY)
        .agg(F.count("REGTRYID").alias("__n"), F.array_sort(F.collect_list("REGTRYID")).alias("registry_ids"))
        .where(F.col("__n") > 1)
        .select(KEY, "registry_ids")
    )


def parse_visit_dates(spark: SparkSession, data_dir: str, strict: bool = True) -> DataFrame:
    """Neuropsychology visit dates parsed from their several text formats."""
    c1 = read_form(spark, data_dir, "c1")
    if strict:
        readable = parse_date("VISITDATE", strict=False).isNotNull() | F.col("VISITDATE").isNull() | is_sentinel("VISITDATE", "string")
        c1 = require(c1, readable, F.concat(F.lit("unparseable date: "), F.col("VISITDATE")))
    return c1.select(ROW_ID, "VISITDATE", parse_date("VISITDATE", strict=False).alias("visit_date"))


def sentinel_value_counts(spark: SparkSession, data_dir: str, form: str = "a1") -> DataFrame:
    """Per column of an export: values that cleaning turns into NULL, and values already NULL."""
    return sentinel_counts(read_form(spark, data_dir, form))


def participants_per_site_approx(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct participants with family-history rows per site and visit code.

    HyperLogLog++ sketches merge map-side, so the hot participant costs nothing extra.
    rsd 0.02 (about 4,000 registers, 3 KB per group and task) keeps about 95 % of groups
    within 4 % of the exact count; a smaller rsd multiplies sketch memory by four per halving.
    """
    a3 = read_form(spark, data_dir, "a3")
    return a3.groupBy("SITEID", VISIT).agg(F.approx_count_distinct(KEY, rsd).cast("double").alias("participants"))
