"""Jobs that turn consolidated rows into the staging layout, and the staging file itself.

``harmonise`` is driven entirely by a crosswalk: it consolidates the forms the crosswalk
names, renames sources to targets, evaluates the rules in crosswalk order, drops helper
columns and conforms the result to the staging layout.  The rule jobs below expose single
rules on the raw exports, so each can be checked on its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortsync.functions import codes
from cohortsync.functions.scalar import (
    blank_to_null,
    date_from_parts,
    decode_codes,
    first_token,
    parse_date,
    singleton_array,
    text_to_int,
    tristate_label,
    truncate_code,
    weighted_score,
)
from cohortsync.operators.consolidate import consolidate
from cohortsync.operators.crosswalk import (
    CrosswalkRow,
    contract_check,
    crosswalk_rename,
    crosswalk_select,
    derive_columns,
    drop_unmapped,
    rules_in_order,
)
from cohortsync.operators.relational import all_whole, require
from cohortsync.plans.consolidation import family_history_flags
from cohortsync.plans.study import KEY, ROW_ID, VISIT, chain_for, death_record_crosswalk, read_forms, study_crosswalk
from cohortsync.sources.files import read_staging_csv, typed_staging_rows, write_csv, write_parquet
from cohortsync.sources.forms import CSV_PREFIX, read_clean_form, read_table
from cohortsync.sources.schemas import STAGING_NAMES, STAGING_SCHEMA, struct
from cohortsync.workspace import run_folder

# -- Single rules -------------------------------------------------------------------------


def decode_demographic_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marital status, sex at birth, education and veteran status as text labels."""
    a1 = read_clean_form(spark, data_dir, "a1")
    return a1.select(
        ROW_ID,
        decode_codes("MARISTAT", codes.MARITAL_STATUS_MAP).alias("marital"),
        decode_codes("BIRTHSEX", codes.BIRTHSEX_MAP).alias("sex_at_birth"),
        decode_codes("LVLEDUC", codes.LVLEDUC_MAP).alias("education_highest"),
        decode_codes("SERVED", codes.VETERAN_MAP).alias("veteran"),
    )


def decode_memory_and_referral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memory concern and referral source as text labels."""
    a1 = read_clean_form(spark, data_dir, "a1")
    return a1.select(
        ROW_ID,
        decode_codes("MEMWORS", codes.MEMWORS_MAP).alias("memory_concern"),
        decode_codes("REFERSC", codes.REFERSC_MAP).alias("referral_source"),
    )


MEDICAL_HISTORY = [
    ("ms_cancer", "CANCERACTV"),
    ("ms_diabetes_insulindep", "DIABETES"),
    ("ms_headtraum_wloss", "HEADINJURY"),
    ("ms_psychiatric_dx", "PSYCDIS"),
    ("ms_stroke", "CBSTROKE"),
]


def decode_medical_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five medical-history codes decoded with the yes/no map (status 2 gives 'Unknown')."""
    a5 = read_clean_form(spark, data_dir, "a5")
    return a5.select(ROW_ID, *[decode_codes(src, codes.YES_NO_MAP).alias(dst) for dst, src in MEDICAL_HISTORY])


def gender_first_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender code: the exported text before its first colon; empty gives NULL."""
    return read_clean_form(spark, data_dir, "a1").select(ROW_ID, first_token("GENDER").alias("gender"))


def race_singleton_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race code, undecoded, as a one-element text array."""
    return read_clean_form(spark, data_dir, "a1").select(ROW_ID, singleton_array("RACE").alias("race"))


def dob_from_birth_parts(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Date of birth as the first of the birth month.

    The exports code an unknown month as 99; by default such a month gives NULL.  With
    ``strict`` any month outside 1..12 fails the job instead.
    """
    a1 = read_clean_form(spark, data_dir, "a1")
    return a1.select(ROW_ID, date_from_parts("BIRTHYR", "BIRTHMO", strict=strict).alias("dob"))


def moca_memory_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """3*MOCARECN + 2*MOCARECC + MOCARECR; NULL if a term is NULL or MOCARECN/MOCARECR is 88."""
    c1 = read_clean_form(spark, data_dir, "c1")
    score = weighted_score(["MOCARECN", "MOCARECC", "MOCARECR"], [3, 2, 1], sentinels={0: 88, 2: 88})
    return c1.select(ROW_ID, score.cast("int").alias("moca_mis"))


def family_history_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Yes', 'No' or 'Unknown' per participant from the two family-history flags."""
    flags = family_history_flags(spark, data_dir)
    return flags.select(KEY, tristate_label("FHS01ETPR", "FHS01ETSEC").alias("ms_famhxad"))


def moca_text_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged MoCA total as an integer; '' gives NULL and any other non-integer fails."""
    staged = read_table(spark, data_dir, "staged_subjects")
    readable = F.col("lst_moca").isNull() | (F.col("lst_moca") == F.lit("")) | text_to_int("lst_moca", strict=False).isNotNull()
    staged = require(staged, readable, F.concat(F.lit("not an integer: "), F.col("lst_moca")))
    return staged.select("adrc_long_id", "lst_moca", text_to_int("lst_moca", strict=False).alias("moca"))


def truncate_cdr_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged global rating truncated toward zero into an integer code."""
    staged = read_table(spark, data_dir, "staged_subjects")
    return staged.select("adrc_long_id", "cdrglob", truncate_code("cdrglob").alias("cdr_code"))


def whole_number_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Float columns of the staged batch whose non-NULL values are all whole."""
    staged = read_table(spark, data_dir, "staged_subjects")
    floats = [f.name for f in staged.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return all_whole(staged, floats)


# -- Crosswalk-driven harmonisation -------------------------------------------------------


def layout_for(crosswalk: Sequence[CrosswalkRow], base: T.StructType = STAGING_SCHEMA) -> T.StructType:
    """The staging layout, plus any further targets a crosswalk defines (in crosswalk order)."""
    names = set(base.fieldNames())
    extra = []
    for row in crosswalk:
        if row.target and row.target not in names and row.target_type:
            extra.append((row.target, row.target_type))
            names.add(row.target)
    return T.StructType(base.fields + struct(extra).fields)


def conform(df: DataFrame, layout: T.StructType, strict_dates: bool = True) -> DataFrame:
    """Project onto a layout: order, types, '' as NULL; absent columns are NULL.

    Text becomes a date through the study's accepted date formats.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in layout.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, T.DateType) and isinstance(present[f.name], T.StringType):
            c = parse_date(c, strict=strict_dates)
        elif isinstance(f.dataType, T.StringType):
            c = blank_to_null(c.cast("string"))
        else:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def consolidate_for(forms: Mapping[str, DataFrame], crosswalk: Sequence[CrosswalkRow], strict: bool = True) -> DataFrame:
    """Consolidate exactly the forms and columns a crosswalk uses."""
    return consolidate(forms, chain_for(crosswalk), key=KEY, visit_code=VISIT, row_id=ROW_ID, strict=strict)


def derive_from_crosswalk(consolidated: DataFrame, crosswalk: Sequence[CrosswalkRow]) -> DataFrame:
    """Rename sources to targets, then evaluate the rules in crosswalk order."""
    return derive_columns(crosswalk_rename(consolidated, crosswalk), rules_in_order(crosswalk))


def harmonise(forms: Mapping[str, DataFrame], crosswalk: Sequence[CrosswalkRow], strict: bool = True) -> DataFrame:
    """Forms in, staging rows out: consolidate, rename, derive, drop helpers, conform."""
    derived = derive_from_crosswalk(consolidate_for(forms, crosswalk, strict), crosswalk)
    return conform(drop_unmapped(derived, crosswalk), layout_for(crosswalk), strict_dates=strict)


def forms_of(crosswalk: Sequence[CrosswalkRow]) -> list[str]:
    return [s.form for s in chain_for(crosswalk)]


def harmonise_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study's 41-column staging rows from all form exports that its crosswalk names."""
    return harmonise_with(spark, data_dir, study_crosswalk())


def harmonise_with(spark: SparkSession, data_dir: str, crosswalk: Sequence[CrosswalkRow]) -> DataFrame:
    """Harmonise with any crosswalk, from every export that it names."""
    forms = forms_of(crosswalk)
    return harmonise(read_forms(spark, data_dir, forms, exports=forms), crosswalk)


def harmonise_with_death_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows by the second mapping table: with date of death and pathology id."""
    return harmonise_with(spark, data_dir, death_record_crosswalk())


def derive_columns_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidated rows with the study's rules evaluated: sources renamed, targets replaced
    or added in crosswalk order, helper columns still present."""
    crosswalk = study_crosswalk()
    names = forms_of(crosswalk)
    forms = read_forms(spark, data_dir, names, exports=names)
    return derive_from_crosswalk(consolidate_for(forms, crosswalk), crosswalk)


def crosswalk_projection(spark: SparkSession, data_dir: str, form: str = "a1") -> DataFrame:
    """One form's export with only the columns the crosswalk lists, renamed to their targets."""
    crosswalk = study_crosswalk()
    df = read_clean_form(spark, data_dir, form)
    return crosswalk_rename(crosswalk_select(df, crosswalk, form, keys=[ROW_ID, KEY]), crosswalk)


# -- Staging file -------------------------------------------------------------------------


def staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_subjects")


def staging_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows checked against the 41-column layout: status and over-long counts."""
    return contract_check(staged_rows(spark, data_dir), STAGING_SCHEMA)


def write_staging_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the staged rows as a headed CSV and returns them in layout order."""
    rows = staged_rows(spark, data_dir).select(*STAGING_NAMES)
    write_csv(rows, f"{run_folder(spark, 'write_staging_csv')}/staging.csv")
    return rows


def load_staging(df: DataFrame, table_path: str) -> DataFrame:
    """Append typed staging rows to the staging table; one bad value fails the whole load.

    The length check raises inside the write, and Spark commits a write only when every
    task succeeds, so a failed load appends nothing.
    """
    write_parquet(typed_staging_rows(df), table_path, mode="append")
    return df.sparkSession.read.parquet(table_path)


def load_staging_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged batch loaded by position into a fresh typed staging table."""
    table = f"{run_folder(spark, 'load_staging_file')}/staging"
    return load_staging(staged_rows(spark, data_dir), table)


def build_staging_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports in, staging CSV and column check report out; returns the staging file's rows."""
    folder = run_folder(spark, "build_staging_export")
    staging = write_parquet(harmonise_staging(spark, data_dir), f"{folder}/staging_rows")
    rows = spark.read.parquet(staging)
    write_parquet(contract_check(rows, STAGING_SCHEMA), f"{folder}/column_check")
    csv_path = write_csv(rows, f"{folder}/staging.csv")
    return read_staging_csv(spark, csv_path)


def stage_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows from a folder of headed CSV exports, one ``<export>.csv`` each.

    An export may be one file or a folder of files, of any size.  Writes the rows as a headed
    CSV too.
    """
    out = run_folder(spark, "stage_csv_exports")
    rows = spark.read.parquet(write_parquet(harmonise_staging(spark, f"{CSV_PREFIX}{folder}"), f"{out}/staging_rows"))
    write_csv(rows, f"{out}/staging.csv")
    return rows


LANGUAGE_SLOTS = [
    "demographic_language_1",
    "demographic_language_1_degree",
    "demographic_language_2",
    "demographic_language_2_degree",
    "demographic_language_3",
    "demographic_language_3_degree",
]


def language_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """First, second and third language and proficiency of each language-history row.

    The six study rules pick and decode the slots by the easiest-language selector.
    """
    rows = read_clean_form(spark, data_dir, "lhq")
    rules = [(t, r) for t, r in rules_in_order(study_crosswalk()) if t in LANGUAGE_SLOTS]
    derived = derive_columns(rows, rules)
    return derived.select(ROW_ID, KEY, VISIT, *[blank_to_null(F.col(c)).alias(c) for c in LANGUAGE_SLOTS])
