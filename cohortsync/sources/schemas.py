"""Declared schemas of every table the jobs read or write.

Exports are read with these schemas rather than inferred ones, so a changed export fails
at the scan instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
    "array<string>": T.ArrayType(T.StringType()),
}


def struct(columns: list[tuple[str, str]]) -> T.StructType:
    """A nullable ``StructType`` from (name, type-name) pairs."""
    return T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind in columns])


def type_name(data_type: T.DataType) -> str:
    """Short SQL name of a type, as used in the column lists here."""
    return data_type.simpleString()


# -- Form exports -------------------------------------------------------------------------

# Columns every export starts with.
EXPORT_HEAD = [
    ("ID", "bigint"),
    ("RID", "bigint"),
    ("SITEID", "int"),
    ("VISCODE", "string"),
    ("ENTRY", "int"),
    ("VERIFY", "int"),
    ("USERID", "string"),
    ("USERDATE", "timestamp_ntz"),
]
# Participant-level exports have no visit code.
PARTICIPANT_HEAD = [c for c in EXPORT_HEAD if c[0] != "VISCODE"]

FORM_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "a1": EXPORT_HEAD
    + [
        ("GENDER", "string"),
        ("MARISTAT", "int"),
        ("BIRTHSEX", "int"),
        ("BIRTHYR", "int"),
        ("BIRTHMO", "int"),
        ("LVLEDUC", "int"),
        ("EDUC", "int"),
        ("RACE", "int"),
        ("PRIOCC", "string"),
        ("SERVED", "int"),
        ("MEMWORS", "int"),
        ("REFERSC", "int"),
        ("COMMENT", "string"),
    ],
    "c1": EXPORT_HEAD
    + [
        ("MMSELAN", "int"),
        ("MMSE", "int"),
        ("MOCATOTS", "int"),
        ("XPBS01DTO", "int"),
        ("VISITDATE", "string"),
        ("MOCARECN", "int"),
        ("MOCARECC", "int"),
        ("MOCARECR", "int"),
    ],
    "a5": EXPORT_HEAD
    + [
        ("CANCERACTV", "int"),
        ("DIABETES", "int"),
        ("HEADINJURY", "int"),
        ("PSYCDIS", "int"),
        ("CBSTROKE", "int"),
    ],
    "a3": EXPORT_HEAD + [("FHSREL", "int"), ("FHS01ETPR", "int"), ("FHS01ETSEC", "int")],
    "roster": PARTICIPANT_HEAD + [("REGTRYID", "bigint"), ("NACCID", "string")],
    # Forms that the study mapping can use when their exports are supplied.
    "a2": EXPORT_HEAD + [("LANG", "int"), ("INRELTO", "int")],
    "a4a": EXPORT_HEAD + [("TRTBIOMARK", "int"), ("ADVEVENT", "int")],
    "b4": EXPORT_HEAD + [("CDRGLOB", "double")],
    "registry": EXPORT_HEAD + [("ADRCVIS", "int"), ("VISITDATE", "string")],
    "enroll": PARTICIPANT_HEAD + [("OLDADCID", "int"), ("PREVENRL", "int")],
    "lhq": EXPORT_HEAD
    + [
        ("LANGEASIEST", "int"),
        ("ENGPRS", "int"),
        ("SPANPRS", "int"),
        ("OTH1LANG", "string"),
        ("OTH1PRS", "int"),
        ("LANGSPAN", "string"),
        ("LANGENG", "string"),
    ],
    "path": PARTICIPANT_HEAD + [("DATEDEATH", "string"), ("PATHID", "string")],
}

# File (table) name of each form's export.
FORM_TABLES = {
    "a1": "uds_a1subdemo",
    "c1": "uds_c1npsyb",
    "a5": "uds_a5subhst",
    "a3": "uds_a3xfhs",
    "roster": "uds_roster",
    "a2": "uds_a2infdemo",
    "a4a": "uds_a4ard",
    "b4": "uds_b4cdr",
    "registry": "uds_registry",
    "enroll": "uds_naccenroll",
    "lhq": "uds_lhqrev",
    "path": "path_path",
}

# Small exports that share one table: the value of its column FORM that marks each one's rows.
SHARED_TABLE = "uds_forms"
SHARED_FORMS = {"a2": "a2infdemo", "a4a": "a4ard", "registry": "registry", "b4": "b4cdr", "enroll": "naccenroll"}

FORM_SCHEMAS = {form: struct(cols) for form, cols in FORM_COLUMNS.items()}
SHARED_SCHEMA = struct(
    EXPORT_HEAD
    + [
        ("FORM", "string"),
        ("LANG", "int"),
        ("INRELTO", "int"),
        ("TRTBIOMARK", "int"),
        ("ADVEVENT", "int"),
        ("ADRCVIS", "int"),
        ("VISITDATE", "string"),
        ("CDRGLOB", "double"),
        ("PREVENRL", "int"),
        ("OLDADCID", "int"),
    ]
)

# -- Staging ------------------------------------------------------------------------------

STAGING_COLUMNS = [
    ("adrc_long_id", "bigint"),
    ("ad_disease_modifying", "string"),
    ("ad_symptomatic", "string"),
    ("demographic_language_caregiver", "string"),
    ("demographic_language_testing", "string"),
    ("demographic_marital_status_combo", "string"),
    ("demographic_sex_at_birth", "string"),
    ("dob", "date"),
    ("education_highest", "string"),
    ("demographic_race", "array<string>"),
    ("ms_cancer", "string"),
    ("ms_diabetes_insulindep", "string"),
    ("ms_headtraum_wloss", "string"),
    ("ms_psychiatric_dx", "string"),
    ("ms_stroke", "string"),
    ("subject_occupation", "string"),
    ("veteran", "string"),
    ("demographic_gender", "string"),
    ("education_level", "int"),
    ("mmse", "int"),
    ("lst_drs", "int"),
    ("lst_moca", "string"),
    ("contact_memory_prob", "string"),
    ("referral_source_combo", "string"),
    ("referral_comments", "string"),
    ("relationship_with_subject", "string"),
    ("visit_date", "date"),
    ("yr_in_study", "int"),
    ("c1_visit_date", "date"),
    ("cdrglob", "double"),
    ("naccid", "string"),
    ("subject_status_adrc_xfer_name", "string"),
    ("subject_status_adrc_xfer", "string"),
    ("demographic_language_1", "string"),
    ("demographic_language_1_degree", "string"),
    ("demographic_language_2", "string"),
    ("demographic_language_2_degree", "string"),
    ("demographic_language_3", "string"),
    ("demographic_language_3_degree", "string"),
    ("moca_mis", "int"),
    ("ms_famhxad", "string"),
]
STAGING_SCHEMA = struct(STAGING_COLUMNS)
STAGING_NAMES = [c for c, _ in STAGING_COLUMNS]

# Length limits the typed staging table enforces on text (None: unlimited).
DEFAULT_TEXT_LIMIT = 255
TEXT_LIMITS = {"naccid": 15, "referral_comments": None}

# -- Operational tables -------------------------------------------------------------------

SUBJECT_VALUES = [
    ("demographic_language_caregiver", "string"),
    ("demographic_language_testing", "string"),
    ("demographic_marital_status_combo", "string"),
    ("demographic_sex_at_birth", "string"),
    ("dob", "date"),
    ("education_highest", "string"),
    ("demographic_race", "array<string>"),
    ("subject_occupation", "string"),
    ("veteran", "string"),
    ("demographic_gender", "string"),
    ("education_level", "int"),
    ("mmse", "int"),
    ("lst_moca", "string"),
    ("lst_drs", "int"),
    ("naccid", "string"),
    ("subject_status_adrc_xfer_name", "string"),
    ("subject_status_adrc_xfer", "string"),
    ("cdrglob", "double"),
    ("demographic_language_1", "string"),
    ("demographic_language_1_degree", "string"),
    ("demographic_language_2", "string"),
    ("demographic_language_2_degree", "string"),
    ("demographic_language_3", "string"),
    ("demographic_language_3_degree", "string"),
]
SUBJECT_COLUMNS = [("id", "bigint"), ("adrc_long_id", "bigint")] + SUBJECT_VALUES

SCREEN_VALUES = [
    ("ad_disease_modifying", "string"),
    ("ad_symptomatic", "string"),
    ("ms_cancer", "string"),
    ("ms_diabetes_insulindep", "string"),
    ("ms_headtraum_wloss", "string"),
    ("ms_psychiatric_dx", "string"),
    ("ms_stroke", "string"),
    ("contact_memory_prob", "string"),
    ("ms_famhxad", "string"),
]
SCREEN_COLUMNS = [("subject_id", "bigint")] + SCREEN_VALUES

RECRUITMENT_VALUES = [("referral_source_combo", "string"), ("referral_comments", "string")]
RECRUITMENT_COLUMNS = [("subject_id", "bigint")] + RECRUITMENT_VALUES

CONTACT_COLUMNS = [
    ("id", "bigint"),
    ("subject_id", "bigint"),
    ("contact_type", "string"),
    ("relationship_with_subject", "string"),
]

VISIT_VALUES = [
    ("contact_memory_prob", "string"),
    ("contact_memory_prob_onset_yr", "date"),
    ("mmse", "int"),
    ("mmse_date", "date"),
    ("moca", "int"),
    ("moca_date", "date"),
    ("drs", "int"),
    ("drs_date", "date"),
    ("moca_mis", "int"),
]
VISIT_COLUMNS = [("subject_id", "bigint"), ("yr_in_study", "int")] + VISIT_VALUES

TABLE_COLUMNS = {
    "tbl_subject": SUBJECT_COLUMNS,
    "tbl_subject_screen": SCREEN_COLUMNS,
    "tbl_recruitment": RECRUITMENT_COLUMNS,
    "tbl_subject_contacts": CONTACT_COLUMNS,
    "tbl_visits": VISIT_COLUMNS,
}
OPERATIONAL_TABLES = list(TABLE_COLUMNS)

# -- History ------------------------------------------------------------------------------

HISTORY_COLUMNS = [
    ("migration_id", "int"),
    ("archived_at", "timestamp_ntz"),
    ("subject_id", "bigint"),
    ("adrc_long_id", "bigint"),
    ("yr_in_study", "int"),
    ("ad_disease_modifying", "string"),
    ("ad_symptomatic", "string"),
    ("ms_cancer", "string"),
    ("ms_diabetes_insulindep", "string"),
    ("ms_headtraum_wloss", "string"),
    ("ms_psychiatric_dx", "string"),
    ("ms_stroke", "string"),
    ("demographic_language_caregiver", "string"),
    ("demographic_language_testing", "string"),
    ("demographic_marital_status_combo", "string"),
    ("demographic_sex_at_birth", "string"),
    ("dob", "date"),
    ("education_highest", "string"),
    ("demographic_race", "array<string>"),
    ("subject_occupation", "string"),
    ("veteran", "string"),
    ("demographic_gender", "string"),
    ("education_level", "int"),
    ("mmse", "int"),
    ("lst_moca", "string"),
    ("lst_drs", "int"),
    ("naccid", "string"),
    ("subject_status_adrc_xfer_name", "string"),
    ("subject_status_adrc_xfer", "string"),
    ("cdrglob", "double"),
    ("screen_contact_memory_prob", "string"),
    ("ms_famhxad", "string"),
    ("contact_memory_prob", "string"),
    ("referral_source_combo", "string"),
    ("referral_comments", "string"),
    ("relationship_with_subject", "string"),
    ("contact_memory_prob_onset_yr", "date"),
    ("visits_mmse", "int"),
    ("visits_mmse_date", "date"),
    ("visits_moca", "int"),
    ("visits_moca_date", "date"),
    ("visits_drs", "int"),
    ("visits_drs_date", "date"),
    ("demographic_language_1", "string"),
    ("demographic_language_1_degree", "string"),
    ("demographic_language_2", "string"),
    ("demographic_language_2_degree", "string"),
    ("demographic_language_3", "string"),
    ("demographic_language_3_degree", "string"),
    ("moca_mis", "int"),
]
HISTORY_SCHEMA = struct(HISTORY_COLUMNS)
HISTORY_NAMES = [c for c, _ in HISTORY_COLUMNS]

# One layout for rows of all five operational tables: keys, then every value column once.
TABLE_ROW_COLUMNS = [
    ("table_name", "string"),
    ("subject_id", "bigint"),
    ("contact_id", "bigint"),
    ("adrc_long_id", "bigint"),
    ("yr_in_study", "int"),
    ("contact_type", "string"),
    *dict.fromkeys([*SUBJECT_VALUES, *SCREEN_VALUES, *RECRUITMENT_VALUES, CONTACT_COLUMNS[-1], *VISIT_VALUES]),
]
# Images of single table rows as they were before a merge.
ROW_IMAGE_COLUMNS = [
    ("migration_id", "int"),
    ("archived_at", "timestamp_ntz"),
    TABLE_ROW_COLUMNS[0],
    ("inserted", "boolean"),
    *TABLE_ROW_COLUMNS[1:],
]
