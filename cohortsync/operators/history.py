"""History of merges: archive before-images, restore them, and compare with them.

The history table holds one wide row per archived subject and run: the master values,
its screening and recruitment values, its newest informant's relationship and the values
of its latest visit.  Three meanings of NULL meet here: in a patch NULL means "keep", in
a restore it means "set to NULL", and in a diff it is a comparable value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsync.functions.scalar import any_distinct, audit_stamp
from cohortsync.operators.relational import newest_per_key, rows_at_max, semi_join, top_per_key
from cohortsync.sources.schemas import HISTORY_COLUMNS

INFORMANT = "Informant"

# History column -> (table, column) it archives.
ARCHIVED_FROM: dict[str, tuple[str, str]] = {
    "subject_id": ("tbl_subject", "id"),
    "adrc_long_id": ("tbl_subject", "adrc_long_id"),
    "yr_in_study": ("tbl_visits", "yr_in_study"),
    "ad_disease_modifying": ("tbl_subject_screen", "ad_disease_modifying"),
    "ad_symptomatic": ("tbl_subject_screen", "ad_symptomatic"),
    "ms_cancer": ("tbl_subject_screen", "ms_cancer"),
    "ms_diabetes_insulindep": ("tbl_subject_screen", "ms_diabetes_insulindep"),
    "ms_headtraum_wloss": ("tbl_subject_screen", "ms_headtraum_wloss"),
    "ms_psychiatric_dx": ("tbl_subject_screen", "ms_psychiatric_dx"),
    "ms_stroke": ("tbl_subject_screen", "ms_stroke"),
    "screen_contact_memory_prob": ("tbl_subject_screen", "contact_memory_prob"),
    "ms_famhxad": ("tbl_subject_screen", "ms_famhxad"),
    "contact_memory_prob": ("tbl_visits", "contact_memory_prob"),
    "referral_source_combo": ("tbl_recruitment", "referral_source_combo"),
    "referral_comments": ("tbl_recruitment", "referral_comments"),
    "relationship_with_subject": ("tbl_subject_contacts", "relationship_with_subject"),
    "contact_memory_prob_onset_yr": ("tbl_visits", "contact_memory_prob_onset_yr"),
    "visits_mmse": ("tbl_visits", "mmse"),
    "visits_mmse_date": ("tbl_visits", "mmse_date"),
    "visits_moca": ("tbl_visits", "moca"),
    "visits_moca_date": ("tbl_visits", "moca_date"),
    "visits_drs": ("tbl_visits", "drs"),
    "visits_drs_date": ("tbl_visits", "drs_date"),
    "moca_mis": ("tbl_visits", "moca_mis"),
}
for _name, _ in HISTORY_COLUMNS:
    if _name not in ARCHIVED_FROM and _name not in ("migration_id", "archived_at"):
        ARCHIVED_FROM[_name] = ("tbl_subject", _name)


def is_informant(contact_type: str = "contact_type") -> Column:
    """Exactly 'Informant': case and spaces count."""
    return F.col(contact_type) == F.lit(INFORMANT)


def newest_informants(contacts: DataFrame) -> DataFrame:
    """Each subject's informant contact with the highest contact id."""
    return newest_per_key(contacts, "subject_id", "id", predicate=is_informant())


def latest_year_visits(visits: DataFrame) -> DataFrame:
    """Each subject's visit rows of its highest non-NULL study year (ties kept)."""
    return rows_at_max(visits, "subject_id", "yr_in_study")


def snapshot(
    tables: Mapping[str, DataFrame],
    staged_keys: DataFrame,
    migration_id: int,
    archived_at,
    key: str = "adrc_long_id",
) -> DataFrame:
    """Before-images of every master row whose business key is staged (once each).

    One row per combination of the subject's screening rows, recruitment rows, newest
    informant and visit rows of its latest year; a missing child gives NULLs.  The run id
    and time are literals fixed before any write, so re-evaluating the plan after the
    history has been appended to cannot change them.
    """
    master = semi_join(tables["tbl_subject"], staged_keys, key)
    tagged = {}
    for table in ("tbl_subject_screen", "tbl_recruitment", "tbl_subject_contacts", "tbl_visits"):
        df = tables[table]
        if table == "tbl_subject_contacts":
            df = newest_informants(df)
        elif table == "tbl_visits":
            df = latest_year_visits(df)
        cols = [src for hist, (t, src) in ARCHIVED_FROM.items() if t == table]
        tagged[table] = df.select(
            F.col("subject_id").alias(f"__sid_{table}"),
            *[F.col(src).alias(f"__{table}__{src}") for src in dict.fromkeys(cols)],
        )
    acc = master
    for table, df in tagged.items():
        acc = acc.join(df, acc["id"] == df[f"__sid_{table}"], "left")
    out = []
    for name, dtype in HISTORY_COLUMNS:
        if name == "migration_id":
            out.append(F.lit(int(migration_id)).cast("int").alias(name))
        elif name == "archived_at":
            out.append(audit_stamp(archived_at).alias(name))
        else:
            table, src = ARCHIVED_FROM[name]
            col = F.col(src) if table == "tbl_subject" else F.col(f"__{table}__{src}")
            out.append(col.cast(dtype).alias(name))
    return acc.select(*out)


# -- Restore ------------------------------------------------------------------------------

# History column -> target column, per table, for the two restore presets.
CORE_SUBJECT = [
    "demographic_language_caregiver",
    "demographic_language_testing",
    "demographic_marital_status_combo",
    "demographic_sex_at_birth",
    "dob",
    "education_highest",
    "demographic_race",
    "subject_occupation",
    "veteran",
    "demographic_gender",
    "education_level",
    "mmse",
    "lst_moca",
    "lst_drs",
]
EXTENDED_SUBJECT = CORE_SUBJECT + ["naccid", "subject_status_adrc_xfer_name", "subject_status_adrc_xfer", "cdrglob"]
SCREEN_RESTORE = {
    "ad_disease_modifying": "ad_disease_modifying",
    "ad_symptomatic": "ad_symptomatic",
    "ms_cancer": "ms_cancer",
    "ms_diabetes_insulindep": "ms_diabetes_insulindep",
    "ms_headtraum_wloss": "ms_headtraum_wloss",
    "ms_psychiatric_dx": "ms_psychiatric_dx",
    "ms_stroke": "ms_stroke",
    "contact_memory_prob": "screen_contact_memory_prob",
}
RECRUITMENT_RESTORE = {"referral_source_combo": "referral_source_combo", "referral_comments": "referral_comments"}
CONTACT_RESTORE = {"relationship_with_subject": "relationship_with_subject"}
VISIT_RESTORE = {"contact_memory_prob": "contact_memory_prob", "contact_memory_prob_onset_yr": "contact_memory_prob_onset_yr"}
VISIT_RESTORE_EXTENDED = {
    **VISIT_RESTORE,
    "mmse": "visits_mmse",
    "mmse_date": "visits_mmse_date",
    "moca": "visits_moca",
    "moca_date": "visits_moca_date",
    "drs": "visits_drs",
    "drs_date": "visits_drs_date",
}


def version_rows_of(history: DataFrame, version: int | None) -> DataFrame:
    """History rows of one run; with history partitioned by run id this prunes the scan.

    No run (None, as for an empty history) has no rows.
    """
    return history.where(F.col("migration_id") == F.lit(version).cast("int"))


def chosen_images(master: DataFrame, archived: DataFrame, restore: Mapping[str, str], by_year: bool = False) -> DataFrame:
    """One archived image per master id (and study year with ``by_year``).

    Candidates share the master's business key; those archived under the master's own id
    are preferred, and among the rest the largest value tuple is taken, so all restored
    values come from one image.
    """
    hist_cols = list(dict.fromkeys(restore.values()))
    cand = master.select(F.col("id").alias("__mid"), F.col("adrc_long_id").alias("__bk")).join(
        archived, F.col("__bk") == archived["adrc_long_id"], "inner"
    )
    keys = ["__mid"]
    if by_year:
        cand = cand.where(F.col("yr_in_study").isNotNull()).withColumn("__yr", F.col("yr_in_study"))
        keys.append("__yr")
    pref = (F.col("subject_id") == F.col("__mid")).alias("__own")
    return top_per_key(cand, keys, [pref, F.struct(*[F.col(c) for c in hist_cols])], columns=hist_cols)


def restore(target: DataFrame, images: DataFrame, restore_map: Mapping[str, str], target_key: str, by_year: bool = False, predicate: Column | None = None) -> DataFrame:
    """Set the mapped columns of reached target rows to the archived values, NULLs included.

    Rows no image reaches (or failing ``predicate``) and all other columns are unchanged;
    no row is added or removed.
    """
    img = images.select(
        F.col("__mid").alias("__img_id"),
        *([F.col("__yr").alias("__img_yr")] if by_year else []),
        *[F.col(src).alias(f"__old_{src}") for src in dict.fromkeys(restore_map.values())],
        F.lit(True).alias("__hit"),
    )
    cond = F.col(target_key) == F.col("__img_id")
    if by_year:
        cond = cond & (F.col("yr_in_study") == F.col("__img_yr"))
    joined = target.join(img, cond, "left")
    reached = F.coalesce(F.col("__hit"), F.lit(False))
    if predicate is not None:
        reached = reached & F.coalesce(predicate, F.lit(False))
    cols = []
    for f in target.schema.fields:
        if f.name in restore_map:
            cols.append(F.when(reached, F.col(f"__old_{restore_map[f.name]}").cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return joined.select(*cols)


# -- Diff ---------------------------------------------------------------------------------


def diff_pairs(joined: DataFrame, pairs: Sequence[tuple[str, str, str, str]], keys: Sequence[str]) -> DataFrame:
    """Rows where any (current, archived) pair differs, NULL equal to NULL.

    ``pairs`` holds (current column, archived column, current alias, archived alias).
    """
    changed = joined.where(any_distinct([(a, b) for a, b, _, _ in pairs]))
    out = [F.col(k) for k in keys]
    for cur, arch, cur_alias, arch_alias in pairs:
        out += [F.col(cur).alias(cur_alias), F.col(arch).alias(arch_alias)]
    return changed.select(*out)
