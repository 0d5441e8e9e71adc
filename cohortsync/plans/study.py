"""The study's configuration: mapping tables, form chain and form loading.

Everything study-specific lives here; the operators are generic.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortsync.operators.consolidate import FormStep
from cohortsync.operators.crosswalk import CrosswalkRow, form_columns, load_crosswalk
from cohortsync.sources.forms import clean_sentinels, read_form
from cohortsync.sources.schemas import FORM_SCHEMAS

_HERE = os.path.dirname(__file__)
STUDY_CROSSWALK_PATH = os.path.join(_HERE, "study_crosswalk.csv")
DEATH_RECORD_CROSSWALK_PATH = os.path.join(_HERE, "study_crosswalk_with_death.csv")

# Family-history etiology codes that count as a positive history.
FAMILY_HISTORY_CODES = (1, 2, 3, 5, 6, 11)

# Exports that a run needs; the other forms are read only when a caller names them.
CORE_FORMS = ("a1", "c1", "a5", "a3", "roster")

KEY = "RID"
VISIT = "VISCODE"
ROW_ID = "ID"

# Join order of the forms and how each joins: the order changes which participant-level
# values reach which visits, so it is part of the configuration.
STUDY_ORDER: list[tuple[str, str, str | None]] = [
    ("a1", "visit", None),
    ("c1", "visit", None),
    ("a4a", "visit", None),
    ("a5", "participant", "latest"),
    ("a2", "visit", None),
    ("registry", "visit", None),
    ("b4", "visit", None),
    ("enroll", "participant", None),
    ("path", "participant", None),
    ("lhq", "visit", None),
    ("a3", "participant", "flags"),
    ("roster", "participant", None),
]


def study_crosswalk() -> list[CrosswalkRow]:
    return load_crosswalk(STUDY_CROSSWALK_PATH)


def death_record_crosswalk() -> list[CrosswalkRow]:
    return load_crosswalk(DEATH_RECORD_CROSSWALK_PATH)


def chain_for(crosswalk: Sequence[CrosswalkRow], order: Sequence[tuple[str, str, str | None]] = STUDY_ORDER) -> list[FormStep]:
    """Form steps for every form the crosswalk uses, value columns as the crosswalk lists."""
    steps = []
    for form, grain, reduce in order:
        cols = [c for c in form_columns(crosswalk, form) if c not in (KEY, VISIT, ROW_ID)]
        if not cols:
            continue
        codes = FAMILY_HISTORY_CODES if reduce == "flags" else ()
        steps.append(FormStep(form, grain, tuple(cols), reduce, codes))
    return steps


def read_forms(
    spark: SparkSession,
    data_dir: str,
    forms: Sequence[str],
    supplied: dict[str, DataFrame] | None = None,
    exports: Sequence[str] = CORE_FORMS,
) -> dict[str, DataFrame]:
    """Cleaned exports of the given forms; forms not named in ``exports`` have no rows.

    A missing export that is named, or one that lacks a column, fails the job. ``supplied``
    overrides the export of a form with a frame of the same columns.
    """
    out = {}
    for form in forms:
        if supplied and form in supplied:
            df = supplied[form]
        elif form in exports:
            df = read_form(spark, data_dir, form)
        else:
            df = spark.createDataFrame([], FORM_SCHEMAS[form])
        out[form] = clean_sentinels(df)
    return out
