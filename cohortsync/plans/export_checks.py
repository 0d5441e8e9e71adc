"""Checking the form exports before a sync: what it would stop at, lose or write as wrong values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsync.functions.scalar import parse_date, visit_ordinal
from cohortsync.operators.relational import union_all
from cohortsync.plans.study import ROW_ID, VISIT, read_forms
from cohortsync.sources.schemas import FORM_TABLES

CHECKED_FORMS = ["a1", "c1", "a4a", "a5", "a2", "registry", "b4", "enroll", "lhq", "roster"]

#: Codes and scores that each column may hold; a sync writes any other as 'Unknown' or as it is.
VALID_VALUES: dict[str, Iterable[int]] = {
    "MARISTAT": (1, 2, 3, 4, 5, 6, 8, 9),
    "BIRTHSEX": (1, 2, 8, 9),
    "BIRTHMO": range(1, 13),
    "LVLEDUC": (1, 2, 3, 4, 5, 6, 9),
    "EDUC": range(37),
    "SERVED": (1, 2, 9),
    "MEMWORS": (0, 1, 2, 9),
    "REFERSC": (1, 2, 3, 4, 5, 6, 8, 9, 90),
    "INRELTO": range(1, 8),
    **dict.fromkeys(("MMSELAN", "LANG", "LANGEASIEST"), range(1, 4)),
    **dict.fromkeys(("TRTBIOMARK", "ADVEVENT", "CANCERACTV", "DIABETES", "HEADINJURY", "PSYCDIS", "CBSTROKE"), (0, 1, 9)),
    **dict.fromkeys(("ENGPRS", "SPANPRS", "OTH1PRS"), range(8)),
    **dict.fromkeys(("MMSE", "MOCATOTS"), range(31)),
    "MOCARECC": range(6),
}


def problem_of(column: str) -> Column | None:
    """What is wrong with a cleaned export column, NULL if nothing; None if it is not checked."""
    c = F.col(column)
    if column == "REGTRYID":
        return F.when(c.isNull(), "no id")
    if column == VISIT:
        return F.when(c.isNull(), "no visit").when(visit_ordinal(c, strict=False).isNull(), "bad visit")
    if column == "VISITDATE":
        return F.when(c.isNotNull() & parse_date(c, strict=False).isNull(), "bad date")
    if column in VALID_VALUES:
        return F.when(~c.isin(*VALID_VALUES[column]), "bad value")
    return None


def faulty_entries(df: DataFrame, form: str) -> DataFrame:
    """(form, ID, column_name, value, problem) of every faulty entry of a cleaned export."""
    checked = {c: problem for c in df.columns if (problem := problem_of(c)) is not None}
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"), problem.alias("problem")) for c, problem in checked.items()
    ]
    if not entries:
        entries = [F.struct(*[F.lit(None).cast("string").alias(c) for c in ("column_name", "value", "problem")])]
    return df.select(F.lit(form).alias("form"), ROW_ID, F.inline(F.array(*entries))).where("problem IS NOT NULL")


def check_exports_before_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each faulty entry of the exports once, however often its row was exported; never fails."""
    forms = read_forms(spark, data_dir, CHECKED_FORMS, exports=CHECKED_FORMS)
    return union_all([faulty_entries(df, FORM_TABLES[form].removeprefix("uds_")) for form, df in forms.items()]).distinct()
