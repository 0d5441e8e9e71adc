"""Images of single table rows: archiving what a merge may touch, and undoing merges exactly.

The rows of all five operational tables share one layout here, told apart by ``table_name``; the
ids of master and contact rows are ``subject_id`` and ``contact_id``, and columns that a table
lacks are NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsync.functions.scalar import audit_stamp
from cohortsync.operators.history import is_informant
from cohortsync.operators.merge import resolve_batch
from cohortsync.operators.relational import anti_join, semi_join
from cohortsync.sources.schemas import ROW_IMAGE_COLUMNS, TABLE_COLUMNS, TABLE_ROW_COLUMNS

OWN_ID = {"tbl_subject": "subject_id", "tbl_subject_contacts": "contact_id"}
#: What tells the rows of a table apart, as far as they can be.
ROW_KEY = ["table_name", "subject_id", "contact_id", "yr_in_study"]
#: What merges write; the other columns say whose row it is.
MERGED_COLUMNS = [c for c, _ in TABLE_ROW_COLUMNS if c not in (*ROW_KEY, "adrc_long_id", "contact_type")]


def same(left: Sequence[str], right: Sequence[str]) -> Column:
    """Equal columns, NULL equal to NULL."""
    return reduce(lambda a, b: a & b, (F.col(x).eqNullSafe(F.col(y)) for x, y in zip(left, right, strict=True)))


def table_rows(tables: Mapping[str, DataFrame], columns: Sequence[tuple[str, str]] = TABLE_ROW_COLUMNS) -> DataFrame:
    """Every row of the given tables in the shared layout."""
    parts = []
    for name, df in tables.items():
        own = OWN_ID.get(name, "id")
        named = {("id" if c == own else c): c for c, _ in columns if ("id" if c == own else c) in df.columns}
        source = {new: old for old, new in named.items()}
        parts.append(df.select(*[
            F.lit(name).alias(c) if c == "table_name" else F.col(source[c]).alias(c) if c in source else F.lit(None).cast(kind).alias(c)
            for c, kind in columns
        ]))
    return reduce(DataFrame.unionByName, parts)


def tables_of(rows: DataFrame) -> dict[str, DataFrame]:
    """The five tables of rows in the shared layout."""
    return {
        name: rows.where(F.col("table_name") == name).select(*[F.col(OWN_ID[name]).alias("id") if c == "id" else F.col(c) for c, _ in columns])
        for name, columns in TABLE_COLUMNS.items()
    }


def touched_rows(tables: Mapping[str, DataFrame], staged: DataFrame, migration_id: int, archived_at) -> DataFrame:
    """An image of every table row that merging ``staged`` may overwrite, changed or not.

    Each comes once however often its subject is staged; equal table rows each come.  A
    staged subject without a screening row gives an ``inserted`` mark without values, since
    the merge will create that row.
    """
    master = semi_join(tables["tbl_subject"], staged, "adrc_long_id")
    screens = tables["tbl_subject_screen"]
    years = resolve_batch(staged.select("adrc_long_id", "yr_in_study").distinct(), tables["tbl_subject"])
    years = years.select(F.col("subject_id").alias("__id"), F.col("yr_in_study").alias("__yr")).distinct()
    visits = tables["tbl_visits"].join(years, (F.col("subject_id") == F.col("__id")) & (F.col("yr_in_study") == F.col("__yr")), "left_semi")
    old = {
        "tbl_subject": master,
        "tbl_subject_screen": semi_join(screens, master, "subject_id", "id"),
        "tbl_recruitment": semi_join(tables["tbl_recruitment"], master, "subject_id", "id"),
        "tbl_subject_contacts": semi_join(tables["tbl_subject_contacts"].where(is_informant()), master, "subject_id", "id"),
        "tbl_visits": visits,
    }
    new = anti_join(master.select(F.col("id").alias("subject_id")).distinct(), screens, "subject_id")
    rows = table_rows(old).withColumn("inserted", F.lit(False))
    marks = table_rows({"tbl_subject_screen": new}).withColumn("inserted", F.lit(True))
    run = {"migration_id": F.lit(int(migration_id)).cast("int"), "archived_at": audit_stamp(archived_at)}
    return rows.unionByName(marks).withColumns(run).select(*[c for c, _ in ROW_IMAGE_COLUMNS])


def undo_merges(rows: DataFrame, images: DataFrame, after: int) -> DataFrame:
    """Table rows as they were before every merge later than ``after``.

    The earliest later image of a row is its state to return to, NULLs included.  Rows that
    share a key (two visits of one year) return together, if there are as many of them as
    images; if not, something else than a merge added or removed rows, and they stay.  A row
    that a later merge inserted goes.  All other rows stay, and none comes back that is gone.
    """
    later = images.where(F.col("migration_id") > F.lit(int(after)))
    runs = later.groupBy(*ROW_KEY, "migration_id").agg(F.count_if(~F.col("inserted")).alias("images"))
    first = runs.groupBy(*ROW_KEY).agg(F.min(F.struct("migration_id", "images")).alias("first"))
    counts = rows.groupBy(*ROW_KEY).agg(F.count(F.lit(1)).alias("rows"))
    names = [f"__{c}" for c in ROW_KEY]
    found = first.select(*[F.col(c).alias(n) for c, n in zip(ROW_KEY, names, strict=True)], "first.*")
    plan = counts.join(found, same(ROW_KEY, names)).where((F.col("images") == 0) | (F.col("images") == F.col("rows")))
    plan = plan.select(*names, F.col("migration_id").alias("__run"))
    kept = rows.join(plan, same(ROW_KEY, names), "left_anti")
    back = later.where(~F.col("inserted")).join(plan, same([*ROW_KEY, "migration_id"], [*names, "__run"]), "left_semi")
    return kept.unionByName(back.select(*rows.columns))


def undo_merge(
    rows: DataFrame, images: DataFrame, run: int, store: Callable[[DataFrame], DataFrame] = lambda df: df
) -> tuple[DataFrame, DataFrame]:
    """(Table rows without what one merge wrote, the rows of it that could not be told apart).

    A value returns to its image of this run, NULL included, unless something later changed it:
    the row and all its later images must still agree.  A row that the run inserted goes if this
    leaves it empty.  Rows that share a key return together, if no later run has images of them
    and there are as many as images; if not, they stay and are reported.  No row is added.

    Both results come from one frame, which ``store`` may write and read back, so that using both
    doesn't compute it twice.
    """
    own = F.col("migration_id") == F.lit(int(run))
    image = F.struct("inserted", *MERGED_COLUMNS)
    runs = images.where(F.col("migration_id") >= F.lit(int(run))).groupBy("migration_id", *ROW_KEY).agg(
        F.count(F.lit(1)).alias("__images"), F.min(image).alias("__lowest"), F.max(image).alias("__image")
    )
    # One image per run and key is enough here: rows with several are not undone value by value.
    known = runs.groupBy(*[F.col(c).alias(f"__{c}") for c in ROW_KEY]).agg(
        F.max(F.when(own, F.col("__images"))).alias("__images"),
        F.max(F.when(own, F.col("__image"))).alias("__image"),
        F.count_if(~own).alias("__later"),
        F.bool_or(F.col("__lowest") != F.col("__image")).alias("__different"),
        F.collect_list(F.when(~own, F.col("__image"))).alias("__after"),
    ).where("__images IS NOT NULL")
    names = [f"__{c}" for c in ROW_KEY]
    counts = rows.groupBy(*ROW_KEY).agg(F.count(F.lit(1)).alias("__rows"))
    single = (F.col("__rows") == 1) & ~F.col("__different")
    together = (F.col("__rows") > 1) & (F.col("__later") == 0) & (F.col("__images") == F.col("__rows"))
    plan = counts.join(known, same(ROW_KEY, names)).drop(*ROW_KEY)
    plan = plan.withColumn("__way", F.when(together, "rows").when(single, "values").otherwise("none"))

    def undone(c: str) -> Column:
        unchanged = F.forall("__after", lambda image: image.getField(c).eqNullSafe(F.col(c)))
        return F.when((F.col("__way") == "values") & unchanged, F.col(f"__image.{c}")).otherwise(F.col(c)).alias(c)

    met = rows.join(plan, same(ROW_KEY, names), "left").where("__way IS NULL OR __way <> 'rows'")
    gone = (F.col("__way") == "values") & F.col("__image.inserted")
    flags = [F.coalesce(gone, F.lit(False)).alias("__gone"), F.col("__way").eqNullSafe("none").alias("__stuck")]
    changed = met.select(*[undone(c) if c in MERGED_COLUMNS else F.col(c) for c in rows.columns], *flags)
    empty = reduce(lambda a, b: a & b, (F.col(c).isNull() for c in MERGED_COLUMNS))
    kept = changed.where(~(F.col("__gone") & empty)).drop("__gone")
    whole = plan.where("__way = 'rows'").select(*names)
    back = images.where(own & ~F.col("inserted")).join(whole, same(ROW_KEY, names), "left_semi")
    result = store(kept.unionByName(back.select(*rows.columns, F.lit(False).alias("__stuck"))))
    return result.drop("__stuck"), result.where("__stuck").drop("__stuck")
