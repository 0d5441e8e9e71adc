"""Merging a staged batch into operational tables: patch, insert, upsert, preview.

Parquet tables cannot be updated in place, so every patch is a left join of the target
with the (one row per key) batch followed by a projection: ``coalesce(new, old)`` per
patched column.  A staged NULL therefore never erases a known value, every target row
comes out exactly once, and applying the same batch twice gives the same table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortsync.functions.scalar import blank_to_null, prefer_new, value_text
from cohortsync.operators.relational import anti_join


def blank_strings_to_null(df: DataFrame) -> DataFrame:
    """Every string that is exactly '' becomes NULL; other values are unchanged."""
    return df.select(
        *[
            (blank_to_null(F.col(f.name)) if isinstance(f.dataType, T.StringType) else F.col(f.name)).alias(f.name)
            for f in df.schema.fields
        ]
    )


def staged_rows_per_key(staged: DataFrame, key: str = "adrc_long_id") -> DataFrame:
    """(key, row, conflict) with '' as NULL: a staged row of each key, and whether others differ.

    Written as one aggregation per key of the smallest and largest whole row: the two are
    equal exactly when every staged row of the key is the same.  Both combine inside each
    task before the shuffle, so a retried load that repeated a key many times stays cheap.
    """
    rows = blank_strings_to_null(staged)
    packed = F.struct(*[F.col(c) for c in rows.columns if c != key])
    agg = rows.groupBy(key).agg(F.min(packed).alias("row"), F.max(packed).alias("last"))
    return agg.select(key, "row", (~F.col("row").eqNullSafe(F.col("last"))).alias("conflict"))


def unpack_batch(rows: DataFrame, key: str = "adrc_long_id") -> DataFrame:
    """The staged columns of the keys without a conflict."""
    return rows.where(~F.col("conflict")).select(key, "row.*")


def prepare_batch(staged: DataFrame, key: str = "adrc_long_id") -> DataFrame:
    """One staged row per key: '' as NULL, exact duplicates once, conflicts fail the job.

    The check raises inside the plan, so any job that uses the batch fails before it
    commits a write.
    """
    error = F.raise_error(F.concat(F.lit("conflicting staged rows for key "), F.col(key).cast("string")))
    checked = staged_rows_per_key(staged, key).where(F.when(F.col("conflict"), error).isNull())
    return checked.select(key, "row.*")


def resolve_batch(batch: DataFrame, master: DataFrame, key: str = "adrc_long_id", surrogate: str = "id", alias: str = "subject_id") -> DataFrame:
    """The batch keyed by master surrogate id; unknown keys drop out, a key held by two
    master rows reaches both."""
    lookup = master.select(F.col(key).alias("__bk"), F.col(surrogate).alias(alias))
    return batch.join(lookup, batch[key] == lookup["__bk"], "inner").drop("__bk")


def patch(
    target: DataFrame,
    updates: DataFrame,
    on: Sequence[str],
    assignments: Mapping[str, Column | str],
    predicate: Column | None = None,
) -> DataFrame:
    """Patch ``target`` from ``updates`` (unique on ``on``): each assigned column takes the
    update's value when non-NULL, else keeps its own.

    ``assignments`` maps a target column to an update column or expression.  Only rows
    matching ``predicate`` (a condition on the target) are patched; all target rows come
    out exactly once, and columns not assigned pass through.
    """
    renamed = updates.select(
        *[F.col(k).alias(f"__on_{k}") for k in on],
        *[(F.col(src) if isinstance(src, str) else src).alias(f"__new_{dst}") for dst, src in assignments.items()],
        F.lit(True).alias("__hit"),
    )
    cond = None
    for k in on:
        eq = F.col(k) == F.col(f"__on_{k}")
        cond = eq if cond is None else cond & eq
    joined = target.join(renamed, cond, "left")
    reached = F.coalesce(F.col("__hit"), F.lit(False))
    if predicate is not None:
        reached = reached & F.coalesce(predicate, F.lit(False))
    cols = []
    for f in target.schema.fields:
        if f.name in assignments:
            cols.append(F.when(reached, prefer_new(F.col(f"__new_{f.name}"), F.col(f.name))).otherwise(F.col(f.name)).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return joined.select(*cols)


def insert_missing(child: DataFrame, resolved: DataFrame, columns: Sequence[str], key: str = "subject_id") -> DataFrame:
    """New child rows for resolved batch subjects that have no child row yet.

    A child row with a NULL key blocks nothing.  Columns the child has but the batch
    lacks are NULL.
    """
    missing = anti_join(resolved.select(key, *columns).distinct(), child, key)
    return missing.select(*[
        (F.col(f.name) if f.name in missing.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in child.schema.fields
    ])


def upsert(child: DataFrame, resolved: DataFrame, columns: Sequence[str], key: str = "subject_id") -> DataFrame:
    """Insert missing child rows, then patch existing ones; the new rows already hold the
    staged values, so patching them again would change nothing."""
    patched = patch(child, resolved.select(key, *columns), [key], {c: c for c in columns})
    return patched.unionByName(insert_missing(child, resolved, columns, key))


def change_preview(master: DataFrame, batch: DataFrame, columns: Sequence[str], key: str = "adrc_long_id", surrogate: str = "id") -> DataFrame:
    """One row per master row and column the batch would change: old and new as text.

    A change is a non-NULL staged value that differs from the current one (a NULL current
    value differs).
    """
    types = {f.name: f.dataType.simpleString() for f in master.schema.fields}
    staged = batch.select(F.col(key).alias("__bk"), *[F.col(c).alias(f"__new_{c}") for c in columns])
    joined = master.join(staged, master[key] == staged["__bk"], "inner")
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                value_text(F.col(c), types[c]).alias("old_value"),
                value_text(F.col(f"__new_{c}").cast(master.schema[c].dataType), types[c]).alias("new_value"),
                (F.col(f"__new_{c}").isNotNull() & ~F.col(f"__new_{c}").eqNullSafe(F.col(c))).alias("changed"),
            )
            for c in columns
        ]
    )
    return (
        joined.select(F.col(surrogate), F.col(key), F.inline(entries))
        .where(F.col("changed"))
        .drop("changed")
    )
