"""Crosswalk (mapping table) operators: select, rename, derive, drop, check.

A crosswalk row names a target (table, column, type), an optional rule, and an optional
source (form, column).  Rules are Spark SQL expressions over the renamed columns; they
may refer to code maps by name (``try_element_at(LANG_MAP, x)``), which are supplied as
constant map columns that Catalyst folds into the projection.  Rules therefore run as
native expressions inside whole-stage codegen: no Python per row.

Rules are trusted configuration: Spark SQL can call into the JVM (``reflect``), so a
crosswalk must come from the team that owns the job, never from end users.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortsync.functions.codes import CODE_MAPS
from cohortsync.functions.scalar import map_literal
from cohortsync.sources.files import overlong_counts
from cohortsync.sources.schemas import type_name


@dataclass(frozen=True)
class CrosswalkRow:
    target_table: str | None
    target: str | None
    target_type: str | None
    rule: str | None
    source_table: str | None
    source: str | None
    notes: str | None = None


def _blank(v: str | None) -> str | None:
    return v if v not in (None, "") else None


def parse_crosswalk(text: str) -> list[CrosswalkRow]:
    """Crosswalk rows from headed CSV text; blank rows are skipped, blank cells are None."""
    out = []
    for rec in csv.DictReader(io.StringIO(text)):
        vals = {k: _blank((v or "").strip() if k != "rule" else v) for k, v in rec.items()}
        if not any(vals.values()):
            continue
        out.append(
            CrosswalkRow(
                target_table=vals.get("target_table"),
                target=vals.get("target"),
                target_type=vals.get("target_type"),
                rule=vals.get("rule"),
                source_table=vals.get("source_table"),
                source=vals.get("source"),
                notes=vals.get("notes"),
            )
        )
    return out


def load_crosswalk(path: str) -> list[CrosswalkRow]:
    with open(path, encoding="utf-8", newline="") as fh:
        return parse_crosswalk(fh.read())


def form_columns(crosswalk: Iterable[CrosswalkRow], form: str) -> list[str]:
    """Columns the crosswalk lists for a form, in order, once each (form matched in lower case)."""
    seen: list[str] = []
    for row in crosswalk:
        if row.source_table and row.source_table.lower() == form.lower() and row.source and row.source not in seen:
            seen.append(row.source)
    return seen


def crosswalk_select(df: DataFrame, crosswalk: Iterable[CrosswalkRow], form: str, keys: Sequence[str] = ()) -> DataFrame:
    """Keep the columns the crosswalk lists for ``form``, keys first; Catalyst prunes the scan."""
    cols = list(keys) + [c for c in form_columns(crosswalk, form) if c not in keys]
    return df.select(*[c for c in cols if c in df.columns])


def rename_pairs(crosswalk: Iterable[CrosswalkRow]) -> dict[str, str]:
    """source -> target for rows with both; not scoped by form, the last duplicate wins."""
    pairs: dict[str, str] = {}
    for row in crosswalk:
        if row.source and row.target:
            pairs[row.source] = row.target
    return pairs


def crosswalk_rename(df: DataFrame, crosswalk: Iterable[CrosswalkRow]) -> DataFrame:
    pairs = {s: t for s, t in rename_pairs(crosswalk).items() if s in df.columns and s != t}
    return df.withColumnsRenamed(pairs)


def rules_in_order(crosswalk: Sequence[CrosswalkRow]) -> list[tuple[str, str]]:
    """(target, rule) in crosswalk order.

    A target is derived only when every crosswalk row naming it carries a rule; the first
    rule is then used.
    """
    by_target: dict[str, list[CrosswalkRow]] = {}
    for row in crosswalk:
        if row.target:
            by_target.setdefault(row.target, []).append(row)
    out = []
    for target, rows in by_target.items():
        if all(r.rule for r in rows):
            out.append((target, rows[0].rule))
    return out


def code_map_columns(maps: Mapping[str, Mapping[int, str]] | None = None) -> dict[str, Column]:
    return {name: map_literal(m) for name, m in (maps or CODE_MAPS).items()}


def layers(rules: Sequence[tuple[str, str | Column]]) -> list[dict[str, str | Column]]:
    """The rules in as few projections as give the result of evaluating them in order.

    A rule comes after those whose targets it reads or replaces, and not before those that read
    the column it replaces.  Every word of a rule's text counts as a column that it may read; what
    a ``Column`` rule reads is unknown, so it stands alone.
    """
    placed: list[tuple[str, set[str] | None, int]] = []
    out: list[dict[str, str | Column]] = []
    for target, rule in rules:
        name = target.lower()
        reads = {x.lower() for x in re.findall(r"\w+", rule)} if isinstance(rule, str) else None
        level = 0
        for earlier, earlier_reads, at in placed:
            if reads is None or earlier_reads is None or earlier in reads or earlier == name:
                level = max(level, at + 1)
            elif name in earlier_reads:
                level = max(level, at)
        placed.append((name, reads, level))
        out += [{}] * (level + 1 - len(out))
        out[level] = {**out[level], target: rule}
    return out


def derive_columns(df: DataFrame, rules: Sequence[tuple[str, str | Column]], constants: Mapping[str, Column] | None = None) -> DataFrame:
    """Evaluate rules in order; each replaces or adds its target column.

    A rule may read any column, including an earlier rule's result.  ``constants`` (code
    maps by default) are visible to the rules by name and dropped afterwards.  Rules that do
    not depend on one another share a projection.
    """
    constants = dict(code_map_columns() if constants is None else constants)
    clash = [c for c in constants if c in df.columns]
    if clash:
        raise ValueError(f"constant names clash with columns: {clash}")
    out = df.withColumns(constants) if constants else df
    for layer in layers(rules):
        out = out.withColumns({target: F.expr(rule) if isinstance(rule, str) else rule for target, rule in layer.items()})
    known = {c.lower() for c in df.columns}
    added = dict.fromkeys(target for target, _ in rules if target.lower() not in known)
    return out.select(*[F.col(f"`{c}`") for c in [*df.columns, *added]])


def drop_unmapped(df: DataFrame, crosswalk: Iterable[CrosswalkRow], keep: Sequence[str] = ()) -> DataFrame:
    """Drop source columns the crosswalk gives no target (keys and rule helpers)."""
    crosswalk = list(crosswalk)
    targets = {r.target for r in crosswalk if r.target}
    drop = [r.source for r in crosswalk if r.source and not r.target and r.source not in targets and r.source not in keep]
    return df.drop(*[c for c in dict.fromkeys(drop) if c in df.columns])


def narrow_whole_numbers(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Make float columns integer where every non-NULL value is whole (one aggregation pass)."""
    floats = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    if not floats:
        return df
    whole = df.agg(*[F.coalesce(F.bool_and(F.col(c) == F.floor(F.col(c))), F.lit(True)).alias(c) for c in floats]).first()
    return df.withColumns({c: F.col(c).cast("long") for c in floats if whole[c]})


def contract_check(df: DataFrame, schema: T.StructType) -> DataFrame:
    """One row per column of the layout or the frame: status and count of over-long values.

    status is 'missing' (layout only), 'unexpected' (frame only), 'type' (types differ) or
    'ok'.  Counting is one aggregation pass; the check reports and never fails.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    layout = {f.name: f.dataType for f in schema.fields}
    counts = overlong_counts(df, T.StructType([*schema.fields, *(f for f in df.schema.fields if f.name not in layout)]))
    agg = df.agg(*[c.cast("bigint").alias(f"__c{i}") for i, c in enumerate(counts.values())]) if counts else None
    names = list(counts)
    structs = []
    for name in list(layout) + [n for n in present if n not in layout]:
        if name not in present:
            status, n = "missing", F.lit(None).cast("bigint")
        elif name not in layout:
            status, n = "unexpected", F.col(f"__c{names.index(name)}")
        else:
            status = "ok" if type_name(present[name]) == type_name(layout[name]) else "type"
            n = F.col(f"__c{names.index(name)}")
        structs.append(F.struct(F.lit(name).alias("column_name"), F.lit(status).alias("status"), n.alias("n_too_long")))
    base = agg if agg is not None else df.sparkSession.range(1)
    return base.select(F.inline(F.array(*structs)))
