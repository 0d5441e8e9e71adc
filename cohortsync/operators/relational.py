"""Joins, filters, aggregations and top-1-per-key operators.

Top-1 per key is written as an aggregation of ``max(struct(order..., row))`` rather than a
``row_number`` window: the aggregation combines partially in every task before the
shuffle, so a key holding a third of all rows still moves only one row per task, while a
window would pull all of that key's rows into a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsync.functions.scalar import any_distinct, in_codes


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


# -- Projections and filters --------------------------------------------------------------


def project_ordered(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select a fixed list of columns in order; a missing column is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*columns)


def require_keys(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """Drop rows where any of the key columns is NULL."""
    return df.dropna(subset=_names(columns))


def filter_equals(df: DataFrame, conditions: dict[str, object]) -> DataFrame:
    """Rows where every column equals its value exactly (case and spaces count)."""
    cond = F.lit(True)
    for name, value in conditions.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def filter_in_codes(df: DataFrame, column: str, codes: Iterable[int]) -> DataFrame:
    """Rows whose value is in a literal set; NULL is not a member."""
    return df.where(in_codes(column, codes))


def filter_any_distinct(df: DataFrame, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """Rows where at least one column pair differs, NULL equal to NULL."""
    return df.where(any_distinct(pairs))


# -- Joins --------------------------------------------------------------------------------


#: Rows of one key that are worth several tasks.
HOT_ROWS = 1_000_000
#: Tasks that the rows of a hot key are spread over.
SPREAD = 32


def hot_keys(df: DataFrame, keys: str | Sequence[str], rows: int = HOT_ROWS) -> list[tuple]:
    """The keys held by at least ``rows`` rows, at most the hundred largest.

    Any other key holds less than a hundredth of all rows. Reads only the key columns.
    """
    counts = df.groupBy(*_names(keys)).agg(F.count(F.lit(1)).alias("__n"))
    return [tuple(r)[:-1] for r in counts.where(F.col("__n") >= rows).orderBy(F.desc("__n")).limit(100).collect()]


def _is_one_of(keys: Sequence[str], values: Sequence[tuple]) -> Column:
    """Whether the key columns equal one of the values, NULL equal to NULL."""
    either = F.lit(False)
    for value in values:
        either = either | reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.lit(v)) for k, v in zip(keys, value, strict=True)))
    return either


def outer_join(left: DataFrame, right: DataFrame, keys: str | Sequence[str], null_safe: bool = False, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Full outer equi-join; key columns are taken from whichever side is present.

    Repeated keys multiply (m rows against n give m*n).  Plain equality lets NULL keys
    match nothing; ``null_safe`` makes NULL match NULL.

    Each side is read and shuffled once.  Adaptive execution cannot split a hot key in a full
    outer join, so keys with ``hot_rows`` rows or more on one side are found first (see
    ``hot_keys``) and their rows spread over ``SPREAD`` tasks, to each of which the other side's
    rows of those keys are copied.  Equal rows stay together.
    """
    keys = _names(keys)
    hot_left = hot_keys(left, keys, hot_rows)
    hot_right = [k for k in hot_keys(right, keys, hot_rows) if k not in hot_left]

    def prepare(df: DataFrame, side: str, spread: list[tuple], copied: list[tuple]) -> DataFrame:
        named = df.withColumnsRenamed({k: f"__{side}_{k}" for k in keys})
        if not hot_left and not hot_right:
            return named.withColumns({f"__{side}_part": F.lit(0), f"__{side}_copy": F.lit(False)})
        own = [f"__{side}_{k}" for k in keys]
        matches = F.lit(True) if null_safe else reduce(lambda a, b: a & b, (F.col(k).isNotNull() for k in own))
        copy = _is_one_of(own, copied) & matches
        # A NULL key that matches nothing needs no copies, so both sides spread it.
        alone = _is_one_of(own, spread) | (_is_one_of(own, copied) & ~matches)
        part = F.pmod(F.xxhash64(*[F.col(c) for c in named.columns]), F.lit(SPREAD)).cast("int")
        parts = F.when(copy, F.sequence(F.lit(0), F.lit(SPREAD - 1))).when(alone, F.array(part)).otherwise(F.array(F.lit(0)))
        return named.select("*", copy.alias(f"__{side}_copy"), F.explode(parts).alias(f"__{side}_part"))

    lhs, rhs = prepare(left, "l", hot_left, hot_right), prepare(right, "r", hot_right, hot_left)
    cond = reduce(lambda a, b: a & b, [
        F.col(f"__l_{k}").eqNullSafe(F.col(f"__r_{k}")) if null_safe else F.col(f"__l_{k}") == F.col(f"__r_{k}") for k in keys
    ])
    if hot_left or hot_right:
        cond = cond & (F.col("__l_part") == F.col("__r_part"))
    joined = lhs.join(rhs, cond, "full")
    if hot_left or hot_right:
        # The key of a copied row is present on the other side, so each row has its matches in
        # some tasks; where its copy found none, the copy goes.
        idle = (F.col("__r_part").isNull() & F.col("__l_copy")) | (F.col("__l_part").isNull() & F.col("__r_copy"))
        joined = joined.where(~F.coalesce(idle, F.lit(False)))
    helpers = {f"__{side}_{c}" for side in "lr" for c in [*keys, "part", "copy"]}
    return joined.select(
        *[F.coalesce(F.col(f"__l_{k}"), F.col(f"__r_{k}")).alias(k) for k in keys],
        *[c for c in [*lhs.columns, *rhs.columns] if c not in helpers],
    )


def join_chain(first: DataFrame, steps: Sequence[tuple[DataFrame, Sequence[str]]], suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Ordered chain of full outer joins; each step is (frame, keys).

    A non-key column that the accumulated frame and the next frame both carry gets the
    first suffix on the left and the second on the right, as a chain of outer merges does.
    """
    acc = first
    for df, keys in steps:
        keys = _names(keys)
        clash = [c for c in df.columns if c not in keys and c in acc.columns]
        if clash:
            acc = acc.withColumnsRenamed({c: c + suffixes[0] for c in clash})
            df = df.withColumnsRenamed({c: c + suffixes[1] for c in clash})
        acc = outer_join(acc, df, keys)
    return acc


def left_join_children(master: DataFrame, children: Sequence[DataFrame], master_key: str = "id", child_key: str = "subject_id") -> DataFrame:
    """Widen master rows with child rows; masters without children are kept with NULLs.

    Children with a NULL key or no master never appear.  m and n children multiply.
    """
    acc = master
    for child in children:
        acc = acc.join(child, acc[master_key] == child[child_key], "left").drop(child[child_key])
    return acc


def left_join_filtered(master: DataFrame, child: DataFrame, predicate: Column, master_key: str = "id", child_key: str = "subject_id") -> DataFrame:
    """Left join whose ON clause carries an extra predicate on the child.

    The predicate filters the child before the join, so rows failing it never drop a
    master row.
    """
    kept = child.where(predicate)
    return master.join(kept, master[master_key] == kept[child_key], "left").drop(kept[child_key])


def resolve_keys(df: DataFrame, master: DataFrame, business_key: str = "adrc_long_id", surrogate: str = "id", alias: str = "subject_id") -> DataFrame:
    """Attach the master's surrogate id by business key (inner: unknown keys drop out).

    A business key held by two master rows yields two rows.
    """
    lookup = master.select(F.col(business_key), F.col(surrogate).alias(alias))
    return df.join(lookup, business_key, "inner")


def semi_join(df: DataFrame, other: DataFrame, left_key: str, right_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose key appears in ``other``, once each (``IN (subquery)``)."""
    right_key = right_key or left_key
    keys = other.select(F.col(right_key).alias("__k")).distinct()
    return df.join(keys, df[left_key] == keys["__k"], "left_semi")


def anti_join(df: DataFrame, other: DataFrame, left_key: str, right_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose key equals no non-NULL key of ``other``.

    A NULL key in ``other`` hides nobody (unlike SQL ``NOT IN``, where one NULL would
    empty the result).
    """
    right_key = right_key or left_key
    keys = other.select(F.col(right_key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    return df.join(keys, df[left_key] == keys["__k"], "left_anti")


# -- Aggregations -------------------------------------------------------------------------


def top_per_key(df: DataFrame, keys: str | Sequence[str], order: Sequence[Column | str], columns: Sequence[str] | None = None) -> DataFrame:
    """Exactly one whole row per key: the one with the highest ``order`` tuple.

    NULL order values count lowest.  Rows equal in the whole order tuple and in all
    carried columns are indistinguishable, so the result is deterministic.  Written as a
    hash aggregation of ``max(struct)``, which combines partially before the shuffle.
    """
    keys = _names(keys)
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(
        *[o.alias(f"__o{i}") for i, o in enumerate(order_cols)],
        F.struct(*[F.col(c) for c in columns]).alias("__row"),
    )
    top = df.groupBy(*keys).agg(F.max(packed).alias("__top"))
    return top.select(*keys, *[F.col("__top.__row").getField(c).alias(c) for c in columns])


def latest_row(df: DataFrame, key: str | Sequence[str], order: Column | str, tiebreak: Sequence[Column | str] = ()) -> DataFrame:
    """One whole row per key, highest ``order`` then highest tie-break; NULL keys dropped."""
    keys = _names(key)
    return top_per_key(require_keys(df, keys), keys, [order, *tiebreak])


def rows_at_max(df: DataFrame, key: str, period: str) -> DataFrame:
    """Every row whose ``period`` equals its key's highest non-NULL period (ties kept).

    NULL periods never qualify, and a NULL key forms no group.  The per-key maximum is a
    partial-combining aggregation; the join back is an equi-join on (key, period) that
    adaptive execution can split when one key is hot.
    """
    rows = df.where(F.col(key).isNotNull() & F.col(period).isNotNull())
    top = rows.groupBy(F.col(key).alias("__k")).agg(F.max(period).alias("__max"))
    return rows.join(top, (F.col(key) == F.col("__k")) & (F.col(period) == F.col("__max")), "left_semi")


def newest_per_key(df: DataFrame, key: str, order: str, predicate: Column | None = None) -> DataFrame:
    """Per non-NULL key, the row with the highest ``order`` among rows passing ``predicate``."""
    rows = df if predicate is None else df.where(predicate)
    rows = rows.where(F.col(key).isNotNull())
    return top_per_key(rows, key, [order], columns=[c for c in df.columns if c != key]).select(*df.columns)


def tristate_any(df: DataFrame, key: str, columns: Sequence[str], codes: Iterable[int]) -> DataFrame:
    """Per key and column over all rows: 1 if any value is in ``codes``, else 0 if any is
    non-NULL, else 9.  NULL keys are dropped; repeated rows do not change the result."""
    codes = list(codes)
    aggs = []
    for c in columns:
        aggs.append(
            F.when(F.bool_or(in_codes(c, codes)), F.lit(1))
            .when(F.bool_or(F.col(c).isNotNull()), F.lit(0))
            .otherwise(F.lit(9))
            .alias(c)
        )
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def next_version(history: DataFrame, column: str = "migration_id") -> DataFrame:
    """One row: the highest id present plus one, or 1 for an empty history."""
    return history.agg((F.coalesce(F.max(column), F.lit(0)) + F.lit(1)).cast("int").alias(column))


def max_per_key(df: DataFrame, keys: str | Sequence[str], column: str, alias: str | None = None) -> DataFrame:
    """Highest non-NULL value per key (NULL keys form one group)."""
    return df.groupBy(*_names(keys)).agg(F.max(column).alias(alias or column))


def distinct_keys(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    return df.select(*_names(columns)).distinct()


def all_whole(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: is every non-NULL value whole?  True when there are none."""
    aggs = [F.coalesce(F.bool_and(F.col(c) == F.floor(F.col(c))), F.lit(True)).alias(f"__w{i}") for i, c in enumerate(columns)]
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, all_whole boolean")
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__w{i}").alias("all_whole")) for i, c in enumerate(columns)])
    return one.select(F.inline(rows))


def append_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Bag union by name; columns the new rows lack take NULL, and unknown ones are an error."""
    if unknown := [c for c in rows.columns if c not in table.columns]:
        raise ValueError(f"the table lacks the columns {', '.join(unknown)}")
    return table.unionByName(rows, allowMissingColumns=True)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name; a column missing from a frame is NULL in its rows."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def require(df: DataFrame, ok: Column, message: Column) -> DataFrame:
    """Fail the job on any row where ``ok`` is false; other rows pass unchanged.

    Written as a filter, which the optimizer keeps whatever columns the consumer reads
    (a check inside a projection would be pruned with its column).
    """
    return df.where(F.when(~F.coalesce(ok, F.lit(False)), F.raise_error(message)).otherwise(F.lit(True)))
