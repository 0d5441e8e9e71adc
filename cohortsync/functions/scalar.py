"""Column expressions used by the rules and operators.

Every function takes and returns ``Column`` objects built from Spark's own expressions, so
they run inside whole-stage codegen and never cross into Python per row.  Functions that
can reject bad input take ``strict``: strict mode raises through ``raise_error`` (the job
fails), lenient mode yields NULL instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that an export uses for "not available": -4 in its text forms, the empty
# string, and the tokens that spreadsheet and dataframe tools write for missing values.
SENTINEL_TEXT = (
    "-4",
    "-4.0",
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The integer code for "not available".
SENTINEL_CODE = -4

VISIT_PATTERN = r"y(\d+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_sentinel(c: Column | str, data_type: str) -> Column:
    """True where a value is a sentinel for its type (NULL stays NULL)."""
    c = _col(c)
    if data_type == "string":
        return c.isin(*SENTINEL_TEXT)
    if data_type in ("int", "bigint", "smallint", "tinyint", "double", "float") or data_type.startswith("decimal"):
        return c == F.lit(SENTINEL_CODE)
    return F.lit(False) & c.isNotNull()


def sentinel_null(c: Column | str, data_type: str) -> Column:
    """NULL where the value is a sentinel for its type, the value otherwise."""
    c = _col(c)
    return F.when(~is_sentinel(c, data_type), c)


def visit_ordinal(c: Column | str, pattern: str = VISIT_PATTERN, strict: bool = True) -> Column:
    """Integer of the digits in the first match of ``pattern`` ('y03' -> 3, 'y10' -> 10).

    NULL stays NULL.  A non-NULL code without a match fails the job in strict mode and
    gives NULL in lenient mode.
    """
    c = _col(c)
    digits = F.regexp_extract(c, pattern, 1)
    ordinal = F.when(digits != F.lit(""), digits.cast("int"))
    if not strict:
        return ordinal
    return F.when(
        c.isNotNull() & (digits == F.lit("")),
        F.raise_error(F.concat(F.lit("visit code without an ordinal: "), c)).cast("int"),
    ).otherwise(ordinal)


def map_literal(mapping: Mapping[int, str]) -> Column:
    """A constant ``map<int,string>``; Catalyst folds it once per query."""
    entries = ", ".join(f"{int(code)}, '{_sql_text(label)}'" for code, label in sorted(mapping.items()))
    return F.expr(f"map({entries})")


def _sql_text(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def decode_codes(c: Column | str, mapping: Mapping[int, str], default: str | None = "Unknown") -> Column:
    """NULL stays NULL; a listed code gives its label; any other code gives ``default``."""
    c = _col(c)
    label = F.try_element_at(map_literal(mapping), c.cast("int"))
    if default is None:
        return F.when(c.isNotNull(), label)
    return F.when(c.isNotNull(), F.coalesce(label, F.lit(default)))


def first_token(c: Column | str, sep: str = ":") -> Column:
    """Text before the first ``sep`` (the whole text if none); an empty result is NULL."""
    return F.nullif(F.substring_index(_col(c), sep, 1), F.lit(""))


def integer_text(c: Column | str) -> Column:
    """A number as text without a trailing '.0' (12.0 -> '12'; 12.05 stays '12.05')."""
    return F.regexp_replace(_col(c).cast("string"), r"\.0$", "")


def singleton_array(c: Column | str) -> Column:
    """A code as a one-element text array; NULL gives NULL, never an array holding NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), F.array(c.cast("long").cast("string")))


def date_from_parts(year: Column | str, month: Column | str, strict: bool = True) -> Column:
    """First day of the month; NULL if either part is NULL.

    A month outside 1..12 fails the job in strict mode and gives NULL in lenient mode.
    """
    year, month = _col(year), _col(month)
    both = year.isNotNull() & month.isNotNull()
    valid = month.between(1, 12)
    made = F.make_date(year, month, F.lit(1))
    if strict:
        return F.when(both & ~valid, F.raise_error(F.concat(F.lit("month out of range: "), month.cast("string"))).cast("date")).when(both, made)
    return F.when(both & valid, made)


def decode_or_text(c: Column | str, mapping: Mapping[int, str], other_label: str, text: Column | str) -> Column:
    """Decoded code, except that the free text is used when the code is NULL or means "other"."""
    c = _col(c)
    decoded = decode_codes(c, mapping)
    return F.when(c.isNotNull() & (decoded != F.lit(other_label)), decoded).otherwise(_col(text))


def level(c: Column | str, mapping: Mapping[int, str]) -> Column:
    """Decoded code with no default: an unlisted code gives NULL."""
    return F.try_element_at(map_literal(mapping), _col(c).cast("int"))


def pick_by_selector(selector: Column | str, branches: Sequence[tuple[Iterable[int], Column | str, Column | None]]) -> Column:
    """The column the selector's code chooses: the first branch whose codes hold the
    selector (and whose guard, if any, is true) gives its column; otherwise NULL."""
    selector = _col(selector)
    out = None
    for codes_, column, guard in branches:
        cond = selector.isin(*list(codes_))
        if guard is not None:
            cond = cond & guard
        out = F.when(cond, _col(column)) if out is None else out.when(cond, _col(column))
    return out


def decode_by_selector(selector: Column | str, branches: Sequence[tuple[Iterable[int], Column | str, Column | None]], mapping: Mapping[int, str]) -> Column:
    """``pick_by_selector``, then decoded with ``mapping``; an unlisted code gives NULL."""
    return level(pick_by_selector(selector, branches), mapping)


def weighted_score(terms: Sequence[Column | str], weights: Sequence[int], sentinels: Mapping[int, int] | None = None) -> Column:
    """sum(weight * term); NULL if any term is NULL or a guarded term holds its sentinel.

    ``sentinels`` maps a term position to a value that voids the score (an unguarded term
    is added as it is).
    """
    cols = [_col(t) for t in terms]
    guard = F.lit(True)
    for col in cols:
        guard = guard & col.isNotNull()
    for pos, value in (sentinels or {}).items():
        guard = guard & (cols[pos] != F.lit(value))
    total = None
    for w, col in zip(weights, cols):
        part = col * F.lit(w)
        total = part if total is None else total + part
    return F.when(guard, total)


def tristate_label(*flags: Column | str, yes: str = "Yes", no: str = "No", unknown: str = "Unknown") -> Column:
    """'Yes' if any flag is 1, else 'No' if any is 0, else 'Unknown'; never NULL."""
    cols = [_col(f) for f in flags]
    any_one = F.lit(False)
    any_zero = F.lit(False)
    for col in cols:
        any_one = any_one | F.coalesce(col == 1, F.lit(False))
        any_zero = any_zero | F.coalesce(col == 0, F.lit(False))
    return F.when(any_one, F.lit(yes)).when(any_zero, F.lit(no)).otherwise(F.lit(unknown))


def prefer_new(new: Column | str, old: Column | str) -> Column:
    """The new value unless it is NULL: a missing value never erases a known one."""
    return F.coalesce(_col(new), _col(old))


def text_to_int(c: Column | str, strict: bool = True) -> Column:
    """Decimal integer text to int; NULL and '' give NULL; other text fails (strict) or is NULL."""
    c = _col(c)
    ok = c.rlike(r"^[+-]?[0-9]+\z")
    if strict:
        return (
            F.when(c.isNull() | (c == F.lit("")), F.lit(None).cast("int"))
            .when(ok, c.cast("int"))
            .otherwise(F.raise_error(F.concat(F.lit("not an integer: "), c)).cast("int"))
        )
    return F.when(ok, c.cast("int"))


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL; everything else, white space included, is unchanged."""
    return F.nullif(_col(c), F.lit(""))


def truncate_code(c: Column | str) -> Column:
    """A number truncated toward zero to an integer (0.5 -> 0, -1.5 -> -1)."""
    return _col(c).cast("double").cast("int")


def audit_stamp(at) -> Column:
    """One fixed timestamp for every row a run archives."""
    return F.lit(at).cast("timestamp_ntz")


def any_distinct(pairs: Iterable[tuple[Column | str, Column | str]]) -> Column:
    """True when any pair differs, NULL equal to NULL (``IS DISTINCT FROM``)."""
    out = F.lit(False)
    for a, b in pairs:
        out = out | ~_col(a).eqNullSafe(_col(b))
    return out


def in_codes(c: Column | str, codes: Iterable[int]) -> Column:
    """Membership of a literal set; NULL is not a member."""
    return F.coalesce(_col(c).isin(*list(codes)), F.lit(False))


def _two_digit_year(yy: Column, pivot: int = 70) -> Column:
    """Two-digit year: ``pivot``..99 -> 19yy, 00..pivot-1 -> 20yy."""
    y = yy.cast("int")
    return F.when(y >= F.lit(pivot), y + F.lit(1900)).otherwise(y + F.lit(2000))


def parse_date(c: Column | str, strict: bool = True) -> Column:
    """Date from 'yyyy-MM-dd', 'M/d/yyyy', 'M/d/yy' or 'yyyy-MM-dd HH:mm:ss' text.

    NULL and sentinel text give NULL.  Two-digit years 70-99 mean 19yy and 00-69 20yy.
    Leading or trailing spaces are not accepted.  Any other text fails the job in strict
    mode and gives NULL in lenient mode.
    """
    c = _col(c)
    iso = F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(c, "yyyy-MM-dd"))
    stamp = F.when(
        c.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"),
        F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss"))),
    )
    long_year = F.when(c.rlike(r"^\d{1,2}/\d{1,2}/\d{4}\z"), F.try_to_date(c, "M/d/yyyy"))
    short = r"^(\d{1,2})/(\d{1,2})/(\d{2})\z"
    short_year = F.when(
        c.rlike(short),
        F.try_to_date(
            F.concat_ws(
                "/",
                F.regexp_extract(c, short, 1),
                F.regexp_extract(c, short, 2),
                _two_digit_year(F.regexp_extract(c, short, 3)).cast("string"),
            ),
            "M/d/yyyy",
        ),
    )
    parsed = F.coalesce(iso, stamp, long_year, short_year)
    missing = c.isNull() | c.isin(*SENTINEL_TEXT)
    if strict:
        return F.when(missing, F.lit(None).cast("date")).when(
            parsed.isNull(), F.raise_error(F.concat(F.lit("unparseable date: "), c)).cast("date")
        ).otherwise(parsed)
    return F.when(~missing, parsed)


def value_text(c: Column | str, data_type: str) -> Column:
    """A value as report text: integers in decimal, doubles shortest with '.0' when whole,
    dates yyyy-MM-dd, arrays as {a,b}; NULL stays NULL."""
    c = _col(c)
    if data_type.startswith("array"):
        return F.when(c.isNotNull(), F.concat(F.lit("{"), F.array_join(c, ",", ""), F.lit("}")))
    if data_type == "date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")
