"""CSV exchange files and typed table writes.

Writers run in parallel, one part file per task, through Spark's file commit protocol:
output becomes visible only when the whole job succeeds, so a failed job leaves nothing
behind at the target.  A CSV "file" is a folder of headed part files that Spark's reader
treats as one dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortsync.functions.scalar import blank_to_null
from cohortsync.sources.schemas import DEFAULT_TEXT_LIMIT, STAGING_SCHEMA, TEXT_LIMITS

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
}


def array_text(c: F.Column) -> F.Column:
    """An array as '{a,b}'; elements that would not read back as they are stand in quotes."""

    def element(e: F.Column) -> F.Column:
        special = e.rlike(r'[,{}"\\\s]') | (e == F.lit("")) | (F.lower(e) == F.lit("null"))
        quoted = F.concat(F.lit('"'), F.regexp_replace(e, r'(["\\])', r"\\$1"), F.lit('"'))
        return F.when(e.isNull(), F.lit("NULL")).when(special, quoted).otherwise(e)

    texts = F.transform(c.cast("array<string>"), element)
    return F.when(c.isNotNull(), F.concat(F.lit("{"), F.array_join(texts, ","), F.lit("}")))


def array_elements(c: F.Column) -> F.Column:
    """The elements of '{a,b}' text as strings, quotes and backslashes resolved."""

    def element(e: F.Column) -> F.Column:
        inside = F.regexp_replace(F.substring(e, F.lit(2), F.length(e) - 2), r"(?s)\\(.)", "$1")
        return F.when(e.startswith('"'), inside).when(F.lower(e) != F.lit("null"), e)

    inner = F.regexp_replace(c, r"^\{|\}\z", "")
    return F.transform(F.regexp_extract_all(inner, F.lit(r'(?s)"(?:[^"\\]|\\.)*+"|[^,"]++'), F.lit(0)), element)


def csv_ready(df: DataFrame) -> DataFrame:
    """Arrays become '{a,b}' text, the form a typed load reads back; other columns stay."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            cols.append(array_text(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> str:
    """Write a headed CSV: quoted where needed (quotes doubled), NULL empty, ISO dates.

    Empty strings are written quoted ("") so that they stay distinguishable from NULL.
    """
    csv_ready(df).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def text_limit(name: str) -> int | None:
    return TEXT_LIMITS.get(name, DEFAULT_TEXT_LIMIT)


def too_long(col_name: str, data_type: T.DataType) -> F.Column | None:
    """Boolean Column: a text value (or any array element) over the column's limit."""
    limit = text_limit(col_name)
    if limit is None:
        return None
    c = F.col(col_name)
    if isinstance(data_type, T.StringType):
        return F.coalesce(F.length(c) > F.lit(limit), F.lit(False))
    if isinstance(data_type, T.ArrayType) and isinstance(data_type.elementType, T.StringType):
        return F.coalesce(F.exists(c, lambda e: F.length(e) > F.lit(limit)), F.lit(False))
    return None


def typed_staging_rows(df: DataFrame, schema: T.StructType = STAGING_SCHEMA) -> DataFrame:
    """Staging rows by position, typed, '' as NULL, failing on any over-long text value.

    Columns are taken by position (names in the file do not matter); each string that is
    exactly '' becomes NULL; array elements, dates and numbers are unchanged.  A value over
    its length limit raises inside the projection, so a write of this frame fails as a
    whole and commits nothing.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"staging file has {len(df.columns)} columns, the layout {len(schema.fields)}")
    positional = df.toDF(*[f.name for f in schema.fields])
    flagged = []
    for f in schema.fields:
        check = too_long(f.name, f.dataType)
        if check is not None:
            flagged.append(F.when(check, F.lit(f.name)))
    bad = F.coalesce(*flagged) if flagged else None
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if isinstance(f.dataType, T.StringType):
            c = blank_to_null(c)
        cols.append(c.alias(f.name))
    if bad is not None:
        guard = F.when(bad.isNotNull(), F.raise_error(F.concat(F.lit("value too long for column "), bad)))
        positional = positional.where(guard.isNull())
    return positional.select(*cols)


def read_staging_csv(spark: SparkSession, path: str, schema: T.StructType = STAGING_SCHEMA) -> DataFrame:
    """A staging CSV read by position into typed columns; '{a,b}' text becomes an array.

    Every field is read as text and cast with ANSI casts, so one malformed value fails the
    job; an empty field and a quoted empty string both load as NULL.
    """
    text = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(schema.fields))])
    raw = (
        spark.read.options(**{k: v for k, v in CSV_OPTIONS.items() if k not in ("emptyValue", "nullValue")})
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .schema(text)
        .csv(path)
    )
    cols = []
    for i, f in enumerate(schema.fields):
        c = blank_to_null(F.col(f"_c{i}"))
        if isinstance(f.dataType, T.ArrayType):
            c = array_elements(c).cast(f.dataType)
        else:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def overlong_counts(df: DataFrame, schema: T.StructType = STAGING_SCHEMA) -> dict[str, F.Column]:
    """Per layout column present in ``df``: a count of values over the limit (0 when none apply)."""
    out = {}
    present = {f.name: f.dataType for f in df.schema.fields}
    for f in schema.fields:
        if f.name not in present:
            continue
        check = too_long(f.name, present[f.name])
        out[f.name] = F.count_if(check) if check is not None else F.lit(0)
    return out


def empty_table(spark: SparkSession, path: str, schema: T.StructType) -> str:
    """Write an empty table of ``schema`` (columns and types kept) at a new ``path``."""
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    return path


def write_all(writes: list[tuple[DataFrame, str, dict]], max_parallel: int = 8) -> list[str]:
    """Run independent writes as concurrent Spark jobs; the first failure is raised.

    Each entry is (frame, path, keyword arguments of ``write_parquet``).  The jobs share
    the cluster instead of queueing one after another; each still commits on its own.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(writes)))) as pool:
        futures = [pool.submit(write_parquet, df, path, **kwargs) for df, path, kwargs in writes]
        return [f.result() for f in futures]
