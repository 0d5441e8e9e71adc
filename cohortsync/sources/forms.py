"""Reading form exports and removing their sentinel values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortsync.functions.scalar import SENTINEL_CODE, SENTINEL_TEXT, is_sentinel, sentinel_null
from cohortsync.sources.csv_records import read_csv_in_parts
from cohortsync.sources.schemas import FORM_SCHEMAS, FORM_TABLES, SHARED_FORMS, SHARED_SCHEMA, SHARED_TABLE, type_name

NUMERIC_TYPES = {"int", "bigint", "smallint", "tinyint", "double", "float"}


CATALOG_PREFIX = "catalog:"
CSV_PREFIX = "csv:"


def require_columns(df: DataFrame, schema: T.StructType, source: str) -> None:
    """Fail, naming them, when declared columns are missing."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{source} lacks the columns {', '.join(missing)}")


def table_path(data_dir: str, table: str) -> str:
    """Location of a table stored as ``<data_dir>/<table>.parquet``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str, schema: T.StructType | None = None) -> DataFrame:
    """A table by name, optionally checked against a declared schema.

    ``data_dir`` is a folder holding ``<table>.parquet``, or ``catalog:<database>`` for
    tables of the session catalog (``catalog:`` alone names the current database and
    temporary views).  A declared schema is applied by the Parquet scan after a check
    that the table has all its columns, and a catalog table must have exactly its columns
    and types.
    """
    if data_dir.startswith(CATALOG_PREFIX):
        database = data_dir[len(CATALOG_PREFIX):]
        df = spark.table(f"{database}.{table}" if database else table)
        if schema is not None:
            if [(f.name, f.dataType) for f in df.schema.fields] != [(f.name, f.dataType) for f in schema.fields]:
                raise ValueError(f"table {table} does not have the declared schema")
        return df
    path = table_path(data_dir, table)
    if schema is None:
        return spark.read.parquet(path)
    require_columns(spark.read.parquet(path), schema, f"table {table}")
    return spark.read.schema(schema).parquet(path)


def read_form(spark: SparkSession, data_dir: str, form: str, table: str | None = None) -> DataFrame:
    """A raw form export read with its declared schema, not an inferred one.

    ``csv:<folder>`` as ``data_dir`` reads the headed file ``<folder>/<table>.csv``. As tables,
    the small forms are the rows of one shared table that name them.
    """
    if data_dir.startswith(CSV_PREFIX):
        folder = data_dir[len(CSV_PREFIX):].rstrip("/")
        return read_form_csv(spark, f"{folder}/{table or FORM_TABLES[form]}.csv", form, multi_line=True)
    if table is None and form in SHARED_FORMS:
        rows = read_table(spark, data_dir, SHARED_TABLE, SHARED_SCHEMA).where(F.col("FORM") == SHARED_FORMS[form])
        return rows.select(*FORM_SCHEMAS[form].fieldNames())
    return read_table(spark, data_dir, table or FORM_TABLES[form], FORM_SCHEMAS[form])


def read_form_csv(spark: SparkSession, path: str, form: str, multi_line: bool = False) -> DataFrame:
    """A form export given as a headed CSV: read as text, sentinels to NULL, then cast.

    Reading text first means a sentinel such as 'NA' in an integer column becomes NULL
    instead of failing the cast; any other non-numeric text fails the job (ANSI cast).
    Columns are found by their header names: their order is free, others are ignored, and
    a missing one fails the job.  ``multi_line`` allows line breaks in quoted fields.
    """
    schema = FORM_SCHEMAS[form]
    options = {"escape": '"', "mode": "FAILFAST"}
    raw = read_csv_in_parts(spark, path, options) if multi_line else spark.read.options(**options).option("header", True).csv(path)
    require_columns(raw, schema, f"export {path}")
    return raw.select(
        *[sentinel_null(F.col(f.name), "string").cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sentinel_sql(name: str, data_type: str) -> str:
    """SQL for one column with its sentinels turned into NULL."""
    col = _quoted(name)
    if data_type == "string":
        tokens = ", ".join("'" + t.replace("\\", "\\\\").replace("'", "\\'") + "'" for t in SENTINEL_TEXT)
        return f"CASE WHEN {col} IN ({tokens}) THEN NULL ELSE {col} END AS {col}"
    if data_type in NUMERIC_TYPES:
        return f"CASE WHEN {col} = {SENTINEL_CODE} THEN NULL ELSE {col} END AS {col}"
    return col


def clean_sentinels(df: DataFrame) -> DataFrame:
    """Every sentinel value becomes NULL: integer -4 and the sentinel texts, per column type.

    One projection over all columns; other values are unchanged (no trimming, no case
    change, and codes outside the code maps stay).  The projection is handed to Spark as
    one expression list, so building it costs one call however wide the export is.
    """
    return df.selectExpr(*[_sentinel_sql(f.name, type_name(f.dataType)) for f in df.schema.fields])


def read_clean_form(spark: SparkSession, data_dir: str, form: str) -> DataFrame:
    """A form export with its declared schema and sentinels removed."""
    return clean_sentinels(read_form(spark, data_dir, form))


def sentinel_counts(df: DataFrame) -> DataFrame:
    """Per column: how many values are sentinels and how many are already NULL.

    One aggregation pass (partial counts per task, then a tiny merge) and an unpivot into a
    row per column.  It reports and never fails.
    """
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        aggs.append(F.count_if(is_sentinel(F.col(f.name), type_name(f.dataType))).alias(f"s{i}"))
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n{i}"))
    counted = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"s{i}").cast("bigint").alias("n_sentinel"),
                F.col(f"n{i}").cast("bigint").alias("n_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counted.select(F.inline(rows))
