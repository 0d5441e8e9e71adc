"""Reading input tables and storing intermediate ones in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortsync.workspace import run_folder

#: Rows handed to a Python worker at once. Spark's default of 10,000 suits short rows; whole
#: texts of that number take hundreds of MB in the worker and again in the executor.
BATCH_ROWS = 1000


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table of ``data_dir``; the session's Arrow batches are limited to suit long texts."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, BATCH_ROWS)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """The rows written to a new folder of the shared storage and read back.

    This cuts the lineage, so a lost executor costs a re-read and not a recomputation.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
