"""CSV files with quoted line breaks, read in parts.

Spark's own reader gives such a file to one task, since a line break may stand inside a field.
Here the lines are read in parts first.  A line with an odd number of quotes opens or closes a
field that goes on over several lines, so the number of such lines before a line says whether it
begins inside a field, and in which record.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortsync.sources.files import write_parquet
from cohortsync.workspace import run_folder

LINES = "value string, file string, part bigint, line bigint, odd_before bigint, odd_after bigint"


def count_odd_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number a task's lines, and count those with an odd number of quotes before and after each."""
    lines = odd = 0
    for batch in batches:
        quotes = pc.count_substring(batch.column("value"), '"').to_numpy(zero_copy_only=False)
        after = odd + np.cumsum(quotes % 2, dtype=np.int64)
        numbers = np.arange(lines, lines + len(quotes), dtype=np.int64)
        added = [pa.array(x) for x in (numbers, after - quotes % 2, after)]
        yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "line", "odd_before", "odd_after"])
        if len(quotes):
            lines, odd = lines + len(quotes), int(after[-1])


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(text) of every record but the headers in the CSV file or files at ``path``.

    Lines end in LF or CRLF, as the first of their file does; line breaks in fields become LF.
    The lines are stored once, since the parts of a file must be the same for counting and for
    joining.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part")
    )
    stored = spark.read.schema(LINES).parquet(write_parquet(lines.mapInArrow(count_odd_lines, LINES), f"{run_folder(spark, 'csv_records')}/lines"))
    parts = stored.groupBy("file", "part").agg(
        F.min("line").alias("first_line"),
        F.min("odd_before").alias("odd_first"),
        F.max("odd_after").alias("odd_last"),
        F.min_by(F.endswith("value", F.lit("\r")), "line").alias("crlf"),
    )
    in_file = Window.partitionBy("file").orderBy("part")
    earlier = F.coalesce(F.sum(F.col("odd_last") - F.col("odd_first")).over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(
        "file", "part", F.when(F.col("part") == 0, F.col("first_line")).alias("header_line"),
        (earlier - F.col("odd_first")).alias("shift"), F.first("crlf").over(in_file).alias("crlf"),
    )
    value = F.when(F.col("crlf") & F.endswith("value", F.lit("\r")), F.expr("left(value, length(value) - 1)")).otherwise(F.col("value"))
    placed = stored.join(F.broadcast(parts), ["file", "part"]).select(
        "file", "part", "line", value.alias("value"),
        F.col("line").eqNullSafe(F.col("header_line")).alias("header"),
        (F.col("odd_before") + F.col("shift")).alias("before"),
        (F.col("odd_after") + F.col("shift")).alias("after"),
    )
    whole = (F.col("before") % 2 == 0) & (F.col("after") % 2 == 0)
    pieces = placed.where(~whole).groupBy("file", F.expr("(after + 1) div 2").alias("record")).agg(
        F.array_sort(F.collect_list(F.struct("part", "line", "value"))).alias("lines"),
        F.bool_or("header").alias("header"),
    )
    # The text is NULL unless it is a record: filters on parsed fields may run before others.
    records = placed.select(F.when(whole & ~F.col("header"), F.col("value")).alias("text")).unionByName(
        pieces.select(F.when(~F.col("header"), F.array_join(F.col("lines.value"), "\n")).alias("text"))
    )
    return records.select(F.when(F.col("text") != "", F.col("text")).alias("text")).where(F.col("text").isNotNull())


def read_csv_in_parts(spark: SparkSession, path: str, options: dict[str, str]) -> DataFrame:
    """A headed CSV as text columns, like Spark's reader with ``multiLine``, by any number of tasks."""
    names = spark.read.options(**options).option("header", True).option("multiLine", True).csv(path).columns
    fields = ", ".join(f"_c{i} string" for i in range(len(names)))
    record = F.from_csv("text", fields, {**options, "multiLine": "true"})
    # Unlike a projection, inline keeps later filters from parsing each record again.
    return csv_records(spark, path).select(F.inline(F.array(record))).toDF(*names)
