"""CSV in and out, the visit backfill and the second mapping table."""

import glob

import pytest
from pyspark.sql import functions as F

from cohortsync.plans import backfill
from cohortsync.plans.reference_sql import reference_sql
from cohortsync.sources.csv_records import csv_records, read_csv_in_parts
from cohortsync.workspace import shared_root
from tests.oracle import assert_matches, rows_of


def test_backfill_matches_reference_sql_and_repeats_nothing(spark, sf001, tmp_path):
    once = backfill.backfill_visits(spark, sf001)
    assert_matches(once, sf001, reference_sql("backfill_visits"))
    assert rows_of(once) != rows_of(spark.read.parquet(f"{sf001}/tbl_visits.parquet"))
    again = backfill.patch_visit_table(once, backfill.every_visit(backfill.read_forms(spark, sf001, backfill.FORMS, exports=backfill.FORMS)), spark.read.parquet(f"{sf001}/tbl_subject.parquet"))
    assert rows_of(again) == rows_of(once)


def test_csv_with_line_breaks_is_read_in_parts(spark, tmp_path):
    """Made-up fields with line breaks, quotes and commas, over files cut at any byte."""
    values = ["", "a", 'say ""x""', "l1\nl2", "\n\n", '""', "x,y", " s ", "long " * 30 + "\n" + "more " * 40, '"",\n""']
    options = {"escape": '"', "mode": "FAILFAST"}
    for end, folder in (("\n", tmp_path / "lf"), ("\r\n", tmp_path / "crlf")):
        folder.mkdir()
        for k in range(2):
            rows = [f'"{values[(i + k) % 10]}",{i},"{values[i * 7 // 10 % 10]}"' for i in range(200)]
            (folder / f"{k}.csv").write_bytes(end.join(["text,ID,more", *rows, ""]).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        for folder in ("lf", "crlf"):
            path = f"{tmp_path}/{folder}"
            whole = spark.read.options(**options).option("header", True).option("multiLine", True).csv(path)
            lines = csv_records(spark, path)
            assert lines.count() == 400
            parts = spark.read.parquet(*glob.glob(f"{shared_root(spark).removeprefix('file:')}/cohortsync/csv_records/*/lines"))
            assert parts.where(F.col("file").contains(path)).select("file", "part").distinct().count() > 20
            wanted = "ID IS NOT NULL AND length(more) > 1"
            assert rows_of(read_csv_in_parts(spark, path, options).where(wanted)) == rows_of(whole.where(wanted))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
