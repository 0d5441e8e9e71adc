"""Missing, renamed and reordered exports, markers left by stopped writers, and folders as tables."""

import os
import shutil

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cohortsync.functions.scalar import text_to_int
from cohortsync.operators.relational import append_rows
from cohortsync.plans import merging
from cohortsync.plans.study import read_forms
from cohortsync.sources.files import read_staging_csv, write_csv
from cohortsync.sources.forms import read_form
from cohortsync.sources.schemas import FORM_SCHEMAS, FORM_TABLES
from cohortsync.streaming.incremental import maintain_latest_demographics


def test_named_export_must_exist_and_others_have_no_rows(spark, tmp_path):
    assert read_forms(spark, str(tmp_path), ["b4"])["b4"].count() == 0
    with pytest.raises(AnalysisException):
        read_forms(spark, str(tmp_path), ["a3"])


def test_renamed_column_is_named_in_the_error(spark, sf0001, tmp_path):
    table = f"{FORM_TABLES['a3']}.parquet"
    spark.read.parquet(os.path.join(sf0001, table)).withColumnRenamed("FHS01ETPR", "OTHER").write.parquet(str(tmp_path / table))
    with pytest.raises(ValueError, match="FHS01ETPR"):
        read_form(spark, str(tmp_path), "a3")


def test_csv_exports_are_read_by_column_name(spark, sf0001, tmp_path):
    names = [f.name for f in FORM_SCHEMAS["a3"].fields]
    form = read_form(spark, sf0001, "a3").where("FHSREL <> -4")
    form.select(F.lit("x").alias("EXTRA"), *reversed(names)).coalesce(1).write.option("header", True).csv(str(tmp_path / f"{FORM_TABLES['a3']}.csv"))
    again = read_form(spark, f"csv:{tmp_path}", "a3")
    assert again.columns == names
    assert sorted(map(tuple, again.select("ID", "RID", "FHSREL").collect())) == sorted(map(tuple, form.select("ID", "RID", "FHSREL").collect()))


def test_marker_folder_without_a_record_is_not_a_commit(spark, tmp_path):
    (tmp_path / merging.COMMIT_MARKER).mkdir()
    assert merging.committed_folder(spark, str(tmp_path)) is None
    merging._write_json(spark, {"migration_id": 1, "attempt": "a"}, f"{tmp_path}/{merging.COMMIT_MARKER}")
    assert merging.committed_folder(spark, str(tmp_path)) == f"{tmp_path}/a"


def test_integer_text_with_a_line_break_is_rejected(spark):
    with pytest.raises(Exception, match="12"):
        spark.createDataFrame([("12\n",)], "v string").select(text_to_int(F.col("v"))).collect()


def test_append_rejects_unknown_columns(spark):
    with pytest.raises(ValueError, match="b"):
        append_rows(spark.range(1), spark.range(1).withColumn("b", F.lit(1)))


def test_stream_reads_files_and_folders_alike(spark, sf0001, tmp_path):
    table = f"{FORM_TABLES['a1']}.parquet"
    (tmp_path / "file").mkdir()
    shutil.copy(os.path.join(sf0001, table), tmp_path / "file" / table)
    spark.read.parquet(os.path.join(sf0001, table)).repartition(3).write.parquet(str(tmp_path / "folder" / table))
    found = [maintain_latest_demographics(spark, str(tmp_path / k), str(tmp_path / f"state-{k}")) for k in ("file", "folder")]
    assert found[0].count() and sorted(r.ID for r in found[0].select("ID").collect()) == sorted(r.ID for r in found[1].select("ID").collect())


def test_array_elements_survive_a_csv_file(spark, tmp_path):
    # Made-up values with the characters that delimit arrays and fields.
    arrays = [["a,b", "c"], ['say "x"', "back\\slash", "{d}"], ["", "NULL", None, " e "], ["two\nlines"], ["plain"], [], None]
    rows = spark.createDataFrame(list(enumerate(arrays)), "id int, races array<string>")
    path = write_csv(rows, f"{tmp_path}/arrays")
    assert [r.races for r in read_staging_csv(spark, path, rows.schema).orderBy("id").collect()] == arrays
