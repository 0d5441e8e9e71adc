"""Row images, exact undo, the change log and successive merges against reference SQL."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from cohortsync.operators import images
from cohortsync.plans import merging, sync, undoing
from cohortsync.plans.reference_sql import reference_sql
from cohortsync.sources.schemas import TABLE_ROW_COLUMNS
from tests.oracle import assert_matches, rows_of


def test_touched_rows_match_reference_sql(spark, sf001):
    got = undoing.archive_touched_rows(spark, sf001, archived_at=dt.datetime(2020, 1, 1))
    assert_matches(got, sf001, reference_sql("archive_touched_rows_at_fixed_time"))


def test_exact_undo_matches_reference_sql(spark, sf001):
    assert_matches(undoing.revert_to_version_exact(spark, sf001), sf001, reference_sql("revert_to_version_exact"))


def test_change_log_matches_reference_sql(spark, sf001):
    assert_matches(undoing.value_change_log(spark, sf001), sf001, reference_sql("value_change_log"))


def test_change_log_of_repeated_missing_and_empty_values(spark):
    """Made-up states: a run that archived a subject twice, NULL values, and subjects without a next state."""
    columns = merging.SUBJECT_COLUMNS
    types = dict(TABLE_ROW_COLUMNS)
    values = ", ".join(f"{c} {types[c]}" for c in columns)

    def row(*ids, **known):
        return (*ids, *[known.get(c) for c in columns])

    history = spark.createDataFrame([
        row(1, 1, naccid="a", mmse=9), row(1, 1, naccid="b", mmse=10), row(1, 1, naccid="b", mmse=10), row(1, 3, naccid=None),
        row(2, 1, naccid=""), row(3, 1, naccid="c"), row(None, 1, naccid="d"), row(None, 2, naccid="e"),
    ], f"subject_id bigint, migration_id int, {values}")
    master = spark.createDataFrame([row(1, naccid="b"), row(2), row(4, naccid="f")], f"id bigint, {values}")
    log = undoing.value_changes(history, master)
    assert {tuple(r) for r in log.where("column_name = 'naccid'").collect()} == {
        (1, 1, "naccid", "b", None), (1, 3, "naccid", None, "b"), (2, 1, "naccid", "", None), (None, 1, "naccid", "d", "e"),
    }
    assert [tuple(r) for r in log.where("column_name = 'mmse'").collect()] == [(1, 1, "mmse", "9", None)]
    # Spark names a column that it adds for a window, to shuffle it beside the others, _w0.
    assert "_w0" not in log._jdf.queryExecution().optimizedPlan().toString()


def test_merge_then_undo_gives_back_every_row(spark, sf001):
    tables, staged = merging.read_tables(spark, sf001), merging.read_staged(spark, sf001)
    before = images.touched_rows(tables, staged, 5, dt.datetime(2020, 1, 1))
    merged = images.table_rows(merging.migrate(tables, staged, merging.read_history(spark, sf001)).tables)
    old = rows_of(images.table_rows(tables))
    assert rows_of(merged) != old
    assert rows_of(images.undo_merges(merged, before, 4)) == old
    assert rows_of(images.undo_merges(merged, before, 5)) == rows_of(merged)


def test_failed_merge_changes_nothing(spark, sf0001, tmp_path):
    root = f"{tmp_path}/merges"
    bad = merging.read_staged(spark, sf0001).withColumn("lst_moca", F.lit("not a number"))
    with pytest.raises(Exception, match="not an integer"):
        sync.merge_next(spark, sf0001, root, bad)
    assert sync.committed_runs(spark, root) == []
    sync.merge_next(spark, sf0001, root, merging.read_staged(spark, sf0001))
    assert [run for run, _ in sync.committed_runs(spark, root)] == [5]


def test_merge_computes_its_batch_once(spark, sf0001, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    staged = merging.read_staged(spark, sf0001)
    sync.merge_next(spark, sf0001, f"{tmp_path}/merges", staged.mapInArrow(counted, staged.schema))
    assert seen.value == staged.count() > 0
