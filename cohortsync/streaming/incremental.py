"""Incremental versions of the per-participant reductions, on Structured Streaming.

Exports arrive as Parquet files in a landing folder.  Each job is a streaming
aggregation keyed by participant whose state lives in the checkpoint, so a stop and
restart resumes from saved progress and no input file is counted twice.  Both reductions
are order-insensitive and ignore repeated rows (a logical OR, a maximum), so rows may
arrive late, repeated or in any batch split.

Results are kept as an upsert log: in update mode every micro-batch emits the current
value of each participant it touched, and ``foreachBatch`` writes those rows to the
batch's own folder.  A batch replayed after a failure appends the same rows again (its
output is fixed by its offsets and the saved state), and the current table, each
participant's row from the highest batch, is the same either way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsync.functions.scalar import in_codes, visit_ordinal
from cohortsync.operators.relational import top_per_key
from cohortsync.plans.study import FAMILY_HISTORY_CODES, KEY, ROW_ID, VISIT
from cohortsync.sources.forms import clean_sentinels
from cohortsync.sources.schemas import FORM_SCHEMAS, FORM_TABLES
from cohortsync.workspace import run_folder

FLAG_COLUMNS = ["FHS01ETPR", "FHS01ETSEC"]
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large per-participant state off the JVM heap unless a provider is configured."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or spark.conf.get(key).endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def read_export_stream(spark: SparkSession, landing: str, form: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of one form's exports (``<table>*.parquet``, files or folders) landing in a folder."""
    reader = spark.readStream.schema(FORM_SCHEMAS[form])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return clean_sentinels(reader.parquet(f"{landing}/{FORM_TABLES[form]}*.parquet"))


def _log_writer(log_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{log_path}/batch_id={batch_id}")

    return write


def run_to_log(updates: DataFrame, log_path: str, checkpoint: str, query_name: str) -> None:
    """Run an update-mode aggregation over everything available now, into the upsert log."""
    query = (
        updates.writeStream.outputMode("update")
        .queryName(query_name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_log_writer(log_path))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def current_rows(spark: SparkSession, log_path: str, key: str, columns: list[str]) -> DataFrame:
    """The current table: each key's row from the highest batch of the upsert log."""
    log = spark.read.parquet(log_path)
    return top_per_key(log, key, ["batch_id"], columns=columns)


# -- Family-history flags -----------------------------------------------------------------


def flag_updates(rows: DataFrame) -> DataFrame:
    aggs: list[Column] = []
    for c in FLAG_COLUMNS:
        aggs.append(F.max(in_codes(c, FAMILY_HISTORY_CODES).cast("int")).alias(f"__pos_{c}"))
        aggs.append(F.max(F.col(c).isNotNull().cast("int")).alias(f"__nn_{c}"))
    return rows.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(*aggs)


def flags_from_log(spark: SparkSession, log_path: str) -> DataFrame:
    state_cols = [f"__{k}_{c}" for c in FLAG_COLUMNS for k in ("pos", "nn")]
    cur = current_rows(spark, log_path, KEY, state_cols)
    return cur.select(
        KEY,
        *[
            F.when(F.col(f"__pos_{c}") == 1, F.lit(1)).when(F.col(f"__nn_{c}") == 1, F.lit(0)).otherwise(F.lit(9)).alias(c)
            for c in FLAG_COLUMNS
        ],
    )


def maintain_family_history_flags(spark: SparkSession, landing: str, state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the flags up to date with every family-history file landed so far."""
    use_rocksdb_state(spark)
    updates = flag_updates(read_export_stream(spark, landing, "a3", max_files_per_trigger))
    run_to_log(updates, f"{state_dir}/log", f"{state_dir}/checkpoint", "family_history_flags")
    return flags_from_log(spark, f"{state_dir}/log")


# -- Latest demographics row ----------------------------------------------------------------


def latest_updates(rows: DataFrame) -> DataFrame:
    cols = rows.columns
    packed = F.struct(F.col("visit").alias("__visit"), F.col(ROW_ID).alias("__id"), F.struct(*[F.col(c) for c in cols]).alias("__row"))
    return (
        rows.where(F.col(VISIT).isNotNull())
        .withColumn("visit", visit_ordinal(VISIT))
        .groupBy(KEY)
        .agg(F.max(packed).alias("__top"))
        .select(KEY, F.col("__top.__row").alias("__row"))
    )


def maintain_latest_demographics(spark: SparkSession, landing: str, state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring each participant's latest demographics row up to date with the landed files.

    A late row for an earlier visit never replaces a later one: the state keeps the
    maximum of (visit ordinal, row id).
    """
    use_rocksdb_state(spark)
    reader = spark.readStream.schema(FORM_SCHEMAS["a1"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(f"{landing}/{FORM_TABLES['a1']}*.parquet")
    cols = rows.columns
    run_to_log(latest_updates(rows), f"{state_dir}/log", f"{state_dir}/checkpoint", "latest_demographics")
    cur = current_rows(spark, f"{state_dir}/log", KEY, ["__row"])
    return cur.select(*[F.col("__row").getField(c).alias(c) for c in cols], visit_ordinal(F.col("__row").getField(VISIT)).alias("visit"))


# -- Jobs ---------------------------------------------------------------------------------


def stream_family_history_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family-history flags maintained from the exports landed in ``data_dir``.

    The stream runs to the end of the available files, is started again from the same
    checkpoint (a restart: nothing is read twice), and the current flags are returned.
    """
    state = run_folder(spark, "stream_family_history_flags")
    maintain_family_history_flags(spark, data_dir, state)
    return maintain_family_history_flags(spark, data_dir, state)


def stream_latest_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each participant's latest demographics row maintained from the landed exports,
    with a restart from the saved progress before the current rows are returned."""
    state = run_folder(spark, "stream_latest_demographics")
    maintain_latest_demographics(spark, data_dir, state)
    return maintain_latest_demographics(spark, data_dir, state)
