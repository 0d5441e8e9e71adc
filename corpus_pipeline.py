"""From raw documents to token files: filter, deduplicate, decontaminate, mix, encode.

``run(spark, data_dir)`` applies the stages in order to ``<data_dir>/documents.parquet``. Each
stage's result is written to the cluster's shared folder and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsync.llm import decontamination, mixing, near_duplicates, quality_classifier, token_files
from cohortsync.llm.queries import tokenizer_json
from cohortsync.llm.tables import read, stored
from cohortsync.workspace import run_folder

#: Languages keep this power of their share, so that small ones gain and none shrinks.
MIXING_POWER = 0.7
ROW = "row_key"


def with_row_key(docs: DataFrame) -> DataFrame:
    """The documents named by id and text, so that rows that repeat an id are judged each."""
    return docs.withColumn(ROW, F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text")))


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose key is not in ``dropped``, as documents again."""
    return rows.join(dropped.select(ROW), ROW, "left_anti").drop(ROW)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, accepts."""
    labels = read(spark, data_dir, "labels").where("quality is not null and doc_id is not null")
    chosen = docs.where(quality_classifier.in_sample("doc_id", labels.count()))
    model = quality_classifier.fit_quality(quality_classifier.text_statistics(chosen), labels)
    return quality_classifier.keep_good_texts(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id; one of equal rows."""
    rows = with_row_key(docs)
    groups = stored(near_duplicates.near_duplicate_groups(rows, id_col=ROW), "groups")
    repeated = groups.where("kept").groupBy(ROW).count().where("count > 1")
    single = rows.join(repeated, ROW, "left_semi").dropDuplicates([ROW]).drop(ROW)
    return without(rows, groups.where("not kept").select(ROW).unionByName(repeated.select(ROW))).unionByName(single)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not consist of benchmark passages to a twentieth or more."""
    rows = with_row_key(docs)
    index = stored(decontamination.build_index(rows, id_col=ROW), "word_index")
    found = decontamination.find_contamination(index, read(spark, data_dir, "benchmark"), rows.schema[ROW].dataType, id_col=ROW)
    return without(rows, found.where("contaminated"))


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, those of smaller languages repeated towards tempered shares."""
    classifier = mixing.fit_domains(docs, "lang")
    members = stored(mixing.domain_chances(docs, classifier).select("n_tokens", "chances"), "domain_chances")
    targets = mixing.tempered_targets(mixing.domain_tokens(members, len(classifier.domains)), MIXING_POWER)
    rates = mixing.fit_rates(members, targets, least=1.0)
    return mixing.repeat_documents(mixing.domain_chances(docs, classifier), rates)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of the mixed corpus, read back: place, length and checksum per document."""
    path = run_folder(spark, "token_files")
    token_files.write_token_files(docs, path, tokenizer_json())
    return token_files.read_token_files(spark, path)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing", mix_domains),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of the last stage over all documents."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
