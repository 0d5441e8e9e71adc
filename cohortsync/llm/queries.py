"""The corpus operators applied to whole tables: each job is a function of (spark, data_dir).

``data_dir`` holds ``<table>.parquet`` for ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsync.llm import (
    decontamination,
    language_id,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    repeated_passages,
    token_files,
    toxicity,
    warc,
)
from cohortsync.llm.tables import read, stored
from cohortsync.workspace import run_folder


#: Words in whole units that a repeated passage of 50 words has, its cut ends aside.
PASSAGE_WORDS = 20


def fold(id_col: str, folds: int) -> F.Column:
    """Which of ``folds`` parts a row belongs to, by the checksum of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from a model that never saw the held-out quarter."""
    docs = read(spark, data_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = language_id.fit_languages(docs.where(~held_out))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a model that never saw the held-out fifth."""
    statistics = stored(quality_classifier.text_statistics(read(spark, data_dir, "documents")), "text_statistics")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    model = quality_classifier.fit_quality(statistics, read(spark, data_dir, "labels").where(~held_out))
    scored = quality_classifier.score_quality(statistics, model)
    predicted = (F.col("score") >= quality_classifier.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from examples that are not of the held-out fifth."""
    docs = read(spark, data_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    model = toxicity.fit_toxicity(docs, read(spark, data_dir, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document, searched in a stored positional index."""
    docs = read(spark, data_dir, "documents")
    index = stored(decontamination.build_index(docs), "word_index")
    found = decontamination.find_contamination(index, read(spark, data_dir, "benchmark"), docs.schema["doc_id"].dataType)
    return found.drop("items")


def check_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts and verdict of every document."""
    return quality_rules.check_quality(read(spark, data_dir, "documents"))


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, similarity 0.85 or more."""
    return near_duplicates.near_duplicate_groups(read(spark, data_dir, "documents"), shingle=3, min_percent=85)


def mix_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate per document at which all languages get the same share of the corpus' tokens."""
    docs = read(spark, data_dir, "documents")
    classifier = mixing.fit_domains(docs, "lang")
    members = mixing.domain_chances(docs.select("doc_id", "text"), classifier).select("row.doc_id", "n_tokens", "chances")
    members = stored(members, "domain_chances")
    tokens = mixing.domain_tokens(members, len(classifier.domains))
    rates = mixing.fit_rates(members, [sum(tokens) / len(tokens)] * len(tokens) if tokens else [])
    domains = F.array(*map(F.lit, classifier.domains)).cast("array<string>")
    return members.select("doc_id", "n_tokens", F.map_from_arrays(domains, "chances").alias("chances"), rates.of(F.col("chances")).alias("rate"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of about 50 words or more that an earlier one holds."""
    return repeated_passages.remove_repeats(read(spark, data_dir, "documents"), unit="passage", min_words=PASSAGE_WORDS)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back: size, digest and what it revisits."""
    pages, path = read(spark, data_dir, "pages"), run_folder(spark, "archives")
    warc.write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    found = warc.read_archives(spark, path)
    return found.select(F.col("page").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"), "url")


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer ``word_bpe_49k.json`` of a folder, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def write_corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to token files and read back: place, length and checksum."""
    path = run_folder(spark, "token_files")
    token_files.write_token_files(read(spark, data_dir, "documents"), path, tokenizer_json())
    return token_files.read_token_files(spark, path)
