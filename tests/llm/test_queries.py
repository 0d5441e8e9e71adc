"""The corpus jobs and the pipeline on odd and empty tables; texts are made up for the tests."""

import zlib

import pytest

import corpus_pipeline
from cohortsync.llm import queries

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
JOBS = {
    queries.predict_languages: ["doc_id", "held_out", "lang_pred", "score"],
    queries.score_document_quality: ["doc_id", "held_out", "score", "predicted"],
    queries.score_document_toxicity: ["doc_id", "held_out", "score", "predicted"],
    queries.find_benchmark_passages: ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"],
    queries.check_document_quality: ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
    queries.link_near_duplicates: ["doc_id", "n_shingles", "component_id", "kept"],
    queries.mix_languages: ["doc_id", "rate"],
    queries.remove_repeated_passages: ["doc_id", "text", "n_removed"],
    queries.write_corpus_tokens: ["doc_id", "start", "n_tokens", "ids_crc32"],
    queries.archive_pages: ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
    corpus_pipeline.run: ["doc_id", "start", "n_tokens", "ids_crc32"],
}


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda x: x.__name__)
def test_empty_tables_give_no_rows(spark, empty, job):
    found = job(spark, empty)
    assert set(JOBS[job]) <= set(found.columns) and found.count() == 0


@pytest.mark.parametrize("job", JOBS, ids=lambda x: x.__name__)
def test_odd_tables_give_every_row(spark, odd, job):
    found = job(spark, odd).collect()
    table, key = ("pages", "page_id") if job is queries.archive_pages else ("documents", "doc_id")
    ids = [r[0] for r in spark.read.parquet(f"{odd}/{table}.parquet").select(key).collect()]
    if job is corpus_pipeline.run:
        assert {r[key] for r in found} < set(ids)
    else:
        assert sorted(r[key] for r in found) == sorted(ids)
    for r in found if "held_out" in JOBS[job] else ():
        folds, chosen = (4, 2) if job is queries.predict_languages else (5, 0)
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == chosen)


def test_pipeline_keeps_every_text_of_a_repeated_id(spark, empty, tmp_path):
    texts = [" ".join(f"w{i * 1000 + k}" for k in range(80)) for i in range(4)]
    rows = [(1, texts[0]), (2, texts[0]), (2, texts[1]), (3, texts[2]), (3, texts[2]), (4, texts[3]), (4, None)]
    docs = spark.createDataFrame([(*x, None, None, None) for x in rows], TABLES["documents"])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, empty)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == sorted([(1, texts[0]), (2, texts[1]), (3, texts[2]), (4, texts[3]), (4, "")])
    assert corpus_pipeline.drop_contaminated(spark, docs, empty).count() == len(rows)
    assert corpus_pipeline.mix_domains(spark, docs, empty).count() == len(rows)
