"""Toxicity scores: exact search against brute force, and accuracy on held-out documents."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortsync.llm import toxicity


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_nearest_examples_match_brute_force():
    pick = np.random.default_rng(4)
    table = pick.random((500, 40)) * (pick.random((500, 40)) < 0.1)
    table[300:340] = table[7]
    table = np.divide(table, np.sqrt((table**2).sum(1, keepdims=True)), out=table, where=table.any(1, keepdims=True))
    index = toxicity.BlockMaxIndex([(np.flatnonzero(x), x[x > 0]) for x in table], 40)
    for query in table[:100]:
        if query.any():
            cosines = np.round(table @ query, 9)
            names, scores = index.nearest(np.flatnonzero(query), query[query > 0], 12)
            expected = np.sort(cosines[cosines > 0])[::-1][:12]
            assert np.allclose(scores, expected) and np.allclose(cosines[names], expected)
            assert len(set(names)) == len(names)


def test_held_out_documents(spark, sf01):
    documents, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.fit_toxicity(documents, labels.where("doc_id % 4 <> 0"))
    held = toxicity.score_toxicity(documents.where("doc_id % 4 = 0"), model).join(labels, "doc_id")
    found, toxic = F.col("score") >= 0.5, F.col("toxic") == 1
    both, flagged, all_toxic = held.agg(F.count_if(found & toxic), F.count_if(found), F.count_if(toxic)).first()
    assert both >= 0.9 * flagged and both >= 0.75 * all_toxic
    shown = F.exists("evidence", lambda x: x["toxic"])
    assert held.where(found & ~shown).count() == 0


def test_odd_rows(spark):
    # Made-up texts and labels.
    rows = [(i, f"plain words {i}" + " nastyword" * (i % 3 == 0), "clash", 1.0) for i in range(60)]
    odd = [(100, None, None, None), (101, "", None, None), (102, "nastyword " * 50_000, None, None), (None, "nastyword", None, None), (3, "second text", None, None)]
    docs = spark.createDataFrame([*rows, *odd], "doc_id long, text string, toxic string, score double")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)] + [(1, None), (None, 1), (6, 0)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    found = {(r.doc_id, r.score >= 0.5) for r in toxicity.score_toxicity(docs, model).collect()}
    assert found == {(i, i % 3 == 0) for i in range(60)} | {(100, False), (101, False), (102, True), (None, True), (3, False)}
    unknown = toxicity.fit_toxicity(docs, labels.where("false"))
    assert {r.score for r in toxicity.score_toxicity(docs, unknown).collect()} == {0.0}
    assert toxicity.score_toxicity(docs.where("false"), model).count() == 0
