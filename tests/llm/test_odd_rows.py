"""Every stage of the pipeline and every operator on odd rows: nulls in any column,
repeated rows, empty texts and tables, and extra columns named like the operators' own.

All texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from estate_analytics.llm import bpe, chat, contamination, credentials, host_quality, languages, near_duplicates, repeats, toxicity

CLASHING = (
    "starts", "ends", "score", "lang_pred", "component_id", "token_ids", "part", "key", "doc", "at",
    "spans", "n_words", "kept", "host", "item_id", "toxic", "words", "n", "pos",
)
LONG = " ".join(f"word{k}" for k in range(40))


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [
        (1, LONG, "en", "a"), (1, LONG, "en", "a"), (2, LONG, None, None), (3, None, "en", "a"), (4, "", None, "b"),
        (None, "a text without an id", "en", "a"), (None, None, None, None), (5, "short text", "en", "b"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    return docs.withColumns({name: F.lit("x") for name in CLASHING})


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    items = spark.createDataFrame([(1, None), (2, " ".join(f"item{k}" for k in range(30)))], "item_id bigint, text string")
    items.write.parquet(f"{path}/benchmark.parquet")
    return path


# What each stage keeps of the odd rows, by id.
KEPT = {
    "language ID": [None, 1, 1, 2, 5],
    "n-gram Jaccard join": [None, None, 1, 3, 4, 5],
    "benchmark decontamination": [None, None, 1, 1, 2, 3, 4, 5],
    "secret scans": [None, None, 1, 1, 2, 3, 4, 5],
    "BPE encoding and decoding": [None, None, 1, 1, 2, 3, 4, 5],
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_rows(spark, odd_docs, folder, name, stage):
    kept = stage(spark, odd_docs, folder)
    assert sorted((r["doc_id"] for r in kept.select("doc_id").collect()), key=lambda x: x or 0) == KEPT[name]
    if name != corpus_pipeline.STAGES[-1][0]:
        assert kept.columns == odd_docs.columns
    assert stage(spark, odd_docs.limit(0), folder).count() == 0


def test_operators_take_odd_rows(spark, odd_docs, folder):
    labels = spark.createDataFrame([(1, 0), (5, 1), (None, 1), (2, None)], "doc_id bigint, toxic int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = odd_docs.count()
    assert bpe.encode_documents(odd_docs, path).count() == rows
    assert host_quality.judge_documents(odd_docs).count() == rows
    assert languages.add_languages(odd_docs, F.lit(True)).count() == rows
    assert repeats.remove_repeats(odd_docs).count() == rows
    assert toxicity.score_toxicity(odd_docs, labels, F.lit(True)).count() == rows
    assert credentials.find_secrets(odd_docs).count() == rows
    assert contamination.find_contamination(odd_docs, spark.read.parquet(f"{folder}/benchmark.parquet")).count() == 0
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(odd_docs).collect()}
    assert (groups[1], groups[2], groups[3], groups[5]) == (1, 1, 3, 5)
