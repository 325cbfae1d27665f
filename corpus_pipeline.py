"""Prepares ``documents`` for language-model training, stage by stage.

Each stage is ``(name, function)``. A function takes ``(spark, docs, folder)``, where
``folder`` holds the other tables, and returns a DataFrame. :func:`run` writes each
stage's rows once and hands the stored rows to the next, so a lost executor or a failed
stage repeats nothing before it. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.llm import bpe, contamination, credentials, languages, near_duplicates
from estate_analytics.llm.queries import tokenizer_file
from estate_analytics.llm.shared import read, stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents written in a language; those without a letter go."""
    found = languages.add_languages(docs, learn_from=F.lit(True))
    return found.where(F.col("lang_pred") != languages.UNKNOWN).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each group of near copies. Rows that share an id are
    one document; rows without an id belong to no group and stay."""
    groups = near_duplicates.near_duplicate_groups(docs)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
    return kept.unionByName(docs.where("doc_id IS NULL"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes documents that hold a benchmark passage."""
    found = contamination.find_contamination(docs, read(spark, folder, "benchmark"))
    return docs.join(stored(found.select("doc_id").distinct(), "contaminated"), "doc_id", "left_anti").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces secrets in the texts; every document stays."""
    return credentials.redact_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document."""
    return bpe.encode_documents(docs, tokenizer_file()).select("doc_id", "token_ids")


STAGES = [
    ("language ID", known_language),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("secret scans", without_secrets),
    ("BPE encoding and decoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` in ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
