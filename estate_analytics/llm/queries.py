"""The text operators applied to the delivered tables.

The functions take ``(spark, folder)`` and read whole tables, or take the rows
themselves. They return figures and digests that are easy to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.llm import (
    bpe,
    chat,
    contamination,
    conversation_repair,
    credentials,
    host_quality,
    languages,
    lexical_search,
    near_duplicates,
    piece_bpe,
    repeats,
    toxicity,
)
from estate_analytics.llm.shared import read

TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def tokenizer_file(name: str = TOKENIZER_FILE) -> str:
    """A tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the decoded text."""
    encoded = bpe.encode_documents(read(spark, folder, "documents"), tokenizer_file())
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures and the verdict on every document, hosts taken into account."""
    return host_quality.judge_documents(read(spark, folder, "documents"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation as read back from its training text."""
    formatted = chat.format_conversations(conversations)
    turns = chat.read_back(F.col("formatted"))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: chat.unescape(s["text"]))
    return formatted.select(
        "conv_id",
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
        turns.alias("turns"),
        F.array_join(learned, "").alias("learned"),
        "valid_order",
    ).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(
            F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256
        ).alias("turns_sha256"),
        F.char_length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        "valid_order",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them is never learned from."""
    documents = read(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    found = languages.add_languages(documents.select("doc_id", "text", "lang"), learn_from=~held_out)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; a fifth of the labels is never learned from."""
    held_out = fold("doc_id", 5) == 0
    scored = toxicity.score_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"), ~held_out)
    return scored.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = credentials.find_secrets(read(spark, folder, "documents"))
    clear = F.filter("spans", lambda s: s["kind"].isin(*credentials.KINDS))

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(number, credentials.KINDS),
        F.sha2(credentials.spans_text(clear), 256).alias("base_sha256"),
        credentials.spans_text(F.col("spans")).alias("spans"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""
    kept = repeats.remove_repeats(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicates.near_duplicate_groups(read(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item and the place."""
    return contamination.find_contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"), k=10)


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece token counts of all documents, with digests of the ids and of the decoded text."""
    encoded = piece_bpe.encode_documents(read(spark, folder, "documents"), tokenizer_file(PIECE_MODEL_FILE))
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation, with a digest of the repaired turns."""
    repaired = conversation_repair.repair_conversations(turns, conversations)
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repaired.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"),
    )
