"""The corpus operators over the tables of a data folder, with their results in brief.

Each function takes (spark, data_dir), runs one operator over a whole table with its usual
parameters, and returns what a report or a later join needs: ids, counts and digests
instead of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm import chat, decontaminate, exact_dedup, filter_audit, language, learned_partitions, line_dedup, mixing, pii, simhash, source_divergence, urls
from restock.llm.filter_audit import FILTER_AUDIT_SQL as FILTER_AUDIT_SQL
from restock.llm.shared import read
from restock.llm.source_divergence import SOURCE_DIVERGENCE_SQL as SOURCE_DIVERGENCE_SQL

URL_RULES = [
    urls.Rule("org/", allow=True),
    urls.Rule("example.org/es/", allow=False),
    urls.Rule("example.org/en/1", allow=False),
    urls.Rule("com/fr/", allow=True),
    urls.Rule("com/de/", allow=False),
]


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the url of every page."""
    return urls.judge(read(spark, data_dir, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document also stand in benchmark items, and in which."""
    found = decontaminate.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), window=10)
    n_hit = decontaminate.hit_words(F.col("hits")).cast("bigint")
    return found.select(
        "doc_id",
        F.col("n_words").cast("bigint").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    found = exact_dedup.exact_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation, read back from its training text."""
    made = chat.to_turns(conversations).select("conv_id", chat.formatted(F.col("turns")).alias("segments"))
    texts = made.select("conv_id", chat.joined(F.col("segments")).alias("whole"), chat.loss_text(F.col("segments")).alias("loss"))
    turns = texts.select("conv_id", "whole", "loss", chat.parsed(F.col("whole")).alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("whole").cast("bigint").alias("formatted_chars"),
    )


BASE_KINDS = ("email", "ip", "card", "phone")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data, with counts of the main kinds."""
    found = pii.find_personal_data(read(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.sha2(pii.listed(F.col("spans"), BASE_KINDS), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, BASE_KINDS), base, pii.listed(F.col("spans")).alias("spans"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix by source weights takes of every document."""
    return mixing.mix(read(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def fuzzy_line_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document that repeat a line kept elsewhere."""
    return line_dedup.repeated_lines(read(spark, data_dir, "documents")).select("doc_id", "n_lines", F.size("dropped").alias("n_dropped"), "dropped")


def held_out(doc_id: Column) -> Column:
    """Whether a document, one in five by checksum of its id, is kept from training."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read(spark, data_dir, "documents")
    model = language.train(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language.predicted(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each quality filter removes from every source, alone and after others."""
    return filter_audit.audit(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def source_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the words that mark each."""
    return source_divergence.divergence(read(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest neighbours of every hundredth vector."""
    return learned_partitions.nearest_vectors(read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
