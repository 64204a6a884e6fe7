"""Exact duplicates, with the most frequent texts settled before any shuffle."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock.llm.shared import ROW, SPACES, keep_rows, materialize, numbered

COUNTERS = 1024


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Digests (column digest) that may fill over 2 / (``counters`` + 1) of all rows.

    A Misra-Gries summary per task undercounts by at most rows / (counters + 1), so
    every such digest stays after the summaries are added up, and at most ``counters``
    rows come back, whatever the size of the table.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            counts.update(batch.column(0).to_pylist())
            if len(counts) > counters:
                spare = sorted(counts.values(), reverse=True)[counters]
                counts = Counter({k: n - spare for k, n in counts.items() if n > spare})
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(counts.values(), pa.int64())], ["digest", "n"])

    least = digests.count() / (counters + 1)
    found = digests.select("digest").mapInArrow(summarise, "digest binary, n bigint")
    return found.groupBy("digest").agg(F.sum("n").alias("n")).where(F.col("n") > least).select("digest")


def exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """One row per row of ``docs``: row number, doc_id, keep_id, group_size, kept, digest.

    Texts are equal when they are the same after all ASCII white space is removed; a null
    text counts as empty. The longest original text stays, then the smallest id (a null id
    comes last), then the first row as read. ``docs`` needs doc_id and text; other columns
    play no part. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    prints = materialize(
        docs.select(
            (F.col(ROW) if ROW in docs.columns else F.monotonically_increasing_id()).alias(ROW),
            F.col("doc_id").cast("bigint").alias("doc_id"),
            F.unhex(F.sha2(F.translate(text, SPACES, ""), 256)).alias("digest"),
            F.length(text).alias("chars"),
        ),
        "digests",
    )
    order = [-F.col("chars"), F.col("doc_id").isNull(), F.col("doc_id"), F.col(ROW)]
    first = F.min(F.struct(*(c.alias(f"k{i}") for i, c in enumerate(order))))

    # At most `counters` rows: safe to broadcast. Their winners come from exact counts.
    frequent = materialize(frequent_digests(prints, counters), "frequent-digests")
    winners = (
        prints.join(F.broadcast(frequent), "digest")
        .groupBy("digest")
        .agg(first.alias("first"), F.count("*").alias("group_size"))
        .select("digest", "group_size", F.col("first.k2").alias("keep_id"), F.col("first.k3").alias("winner"))
    )
    hot = prints.join(F.broadcast(winners), "digest").withColumn("kept", F.col(ROW) == F.col("winner"))

    group = Window.partitionBy("digest")
    rest = (
        prints.join(F.broadcast(frequent), "digest", "left_anti")
        .withColumn("place", F.row_number().over(group.orderBy(*order)))
        .withColumn("keep_id", F.first("doc_id").over(group.orderBy(*order)))
        .withColumn("group_size", F.count("*").over(group))
        .withColumn("kept", F.col("place") == 1)
    )
    columns = [ROW, "doc_id", "keep_id", "group_size", "kept", "digest"]
    return hot.select(columns).unionByName(rest.select(columns))


def drop_exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as above."""
    rows = numbered(docs)
    return keep_rows(rows, exact_duplicates(rows, counters).where("kept"))
