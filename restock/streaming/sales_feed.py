"""Continuous ingestion of the sales feed.

Feed files are read as a stream with the explicit source schema. Every
micro-batch is split into clean lines, stored by sale month, and lines missing a
key value, stored in a quarantine table with the first missing column; the
removed and kept counts of each batch go to a stats table.

Restarts: the stream's checkpoint records which files each batch read, and a
replayed batch reads the same files. Every table is partitioned by the batch id
and written with dynamic partition overwrite, so a replayed batch replaces its
own output instead of adding it twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from restock.operators.cleaning import key_missing
from restock.schema import HISTORY_COLUMNS, KEY_COLUMNS, SOURCE_SCHEMA
from restock.sources.sales import conform, rename_source_columns

BATCH = "lote_stream"
MONTH = "mes_venta"


@dataclass(frozen=True)
class FeedTables:
    """Where the ingestion job keeps its outputs and its stream checkpoint."""

    clean: str
    quarantine: str
    stats: str
    checkpoint: str

    @classmethod
    def under(cls, folder: str) -> "FeedTables":
        folder = folder.rstrip("/")
        return cls(f"{folder}/historial", f"{folder}/cuarentena", f"{folder}/conteos", f"{folder}/_checkpoint")


def first_missing(df: DataFrame) -> F.Column:
    """Name of the first null key column, in key order."""
    expr = F.lit(None).cast("string")
    for c in reversed(KEY_COLUMNS):
        expr = F.when(F.col(c).isNull(), F.lit(c)).otherwise(expr)
    return expr


def _write(df: DataFrame, path: str, partitions: list[str]) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def process_batch(tables: FeedTables):
    def run(batch: DataFrame, batch_id: int) -> None:
        rows = conform(rename_source_columns(batch)).withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        rows = rows.withColumn("_bad", key_missing(rows)).persist()
        clean = rows.where(~F.col("_bad")).drop("_bad").withColumn(MONTH, F.date_format("fecha_venta", "yyyy-MM"))
        _write(clean, tables.clean, [MONTH, BATCH])
        bad = rows.where(F.col("_bad")).drop("_bad").withColumn("motivo", first_missing(rows))
        _write(bad, tables.quarantine, [BATCH])
        counts = rows.groupBy(BATCH).agg(
            F.count(F.lit(1)).alias("filas_leidas"),
            F.count_if(F.col("_bad")).alias("filas_eliminadas"),
            F.count_if(~F.col("_bad")).alias("filas_utiles"),
        )
        _write(counts, tables.stats, [BATCH])
        rows.unpersist()

    return run


def start_ingestion(
    spark: SparkSession,
    feed_dir: str,
    tables: FeedTables,
    *,
    file_format: str = "parquet",
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingestion stream over the files of ``feed_dir``.

    With ``available_now`` the stream processes the files present and stops, which
    suits a scheduled run; otherwise it keeps polling for new files.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    if file_format == "csv":
        reader = reader.option("header", "true")
    source = reader.format(file_format).load(feed_dir)
    writer = source.writeStream.foreachBatch(process_batch(tables)).option("checkpointLocation", tables.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_clean(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """The ingested clean history (internal columns)."""
    return spark.read.parquet(tables.clean).select(*HISTORY_COLUMNS)


def read_quarantine(spark: SparkSession, tables: FeedTables) -> DataFrame:
    return spark.read.parquet(tables.quarantine)


def read_stats(spark: SparkSession, tables: FeedTables) -> DataFrame:
    return spark.read.parquet(tables.stats)
