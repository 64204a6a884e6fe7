"""Per customer-product purchase statistics kept up to date from the sales stream.

A streaming aggregation keeps the running statistics of every pair in Spark's
checkpointed state store; each micro-batch emits the pairs it changed (update
mode) and ``foreachBatch`` upserts them into the state table: the previous
snapshot without the changed keys, plus the changed rows. Snapshots are
written per batch id, so a replayed batch rewrites its own snapshot and never
counts a row twice; readers take the latest complete snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from restock.operators.cleaning import clean_history
from restock.schema import SOURCE_SCHEMA
from restock.session import list_children, path_exists
from restock.sources.sales import conform, rename_source_columns

KEY = ["cliente_id", "producto_id"]
STATE_COLUMNS = KEY + ["filas", "cantidad_total", "promedio_historico", "primera_fecha", "ultima_fecha"]


def pair_aggregates(clean: DataFrame) -> DataFrame:
    """Running statistics per (customer, product)."""
    return clean.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("filas"),
        F.sum("cantidad_vendida").alias("cantidad_total"),
        F.min("fecha_venta").alias("primera_fecha"),
        F.max("fecha_venta").alias("ultima_fecha"),
    )


def finish(aggs: DataFrame) -> DataFrame:
    return aggs.select(
        *KEY,
        "filas",
        "cantidad_total",
        (F.col("cantidad_total") / F.col("filas")).alias("promedio_historico"),
        "primera_fecha",
        "ultima_fecha",
    )


def _snapshots(spark: SparkSession, state_dir: str) -> list[int]:
    """Batch ids of the complete snapshots (those whose write committed)."""
    out = []
    for name in list_children(spark, state_dir):
        if name.startswith("v=") and path_exists(spark, f"{state_dir}/{name}/_SUCCESS"):
            out.append(int(name[2:]))
    return sorted(out)


def read_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest complete snapshot of the state table."""
    versions = _snapshots(spark, state_dir)
    if not versions:
        return spark.createDataFrame(
            [],
            "cliente_id bigint, producto_id string, filas bigint, cantidad_total double, "
            "promedio_historico double, primera_fecha timestamp, ultima_fecha timestamp",
        )
    return spark.read.parquet(f"{state_dir}/v={versions[-1]}")


def upsert_batch(state_dir: str):
    def run(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        previous = [v for v in _snapshots(spark, state_dir) if v < batch_id]
        updates = finish(changed)
        if previous:
            old = spark.read.parquet(f"{state_dir}/v={previous[-1]}")
            merged = old.join(updates.select(*KEY), KEY, "left_anti").unionByName(updates)
        else:
            merged = updates
        merged.select(*STATE_COLUMNS).write.mode("overwrite").parquet(f"{state_dir}/v={batch_id}")

    return run


def start_pair_state(
    spark: SparkSession, feed_dir: str, state_dir: str, checkpoint: str, *, files_per_batch: int = 1
) -> StreamingQuery:
    """Stream the feed files, keep pair statistics in state, upsert the state table.

    No watermark: a back-dated line updates its pair like any other line.
    """
    source = spark.readStream.schema(SOURCE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(feed_dir)
    clean = clean_history(conform(rename_source_columns(source)))
    return (
        pair_aggregates(clean)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch(state_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
