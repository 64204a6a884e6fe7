"""Customer behaviour profiles and their standardisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.operators.features import GAP, PAIR, line_features, lines_of, with_customer_values
from restock.operators.parts import read_parts, write_again, write_parts
from restock.schema import ORD_COLUMNS, PROFILE_CATEGORICAL, PROFILE_NUMERIC
from restock.session import materialize


def customer_profile(lines: DataFrame) -> DataFrame:
    """One profile row per customer from its enriched lines (see ``line_features``).

    Numeric habits: mean quantity, row-weighted mean of promedio_historico, mean of
    the positive purchase gaps (0 when none), distinct products, distinct calendar
    months. Categorical attributes: first non-null value in ORD.

    The habits take two aggregation levels: per (customer, product) on the partitioning
    of the line windows, then per customer on one small row per pair; months are a
    12-bit mask. They need only the time and quantity of a line. The attributes need all
    columns of ORD but no window, so they are aggregated where the lines are read, and
    wide lines are never shuffled.
    """
    gap = F.col(GAP)
    pairs = lines.groupBy(*PAIR).agg(
        F.sum("cantidad_vendida").alias("s_q"),
        F.count(F.lit(1)).alias("n"),
        F.sum("promedio_historico").alias("s_ph"),
        F.sum(F.when(gap > 0, gap.cast("double"))).alias("s_gap"),
        F.count_if(gap > 0).alias("n_gap"),
        F.bit_or(F.expr("shiftleft(1, mes)")).alias("meses"),
    )
    n = F.sum("n")
    habits = pairs.groupBy("cliente_id").agg(
        (F.sum("s_q") / n).alias("cantidad_media"),
        (F.sum("s_ph") / n).alias("promedio_historico_medio"),
        F.coalesce(F.try_divide(F.sum("s_gap"), F.sum("n_gap")), F.lit(0.0)).alias("frecuencia_compra"),
        F.count(F.lit(1)).alias("productos_distintos"),
        F.bit_count(F.bit_or("meses")).cast("bigint").alias("meses_distintos"),
    )
    # The attributes are part of ORD, so the first line that has one also gives its value.
    placed = lines.select("cliente_id", F.struct(*ORD_COLUMNS[1:]).alias("_l"))
    attributes = placed.groupBy("cliente_id").agg(*[F.min(F.when(F.col(f"_l.{c}").isNotNull(), F.col("_l")))[c].alias(c) for c in PROFILE_CATEGORICAL])
    return habits.join(attributes, "cliente_id")


def scaling_stats(profile: DataFrame) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each numeric profile column.

    One aggregate row collected to the driver; a zero deviation becomes 1.
    """
    aggs = []
    for c in PROFILE_NUMERIC:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    row = profile.agg(*aggs).first()
    stats = {}
    for c in PROFILE_NUMERIC:
        mean = row[f"m_{c}"] if row[f"m_{c}"] is not None else 0.0
        std = row[f"s_{c}"]
        stats[c] = (mean, std if std else 1.0)
    return stats


def profile_scaled(profile: DataFrame, stats: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Standardise the five numeric profile columns: (x - mean) / std over all customers."""
    stats = stats or scaling_stats(profile)
    scaled = [
        ((F.col(c).cast("double") - F.lit(stats[c][0])) / F.lit(stats[c][1])).alias(c) for c in PROFILE_NUMERIC
    ]
    return profile.select("cliente_id", *scaled, *PROFILE_CATEGORICAL)


def segmented_profile(profile: DataFrame, segments: DataFrame) -> DataFrame:
    """Profile rows with the customer's segment, -1 when it has none."""
    seg = segments.select("cliente_id", F.col("segmento").cast("int").alias("segmento"))
    return profile.join(seg, "cliente_id", "left").select(
        *profile.columns, F.coalesce("segmento", F.lit(-1)).alias("segmento")
    )


def history_with_segment(derived: DataFrame, segments: DataFrame) -> DataFrame:
    """Every enriched line with its customer's segment, -1 when it has none."""
    seg = segments.select("cliente_id", F.col("segmento").cast("int").alias("segmento"))
    return with_customer_values(derived, seg).select(
        *derived.columns, F.coalesce("segmento", F.lit(-1)).alias("segmento")
    )


def constant_segments(profile: DataFrame, segment: int = 0) -> DataFrame:
    """A single segment for every profiled customer."""
    return profile.select("cliente_id", F.lit(segment).cast("int").alias("segmento"))


#: Buckets of customers in a stored profile table. A merge rewrites those with changed customers.
BUCKETS = 64
BUCKET = "cubo"
PROFILE_SCHEMA = (
    "cliente_id bigint, cantidad_media double, promedio_historico_medio double, frecuencia_compra double, productos_distintos bigint, "
    "meses_distintos bigint, clasificacion_cliente string, sucursal string, ruta_id int, zona_id int"
)


def read_profiles(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The stored profile of every customer."""
    return read_parts(spark, path, BUCKET, PROFILE_SCHEMA, version).drop(BUCKET)


def merge_profiles(spark: SparkSession, profiles: DataFrame, path: str) -> None:
    """Put ``profiles`` into the stored table, in place of older ones of the same customers."""
    fresh = materialize(profiles.withColumn(BUCKET, F.pmod(F.xxhash64("cliente_id"), F.lit(BUCKETS))), "new-profiles")
    touched = F.col(BUCKET).isin([r[0] for r in fresh.select(BUCKET).distinct().collect()])

    def merge(base: int) -> None:
        others = read_parts(spark, path, BUCKET, PROFILE_SCHEMA, base).where(touched).join(fresh, "cliente_id", "left_anti")
        write_parts(spark, others.unionByName(fresh), path, BUCKET, base, touched)

    write_again(spark, path, merge)


def refresh_stored_profiles(spark: SparkSession, path: str, history: DataFrame, new_lines: DataFrame) -> None:
    """Recompute the stored profiles of the customers in ``new_lines``, from their whole ``history``."""
    touched = new_lines.select("cliente_id").distinct()
    merge_profiles(spark, customer_profile(line_features(lines_of(history, touched), 0)), path)
