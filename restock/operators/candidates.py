"""Suggestion candidates and the features the quantity model scores them with.

Scoring works on the 13-column history (``history_slim``). Every statistic is a
grouped aggregate with partial aggregation before the shuffle; order-dependent
values use ``min_by``/``max_by`` over the history order, never first/last.
Candidate tables are at most (customers x products), and every per-customer
window over them is bounded by the number of products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock.functions import floor_days
from restock.operators.features import GAP, micros_literal
from restock.schema import ORD_COLUMNS, SLIM_COLUMNS

PAIR = ["cliente_id", "producto_id"]
SOURCE_OWN = "historial_propio"
SOURCE_NEIGHBOURS = "vecinos"
SOURCE_RULES = "apriori"
NEVER_BOUGHT_RECENCY = 999


def order_struct(df: DataFrame, lead: list[str] | None = None, skip: tuple[str, ...] = ()) -> F.Column:
    """The history order restricted to the columns ``df`` has, optionally led by ``lead``."""
    cols = [c for c in (lead or []) + ORD_COLUMNS if c in df.columns and c not in skip]
    seen, ordered = set(), []
    for c in cols:
        if c not in seen:
            seen.add(c)
            ordered.append(c)
    parts = [F.col(c) for c in ordered]
    if "dias_entre_compras" in df.columns:
        # Copies of one line share every ORD value; of such copies the earlier one
        # carries the gap and the later ones 0, so a larger gap comes first.
        parts.append(F.negative(F.col("dias_entre_compras")).alias("gap_desc"))
    return F.struct(*parts)


def pair_stats(slim: DataFrame, max_micros: int | None) -> DataFrame:
    """Own statistics of each (customer, product) pair of the history."""
    last_first = Window.partitionBy(*PAIR).orderBy(
        *[F.col(c).desc_nulls_last() for c in ORD_COLUMNS if c in slim.columns], F.col("dias_entre_compras").asc()
    )
    order = order_struct(slim, skip=("cliente_id", "producto_id"))
    ranked = slim.withColumn("_desde_final", F.row_number().over(last_first))
    last = F.max_by(F.struct("fecha_venta", "nombre_producto", "marca", "linea_producto"), order)
    agg = ranked.groupBy(*PAIR).agg(
        last.alias("_u"),
        F.avg("cantidad_vendida").alias("promedio_historico"),
        F.avg(F.when(F.col("_desde_final") <= 3, F.col("cantidad_vendida"))).alias("promedio_ultimas_3"),
        F.avg(F.col("dias_entre_compras").cast("double")).alias("dias_entre_compras"),
        F.sum("cantidad_vendida").alias("importe_total_cliente"),
        F.count(F.lit(1)).alias("cantidad_productos_comprados"),
    )
    return agg.select(
        *PAIR,
        F.col("_u.nombre_producto").alias("nombre_producto"),
        F.col("_u.marca").alias("marca"),
        F.col("_u.linea_producto").alias("linea_producto"),
        "promedio_historico",
        "promedio_ultimas_3",
        "dias_entre_compras",
        floor_days(micros_literal(max_micros), F.col("_u.fecha_venta")).alias("dias_desde_ultima_compra"),
        "importe_total_cliente",
        "cantidad_productos_comprados",
    )


def product_stats(slim: DataFrame) -> DataFrame:
    """Statistics of each product over all customers; descriptive values of its first line."""
    first = F.min_by(F.struct("nombre_producto", "marca", "linea_producto"), order_struct(slim, skip=("producto_id",)))
    return slim.groupBy("producto_id").agg(
        first.alias("_f"),
        F.avg("cantidad_vendida").alias("promedio_historico"),
        F.sum("cantidad_vendida").alias("importe_total_cliente"),
        F.avg(F.col("dias_entre_compras").cast("double")).alias("frecuencia_promedio_cliente"),
    ).select(
        "producto_id",
        F.col("_f.nombre_producto").alias("nombre_producto"),
        F.col("_f.marca").alias("marca"),
        F.col("_f.linea_producto").alias("linea_producto"),
        "promedio_historico",
        "importe_total_cliente",
        "frecuencia_promedio_cliente",
    )


CUSTOMER_BASE_VALUES = [
    "marca",
    "linea_producto",
    "clasificacion_cliente",
    "sucursal",
    "ruta_id",
    "zona_id",
    "dia_semana",
    "dias_entre_compras",
]


def customer_base(slim: DataFrame) -> DataFrame:
    """Each customer's latest line (latest sale time, then last in history order)."""
    order = order_struct(slim, lead=["fecha_venta"], skip=("cliente_id",))
    latest = F.max_by(F.struct(*CUSTOMER_BASE_VALUES), order)
    return slim.groupBy("cliente_id").agg(latest.alias("_l")).select(
        "cliente_id", *[F.col(f"_l.{c}").alias(c) for c in CUSTOMER_BASE_VALUES]
    )


def narrow_history(lines: DataFrame) -> DataFrame:
    """What :func:`pair_stats` and :func:`product_stats` read of the enriched lines.

    Their results are the same as from the whole history: lines that only differ in other
    columns have equal values here, and the gaps of a pair are the same numbers in any order
    of such lines. Both statistics then share one shuffle of narrow lines.
    """
    return lines.select(*PAIR, "nombre_producto", "fecha_venta", "cantidad_vendida", "linea_producto", "marca", F.col(GAP).alias("dias_entre_compras"))


def customer_base_of_lines(lines: DataFrame) -> DataFrame:
    """As :func:`customer_base`, from enriched lines that were not stored.

    The latest line needs no window, so it is found where the lines are read, and wide lines
    are not shuffled. It is the last one of its product too, so its gap is the time between
    the two latest sales of the pair.
    """
    known = [c for c in CUSTOMER_BASE_VALUES if c != "dias_entre_compras"]
    placed = lines.select(*[c for c in SLIM_COLUMNS if c != "dias_entre_compras"])
    order = order_struct(placed, lead=["fecha_venta"], skip=("cliente_id",))
    latest = placed.groupBy("cliente_id").agg(F.max_by(F.struct("producto_id", *known), order).alias("_l")).select("cliente_id", "_l.*")
    back = Window.partitionBy(*PAIR).orderBy(F.desc("fecha_venta"))
    last_two = lines.select(*PAIR, "fecha_venta").withColumn("_desde_final", F.row_number().over(back)).where(F.col("_desde_final") <= 2)
    gaps = last_two.groupBy(*PAIR).agg(floor_days(F.max("fecha_venta"), F.min("fecha_venta")).alias("dias_entre_compras"))
    return latest.join(gaps, PAIR).select("cliente_id", *CUSTOMER_BASE_VALUES)


def pair_totals(slim: DataFrame) -> DataFrame:
    """Quantity bought per (customer, product)."""
    return slim.groupBy(*PAIR).agg(F.sum("cantidad_vendida").alias("cantidad"))


def knn_candidates(neighbors: DataFrame, totals: DataFrame) -> DataFrame:
    """Products bought by each customer's neighbours.

    prom_vecinos = neighbours' total quantity / n_vecinos, score = buying neighbours /
    n_vecinos; products whose neighbour total is not positive are dropped.
    """
    links = neighbors.select("cliente_id", "vecino_id")
    counts = links.groupBy("cliente_id").agg(F.count(F.lit(1)).cast("int").alias("n_vecinos"))
    bought = totals.select(F.col("cliente_id").alias("vecino_id"), "producto_id", "cantidad")
    summed = (
        links.join(bought, "vecino_id")
        .groupBy("cliente_id", "producto_id")
        .agg(F.sum("cantidad").alias("suma"), F.count(F.lit(1)).alias("compradores"))
    )
    return (
        summed.join(counts, "cliente_id")
        .select(
            "cliente_id",
            "producto_id",
            (F.col("suma") / F.col("n_vecinos")).alias("prom_vecinos"),
            (F.col("compradores") / F.col("n_vecinos")).alias("score"),
            "n_vecinos",
        )
        .where(F.col("prom_vecinos") > 0)
    )


def drop_owned(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Rows whose (customer, product) never occurs in the history."""
    return rows.join(totals.select(*PAIR), PAIR, "left_anti")


def candidate_features(
    candidates: DataFrame,
    pairs: DataFrame,
    products: DataFrame,
    base: DataFrame,
    month: int | None,
    segments: DataFrame | None = None,
    new_source: str = SOURCE_NEIGHBOURS,
) -> DataFrame:
    """The 18 model features of every candidate (customer, product).

    Owned pairs (present in ``pairs``, whatever their nulls) use their own
    statistics; other products use the product's global statistics and the
    customer's latest line. ``segments`` gives each customer's segment (0 if None).
    """
    cand = candidates.select(*PAIR)
    own = pairs.select(*PAIR, F.lit(True).alias("_own"), *[F.col(c).alias(f"o_{c}") for c in pairs.columns if c not in PAIR])
    glob = products.select(
        "producto_id", F.lit(True).alias("_known"), *[F.col(c).alias(f"g_{c}") for c in products.columns if c != "producto_id"]
    )
    ctx = base.select("cliente_id", *[F.col(c).alias(f"b_{c}") for c in base.columns if c != "cliente_id"])
    j = cand.join(own, PAIR, "left").join(glob, "producto_id", "left").join(ctx, "cliente_id", "left")
    if segments is not None:
        j = j.join(segments.select("cliente_id", F.col("segmento").alias("_seg")), "cliente_id", "left")
        segment = F.coalesce(F.col("_seg"), F.lit(-1))
    else:
        segment = F.lit(0)
    is_own = F.col("_own").isNotNull()
    known = F.col("_known").isNotNull()

    def pick(own_value, known_value, else_value):
        return F.when(is_own, own_value).when(known, known_value).otherwise(else_value)

    return j.select(
        "cliente_id",
        "producto_id",
        pick(F.col("o_nombre_producto"), F.col("g_nombre_producto"), F.lit("")).alias("nombre_producto"),
        pick(F.col("o_marca"), F.col("g_marca"), F.col("b_marca")).alias("marca"),
        pick(F.col("o_linea_producto"), F.col("g_linea_producto"), F.col("b_linea_producto")).alias("linea_producto"),
        F.col("b_clasificacion_cliente").alias("clasificacion_cliente"),
        F.col("b_sucursal").alias("sucursal"),
        F.col("b_ruta_id").alias("ruta_id"),
        F.col("b_zona_id").alias("zona_id"),
        pick(F.col("o_promedio_historico"), F.col("g_promedio_historico"), F.lit(0.0)).alias("promedio_historico"),
        pick(F.col("o_promedio_ultimas_3"), F.col("g_promedio_historico"), F.lit(0.0)).alias("promedio_ultimas_3"),
        F.when(is_own, F.col("o_dias_entre_compras"))
        .otherwise(F.col("b_dias_entre_compras").cast("double"))
        .alias("dias_entre_compras"),
        F.when(is_own, F.col("o_dias_desde_ultima_compra"))
        .otherwise(F.lit(NEVER_BOUGHT_RECENCY))
        .cast("int")
        .alias("dias_desde_ultima_compra"),
        F.col("b_dia_semana").cast("int").alias("dia_semana"),
        F.lit(month).cast("int").alias("mes"),
        segment.cast("int").alias("segmento"),
        pick(F.lit(1), F.lit(1), F.lit(0)).cast("bigint").alias("num_productos_distintos"),
        pick(F.col("o_importe_total_cliente"), F.col("g_importe_total_cliente"), F.lit(0.0)).alias(
            "importe_total_cliente"
        ),
        pick(F.col("o_dias_entre_compras"), F.col("g_frecuencia_promedio_cliente"), F.lit(0.0)).alias(
            "frecuencia_promedio_cliente"
        ),
        F.when(is_own, F.col("o_cantidad_productos_comprados"))
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("cantidad_productos_comprados"),
        F.when(is_own, F.lit(SOURCE_OWN)).otherwise(F.lit(new_source)).alias("fuente_detalle"),
    )
