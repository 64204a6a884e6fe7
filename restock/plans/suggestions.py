"""Jobs that build suggestion candidates, their features and ranked blocks.

Unless a trained model is given, these jobs use two documented substitutes so
that their results are exact: one segment for every customer in the neighbour
search (k = 5), and quantity = max(promedio_ultimas_3, 0) rounded to 2 decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restock.operators import candidates as cand
from restock.operators import neighbors as nb
from restock.operators import ranking as rk
from restock.plans.context import SalesData
from restock.plans.history import LINES_CTE, ORD_DESC_SQL, ORD_SQL, PROFILE_CTE, SCALED_CTE, SLIM_SELECT
from restock.plans.similarity import knn_neighbors_cte

# --- the same results stated as DuckDB SQL ------------------------------------

SLIM_CTE = LINES_CTE + ",\nslim AS (SELECT " + SLIM_SELECT + " FROM lines)"

PAIR_STATS_CTE = """
pair_stats AS (
  SELECT cliente_id, producto_id,
    max(nombre_producto) FILTER (WHERE desde_final = 1) AS nombre_producto,
    max(marca) FILTER (WHERE desde_final = 1) AS marca,
    max(linea_producto) FILTER (WHERE desde_final = 1) AS linea_producto,
    avg(cantidad_vendida) AS promedio_historico,
    avg(cantidad_vendida) FILTER (WHERE desde_final <= 3) AS promedio_ultimas_3,
    avg(CAST(dias_entre_compras AS DOUBLE)) AS dias_entre_compras,
    CAST(floor((epoch_us((SELECT max(fecha_venta) FROM slim))
                - epoch_us(max(fecha_venta) FILTER (WHERE desde_final = 1))) / 86400000000.0) AS INTEGER)
      AS dias_desde_ultima_compra,
    sum(cantidad_vendida) AS importe_total_cliente,
    CAST(count(*) AS BIGINT) AS cantidad_productos_comprados
  FROM (SELECT *, row_number() OVER (PARTITION BY cliente_id, producto_id ORDER BY """ + ORD_DESC_SQL.replace(
    ", nombre_ruta DESC NULLS LAST, nombre_zona DESC NULLS LAST, vendedor DESC NULLS LAST", ""
) + """, dias_entre_compras) AS desde_final FROM slim)
  GROUP BY cliente_id, producto_id
)"""

PRODUCT_STATS_CTE = """
product_stats AS (
  SELECT producto_id,
    max(nombre_producto) FILTER (WHERE primera = 1) AS nombre_producto,
    max(marca) FILTER (WHERE primera = 1) AS marca,
    max(linea_producto) FILTER (WHERE primera = 1) AS linea_producto,
    avg(cantidad_vendida) AS promedio_historico,
    sum(cantidad_vendida) AS importe_total_cliente,
    avg(CAST(dias_entre_compras AS DOUBLE)) AS frecuencia_promedio_cliente
  FROM (SELECT *, row_number() OVER (PARTITION BY producto_id ORDER BY """ + ORD_SQL.replace(
    ", nombre_ruta NULLS FIRST, nombre_zona NULLS FIRST, vendedor NULLS FIRST", ""
) + """, dias_entre_compras DESC) AS primera FROM slim)
  GROUP BY producto_id
)"""

CUSTOMER_BASE_CTE = """
customer_base AS (
  SELECT cliente_id, marca, linea_producto, clasificacion_cliente, sucursal, ruta_id, zona_id, dia_semana,
         dias_entre_compras
  FROM (SELECT *, row_number() OVER (PARTITION BY cliente_id ORDER BY fecha_venta DESC, """ + ORD_DESC_SQL.replace(
    ", nombre_ruta DESC NULLS LAST, nombre_zona DESC NULLS LAST, vendedor DESC NULLS LAST", ""
) + """, dias_entre_compras) AS ultima FROM slim)
  WHERE ultima = 1
)"""

CANDIDATES_CTE = (
    PROFILE_CTE
    + ","
    + SCALED_CTE
    + ","
    + knn_neighbors_cte(5)
    + """,
tot AS (SELECT cliente_id, producto_id, sum(cantidad_vendida) AS cantidad FROM slim GROUP BY cliente_id, producto_id),
nv AS (SELECT cliente_id, CAST(count(*) AS INTEGER) AS n_vecinos FROM nb GROUP BY cliente_id),
summed AS (
  SELECT nb.cliente_id, t.producto_id, sum(t.cantidad) AS suma, count(*) AS compradores
  FROM nb JOIN tot t ON t.cliente_id = nb.vecino_id GROUP BY nb.cliente_id, t.producto_id
),
knn_candidates AS (
  SELECT s.cliente_id, s.producto_id, s.suma / nv.n_vecinos AS prom_vecinos, s.compradores / nv.n_vecinos AS score,
         nv.n_vecinos
  FROM summed s JOIN nv USING (cliente_id) WHERE s.suma / nv.n_vecinos > 0
)"""
)


def features_cte(candidates: str, new_source: str) -> str:
    return f"""
feat_{candidates} AS (
  SELECT c.cliente_id, c.producto_id,
    CASE WHEN o.cliente_id IS NOT NULL THEN o.nombre_producto WHEN g.producto_id IS NOT NULL THEN g.nombre_producto ELSE '' END AS nombre_producto,
    CASE WHEN o.cliente_id IS NOT NULL THEN o.marca WHEN g.producto_id IS NOT NULL THEN g.marca ELSE b.marca END AS marca,
    CASE WHEN o.cliente_id IS NOT NULL THEN o.linea_producto WHEN g.producto_id IS NOT NULL THEN g.linea_producto ELSE b.linea_producto END AS linea_producto,
    b.clasificacion_cliente, b.sucursal, b.ruta_id, b.zona_id,
    CASE WHEN o.cliente_id IS NOT NULL THEN o.promedio_historico WHEN g.producto_id IS NOT NULL THEN g.promedio_historico ELSE 0.0 END AS promedio_historico,
    CASE WHEN o.cliente_id IS NOT NULL THEN o.promedio_ultimas_3 WHEN g.producto_id IS NOT NULL THEN g.promedio_historico ELSE 0.0 END AS promedio_ultimas_3,
    CASE WHEN o.cliente_id IS NOT NULL THEN o.dias_entre_compras ELSE CAST(b.dias_entre_compras AS DOUBLE) END AS dias_entre_compras,
    CAST(CASE WHEN o.cliente_id IS NOT NULL THEN o.dias_desde_ultima_compra ELSE 999 END AS INTEGER) AS dias_desde_ultima_compra,
    CAST(b.dia_semana AS INTEGER) AS dia_semana,
    CAST((SELECT month(max(fecha_venta)) FROM slim) AS INTEGER) AS mes,
    0 AS segmento,
    CAST(CASE WHEN o.cliente_id IS NOT NULL OR g.producto_id IS NOT NULL THEN 1 ELSE 0 END AS BIGINT) AS num_productos_distintos,
    CASE WHEN o.cliente_id IS NOT NULL THEN o.importe_total_cliente WHEN g.producto_id IS NOT NULL THEN g.importe_total_cliente ELSE 0.0 END AS importe_total_cliente,
    CASE WHEN o.cliente_id IS NOT NULL THEN o.dias_entre_compras WHEN g.producto_id IS NOT NULL THEN g.frecuencia_promedio_cliente ELSE 0.0 END AS frecuencia_promedio_cliente,
    CAST(CASE WHEN o.cliente_id IS NOT NULL THEN o.cantidad_productos_comprados ELSE 0 END AS BIGINT) AS cantidad_productos_comprados,
    CASE WHEN o.cliente_id IS NOT NULL THEN 'historial_propio' ELSE '{new_source}' END AS fuente_detalle
  FROM {candidates} c
  LEFT JOIN pair_stats o ON o.cliente_id = c.cliente_id AND o.producto_id = c.producto_id
  LEFT JOIN product_stats g ON g.producto_id = c.producto_id
  LEFT JOIN customer_base b ON b.cliente_id = c.cliente_id
)"""


SUGGESTION_BASE = (
    SLIM_CTE
    + ","
    + PAIR_STATS_CTE
    + ","
    + PRODUCT_STATS_CTE
    + ","
    + CUSTOMER_BASE_CTE
    + ","
    + CANDIDATES_CTE
    + ","
    + features_cte("knn_candidates", "vecinos")
)


def pareto_cte(params: rk.ScoringParams = rk.ScoringParams()) -> str:
    return f"""
knn_q AS (
  SELECT f.cliente_id, f.producto_id, c.score,
         round_even(greatest(f.promedio_ultimas_3, 0.0) * 100.0, 0) / 100.0 AS cantidad_sugerida
  FROM feat_knn_candidates f JOIN knn_candidates c USING (cliente_id, producto_id)
),
pareto_ranked AS (
  SELECT *,
    coalesce(sum(cantidad_sugerida) OVER (PARTITION BY cliente_id ORDER BY cantidad_sugerida DESC, producto_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS antes,
    sum(cantidad_sugerida) OVER (PARTITION BY cliente_id) AS total,
    row_number() OVER (PARTITION BY cliente_id ORDER BY cantidad_sugerida DESC, producto_id) AS posicion
  FROM knn_q WHERE cantidad_sugerida >= {params.minimum}
),
pareto AS (
  SELECT cliente_id, producto_id, cantidad_sugerida, score, CAST(posicion AS INTEGER) AS posicion
  FROM pareto_ranked
  WHERE (CASE WHEN total = 0 THEN posicion = 1 ELSE antes / total < {params.share!r} END) AND posicion <= {params.top_n}
)"""


PAIR_STATS_SQL = "WITH " + SLIM_CTE + "," + PAIR_STATS_CTE + "\nSELECT * FROM pair_stats"
PRODUCT_STATS_SQL = "WITH " + SLIM_CTE + "," + PRODUCT_STATS_CTE + "\nSELECT * FROM product_stats"
CUSTOMER_BASE_SQL = "WITH " + SLIM_CTE + "," + CUSTOMER_BASE_CTE + "\nSELECT * FROM customer_base"
KNN_CANDIDATES_SQL = "WITH " + SUGGESTION_BASE + "\nSELECT * FROM knn_candidates"
KNN_CANDIDATES_NEW_ONLY_SQL = (
    "WITH "
    + SUGGESTION_BASE
    + "\nSELECT * FROM knn_candidates k WHERE NOT EXISTS "
    + "(SELECT 1 FROM tot t WHERE t.cliente_id = k.cliente_id AND t.producto_id = k.producto_id)"
)
CANDIDATE_FEATURES_SQL = "WITH " + SUGGESTION_BASE + "\nSELECT * FROM feat_knn_candidates"
PARETO_FILTER_SQL = "WITH " + SUGGESTION_BASE + "," + pareto_cte() + "\nSELECT * FROM pareto"


# --- jobs ----------------------------------------------------------------------


def pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own statistics of every (customer, product) pair of the history."""
    return SalesData(spark, data_dir).pair_stats


def product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every product over all customers."""
    return SalesData(spark, data_dir).product_stats


def customer_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The values of each customer's latest sale line."""
    return SalesData(spark, data_dir).customer_base


def neighbours_one_segment(data: SalesData, k: int = 5) -> DataFrame:
    return nb.knn_neighbors(data.spark, data.vectors(None), k)


def knn_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of each customer's 4 nearest customers with average quantity and share."""
    data = SalesData(spark, data_dir)
    return cand.knn_candidates(neighbours_one_segment(data), data.pair_totals)


def knn_candidates_new_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour candidates the customer never bought."""
    data = SalesData(spark, data_dir)
    return cand.drop_owned(cand.knn_candidates(neighbours_one_segment(data), data.pair_totals), data.pair_totals)


def features_for(data: SalesData, candidates: DataFrame, segments: DataFrame | None = None, source: str = cand.SOURCE_NEIGHBOURS) -> DataFrame:
    return cand.candidate_features(
        candidates, data.pair_stats, data.product_stats, data.customer_base, data.month, segments, source
    )


def candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 18 quantity-model features of every neighbour candidate."""
    data = SalesData(spark, data_dir)
    return features_for(data, cand.knn_candidates(neighbours_one_segment(data), data.pair_totals))


def stand_in_scored(data: SalesData, params: rk.ScoringParams = rk.ScoringParams()) -> DataFrame:
    """Neighbour candidates with share score and the stand-in quantity."""
    cands = cand.knn_candidates(neighbours_one_segment(data), data.pair_totals)
    if params.solo_nuevos:
        cands = cand.drop_owned(cands, data.pair_totals)
    q = rk.stand_in_quantity(features_for(data, cands))
    return q.join(cands.select("cliente_id", "producto_id", "score"), ["cliente_id", "producto_id"])


def pareto_filter(spark: SparkSession, data_dir: str, params: rk.ScoringParams = rk.ScoringParams()) -> DataFrame:
    """Each customer's neighbour suggestions cut by volume share, minimum quantity and top_n."""
    return rk.pareto_filter(stand_in_scored(SalesData(spark, data_dir), params), params)
