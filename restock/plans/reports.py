"""Jobs that report on stored suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restock.operators import reports
from restock.operators.results import conform_results
from restock.plans.context import SalesData
from restock.plans.history import CLEAN_CTE
from restock.plans.rules import CUSTOMERS_CTE
from restock.plans.store import ACTIVE_VERSIONS_SQL, LATEST_COMPLETED_BATCH_SQL, RESULTS_DEDUP_SQL
from restock.plans.suggestions import CUSTOMER_BASE_SQL

# --- the same results stated as DuckDB SQL ------------------------------------

SUGGESTION_COVERAGE_SQL = (
    "WITH "
    + CUSTOMERS_CTE
    + """,
registered AS (SELECT DISTINCT CAST(cliente_id AS VARCHAR) AS cliente_id FROM requested WHERE codigo_valido)
SELECT l.id AS lote_prediccion_id, f.fuente, l.nombre_modelo, l.estado,
       (SELECT count(*) FROM registered) AS clientes_registrados,
       count(DISTINCT g.cliente_id) AS clientes_con_sugerencia,
       count(DISTINCT g.cliente_id) / nullif((SELECT count(*) FROM registered), 0) AS cobertura
FROM lote_prediccion l CROSS JOIN (VALUES ('knn_xgb'), ('apriori_xgb'), ('destacados')) f(fuente)
LEFT JOIN resultado_prediccion r ON r.lote_prediccion_id = l.id AND r.fuente = f.fuente
LEFT JOIN registered g ON g.cliente_id = r.cliente_id
GROUP BY ALL"""
)

SUGGESTION_UPTAKE_SQL = (
    "WITH "
    + CLEAN_CTE
    + """,
offers AS (
  SELECT DISTINCT r.lote_prediccion_id, r.fuente, r.cliente_id, r.producto_id, l.generado_en
  FROM resultado_prediccion r JOIN lote_prediccion l ON l.id = r.lote_prediccion_id
),
sold AS (
  SELECT o.lote_prediccion_id, o.fuente, o.cliente_id, o.producto_id, sum(c.cantidad_vendida) AS cantidad
  FROM offers o LEFT JOIN clean c ON CAST(c.cliente_id AS VARCHAR) = o.cliente_id AND c.producto_id = o.producto_id
    AND c.fecha_venta >= o.generado_en AND c.fecha_venta < o.generado_en + INTERVAL 168 HOUR
  GROUP BY ALL
)
SELECT lote_prediccion_id, fuente, count(*) AS sugerencias, count(*) FILTER (WHERE cantidad > 0) AS compradas,
       count(*) FILTER (WHERE cantidad > 0) / count(*) AS tasa,
       coalesce(sum(cantidad) FILTER (WHERE cantidad > 0), 0.0) AS cantidad_comprada
FROM sold GROUP BY lote_prediccion_id, fuente"""
)

ROUTE_ORDER_PLAN_SQL = f"""
WITH latest AS ({LATEST_COMPLETED_BATCH_SQL}),
kept AS ({RESULTS_DEDUP_SQL}),
base AS ({CUSTOMER_BASE_SQL}),
orders AS (
  SELECT l.nombre_modelo, k.cliente_id, k.producto_id, max(k.cantidad_sugerida) AS cantidad
  FROM kept k JOIN latest l ON l.id = k.lote_prediccion_id GROUP BY ALL HAVING max(k.cantidad_sugerida) > 0
)
SELECT o.nombre_modelo, b.sucursal, b.ruta_id, o.producto_id, count(*) AS clientes, sum(o.cantidad) AS cantidad_total
FROM orders o LEFT JOIN base b ON CAST(b.cliente_id AS VARCHAR) = o.cliente_id
GROUP BY ALL"""

SUGGESTION_CHANGES_SQL = f"""
WITH ranked AS (
  SELECT nombre_modelo, id, row_number() OVER (PARTITION BY nombre_modelo ORDER BY generado_en DESC, id DESC) AS n
  FROM lote_prediccion WHERE estado = 'completado'
),
kept AS ({RESULTS_DEDUP_SQL}),
firsts AS (
  SELECT b.nombre_modelo, b.n, k.* FROM kept k JOIN ranked b ON b.id = k.lote_prediccion_id AND b.n <= 2
  QUALIFY row_number() OVER (PARTITION BY k.lote_prediccion_id, k.cliente_id, k.fuente, k.producto_id ORDER BY k.posicion) = 1
)
SELECT nombre_modelo, cliente_id, fuente, producto_id,
       CASE WHEN o.n IS NULL THEN 'alta' WHEN a.n IS NULL THEN 'baja' ELSE 'cambio' END AS cambio,
       a.cantidad_sugerida, a.score, a.posicion, a.complementos
FROM (SELECT * FROM firsts WHERE n = 1) a
FULL JOIN (SELECT * FROM firsts WHERE n = 2) o USING (nombre_modelo, cliente_id, fuente, producto_id)
WHERE a.n IS NULL OR o.n IS NULL OR a.cantidad_sugerida IS DISTINCT FROM o.cantidad_sugerida OR a.score IS DISTINCT FROM o.score
   OR a.posicion IS DISTINCT FROM o.posicion OR a.complementos IS DISTINCT FROM o.complementos"""

SALES_DRIFT_SQL = (
    "WITH "
    + CLEAN_CTE
    + f""",
versions AS ({ACTIVE_VERSIONS_SQL}),
sides AS (SELECT v.nombre_modelo, c.fecha_venta < v.entrenado_en AS early, c.* FROM versions v CROSS JOIN clean c),
cells AS (
  """
    + " UNION ALL ".join(f"SELECT nombre_modelo, early, '{c}' AS columna, CAST({c} AS VARCHAR) AS texto, NULL AS numero FROM sides" for c in reports.DRIFT_TEXTS)
    + """
  UNION ALL SELECT nombre_modelo, early, 'cantidad_vendida', NULL, cantidad_vendida FROM sides
),
counted AS (
  SELECT nombre_modelo, columna, texto, numero, count(*) FILTER (WHERE early) AS a, count(*) FILTER (WHERE NOT early) AS d FROM cells GROUP BY ALL
),
summed AS (
  SELECT *, sum(a) OVER w AS all_a, sum(d) OVER w AS all_d, sum(a) OVER upto AS upto_a, sum(d) OVER upto AS upto_d FROM counted
  WINDOW w AS (PARTITION BY nombre_modelo, columna), upto AS (PARTITION BY nombre_modelo, columna ORDER BY numero)
)
SELECT nombre_modelo, columna, CAST(any_value(all_a) AS BIGINT) AS lineas_antes, CAST(any_value(all_d) AS BIGINT) AS lineas_despues,
       CASE WHEN min(all_a) = 0 OR min(all_d) = 0 THEN NULL WHEN columna = 'cantidad_vendida' THEN max(abs(upto_a / all_a - upto_d / all_d))
            ELSE sum(abs(a / all_a - d / all_d)) / 2 END AS distancia,
       CASE WHEN min(all_a) = 0 OR min(all_d) = 0 OR columna = 'cantidad_vendida' THEN NULL ELSE sum(CASE WHEN a = 0 THEN d ELSE 0 END) / any_value(all_d) END AS nuevos
FROM summed GROUP BY nombre_modelo, columna"""
)


# --- jobs ----------------------------------------------------------------------


def suggestion_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of registered customers that every batch and block serves."""
    data = SalesData(spark, data_dir)
    return reports.suggestion_coverage(data.table("lote_prediccion"), conform_results(data.table("resultado_prediccion")), data.table("clientes"))


def suggestion_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of suggestions that customers bought in the week after each batch."""
    data = SalesData(spark, data_dir)
    return reports.suggestion_uptake(data.table("lote_prediccion"), conform_results(data.table("resultado_prediccion")), data.clean)


def route_order_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product quantities that each branch and route can expect from the latest batches."""
    data = SalesData(spark, data_dir)
    return reports.route_order_plan(data.table("lote_prediccion"), conform_results(data.table("resultado_prediccion")), data.customer_base)


def suggestion_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggestions added, removed or altered between each model's last two completed batches."""
    data = SalesData(spark, data_dir)
    return reports.suggestion_changes(data.table("lote_prediccion"), conform_results(data.table("resultado_prediccion")))


def sales_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far sales since each active version's training differ from those before it."""
    data = SalesData(spark, data_dir)
    return reports.sales_drift(data.table("version_modelo"), data.clean)
