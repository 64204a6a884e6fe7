"""Jobs over the sales history: cleaning, enrichment, customer totals and profiles.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results as DuckDB SQL over the
raw tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restock.operators import cleaning
from restock.operators import features as feat
from restock.plans.context import SalesData

# --- the same results stated as DuckDB SQL ------------------------------------

ORD_SQL = (
    "cliente_id, producto_id, fecha_venta, nombre_producto NULLS FIRST, cantidad_vendida, "
    "linea_producto NULLS FIRST, marca NULLS FIRST, clasificacion_cliente NULLS FIRST, "
    "sucursal NULLS FIRST, ruta_id NULLS FIRST, zona_id NULLS FIRST, nombre_ruta NULLS FIRST, "
    "nombre_zona NULLS FIRST, vendedor NULLS FIRST"
)
ORD_DESC_SQL = ", ".join(
    part.replace(" NULLS FIRST", "") + " DESC NULLS LAST" for part in ORD_SQL.split(", ")
)

CLEAN_CTE = """
clean AS (
  SELECT CAST(FechaVenta AS TIMESTAMP) AS fecha_venta, ID_Cliente AS cliente_id, ID_Producto AS producto_id,
         Producto AS nombre_producto, CantidadVendida AS cantidad_vendida, LineaProducto AS linea_producto,
         Marca AS marca, ClasificacionCliente AS clasificacion_cliente, Sucursal AS sucursal,
         ID_Ruta AS ruta_id, ID_Zona AS zona_id, Nombre_Ruta AS nombre_ruta, Nombre_Zona AS nombre_zona,
         Vendedor AS vendedor
  FROM historial_ventas
  WHERE FechaVenta IS NOT NULL AND ID_Cliente IS NOT NULL AND ID_Producto IS NOT NULL
    AND CantidadVendida IS NOT NULL
)"""

LINES_CTE = (
    CLEAN_CTE
    + """,
lines AS (
  SELECT *,
    lag(fecha_venta) OVER w AS fecha_anterior,
    CAST(coalesce(floor((epoch_us(fecha_venta) - epoch_us(lag(fecha_venta) OVER w)) / 86400000000.0), 0) AS INTEGER)
      AS dias_entre_compras,
    avg(cantidad_vendida) OVER (PARTITION BY cliente_id, producto_id) AS promedio_historico,
    avg(cantidad_vendida) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS promedio_ultimas_3,
    CAST(floor((epoch_us((SELECT max(fecha_venta) FROM clean))
                - epoch_us(max(fecha_venta) OVER (PARTITION BY cliente_id, producto_id))) / 86400000000.0) AS INTEGER)
      AS dias_desde_ultima_compra,
    CAST(isodow(fecha_venta) - 1 AS INTEGER) AS dia_semana,
    CAST(month(fecha_venta) AS INTEGER) AS mes,
    row_number() OVER w AS pos
  FROM clean
  WINDOW w AS (PARTITION BY cliente_id, producto_id ORDER BY """
    + ORD_SQL
    + """)
)"""
)

TOTALS_CTE = """
totals AS (
  SELECT cliente_id, CAST(count(DISTINCT producto_id) AS BIGINT) AS num_productos_distintos,
         sum(cantidad_vendida) AS importe_total_cliente,
         avg(dias_entre_compras) AS frecuencia_promedio_cliente,
         CAST(count(*) AS BIGINT) AS cantidad_productos_comprados
  FROM lines GROUP BY cliente_id
)"""

DERIVED_CTE = (
    LINES_CTE
    + ","
    + TOTALS_CTE
    + """,
derived AS (
  SELECT l.* EXCLUDE (pos), t.num_productos_distintos, t.importe_total_cliente, t.frecuencia_promedio_cliente,
         t.cantidad_productos_comprados
  FROM lines l JOIN totals t USING (cliente_id)
)"""
)

PROFILE_CTE = """
profile AS (
  SELECT cliente_id,
    avg(cantidad_vendida) AS cantidad_media,
    avg(promedio_historico) AS promedio_historico_medio,
    coalesce(avg(CASE WHEN dias_entre_compras > 0 THEN CAST(dias_entre_compras AS DOUBLE) END), 0.0) AS frecuencia_compra,
    CAST(count(DISTINCT producto_id) AS BIGINT) AS productos_distintos,
    CAST(count(DISTINCT mes) AS BIGINT) AS meses_distintos,
    arg_min(clasificacion_cliente, ord_key) FILTER (WHERE clasificacion_cliente IS NOT NULL) AS clasificacion_cliente,
    arg_min(sucursal, ord_key) FILTER (WHERE sucursal IS NOT NULL) AS sucursal,
    arg_min(ruta_id, ord_key) FILTER (WHERE ruta_id IS NOT NULL) AS ruta_id,
    arg_min(zona_id, ord_key) FILTER (WHERE zona_id IS NOT NULL) AS zona_id
  FROM (SELECT *, row_number() OVER (ORDER BY """ + ORD_SQL + """) AS ord_key FROM lines)
  GROUP BY cliente_id
)"""

SCALED_CTE = """
stats AS (
  SELECT avg(cantidad_media) AS m1, stddev_pop(cantidad_media) AS s1,
         avg(promedio_historico_medio) AS m2, stddev_pop(promedio_historico_medio) AS s2,
         avg(frecuencia_compra) AS m3, stddev_pop(frecuencia_compra) AS s3,
         avg(CAST(productos_distintos AS DOUBLE)) AS m4, stddev_pop(CAST(productos_distintos AS DOUBLE)) AS s4,
         avg(CAST(meses_distintos AS DOUBLE)) AS m5, stddev_pop(CAST(meses_distintos AS DOUBLE)) AS s5
  FROM profile
),
scaled AS (
  SELECT p.cliente_id,
    (p.cantidad_media - m1) / CASE WHEN s1 = 0 OR s1 IS NULL THEN 1 ELSE s1 END AS cantidad_media,
    (p.promedio_historico_medio - m2) / CASE WHEN s2 = 0 OR s2 IS NULL THEN 1 ELSE s2 END AS promedio_historico_medio,
    (p.frecuencia_compra - m3) / CASE WHEN s3 = 0 OR s3 IS NULL THEN 1 ELSE s3 END AS frecuencia_compra,
    (p.productos_distintos - m4) / CASE WHEN s4 = 0 OR s4 IS NULL THEN 1 ELSE s4 END AS productos_distintos,
    (p.meses_distintos - m5) / CASE WHEN s5 = 0 OR s5 IS NULL THEN 1 ELSE s5 END AS meses_distintos,
    p.clasificacion_cliente, p.sucursal, p.ruta_id, p.zona_id
  FROM profile p, stats
)"""

SLIM_SELECT = (
    "cliente_id, producto_id, nombre_producto, fecha_venta, cantidad_vendida, dias_entre_compras, marca, "
    "linea_producto, clasificacion_cliente, sucursal, ruta_id, zona_id, dia_semana"
)

CLEAN_HISTORY_SQL = "WITH " + CLEAN_CTE + "\nSELECT * FROM clean"

CLEAN_STATS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS filas_leidas,
       CAST(count(*) FILTER (WHERE FechaVenta IS NULL OR ID_Cliente IS NULL OR ID_Producto IS NULL
                                   OR CantidadVendida IS NULL) AS BIGINT) AS filas_eliminadas,
       CAST(count(*) FILTER (WHERE FechaVenta IS NOT NULL AND ID_Cliente IS NOT NULL AND ID_Producto IS NOT NULL
                                   AND CantidadVendida IS NOT NULL) AS BIGINT) AS filas_utiles
FROM historial_ventas"""

DERIVED_FEATURES_SQL = "WITH " + DERIVED_CTE + "\nSELECT * FROM derived"

CUSTOMER_TOTALS_SQL = "WITH " + LINES_CTE + "," + TOTALS_CTE + "\nSELECT * FROM totals"

CUSTOMER_PROFILE_SQL = "WITH " + LINES_CTE + "," + PROFILE_CTE + "\nSELECT * FROM profile"

PROFILE_SCALED_SQL = "WITH " + LINES_CTE + "," + PROFILE_CTE + "," + SCALED_CTE + "\nSELECT * FROM scaled"

REFERENCE_DATE_SQL = (
    "WITH "
    + CLEAN_CTE
    + "\nSELECT max(fecha_venta) AS fecha_max, CAST(month(max(fecha_venta)) AS INTEGER) AS mes FROM clean"
)

HISTORY_SLIM_SQL = "WITH " + LINES_CTE + "\nSELECT " + SLIM_SELECT + " FROM lines"


# --- jobs ----------------------------------------------------------------------


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines under internal names, without lines missing a key value."""
    return SalesData(spark, data_dir).clean


def clean_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, removed and kept by the cleaning step (one row)."""
    return cleaning.clean_stats(SalesData(spark, data_dir).raw)


def derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean line with gap, moving-average, recency, calendar and customer features."""
    return SalesData(spark, data_dir).derived


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: distinct products, total quantity, mean gap, line count."""
    return SalesData(spark, data_dir).totals


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One behaviour profile per customer."""
    return SalesData(spark, data_dir).profile


def profile_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles with the five numeric habits standardised over all customers."""
    return SalesData(spark, data_dir).scaled


def reference_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest sale time of the clean history and its month."""
    return feat.reference_date(SalesData(spark, data_dir).clean)
