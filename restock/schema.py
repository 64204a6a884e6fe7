"""Column names, schemas and the row order shared by every job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Source column name of the sales feed -> internal name, in feed order.
SOURCE_RENAMES = {
    "FechaVenta": "fecha_venta",
    "ID_Cliente": "cliente_id",
    "ID_Producto": "producto_id",
    "Producto": "nombre_producto",
    "CantidadVendida": "cantidad_vendida",
    "LineaProducto": "linea_producto",
    "Marca": "marca",
    "ClasificacionCliente": "clasificacion_cliente",
    "Sucursal": "sucursal",
    "ID_Ruta": "ruta_id",
    "ID_Zona": "zona_id",
    "Nombre_Ruta": "nombre_ruta",
    "Nombre_Zona": "nombre_zona",
    "Vendedor": "vendedor",
}

HISTORY_TYPES = {
    "fecha_venta": T.TimestampType(),
    "cliente_id": T.LongType(),
    "producto_id": T.StringType(),
    "nombre_producto": T.StringType(),
    "cantidad_vendida": T.DoubleType(),
    "linea_producto": T.StringType(),
    "marca": T.StringType(),
    "clasificacion_cliente": T.StringType(),
    "sucursal": T.StringType(),
    "ruta_id": T.IntegerType(),
    "zona_id": T.IntegerType(),
    "nombre_ruta": T.StringType(),
    "nombre_zona": T.StringType(),
    "vendedor": T.StringType(),
}

HISTORY_COLUMNS = list(HISTORY_TYPES)

# Typed schema of the feed under its source names (CSV and stream reads).
SOURCE_SCHEMA = T.StructType(
    [T.StructField(src, HISTORY_TYPES[dst], True) for src, dst in SOURCE_RENAMES.items()]
)
HISTORY_SCHEMA = T.StructType([T.StructField(c, t, True) for c, t in HISTORY_TYPES.items()])

# A line is unusable without these four values.
KEY_COLUMNS = ["fecha_venta", "cliente_id", "producto_id", "cantidad_vendida"]

# The total row order of the history: customer, product, sale time, then every
# other column in feed order. Rows equal on all of them are identical, so any
# first/last/previous taken in this order is deterministic.
ORD_COLUMNS = ["cliente_id", "producto_id", "fecha_venta"] + [
    c for c in HISTORY_COLUMNS if c not in ("cliente_id", "producto_id", "fecha_venta")
]

# Columns of the history kept for scoring (the per-version history artifact).
SLIM_COLUMNS = [
    "cliente_id",
    "producto_id",
    "nombre_producto",
    "fecha_venta",
    "cantidad_vendida",
    "dias_entre_compras",
    "marca",
    "linea_producto",
    "clasificacion_cliente",
    "sucursal",
    "ruta_id",
    "zona_id",
    "dia_semana",
]

# Features of the quantity model, in model order.
RF_FEATURES = [
    "nombre_producto",
    "marca",
    "linea_producto",
    "clasificacion_cliente",
    "sucursal",
    "ruta_id",
    "zona_id",
    "promedio_historico",
    "promedio_ultimas_3",
    "dias_entre_compras",
    "dias_desde_ultima_compra",
    "dia_semana",
    "mes",
    "segmento",
    "num_productos_distintos",
    "importe_total_cliente",
    "frecuencia_promedio_cliente",
    "cantidad_productos_comprados",
]
# The text features among them, encoded as ordinals.
CAT_FEATURES = ["nombre_producto", "marca", "linea_producto", "clasificacion_cliente", "sucursal"]
RF_TARGET = "cantidad_vendida"
UNKNOWN_CATEGORY = "DESCONOCIDO"

# Customer profile: numeric habits and first-known categorical attributes.
PROFILE_NUMERIC = [
    "cantidad_media",
    "promedio_historico_medio",
    "frecuencia_compra",
    "productos_distintos",
    "meses_distintos",
]
PROFILE_CATEGORICAL = ["clasificacion_cliente", "sucursal", "ruta_id", "zona_id"]

# Names of the suggestion blocks in a response.
SOURCE_KNN = "knn_xgb"
SOURCE_RULES = "apriori_xgb"
SOURCE_HIGHLIGHTED = "destacados"

# Scoring defaults.
DEFAULT_CANTIDAD_MINIMA = 1
DEFAULT_TOP_N = 50
DEFAULT_PORCENTAJE_PARETO = 20

RESPONSE_COLUMNS = [
    "cliente_id",
    "producto_id",
    "fuente",
    "cantidad_sugerida",
    "score",
    "posicion",
    "complementos",
]
RESULT_COLUMNS = ["lote_prediccion_id"] + RESPONSE_COLUMNS


def ord_cols(*, descending: bool = False) -> list[Column]:
    """ORD as sort expressions (nulls first ascending; reversed when descending)."""
    if descending:
        return [F.col(c).desc_nulls_last() for c in ORD_COLUMNS]
    return [F.col(c).asc_nulls_first() for c in ORD_COLUMNS]


def ord_struct(prefix: list[str] | None = None) -> Column:
    """ORD as one comparable struct, optionally led by extra columns."""
    cols = list(prefix or []) + ORD_COLUMNS
    return F.struct(*[F.col(c) for c in cols])
