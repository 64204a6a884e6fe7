"""Purchase-behaviour features of the clean history.

Line features are computed with windows partitioned by (customer, product), so a very
large account spreads over as many tasks as it has products, and a pair with very many
lines over slices of time. Values of a customer are joined to its lines by (customer,
product) as well, so lines are dealt once and no task gets all lines of one account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.functions import floor_days, weekday_monday0
from restock.schema import HISTORY_COLUMNS, ORD_COLUMNS, SLIM_COLUMNS, ord_cols
from restock.session import materialize

PAIR = ["cliente_id", "producto_id"]

# Position of a line within its (customer, product) in ORD. Copies of one line tie
# on every ORD column but get different gaps and moving means; the position says
# which copy came later. Internal: not part of any published result.
POSITION = "_pos"

# The gap of a line when lines of one instant stand in any order. Over all lines of a
# pair these gaps are the same numbers as dias_entre_compras, but they take no more than
# the sale time to find, so sums and means read fewer columns. Internal as well.
GAP = "_dias"

# The columns that lead ORD: lines sorted in ORD need no other sort for windows by time.
BY_TIME = ORD_COLUMNS[:3]


#: Lines of a pair up to which one task works on its whole history.
SLICE_ROWS = 1_000_000


def max_sale_micros(history: DataFrame) -> int | None:
    """Latest sale time of a history as epoch microseconds (one small aggregate)."""
    return history.agg(F.max(F.unix_micros("fecha_venta"))).first()[0]


def micros_literal(micros: int | None) -> F.Column:
    if micros is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit(micros))


def line_features(clean: DataFrame, max_micros: int | None = None, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Add the per-line features computed within each (customer, product) in ORD.

    fecha_anterior, dias_entre_compras (floored whole days, 0 on the first line),
    promedio_historico (pair mean), promedio_ultimas_3 (mean of this and up to two
    previous lines), dias_desde_ultima_compra (pair's last sale to the history's
    last sale), dia_semana (Monday = 0) and mes.

    The history of a pair with over ``slice_rows`` lines is cut into slices of time, each
    for a task of its own: see :func:`_sliced`.
    """
    if max_micros is None:
        max_micros = max_sale_micros(clean)
    whole = Window.partitionBy(*PAIR).orderBy(*BY_TIME).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ordinary = clean.select(*HISTORY_COLUMNS)
    pairs = clean.groupBy(*PAIR).agg(
        F.count("*").alias("_n"), F.avg("cantidad_vendida").alias("_media"), F.max("fecha_venta").alias("_ultima")
    )
    large = pairs.where(F.col("_n") > slice_rows)
    if large.isEmpty():
        return _with_features(ordinary, PAIR, F.avg("cantidad_vendida").over(whole), F.max("fecha_venta").over(whole), max_micros)
    large = materialize(large, "large-pairs")
    few = _with_features(
        ordinary.join(large, PAIR, "left_anti"), PAIR, F.avg("cantidad_vendida").over(whole), F.max("fecha_venta").over(whole), max_micros
    )
    lines = _sliced(ordinary.join(large, PAIR), slice_rows)
    many = _with_features(lines, [*PAIR, "_tramo"], F.col("_media"), F.col("_ultima"), max_micros, ["_tramo", "_previa"])
    # A slice comes after all lines of earlier ones.
    position = F.shiftleft(F.col("_tramo").cast("bigint"), 40) + F.col(POSITION)
    return few.unionByName(many.where(~F.col("_previa")).withColumn(POSITION, position).drop("_tramo", "_previa"))


def _with_features(lines: DataFrame, group: list[str], mean: Column, latest: Column, max_micros: int | None, more: list[str] | None = None) -> DataFrame:
    """``lines`` with their features, previous lines being those of the same ``group``."""
    w = Window.partitionBy(*group).orderBy(*ord_cols())
    prev = F.lag("fecha_venta").over(w)
    earlier = F.lag("fecha_venta").over(Window.partitionBy(*group).orderBy(*BY_TIME))
    return lines.select(
        *HISTORY_COLUMNS,
        *(more or []),
        prev.alias("fecha_anterior"),
        F.coalesce(floor_days(F.col("fecha_venta"), prev), F.lit(0)).alias("dias_entre_compras"),
        mean.alias("promedio_historico"),
        F.avg("cantidad_vendida").over(w.rowsBetween(-2, 0)).alias("promedio_ultimas_3"),
        floor_days(micros_literal(max_micros), latest).alias("dias_desde_ultima_compra"),
        weekday_monday0(F.col("fecha_venta")).alias("dia_semana"),
        F.month("fecha_venta").cast("int").alias("mes"),
        F.row_number().over(w).alias(POSITION),
        F.coalesce(floor_days(F.col("fecha_venta"), earlier), F.lit(0)).alias(GAP),
    )


def _sliced(lines: DataFrame, slice_rows: int) -> DataFrame:
    """``lines`` of large pairs with the slice of time each is in (_tramo).

    The two lines before a slice are repeated in it, marked _previa, as all that its own
    lines need of the past. Lines of one instant stay in one slice.
    """
    moment = F.unix_micros("fecha_venta")
    parts = F.ceil(F.max("_n") / slice_rows).cast("int")
    bounds = lines.groupBy(*PAIR).agg(F.percentile_approx(moment, [i / 100 for i in range(1, 100)], 1000).alias("_cortes"), parts.alias("_partes"))
    every = F.greatest(F.lit(1), F.floor(F.lit(100) / F.col("_partes"))).cast("int")
    chosen = materialize(bounds.withColumn("_cortes", F.array_distinct(F.filter("_cortes", lambda cut, i: (i + 1) % every == 0))), "slice-bounds")
    placed = lines.join(chosen, PAIR).withColumn("_tramo", F.size(F.filter("_cortes", lambda cut: cut < moment))).drop("_cortes", "_partes")
    placed = materialize(placed, "sliced-lines")

    from_end = Window.partitionBy(*PAIR, "_tramo").orderBy(*ord_cols(descending=True))
    ends = placed.withColumn("_final", F.row_number().over(from_end)).where(F.col("_final") <= 2)
    along = Window.partitionBy(*PAIR).orderBy("_tramo", F.desc("_final"))
    one, two = (F.lead("_tramo", i).over(along) for i in (1, 2))
    # Of the ends in a row, the two before the first one of a slice are those it needs.
    needed = ends.withColumn("_para", F.array_compact(F.array(F.when(one != F.col("_tramo"), one), F.when(two != one, two))))
    carried = needed.withColumn("_tramo", F.explode("_para")).drop("_para", "_final")
    return placed.withColumn("_previa", F.lit(False)).unionByName(carried.withColumn("_previa", F.lit(True)))


def customer_totals(lines: DataFrame) -> DataFrame:
    """Per customer: distinct products, total quantity, mean gap (zeros included), lines."""
    pairs = lines.groupBy(*PAIR).agg(
        F.sum("cantidad_vendida").alias("s_q"), F.sum(F.col(GAP).cast("double")).alias("s_gap"), F.count(F.lit(1)).alias("n")
    )
    return pairs.groupBy("cliente_id").agg(
        F.count("producto_id").alias("num_productos_distintos"),
        F.sum("s_q").alias("importe_total_cliente"),
        (F.sum("s_gap") / F.sum("n")).alias("frecuencia_promedio_cliente"),
        F.sum("n").alias("cantidad_productos_comprados"),
    )


def with_customer_values(lines: DataFrame, values: DataFrame) -> DataFrame:
    """``lines`` with the columns of ``values``, which has a row for each customer; null where it has none."""
    pairs = lines.select(*PAIR).distinct().join(values, "cliente_id")
    return lines.join(pairs, PAIR, "left")


def lines_of(history: DataFrame, customers: DataFrame) -> DataFrame:
    """The lines of ``customers`` (cliente_id)."""
    return history.join(history.select(*PAIR).distinct().join(customers, "cliente_id", "left_semi"), PAIR, "left_semi")


def with_totals(lines: DataFrame, totals: DataFrame) -> DataFrame:
    """Enriched lines with the :func:`customer_totals` of their customers."""
    return with_customer_values(lines, totals).select(
        *[c for c in lines.columns if c not in (POSITION, GAP)],
        "num_productos_distintos",
        "importe_total_cliente",
        "frecuencia_promedio_cliente",
        "cantidad_productos_comprados",
    )


def derived_features(clean: DataFrame, max_micros: int | None = None) -> DataFrame:
    """Every clean line with its line features and its customer's totals."""
    lines = line_features(clean, max_micros)
    return with_totals(lines, customer_totals(lines))


def history_slim(lines: DataFrame) -> DataFrame:
    """The 13 history columns kept for scoring."""
    return lines.select(*SLIM_COLUMNS)


def reference_date(history: DataFrame) -> DataFrame:
    """One row: the latest sale time of the history and its month."""
    return history.agg(F.max("fecha_venta").alias("fecha_max")).select(
        "fecha_max", F.month("fecha_max").cast("int").alias("mes")
    )


def reference_month(max_micros: int | None) -> int | None:
    if max_micros is None:
        return None
    return (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=max_micros)).month

