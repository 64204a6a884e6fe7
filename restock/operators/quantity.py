"""The quantity model: training rows, ordinal encoding, random forest, search, scoring.

Training rows are one per (customer, product), built with one grouped
aggregation over the enriched lines. The search draws grid points and scores each by
k-fold RMSE, the folds and the tuning sample being decided by hashes of the
row keys so that any recomputation sees the same rows.
"""

from __future__ import annotations

import itertools
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restock.functions import first_non_null_by, round_half_even
from restock.operators import forest
from restock.operators.features import POSITION
from restock.operators.sampling import smallest_by_hash
from restock.schema import CAT_FEATURES, RF_FEATURES, RF_TARGET, UNKNOWN_CATEGORY

SEED = 42
# Value given to a missing numeric feature (the forest needs complete vectors).
MISSING = -1.0

# Search space of the forest, as (name, values).
GRID = [
    ("n_estimators", [100, 200, 300, 500]),
    ("max_depth", [None, 5, 10, 15, 20]),
    ("max_features", ["sqrt", "log2", "0.5", "0.8"]),
    ("min_samples_split", [2, 5, 10]),
    ("min_samples_leaf", [1, 2, 4]),
]
SEARCH_DRAWS = 10
SEARCH_FOLDS = 3
SAMPLE_FRACTION = 0.30

FIRST_KNOWN = [
    "nombre_producto",
    "marca",
    "linea_producto",
    "clasificacion_cliente",
    "ruta_id",
    "zona_id",
    "sucursal",
]
TRAINING_COLUMNS = [
    "cliente_id",
    "producto_id",
    "nombre_producto",
    "cantidad_vendida",
    "promedio_historico",
    "promedio_ultimas_3",
    "dias_entre_compras",
    "dias_desde_ultima_compra",
    "dia_semana",
    "mes",
    "marca",
    "linea_producto",
    "clasificacion_cliente",
    "ruta_id",
    "zona_id",
    "sucursal",
    "segmento",
    "num_productos_distintos",
    "importe_total_cliente",
    "frecuencia_promedio_cliente",
    "cantidad_productos_comprados",
]


def rf_training_set(lines: DataFrame, totals: DataFrame, segments: DataFrame | None) -> DataFrame:
    """One training row per (customer, product) of the enriched lines.

    Means over the pair's lines; promedio_ultimas_3, dia_semana and mes of its last
    line; first non-null descriptive values; the customer's totals and segment
    (-1 without one). Totals and segment are per customer, so they are joined at
    pair level instead of being carried on every line.
    """
    pos = F.col(POSITION)
    pairs = lines.groupBy("cliente_id", "producto_id").agg(
        F.avg("cantidad_vendida").alias("cantidad_vendida"),
        F.avg("promedio_historico").alias("promedio_historico"),
        F.avg(F.col("dias_entre_compras").cast("double")).alias("dias_entre_compras"),
        F.avg(F.col("dias_desde_ultima_compra").cast("double")).alias("dias_desde_ultima_compra"),
        F.max_by(F.struct("promedio_ultimas_3", "dia_semana", "mes"), pos).alias("_u"),
        *[first_non_null_by(c, pos).alias(c) for c in FIRST_KNOWN],
    )
    out = pairs.join(totals, "cliente_id", "left")
    if segments is not None:
        out = out.join(segments.select("cliente_id", F.col("segmento").cast("int").alias("segmento")), "cliente_id", "left")
        seg = F.coalesce(F.col("segmento"), F.lit(-1))
    else:
        seg = F.lit(-1)
    return out.select(
        *[
            F.col(f"_u.{c}").alias(c)
            if c in ("promedio_ultimas_3", "dia_semana", "mes")
            else (seg.cast("int").alias("segmento") if c == "segmento" else F.col(c))
            for c in TRAINING_COLUMNS
        ]
    )


def ordinal_dictionary(training: DataFrame) -> DataFrame:
    """(columna, valor, codigo): distinct training values of each text feature, null
    as 'DESCONOCIDO', numbered 0..n-1 in code-point order."""
    parts = None
    for c in CAT_FEATURES:
        part = training.select(
            F.lit(c).alias("columna"), F.coalesce(F.col(c), F.lit(UNKNOWN_CATEGORY)).alias("valor")
        ).distinct()
        parts = part if parts is None else parts.unionByName(part)
    w = Window.partitionBy("columna").orderBy("valor")
    return parts.withColumn("codigo", (F.dense_rank().over(w) - 1).cast("int"))


def encode(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace each text feature by its code: null -> 'DESCONOCIDO' first, unseen -> -1."""
    out = rows
    for c in CAT_FEATURES:
        codes = dictionary.where(F.col("columna") == c).select(
            F.col("valor").alias(f"_v_{c}"), F.col("codigo").alias(f"_c_{c}")
        )
        out = out.withColumn(f"_v_{c}", F.coalesce(F.col(c), F.lit(UNKNOWN_CATEGORY))).join(
            codes, f"_v_{c}", "left"
        )
        out = out.withColumn(c, F.coalesce(F.col(f"_c_{c}"), F.lit(-1)).cast("double")).drop(f"_v_{c}", f"_c_{c}")
    return out


def numeric(encoded: DataFrame, features: list[str] = RF_FEATURES) -> DataFrame:
    """The encoded rows with every feature as a double; a missing value becomes -1."""
    return encoded.select(
        *[c for c in encoded.columns if c not in features],
        *[F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(c) for c in features],
    )


def with_label(training: DataFrame) -> DataFrame:
    return training.withColumn("label", F.coalesce(F.col(RF_TARGET), F.lit(0.0)))


@dataclass(frozen=True)
class ForestParams:
    n_estimators: int
    max_depth: int | None
    max_features: str
    min_samples_split: int
    min_samples_leaf: int

    @property
    def limits(self) -> forest.TreeLimits:
        return forest.TreeLimits(self.max_depth, self.max_features, self.min_samples_split, self.min_samples_leaf)


def grid_points() -> list[ForestParams]:
    names = [n for n, _ in GRID]
    return [ForestParams(**dict(zip(names, values))) for values in itertools.product(*[v for _, v in GRID])]


def drawn_points(draws: int = SEARCH_DRAWS, seed: int = SEED) -> list[ForestParams]:
    """``draws`` distinct grid points chosen with a seeded generator."""
    grid = grid_points()
    idx = np.random.default_rng(seed).choice(len(grid), size=min(draws, len(grid)), replace=False)
    return [grid[i] for i in sorted(int(i) for i in idx)]


def row_key(df: DataFrame) -> F.Column:
    return F.concat_ws("|", F.col("cliente_id").cast("string"), F.col("producto_id"))


def tuning_rows(training: DataFrame, fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """Reproducible share of the training rows: smallest MD5 of the row key."""
    keyed = training.withColumn("_k", row_key(training))
    n = keyed.count()
    chosen = smallest_by_hash(keyed.select("_k"), "_k", round(fraction * n), n=n)
    return keyed.join(chosen, "_k", "left_semi").drop("_k")


def learning_rows(training: DataFrame, dictionary: DataFrame, features: list[str] = RF_FEATURES) -> DataFrame:
    """Key, label and numeric features of the training rows, as forests are fitted on."""
    keyed = with_label(training).withColumn("key", F.xxhash64(row_key(training), F.lit(SEED)))
    return numeric(encode(keyed, dictionary), features).select("key", "label", *features)


def rf_search(spark: SparkSession, training: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Random search over the grid, scored by k-fold RMSE on the tuning rows."""
    sample = learning_rows(tuning_rows(training), dictionary).withColumn("fold", F.pmod(F.xxhash64("key"), F.lit(SEARCH_FOLDS)).cast("int")).cache()
    points = drawn_points()
    scores = forest.cross_validated(sample, RF_FEATURES, [(p.n_estimators, p.limits) for p in points], SEARCH_FOLDS, SEED)
    sample.unpersist()
    best = int(np.argmin(scores))
    rows = [(*asdict(p).values(), s, i == best) for i, (p, s) in enumerate(zip(points, scores))]
    return spark.createDataFrame(
        rows,
        "n_estimators int, max_depth int, max_features string, min_samples_split int, min_samples_leaf int, "
        "rmse_cv double, elegido boolean",
    )


def chosen_params(search: DataFrame) -> ForestParams:
    row = search.where("elegido").first()
    return ForestParams(
        row["n_estimators"], row["max_depth"], row["max_features"], row["min_samples_split"], row["min_samples_leaf"]
    )


def fit_forest(training: DataFrame, dictionary: DataFrame, params: ForestParams, features: list[str] = RF_FEATURES) -> forest.Forest:
    """The quantity forest with one point of the grid."""
    return forest.fit(learning_rows(training, dictionary, features), features, params.n_estimators, params.limits, SEED)


def predict(model: forest.Forest, rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Rows with the model's raw prediction in ``prediccion``."""
    return model.transform(numeric(encode(rows, dictionary), model.features))


def suggested_quantity(model: forest.Forest, features_rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(customer, product, cantidad_sugerida): prediction floored at 0, 2 decimals half to even."""
    pred = predict(model, features_rows.select("cliente_id", "producto_id", *RF_FEATURES), dictionary)
    return pred.select(
        "cliente_id",
        "producto_id",
        round_half_even(F.greatest(F.col("prediccion"), F.lit(0.0)), 2).alias("cantidad_sugerida"),
    )
