"""Customer segments: k-means on the scaled numeric profile, silhouette, fixed centres."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from restock.operators.blocks import block_count, tiled
from restock.schema import PROFILE_NUMERIC

K_RANGE = range(2, 9)
SEED = 42

#: Customers in a block of the silhouette: a task holds two blocks, and the distances of one strip.
SILHOUETTE_ROWS = 8192
#: Rows and columns of the distances that are held at once, few enough for a core's cache.
STRIP = (64, 2048)


def euclidean_distances(xl: np.ndarray, xr: np.ndarray) -> np.ndarray:
    """Distances between the rows of two arrays, the squares added column by column."""
    sq, term = np.zeros((len(xl), len(xr))), np.empty((len(xl), len(xr)))
    for left, right in zip(xl.T, xr.T):
        np.subtract(left[:, None], right, out=term)
        np.multiply(term, term, out=term)
        sq += term
    return np.sqrt(sq, out=sq)


def assign_to_centres(scaled: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Segment = number of the nearest centre (Euclidean over the five numerics),
    the smaller number on ties. The centres are literals in the expression."""
    dists = []
    for centre in centres:
        sq = None
        for c, v in zip(PROFILE_NUMERIC, centre):
            term = (F.col(c).cast("double") - F.lit(float(v))) * (F.col(c).cast("double") - F.lit(float(v)))
            sq = term if sq is None else sq + term
        dists.append(F.sqrt(sq))
    best = F.lit(0)
    best_d = dists[0]
    for i in range(1, len(dists)):
        better = dists[i] < best_d
        best = F.when(better, F.lit(i)).otherwise(best)
        best_d = F.when(better, dists[i]).otherwise(best_d)
    return scaled.select("cliente_id", best.cast("int").alias("segmento"))


def first_customers_as_centres(scaled: DataFrame, count: int = 4) -> list[list[float]]:
    """Numeric vectors of the ``count`` customers with the smallest ids (a handful of rows)."""
    rows = scaled.orderBy("cliente_id").limit(count).collect()
    return [[float(r[c]) for c in PROFILE_NUMERIC] for r in rows]


def _distance_sums(labels: list[str], segments: list[tuple[str, int]], names: list[str]):
    """For each customer of the left block, the sum of its distances to the right one's members of each segment."""

    def fn(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        xl, xr = left[PROFILE_NUMERIC].to_numpy(np.float64), right[PROFILE_NUMERIC].to_numpy(np.float64)
        member = np.column_stack([right[label].to_numpy() == segment for label, segment in segments]).astype(np.float64)
        sums = np.zeros((len(xl), len(segments)))
        rows, columns = STRIP
        for i in range(0, len(xl), rows):
            for j in range(0, len(xr), columns):
                sums[i : i + rows] += euclidean_distances(xl[i : i + rows], xr[j : j + columns]) @ member[j : j + columns]
        return pd.concat([left[["cliente_id", *labels]], pd.DataFrame(sums, columns=names, index=left.index)], axis=1)

    return fn


def silhouettes(
    spark: SparkSession, points: DataFrame, labels: list[str], *, n: int | None = None, block_rows: int = SILHOUETTE_ROWS
) -> DataFrame:
    """Mean silhouette (plain Euclidean, exact) for each column of ``labels``: (etiqueta, k, silhouette).

    ``points`` has one row per customer: cliente_id, the label columns, each with few segments, and
    the five scaled numerics. Distances are measured once for all labelings, tile by tile, and only
    one row of sums per customer leaves a tile.
    """
    pts = points.select("cliente_id", *[F.col(c).cast("int").alias(c) for c in labels], *PROFILE_NUMERIC)
    sizes = {label: dict(sorted(tuple(row) for row in pts.groupBy(label).count().collect())) for label in labels}
    segments = [(label, segment) for label in labels for segment in sizes[label]]
    if not segments:
        return spark.createDataFrame([], "etiqueta string, k int, silhouette double")
    if n is None:
        n = sum(sizes[labels[0]].values())
    names = [f"suma_{i}" for i in range(len(segments))]
    schema = T.StructType([*pts.select("cliente_id", *labels).schema, *[T.StructField(name, T.DoubleType()) for name in names]])
    tiles = tiled(pts, pts, "cliente_id", block_count(spark, n, block_rows), _distance_sums(labels, segments, names), schema)
    sums = tiles.groupBy("cliente_id", *labels).agg(*[F.sum(name).alias(name) for name in names])

    def value(label: str) -> F.Column:
        own, others = F.lit(None).cast("double"), []
        for name, (of, segment) in zip(names, segments):
            if of == label:
                # A customer is at distance 0 from itself, so only the count needs to leave it out.
                size, inside = sizes[label][segment], F.col(label) == segment
                own = F.when(inside, F.try_divide(F.col(name), F.lit(size - 1))).otherwise(own)
                others.append(F.when(~inside, F.col(name) / size))
        other = F.array_min(F.array(*others))
        return F.when(own.isNull() | (F.greatest(own, other) == 0), F.lit(0.0)).otherwise((other - own) / F.greatest(own, other))

    means = sums.agg(*[F.avg(value(label)).alias(label) for label in labels])
    found = [F.struct(F.lit(label).alias("etiqueta"), F.lit(len(sizes[label])).alias("k"), F.col(label).alias("silhouette")) for label in labels]
    return means.select(F.inline(F.array(*found)))


def silhouette(spark: SparkSession, points: DataFrame, **kw) -> DataFrame:
    """Mean silhouette of the labels in segmento; one row (k, silhouette)."""
    return silhouettes(spark, points, ["segmento"], **kw).drop("etiqueta")


def check_segments(points: DataFrame) -> int:
    k = points.select("segmento").distinct().count()
    if k < 2:
        raise ValueError("the silhouette needs at least two segments")
    return k


def _assembled(points: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=PROFILE_NUMERIC, outputCol="features").transform(
        points.select("cliente_id", *[F.col(c).cast("double").alias(c) for c in PROFILE_NUMERIC])
    )


# Lloyd iterations stop when no centre moves more than this: assignments are then
# a fixed point up to points within this distance of a boundary.
KMEANS_TOL = 1e-6


#: Customers in a partition of the fit, about.
FIT_ROWS = 100_000


def _in_order(points: DataFrame) -> DataFrame:
    """``points`` dealt and sorted by customer alone, so that a fit adds them in the same order
    however they were stored."""
    return points.repartition(-(-points.count() // FIT_ROWS) or 1, "cliente_id").sortWithinPartitions("cliente_id")


def fit_kmeans(points: DataFrame, k: int, seed: int = SEED, max_iter: int = 300):
    """k-means with the k-means|| start (the distributed k-means++), run to convergence."""
    return KMeans(k=k, seed=seed, initMode="k-means||", maxIter=max_iter, tol=KMEANS_TOL, featuresCol="features").fit(
        _assembled(_in_order(points))
    )


def kmeans_labels(model, points: DataFrame) -> DataFrame:
    """Labels of a fitted model, renumbered 0..k'-1 in centre order (no unused label)."""
    labelled = model.transform(_assembled(points)).select("cliente_id", F.col("prediction").cast("int").alias("p"))
    used = sorted(r["p"] for r in labelled.select("p").distinct().collect())
    mapping = F.create_map(*[x for i, p in enumerate(used) for x in (F.lit(p), F.lit(i))])
    return labelled.select("cliente_id", mapping[F.col("p")].cast("int").alias("segmento"))


def choose_k(spark: SparkSession, sample_points: DataFrame, k_range=K_RANGE, seed: int = SEED, parallelism: int = 4) -> tuple[int, float]:
    """The k in ``k_range`` whose k-means labels have the highest silhouette (smaller k on ties).

    The candidate fits are independent, so they run as concurrent Spark jobs; one pass over
    the distances then rates all of them.
    """
    sample_points = sample_points.select("cliente_id", *PROFILE_NUMERIC).persist(StorageLevel.MEMORY_AND_DISK)
    m = sample_points.count()
    ks = [k for k in k_range if k <= m]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        models = list(pool.map(lambda k: fit_kmeans(sample_points, k, seed), ks))
    labelled = _assembled(sample_points)
    for k, model in zip(ks, models):
        labelled = model.setPredictionCol(f"k{k}").transform(labelled)
    found = silhouettes(spark, labelled.drop("features"), [f"k{k}" for k in ks], n=m).where("k > 1").collect() if ks else []
    sample_points.unpersist()
    if not found:
        raise ValueError("no segmentation with at least two segments exists for these customers")
    best = min(found, key=lambda r: (-r["silhouette"], int(r["etiqueta"][1:])))
    return int(best["etiqueta"][1:]), best["silhouette"]


def kmeans_segments(points: DataFrame, k: int, seed: int = SEED) -> DataFrame:
    """Segment every customer with k-means fitted on all of them."""
    model = fit_kmeans(points, k, seed)
    return kmeans_labels(model, points)
