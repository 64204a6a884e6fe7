"""Similar customers by cosine distance between behaviour profiles.

A customer's vector is its five scaled numerics followed by one one-hot block per
categorical attribute (class, branch, route, zone, segment; text, null as '0').
With one-hot blocks the dot product is the numeric dot product plus the number of
equal attributes, and the squared norm is the numeric one plus 5, so vectors are
never materialised in one-hot form.

Exact search puts customers in cells around sampled ones (:class:`Cells`), compares
each customer with its own cell, and then only with cells whose distance bound lets them
hold a nearer one. How many those are depends on how clustered the profiles are; for very
large customer counts :func:`knn_neighbors_approx` bounds the work per customer.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from restock.operators.blocks import DEFAULT_BLOCK_ROWS, matched, tiled
from restock.schema import PROFILE_CATEGORICAL, PROFILE_NUMERIC
from restock.session import materialize, ship_package

NUM = [f"x{i}" for i in range(len(PROFILE_NUMERIC))]
CAT = [f"c{i}" for i in range(len(PROFILE_CATEGORICAL) + 1)]
N_CAT = len(CAT)

PAIR_SCHEMA = T.StructType(
    [
        T.StructField("cliente_id", T.LongType()),
        T.StructField("segmento", T.IntegerType()),
        T.StructField("vecino_id", T.LongType()),
        T.StructField("distancia", T.DoubleType()),
    ]
)
OUTPUT_COLUMNS = ["cliente_id", "segmento", "rango", "vecino_id", "distancia"]


def neighbor_vectors(scaled: DataFrame, segments: DataFrame | None = None) -> DataFrame:
    """Vector parts per customer: x0..x4 numerics, c0..c4 attribute texts, segmento."""
    if segments is None:
        base = scaled.withColumn("segmento", F.lit(0).cast("int"))
    else:
        seg = segments.select("cliente_id", F.col("segmento").cast("int").alias("segmento"))
        base = scaled.join(seg, "cliente_id", "left").withColumn(
            "segmento", F.coalesce("segmento", F.lit(-1))
        )
    cats = PROFILE_CATEGORICAL + ["segmento"]
    return base.select(
        "cliente_id",
        "segmento",
        *[F.col(c).cast("double").alias(x) for c, x in zip(PROFILE_NUMERIC, NUM)],
        *[F.coalesce(F.col(c).cast("string"), F.lit("0")).alias(x) for c, x in zip(cats, CAT)],
    )


#: Rows of a block whose distances are held at once, few enough for a core's cache.
STRIP = 64


def cosine_strips(left: pd.DataFrame, right: pd.DataFrame) -> Iterator[tuple[slice, np.ndarray]]:
    """Cosine distances between two blocks of vector parts, for some rows of ``left`` at a time.

    Terms are added in a fixed order (numeric products first, then the count of
    equal attributes), matching the row-wise SQL formula term by term.
    """
    xl, xr = (side[NUM].to_numpy(dtype=np.float64) for side in (left, right))
    codes = [pd.factorize(pd.concat([left[c], right[c]], ignore_index=True))[0].astype(np.int32) for c in CAT]
    norms = []
    for x in (xl, xr):
        square = x[:, 0] * x[:, 0]
        for j in range(1, len(NUM)):
            square = square + x[:, j] * x[:, j]
        norms.append(np.sqrt(square + N_CAT))
    columns = np.ascontiguousarray(xr.T)
    for at in range(0, len(left), STRIP):
        rows = slice(at, min(at + STRIP, len(left)))
        dot = xl[rows, 0, None] * columns[0]
        term, same = np.empty_like(dot), np.zeros(dot.shape, np.int8)
        for j in range(1, len(NUM)):
            dot += np.multiply(xl[rows, j, None], columns[j], out=term)
        for code in codes:
            same += code[rows, None] == code[None, len(left) :]
        dot += same
        dot /= np.multiply(norms[0][rows, None], norms[1], out=term)
        yield rows, np.subtract(1.0, dot, out=dot)


def cosine_distances(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
    """Cosine distance matrix between two blocks of vector parts."""
    return np.concatenate([np.empty((0, len(right))), *(found for _, found in cosine_strips(left, right))])


def top_k_rows(dist: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray, keep: int):
    """Per left row, the ``keep`` nearest right rows by (distance, id), itself excluded."""
    dist = np.where(left_ids[:, None] == right_ids[None, :], np.inf, dist)
    kk = min(keep, dist.shape[1])
    if kk <= 0 or not len(left_ids):
        return np.array([], dtype=np.int64), np.array([], dtype=np.int64), np.array([])
    kth = np.partition(dist, kk - 1, axis=1)[:, kk - 1 : kk]
    row, col = np.nonzero((dist <= kth) & np.isfinite(dist))
    order = np.lexsort((right_ids[col], dist[row, col], row))
    row, col = row[order], col[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    row, col = row[place < kk], col[place < kk]
    return left_ids[row], right_ids[col], dist[row, col]


def _knn_tile(keep: int):
    def fn(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        lid, rid = (side["cliente_id"].to_numpy(dtype=np.int64) for side in (left, right))
        found = [top_k_rows(dist, lid[rows], rid, keep) for rows, dist in cosine_strips(left, right)]
        li, ri, d = (np.concatenate(parts) for parts in zip(*found))
        segment = pd.Series(left["segmento"].to_numpy(dtype=np.int32), index=lid)
        segment = segment[~segment.index.duplicated()]
        return pd.DataFrame({"cliente_id": li, "segmento": segment.reindex(li).to_numpy(dtype=np.int32), "vecino_id": ri, "distancia": d})

    return fn


#: Customers that are placed in cells, or sent to cells, at once: each may go to every cell.
ROUTED_ROWS = 512


def _few(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for at in range(0, len(frame), ROUTED_ROWS):
            yield frame.iloc[at : at + ROUTED_ROWS]


#: Cells of the neighbour search at most.
MOST_CELLS = 1024


@dataclass
class Cells:
    """Customers by the most similar of some sampled ones, the pivot of their cell.

    The length of the line between two vectors of length 1, sqrt(2 x cosine distance), obeys
    the triangle inequality. So the reach of a cell around its pivot says how near any of its
    customers can be to a given one, and cells that are too far are skipped.
    """

    pivots: pd.DataFrame
    sizes: np.ndarray
    inner: np.ndarray
    outer: np.ndarray

    @classmethod
    def build(cls, vectors: DataFrame, count: int) -> tuple["Cells", DataFrame]:
        """Cells around ``count`` customers drawn by a hash of their id, and ``vectors`` with their cell."""
        ship_package(vectors.sparkSession)
        pivots = vectors.orderBy(F.xxhash64("cliente_id"), "cliente_id").limit(count).toPandas()

        def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in _few(frames):
                lines = line_lengths(frame, pivots)
                nearest = lines.argmin(axis=1)
                yield frame.assign(celda=nearest.astype(np.int32), radio=lines[np.arange(len(frame)), nearest])

        schema = T.StructType([*vectors.schema.fields, T.StructField("celda", T.IntegerType()), T.StructField("radio", T.DoubleType())])
        rows = materialize(vectors.mapInPandas(place, schema), "customer-cells")
        sizes, inner, outer = np.zeros(len(pivots), np.int64), np.full(len(pivots), np.inf), np.full(len(pivots), -np.inf)
        for r in rows.groupBy("celda").agg(F.count("*").alias("n"), F.min("radio").alias("inner"), F.max("radio").alias("outer")).collect():
            sizes[r["celda"]], inner[r["celda"]], outer[r["celda"]] = r["n"], r["inner"], r["outer"]
        return cls(pivots, sizes, inner, outer), rows.drop("radio")

    def home(self, queries: DataFrame, keep: int) -> DataFrame:
        """Each query with the cells nearest to it that hold over ``keep`` customers together."""

        def choose(lines: np.ndarray, frame: pd.DataFrame) -> np.ndarray:
            return self._home(lines, keep)

        return self._routed(queries, choose)

    def others(self, queries: DataFrame, keep: int) -> DataFrame:
        """Each query with the further cells that may hold a customer within its distance ``hasta``."""

        def choose(lines: np.ndarray, frame: pd.DataFrame) -> np.ndarray:
            least = np.maximum(lines - self.outer, self.inner - lines)
            # The margin covers rounding; a null distance means that too few were found.
            reach = np.sqrt(2 * frame["hasta"].fillna(np.inf).clip(lower=0).to_numpy())[:, None] + 1e-7
            return (least <= reach) & (self.sizes > 0) & ~self._home(lines, keep)

        return self._routed(queries, choose).drop("hasta")

    def _home(self, lines: np.ndarray, keep: int) -> np.ndarray:
        order = np.argsort(lines, axis=1, kind="stable")
        held = np.cumsum(self.sizes[order], axis=1) - self.sizes[order]
        chosen = np.zeros(lines.shape, bool)
        np.put_along_axis(chosen, order, held <= keep, axis=1)
        return chosen & (self.sizes > 0)

    def _routed(self, queries: DataFrame, choose: Callable[[np.ndarray, pd.DataFrame], np.ndarray]) -> DataFrame:
        pivots = self.pivots

        def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in _few(frames):
                row, cell = np.nonzero(choose(line_lengths(frame, pivots), frame))
                yield frame.iloc[row].assign(celda=cell.astype(np.int32))

        schema = T.StructType([*queries.schema.fields, T.StructField("celda", T.IntegerType())])
        return materialize(queries.mapInPandas(route, schema), "cells-to-search")


def line_lengths(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
    """Length of the straight line between the vectors of two blocks, scaled to length 1."""
    return np.sqrt(2 * np.maximum(cosine_distances(left, right), 0))


def _ranked(pairs: DataFrame, keep: int) -> DataFrame:
    w = Window.partitionBy("cliente_id").orderBy("distancia", "vecino_id")
    return pairs.withColumn("rango", F.row_number().over(w).cast("int")).where(F.col("rango") <= keep).select(*OUTPUT_COLUMNS)


def nearest_pairs(
    spark: SparkSession,
    vectors: DataFrame,
    keep: int,
    *,
    right: DataFrame | None = None,
    n: int | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """For each vector of ``vectors``, its ``keep`` nearest others among ``right``
    (default: the same vectors), ranked 1..keep by (distance, id).

    Up to ``block_rows`` customers are one tile. More are put in cells: a customer is first
    compared with the nearest cells, then with those that may still hold a nearer one. What
    is found is stored, as plans that use it more than once would search again.
    """
    right = vectors if right is None else right
    if n is None:
        n = right.count()
    if n <= block_rows or keep <= 0:
        return _ranked(tiled(vectors, right, "cliente_id", 1, _knn_tile(keep), PAIR_SCHEMA), keep)
    cells, placed = Cells.build(right, min(MOST_CELLS, max(16, 4 * n // block_rows)))
    near = materialize(matched(cells.home(vectors, keep), placed, "celda", "cliente_id", _knn_tile(keep), PAIR_SCHEMA, block_rows), "near-customers")
    reach = _ranked(near, keep).where(F.col("rango") == keep).select("cliente_id", F.col("distancia").alias("hasta"))
    routes = cells.others(vectors.join(reach, "cliente_id", "left"), keep)
    more = matched(routes, placed, "celda", "cliente_id", _knn_tile(keep), PAIR_SCHEMA, block_rows)
    return materialize(_ranked(near.unionByName(more), keep), "nearest-customers")


def knn_neighbors(spark: SparkSession, vectors: DataFrame, k: int, **kw) -> DataFrame:
    """Ranks 2..k of every customer's similarity ranking (itself is rank 1), as rango 1..k-1."""
    return nearest_pairs(spark, vectors, max(k - 1, 0), **kw)


def distance_curve(spark: SparkSession, sample_vectors: DataFrame, max_k: int = 25, **kw) -> DataFrame:
    """Mean distance to the nearest neighbours for each odd k in 3..min(max_k, m-1).

    Neighbours are searched only among the sample. For one k, a customer's value is
    the mean distance over ranks 2..k (its k-1 nearest others); the curve takes the
    mean over customers.
    """
    m = sample_vectors.count()
    top = min(max_k, m - 1)
    if top < 3:
        return spark.createDataFrame([], "k int, distancia_media double")
    pairs = nearest_pairs(spark, sample_vectors, top - 1, n=m, **kw)
    w = Window.partitionBy("cliente_id").orderBy("rango").rowsBetween(Window.unboundedPreceding, 0)
    ks = list(range(3, top + 1, 2))
    return (
        pairs.withColumn("acumulada", F.sum("distancia").over(w))
        .withColumn("k", (F.col("rango") + 1).cast("int"))
        .where(F.col("k").isin(ks))
        .groupBy("k")
        .agg(F.avg(F.col("acumulada") / (F.col("k") - 1)).alias("distancia_media"))
    )


def elbow_k(curve_rows: list[tuple[int, float]]) -> int:
    """k at the largest second difference of the distance curve (first on ties);
    3 when the curve has fewer than three points."""
    pts = sorted(curve_rows)
    if len(pts) < 3:
        return 3
    d = [v for _, v in pts]
    second = [d[i + 2] - 2 * d[i + 1] + d[i] for i in range(len(d) - 2)]
    best = max(range(len(second)), key=lambda i: (second[i], -i))
    return pts[best + 2][0]


def knn_elbow(curve: DataFrame) -> int:
    """The elbow of a distance curve (at most a dozen rows, read on the driver)."""
    return elbow_k([(r["k"], r["distancia_media"]) for r in curve.collect()])


# --- approximate search ------------------------------------------------------

APPROX_TABLES = 8
APPROX_GROUP_ROWS = 512


def _category_weight(col: str, value: F.Column, salt: int) -> F.Column:
    """Pseudo-random weight in [-1, 1) of one attribute value for one hyperplane."""
    h = F.xxhash64(F.lit(col), value, F.lit(salt))
    return F.pmod(h, F.lit(1 << 20)).cast("double") / F.lit(float(1 << 19)) - F.lit(1.0)


def _signature(table: int, bits: int, weights: np.ndarray) -> F.Column:
    """Sign bits of ``bits`` random hyperplanes through the (implicit one-hot) vector."""
    sig = F.lit(0).cast("bigint")
    for j in range(bits):
        proj = None
        for i, x in enumerate(NUM):
            term = F.col(x) * F.lit(float(weights[table, j, i]))
            proj = term if proj is None else proj + term
        for c in CAT:
            proj = proj + _category_weight(c, F.col(c), table * 1000 + j)
        sig = sig + F.when(proj > 0, F.lit(1 << j)).otherwise(F.lit(0)).cast("bigint")
    return sig


def knn_neighbors_approx(
    spark: SparkSession,
    vectors: DataFrame,
    k: int,
    *,
    tables: int = APPROX_TABLES,
    group_rows: int = APPROX_GROUP_ROWS,
    seed: int = 42,
) -> DataFrame:
    """Approximate k-1 nearest others per customer, with exact reported distances.

    Candidates are the customers sharing a hash bucket in any of ``tables``
    random-hyperplane signatures, plus one random grouping of about
    ``group_rows`` customers that guarantees enough candidates. Buckets larger
    than ``group_rows`` are split by a hash of the id, so every group is bounded
    and the work per customer is O(tables x group_rows), linear in customers.
    """
    ship_package(spark)
    keep = max(k - 1, 0)
    n = vectors.count()
    bits = max(1, math.ceil(math.log2(max(n / group_rows, 1.0))) + 1)
    weights = np.random.default_rng(seed).standard_normal((tables, bits, len(NUM)))
    random_groups = max(1, math.ceil(n / group_rows))
    keyed = vectors.select(
        "*",
        F.explode(
            F.array(
                *[F.struct(F.lit(t).alias("t"), _signature(t, bits, weights).alias("b")) for t in range(tables)],
                F.struct(F.lit(-1).alias("t"), F.pmod(F.xxhash64("cliente_id", F.lit(seed)), F.lit(random_groups)).alias("b")),
            )
        ).alias("_g"),
    ).select("*", F.col("_g.t").alias("_t"), F.col("_g.b").alias("_b")).drop("_g")
    parts = keyed.groupBy("_t", "_b").agg(F.ceil(F.count("*") / group_rows).alias("_parts"))
    grouped = keyed.join(parts, ["_t", "_b"]).withColumn("_s", F.pmod(F.xxhash64("cliente_id", F.lit(seed + 1)), F.col("_parts"))).drop("_parts")
    tile = _knn_tile(keep)
    local = grouped.groupBy("_t", "_b", "_s").applyInPandas(lambda group: tile(group, group), PAIR_SCHEMA)
    best = local.groupBy("cliente_id", "segmento", "vecino_id").agg(F.min("distancia").alias("distancia"))
    return _ranked(best, keep)
