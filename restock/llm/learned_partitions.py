"""Nearest vectors by learned partitions.

A sample of the vectors is linked to its nearest neighbours, and the graph of these links is
cut into partitions of equal size with few links between them. A small classifier learns in
which partitions the neighbours of a vector lie. Every vector is then stored in its most
probable partition, and a query looks into several, where distances are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.llm.shared import ROW, hashed_share, materialize
from restock.session import ship_package

#: Vectors that the partitions are learned from at most (on average; drawn by hash).
SAMPLE = 8_192
#: Vectors in a partition, while there are at most ``PARTITIONS`` of them.
ROWS, PARTITIONS = 4_096, 256
#: Neighbours of a sampled vector in the graph.
LINKS = 10
#: Share of the nearest neighbours of sampled vectors that the looked-up partitions must hold.
RECALL = 0.95
#: Stored vectors and queries of a partition that meet in one task, about.
TILE, QUERIES = 16_384, 4_096
#: Queries whose distances are held at once.
BLOCK = 128


def nearest(vectors: np.ndarray, queries: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` nearest of ``vectors`` to each of ``queries``, which are some of them by place."""
    found = np.empty((len(queries), count), np.int64)
    squares = (vectors**2).sum(axis=1)
    for at in range(0, len(queries), 512):
        rows = queries[at : at + 512]
        far = squares - 2 * vectors[rows] @ vectors.T
        far[np.arange(len(rows)), rows] = np.inf
        found[at : at + 512] = np.argpartition(far, count - 1, axis=1)[:, :count]
    return found


def balanced(scores: np.ndarray, room: int) -> np.ndarray:
    """A column for each row of ``scores``, as high as possible while none gets over ``room`` rows.

    Rows that lose most by another column choose first.
    """
    best = np.argsort(-scores, axis=1)
    top = np.take_along_axis(scores, best[:, :2], axis=1)
    free = np.full(scores.shape[1], room)
    chosen = np.empty(len(scores), np.int64)
    for row in np.argsort(top[:, -1] - top[:, 0], kind="stable"):
        chosen[row] = next(column for column in best[row] if free[column])
        free[chosen[row]] -= 1
    return chosen


def cut_graph(vectors: np.ndarray, links: np.ndarray, parts: int, rounds: int = 15) -> np.ndarray:
    """A partition for each vector, all of about equal size, that keeps linked vectors together.

    Starts from the nearest of some vectors, then moves every vector to where most of its
    neighbours are, as far as there is room.
    """
    room = -(-len(vectors) // parts)
    centres = vectors[np.linspace(0, len(vectors) - 1, parts).astype(int)]
    part = balanced(vectors @ centres.T, room)
    rows = np.repeat(np.arange(len(vectors)), links.shape[1])
    for _ in range(rounds):
        votes = np.zeros((len(vectors), parts))
        np.add.at(votes, (rows, part[links.ravel()]), 1)
        np.add.at(votes, (links.ravel(), part[rows]), 1)
        votes[np.arange(len(vectors)), part] += 0.5
        moved = balanced(votes, room)
        if (moved == part).all():
            break
        part = moved
    return part


def chances(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How likely each partition is for each vector."""
    raised = vectors @ weights[:-1] + weights[-1]
    raised = np.exp(raised - raised.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def learn_classifier(vectors: np.ndarray, shares: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights, bias last, of a multinomial logistic regression on the ``shares`` of each vector."""
    weights = ahead = np.zeros((vectors.shape[1] + 1, shares.shape[1]))
    rows = np.c_[vectors, np.ones(len(vectors))]
    pace = 2 * len(rows) / np.linalg.norm(rows, 2) ** 2
    for step in range(steps):
        moved = ahead - pace * (rows.T @ (chances(vectors, ahead) - shares) / len(rows) + 1e-6 * ahead)
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights


@dataclass(frozen=True)
class Router:
    """Where vectors are stored and looked for."""

    #: Of the classifier; None while all vectors are in one partition.
    weights: np.ndarray | None
    #: Partitions that a query looks into.
    probes: int

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """All partitions for each vector, the most probable first."""
        if self.weights is None:
            return np.zeros((len(vectors), 1), np.int64)
        return np.argsort(-chances(vectors, self.weights), axis=1, kind="stable")


def learn_router(sample: np.ndarray, parts: int, recall: float = RECALL) -> Router:
    """Partitions learned from ``sample``, with the fewest probes that find ``recall`` of its neighbours there.

    The neighbours of a vector in a sample are further away than those in the whole table,
    so they are harder to find.
    """
    parts = min(parts, len(sample) // (3 * LINKS))
    if parts < 2:
        return Router(None, 1)
    links = nearest(sample, np.arange(len(sample)), LINKS)
    part = cut_graph(sample, links, parts)
    shares = np.zeros((len(sample), parts))
    np.add.at(shares, (np.repeat(np.arange(len(sample)), LINKS), part[links.ravel()]), 1 / LINKS)
    weights = learn_classifier(sample, shares)
    order = np.argsort(-chances(sample, weights), axis=1, kind="stable")
    place = np.argsort(order, axis=1)  # of each partition in the order of a vector
    needed = np.take_along_axis(place, order[links, 0], axis=1)
    found = np.cumsum(np.bincount(needed.ravel(), minlength=parts)) / needed.size
    return Router(weights, int(np.searchsorted(found, recall)) + 1)


def as_matrix(vectors: pa.ChunkedArray | pa.ListArray) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _closest(queries: pa.Table, stored: pa.Table, count: int) -> pa.Table:
    """The ``count`` stored rows nearest to each query, by exact distance and then id."""
    wanted, vectors = as_matrix(queries["vector"]), as_matrix(stored["vector"])
    own, rows = (table[ROW].to_numpy() for table in (queries, stored))
    ids = stored["id"].combine_chunks()
    by_id = np.argsort(np.asarray(ids.fill_null(np.iinfo(np.int64).max)), kind="stable").argsort()
    squares, sizes = (vectors**2).sum(axis=1), (wanted**2).sum(axis=1)
    of, found, scores = [], [], []
    for at in range(0, len(wanted), BLOCK):
        block = slice(at, at + BLOCK)
        far = squares + sizes[block, None] - 2 * wanted[block] @ vectors.T
        far[own[block, None] == rows] = np.inf
        # These squares are rounded, so all that may be among the nearest are measured again.
        least = np.partition(far, min(count, len(vectors)) - 1, axis=1)[:, min(count, len(vectors)) - 1]
        least += 1e-14 * vectors.shape[1] * (sizes[block] + squares.max())
        for i, distances in enumerate(far, at):
            near = np.flatnonzero((distances <= least[i - at]) & (distances < np.inf))
            exact = np.sqrt(((vectors[near] - wanted[i]) ** 2).sum(axis=1))
            first = np.lexsort((by_id[near], exact))[:count]
            of.append(np.full(len(first), i))
            found.append(near[first])
            scores.append(exact[first])
    of, found = np.concatenate(of), np.concatenate(found)
    return pa.table([queries[ROW].take(of), queries["id"].take(of), ids.take(found), np.concatenate(scores)], [ROW, "query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, queries: Column, count: int = 10, rows: int = ROWS, recall: float = RECALL) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` nearest others found for each row where ``queries`` holds.

    ``vectors`` has vec_id and embedding, a list of numbers. score is the Euclidean distance
    in double precision; equal ones stand by vec_id, null last. Up to ``rows`` vectors are
    compared without an index, so their result is exact. Beyond that, partitions are learned
    from about ``SAMPLE`` vectors, and as many are looked into as hold ``recall`` of the
    neighbours in the sample, and more where they hold too few rows.

    Vectors that are null, all zero or of another length than most, and those with null or
    non-finite numbers, take no part. Rows of the same vec_id are vectors of their own. An
    empty table gives an empty result, and further columns play no part.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    kind = vectors.schema["embedding"].dataType.elementType.simpleString()
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (
        vectors.select(F.col("vec_id").cast("bigint").alias("id"), F.col("embedding").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asked"))
        .where(finite & F.exists("vector", lambda x: x != 0))
    )
    lengths = usable.groupBy(F.size("vector").alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first() or {"length": 0, "count": 0}
    usable = usable.where(F.size("vector") == most["length"])

    router = Router(None, 1)
    if most["count"] > rows:
        drawn = usable.where(hashed_share(F.col("id")) < SAMPLE / most["count"]).select("id", "vector").limit(2 * SAMPLE).toArrow().sort_by("id")
        router = learn_router(as_matrix(drawn["vector"]), min(PARTITIONS, -(-most["count"] // rows)), recall)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                part = router.order(as_matrix(batch["vector"]))[:, 0]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part, pa.int32())], [*batch.schema.names, "part"])

    numbered = usable.withColumn(ROW, F.monotonically_increasing_id())
    stored = materialize(numbered.mapInArrow(store, f"id bigint, vector array<{kind}>, asked boolean, {ROW} bigint, part int"), "partitioned-vectors")
    sizes = {row["part"]: row["count"] for row in stored.groupBy("part").count().collect()}  # at most PARTITIONS

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                order = router.order(as_matrix(batch["vector"]))
                held = np.cumsum(np.vectorize(lambda part: sizes.get(part, 0))(order), axis=1)
                # The partitions before this one hold too few rows, the query's own left out.
                wanted = (np.arange(order.shape[1]) < router.probes) | (np.c_[np.zeros(len(order)), held[:, :-1]] <= count)
                query, place = np.nonzero(wanted)
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array(query)).columns, pa.array(order[query, place], pa.int32())], [*batch.schema.names, "part"])

    asked = stored.where("asked").select("id", "vector", ROW)
    routed = materialize(asked.mapInArrow(route, f"id bigint, vector array<{kind}>, {ROW} bigint, part int"), "routed-queries")
    waiting = {row["part"]: row["count"] for row in routed.groupBy("part").count().collect()}

    # Large partitions are dealt in tiles, so that each part of the rows meets each part of the queries.
    tiles = spark.createDataFrame([(part, -(-n // TILE), -(-waiting[part] // QUERIES)) for part, n in sizes.items() if part in waiting], "part int, tiles int, query_tiles int")

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        placed = table.join(F.broadcast(tiles), "part").withColumn(own, F.pmod(F.xxhash64(ROW), F.col(own)).cast("int"))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))).select("part", "tiles", "query_tiles", "id", "vector", ROW)

    def search(asking: pa.Table, there: pa.Table) -> pa.Table:
        if not asking.num_rows or not there.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3 + [pa.array([], pa.float64())], [ROW, "query_id", "vec_id", "score"])
        return _closest(asking, there, count)

    groups = ("part", "tiles", "query_tiles")
    left, right = dealt(routed, "query_tiles", "tiles"), dealt(stored, "tiles", "query_tiles")
    near = left.groupBy(*groups).cogroup(right.groupBy(*groups)).applyInArrow(search, f"{ROW} bigint, query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy(ROW).orderBy("score", F.col("vec_id").isNull(), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
