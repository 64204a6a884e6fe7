"""Tiled all-pairs work between two sets of rows.

Customers are hashed into B blocks on each side; every (left block, right block)
tile is one group of a cogrouped ``applyInPandas`` that compares the two blocks
with NumPy and returns only what it keeps (a local top-k, per-cluster sums).
Each side is replicated B times, so the shuffle is O(n·B) rows, a task holds
about n/B rows per side, and the work spreads over B² tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from restock.session import ship_package

DEFAULT_BLOCK_ROWS = 4096

_PANDAS_DTYPES = {"long": "int64", "integer": "int32", "double": "float64", "string": "object", "boolean": "bool"}


def empty_frame(schema: T.StructType) -> pd.DataFrame:
    """A zero-row frame whose column types match ``schema`` for the Arrow transfer."""
    return pd.DataFrame(
        {f.name: pd.Series([], dtype=_PANDAS_DTYPES.get(f.dataType.typeName(), "object")) for f in schema.fields}
    )


def block_count(spark: SparkSession, n: int, block_rows: int = DEFAULT_BLOCK_ROWS) -> int:
    """Blocks per side: at most ``block_rows`` rows per block. Inputs larger than one
    block also get enough tiles to occupy the cluster's cores; an input within one
    block (a bounded size) is a single tile, which avoids the fan-out overhead."""
    if n <= block_rows:
        return 1
    by_size = math.ceil(n / block_rows)
    by_cores = math.ceil(math.sqrt(max(spark.sparkContext.defaultParallelism, 1)))
    return max(by_size, by_cores)


def tiled(
    left: DataFrame,
    right: DataFrame,
    key: str,
    blocks: int,
    fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: T.StructType,
) -> DataFrame:
    """Apply ``fn(left_block, right_block)`` to every tile of the two sides."""
    ship_package(left.sparkSession)
    seq = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    block = F.pmod(F.xxhash64(F.col(key)), F.lit(blocks)).cast("int")
    # Fresh column ids on each side: both sides are often the same DataFrame.
    left = left.select(*[F.col(c).alias(c) for c in left.columns])
    right = right.select(*[F.col(c).alias(c) for c in right.columns])
    lhs = left.withColumn("_lb", block).withColumn("_rb", seq)
    rhs = right.withColumn("_rb", block).withColumn("_lb", seq)

    def run(lpdf: pd.DataFrame, rpdf: pd.DataFrame) -> pd.DataFrame:
        if lpdf.empty or rpdf.empty:
            return empty_frame(schema)
        return fn(lpdf, rpdf)

    return lhs.groupBy("_lb", "_rb").cogroup(rhs.groupBy("_lb", "_rb")).applyInPandas(run, schema)


def matched(
    left: DataFrame,
    right: DataFrame,
    part: str,
    key: str,
    fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: T.StructType,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Apply ``fn`` to the rows of both sides that have the same ``part``.

    The number of parts is small. A part with more than ``block_rows`` rows on a side is dealt over
    several tiles by a hash of ``key``, and each of them meets all tiles of the other side.
    """
    spark = left.sparkSession
    ship_package(spark)
    sizes = [{r[part]: -(-r["count"] // block_rows) for r in side.groupBy(part).count().collect()} for side in (left, right)]
    both = [(p, sizes[0][p], sizes[1][p]) for p in sizes[0] if p in sizes[1]]
    tiles = F.broadcast(spark.createDataFrame(both, f"{part} int, _lt int, _rt int"))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        placed = side.select(*side.columns).join(tiles, part).withColumn(own, F.pmod(F.xxhash64(key), F.col(own)).cast("int"))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))

    def run(lpdf: pd.DataFrame, rpdf: pd.DataFrame) -> pd.DataFrame:
        return empty_frame(schema) if lpdf.empty or rpdf.empty else fn(lpdf, rpdf)

    tile = (part, "_lt", "_rt")
    return dealt(left, "_lt", "_rt").groupBy(*tile).cogroup(dealt(right, "_rt", "_lt").groupBy(*tile)).applyInPandas(run, schema)
