"""Reproducible samples of customers, decided by a hash of the id.

The sample is "the s ids with the smallest MD5 of their decimal text, ties by id".
A global sort would funnel all ids through ordered ranges; instead the ids are
counted per hash prefix (a bounded histogram of at most 16**4 buckets), the
bucket holding the s-th id is found on the driver, and only that bucket is
ranked exactly. MD5 is uniform, so every bucket is small.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_size(n: int, fraction: float, minimum: int = 0) -> int:
    """s = min(n, max(minimum, round(fraction * n))) with ties rounded to even."""
    return min(n, max(minimum, round(fraction * n)))


def _prefix_len(n: int) -> int:
    """Hex digits of the bucket prefix: at most 16**4 buckets (the histogram the
    driver reads), and about a million ids or fewer per bucket up to 6.5e10 ids
    (the one bucket ranked exactly in a single task)."""
    return max(1, min(4, math.ceil(math.log(max(n, 1) / 1_000_000.0 + 1.0, 16))))


def smallest_by_hash(keys: DataFrame, key: str, count: int, n: int | None = None) -> DataFrame:
    """The ``count`` distinct values of ``key`` with the smallest MD5 hex of their text."""
    ids = keys.select(key).distinct()
    if n is None:
        n = ids.count()
    if count <= 0:
        return ids.limit(0)
    if count >= n:
        return ids
    p = _prefix_len(n)
    h = F.md5(F.col(key).cast("string"))
    hashed = ids.select(key, h.alias("_h"), F.substring(h, 1, p).alias("_b"))
    histogram = sorted((r["_b"], r["count"]) for r in hashed.groupBy("_b").count().collect())
    taken = 0
    edge, need = None, 0
    for bucket, c in histogram:
        if taken + c >= count:
            edge, need = bucket, count - taken
            break
        taken += c
    below = hashed.where(F.col("_b") < F.lit(edge)).select(key)
    w = Window.partitionBy("_b").orderBy("_h", key)
    at_edge = (
        hashed.where(F.col("_b") == F.lit(edge))
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= need)
        .select(key)
    )
    return below.unionByName(at_edge)


def param_sample(profile: DataFrame, fraction: float = 0.30, minimum: int = 0) -> DataFrame:
    """The reproducible tuning sample of profiled customers."""
    ids = profile.select("cliente_id").distinct()
    n = ids.count()
    return smallest_by_hash(ids, "cliente_id", sample_size(n, fraction, minimum), n=n)
