"""Nearest vectors against distances to all rows."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from restock.llm import learned_partitions
from restock.llm.learned_partitions import nearest_vectors

SCHEMA = "vec_id bigint, embedding array<float>, score string"


def brute_force(rows, asked, count):
    """(query_id, rank, vec_id, score) by comparing each query with every other usable row."""
    usable = [(i, v) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and any(v) and len(v) == 4]
    matrix = np.array([v for _, v in usable], np.float32).astype(float)
    found = []
    for at, (query, _) in enumerate(usable):
        if query is not None and query % asked == 0:
            far = np.sqrt(((matrix - matrix[at]) ** 2).sum(axis=1))
            others = [(far[j], i is None, i or 0) for j, (i, _) in enumerate(usable) if j != at]
            found += [(query, rank, None if no_id else i, score) for rank, (score, no_id, i) in enumerate(sorted(others)[:count], 1)]
    return found


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors in groups, a third of them equal, with odd ones among them."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 4)) * 3
    vectors = [(centres[rng.integers(12)] + rng.normal(size=4)).astype(np.float32).tolist() for _ in range(2_000)]
    vectors += [vectors[0]] * 900
    odd = [None, [], [0.0] * 4, [1.0, None, 1.0, 1.0], [float("nan")] * 4, [float("inf"), 1.0, 1.0, 1.0], [1.0] * 3, [1.0] * 5]
    ids = [None if i % 97 == 5 else i - 1 if i % 50 == 1 else i for i in range(len(vectors) + len(odd))]
    return [(i, vector, "x") for i, vector in zip(ids, vectors + odd)]


def compared(found):
    return sorted((q, rank, round(score, 9)) for q, rank, _, score in found)


def test_few_vectors_are_compared_exactly(spark, rows):
    found = [tuple(r) for r in nearest_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("vec_id") % 40 == 0).collect()]
    expected = brute_force(rows, 40, 10)
    assert compared(found) == compared(expected)
    firsts = Counter(q for q, rank, *_ in expected if rank == 1)
    unique = {q for q, n in firsts.items() if n == 1}  # ids that only one row has
    assert sorted(str(r) for r in found if r[0] in unique) == sorted(str((q, r, v, float(s))) for q, r, v, s in expected if q in unique)


def test_few_or_no_candidates(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert nearest_vectors(none, F.lit(True)).count() == 0
    three = spark.createDataFrame([(i, [float(i), 1.0], "x") for i in range(3)], SCHEMA)
    assert [tuple(r) for r in nearest_vectors(three, F.col("vec_id") == 1).collect()] == [(1, 1, 0, 1.0), (1, 2, 2, 1.0)]


def test_parts_are_balanced():
    scores = np.array([[3.0, 0.0], [2.0, 0.0], [1.0, 0.0], [1.0, 0.5]])
    assert learned_partitions.balanced(scores, 2).tolist() == [0, 0, 1, 1]
