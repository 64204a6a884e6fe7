import hashlib
import random

from pyspark.sql import functions as F
from restock.operators.sampling import sample_size, smallest_by_hash


def test_smallest_by_hash_equals_brute_force(spark):
    ids = list(range(1, 1001)) + [10**12, -5]
    df = spark.createDataFrame([(i,) for i in ids], "cliente_id bigint")
    for count in (0, 1, 137, 500, len(ids)):
        got = sorted(r["cliente_id"] for r in smallest_by_hash(df, "cliente_id", count).collect())
        want = sorted(sorted(ids, key=lambda i: (hashlib.md5(str(i).encode()).hexdigest(), i))[:count])
        assert got == want


def test_sample_size_rounds_half_to_even():
    assert sample_size(15, 0.30) == 4
    assert sample_size(25, 0.30) == 8
    assert sample_size(50, 0.30, minimum=100) == 50
    assert sample_size(1000, 0.30, minimum=100) == 300
