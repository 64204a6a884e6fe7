import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from restock.operators import neighbors as nb
from restock.plans.context import SalesData


def _brute_force(vectors_pdf, keep):
    d = nb.cosine_distances(vectors_pdf, vectors_pdf)
    ids = vectors_pdf["cliente_id"].to_numpy(dtype=np.int64)
    out = {}
    for i, cid in enumerate(ids):
        order = sorted((d[i, j], ids[j]) for j in range(len(ids)) if ids[j] != cid)[:keep]
        out[int(cid)] = [int(v) for _, v in order]
    return out


def test_tiled_search_equals_brute_force(spark, small_dir):
    # Tiny blocks force many tiles, so merging across tiles is exercised.
    vectors = SalesData(spark, small_dir).vectors(None).cache()
    got = nb.nearest_pairs(spark, vectors, 4, block_rows=16).collect()
    want = _brute_force(vectors.toPandas(), 4)
    by_customer = {}
    for r in sorted(got, key=lambda r: (r["cliente_id"], r["rango"])):
        by_customer.setdefault(r["cliente_id"], []).append(r["vecino_id"])
    assert by_customer == want


def _made_up_vectors(spark, groups, each, spread):
    """Profiles made up for the test: groups of customers with like habits and attributes."""
    rng = np.random.default_rng(4)
    rows = []
    for g in range(groups):
        centre = rng.normal(size=5) * 3
        for i in range(each):
            numbers = (centre + rng.normal(size=5) * spread).tolist() if i else [0.0] * 5
            rows.append((g * each + i, g, *numbers, *[f"{c}{g % (c + 3)}" for c in range(5)]))
    return spark.createDataFrame(rows, ["cliente_id", "segmento", *nb.NUM, *nb.CAT]).withColumn("segmento", F.col("segmento").cast("int")).repartition(4)


def test_far_cells_are_skipped(spark):
    vectors = _made_up_vectors(spark, 40, 25, 0.1).cache()
    got = nb.nearest_pairs(spark, vectors, 4, block_rows=50).collect()
    by_customer = {}
    for r in sorted(got, key=lambda r: (r["cliente_id"], r["rango"])):
        by_customer.setdefault(r["cliente_id"], []).append(r["vecino_id"])
    assert by_customer == _brute_force(vectors.toPandas(), 4)

    cells, _ = nb.Cells.build(vectors, 80)
    reach = spark.createDataFrame([(r["cliente_id"], r["distancia"]) for r in got if r["rango"] == 4], "cliente_id bigint, hasta double")
    searched = cells.home(vectors, 4).count() + cells.others(vectors.join(reach, "cliente_id", "left"), 4).count()
    assert searched < 0.2 * vectors.count() * (cells.sizes > 0).sum()


def test_customers_are_sent_to_cells_a_few_at_a_time():
    frame = pd.DataFrame({"cliente_id": range(1300)})
    few = list(nb._few(iter([frame, frame[:0]])))
    assert max(map(len, few)) <= nb.ROUTED_ROWS
    assert pd.concat(few).equals(frame)


def test_found_neighbours_are_not_searched_again(spark):
    """Plans that read the neighbours more than once start from the stored ones."""
    found = nb.nearest_pairs(spark, _made_up_vectors(spark, 6, 20, 0.1), 4, block_rows=50)
    assert found.count() == 480
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "InPandas" not in plan and "Window" not in plan


def test_approximate_search_recall_and_row_counts(spark, sf01_dir):
    vectors = SalesData(spark, sf01_dir).vectors(None).cache()
    k = 5
    exact = nb.knn_neighbors(spark, vectors, k)
    approx = nb.knn_neighbors_approx(spark, vectors, k, group_rows=48)
    n = vectors.count()
    counts = approx.groupBy("cliente_id").count()
    assert counts.count() == n
    assert counts.where(F.col("count") != k - 1).isEmpty()
    hit = exact.join(approx.select("cliente_id", "vecino_id"), ["cliente_id", "vecino_id"], "left_semi")
    recall = hit.groupBy("cliente_id").count().agg(F.sum("count")).first()[0] / exact.count()
    assert recall >= 0.9
    # Reported distances are the exact ones.
    joined = approx.join(exact, ["cliente_id", "vecino_id"]).select(
        (F.abs(approx["distancia"] - exact["distancia"])).alias("e")
    )
    assert joined.agg(F.max("e")).first()[0] < 1e-12


def test_elbow_rules():
    assert nb.elbow_k([(3, 0.1), (5, 0.2), (7, 0.3), (9, 0.7), (11, 0.8)]) == 9
    assert nb.elbow_k([(3, 0.1), (5, 0.2)]) == 3


def test_distances_of_identical_profiles_are_zero():
    pdf = pd.DataFrame(
        {"cliente_id": [1, 2], "segmento": [0, 0], **{x: [0.5, 0.5] for x in nb.NUM}, **{c: ["a", "a"] for c in nb.CAT}}
    )
    d = nb.cosine_distances(pdf, pdf)
    assert abs(d[0, 1]) < 1e-12
