import tracemalloc

import numpy as np
import pandas as pd
import pytest

from restock.operators import segments as seg
from restock.plans.context import SalesData
from restock.schema import PROFILE_NUMERIC


def test_silhouette_matches_brute_force(spark, small_dir):
    data = SalesData(spark, small_dir)
    labels = seg.assign_to_centres(data.scaled, seg.first_customers_as_centres(data.scaled, 4))
    pdf = data.scaled.join(labels, "cliente_id").toPandas()
    x = pdf[PROFILE_NUMERIC].to_numpy(dtype=float)
    lab = pdf["segmento"].to_numpy()
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    values = []
    for i in range(len(x)):
        same = (lab == lab[i]) & (np.arange(len(x)) != i)
        if same.sum() == 0:
            values.append(0.0)
            continue
        a = d[i, same].mean()
        b = min(d[i, lab == s].mean() for s in set(lab) if s != lab[i])
        values.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    got = seg.silhouette(spark, data.scaled.join(labels, "cliente_id"), block_rows=32).first()
    assert abs(got["silhouette"] - float(np.mean(values))) < 1e-9
    assert got["k"] == len(set(lab))


def test_labels_do_not_depend_on_how_rows_are_stored(spark, small_dir):
    scaled = SalesData(spark, small_dir).scaled.cache()
    stored = [scaled.repartition(1).orderBy("cantidad_media").coalesce(1), scaled.repartition(7, "meses_distintos")]
    labels = [sorted(map(tuple, seg.kmeans_segments(points, 5).collect())) for points in stored]
    assert labels[0] == labels[1]
    assert seg.choose_k(spark, stored[0]) == pytest.approx(seg.choose_k(spark, stored[1]))


def test_one_pass_rates_all_labelings(spark):
    rows = [(i, *[float((i * j) % 11) for j in range(1, 6)], i % 2, i % 3) for i in range(60)]
    points = spark.createDataFrame(rows, ["cliente_id", *PROFILE_NUMERIC, "a", "b"]).cache()
    found = {r["etiqueta"]: (r["k"], r["silhouette"]) for r in seg.silhouettes(spark, points, ["a", "b"], block_rows=20).collect()}
    for label in ("a", "b"):
        alone = seg.silhouette(spark, points.withColumnRenamed(label, "segmento")).first()
        assert found[label] == pytest.approx((alone["k"], alone["silhouette"]))
    assert [found[label][0] for label in "ab"] == [2, 3]


def test_a_tile_holds_few_distances_and_returns_one_row_per_customer():
    rng = np.random.default_rng(3)
    points = pd.DataFrame({"cliente_id": range(3000), "a": rng.integers(0, 3, 3000), **{c: rng.normal(size=3000) for c in PROFILE_NUMERIC}})
    tracemalloc.start()
    sums = seg._distance_sums(["a"], [("a", 0), ("a", 1), ("a", 2)], ["x", "y", "z"])(points, points)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(sums) == 3000
    assert peak < 3000 * 3000 * 8 / 4
    x = points[PROFILE_NUMERIC].to_numpy()
    own = np.sqrt(((x - x[7]) ** 2).sum(axis=1))
    assert sums.loc[7, ["x", "y", "z"]].tolist() == pytest.approx([own[points["a"] == s].sum() for s in range(3)])
