"""Small hand-computed cases for the semantics that matter most."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from restock.functions import parse_bool_text, parse_int_text
from restock.operators import features, profile, quantity, rules
from restock.schema import HISTORY_SCHEMA


def _history(spark, rows):
    full = []
    for cliente, producto, ts, qty in rows:
        full.append((ts, cliente, producto, None, float(qty), None, None, None, None, None, None, None, None, None))
    return spark.createDataFrame(full, HISTORY_SCHEMA)


def test_line_features_floor_days_and_moving_means(spark):
    d = dt.datetime
    hist = _history(
        spark,
        [
            (1, "P", d(2024, 1, 1, 23), 2),
            (1, "P", d(2024, 1, 2, 1), 4),
            (1, "P", d(2024, 1, 5, 1), 6),
            (1, "P", d(2024, 1, 5, 2), 8),
        ],
    )
    lines = features.line_features(hist).orderBy("fecha_venta").collect()
    assert [r["dias_entre_compras"] for r in lines] == [0, 0, 3, 0]
    assert [r["promedio_ultimas_3"] for r in lines] == [2, 3, 4, 6]
    assert {r["promedio_historico"] for r in lines} == {5}
    assert [r["dia_semana"] for r in lines] == [0, 1, 4, 4]
    assert {r["dias_desde_ultima_compra"] for r in lines} == {0}
    totals = features.customer_totals(features.line_features(hist)).first()
    assert totals["frecuencia_promedio_cliente"] == 0.75
    prof = profile.customer_profile(features.line_features(hist)).first()
    assert prof["frecuencia_compra"] == 3


def _scored(spark, quantities):
    return spark.createDataFrame(
        [(1, f"P{i}", float(q), 0.5) for i, q in enumerate(quantities)],
        "cliente_id bigint, producto_id string, cantidad_sugerida double, score double",
    )


def _baskets(spark, baskets):
    return spark.createDataFrame(
        [(i, p) for i, items in enumerate(baskets) for p in items], "cliente_id bigint, producto_id string"
    )


def test_rule_thresholds_and_rules(spark):
    b = _baskets(spark, [["A", "B"], ["A", "B"], ["A"], ["C"]])
    sup = rules.item_support(b)
    params = rules.rule_params(sup)
    assert (params.min_support, params.min_confidence, params.min_lift) == (0.2, 0.6, 1.0)
    fb = rules.frequent_baskets(b, sup, params.min_support, 4)
    pairs = rules.item_pairs(spark, fb)
    sets = rules.frequent_itemsets(fb, pairs, params.min_support, 4)
    got = {(r["antecedente"], r["consecuente"]): r for r in rules.association_rules(sets, params, 4).collect()}
    assert set(got) == {("A", "B"), ("B", "A")}
    assert got[("B", "A")]["confidence"] == 1.0
    assert abs(got[("A", "B")]["confidence"] - 2 / 3) < 1e-12
    assert abs(got[("A", "B")]["lift"] - 4 / 3) < 1e-12


def test_support_denominator_shrinks_to_trimmed_baskets(spark):
    b = _baskets(spark, [["X", "Y"]] * 4 + [["X"], ["Y"], ["Z1"], ["Z2"], ["Z3"], ["Z4"]])
    sup = rules.item_support(b)
    params = rules.rule_params(sup, min_support=0.3, min_confidence=0.5)
    fb = rules.frequent_baskets(b, sup, params.min_support, 10)
    n = rules.count_customers(fb)
    assert n == 6
    sets = rules.frequent_itemsets(fb, rules.item_pairs(spark, fb), params.min_support, n)
    assert rules.association_rules(sets, params, n).isEmpty()


def test_pair_counts_equal_self_join(spark):
    # Made-up baskets, one of which holds every product.
    b = _baskets(spark, [["A", "B", "C", "D"], ["A", "C"], ["B", "C", "D"], ["D"], ["A", "B", "C", "D", "E"]])
    got = {(r["item_a"], r["item_b"]): r["clientes"] for r in rules.item_pairs(spark, b).collect()}
    x, y = b.alias("x"), b.alias("y")
    want = {
        (r["a"], r["b"]): r["n"]
        for r in x.join(y, (F.col("x.cliente_id") == F.col("y.cliente_id")) & (F.col("x.producto_id") < F.col("y.producto_id")))
        .groupBy(F.col("x.producto_id").alias("a"), F.col("y.producto_id").alias("b"))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }
    assert got == want


def test_text_parsing(spark):
    df = spark.createDataFrame([(" TRUE ",), ("yes",), ("0",), ("x",), (None,)], "v string")
    assert [r[0] for r in df.select(parse_bool_text(F.col("v"))).collect()] == [True, True, False, False, None]
    ints = spark.createDataFrame([("12",), ("1.5",), ("x",), (" 30 ",), ("1e2",)], "v string")
    got = [r[0] for r in ints.select(F.coalesce(parse_int_text(F.col("v")), F.lit(7))).collect()]
    assert got == [12, 7, 7, 30, 7]


def test_ordinal_encoding(spark):
    cats = {c: None for c in quantity.CAT_FEATURES}
    train = spark.createDataFrame(
        [{**cats, "nombre_producto": v} for v in ["b", "a", None]],
        ", ".join(f"{c} string" for c in quantity.CAT_FEATURES),
    )
    dictionary = quantity.ordinal_dictionary(train)
    rows = spark.createDataFrame(
        [{**cats, "nombre_producto": v, "k": i} for i, v in enumerate(["a", "b", "z", None])],
        ", ".join(f"{c} string" for c in quantity.CAT_FEATURES) + ", k int",
    )
    enc = quantity.encode(rows, dictionary).orderBy("k").collect()
    assert [r["nombre_producto"] for r in enc] == [1.0, 2.0, -1.0, 0.0]
