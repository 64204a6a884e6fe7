import random

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F

from restock.operators import rules


def _made_up_baskets(spark, customers=80, products=10, seed=7):
    # Made-up baskets: random products, a few popular ones, one customer holding everything.
    rng = random.Random(seed)
    rows = []
    for c in range(customers):
        size = rng.randint(1, 4)
        items = {f"P{rng.choice([0, 0, 1, 1, 2] + list(range(products)))}" for _ in range(size)}
        rows += [(c, p) for p in sorted(items)]
    rows += [(customers, f"P{p}") for p in range(products)]
    return spark.createDataFrame(rows, "cliente_id bigint, producto_id string")


def test_one_to_one_rules_equal_fpgrowth(spark):
    b = _made_up_baskets(spark)
    n = rules.count_customers(b)
    sup = rules.item_support(b, n)
    params = rules.rule_params(sup, min_support=0.08, min_confidence=0.3)
    fb = rules.frequent_baskets(b, sup, params.min_support, n)
    n_freq = rules.count_customers(fb)
    sets = rules.frequent_itemsets(fb, rules.item_pairs(spark, fb), params.min_support, n_freq)
    ours = rules.association_rules(sets, params, n_freq).collect()

    baskets = fb.groupBy("cliente_id").agg(F.collect_set("producto_id").alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=params.min_support, minConfidence=params.min_confidence).fit(baskets)
    theirs = (
        model.associationRules.where((F.size("antecedent") == 1) & (F.size("consequent") == 1))
        .where(F.col("lift") >= params.min_lift)
        .select(F.col("antecedent")[0].alias("antecedente"), F.col("consequent")[0].alias("consecuente"), "confidence", "lift", "support")
        .collect()
    )

    def key(r):
        return (r["antecedente"], r["consecuente"])

    assert ours and sorted(map(key, ours)) == sorted(map(key, theirs))
    by_key = {key(r): r for r in theirs}
    for r in ours:
        t = by_key[key(r)]
        assert abs(r["confidence"] - t["confidence"]) < 1e-12
        assert abs(r["lift"] - t["lift"]) < 1e-9
        assert abs(r["support"] - t["support"]) < 1e-12
