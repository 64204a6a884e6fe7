"""Baskets, product supports and one-to-one association rules.

Pairs are counted per block of customers as a co-occurrence matrix product
(BᵀB of the block's 0/1 basket matrix) inside ``applyInPandas``, then summed
over blocks with a partially aggregated ``groupBy``. A task never lists the pairs
of one basket, so a customer that bought every product costs the same as any
other; the output of a block is bounded by (frequent products)².
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from restock.functions.columns import round_half_even_py
from restock.operators.blocks import empty_frame
from restock.session import ship_package

# Bounds of the automatic rule thresholds.
SUPPORT_BOUNDS = (0.02, 0.20)
CONFIDENCE_BOUNDS = (0.15, 0.60)
SUPPORT_PERCENTILE = 0.2
DEFAULT_MIN_LIFT = 1.0

# Cells of one block's dense basket matrix (customers x products), about 64 MB of float32.
MAX_BLOCK_CELLS = 16_000_000

PAIR_SCHEMA = T.StructType(
    [
        T.StructField("item_a", T.StringType()),
        T.StructField("item_b", T.StringType()),
        T.StructField("clientes", T.LongType()),
    ]
)


@dataclass(frozen=True)
class RuleParams:
    min_support: float
    min_confidence: float
    min_lift: float

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.min_support, self.min_confidence, self.min_lift)],
            "min_support double, min_confidence double, min_lift double",
        )


def baskets(clean: DataFrame) -> DataFrame:
    """Distinct (customer, product) pairs; product codes compare exactly."""
    return clean.select("cliente_id", "producto_id").distinct()


def count_customers(basket_rows: DataFrame) -> int:
    return basket_rows.select("cliente_id").distinct().count()


def item_support(basket_rows: DataFrame, n: int | None = None) -> DataFrame:
    """Per product: customers holding it and their share of all basket customers."""
    if n is None:
        n = count_customers(basket_rows)
    return (
        basket_rows.groupBy("producto_id")
        .agg(F.count(F.lit(1)).alias("clientes"))
        .withColumn("support", F.col("clientes") / F.lit(float(n)))
    )


def rule_params(supports: DataFrame, **overrides: float | None) -> RuleParams:
    """Thresholds from the product supports (one aggregate row).

    min_support = 20th percentile (linear) clipped to [0.02, 0.20]; min_confidence =
    2 x mean support clipped to [0.15, 0.60]; both rounded to 3 decimals; min_lift 1.
    Keyword overrides (min_support, min_confidence, min_lift) replace any of them.
    """
    row = supports.agg(
        F.percentile("support", F.lit(SUPPORT_PERCENTILE)).alias("p"), F.avg("support").alias("m")
    ).first()
    p = row["p"] if row["p"] is not None else 0.0
    m = row["m"] if row["m"] is not None else 0.0
    ms = round_half_even_py(min(max(p, SUPPORT_BOUNDS[0]), SUPPORT_BOUNDS[1]), 3)
    mc = round_half_even_py(min(max(2 * m, CONFIDENCE_BOUNDS[0]), CONFIDENCE_BOUNDS[1]), 3)
    ml = DEFAULT_MIN_LIFT
    if overrides.get("min_support") is not None:
        ms = float(overrides["min_support"])
    if overrides.get("min_confidence") is not None:
        mc = float(overrides["min_confidence"])
    if overrides.get("min_lift") is not None:
        ml = float(overrides["min_lift"])
    return RuleParams(ms, mc, ml)


def frequent_baskets(basket_rows: DataFrame, supports: DataFrame, min_support: float, n: int) -> DataFrame:
    """Basket rows of products held by at least floor(min_support * n) customers."""
    floor_count = math.floor(min_support * n)
    frequent = supports.where(F.col("clientes") >= F.lit(floor_count)).select("producto_id")
    return basket_rows.join(frequent, "producto_id", "left_semi").select("cliente_id", "producto_id")


def _cooccurrence(pdf: pd.DataFrame) -> pd.DataFrame:
    items = np.array(sorted(pdf["producto_id"].unique()), dtype=object)
    if len(items) < 2:
        return empty_frame(PAIR_SCHEMA)
    item_idx = pd.Index(items).get_indexer(pdf["producto_id"])
    cust_idx, _ = pd.factorize(pdf["cliente_id"])
    n_cust = int(cust_idx.max()) + 1
    basket = np.zeros((n_cust, len(items)), dtype=np.float32)
    basket[cust_idx, item_idx] = 1.0
    counts = basket.T @ basket
    a, b = np.nonzero(np.triu(counts, k=1))
    return pd.DataFrame(
        {"item_a": items[a], "item_b": items[b], "clientes": counts[a, b].astype(np.int64)}
    )


def item_pairs(spark: SparkSession, freq_baskets: DataFrame, n_customers: int | None = None, n_items: int | None = None) -> DataFrame:
    """Customers holding both products, per unordered pair (item_a < item_b by code point)."""
    ship_package(spark)
    if n_customers is None:
        n_customers = count_customers(freq_baskets)
    if n_items is None:
        n_items = freq_baskets.select("producto_id").distinct().count()
    rows_per_block = max(1, MAX_BLOCK_CELLS // max(n_items, 1))
    blocks = max(
        math.ceil(max(n_customers, 1) / rows_per_block), min(spark.sparkContext.defaultParallelism, n_customers or 1)
    )
    return (
        freq_baskets.withColumn("_blk", F.pmod(F.xxhash64("cliente_id"), F.lit(blocks)))
        .groupBy("_blk")
        .applyInPandas(_cooccurrence, PAIR_SCHEMA)
        .groupBy("item_a", "item_b")
        .agg(F.sum("clientes").alias("clientes"))
    )


def frequent_itemsets(freq_baskets: DataFrame, pairs: DataFrame, min_support: float, n: int) -> DataFrame:
    """Single products and pairs with support (over the n trimmed baskets) >= min_support."""
    singles = (
        freq_baskets.groupBy("producto_id")
        .agg(F.count(F.lit(1)).alias("clientes"))
        .select(F.col("producto_id").alias("item_a"), F.lit(None).cast("string").alias("item_b"), "clientes")
    )
    both = singles.unionByName(pairs.select("item_a", "item_b", "clientes"))
    return both.withColumn("support", F.col("clientes") / F.lit(float(n))).where(
        F.col("support") >= F.lit(min_support)
    )


def association_rules(itemsets: DataFrame, params: RuleParams, n: int) -> DataFrame:
    """Both directions of every frequent pair, kept by confidence and lift."""
    singles = itemsets.where(F.col("item_b").isNull()).select(
        F.col("item_a").alias("producto_id"), F.col("clientes").alias("c_item")
    )
    pairs = itemsets.where(F.col("item_b").isNotNull())
    directed = pairs.select(
        F.col("item_a").alias("antecedente"), F.col("item_b").alias("consecuente"), "clientes", "support"
    ).unionByName(
        pairs.select(F.col("item_b").alias("antecedente"), F.col("item_a").alias("consecuente"), "clientes", "support")
    )
    ante = singles.select(F.col("producto_id").alias("antecedente"), F.col("c_item").alias("c_ante"))
    cons = singles.select(F.col("producto_id").alias("consecuente"), F.col("c_item").alias("c_cons"))
    rules = (
        directed.join(ante, "antecedente")
        .join(cons, "consecuente")
        .withColumn("confidence", F.col("clientes") / F.col("c_ante"))
        .withColumn("lift", F.col("confidence") / (F.col("c_cons") / F.lit(float(n))))
        .where((F.col("confidence") >= F.lit(params.min_confidence)) & (F.col("lift") >= F.lit(params.min_lift)))
    )
    return rules.select("antecedente", "consecuente", "support", "confidence", "lift")


def ranked_rules(rules: DataFrame) -> DataFrame:
    """Rules in their stored order: confidence descending, then antecedent, consequent."""
    return rules.orderBy(F.col("confidence").desc(), "antecedente", "consecuente")


@dataclass
class MinedRules:
    """Every intermediate of rule mining for one history."""

    baskets: DataFrame
    supports: DataFrame
    params: RuleParams
    n_customers: int
    frequent_baskets: DataFrame
    n_frequent: int
    pairs: DataFrame
    itemsets: DataFrame
    rules: DataFrame


def mine_rules(spark: SparkSession, clean: DataFrame, **overrides: float | None) -> MinedRules:
    """Baskets -> supports -> thresholds -> trimmed baskets -> itemsets -> rules."""
    # Baskets are read by five steps (counts, supports, trimming, pairs, itemsets).
    b = baskets(clean).persist(StorageLevel.MEMORY_AND_DISK)
    n = count_customers(b)
    sup = item_support(b, n)
    params = rule_params(sup, **overrides)
    fb = frequent_baskets(b, sup, params.min_support, n).persist(StorageLevel.MEMORY_AND_DISK)
    n_freq = count_customers(fb)
    pairs = item_pairs(spark, fb, n_freq)
    sets = frequent_itemsets(fb, pairs, params.min_support, max(n_freq, 1))
    rules = association_rules(sets, params, max(n_freq, 1))
    return MinedRules(b, sup, params, n, fb, n_freq, pairs, sets, rules)
