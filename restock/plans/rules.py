"""Jobs that mine association rules and turn them into suggestions.

Rule expansion, highlights and response rows here use the documented stand-in
quantity (max(promedio_ultimas_3, 0), 2 decimals) and one segment for every
customer, which makes their results exact; the scoring jobs use the model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restock.operators import candidates as cand
from restock.operators import ranking as rk
from restock.operators import rules as ru
from restock.plans.context import SalesData
from restock.plans.suggestions import (
    SUGGESTION_BASE,
    features_cte,
    features_for,
    pareto_cte,
    stand_in_scored,
)
from restock.session import materialize
from restock.sources import customers as cust

# --- the same results stated as DuckDB SQL ------------------------------------

RULES_CTE = """
baskets AS (SELECT DISTINCT cliente_id, producto_id FROM clean),
nb_all AS (SELECT count(DISTINCT cliente_id) AS n FROM baskets),
support AS (
  SELECT producto_id, CAST(count(*) AS BIGINT) AS clientes,
         count(*) / CAST((SELECT n FROM nb_all) AS DOUBLE) AS support
  FROM baskets GROUP BY producto_id
),
params AS (
  SELECT round_even(least(greatest(quantile_cont(support, 0.2), CAST(0.02 AS DOUBLE)), CAST(0.2 AS DOUBLE)) * 1000.0, 0) / 1000.0 AS min_support,
         round_even(least(greatest(2 * avg(support), CAST(0.15 AS DOUBLE)), CAST(0.6 AS DOUBLE)) * 1000.0, 0) / 1000.0 AS min_confidence,
         CAST(1.0 AS DOUBLE) AS min_lift
  FROM support
),
fb AS (
  SELECT b.cliente_id, b.producto_id FROM baskets b JOIN support s USING (producto_id)
  WHERE s.clientes >= floor((SELECT min_support FROM params) * (SELECT n FROM nb_all))
),
nf AS (SELECT count(DISTINCT cliente_id) AS n FROM fb),
pairs AS (
  SELECT a.producto_id AS item_a, b.producto_id AS item_b, CAST(count(*) AS BIGINT) AS clientes
  FROM fb a JOIN fb b ON a.cliente_id = b.cliente_id AND a.producto_id < b.producto_id
  GROUP BY a.producto_id, b.producto_id
),
singles AS (SELECT producto_id AS item_a, CAST(NULL AS VARCHAR) AS item_b, CAST(count(*) AS BIGINT) AS clientes FROM fb GROUP BY producto_id),
itemsets AS (
  SELECT item_a, item_b, clientes, clientes / CAST((SELECT n FROM nf) AS DOUBLE) AS support
  FROM (SELECT * FROM singles UNION ALL SELECT * FROM pairs)
  WHERE clientes / CAST((SELECT n FROM nf) AS DOUBLE) >= (SELECT min_support FROM params)
),
directed AS (
  SELECT item_a AS antecedente, item_b AS consecuente, clientes, support FROM itemsets WHERE item_b IS NOT NULL
  UNION ALL
  SELECT item_b, item_a, clientes, support FROM itemsets WHERE item_b IS NOT NULL
),
rules AS (
  SELECT d.antecedente, d.consecuente, d.support, d.clientes / sa.clientes AS confidence,
         (d.clientes / sa.clientes) / (sc.clientes / CAST((SELECT n FROM nf) AS DOUBLE)) AS lift
  FROM directed d
  JOIN itemsets sa ON sa.item_b IS NULL AND sa.item_a = d.antecedente
  JOIN itemsets sc ON sc.item_b IS NULL AND sc.item_a = d.consecuente
  WHERE d.clientes / sa.clientes >= (SELECT min_confidence FROM params)
    AND (d.clientes / sa.clientes) / (sc.clientes / CAST((SELECT n FROM nf) AS DOUBLE)) >= (SELECT min_lift FROM params)
)"""

EXPANSION_CTE = """
links AS (SELECT antecedente, consecuente, confidence * lift AS score FROM rules),
hits AS (SELECT k.cliente_id, l.antecedente, l.consecuente, l.score FROM pareto k JOIN links l ON l.antecedente = k.producto_id),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cliente_id, consecuente ORDER BY score DESC, antecedente) AS r FROM hits
  ) WHERE r = 1
),
expansion_all AS (
  SELECT b.cliente_id, b.consecuente AS producto_id, b.antecedente, b.score FROM best b
  WHERE NOT EXISTS (SELECT 1 FROM pareto k WHERE k.cliente_id = b.cliente_id AND k.producto_id = b.consecuente)
),
expansion AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY cliente_id ORDER BY score DESC, producto_id) AS INTEGER) AS posicion
  FROM expansion_all
),
expansion_new AS (
  SELECT e.cliente_id, e.producto_id, e.antecedente, e.score,
         CAST(row_number() OVER (PARTITION BY e.cliente_id ORDER BY e.score DESC, e.producto_id) AS INTEGER) AS posicion
  FROM expansion_all e
  WHERE NOT EXISTS (SELECT 1 FROM tot t WHERE t.cliente_id = e.cliente_id AND t.producto_id = e.producto_id)
)"""

CUSTOMERS_CTE = """
requested AS (
  SELECT CAST(id AS BIGINT) AS id, codigo_erp,
    coalesce(TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(codigo_erp, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
                       THEN regexp_replace(codigo_erp, '^\\s+|\\s+$', '', 'g') END AS BIGINT), 0) AS cliente_id,
    TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(codigo_erp, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
             THEN regexp_replace(codigo_erp, '^\\s+|\\s+$', '', 'g') END AS BIGINT) IS NOT NULL AS codigo_valido
  FROM clientes
)"""

STAND_IN_BASE = SUGGESTION_BASE + "," + pareto_cte() + "," + RULES_CTE + "," + EXPANSION_CTE

BASKETS_SQL = "WITH " + STAND_IN_BASE + "\nSELECT * FROM baskets"
ITEM_SUPPORT_SQL = "WITH " + STAND_IN_BASE + "\nSELECT * FROM support"
RULE_PARAMS_SQL = "WITH " + STAND_IN_BASE + "\nSELECT * FROM params"
FREQUENT_BASKETS_SQL = "WITH " + STAND_IN_BASE + "\nSELECT * FROM fb"
ITEM_PAIRS_SQL = "WITH " + STAND_IN_BASE + "\nSELECT * FROM pairs"
FREQUENT_ITEMSETS_SQL = "WITH " + STAND_IN_BASE + "\nSELECT * FROM itemsets"
ASSOCIATION_RULES_SQL = "WITH " + STAND_IN_BASE + "\nSELECT * FROM rules"
RULE_EXPANSION_SQL = "WITH " + STAND_IN_BASE + "\nSELECT * FROM expansion"
RULE_EXPANSION_NEW_ONLY_SQL = "WITH " + STAND_IN_BASE + "\nSELECT * FROM expansion_new"

CUSTOMERS_TO_SCORE_SQL = "WITH " + CUSTOMERS_CTE + "\nSELECT * FROM requested"
SCORABLE_CUSTOMERS_SQL = (
    "WITH "
    + SUGGESTION_BASE
    + ","
    + CUSTOMERS_CTE
    + "\nSELECT DISTINCT cliente_id FROM requested WHERE cliente_id IN (SELECT cliente_id FROM profile)"
)
REJECTED_CUSTOMERS_SQL = (
    "WITH "
    + SUGGESTION_BASE
    + ","
    + CUSTOMERS_CTE
    + """
SELECT id, codigo_erp, cliente_id, CASE WHEN codigo_valido THEN 'sin_historial' ELSE 'codigo_invalido' END AS motivo
FROM requested WHERE cliente_id NOT IN (SELECT cliente_id FROM profile)"""
)
HIGHLIGHTED_CTE = """
scorable AS (SELECT DISTINCT cliente_id FROM requested WHERE cliente_id IN (SELECT cliente_id FROM profile)),
highlight AS (
  SELECT s.cliente_id, d.producto_id, d.complementos, 0.0 AS cantidad_sugerida, 0.0 AS score,
         CAST(row_number() OVER (PARTITION BY s.cliente_id ORDER BY d.producto_id) AS INTEGER) AS posicion
  FROM scorable s, destacados d
)"""
HIGHLIGHTED_SQL = "WITH " + SUGGESTION_BASE + "," + CUSTOMERS_CTE + "," + HIGHLIGHTED_CTE + "\nSELECT * FROM highlight"


def response_rows_sql(apriori: bool, highlights: bool) -> str:
    parts = [
        "SELECT CAST(cliente_id AS VARCHAR) AS cliente_id, producto_id, 'knn_xgb' AS fuente, cantidad_sugerida, "
        "coalesce(score, 0.0) AS score, posicion, '' AS complementos FROM pareto"
    ]
    if apriori:
        parts.append(
            "SELECT CAST(e.cliente_id AS VARCHAR), e.producto_id, 'apriori_xgb', "
            "round_even(greatest(f.promedio_ultimas_3, 0.0) * 100.0, 0) / 100.0, e.score, e.posicion, '' "
            "FROM expansion e JOIN feat_expansion f USING (cliente_id, producto_id)"
        )
    if highlights:
        parts.append(
            "SELECT CAST(cliente_id AS VARCHAR), producto_id, 'destacados', 0.0, 0.0, posicion, "
            "coalesce(complementos, '') FROM highlight"
        )
    return (
        "WITH "
        + STAND_IN_BASE
        + ","
        + features_cte("expansion", "apriori")
        + ","
        + CUSTOMERS_CTE
        + ","
        + HIGHLIGHTED_CTE
        + "\n"
        + "\nUNION ALL\n".join(parts)
    )


RESPONSE_ROWS_SQL = response_rows_sql(False, False)
RESPONSE_ROWS_ALL_BLOCKS_SQL = response_rows_sql(True, True)


# --- jobs ----------------------------------------------------------------------


def mined(data: SalesData, **overrides) -> ru.MinedRules:
    return ru.mine_rules(data.spark, data.clean, **overrides)


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products each customer ever bought."""
    return ru.baskets(SalesData(spark, data_dir).clean)


def item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers who bought each product."""
    return mined(SalesData(spark, data_dir)).supports


def rule_params(spark: SparkSession, data_dir: str, **overrides: float) -> DataFrame:
    """Minimum support, confidence and lift derived from the product supports."""
    return mined(SalesData(spark, data_dir), **overrides).params.frame(spark)


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets trimmed to frequent products; baskets left empty disappear."""
    return mined(SalesData(spark, data_dir)).frequent_baskets


def item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers holding both products, for every pair of frequent products."""
    return mined(SalesData(spark, data_dir)).pairs


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent single products and pairs over the trimmed baskets."""
    return mined(SalesData(spark, data_dir)).itemsets


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-to-one rules with support, confidence and lift, ranked by confidence."""
    return ru.ranked_rules(mined(SalesData(spark, data_dir)).rules)


def _expansion(data: SalesData, new_only: bool) -> DataFrame:
    chosen = rk.pareto_filter(stand_in_scored(data), rk.ScoringParams())
    owned = data.pair_totals if new_only else None
    return rk.rule_expansion(chosen, mined(data).rules, owned)


def rule_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products linked by rules to each customer's chosen neighbour products."""
    return _expansion(SalesData(spark, data_dir), False)


def rule_expansion_new_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule suggestions the customer never bought."""
    return _expansion(SalesData(spark, data_dir), True)


def customers_to_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register rows with their ERP code parsed to an integer id."""
    return cust.customers_to_score(SalesData(spark, data_dir).table("clientes"))


def scorable_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested ids present in the trained profile."""
    data = SalesData(spark, data_dir)
    return cust.scorable_customers(cust.customers_to_score(data.table("clientes")), data.profile)


def rejected_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested codes that cannot be scored, with the reason."""
    data = SalesData(spark, data_dir)
    return cust.rejected_customers(cust.customers_to_score(data.table("clientes")), data.profile)


def _highlighted(data: SalesData) -> DataFrame:
    scorable = cust.scorable_customers(cust.customers_to_score(data.table("clientes")), data.profile)
    return rk.highlighted(scorable, data.table("destacados"))


def highlighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highlighted products for every scorable customer."""
    return _highlighted(SalesData(spark, data_dir))


def stand_in_response(data: SalesData, apriori: bool, highlights: bool) -> DataFrame:
    knn_block = rk.pareto_filter(stand_in_scored(data), rk.ScoringParams())
    rule_block = None
    if apriori:
        # Each is used twice below, and plans would build it twice.
        knn_block = materialize(knn_block, "neighbour-suggestions")
        expansion = materialize(rk.rule_expansion(knn_block, mined(data).rules), "rule-suggestions")
        feats = features_for(data, expansion, source=cand.SOURCE_RULES)
        rule_block = expansion.join(rk.stand_in_quantity(feats), ["cliente_id", "producto_id"])
    highlight_block = _highlighted(data) if highlights else None
    return rk.response_rows(knn_block, rule_block, highlight_block)


def response_rows(
    spark: SparkSession, data_dir: str, recomendacion_apriori: bool = False, recomendacion_destacados: bool = False
) -> DataFrame:
    """Each customer's neighbour, rule and highlight blocks as positioned response rows."""
    return stand_in_response(SalesData(spark, data_dir), recomendacion_apriori, recomendacion_destacados)


def response_rows_all_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response rows with the rule and highlight blocks switched on."""
    return stand_in_response(SalesData(spark, data_dir), True, True)
