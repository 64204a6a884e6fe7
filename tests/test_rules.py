import pytest

from restock.plans import rules as R
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    (R.baskets, R.BASKETS_SQL),
    (R.item_support, R.ITEM_SUPPORT_SQL),
    (R.rule_params, R.RULE_PARAMS_SQL),
    (R.frequent_baskets, R.FREQUENT_BASKETS_SQL),
    (R.item_pairs, R.ITEM_PAIRS_SQL),
    (R.frequent_itemsets, R.FREQUENT_ITEMSETS_SQL),
    (R.association_rules, R.ASSOCIATION_RULES_SQL),
    (R.rule_expansion, R.RULE_EXPANSION_SQL),
    (R.rule_expansion_new_only, R.RULE_EXPANSION_NEW_ONLY_SQL),
    (R.customers_to_score, R.CUSTOMERS_TO_SCORE_SQL),
    (R.scorable_customers, R.SCORABLE_CUSTOMERS_SQL),
    (R.rejected_customers, R.REJECTED_CUSTOMERS_SQL),
    (R.highlighted, R.HIGHLIGHTED_SQL),
    (R.response_rows, R.RESPONSE_ROWS_SQL),
    (R.response_rows_all_blocks, R.RESPONSE_ROWS_ALL_BLOCKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_rule_jobs_match_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)
