import datetime as dt

import pytest
from restock.plans import reports as R
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    (R.suggestion_coverage, R.SUGGESTION_COVERAGE_SQL),
    (R.suggestion_uptake, R.SUGGESTION_UPTAKE_SQL),
    (R.route_order_plan, R.ROUTE_ORDER_PLAN_SQL),
    (R.suggestion_changes, R.SUGGESTION_CHANGES_SQL),
    (R.sales_drift, R.SALES_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_reports_match_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)
