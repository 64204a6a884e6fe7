import pytest
from pyspark.sql import functions as F

from restock.operators import features, profile
from restock.plans import history as H
from restock.plans.context import SalesData
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    (H.clean_history, H.CLEAN_HISTORY_SQL),
    (H.clean_stats, H.CLEAN_STATS_SQL),
    (H.derived_features, H.DERIVED_FEATURES_SQL),
    (H.customer_totals, H.CUSTOMER_TOTALS_SQL),
    (H.customer_profile, H.CUSTOMER_PROFILE_SQL),
    (H.profile_scaled, H.PROFILE_SCALED_SQL),
    (H.reference_date, H.REFERENCE_DATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_history_jobs_match_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("slice_rows", [3, 40])
def test_large_pairs_are_sliced(spark, odd_dir, slice_rows):
    """Slices of a few lines, with many lines of one instant, give the features of whole histories."""
    clean = SalesData(spark, odd_dir).clean
    busiest = clean.groupBy("cliente_id").count().orderBy(F.desc("count"), "cliente_id").first()["cliente_id"]
    clean = clean.where(F.col("cliente_id") <= busiest).withColumn("producto_id", F.when(F.col("cliente_id") == busiest, "P").otherwise(F.col("producto_id"))).cache()
    whole, sliced = (features.line_features(clean, slice_rows=n) for n in (features.SLICE_ROWS, slice_rows))
    columns = [c for c in whole.columns if c != features.POSITION]

    def rows(lines):
        return sorted(str([round(v, 9) if isinstance(v, float) else v for v in r]) for r in lines.select(*columns).collect())

    assert rows(sliced) == rows(whole)
    order = sliced.where(F.col("cliente_id") == busiest).orderBy(features.POSITION).select("fecha_venta").collect()
    assert order == sorted(order)
    assert sliced.where(F.col("cliente_id") == busiest).select(F.shiftright(features.POSITION, 40)).distinct().count() > 3


def plan_lines(df, start):
    """The steps of the optimised plan of ``df`` that begin with ``start``."""
    steps = (line.lstrip(" :+-") for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines())
    return [step for step in steps if step.startswith(start)]


def test_profile_sorts_lines_by_time_alone(spark, small_dir):
    """The wide text columns of a line take no part in the windows behind a profile."""
    windows = plan_lines(profile.customer_profile(SalesData(spark, small_dir).lines), "Window")
    assert windows and not [w for w in windows if "nombre_producto" in w]


def test_totals_meet_lines_by_pair(spark, small_dir):
    """No task gets all lines of one customer when its totals are added."""
    data = SalesData(spark, small_dir)
    joins = plan_lines(data.derived, "Join LeftOuter")
    assert joins and all("producto_id" in join for join in joins)
    assert not [w for w in plan_lines(data.totals, "Window") if "nombre_producto" in w]


def test_segments_meet_lines_by_pair(spark, small_dir):
    data = SalesData(spark, small_dir)
    segments = data.clean.select("cliente_id").distinct().withColumn("segmento", F.lit(1))
    joins = plan_lines(profile.history_with_segment(data.derived, segments), "Join LeftOuter")
    assert joins and all("producto_id" in join for join in joins)


def test_lines_of_customers_are_found_by_pair(spark):
    history = spark.createDataFrame([(1, "A", 1.0), (2, "A", 2.0), (3, "B", 3.0), (3, "B", 3.0), (3, "C", 4.0)], "cliente_id long, producto_id string, cantidad_vendida double")
    found = features.lines_of(history, spark.createDataFrame([(1,), (3,)], "cliente_id long"))
    assert sorted(r["cantidad_vendida"] for r in found.collect()) == [1.0, 3.0, 3.0, 4.0]
    assert "producto_id" in plan_lines(found, "Join LeftSemi")[0]
