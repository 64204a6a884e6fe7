import pytest
from pyspark.sql import functions as F

from restock.operators import profile
from restock.plans import jobs
from restock.session import new_work_dir


def _suggestions(spark, batch, products):
    return spark.createDataFrame(
        [(batch, "7", p, "knn_xgb", 1.0, 0.5, i, "") for i, p in enumerate(products, 1)],
        "lote_prediccion_id bigint, cliente_id string, producto_id string, fuente string, cantidad_sugerida double, "
        "score double, posicion int, complementos string",
    )


def test_merged_profiles(spark):
    path = new_work_dir(spark, "test-profiles")

    def profiles(ids, mean):
        return spark.createDataFrame([(i, mean, 1.0, 1.0, 1, 1, "x", None, 1, 2) for i in ids], profile.PROFILE_SCHEMA)

    profile.merge_profiles(spark, profiles(range(100), 1.0), path)
    profile.merge_profiles(spark, profiles([5, 200], 2.0), path)
    profile.merge_profiles(spark, profiles([], 3.0), path)
    stored = {r["cliente_id"]: r["cantidad_media"] for r in profile.read_profiles(spark, path).collect()}
    assert stored == {i: 2.0 if i in (5, 200) else 1.0 for i in [*range(100), 200]}


def test_state_of_a_batch_is_that_of_its_latest_run(spark):
    log = spark.createDataFrame(
        [(1, "2025-01-01", "generando"), (1, "2025-01-01", "fallido"), (1, "2025-01-02", "generando"), (1, "2025-01-02", "completado"), (2, "2025-01-02", "generando")],
        "id bigint, generado_en string, estado string",
    ).withColumn("generado_en", F.to_timestamp("generado_en"))
    assert {r["id"]: r["estado"] for r in jobs.current_batches(log).collect()} == {1: "completado", 2: "generando"}


@pytest.mark.parametrize("params", [{"data_source_type": "csv"}, {"model_name": "m"}, {"model_name": "m", "data_source_type": "CSV"}])
def test_scheduled_job_without_model_or_source_fails_before_training(spark, small_dir, params):
    with pytest.raises(ValueError):
        jobs.train_and_score_all(spark, small_dir, params)


def test_request_without_a_customer_fails(spark, small_dir):
    with pytest.raises(ValueError):
        jobs.recommend_customer(spark, small_dir, None)
