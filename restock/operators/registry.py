"""Job parameters, model versions, metrics and prediction batches.

These are small register tables, but every operation is still a set operation
(window over a key, anti/semi joins, unpivot) so that none depends on the table
fitting on one machine.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restock.functions import parse_bool_text, parse_int_text
from restock.schema import DEFAULT_CANTIDAD_MINIMA, DEFAULT_PORCENTAJE_PARETO, DEFAULT_TOP_N

# Time zone of the day stamp in version strings.
VERSION_TIME_ZONE = "America/La_Paz"

INT_PARAMS = {
    "cantidad_minima": DEFAULT_CANTIDAD_MINIMA,
    "top_n": DEFAULT_TOP_N,
    "porcentaje_pareto": DEFAULT_PORCENTAJE_PARETO,
}
BOOL_PARAMS = {"solo_nuevos": False, "recomendacion_apriori": False, "recomendacion_destacados": False}


def latest_per(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """The first row of each ``keys`` group in ``order`` (groups are small: one per key)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


# --- parameters --------------------------------------------------------------


def params_map(rows: DataFrame) -> DataFrame:
    """One map of raw text values per scheduled job (keys exactly as stored)."""
    return rows.groupBy("tarea_programada_id").agg(
        F.map_from_entries(F.collect_list(F.struct("clave", "valor"))).alias("parametros")
    )


def params_typed(maps: DataFrame) -> DataFrame:
    """Typed scoring parameters with defaults from each job's parameter map."""
    p = F.col("parametros")
    ints = [
        F.coalesce(parse_int_text(p[k]).try_cast("int"), F.lit(default)).cast("int").alias(k)
        for k, default in INT_PARAMS.items()
    ]
    bools = [F.coalesce(parse_bool_text(p[k]), F.lit(default)).alias(k) for k, default in BOOL_PARAMS.items()]
    return maps.select(F.col("tarea_programada_id").cast("bigint").alias("tarea_programada_id"), *ints, *bools)


# --- versions ----------------------------------------------------------------


def active_versions(versions: DataFrame) -> DataFrame:
    """Per model, the active row trained last (ties to the larger id)."""
    active = versions.where(F.col("activo"))
    return latest_per(active, ["nombre_modelo"], [F.col("entrenado_en").desc(), F.col("id").desc()]).select(
        "nombre_modelo", "id", "version", "entrenado_en", "ruta_pkl"
    )


def version_string(trained_at_utc: dt.datetime) -> str:
    """Day stamp yyyy.MM.dd of a UTC training time, in the business time zone."""
    from zoneinfo import ZoneInfo

    local = trained_at_utc.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(VERSION_TIME_ZONE))
    return local.strftime("%Y.%m.%d")


def artifact_path(base: str, model: str, version: str, run_id: str) -> str:
    """Folder of one training run: unique per run even when the day stamp repeats."""
    return f"{base.rstrip('/')}/modelo_{model}_{version}_{run_id}"


def register_version(
    spark: SparkSession,
    versions: DataFrame,
    model: str,
    trained_at_utc: dt.datetime,
    source_type: str,
    parameters: str,
    base_path: str,
    run_id: str | None = None,
) -> DataFrame:
    """The version table after adding a new active version of ``model``; every other
    version of that model becomes inactive, other models are unchanged."""
    run_id = run_id or uuid.uuid4().hex[:12]
    trained_at_utc = trained_at_utc.replace(tzinfo=dt.timezone.utc)  # else it is read in this machine's zone
    version = version_string(trained_at_utc)
    max_id = versions.agg(F.max("id")).first()[0] or 0
    new = spark.createDataFrame(
        [
            (
                max_id + 1,
                model,
                version,
                trained_at_utc,
                artifact_path(base_path, model, version, run_id),
                source_type,
                parameters,
                True,
                False,
            )
        ],
        "id bigint, nombre_modelo string, version string, entrenado_en timestamp, ruta_pkl string, "
        "tipo_fuente_datos string, parametros string, activo boolean, eliminado boolean",
    )
    old = versions.select(
        "id",
        "nombre_modelo",
        "version",
        "entrenado_en",
        "ruta_pkl",
        "tipo_fuente_datos",
        "parametros",
        F.when(F.col("nombre_modelo") == F.lit(model), F.lit(False)).otherwise(F.col("activo")).alias("activo"),
        "eliminado",
    )
    return old.unionByName(new)


# --- metrics -----------------------------------------------------------------


def metrics_latest(metrics: DataFrame, versions: DataFrame) -> DataFrame:
    """Current value of each (version, metric, split); a null split is its own group."""
    latest = latest_per(
        metrics, ["version_modelo_id", "nombre_metrica", "split"], [F.col("calculado_en").desc(), F.col("id").desc()]
    )
    names = versions.select(F.col("id").alias("version_modelo_id"), "nombre_modelo", "version")
    return latest.join(names, "version_modelo_id", "left").select(
        "version_modelo_id", "nombre_modelo", "version", "nombre_metrica", "split", "valor_metrica", "calculado_en"
    )


def metrics_long(spark: SparkSession, version_id: int, values: Mapping[str, float], split: str = "train") -> DataFrame:
    """One metric row per named value of a training run (an unpivot of one row)."""
    names = list(values)
    wide = spark.createDataFrame(
        [tuple([version_id] + [float(values[n]) for n in names])],
        ", ".join(["version_modelo_id bigint"] + [f"`{n}` double" for n in names]),
    )
    return wide.unpivot("version_modelo_id", names, "nombre_metrica", "valor_metrica").withColumn(
        "split", F.lit(split)
    )


# --- batches -----------------------------------------------------------------


def latest_completed_batch(batches: DataFrame) -> DataFrame:
    """Per model, the completed batch generated last (ties to the larger id)."""
    done = batches.where(F.col("estado") == "completado")
    return latest_per(done, ["nombre_modelo"], [F.col("generado_en").desc(), F.col("id").desc()]).select(
        "nombre_modelo", "id", "version_modelo_id", "generado_en"
    )


def parse_params_json(text: str | None) -> dict:
    import json

    try:
        value = json.loads(text or "{}")
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def typed_from_mapping(params: Mapping[str, object]) -> dict:
    """Driver-side twin of :func:`params_typed` for one parameter mapping."""
    import re

    out: dict[str, object] = {}
    for k, default in INT_PARAMS.items():
        v = params.get(k)
        text = str(v).strip() if v is not None else ""
        out[k] = int(text) if re.fullmatch(r"[+-]?[0-9]+", text) else default
    for k, default in BOOL_PARAMS.items():
        v = params.get(k)
        if v is None:
            out[k] = default
        elif isinstance(v, bool):
            out[k] = v
        else:
            out[k] = str(v).strip().lower() in ("true", "1", "yes", "y")
    return out

