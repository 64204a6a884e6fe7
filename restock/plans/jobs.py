"""The training job, the scoring jobs and the scheduled train-then-score job.

Training reads the feed, cleans and enriches it, segments customers, picks the
neighbour count, mines rules, tunes and fits the quantity forest, writes every
artifact under a folder unique to the run and registers the version as the
only active one of its model. Scoring loads the active version's artifacts and
scores any set of customers in one distributed pass: a request for one customer
is a one-row customer table.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from restock.operators import candidates as cand
from restock.operators import neighbors as nb
from restock.operators import quantity as qm
from restock.operators import ranking as rk
from restock.operators import registry as reg
from restock.operators import results as res
from restock.operators.artifacts import load_artifacts, load_model, save_artifacts
from restock.operators.cleaning import clean_stats
from restock.operators.features import max_sale_micros, reference_month
from restock.operators.forest import Forest
from restock.operators.journal import Journal
from restock.operators.profile import segmented_profile
from restock.operators.reports import DAY_MICROS, hit_rates
from restock.operators.segments import fit_kmeans, kmeans_labels
from restock.plans.context import SalesData
from restock.plans.rules import mined
from restock.schema import RF_FEATURES
from restock.session import materialize, new_work_dir, shared_dir
from restock.sources import customers as cust
from restock.sources.sales import load_sales_by_type

ARTIFACT_TABLES = ["historial", "perfil_segmentado", "vectores", "reglas", "diccionario", "parametros", "bosque"]


@dataclass
class TrainingRun:
    """What a training run produced and where it is stored."""

    path: str
    version_id: int
    versions_path: str
    stats: dict
    history: DataFrame


def train_model(
    spark: SparkSession,
    history: DataFrame,
    versions: DataFrame,
    model_name: str,
    source_type: str,
    work_dir: str,
    *,
    parameters: dict | None = None,
    trained_at: dt.datetime | None = None,
) -> TrainingRun:
    """Train every model part from a raw history and register the new version.

    ``history`` is the feed under internal column names (any source). Fails, and
    registers nothing, when no frequent item set exists.
    """
    stats_row = clean_stats(history).first().asDict()
    shared_dir(spark)
    data = SalesData(spark, "", history=history)
    # The enriched lines feed the profile, the training rows, the totals and the
    # stored history: write them once to the shared checkpoint folder, which also
    # cuts the lineage every later stage would otherwise recompute after a loss.
    data.lines = data.lines.checkpoint(eager=True)
    rules = mined(data)
    if rules.itemsets.isEmpty():
        raise RuntimeError("no frequent item set exists: the training job stops without registering a version")
    k_segments, silhouette = data.segment_choice
    kmeans = fit_kmeans(data.scaled, k_segments)
    segments = kmeans_labels(kmeans, data.scaled).cache()
    data.segments = segments  # the neighbour count is chosen on these segments
    k_neighbors = data.neighbor_k
    training = data.training_set(segments).cache()
    dictionary = qm.ordinal_dictionary(training).cache()
    search = qm.rf_search(spark, training, dictionary)
    forest = qm.fit_forest(training, dictionary, qm.chosen_params(search))

    trained_at = trained_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    run_id = uuid.uuid4().hex[:12]
    version = reg.version_string(trained_at)
    path = reg.artifact_path(f"{work_dir}/modelos", model_name, version, run_id)
    run_params = spark.createDataFrame(
        [(k_segments, float(silhouette), k_neighbors, max_sale_micros(data.clean))],
        "k_segmentos int, silhouette double, k_vecinos int, fecha_max_us bigint",
    )
    save_artifacts(
        {
            "historial": data.slim,
            "perfil_segmentado": segmented_profile(data.profile, segments),
            "vectores": data.vectors(segments),
            "reglas": rules.rules,
            "diccionario": dictionary,
            "parametros": run_params,
            "bosque": forest.trees,
        },
        path,
        {"kmeans": kmeans},
    )
    table = reg.register_version(
        spark, versions, model_name, trained_at, source_type, json.dumps(parameters or {}), f"{work_dir}/modelos", run_id
    )
    versions_path = f"{work_dir}/version_modelo-{run_id}"
    table.write.mode("errorifexists").parquet(versions_path)
    version_id = spark.read.parquet(versions_path).agg(F.max("id")).first()[0]
    stats_row.update(k_segmentos=k_segments, k_vecinos=k_neighbors, n_reglas=rules.rules.count())
    return TrainingRun(path, version_id, versions_path, stats_row, spark.read.parquet(f"{path}/historial"))


@dataclass
class Artifacts:
    """A trained version loaded for scoring."""

    history: DataFrame
    profile: DataFrame
    vectors: DataFrame
    rules: DataFrame
    dictionary: DataFrame
    forest: Forest
    kmeans: KMeansModel
    k_neighbors: int
    month: int | None
    max_micros: int | None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Artifacts":
        t = load_artifacts(spark, path, ARTIFACT_TABLES)
        p = t["parametros"].first()
        return cls(
            history=t["historial"],
            profile=t["perfil_segmentado"],
            vectors=t["vectores"],
            rules=t["reglas"],
            dictionary=t["diccionario"],
            forest=Forest(t["bosque"], RF_FEATURES),
            kmeans=load_model(path, "kmeans", KMeansModel),
            k_neighbors=int(p["k_vecinos"]),
            month=reference_month(p["fecha_max_us"]),
            max_micros=p["fecha_max_us"],
        )


def active_artifact_path(versions: DataFrame, model_name: str) -> str:
    row = reg.active_versions(versions).where(F.col("nombre_modelo") == model_name).first()
    if row is None:
        raise RuntimeError(f"model {model_name!r} has no active version")
    return row["ruta_pkl"]


def recommend(
    spark: SparkSession, art: Artifacts, customers: DataFrame, params: rk.ScoringParams, highlights: DataFrame
) -> DataFrame:
    """Response rows for every customer in ``customers`` (cliente_id) present in the profile.

    The neighbour search runs only for the requested customers against all
    profiled customers; per-customer statistics are computed only for the
    requested customers and their neighbours.
    """
    wanted = customers.select("cliente_id").distinct().join(art.profile.select("cliente_id"), "cliente_id", "left_semi")
    left = art.vectors.join(wanted, "cliente_id", "left_semi")
    neighbours = nb.knn_neighbors(spark, left, art.k_neighbors, right=art.vectors)
    slim = art.history
    involved = wanted.unionByName(neighbours.select(F.col("vecino_id").alias("cliente_id"))).distinct()
    own_slim = slim.join(wanted, "cliente_id", "left_semi")
    totals = cand.pair_totals(slim.join(involved, "cliente_id", "left_semi"))
    pairs = cand.pair_stats(own_slim, art.max_micros)
    products = cand.product_stats(slim)
    base = cand.customer_base(own_slim)
    segments = art.profile.select("cliente_id", "segmento")

    cands = cand.knn_candidates(neighbours, totals)
    if params.solo_nuevos:
        cands = cand.drop_owned(cands, totals)
    feats = cand.candidate_features(cands, pairs, products, base, art.month, segments, cand.SOURCE_NEIGHBOURS)
    q = qm.suggested_quantity(art.forest, feats, art.dictionary)
    knn_block = rk.pareto_filter(q.join(cands.select("cliente_id", "producto_id", "score"), ["cliente_id", "producto_id"]), params)

    rule_block = None
    if params.recomendacion_apriori:
        owned = totals.join(wanted, "cliente_id", "left_semi") if params.solo_nuevos else None
        expansion = rk.rule_expansion(knn_block, art.rules, owned)
        rfeats = cand.candidate_features(expansion, pairs, products, base, art.month, segments, cand.SOURCE_RULES)
        rq = qm.suggested_quantity(art.forest, rfeats, art.dictionary)
        rule_block = expansion.join(rq, ["cliente_id", "producto_id"])
    highlight_block = rk.highlighted(wanted, highlights) if params.recomendacion_destacados else None
    return rk.response_rows(knn_block, rule_block, highlight_block)


def score_customers(
    spark: SparkSession,
    art: Artifacts,
    requested: DataFrame,
    params: rk.ScoringParams,
    highlights: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """(response rows, rejected codes) for requested rows as :func:`restock.sources.customers.customers_to_score`
    gives them; a code on two rows is scored once."""
    rejected = cust.rejected_customers(requested, art.profile)
    return recommend(spark, art, requested, params, highlights), rejected


@dataclass
class BatchRun:
    batch_id: int
    results_path: str
    batches_path: str
    rejected_path: str
    rows: int


def next_batch_id(batches: DataFrame) -> int:
    return (batches.agg(F.max("id")).first()[0] or 0) + 1


def run_batch(
    spark: SparkSession,
    art: Artifacts,
    register: DataFrame,
    batches: DataFrame,
    model_name: str,
    version_id: int,
    params: rk.ScoringParams,
    raw_params: dict,
    highlights: DataFrame,
    results_path: str,
    batches_path: str,
    batch_id: int | None = None,
    started: dt.datetime | None = None,
) -> BatchRun:
    """Score every registered customer into one stored batch.

    The batch row is appended in state 'generando', the rows replace whatever the
    batch held (a restarted batch never stores rows twice), then a 'completado' row
    with the stored count is appended; on failure a 'fallido' row is appended and
    the error raised. The batch table is an append-only log whose rows all carry the
    time when the batch began: see :func:`current_batches`. Register codes that cannot be
    scored are stored beside the results, by batch. ``batch_id`` and ``started`` are those
    of a batch that goes on; without them a new one is opened.
    """
    if register.isEmpty():
        raise RuntimeError("there are no customers to score")
    batch_id = next_batch_id(batches) if batch_id is None else batch_id
    started = started or dt.datetime.now(dt.timezone.utc)
    rejected_path = f"{results_path}-rechazados/{batch_id}"

    def log(state: str, count: int) -> None:
        spark.createDataFrame(
            [(batch_id, model_name, version_id, started, count,
              json.dumps(raw_params), state, False)],
            "id bigint, nombre_modelo string, version_modelo_id bigint, generado_en timestamp, "
            "cantidad_predicciones int, parametros string, estado string, eliminado boolean",
        ).write.mode("append").parquet(batches_path)

    log("generando", 0)
    try:
        rows, rejected = score_customers(spark, art, cust.customers_to_score(register), params, highlights)
        rejected.write.mode("overwrite").parquet(rejected_path)
        res.replace_batch(spark, rows, results_path, batch_id)
        stored = res.read_store(spark, results_path).where(F.col("lote_prediccion_id") == batch_id).count()
        log("completado", stored)
    except Exception:
        log("fallido", 0)
        raise
    return BatchRun(batch_id, results_path, batches_path, rejected_path, stored)


def current_batches(log: DataFrame) -> DataFrame:
    """The batch log reduced to the state of each batch's latest run: closed, if it has closed.

    A run that went on after a failure keeps its start, so its success counts, not the failure.
    """
    return reg.latest_per(log, ["id"], [F.col("generado_en").desc(), F.col("estado") == "generando", F.col("estado") == "fallido"])


def unfinished_batch(batches: DataFrame) -> Row | None:
    """The batch that a stopped job left open: the latest still in state 'generando'."""
    # The start is read as seconds, so that it does not depend on the machine's time zone.
    open_batches = batches.where(F.col("estado") == "generando").withColumn("us", F.unix_micros("generado_en"))
    return open_batches.orderBy(F.desc("us"), F.desc("id")).first()


def resume_batch(
    spark: SparkSession, art: Artifacts, batch: Row, register: DataFrame, batches: DataFrame, highlights: DataFrame, results_path: str, batches_path: str
) -> BatchRun:
    """Finish ``batch`` with its own parameters, id, version and start, as if it had never stopped."""
    raw_params = reg.parse_params_json(batch["parametros"])
    started = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=batch["us"])
    return run_batch(
        spark, art, register, batches, batch["nombre_modelo"], batch["version_modelo_id"], rk.ScoringParams(**reg.typed_from_mapping(raw_params)),
        raw_params, highlights, results_path, batches_path, batch["id"], started,
    )


def backtest(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """How well suggestions from older sales foretell the last ``days`` days, per block.

    Trains on the lines before those days alone, in a folder of its own, and suggests for
    every customer who then bought something. Registered versions and batches stay as they are.
    """
    data = SalesData(spark, data_dir)
    last = max_sale_micros(data.clean)
    if last is None:
        raise RuntimeError("there are no sales to test against")
    older = F.unix_micros("fecha_venta") <= last - days * DAY_MICROS
    work = new_work_dir(spark, "backtest")
    run = train_model(spark, data.clean.where(older), data.table("version_modelo"), "prueba", "parquet", work)
    art = Artifacts.load(spark, run.path)
    bought = (
        data.clean.where(~older)
        .join(art.profile.select("cliente_id"), "cliente_id", "left_semi")
        .groupBy("cliente_id", "producto_id")
        .agg(F.sum("cantidad_vendida").alias("comprado"), F.avg("cantidad_vendida").alias("media"))
        .where("comprado > 0")
    )
    bought = materialize(bought, "bought-pairs")
    params = rk.ScoringParams(recomendacion_apriori=True, recomendacion_destacados=True)
    suggested = materialize(recommend(spark, art, bought.select("cliente_id"), params, data.table("destacados")), "backtest-suggestions")
    return hit_rates(suggested, bought)


# --- jobs over a data folder ---------------------------------------------------


def _train_here(spark: SparkSession, data: SalesData, model_name: str, work: str, parameters: dict | None = None) -> TrainingRun:
    return train_model(spark, data.raw, data.table("version_modelo"), model_name, "parquet", work, parameters=parameters)


def train(spark: SparkSession, data_dir: str, model_name: str = "sugerido_semanal") -> DataFrame:
    """Run the training job on the folder's sales feed; returns the stored scoring history."""
    data = SalesData(spark, data_dir)
    run = _train_here(spark, data, model_name, new_work_dir(spark, "training"))
    return run.history


def recommend_customer(
    spark: SparkSession, data_dir: str, cliente_id: int | None, params: rk.ScoringParams = rk.ScoringParams()
) -> DataFrame:
    """The scoring request for one customer, with the artifacts of the version trained from
    the folder's feed. A missing or unknown id is an error."""
    if cliente_id is None:
        raise ValueError("the request names no customer")
    data = SalesData(spark, data_dir)
    run = _train_here(spark, data, "sugerido_semanal", new_work_dir(spark, "training"))
    art = Artifacts.load(spark, active_artifact_path(spark.read.parquet(run.versions_path), "sugerido_semanal"))
    if art.profile.where(F.col("cliente_id") == F.lit(cliente_id)).isEmpty():
        raise ValueError(f"customer {cliente_id} is not in the trained profile")
    request = spark.createDataFrame([(int(cliente_id),)], "cliente_id bigint")
    return recommend(spark, art, request, params, data.table("destacados"))


def score_all_customers(spark: SparkSession, data_dir: str, params: rk.ScoringParams = rk.ScoringParams()) -> DataFrame:
    """Batch job: train from the folder's feed, then score every register row into one stored batch."""
    data = SalesData(spark, data_dir)
    work = new_work_dir(spark, "batch")
    run = _train_here(spark, data, "sugerido_semanal", work)
    art = Artifacts.load(spark, active_artifact_path(spark.read.parquet(run.versions_path), "sugerido_semanal"))
    batch = run_batch(
        spark, art, data.table("clientes"), data.table("lote_prediccion"), "sugerido_semanal", run.version_id,
        params, {name: str(value) for name, value in asdict(params).items()}, data.table("destacados"), f"{work}/resultado_prediccion", f"{work}/lote_prediccion",
    )
    return res.read_store(spark, batch.results_path).where(F.col("lote_prediccion_id") == batch.batch_id).drop("id")


def train_and_score_all(
    spark: SparkSession, data_dir: str, job_params: Mapping[str, str], base_dir: str = "", jdbc_properties: Mapping[str, str] | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Scheduled job: retrain from the source that the job's parameters name, then score every
    register row into one stored batch, with the scoring parameters of the job.

    ``job_params`` holds the raw texts by name. Without a model name or a known source type
    the job fails before it trains; without an active version, before it opens a batch.
    ``base_dir`` and ``jdbc_properties`` are those of :func:`restock.sources.sales.load_sales_by_type`.

    ``work_dir`` is the folder of this run, by default a new one. A journal there names the
    trained version and the batch. Started again with the folder of a stopped run, the job
    keeps both: it neither trains a second version nor opens a second batch.
    """
    model_name = job_params.get("model_name")
    if not model_name:
        raise ValueError("the scheduled job names no model (model_name)")
    data = SalesData(spark, data_dir)
    work = work_dir or new_work_dir(spark, "scheduled")
    journal = Journal(spark, f"{work}/diario")
    results_path = f"{work}/resultado_prediccion"

    def trained() -> dict:
        history = load_sales_by_type(spark, job_params, base_dir=base_dir, jdbc_properties=jdbc_properties)
        run = train_model(
            spark, history, data.table("version_modelo"), model_name, job_params["data_source_type"], work, parameters=dict(job_params)
        )
        return {"id": run.version_id, "tabla": run.versions_path}

    version = journal.once("version", trained)
    art = Artifacts.load(spark, active_artifact_path(spark.read.parquet(version["tabla"]), model_name))
    batch = journal.once("lote", lambda: {"id": next_batch_id(data.table("lote_prediccion")), "inicio": dt.datetime.now(dt.timezone.utc).isoformat()})

    def scored() -> dict:
        run = run_batch(
            spark, art, data.table("clientes"), data.table("lote_prediccion"), model_name, version["id"],
            rk.ScoringParams(**reg.typed_from_mapping(job_params)), dict(job_params), data.table("destacados"),
            results_path, f"{work}/lote_prediccion", batch["id"], dt.datetime.fromisoformat(batch["inicio"]),
        )
        return {"filas": run.rows}

    journal.once("cierre", scored)
    return res.read_store(spark, results_path).where(F.col("lote_prediccion_id") == batch["id"]).drop("id")
