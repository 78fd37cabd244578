"""Training and scoring of per-entity regime models as distributed jobs.

Shape of the work: the stored feature mart is keyed by entity; each entity's
date-ordered sequence (bounded by its calendar, a few thousand rows) is handed to
one grouped Pandas task together with its model, via ``cogroup`` for scoring and
``groupBy`` for training. Entities are the parallelism: they are dealt to as many
tasks as the session shuffles to, and no sequence or model ever visits the driver.
Everything around the NumPy kernel (model choice, labels, scaling, probabilities
by label, increments) is column arithmetic on the JVM.
"""

from __future__ import annotations

import functools
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.config import FEATURE_COLS, PROBABILITY_LABELS
from tidewater.functions import hmm
from tidewater.operators import features as feat
from tidewater.operators import models as md
from tidewater.operators import regimes as rg
from tidewater.operators.timeseries import spread
from tidewater.plans.common import DEFAULT_RUN_AT, source, warehouse_for
from tidewater.plans.derived import current_mart
from tidewater.plans.features import fit_scaler_frame
from tidewater.schemas import REGIME_MODELS
from tidewater.sources.tables import Warehouse

# Grouped tasks run this package's kernel on the executors; ship it with the
# pickled functions instead of requiring an install on every node.
cloudpickle.register_pickle_by_value(sys.modules["tidewater"])

DECODED_SCHEMA = ("entity string, date date, model_version bigint, regime_state int, posteriors array<double>, "
                  "hy_oas double, stress_composite double, labels array<string>")
LOGLIK_SCHEMA = "entity string, model_name string, version bigint, n_obs bigint, loglik double"


def _model_arrays(row) -> hmm.Params:
    start = np.asarray(row["start_prob"], dtype=float)[None]
    trans = np.stack([np.asarray(r, dtype=float) for r in row["transition"]])[None]
    means = np.stack([np.asarray(r, dtype=float) for r in row["means"]])[None]
    covs = np.stack([np.stack([np.asarray(r, dtype=float) for r in c]) for c in row["covariances"]])[None]
    return hmm.Params(start, trans, means, covs)


def _sequence(pdf: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    ordered = pdf.sort_values("date", kind="stable")
    return ordered, np.stack([np.asarray(v, dtype=float) for v in ordered["features"].to_numpy()])


def _decode_group(seq: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
    """Viterbi states and posteriors of one entity's whole history under its model."""
    return decode_and_stop(seq, model).drop(columns="best")


def decode_and_stop(seq: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
    """Viterbi states and posteriors of one entity's rows under its model.

    The last row's ``best``, the log probability of the best path into each state, and its posteriors
    are all that later rows need: if the model's row carries them as ``best`` and ``filtered``, decoding
    goes on from there as if the earlier rows were present.
    """
    cols = ["entity", "date", "model_version", "regime_state", "posteriors", "hy_oas", "stress_composite", "labels", "best"]
    if seq.empty or model.empty:
        return pd.DataFrame(columns=cols)
    m = model.iloc[0]
    ordered, X = _sequence(seq)
    p = _model_arrays(m)
    try:
        log_b = hmm.log_emissions(X, p.means, p.covs)
    except np.linalg.LinAlgError:
        return pd.DataFrame(columns=cols)
    start, best_start = p.start, p.start[0]
    if m.get("best") is not None:
        start = np.asarray(m["filtered"])[None] @ p.trans[0]
        best_start = (np.exp(np.asarray(m["best"]))[:, None] * p.trans[0]).max(axis=0)
    _, gamma, _ = hmm.forward_backward(start, p.trans, log_b)
    path, last = hmm.best_path(best_start, p.trans[0], log_b[0])
    n = len(ordered)
    labels = list(m["labels"])
    return pd.DataFrame({
        "best": [None] * (n - 1) + [last - last.max()],
        "entity": ordered["entity"].to_numpy(), "date": ordered["date"].to_numpy(),
        "model_version": np.full(n, int(m["version"]), dtype=np.int64),
        "regime_state": path.astype(np.int32), "posteriors": list(gamma[0]),
        "hy_oas": ordered["hy_oas"].to_numpy(), "stress_composite": ordered["stress_composite"].to_numpy(),
        "labels": [labels] * n})


REPLAY_SCHEMA = ("entity string, date date, model_version bigint, live_label string, live_probability double, "
                 "hindsight_label string, agrees boolean")


def _replay_group(seq: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
    """One entity's labels as known on each day, beside those its whole history gives."""
    decoded = _decode_group(seq, model)
    if decoded.empty:
        return pd.DataFrame(columns=["entity", "date", "model_version", "live_label", "live_probability",
                                     "hindsight_label", "agrees"])
    _, X = _sequence(seq)
    p = _model_arrays(model.iloc[0])
    states, probabilities = hmm.last_states(p.start[0], p.trans[0], hmm.log_emissions(X, p.means, p.covs)[0])
    labels = np.asarray(model["labels"].iloc[0], dtype=object)
    live, hindsight = labels[states], labels[decoded["regime_state"].to_numpy()]
    return decoded[["entity", "date", "model_version"]].assign(
        live_label=live, live_probability=probabilities, hindsight_label=hindsight, agrees=live == hindsight)


def _loglik_group(seq: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
    cols = ["entity", "model_name", "version", "n_obs", "loglik"]
    if seq.empty or model.empty:
        return pd.DataFrame(columns=cols)
    m = model.iloc[0]
    _, X = _sequence(seq)
    ll = hmm.sequence_loglik(X, _model_arrays(m))[0]
    return pd.DataFrame({"entity": [m["entity"]], "model_name": [m["model_name"]], "version": [int(m["version"])],
                         "n_obs": [len(X)], "loglik": [float(ll) if np.isfinite(ll) else None]})


def usable() -> Column:
    """Whether a registered model (one row per entity and version) can score its entity."""
    check = F.udf(hmm.defines_density, T.BooleanType(), useArrow=True)
    return check("start_prob", "transition", "means", "covariances", "scaler_mean", "scaler_scale")


def current_models(models: DataFrame) -> DataFrame:
    """The latest model of every name with its state labels; models that define no density
    are left out (:func:`tidewater.plans.model_review.scoring_readiness` lists them)."""
    return md.with_state_labels(md.latest_models(models).filter(usable()))


def model_inputs(mart: DataFrame, models: DataFrame) -> DataFrame:
    """Mart rows of entities with a model, features scaled with the model's scaler."""
    scalers = models.select("entity", "feature_cols", "scaler_mean", "scaler_scale")
    scaled = md.scale_features(mart, scalers)
    return scaled.select("entity", "date", "features", "hy_oas", "stress_composite")


def decode(mart: DataFrame, models: DataFrame, group=_decode_group, schema: str = DECODED_SCHEMA) -> DataFrame:
    """Per entity and mart date: Viterbi state, posteriors, model version, labels (or what
    another ``group`` function makes of an entity's sequence and model)."""
    return decode_with(mart, current_models(models), group, schema)


def decode_with(mart: DataFrame, current: DataFrame, group=_decode_group, schema: str = DECODED_SCHEMA,
                carried: tuple[str, ...] = ()) -> DataFrame:
    """:func:`decode` with models from :func:`current_models`; ``carried`` names further columns for ``group``."""
    seq = model_inputs(mart, current)
    params = current.select("entity", "model_name", "version", "start_prob", "transition", "means",
                            "covariances", "labels", *carried)
    return spread(seq, "entity").groupBy("entity").cogroup(params.groupBy("entity")).applyInPandas(group, schema)


def loglik(mart: DataFrame, models: DataFrame) -> DataFrame:
    current = current_models(models)
    seq = model_inputs(mart, current)
    params = current.select("entity", "model_name", "version", "start_prob", "transition", "means", "covariances")
    return spread(seq, "entity").groupBy("entity").cogroup(params.groupBy("entity")).applyInPandas(_loglik_group, LOGLIK_SCHEMA)


def labelled_scores(decoded: DataFrame, run_at: str) -> DataFrame:
    """Prediction rows: the label of the decoded state and the posterior of each
    labelled state (NULL when the model has no state of that label)."""
    probs = []
    for label in PROBABILITY_LABELS:
        pos = F.array_position("labels", label)
        probs.append(F.when(pos > 0, F.element_at("posteriors", pos.cast("int"))).alias(f"prob_{label}"))
    return decoded.select(
        "entity", "date", F.element_at("labels", F.col("regime_state") + 1).alias("regime_label"),
        "regime_state", *probs, "hy_oas", "stress_composite",
        F.to_timestamp_ntz(F.lit(run_at)).alias("scored_at"))


# ---------------------------------------------------------------------------
# Scoring jobs
# ---------------------------------------------------------------------------

def _mart(spark, root):
    return feat.feature_mart(source(spark, root, "observations"))


def latest_models(spark: SparkSession, root: str) -> DataFrame:
    """The newest registered version of every model name."""
    latest = md.latest_models(source(spark, root, "regime_models"))
    return latest.select("model_name", "entity", "version", "created_at", "n_components")


def label_states(spark: SparkSession, root: str) -> DataFrame:
    """Regime names of every state of every registered model."""
    return md.label_states(source(spark, root, "regime_models"))


def regime_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each entity's current model: per state its label, persistence and feature means."""
    return md.regime_profiles(md.latest_models(source(spark, root, "regime_models")))


def model_version_drift(spark: SparkSession, root: str) -> DataFrame:
    """How each registered version's states moved from the previous version, by label."""
    return md.model_version_drift(source(spark, root, "regime_models"))


def model_training_summary(spark: SparkSession, root: str) -> DataFrame:
    """The training record of every registered model as typed columns."""
    return md.training_summary(source(spark, root, "regime_models"))


def scaled_features(spark: SparkSession, root: str) -> DataFrame:
    """Each entity's mart feature vectors standardised with its latest model's scaler."""
    current = md.latest_models(source(spark, root, "regime_models"))
    return model_inputs(_mart(spark, root), current).select("entity", "date", "features")


def sequence_loglik(spark: SparkSession, root: str) -> DataFrame:
    """Log-likelihood of each entity's whole feature history under its latest model."""
    return loglik(_mart(spark, root), source(spark, root, "regime_models"))


def decode_regimes(spark: SparkSession, root: str) -> DataFrame:
    """Most likely state per day and every state's posterior, per entity."""
    out = decode(_mart(spark, root), source(spark, root, "regime_models"))
    return out.select("entity", "date", "model_version", "regime_state", "posteriors")


def point_in_time_regimes(spark: SparkSession, root: str) -> DataFrame:
    """The regime scoring would have reported on each day from the history up to it, beside
    the regime that the whole history gives that day."""
    return decode(_mart(spark, root), source(spark, root, "regime_models"), _replay_group, REPLAY_SCHEMA)


def regime_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Stored labels against a fresh decode with the latest models: what a rescore would change."""
    fresh = labelled_scores(decode(_mart(spark, root), source(spark, root, "regime_models")), DEFAULT_RUN_AT)
    return rg.regime_agreement(source(spark, root, "predictions"), fresh)


# ---------------------------------------------------------------------------
# Training
# ---------------------------------------------------------------------------

def _fit_candidate(pdf: pd.DataFrame, seeds, max_iter: int, tol: float, bic_mode: str) -> pd.DataFrame:
    """The best of the restarts ``seeds`` for one entity and state count; no row if all fail."""
    if pdf.empty:
        return pd.DataFrame(columns=CANDIDATE_COLUMNS)
    ordered, X = _sequence(pdf)
    n, d = X.shape
    k = int(ordered["n_components"].iloc[0])
    if n < k or not np.isfinite(X).all():
        return pd.DataFrame(columns=CANDIDATE_COLUMNS)
    seeds = list(seeds)
    res = hmm.fit(X, k, seeds, max_iter, tol)
    b = hmm.best_restart(res)
    if b is None:
        return pd.DataFrame(columns=CANDIDATE_COLUMNS)
    p = res.params.take(b)
    ll = float(res.loglik[b])
    return pd.DataFrame({
        "entity": [ordered["entity"].iloc[0]], "n_components": [k], "n_obs": [n],
        "train_start": [ordered["date"].iloc[0]], "train_end": [ordered["date"].iloc[-1]],
        "best_seed": [seeds[b]], "loglik": [ll], "bic": [hmm.bic(ll, k, n, d, bic_mode)],
        "converged": [bool(res.converged[b])], "start_prob": [p.start.tolist()], "transition": [p.trans.tolist()],
        "means": [p.means.tolist()], "covariances": [p.covs.tolist()]})


CANDIDATE_SCHEMA = ("entity string, n_components int, n_obs bigint, train_start date, train_end date, "
                    "best_seed int, loglik double, bic double, converged boolean, start_prob array<double>, "
                    "transition array<array<double>>, means array<array<double>>, "
                    "covariances array<array<array<double>>>")
CANDIDATE_COLUMNS = ["entity", "n_components", "n_obs", "train_start", "train_end", "best_seed", "loglik", "bic",
                     "converged", "start_prob", "transition", "means", "covariances"]
PARAMETERS = ("best_seed", "loglik", "converged", "start_prob", "transition", "means", "covariances")


def scaler_arrays(mart: DataFrame) -> DataFrame:
    """One row per entity: ``feature_cols`` and the scaler arrays in that order."""
    long = fit_scaler_frame(mart)
    return long.groupBy("entity").agg(
        F.array_sort(F.collect_list(F.struct("feature_index", "mean", "scale"))).alias("_s")).select(
        "entity", F.array(*[F.lit(c) for c in FEATURE_COLS]).alias("feature_cols"),
        F.transform("_s", lambda s: s["mean"]).alias("scaler_mean"),
        F.transform("_s", lambda s: s["scale"]).alias("scaler_scale"))


def fit_candidates(inputs: DataFrame, seeds, max_iter: int, tol: float, bic_mode: str) -> DataFrame:
    """One grouped task per entity and state count (column ``n_components`` of
    ``inputs``) fits all ``seeds`` together and returns the best restart."""
    fn = functools.partial(_fit_candidate, seeds=list(seeds), max_iter=max_iter, tol=tol, bic_mode=bic_mode)
    return spread(inputs, "entity", "n_components").groupBy("entity", "n_components").applyInPandas(fn, CANDIDATE_SCHEMA)


def selection_fits(inputs: DataFrame, warehouse: Warehouse, ks=(2, 3), n_restarts: int = 25,
                   max_iter: int = 1000, tol: float = 1e-4, bic_mode: str = "stored") -> DataFrame:
    """The first training stage: per entity and state count, the best of ``n_restarts``
    restarts on the scaled sequences ``inputs`` (entity, date, features), stored in the
    warehouse as ``model_candidates`` and returned as stored."""
    per_k = inputs.withColumn("n_components", F.explode(F.array(*[F.lit(int(k)) for k in ks])))
    return warehouse.append("model_candidates", fit_candidates(per_k, range(n_restarts), max_iter, tol, bic_mode))


def selection_scores(candidates: DataFrame, n_features: int = len(FEATURE_COLS)) -> DataFrame:
    """Both model-selection scores of each candidate and the state count each one picks.

    ``bic_stored`` multiplies the total log-likelihood by the number of rows, as the
    registry's scores do; ``bic_standard`` is ``-2 LL + p ln n`` with the ``k - 1`` start
    probabilities counted. Each picks the lowest score rounded to 2 places, the smaller
    state count on ties.
    """
    k, n, d = F.col("n_components"), F.col("n_obs").cast("double"), F.lit(float(n_features))
    params = k * (k - 1) + k * d + k * d * (d + 1) / 2
    scored = candidates.select(
        "entity", "n_components", "n_obs", "loglik", "converged",
        (F.lit(-2.0) * F.col("loglik") * n + params * F.log(n)).alias("bic_stored"),
        (F.lit(-2.0) * F.col("loglik") + (params + k - 1) * F.log(n)).alias("bic_standard"))
    picks = scored.groupBy("entity").agg(
        F.min_by("n_components", F.struct(F.round("bic_stored", 2), "n_components")).alias("_by_stored"),
        F.min_by("n_components", F.struct(F.round("bic_standard", 2), "n_components")).alias("_by_standard"))
    return scored.join(picks, "entity").select(
        "entity", "n_components", "n_obs", "loglik", "converged", "bic_stored", "bic_standard",
        (F.col("n_components") == F.col("_by_stored")).alias("chosen_by_stored"),
        (F.col("n_components") == F.col("_by_standard")).alias("chosen_by_standard"))


def model_selection_scores(spark: SparkSession, root: str, warehouse: str | Warehouse | None = None) -> DataFrame:
    """Per entity and state count: the best selection fit and its score under both
    model-selection conventions, with the count each convention would choose."""
    wh = warehouse_for(spark, root, warehouse)
    mart = current_mart(wh)
    inputs = md.scale_features(mart, scaler_arrays(mart)).select("entity", "date", "features")
    return selection_scores(selection_fits(inputs, wh))


def fit_models(mart: DataFrame, warehouse: Warehouse, ks=(2, 3), n_restarts: int = 25, final_restarts: int = 50,
               max_iter: int = 1000, tol: float = 1e-4, bic_mode: str = "stored") -> DataFrame:
    """Per entity with mart rows: fit k-state models for each k in ``ks`` from
    ``n_restarts`` seeds (0, 1, ...), keep the best log-likelihood per k (lowest seed
    on ties, failed restarts skipped), choose the k with the lowest BIC rounded to 2
    places (smaller k on ties), and refit it with seeds up to ``final_restarts``. An entity
    for which every restart fails with some k has no row.

    Two grouped stages. The first runs one task per entity and state count; its fits
    table is stored in the warehouse (``model_candidates``), and the choice of k is a
    ``min_by`` over it on the JVM. The second runs one task per entity for the chosen
    k, fitting only the seeds from ``n_restarts`` on: lower seeds give the same fits as
    in the first stage, whose best is kept when the new seeds do not beat it.
    Features are standardised per entity first.
    """
    scalers = scaler_arrays(mart)
    inputs = md.scale_features(mart, scalers).select("entity", "date", "features")
    candidates = selection_fits(inputs, warehouse, ks, n_restarts, max_iter, tol, bic_mode)
    counts = F.array(*[F.lit(int(k)) for k in ks])
    fitted = warehouse.replace("fitted_state_counts", candidates.groupBy("entity").agg(
        F.array_except(counts, F.collect_set("n_components")).alias("failed")))
    choice = candidates.join(fitted.filter(F.size("failed") == 0), "entity", "left_semi").groupBy("entity").agg(
        F.min_by("n_components", F.struct(F.round("bic", 2), "n_components")).alias("chosen"),
        *[F.max(F.when(F.col("n_components") == k, F.col("bic"))).alias(f"bic_{k}") for k in (2, 3)])
    best = candidates.join(choice, "entity").filter(F.col("n_components") == F.col("chosen")).drop("chosen", "bic")
    if final_restarts > n_restarts:
        chosen_inputs = inputs.join(choice.select("entity", F.col("chosen").alias("n_components")), "entity")
        more = fit_candidates(chosen_inputs, range(n_restarts, final_restarts), max_iter, tol, bic_mode)
        extra = warehouse.append("model_candidates", more).select(
            "entity", *[F.col(c).alias(f"_new_{c}") for c in PARAMETERS])
        better = F.coalesce(F.col("_new_loglik") > F.col("loglik"), F.lit(False))
        best = best.join(extra, "entity", "left").select(
            *[c for c in best.columns if c not in PARAMETERS],
            *[F.when(better, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in PARAMETERS])
    return best.join(scalers.drop("feature_cols"), "entity").select(*FIT_SCHEMA_COLUMNS)


FIT_SCHEMA_COLUMNS = ["entity", "n_components", "n_obs", "train_start", "train_end", "loglik", "bic_2", "bic_3",
                      "converged", "start_prob", "transition", "means", "covariances", "scaler_mean",
                      "scaler_scale"]


def register(warehouse: Warehouse, new_models: DataFrame) -> DataFrame:
    """Append models to the registry as the next version of their name; never
    overwrites. Returns the appended rows."""
    existing = warehouse.read("regime_models")
    versioned = md.next_versions(new_models, existing)
    return warehouse.append("regime_models", versioned.select(*REGIME_MODELS.fieldNames()), tag="register")


def registry_rows(fits: DataFrame, run_at: str) -> DataFrame:
    """Fitted models as rows of the registry, without a version."""
    at = F.to_timestamp_ntz(F.lit(run_at))
    return fits.select(
        md.model_name(F.col("entity")).alias("model_name"), "entity", at.alias("created_at"),
        "n_components", F.array(*[F.lit(c) for c in FEATURE_COLS]).alias("feature_cols"), "start_prob",
        "transition", "means", "covariances", "scaler_mean", "scaler_scale",
        md.training_metadata(at, F.col("n_components"), F.col("bic_2"), F.col("bic_3"), F.col("train_start"),
                             F.col("train_end"), F.col("n_obs"), F.col("converged")).alias("metadata"))


def training_outcomes(mart: DataFrame, fitted: DataFrame, registered: DataFrame) -> DataFrame:
    """One row per entity with mart rows: ``n_mart_rows``, the ``version`` registered and, if there is none,
    the ``reason``. ``fitted`` has each entity's ``failed`` state counts."""
    rows = mart.groupBy("entity").agg(F.count(F.lit(1)).alias("n_mart_rows"))
    outcome = rows.join(fitted, "entity", "left").join(registered.select("entity", "version"), "entity", "left")
    counts = F.coalesce(F.array_join("failed", " or "), F.lit("any number of"))
    reason = F.concat(F.lit("no restart with "), counts, F.lit(" states gave a finite log-likelihood on "),
                      F.col("n_mart_rows").cast("string"), F.lit(" rows"))
    return outcome.select("entity", "n_mart_rows", "version", F.when(F.col("version").isNull(), reason).alias("reason"))


def train(warehouse: Warehouse, run_at: str, **fit_options) -> DataFrame:
    """Retrain every entity on the stored mart, label and register the new models.

    Table ``training_outcomes`` says for every entity of the mart whether it was fitted and, if not,
    why. If none was, nothing is registered and the job ends with an error.
    """
    mart = current_mart(warehouse)
    fits = warehouse.append("model_fits", fit_models(mart, warehouse, **fit_options))
    registered = register(warehouse, registry_rows(fits, run_at))
    outcomes = warehouse.replace("training_outcomes", training_outcomes(mart, warehouse.read("fitted_state_counts"), registered))
    if registered.isEmpty() and not outcomes.isEmpty():
        raise RuntimeError(f"no entity could be fitted; the first: {outcomes.orderBy('entity').first().reason}")
    labelled = md.with_state_labels(registered).select("entity", "model_name", "version", "labels")
    return labelled.join(fits, "entity").select(
        "entity", "model_name", "version", "n_components", "n_obs", "train_start", "train_end", "loglik",
        "bic_2", "bic_3", "converged", "labels", "start_prob", "transition", "means", "covariances",
        "scaler_mean", "scaler_scale")


def train_regime_models(spark: SparkSession, root: str, warehouse: str | Warehouse | None = None,
                        run_at: str = DEFAULT_RUN_AT) -> DataFrame:
    """Retrain: per entity, choose between two and three states by BIC, refit, label
    and register the new version."""
    return train(warehouse_for(spark, root, warehouse), run_at)

# ---------------------------------------------------------------------------
# The same results in SQL
# ---------------------------------------------------------------------------

_LATEST_MODEL_ROWS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY version DESC, created_at DESC) AS rn
  FROM regime_models)
WHERE rn = 1
"""

LATEST_MODELS_SQL = f"""
SELECT model_name, entity, version, created_at, n_components FROM ({_LATEST_MODEL_ROWS_SQL})
"""

_LABEL_CASE_SQL = """
CASE WHEN n_components = 2 THEN ['compression', 'stress'][rank]
     WHEN n_components = 3 THEN ['compression', 'elevated', 'stress'][rank]
     WHEN n_components = 4 THEN ['compression', 'elevated', 'wide', 'stress'][rank]
     ELSE 'regime_' || CAST(rank AS VARCHAR) END
"""


def _ranked_states_sql(models_sql: str) -> str:
    return f"""
WITH s AS (SELECT *, unnest(range(len(means))) AS state FROM ({models_sql})),
h AS (SELECT *, means[state + 1][1] * scaler_scale[1] + scaler_mean[1] AS hy_mean FROM s)
SELECT *, row_number() OVER (PARTITION BY model_name, version, created_at ORDER BY hy_mean, state) AS rank FROM h
"""


LABEL_STATES_SQL = f"""
SELECT model_name, version, created_at, CAST(state AS INTEGER) AS state, hy_mean, CAST(rank AS INTEGER) AS rank,
  {_LABEL_CASE_SQL} AS label
FROM ({_ranked_states_sql("SELECT * FROM regime_models")})
"""

REGIME_PROFILES_SQL = f"""
WITH r AS ({_ranked_states_sql(_LATEST_MODEL_ROWS_SQL)}),
f AS (SELECT *, {_LABEL_CASE_SQL} AS label, unnest(range(len(means[state + 1]))) AS fi FROM r)
SELECT entity, model_name, version, CAST(state AS INTEGER) AS state, label, CAST(fi AS INTEGER) AS feature_index,
  feature_cols[fi + 1] AS feature,
  means[state + 1][fi + 1] * scaler_scale[fi + 1] + scaler_mean[fi + 1] AS mean_original,
  transition[state + 1][state + 1] AS stay_probability
FROM f
"""

MODEL_TRAINING_SUMMARY_SQL = """
SELECT model_name, version, created_at,
  TRY_CAST(json_extract_string(metadata, '$.trained_at') AS TIMESTAMP) AS trained_at,
  TRY_CAST(json_extract_string(metadata, '$.n_components') AS INTEGER) AS n_components,
  TRY_CAST(json_extract_string(metadata, '$.bic_scores."2"') AS DOUBLE) AS bic_2,
  TRY_CAST(json_extract_string(metadata, '$.bic_scores."3"') AS DOUBLE) AS bic_3,
  TRY_CAST(json_extract_string(metadata, '$.train_start') AS DATE) AS train_start,
  TRY_CAST(json_extract_string(metadata, '$.train_end') AS DATE) AS train_end,
  TRY_CAST(json_extract_string(metadata, '$.n_obs') AS BIGINT) AS n_obs,
  json_extract_string(metadata, '$.covariance_type') AS covariance_type,
  TRY_CAST(json_extract_string(metadata, '$.converged') AS BOOLEAN) AS converged
FROM regime_models
"""

SCALED_FEATURES_SQL = f"""
WITH m AS ({_LATEST_MODEL_ROWS_SQL}),
mart AS (SELECT * FROM feature_mart)
SELECT mart.entity, mart.date,
  [(mart.hy_oas_zscore_252d - m.scaler_mean[1]) / m.scaler_scale[1],
   (mart.ig_oas_zscore_252d - m.scaler_mean[2]) / m.scaler_scale[2],
   (mart.vix_zscore_252d - m.scaler_mean[3]) / m.scaler_scale[3],
   (mart.hy_oas_mom_21d - m.scaler_mean[4]) / m.scaler_scale[4],
   (mart.hy_oas_vol_21d - m.scaler_mean[5]) / m.scaler_scale[5],
   (mart.stress_composite - m.scaler_mean[6]) / m.scaler_scale[6]] AS features
FROM mart JOIN m ON m.entity = mart.entity
"""

MODEL_VERSION_DRIFT_SQL = f"""
WITH r AS ({_ranked_states_sql("SELECT * FROM regime_models")}),
s AS (SELECT model_name, version, created_at, state, {_LABEL_CASE_SQL} AS label,
        list_transform(range(len(means[state + 1])),
                       lambda f: means[state + 1][f + 1] * scaler_scale[f + 1] + scaler_mean[f + 1]) AS m,
        transition[state + 1][state + 1] AS stay
      FROM r),
v AS (SELECT DISTINCT model_name, version, created_at FROM regime_models),
n AS (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY version, created_at) AS k FROM v),
p AS (SELECT c.model_name, c.version, c.created_at, q.version AS previous_version, q.created_at AS prev_created
      FROM n c JOIN n q ON q.model_name = c.model_name AND q.k = c.k - 1)
SELECT p.model_name, p.version, p.created_at, p.previous_version, CAST(cs.state AS INTEGER) AS state, cs.label,
  CASE WHEN ps.m IS NOT NULL THEN sqrt(list_sum(list_transform(range(len(cs.m)),
       lambda f: (cs.m[f + 1] - ps.m[f + 1]) * (cs.m[f + 1] - ps.m[f + 1])))) END AS mean_shift,
  cs.stay - ps.stay AS stay_change
FROM p JOIN s cs ON cs.model_name = p.model_name AND cs.version = p.version AND cs.created_at = p.created_at
LEFT JOIN s ps ON ps.model_name = p.model_name AND ps.version = p.previous_version
  AND ps.created_at = p.prev_created AND ps.label = cs.label
"""
