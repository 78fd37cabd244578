"""The model registry as a table: latest versions, state labels, registration,
training records and model profiles.

A registered model is one row of typed arrays (start probabilities, transition
matrix, state means and covariances, scaler). Everything here is column
arithmetic on those arrays, so it runs on the JVM without Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.config import FEATURE_COLS, MODEL_NAME_PREFIX, REGIME_LABELS


def latest_models(models: DataFrame) -> DataFrame:
    """The newest row per model name: highest version, then latest ``created_at``.

    One aggregate of ``max_by`` keyed on (version, created_at); it keeps one row per
    name in each task before the shuffle, so a name with many versions costs little.
    """
    cols = models.columns
    newest = F.max_by(F.struct(*cols), F.struct("version", "created_at")).alias("_m")
    return models.groupBy("model_name").agg(newest).select(*[F.col(f"_m.{c}").alias(c) for c in cols])


def hy_state_means(means: str = "means", scaler_mean: str = "scaler_mean",
                   scaler_scale: str = "scaler_scale") -> Column:
    """Each state's mean of the first feature (the high-yield z-score) in original units."""
    return F.transform(F.col(means), lambda m: m[0] * F.col(scaler_scale)[0] + F.col(scaler_mean)[0])


def state_ranks(hy: Column) -> Column:
    """1-based rank of every state by ``hy``, ties broken by the lower state index."""
    return F.transform(hy, lambda h, s: (F.size(F.filter(hy, lambda x, j: (x < h) | ((x == h) & (j < s)))) + 1))


def label_for_rank(k: Column, rank: Column) -> Column:
    """Regime name of a state given the model's state count and the state's rank."""
    expr = None
    for n, names in REGIME_LABELS.items():
        arr = F.array(*[F.lit(x) for x in names])
        cond = k == n
        expr = F.when(cond, F.element_at(arr, rank)) if expr is None else expr.when(cond, F.element_at(arr, rank))
    return expr.otherwise(F.concat(F.lit("regime_"), rank.cast("string")))


def with_state_labels(models: DataFrame) -> DataFrame:
    """Adds ``labels``: the regime name of each state index, from ranking states on
    their mean high-yield z-score."""
    ranks = state_ranks(hy_state_means())
    k = F.col("n_components")
    return models.withColumn("labels", F.transform(ranks, lambda r: label_for_rank(k, r)))


def label_states(models: DataFrame) -> DataFrame:
    """One row per model row and state: its mean high-yield z-score, rank and label."""
    hy = hy_state_means()
    ranks = state_ranks(hy)
    k = F.col("n_components")
    states = F.arrays_zip(hy.alias("hy_mean"), ranks.alias("rank"))
    exploded = models.select("model_name", "version", "created_at", "n_components",
                             F.posexplode(states).alias("state", "_s"))
    return exploded.select("model_name", "version", "created_at", F.col("state").cast("int").alias("state"),
                           F.col("_s.hy_mean").alias("hy_mean"), F.col("_s.rank").cast("int").alias("rank"),
                           label_for_rank(k, F.col("_s.rank")).alias("label"))


def model_name(entity: Column) -> Column:
    return F.concat(F.lit(MODEL_NAME_PREFIX), F.lower(entity))


def next_versions(new: DataFrame, existing: DataFrame) -> DataFrame:
    """Gives each new row version 1 + the highest stored version of its model name
    (1 for a new name). Several new rows of one name get consecutive versions."""
    stored = existing.groupBy("model_name").agg(F.max("version").alias("_top"))
    ordered = new.join(stored, "model_name", "left")
    w = Window.partitionBy("model_name").orderBy("created_at", "entity")
    return ordered.withColumn("version", F.coalesce(F.col("_top"), F.lit(0)) + F.row_number().over(w)).drop("_top")


METADATA_SCHEMA = T.StructType([
    T.StructField("trained_at", T.StringType()),
    T.StructField("n_components", T.IntegerType()),
    T.StructField("feature_cols", T.ArrayType(T.StringType())),
    T.StructField("bic_scores", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("train_start", T.StringType()),
    T.StructField("train_end", T.StringType()),
    T.StructField("n_obs", T.LongType()),
    T.StructField("covariance_type", T.StringType()),
    T.StructField("converged", T.BooleanType()),
])


def training_summary(models: DataFrame) -> DataFrame:
    """The training record stored as JSON with each model, as typed columns.

    A member that is missing or malformed gives NULL rather than failing the job.
    """
    meta = F.from_json(F.col("metadata"), METADATA_SCHEMA, {"mode": "PERMISSIVE"})
    m = models.select("model_name", "version", "created_at", meta.alias("_m"))
    return m.select(
        "model_name", "version", "created_at",
        F.try_to_timestamp(F.col("_m.trained_at")).cast("timestamp_ntz").alias("trained_at"),
        F.col("_m.n_components").alias("n_components"),
        F.col("_m.bic_scores")["2"].alias("bic_2"),
        F.col("_m.bic_scores")["3"].alias("bic_3"),
        F.try_to_date(F.col("_m.train_start")).alias("train_start"),
        F.try_to_date(F.col("_m.train_end")).alias("train_end"),
        F.col("_m.n_obs").alias("n_obs"),
        F.col("_m.covariance_type").alias("covariance_type"),
        F.col("_m.converged").alias("converged"))


def training_metadata(trained_at: Column, k: Column, bic_2: Column, bic_3: Column, start: Column, end: Column,
                      n_obs: Column, converged: Column, features: Sequence[str] = FEATURE_COLS) -> Column:
    """The JSON training record of a new model."""
    bics = F.map_from_arrays(F.array(F.lit("2"), F.lit("3")), F.array(bic_2, bic_3))
    record = F.struct(
        F.date_format(trained_at, "yyyy-MM-dd'T'HH:mm:ss").alias("trained_at"),
        k.alias("n_components"),
        F.array(*[F.lit(f) for f in features]).alias("feature_cols"),
        bics.alias("bic_scores"),
        F.date_format(start, "yyyy-MM-dd").alias("train_start"),
        F.date_format(end, "yyyy-MM-dd").alias("train_end"),
        n_obs.alias("n_obs"),
        F.lit("full").alias("covariance_type"),
        converged.alias("converged"))
    return F.to_json(record)


def regime_profiles(models: DataFrame) -> DataFrame:
    """Per model, state and feature: the state's mean in original units, how likely
    the state is to persist, and its label."""
    labeled = with_state_labels(models)
    states = labeled.select("entity", "model_name", "version", "feature_cols", "scaler_mean", "scaler_scale",
                            "labels", "transition", F.posexplode("means").alias("state", "_mean"))
    feats = states.select(
        "entity", "model_name", "version", F.col("state").cast("int").alias("state"),
        F.element_at("labels", F.col("state") + 1).alias("label"),
        F.element_at(F.element_at("transition", F.col("state") + 1), F.col("state") + 1).alias("stay_probability"),
        "feature_cols", "scaler_mean", "scaler_scale", F.posexplode("_mean").alias("feature_index", "_v"))
    return feats.select(
        "entity", "model_name", "version", "state", "label", F.col("feature_index").cast("int").alias("feature_index"),
        F.element_at("feature_cols", F.col("feature_index") + 1).alias("feature"),
        (F.col("_v") * F.element_at("scaler_scale", F.col("feature_index") + 1)
         + F.element_at("scaler_mean", F.col("feature_index") + 1)).alias("mean_original"),
        "stay_probability")


def scale_features(mart: DataFrame, scalers: DataFrame) -> DataFrame:
    """Each mart row's feature vector in the model's ``feature_cols`` order, scaled as
    ``(x - scaler_mean[f]) / scaler_scale[f]``. ``scalers`` holds one row per entity
    with ``feature_cols``, ``scaler_mean`` and ``scaler_scale``; mart columns are
    looked up by name, so any feature order works."""
    numeric = [f.name for f in mart.schema.fields
               if isinstance(f.dataType, T.DoubleType)]
    by_name = F.create_map(*[x for c in numeric for x in (F.lit(c), F.col(c))])
    joined = mart.join(scalers, "entity")
    scaled = F.transform(
        F.col("feature_cols"),
        lambda name, i: F.try_divide(by_name[name] - F.col("scaler_mean")[i], F.col("scaler_scale")[i]))
    return joined.withColumn("features", scaled)


def model_version_drift(models: DataFrame) -> DataFrame:
    """For each registered version after a name's first: per regime label, how far the
    state's mean moved from the same-labelled state of the previous version (Euclidean
    distance of the mean vectors in original units) and how its stay probability changed.

    States are matched by label, not index, because a retrain may number its states in
    any order. A label without a counterpart in the previous version has NULL changes.
    Rows of one name and version that repeat are told apart by creation time.
    """
    labeled = with_state_labels(models)
    states = labeled.select(
        "model_name", "version", "created_at", "labels", "transition", "scaler_mean", "scaler_scale",
        F.posexplode("means").alias("state", "_mean"))
    original = F.zip_with("_mean", F.arrays_zip("scaler_mean", "scaler_scale"),
                          lambda m, s: m * s["scaler_scale"] + s["scaler_mean"])
    per_state = states.select(
        "model_name", "version", "created_at", F.col("state").cast("int").alias("state"),
        F.element_at("labels", F.col("state") + 1).alias("label"),
        original.alias("mean_original"),
        F.element_at(F.element_at("transition", F.col("state") + 1), F.col("state") + 1).alias("stay"))
    order = Window.partitionBy("model_name").orderBy("version", "created_at")
    ranked = labeled.select("model_name", "version", "created_at").withColumn("_n", F.row_number().over(order))
    pairs = ranked.alias("cur").join(ranked.alias("prev"), (F.col("cur.model_name") == F.col("prev.model_name"))
                                     & (F.col("prev._n") == F.col("cur._n") - 1))
    pairs = pairs.select(F.col("cur.model_name").alias("model_name"), F.col("cur.version").alias("version"),
                         F.col("cur.created_at").alias("created_at"),
                         F.col("prev.version").alias("previous_version"),
                         F.col("prev.created_at").alias("_prev_created"))
    cur = per_state.alias("c")
    prev = per_state.select(F.col("model_name").alias("_pm"), F.col("version").alias("_pv"),
                            F.col("created_at").alias("_pc"), F.col("label").alias("_pl"),
                            F.col("mean_original").alias("_pmean"), F.col("stay").alias("_pstay"))
    with_cur = pairs.join(cur, ["model_name", "version", "created_at"])
    joined = with_cur.join(prev, (F.col("_pm") == F.col("model_name")) & (F.col("_pv") == F.col("previous_version"))
                           & (F.col("_pc") == F.col("_prev_created")) & (F.col("_pl") == F.col("label")), "left")
    shift = F.sqrt(F.aggregate(F.zip_with("mean_original", "_pmean", lambda a, b: (a - b) * (a - b)),
                               F.lit(0.0), lambda acc, x: acc + x))
    return joined.select("model_name", "version", "created_at", "previous_version", "state", "label",
                         F.when(F.col("_pmean").isNotNull(), shift).alias("mean_shift"),
                         (F.col("stay") - F.col("_pstay")).alias("stay_change"))
