"""End-to-end flows: the scheduled daily refresh and the retrain.

Each step writes its tables before the next reads them, so a step sees the
warehouse exactly as the previous step left it, and a failed step can be rerun
without recomputing the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import regimes as rg
from tidewater.operators.models import latest_models
from tidewater.operators.timeseries import stage_series
from tidewater.plans.common import DEFAULT_RUN_AT, run_identity, warehouse_for
from tidewater.plans.derived import current_mart
from tidewater.plans.features import build_mart, run_data_tests
from tidewater.plans.loading import load_quotes
from tidewater.plans.modeling import train
from tidewater.plans.scoring import rescore, score_incremental
from tidewater.schemas import PREDICTIONS
from tidewater.sources.tables import Warehouse


def refresh(warehouse: Warehouse, run_id: str, run_at: str) -> DataFrame:
    """Load new quotes, bring the mart up to date, run its data tests, score new days unless an
    error check blocks, and report regime changes on the predictions as they stand."""
    load_quotes(warehouse, warehouse.read("quotes"), run_id, run_at)
    current_mart(warehouse)
    if not run_data_tests(warehouse):
        score_incremental(warehouse, run_at)
    return rg.regime_change_alert(warehouse.read("predictions"))


def daily_refresh(spark: SparkSession, root: str, warehouse: str | Warehouse | None = None,
                  run_id: str | None = None, run_at: str | None = None) -> DataFrame:
    """The scheduled daily run; returns the regime-change alerts after it.

    With a ``warehouse``, each run needs its own ``run_id`` and ``run_at``.
    """
    run_id, run_at = run_identity(warehouse, run_id, run_at)
    return refresh(warehouse_for(spark, root, warehouse), run_id, run_at)


def quarantine(warehouse: Warehouse) -> DataFrame:
    """Stores the staged high-yield and investment-grade spreads below 0 as table
    ``quarantined`` and returns the observations with no value on those days. The stored
    observations keep their values."""
    observations = warehouse.read("observations")
    negative = F.col("series_name").isin("hy_oas", "ig_oas") & (F.col("value") < 0)
    quarantined = warehouse.replace("quarantined", stage_series(observations).filter(negative))
    keys = ["entity", "series_name", "date"]
    marked = observations.join(quarantined.select(*keys, F.lit(True).alias("_bad")), keys, "left")
    value = F.when(F.col("_bad").isNull(), F.col("value")).alias("value")
    return marked.select(*[value if c == "value" else c for c in observations.columns])


def repair_blocked_refresh(spark: SparkSession, root: str, warehouse: str | Warehouse | None = None,
                           run_id: str | None = None, run_at: str | None = None) -> DataFrame:
    """The daily run with negative spreads quarantined instead of blocking it.

    Returns the appended predictions: none if another error check fails. The regime changes
    on the updated predictions are stored as table ``regime_changes``. With a ``warehouse``,
    each run needs its own ``run_id`` and ``run_at``.
    """
    run_id, run_at = run_identity(warehouse, run_id, run_at)
    wh = warehouse_for(spark, root, warehouse)
    load_quotes(wh, wh.read("quotes"), run_id, run_at)
    _, blocking = build_mart(wh, quarantine(wh))
    scored = spark.createDataFrame([], PREDICTIONS) if blocking else score_incremental(wh, run_at)
    wh.replace("regime_changes", rg.regime_change_alert(wh.read("predictions")))
    return scored


def retrain(warehouse: Warehouse, run_at: str, rescore_history: bool = True, **fit_options) -> DataFrame:
    """Retrain and register models on the stored mart, rescore all history, then alert.

    Without ``rescore_history`` stored predictions stay as they are, and the new models score
    only the days after them.
    """
    train(warehouse, run_at, **fit_options)
    if rescore_history:
        rescore(warehouse, run_at)
    else:
        score_incremental(warehouse, run_at)
    return rg.regime_change_alert(warehouse.read("predictions"))


def retrain_and_rescore(spark: SparkSession, root: str, warehouse: str | Warehouse | None = None,
                        run_at: str = DEFAULT_RUN_AT) -> DataFrame:
    """The retrain flow; returns the regime-change alerts on the rescored history."""
    return retrain(warehouse_for(spark, root, warehouse), run_at)


def retrain_keep_history(spark: SparkSession, root: str, warehouse: str | Warehouse | None = None,
                         run_at: str = DEFAULT_RUN_AT, **fit_options) -> DataFrame:
    """Retrain without rescoring: returns the newly scored days with the version that scored them.

    The regime changes on the updated predictions are stored as table ``regime_changes``.
    """
    wh = warehouse_for(spark, root, warehouse)
    wh.replace("regime_changes", retrain(wh, run_at, rescore_history=False, **fit_options))
    paths = wh.tagged("predictions", f"score:{run_at}")
    scored = spark.read.schema(PREDICTIONS).parquet(*paths) if paths else spark.createDataFrame([], PREDICTIONS)
    versions = latest_models(wh.read("regime_models")).select("entity", F.col("version").alias("model_version"))
    _, _, *rest = PREDICTIONS.fieldNames()
    return scored.join(versions, "entity").select("entity", "date", "model_version", *rest)
