"""Jobs that judge models: which entities can be scored, and what a retrain would change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import features as feat
from tidewater.operators import models as md
from tidewater.operators import timeseries as ts
from tidewater.plans import modeling
from tidewater.plans.common import DEFAULT_RUN_AT, source, warehouse_for
from tidewater.plans.derived import current_mart
from tidewater.sources.tables import Warehouse


def readiness(entities: DataFrame, observations: DataFrame, mart: DataFrame, models: DataFrame) -> DataFrame:
    """One row per known entity: its mart rows, its latest model and the first thing that
    keeps it from being scored, or 'ready'."""
    known = entities.select("entity").union(observations.select("entity")).distinct()
    history = (ts.stage_series(observations).filter(F.col("series_name") == "hy_oas")
               .groupBy("entity").agg(F.lit(True).alias("_history")))
    rows = mart.groupBy("entity").agg(F.count(F.lit(1)).alias("_n"), F.max("date").alias("last_mart_date"))
    latest = md.latest_models(models).withColumn("_usable", modeling.usable()).groupBy("entity").agg(
        F.max("version").alias("model_version"), F.max("_usable").alias("_usable"))
    status = (F.when(F.col("_history").isNull(), "no history").when(F.col("_n").isNull(), "no features")
              .when(F.col("model_version").isNull(), "no model").when(~F.col("_usable"), "unusable model")
              .otherwise("ready"))
    return (known.join(history, "entity", "left").join(rows, "entity", "left").join(latest, "entity", "left")
            .select("entity", F.coalesce("_n", F.lit(0)).alias("n_mart_rows"), "last_mart_date", "model_version",
                    status.alias("status")))


def scoring_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Whether scoring can give each known entity a regime and, if not, what is missing."""
    observations = source(spark, root, "observations")
    return readiness(source(spark, root, "entities"), observations, feat.feature_mart(observations),
                     source(spark, root, "regime_models"))


def retrain_outcomes(spark: SparkSession, root: str, warehouse: str | Warehouse | None = None,
                     run_at: str = DEFAULT_RUN_AT, **fit_options) -> DataFrame:
    """Retrains all entities and accounts for each known one: registered, or why not.

    Entities that get no new model keep their older ones. Ends with an error if there are features but
    no entity could be fitted.
    """
    wh = warehouse_for(spark, root, warehouse)
    modeling.train(wh, run_at, **fit_options)
    known = wh.read("entities").select("entity").union(wh.read("observations").select("entity")).distinct()
    status = (F.when(F.col("n_mart_rows").isNull(), "no features").when(F.col("version").isNull(), "not fitted")
              .otherwise("registered"))
    return known.join(wh.read("training_outcomes"), "entity", "left").select(
        "entity", F.coalesce("n_mart_rows", F.lit(0)).alias("n_mart_rows"), status.alias("status"), "version", "reason")


def quarterly_retrain_preview(spark: SparkSession, root: str, warehouse: str | Warehouse | None = None,
                              quarter_start: str = "2026-10-01", **fit_options) -> DataFrame:
    """How many days before ``quarter_start`` get another label from models fitted on all
    history than from models fitted on the history before it. Registers nothing."""
    wh = warehouse_for(spark, root, warehouse)
    mart = current_mart(wh)
    before = F.col("date") < F.lit(quarter_start).cast("date")

    def labelled(rows: DataFrame, name: str) -> DataFrame:
        fits = wh.replace(f"{name}_preview_fits", modeling.fit_models(rows, wh, **fit_options))
        models = modeling.registry_rows(fits, DEFAULT_RUN_AT).withColumn("version", F.lit(1).cast("bigint"))
        return modeling.decode(rows, models).select(
            "entity", "date", F.element_at("labels", F.col("regime_state") + 1).alias(f"{name}_label"),
            F.size("labels").alias(f"{name}_states"))

    days = labelled(mart.filter(before), "earlier").join(labelled(mart, "later"), ["entity", "date"])
    relabeled = F.count_if(F.col("earlier_label") != F.col("later_label"))
    return days.groupBy("entity").agg(
        F.count(F.lit(1)).alias("n_days"), F.max("earlier_states").alias("earlier_states"),
        F.max("later_states").alias("later_states"), relabeled.alias("n_relabeled"),
        (relabeled / F.count(F.lit(1))).alias("relabeled_share"))
