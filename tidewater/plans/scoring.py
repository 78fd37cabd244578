"""Scoring jobs: labels for new days, and for all history after a retrain.

Daily scoring goes on where the last one stopped. Beside the predictions it stores each entity's decoder
state; the next run then reads and decodes only the mart rows after it. An entity is decoded from its
first day on if it has a new model, if earlier features changed, or if it was never scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans import modeling as mod
from tidewater.plans.common import DEFAULT_RUN_AT, warehouse_for
from tidewater.plans.derived import current_mart
from tidewater.schemas import DECODER_STATES, PREDICTIONS
from tidewater.sources.tables import Warehouse


def last_dates(table: DataFrame, name: str) -> DataFrame:
    return table.groupBy("entity").agg(F.max("date").alias(name))


def entities_with_new_days(mart: DataFrame, stored: DataFrame) -> DataFrame:
    """``entity`` of those whose latest mart date is after their latest stored prediction, or that
    have none. Only they can gain rows."""
    latest = last_dates(mart, "_last").join(last_dates(stored, "_mark"), "entity", "left")
    return latest.filter("_mark is null or _last > _mark").select("entity")


def after_stored(scores: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows dated after the entity's latest stored prediction (all rows of a new entity)."""
    return (scores.join(last_dates(stored, "_mark"), "entity", "left")
            .filter(F.col("_mark").isNull() | (F.col("date") > F.col("_mark"))).drop("_mark"))


def decode_and_store(warehouse: Warehouse, mart: DataFrame, models: DataFrame) -> DataFrame:
    """The decoded ``mart`` rows, stored once for both the predictions and the decoder states."""
    schema = f"{mod.DECODED_SCHEMA}, best array<double>"
    decoded = mod.decode_with(mart, models, mod.decode_and_stop, schema, ("filtered", "best"))
    return warehouse.replace("decoded_days", decoded)


def keep_states(warehouse: Warehouse, decoded: DataFrame, models: DataFrame) -> None:
    """Stores where decoding stopped. Entities that weren't decoded keep their state."""
    stops = decoded.filter("best is not null").select(
        "entity", F.col("model_version").alias("version"), F.col("date").alias("last_date"), F.col("posteriors").alias("filtered"), "best")
    new = stops.join(models.select("entity", "version", "created_at"), ["entity", "version"]).select(DECODER_STATES.fieldNames())
    old = warehouse.read("decoder_states").join(new.select("entity"), "entity", "left_anti")
    warehouse.replace("decoder_states", old.unionByName(new))


def with_states(warehouse: Warehouse, models: DataFrame, marks: DataFrame) -> DataFrame:
    """``models`` with the decoder state of each entity, null where decoding has to start anew: the state is of
    another model, or later than the stored predictions (``marks``)."""
    same_model = ["entity", "version", "created_at"]
    states = warehouse.read("decoder_states").join(models.select(same_model), same_model).join(marks, "entity")
    return models.join(states.filter("last_date <= _mark").select("entity", "last_date", "filtered", "best"), "entity", "left")


def score_incremental(warehouse: Warehouse, run_at: str) -> DataFrame:
    """Scores the mart with the latest models and appends the days after each entity's
    stored predictions; returns exactly the appended rows."""
    mart, stored = current_mart(warehouse), warehouse.read("predictions")
    models = with_states(warehouse, mod.current_models(warehouse.read("regime_models")), last_dates(stored, "_mark"))
    waiting = warehouse.replace("waiting_entities", models.select("entity", "last_date").join(entities_with_new_days(mart, stored), "entity"))
    anew, earliest = waiting.agg(F.bool_or(F.col("last_date").isNull()), F.min("last_date")).first()
    if earliest is not None and not anew:
        mart = mart.filter(F.col("date") > F.lit(earliest))  # skips older files
    rows = mart.join(waiting, "entity").filter("last_date is null or date > last_date").select(mart.columns)
    decoded = decode_and_store(warehouse, rows, models)
    fresh = after_stored(mod.labelled_scores(decoded, run_at), stored)
    appended = warehouse.append("predictions", fresh.select(*PREDICTIONS.fieldNames()), tag=f"score:{run_at}")
    keep_states(warehouse, decoded, models)
    return appended


def score_regimes_incremental(spark: SparkSession, root: str, warehouse: str | Warehouse | None = None,
                              run_at: str = DEFAULT_RUN_AT) -> DataFrame:
    """Daily scoring: label the days after each entity's stored predictions and append them."""
    return score_incremental(warehouse_for(spark, root, warehouse), run_at)


def rescore(warehouse: Warehouse, run_at: str) -> DataFrame:
    """Scores every mart date of every modelled entity and replaces the predictions
    table with them; the new rows are written before the switch."""
    models = mod.current_models(warehouse.read("regime_models")).withColumns(
        {name: F.lit(None).cast("array<double>") for name in ("filtered", "best")})
    decoded = decode_and_store(warehouse, current_mart(warehouse), models)
    scores = mod.labelled_scores(decoded, run_at)
    replaced = warehouse.replace("predictions", scores.select(*PREDICTIONS.fieldNames()), tag=f"rescore:{run_at}")
    keep_states(warehouse, decoded, models)
    return replaced


def rescore_full_refresh(spark: SparkSession, root: str, warehouse: str | Warehouse | None = None,
                         run_at: str = DEFAULT_RUN_AT) -> DataFrame:
    """After a retrain: rescore all history and replace the stored predictions."""
    return rescore(warehouse_for(spark, root, warehouse), run_at)
