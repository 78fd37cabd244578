"""Tables derived from the stored observations, kept in step with them.

Each derived table remembers which observations it was made of. When it is asked for, only what was
added since is read: the marks take the maxima of the added rows, and the features are computed again
from each entity's first changed day on, with the rows before it that the longest window reaches back to.
A table that was made of other observations altogether is built anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators import features as feat
from tidewater.operators import ingest as ing
from tidewater.schemas import OBSERVATIONS
from tidewater.sources.tables import Warehouse

# Rows before a day that its features depend on: the longest window has 252 rows, that day included.
CONTEXT_ROWS = 252
MADE_OF, ALTERED = "made of ", "altered from "


def changed_days(warehouse: Warehouse, state: str) -> DataFrame | None:
    """``entity`` and ``since``, the first day on which its observations differ from those of ``state``.

    ``since`` is null where history was deleted. None if the table was rewritten.
    """
    changes = warehouse.changes_since("observations", state)
    if changes is None:
        return None
    spark = warehouse.spark
    added, deleted = changes
    days = spark.createDataFrame([], "entity string, since date, whole boolean")
    if added:
        rows = spark.read.schema(OBSERVATIONS).parquet(*added)
        days = days.union(rows.groupBy("entity").agg(F.min("date"), F.lit(False)))
    if deleted:
        days = days.union(spark.read.parquet(*deleted).select("entity", F.lit(None).cast("date"), F.lit(True)).distinct())
    return days.groupBy("entity").agg(F.when(~F.bool_or("whole"), F.min("since")).alias("since"))


def high_water_marks(warehouse: Warehouse) -> DataFrame:
    """The latest stored date per entity and series, without reading observations that it covers already."""
    state, tag = warehouse.state("observations"), warehouse.latest_tag("high_water_marks") or ""
    if tag == MADE_OF + state:
        return warehouse.read("high_water_marks")
    changes = warehouse.changes_since("observations", tag.removeprefix(MADE_OF))
    if changes is None or changes[1]:
        marks = ing.high_water_marks(warehouse.read("observations"))
    else:
        added = warehouse.spark.read.schema(OBSERVATIONS).parquet(*changes[0])
        both = warehouse.read("high_water_marks").unionByName(ing.high_water_marks(added))
        marks = both.groupBy("entity", "series_name").agg(F.max("mark_date").alias("mark_date"))
    return warehouse.replace("high_water_marks", marks, tag=MADE_OF + state)


def forget_decoder_states(warehouse: Warehouse, changed: DataFrame | None = None) -> None:
    """Drops the decoder states that rest on features which changed (all of them by default)."""
    if not warehouse.exists("decoder_states"):
        return
    states = warehouse.read("decoder_states")
    if changed is None:
        kept = states.limit(0)
    else:
        since = changed.select("entity", "since", F.lit(True).alias("changed"))
        kept = states.join(since, "entity", "left").filter("changed is null or last_date < since").select(states.columns)
    warehouse.replace("decoder_states", kept)


def rebuild_mart(warehouse: Warehouse, altered: DataFrame | None = None) -> DataFrame:
    """Builds the features and the mart from all observations, or from an ``altered`` copy of them."""
    tag = (MADE_OF if altered is None else ALTERED) + warehouse.state("observations")
    observations = warehouse.read("observations") if altered is None else altered
    features = warehouse.replace("cross_asset_features", feat.cross_asset_features(observations, calendar_row=True))
    forget_decoder_states(warehouse)
    return warehouse.replace("feature_mart", feat.mart_from_features(features), tag=tag)


def current_mart(warehouse: Warehouse) -> DataFrame:
    """The stored feature mart, after bringing it up to date with the observations.

    A mart that was made of an altered copy stays until the observations change.
    """
    state, tag = warehouse.state("observations"), warehouse.latest_tag("feature_mart") or ""
    if tag in (MADE_OF + state, ALTERED + state):
        return warehouse.read("feature_mart")
    changed = changed_days(warehouse, tag.removeprefix(MADE_OF)) if tag.startswith(MADE_OF) else None
    if changed is None:
        return rebuild_mart(warehouse)
    changed = warehouse.replace("changed_days", changed)
    features = warehouse.read("cross_asset_features")

    # The calendar row from which an entity's observations are needed, none if all are.
    before = features.join(changed, "entity").filter("date < since").groupBy("entity").agg(
        (F.max("calendar_row") - CONTEXT_ROWS + 1).alias("calendar_row"))
    context = features.join(before, ["entity", "calendar_row"]).select(
        "entity", F.col("date").alias("from_date"), (F.col("calendar_row") - 1).alias("skipped"))
    plan = warehouse.replace("changed_spans", changed.join(context, "entity", "left"))
    observations = warehouse.read("observations")
    whole, earliest = plan.agg(F.bool_or(F.col("from_date").isNull()), F.min("from_date")).first()
    if earliest is not None and not whole:
        observations = observations.filter(F.col("date") >= F.lit(earliest))  # skips older files
    rows = observations.join(plan, "entity").filter("from_date is null or date >= from_date").select(observations.columns)
    fresh = feat.cross_asset_features(rows, calendar_row=True).join(plan, "entity").filter("since is null or date >= since")
    fresh = fresh.withColumn("calendar_row", (F.col("calendar_row") + F.coalesce("skipped", F.lit(0))).cast("int"))
    fresh = warehouse.replace("changed_features", fresh.select(features.columns))

    forget_decoder_states(warehouse, changed)
    for name, new, tag in (("cross_asset_features", fresh, None), ("feature_mart", feat.mart_from_features(fresh), MADE_OF + state)):
        table = warehouse.read(name)
        old = table.join(changed, "entity").filter("since is null or date >= since").select("entity", "date")
        if old.isEmpty():
            warehouse.append(name, new, tag=tag)
        else:
            warehouse.replace_keys(name, old, ["entity", "date"], new, tag=tag)
    return warehouse.read("feature_mart")
