"""Streaming regime-change alerts over prediction files.

Per entity the warehouse keeps the last processed date and label (table ``alert_state``).
A row dated on or before the last processed date is skipped; a row whose label differs
from the last one emits an alert; an entity's first row only sets the state. Scoring days
are taken in date order, all waiting days in one pass of column arithmetic. Rows that land
after their scoring day was worked on follow the same rules when they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.schemas import ALERT_STATE, PREDICTIONS
from tidewater.sources.tables import Warehouse
from tidewater.streaming.whole_days import land, work_by_days


def processed_rows(predictions: DataFrame, state: DataFrame) -> DataFrame:
    """The rows that move an entity's state, as (entity, date, regime_label).

    Within a scoring day an entity and date count once: the latest ``scored_at``, then the
    greatest label. A row counts if its date is after the state's and after every date of
    earlier scoring days, because a row that was itself skipped is never the latest.
    """
    daily = (predictions.groupBy("entity", F.to_date("scored_at").alias("_day"), "date")
             .agg(F.max(F.struct("scored_at", "regime_label")).alias("_newest")))
    tops = daily.groupBy("entity", "_day").agg(F.max("date").alias("_top"))
    before = Window.partitionBy("entity").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = tops.select("entity", "_day", F.max("_top").over(before).alias("_earlier"))
    last = state.select("entity", F.col("date").alias("_last"))
    mark = F.greatest("_earlier", "_last")
    return (daily.join(earlier, ["entity", "_day"]).join(last, "entity", "left")
            .filter(mark.isNull() | (F.col("date") > mark))
            .select("entity", "date", F.col("_newest.regime_label").alias("regime_label")))


def label_changes(rows: DataFrame, state: DataFrame) -> DataFrame:
    """One alert for each row whose label differs from its entity's row before it."""
    w = Window.partitionBy("entity").orderBy("date")
    previous = F.lag("regime_label").over(w)
    return (state.select(*ALERT_STATE.fieldNames()).unionByName(rows).withColumn("previous_label", previous)
            .filter(F.col("previous_label") != F.col("regime_label"))
            .select("entity", F.col("date").alias("change_date"), "previous_label",
                    F.col("regime_label").alias("current_label")))


def alert_days(warehouse: Warehouse, predictions: DataFrame, tag: str) -> None:
    """Append the alerts of whole scoring days, then move the state past them."""
    state = warehouse.read("alert_state")
    rows = warehouse.replace("alert_rows", processed_rows(predictions, state))
    if tag not in warehouse.tags("stream_alerts"):
        warehouse.append("stream_alerts", label_changes(rows, state), tag=tag)
    newest = state.unionByName(rows).groupBy("entity").agg(F.max(F.struct("date", "regime_label")).alias("_last"))
    warehouse.replace("alert_state", newest.select("entity", "_last.date", "_last.regime_label"), tag=tag)


def stream_regime_changes(warehouse: Warehouse, source_dir: str, checkpoint: str, prefix: str = "stream",
                          files_per_batch: int | None = None, close_last_day: bool = False) -> DataFrame:
    """Read the new prediction files in ``source_dir`` and alert on every complete scoring day.

    The newest scoring day waits for a later one, unless ``close_last_day`` says that all its
    files have come. Returns all alerts so far.
    """
    land(warehouse, source_dir, PREDICTIONS, "landed_predictions", checkpoint, files_per_batch)

    def alert(rows: DataFrame, tag: str) -> None:
        alert_days(warehouse, rows, tag)

    work_by_days(warehouse, "landed_predictions", PREDICTIONS, "scored_at", prefix, "alert_state", close_last_day, alert, alert)
    return warehouse.read("stream_alerts")
