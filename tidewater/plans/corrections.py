"""Loading past values that a provider published again.

The daily load takes new days only. Corrections are about days before the marks: each becomes a further
revision of its day, so the newest one decides and a correction without a value withdraws the day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import features as feat
from tidewater.operators import ingest as ing
from tidewater.plans import derived
from tidewater.plans.common import run_identity, warehouse_for
from tidewater.plans.features import run_data_tests
from tidewater.schemas import OBSERVATIONS
from tidewater.sources.tables import Warehouse


def correction_rows(corrections: DataFrame, catalog: DataFrame, marks: DataFrame, observations: DataFrame) -> DataFrame:
    """The observations that ``corrections`` add: of active series, dated no later than their mark, not yet stored.

    Corrections with one id are copies and count once; NaN counts as no value.
    """
    once = corrections.dropDuplicates(["correction_id"])
    active = catalog.filter("is_active").select("series_name", "series_id")
    rows = once.select("entity", "date", ing.normalized_series_name().alias("series_name"),
                       F.nanvl("value", F.lit(None).cast("double")).alias("value"), F.col("published_at").alias("ingested_at"))
    rows = rows.join(active, "series_name").join(marks, ["entity", "series_name"]).filter("date <= mark_date")
    rows = rows.select(OBSERVATIONS.fieldNames()).distinct()
    first = corrections.agg(F.min("published_at")).first()[0]
    if first is not None:
        observations = observations.filter(F.col("ingested_at") >= F.lit(first).cast("timestamp_ntz"))  # skips older files
    stored = observations.select(*[F.col(c).alias(f"_{c}") for c in OBSERVATIONS.fieldNames()])
    same = [F.col(c) == F.col(f"_{c}") for c in ("entity", "series_name", "date", "ingested_at")]
    return rows.join(stored, [*same, F.col("value").eqNullSafe(F.col("_value"))], "left_anti")


def mart_changes(before: DataFrame, after: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Rows of the feature mart that were added, removed or changed, with both their values."""
    keys = ["entity", "date"]
    both = before.select(*keys, F.struct(*feat.MART_COLUMNS).alias("old")).join(
        after.select(*keys, F.struct(*feat.MART_COLUMNS).alias("new")), keys, "full")

    def moved(c: str) -> Column:
        old, new = F.col(f"old.{c}"), F.col(f"new.{c}")
        return (old.isNull() != new.isNull()) | F.coalesce(F.abs(old - new) > tolerance, F.lit(False))

    changed = F.lit(False)
    for c in feat.MART_COLUMNS:
        changed = changed | moved(c)
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(changed, "changed")
    return both.withColumn("change", change).filter("change is not null").select(
        *keys, "change", *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in ("hy_oas", "stress_composite") for side in ("old", "new")])


def load_corrections(warehouse: Warehouse, corrections: DataFrame, run_id: str, run_at: str) -> DataFrame:
    """Appends the corrections to the observations with one audit row, brings the mart up to date, runs its data
    tests and returns the mart rows that moved.

    The rows to add and the mart rows that they may move are stored first. A run that stopped anywhere can
    be repeated under its id: it adds nothing twice and returns the same rows.
    """
    tag = f"corrections:{run_id}"
    if warehouse.latest_tag("mart_before_corrections") != tag:
        rows = warehouse.replace("correction_rows", correction_rows(
            corrections, warehouse.read("series_catalog"), derived.high_water_marks(warehouse), warehouse.read("observations")))
        since = rows.groupBy("entity").agg(F.min("date").alias("since"))
        mart = derived.current_mart(warehouse)
        warehouse.replace("mart_before_corrections", mart.join(since, "entity").filter("date >= since"), tag=tag)
    if tag not in warehouse.tags("observations"):
        warehouse.append("observations", warehouse.read("correction_rows"), tag=tag)
    if tag not in warehouse.tags("ingestion_runs"):
        rows = warehouse.read("correction_rows")
        unchecked = rows.limit(0).select("entity", F.lit(True).alias("passed"))
        audit = ing.ingestion_audit(rows, unchecked, warehouse.read("series_catalog"), run_id, run_at)
        warehouse.append("ingestion_runs", audit, tag=tag)
    mart = derived.current_mart(warehouse)
    run_data_tests(warehouse)
    since = warehouse.read("correction_rows").groupBy("entity").agg(F.min("date").alias("since"))
    return mart_changes(warehouse.read("mart_before_corrections"), mart.join(since, "entity").filter("date >= since"))


def apply_corrections(spark: SparkSession, root: str, warehouse: str | Warehouse | None = None,
                      run_id: str | None = None, run_at: str | None = None) -> DataFrame:
    """Loads the provider's corrections and reports every feature mart row that moved.

    With a ``warehouse``, each run needs its own ``run_id`` and ``run_at``.
    """
    run_id, run_at = run_identity(warehouse, run_id, run_at)
    wh = warehouse_for(spark, root, warehouse)
    return load_corrections(wh, wh.read("corrections"), run_id, run_at)


# The mart before and after, as tables mart_before and mart_after.
MART_CHANGES_SQL = f"""
SELECT coalesce(o.entity, n.entity) AS entity, coalesce(o.date, n.date) AS date,
  CASE WHEN o.entity IS NULL THEN 'added' WHEN n.entity IS NULL THEN 'removed' ELSE 'changed' END AS change,
  o.hy_oas AS old_hy_oas, n.hy_oas AS new_hy_oas,
  o.stress_composite AS old_stress_composite, n.stress_composite AS new_stress_composite
FROM mart_before o FULL JOIN mart_after n ON o.entity = n.entity AND o.date = n.date
WHERE o.entity IS NULL OR n.entity IS NULL OR {" OR ".join(
    f"(o.{c} IS NULL) <> (n.{c} IS NULL) OR abs(o.{c} - n.{c}) > 1e-6" for c in feat.MART_COLUMNS)}
"""
