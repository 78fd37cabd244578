"""Loading jobs: daily extracts from landed quotes, validation, incremental appends,
the audit log and backfills.

A load is staged: the daily extract is written first (one scan of the quotes),
validation reads that small extract, and the append and the audit row read the
stored results, so no step recomputes another and every step survives the loss of
an executor by reading files rather than lineage.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.config import SERIES
from tidewater.operators import ingest as ing
from tidewater.plans import derived
from tidewater.plans.common import DEFAULT_RUN_AT, run_identity, source, warehouse_for
from tidewater.plans.features import STAGE_SERIES_SQL
from tidewater.schemas import INGESTION_RUNS, OBSERVATIONS
from tidewater.sources.tables import Warehouse

def daily_quote_averages(spark: SparkSession, root: str) -> DataFrame:
    """Landed quotes normalised and averaged to one value per entity, series and day."""
    return ing.daily_quote_averages(source(spark, root, "quotes"), source(spark, root, "series_catalog"))


def validate_extract(spark: SparkSession, root: str) -> DataFrame:
    """Per entity and series of the new extract: NULL share, negative days, pass or fail."""
    return ing.validate_extract(daily_quote_averages(spark, root))


def high_water_marks(spark: SparkSession, root: str) -> DataFrame:
    """Latest stored date per entity and series, the mark an incremental load compares against."""
    return ing.high_water_marks(source(spark, root, "observations"))


def series_coverage(spark: SparkSession, root: str) -> DataFrame:
    """First date, last date and stored rows per entity and series."""
    return ing.series_coverage(source(spark, root, "observations"))


def recent_rows(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` with ``rank`` 1..n. The top-k runs distributed
    (each task keeps its own n best); only those n rows are ranked together."""
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *df.columns)


def recent_ingestion_runs(spark: SparkSession, root: str) -> DataFrame:
    """The five most recent load runs of the audit log."""
    runs = source(spark, root, "ingestion_runs")
    return recent_rows(runs, [F.col("run_at").desc(), F.col("run_id").asc()], 5)


@dataclass
class LoadResult:
    appended: DataFrame
    audit: DataFrame
    validation: DataFrame


def load_quotes(warehouse: Warehouse, quotes: DataFrame, run_id: str, run_at: str,
                choose: Callable[..., DataFrame] = ing.loadable_rows) -> LoadResult:
    """One incremental load of ``quotes`` into the warehouse's observations.

    Steps: write the daily extract; validate it and record the failed entity series;
    append the rows of passing entities dated after the marks; append the audit row.
    A rerun of the same extract appends nothing. A run id whose rows were already
    committed is resumed: its rows are not appended again, only a missing audit row
    is written, so replaying a run never changes the tables twice.

    ``choose`` picks the rows to append from the extract, its validation, the stored
    observations, the run's time and the stored marks. A run that raises leaves a ``failed`` audit row with
    the error, then raises; it can be repeated under the same id.
    """
    try:
        return _load(warehouse, quotes, run_id, run_at, choose)
    except Exception as error:
        message = (str(error).splitlines() or [type(error).__name__])[0]
        crashed = warehouse.spark.createDataFrame(
            [(run_id, datetime.fromisoformat(run_at), 0, 0, None, None, "failed", message)], INGESTION_RUNS)
        warehouse.append("ingestion_runs", crashed)
        raise


def _load(warehouse: Warehouse, quotes: DataFrame, run_id: str, run_at: str, choose: Callable[..., DataFrame]) -> LoadResult:
    tag = f"run:{run_id}"
    catalog = warehouse.read("series_catalog")
    daily = warehouse.append("daily_extract", ing.daily_quote_averages(quotes, catalog))
    checked = ing.validate_extract(daily).withColumn("run_id", F.lit(run_id))
    validation = warehouse.append("extract_validation", checked)
    if tag in warehouse.tags("observations"):
        done = warehouse.tagged("observations", tag)
        appended = (warehouse.spark.read.schema(OBSERVATIONS).parquet(*done) if done
                    else warehouse.spark.createDataFrame([], OBSERVATIONS))
    else:
        marks = derived.high_water_marks(warehouse)
        rows = choose(daily, validation, warehouse.read("observations"), run_at, marks=marks)
        appended = warehouse.append("observations", rows, tag=tag)
    if tag in warehouse.tags("ingestion_runs"):
        audit = warehouse.read("ingestion_runs").filter(F.col("run_id") == run_id)
    else:
        audit_row = ing.ingestion_audit(appended, validation, catalog, run_id, run_at)
        audit = warehouse.append("ingestion_runs", audit_row, tag=tag)
    return LoadResult(appended.select(*OBSERVATIONS.fieldNames()), audit, validation)


def load_entities(warehouse: Warehouse, quotes: DataFrame, run_id: str, run_at: str) -> DataFrame:
    """One incremental load in which every entity is a run of its own, with its own audit row.

    All entities load in the same Spark jobs; an entity that fails validation loads nothing
    and doesn't hold up the others. If the load itself raises, every entity of ``quotes`` gets a
    ``failed`` row with the error, and the load can be repeated under the same id.
    """
    tag = f"run:{run_id}"
    try:
        daily = warehouse.append("daily_extract", ing.daily_quote_averages(quotes, warehouse.read("series_catalog")))
        validation = warehouse.append("extract_validation", ing.validate_extract(daily).withColumn("run_id", F.lit(run_id)))
        if tag not in warehouse.tags("observations"):
            marks = derived.high_water_marks(warehouse)
            warehouse.append("observations", ing.loadable_rows(daily, validation, warehouse.read("observations"), run_at, marks=marks), tag=tag)
        done = warehouse.tagged("observations", tag)
        appended = (warehouse.spark.read.schema(OBSERVATIONS).parquet(*done) if done
                    else warehouse.spark.createDataFrame([], OBSERVATIONS))
        audits = warehouse.append("entity_loads", ing.entity_audits(daily, validation, appended, run_id, run_at))
    except Exception as error:
        audit_crash(warehouse, quotes, run_id, run_at, error)
        raise
    if tag not in warehouse.tags("ingestion_runs"):
        warehouse.append("ingestion_runs", audits.select(*INGESTION_RUNS.fieldNames()), tag=tag)
    return audits


def audit_crash(warehouse: Warehouse, quotes: DataFrame, run_id: str, run_at: str, error: Exception) -> None:
    """A ``failed`` audit row for every entity of ``quotes``, or one for the whole load if not even the
    entities can be read."""
    message = (str(error).splitlines() or [type(error).__name__])[0]

    def crashed(runs: DataFrame) -> DataFrame:
        return runs.select(
            "run_id", F.to_timestamp_ntz(F.lit(run_at)).alias("run_at"), F.lit(len(SERIES)).alias("series_pulled"),
            F.lit(0).alias("rows_inserted"), F.lit(None).cast("date").alias("min_date"), F.lit(None).cast("date").alias("max_date"),
            F.lit("failed").alias("status"), F.lit(message).alias("error_message"))

    try:
        entities = quotes.select("entity").distinct()
        warehouse.append("ingestion_runs", crashed(entities.select(F.concat(F.lit(f"{run_id}/"), "entity").alias("run_id"))))
    except Exception:
        warehouse.append("ingestion_runs", crashed(warehouse.spark.createDataFrame([(run_id,)], "run_id string")))


def audited_entity_loads(spark: SparkSession, root: str, warehouse: str | Warehouse | None = None,
                         run_id: str | None = None, run_at: str | None = None) -> DataFrame:
    """Loads each entity as a run of its own; returns every run's audit row with its entity.

    With a ``warehouse``, each load needs its own ``run_id`` and ``run_at``.
    """
    run_id, run_at = run_identity(warehouse, run_id, run_at)
    wh = warehouse_for(spark, root, warehouse)
    return load_entities(wh, wh.read("quotes"), run_id, run_at)


def ingest_observations(spark: SparkSession, root: str, warehouse: str | Warehouse | None = None,
                        run_id: str | None = None, run_at: str | None = None) -> DataFrame:
    """Daily incremental load of the landed quotes; returns exactly the appended rows.

    With a ``warehouse``, each run needs its own ``run_id`` and ``run_at``.
    """
    run_id, run_at = run_identity(warehouse, run_id, run_at)
    wh = warehouse_for(spark, root, warehouse)
    return load_quotes(wh, wh.read("quotes"), run_id, run_at).appended


def load_missed_days(spark: SparkSession, root: str, warehouse: str | Warehouse | None = None,
                     run_id: str | None = None, run_at: str | None = None) -> DataFrame:
    """Loads late quotes of days that the daily load has passed without a usable value.

    Returns exactly the appended rows. With a ``warehouse``, each run needs its own
    ``run_id`` and ``run_at``.
    """
    run_id, run_at = run_identity(warehouse, run_id, run_at)
    wh = warehouse_for(spark, root, warehouse)
    return load_quotes(wh, wh.read("quotes"), run_id, run_at, ing.missed_rows).appended


def backfill(warehouse: Warehouse, quotes: DataFrame, series: str, run_at: str) -> DataFrame:
    """Replace the stored history of ``series`` for every entity with a fresh pull.

    The replacement rows and the list of affected (entity, series) keys are written
    before one manifest commit switches the table; rows of other entities and series
    are not rewritten.
    """
    daily = ing.daily_quote_averages(quotes, warehouse.read("series_catalog"))
    staged = warehouse.append("backfill_extract", ing.replacement_rows(daily, series, run_at))
    keys = staged.select("entity", "series_name").distinct()
    warehouse.replace_keys("observations", keys, ["entity", "series_name"], staged, tag=f"backfill:{series}")
    return warehouse.read("observations")


def backfill_series(spark: SparkSession, root: str, warehouse: str | Warehouse | None = None,
                    series: str = "hy_oas", run_at: str = DEFAULT_RUN_AT) -> DataFrame:
    """Backfill one series from the landed quotes; returns the whole table afterwards."""
    wh = warehouse_for(spark, root, warehouse)
    return backfill(wh, wh.read("quotes"), series, run_at)


# ---------------------------------------------------------------------------
# The same results in SQL
# ---------------------------------------------------------------------------

DAILY_QUOTE_AVERAGES_SQL = """
WITH q AS (
  SELECT quote_id, entity, lower(trim(series_name)) AS series_name, CAST(observed_at AS DATE) AS date,
    CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM quotes),
once AS (
  SELECT q.quote_id, q.entity, q.series_name, q.date, c.series_id, max(q.value) AS value
  FROM q JOIN series_catalog c ON c.series_name = q.series_name AND c.is_active
  WHERE q.date >= c.start_date AND (c.end_date IS NULL OR q.date <= c.end_date)
  GROUP BY q.quote_id, q.entity, q.series_name, q.date, c.series_id)
SELECT entity, series_name, date, series_id, avg(value) AS value, count(*) AS n_quotes
FROM once GROUP BY entity, series_name, date, series_id
"""

VALIDATE_EXTRACT_SQL = f"""
SELECT entity, series_name, count(*) AS n_days,
  CAST(count(*) FILTER (WHERE value IS NULL) AS DOUBLE) / count(*) AS null_share,
  count(*) FILTER (WHERE series_name = 'hy_oas' AND value < 0) AS negative_days,
  (CAST(count(*) FILTER (WHERE value IS NULL) AS DOUBLE) / count(*) <= 0.40
   AND count(*) FILTER (WHERE series_name = 'hy_oas' AND value < 0) = 0) AS passed
FROM ({DAILY_QUOTE_AVERAGES_SQL}) GROUP BY entity, series_name
"""

INGEST_OBSERVATIONS_SQL = f"""
WITH daily AS ({DAILY_QUOTE_AVERAGES_SQL}),
v AS ({VALIDATE_EXTRACT_SQL}),
marks AS (SELECT entity, series_name, max(date) AS mark_date FROM observations GROUP BY entity, series_name)
SELECT d.entity, d.date, d.series_name, d.series_id, d.value,
  TIMESTAMP '{DEFAULT_RUN_AT}' AS ingested_at
FROM daily d LEFT JOIN marks m ON m.entity = d.entity AND m.series_name = d.series_name
WHERE d.entity NOT IN (SELECT entity FROM v WHERE NOT passed)
  AND (m.mark_date IS NULL OR d.date > m.mark_date)
"""

LOAD_MISSED_DAYS_SQL = f"""
WITH daily AS ({DAILY_QUOTE_AVERAGES_SQL}),
v AS ({VALIDATE_EXTRACT_SQL}),
staged AS ({STAGE_SERIES_SQL}),
marks AS (SELECT entity, series_name, max(date) AS mark_date FROM observations GROUP BY entity, series_name)
SELECT d.entity, d.date, d.series_name, d.series_id, d.value,
  TIMESTAMP '{DEFAULT_RUN_AT}' AS ingested_at
FROM daily d JOIN marks m ON m.entity = d.entity AND m.series_name = d.series_name AND d.date <= m.mark_date
WHERE d.value IS NOT NULL AND d.entity NOT IN (SELECT entity FROM v WHERE NOT passed)
  AND NOT EXISTS (SELECT 1 FROM staged s
                  WHERE s.entity = d.entity AND s.series_name = d.series_name AND s.date = d.date)
"""

HIGH_WATER_MARKS_SQL = """
SELECT entity, series_name, max(date) AS mark_date FROM observations GROUP BY entity, series_name
"""

SERIES_COVERAGE_SQL = """
SELECT entity, series_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows
FROM observations GROUP BY entity, series_name
"""

BACKFILL_SERIES_SQL = f"""
WITH repl AS (
  SELECT entity, date, series_name, series_id, value, TIMESTAMP '{DEFAULT_RUN_AT}' AS ingested_at
  FROM ({DAILY_QUOTE_AVERAGES_SQL}) WHERE series_name = 'hy_oas' AND value IS NOT NULL)
SELECT * FROM observations o
WHERE NOT (o.series_name = 'hy_oas' AND o.entity IN (SELECT entity FROM repl))
UNION ALL
SELECT * FROM repl
"""

RECENT_INGESTION_RUNS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY run_at DESC, run_id ASC) AS INTEGER) AS rank, *
FROM ingestion_runs ORDER BY run_at DESC, run_id ASC LIMIT 5
"""
