"""Helpers shared by the jobs: where they write, and how they read inputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidewater.config import shared_dir
from tidewater.sources.tables import Warehouse, read_table

# Fixed clock and run id of a job run unless the caller passes its own, so reruns
# of the same job give the same rows.
DEFAULT_RUN_AT = "2027-01-01 00:00:00"
DEFAULT_RUN_ID = "00000000-0000-4000-8000-000000000001"


def run_identity(warehouse: str | Warehouse | None, run_id: str | None, run_at: str | None) -> tuple[str, str]:
    """The id and time of a run. Only a run on a fresh warehouse may leave them out: a second
    run with the first one's id would count as its repetition and load nothing."""
    if warehouse is not None and (run_id is None or run_at is None):
        raise ValueError("a run on a stored warehouse needs a run_id and a run_at of its own")
    return run_id or DEFAULT_RUN_ID, run_at or DEFAULT_RUN_AT


def warehouse_for(spark: SparkSession, root: str, warehouse: str | Warehouse | None = None) -> Warehouse:
    """The warehouse a job writes to.

    Without one, each call gets a fresh folder under ``spark.checkpoint.dir`` whose
    tables start from the input tables under ``root``; inputs are never modified.
    """
    if isinstance(warehouse, Warehouse):
        return warehouse
    location = warehouse or f"{shared_dir(spark)}/tidewater-{uuid.uuid4().hex}"
    return Warehouse(spark, location, inputs=root)


def source(spark: SparkSession, root: str, name: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Table ``name``: from the warehouse when given, else the input file under ``root``."""
    if warehouse is not None:
        return warehouse.read(name)
    return read_table(spark, root, name)
