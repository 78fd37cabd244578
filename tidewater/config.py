"""Names and constants shared by the pipeline.

The series names, model feature order and regime labels are part of the data
model: stored tables and registered models refer to them by these exact strings.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# The five daily series loaded per entity, in load order.
SERIES = ("hy_oas", "ig_oas", "ted_spread", "yield_curve", "vix")

# Feature order of every regime model (the columns of its observation matrix).
FEATURE_COLS = (
    "hy_oas_zscore_252d",
    "ig_oas_zscore_252d",
    "vix_zscore_252d",
    "hy_oas_mom_21d",
    "hy_oas_vol_21d",
    "stress_composite",
)

# Regime names by number of states, from the lowest to the highest mean
# high-yield z-score. Other state counts are named regime_1, regime_2, ...
REGIME_LABELS = {
    2: ("compression", "stress"),
    3: ("compression", "elevated", "stress"),
    4: ("compression", "elevated", "wide", "stress"),
}

# Labels that own a probability column in the predictions table.
PROBABILITY_LABELS = ("compression", "elevated", "stress")

# Rows of each entity's calendar dropped before the mart, so 252-row windows are full.
WARMUP_ROWS = 252

# Columns that must be present for a row to enter the feature mart.
MART_REQUIRED = (
    "hy_oas",
    "ig_oas",
    "vix",
    "yield_curve",
    "hy_oas_zscore_252d",
    "ig_oas_zscore_252d",
    "vix_zscore_252d",
    "hy_oas_mom_21d",
    "hy_oas_vol_21d",
    "stress_composite",
)

MODEL_NAME_PREFIX = "regime_hmm__"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage a rewrite write there, so the files
    survive the loss of any executor. There is no local fallback: on a cluster a
    machine-local folder would silently lose data.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")
