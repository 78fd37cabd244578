"""Explicit schemas of the stored tables.

Every table is read with its schema instead of inferring one, so a file with an
extra or retyped column fails loudly, and timestamps are always naive UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _DT, _TS = T.StringType(), T.DoubleType(), T.DateType(), T.TimestampNTZType()
_I, _L, _B = T.IntegerType(), T.LongType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SERIES_CATALOG = _struct(
    ("series_name", _S), ("series_id", _S), ("title", _S), ("unit", _S),
    ("start_date", _DT), ("end_date", _DT), ("frequency", _S), ("is_active", _B),
)

ENTITIES = _struct(
    ("entity", _S), ("legal_name", _S), ("sector", _S), ("country", _S),
    ("hq_lat", _D), ("hq_lon", _D), ("ops_lat", _D), ("ops_lon", _D),
    ("ir_url", _S), ("listed_on", _DT), ("is_active", _B),
)

RATINGS = _struct(
    ("entity", _S), ("agency", _S), ("rating", _S), ("valid_from", _DT),
    ("valid_to", _DT), ("outlook", _S),
)

OBSERVATIONS = _struct(
    ("entity", _S), ("date", _DT), ("series_name", _S), ("series_id", _S),
    ("value", _D), ("ingested_at", _TS),
)

QUOTES = _struct(
    ("quote_id", _L), ("entity", _S), ("series_name", _S), ("observed_at", _TS),
    ("value", _D), ("source", _S), ("ingested_at", _TS),
)

CORRECTIONS = _struct(
    ("correction_id", _L), ("entity", _S), ("series_name", _S), ("date", _DT), ("value", _D), ("published_at", _TS),
)

INGESTION_RUNS = _struct(
    ("run_id", _S), ("run_at", _TS), ("series_pulled", _I), ("rows_inserted", _I),
    ("min_date", _DT), ("max_date", _DT), ("status", _S), ("error_message", _S),
)

_VEC = T.ArrayType(_D)
_MAT = T.ArrayType(_VEC)

REGIME_MODELS = _struct(
    ("model_name", _S), ("entity", _S), ("version", _L), ("created_at", _TS),
    ("n_components", _I), ("feature_cols", T.ArrayType(_S)), ("start_prob", _VEC),
    ("transition", _MAT), ("means", _MAT), ("covariances", T.ArrayType(_MAT)),
    ("scaler_mean", _VEC), ("scaler_scale", _VEC), ("metadata", _S),
)

PREDICTIONS = _struct(
    ("entity", _S), ("date", _DT), ("regime_label", _S), ("regime_state", _I),
    ("prob_compression", _D), ("prob_elevated", _D), ("prob_stress", _D),
    ("hy_oas", _D), ("stress_composite", _D), ("scored_at", _TS),
)

FEATURE_MART = _struct(
    ("entity", _S), ("date", _DT), ("hy_oas", _D), ("ig_oas", _D), ("vix", _D),
    ("yield_curve", _D), ("hy_ig_spread_ratio", _D), ("hy_oas_zscore_252d", _D),
    ("ig_oas_zscore_252d", _D), ("vix_zscore_252d", _D), ("hy_oas_mom_21d", _D),
    ("hy_oas_mom_63d", _D), ("vix_mom_21d", _D), ("yield_curve_mom_21d", _D),
    ("hy_oas_vol_21d", _D), ("hy_oas_vol_63d", _D), ("stress_composite", _D),
)

# every calendar row with its position, from which the mart is cut
CROSS_ASSET_FEATURES = _struct(
    ("entity", _S), ("date", _DT), *((c, _D) for c in (
        "hy_oas", "ig_oas", "hy_ig_spread_ratio", "hy_oas_mom_21d", "hy_oas_mom_63d", "hy_oas_zscore_252d",
        "ig_oas_zscore_252d", "hy_oas_vol_21d", "hy_oas_vol_63d", "hy_oas_avg_63d", "hy_oas_avg_252d", "vix",
        "yield_curve", "ted_spread", "vix_zscore_252d", "vix_mom_21d", "yield_curve_mom_21d", "stress_composite")),
    ("calendar_row", _I),
)

HIGH_WATER_MARKS = _struct(("entity", _S), ("series_name", _S), ("mark_date", _DT))

# where decoding an entity's features stopped, to go on from there
DECODER_STATES = _struct(
    ("entity", _S), ("version", _L), ("created_at", _TS), ("last_date", _DT), ("filtered", _VEC), ("best", _VEC))

STREAM_ALERTS = _struct(("entity", _S), ("change_date", _DT), ("previous_label", _S), ("current_label", _S))

# the last row of each entity that the alert stream has worked on
ALERT_STATE = _struct(("entity", _S), ("date", _DT), ("regime_label", _S))

TABLES: dict[str, T.StructType] = {
    "series_catalog": SERIES_CATALOG,
    "entities": ENTITIES,
    "ratings": RATINGS,
    "observations": OBSERVATIONS,
    "quotes": QUOTES,
    "corrections": CORRECTIONS,
    "ingestion_runs": INGESTION_RUNS,
    "regime_models": REGIME_MODELS,
    "predictions": PREDICTIONS,
    "cross_asset_features": CROSS_ASSET_FEATURES,
    "feature_mart": FEATURE_MART,
    "high_water_marks": HIGH_WATER_MARKS,
    "decoder_states": DECODER_STATES,
    "stream_alerts": STREAM_ALERTS,
    "alert_state": ALERT_STATE,
}
