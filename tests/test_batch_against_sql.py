"""Each batch job equals its reference SQL, run independently in DuckDB."""

from __future__ import annotations

import pytest

from flightlens.plans import batch
from flightlens.plans import batch_sql as sql
from tests.conftest import duck, rows_equal

PAIRS = {
    "scan_flights": sql.SCAN_FLIGHTS_SQL,
    "scan_airlines": sql.SCAN_AIRLINES_SQL,
    "scan_airports": sql.SCAN_AIRPORTS_SQL,
    "airline_rename": sql.AIRLINE_RENAME_SQL,
    "enrich_airline": sql.ENRICH_AIRLINE_SQL,
    "enrich_origin": sql.ENRICH_ORIGIN_SQL,
    "enrich_dest": sql.ENRICH_DEST_SQL,
    "enriched": sql.ENRICHED_FLIGHTS_SQL,
    "dimension_key_check": sql.DIMENSION_KEY_CHECK_SQL,
    "unmatched_codes": sql.UNMATCHED_CODES_SQL,
    "first_five_flights": sql.FIRST_FIVE_FLIGHTS_SQL,
    "null_profile": sql.NULL_PROFILE_SQL,
    "duplicate_count": sql.DUPLICATE_COUNT_SQL,
    "drop_exact_duplicates": sql.DROP_EXACT_DUPLICATES_SQL,
    "delay_diff": sql.DELAY_DIFF_SQL,
    "delay_pattern": sql.DELAY_PATTERN_SQL,
    "pattern_counts": sql.PATTERN_COUNTS_SQL,
    "conditional_delay_prob": sql.CONDITIONAL_DELAY_PROB_SQL,
    "delayed_departures": sql.DELAYED_DEPARTURES_SQL,
    "delay_flags": sql.DELAY_FLAGS_SQL,
    "delay_propagation_report": sql.DELAY_PROPAGATION_REPORT_SQL,
    "pattern_counts_by_airline": sql.PATTERN_COUNTS_BY_AIRLINE_SQL,
    "conditional_prob_by_origin": sql.CONDITIONAL_PROB_BY_ORIGIN_SQL,
    "route_distance_check": sql.ROUTE_DISTANCE_CHECK_SQL,
    "delay_by_departure_hour": sql.DELAY_BY_DEPARTURE_HOUR_SQL,
    "corr_actual_delays": sql.CORR_ACTUAL_DELAYS_SQL,
    "calendar_features": sql.CALENDAR_FEATURES_SQL,
    "auc_roc": sql.AUC_ROC_SQL,
    "rmse": sql.RMSE_SQL,
    "column_profile": sql.COLUMN_PROFILE_SQL,
    "impute_median": sql.IMPUTE_MEDIAN_SQL,
    "clamp_iqr": sql.CLAMP_IQR_SQL,
    "fill_unknown": sql.FILL_UNKNOWN_SQL,
    "clean_flights": sql.CLEAN_FLIGHTS_SQL,
    "describe_label": sql.DESCRIBE_LABEL_SQL,
    "label_projection": sql.LABEL_PROJECTION_SQL,
    "delay_ratio": sql.DELAY_RATIO_SQL,
    "haversine_distance": sql.HAVERSINE_DISTANCE_SQL,
    "engineer_features": sql.ENGINEER_FEATURES_SQL,
    "binary_targets": sql.BINARY_TARGETS_SQL,
    "distance_bucket": sql.DISTANCE_BUCKET_SQL,
    "delay_cause_breakdown": sql.DELAY_CAUSE_BREAKDOWN_SQL,
    "aircraft_rotation_delays": sql.AIRCRAFT_ROTATION_DELAYS_SQL,
    "delay_cascades": sql.DELAY_CASCADES_SQL,
    "input_drift": sql.INPUT_DRIFT_SQL,
    "prediction_fanout_size": sql.PREDICTION_FANOUT_SIZE_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, name, folder, sf001):
    import os

    base = os.path.join(os.path.dirname(sf001), folder)
    df = getattr(batch, name)(spark, base)
    con = duck(base)
    rel = con.execute(PAIRS[name])
    duck_cols = [d[0] for d in rel.description]
    duck_rows = rel.fetchall()
    assert [c.lower() for c in df.columns] == [c.lower() for c in duck_cols]
    rows_equal(df.collect(), duck_rows, df.columns, digits=6)
