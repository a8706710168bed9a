"""Batch jobs over a table folder: each takes ``(spark, base_dir)``.

``base_dir`` holds ``flights``, ``airlines``, ``airports`` ... as Parquet
(``<base_dir>/<table>.parquet``). Every job reads whole tables and returns a
lazy DataFrame; nothing is collected except tiny fitted statistics.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions.expressions import binary_target, hhmm_hour
from flightlens.operators import clean as cl
from flightlens.operators import delays, drift, enrich, evaluate, profile, sampling
from flightlens.operators.features import DISTANCE_SPLITS, engineer
from flightlens.plans import workspace
from flightlens.sources.tables import FlightTables

# Feature columns that reach the model without imputation.
NEVER_IMPUTED_FEATURES = ["SCHEDULED_DEPARTURE", "SCHEDULED_ARRIVAL", "DAY_OF_WEEK", "MONTH"]


def _t(spark: SparkSession, base_dir: str) -> FlightTables:
    return FlightTables(spark, base_dir)


# ---------------------------------------------------------------- scans
def scan_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights with the explicit schema, every stored row, NaN read as null."""
    return _t(spark, base_dir).flights()


def scan_airlines(spark: SparkSession, base_dir: str) -> DataFrame:
    return _t(spark, base_dir).airlines()


def scan_airports(spark: SparkSession, base_dir: str) -> DataFrame:
    return _t(spark, base_dir).airports()


# ---------------------------------------------------------------- lookups
def airline_rename(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.rename_airlines(_t(spark, base_dir).airlines())


def enrich_airline(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return enrich.enrich_airline(t.flights(), t.airlines()).select(
        "FLIGHT_ID", "AIRLINE", "AIRLINE_IATA_CODE", "AIRLINE_NAME"
    )


def enrich_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    out = enrich.enrich_airport(t.flights(), t.airports(), "origin")
    return out.select("FLIGHT_ID", "ORIGIN_AIRPORT", *[f"ORIGIN_{v}" for v in enrich.AIRPORT_ATTRIBUTES.values()])


def enrich_dest(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    out = enrich.enrich_airport(t.flights(), t.airports(), "dest")
    return out.select("FLIGHT_ID", "DESTINATION_AIRPORT", *[f"DEST_{v}" for v in enrich.AIRPORT_ATTRIBUTES.values()])


def enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every flight with carrier name and both airport roles."""
    t = _t(spark, base_dir)
    return enrich.enrich_flights(t.flights(), t.airlines(), t.airports())


def dimension_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key report of both lookup lists; raises when a code repeats or is null."""
    t = _t(spark, base_dir)
    report = enrich.dimension_key_report(t.airlines(), t.airports())
    rows = report.collect()  # two rows, one per lookup list
    bad = [r["table"] for r in rows if r["repeated_codes"] > 0 or r["null_codes"] > 0]
    if bad:
        raise enrich.RepeatedLookupKey(
            "lookup keys not unique or null: " + "; ".join(str(r.asDict()) for r in rows if r["table"] in bad)
        )
    return spark.createDataFrame(rows, report.schema)


def unmatched_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return enrich.unmatched_codes(t.flights(), t.airlines(), t.airports())


# ---------------------------------------------------------------- row selection
def sample_flights(spark: SparkSession, base_dir: str, fraction: float = 0.25, seed: int = 42) -> DataFrame:
    return sampling.sample_rows(_t(spark, base_dir).flights(), fraction, seed)


def train_test_split(spark: SparkSession, base_dir: str, train_weight: float = 0.8, seed: int = 42) -> DataFrame:
    """FLIGHT_ID and SPLIT for every flights row, by the training job's hash split."""
    from flightlens.plans.training import with_hash_split

    flights = _t(spark, base_dir).flights().select("FLIGHT_ID")
    return with_hash_split(flights, train_weight, seed)


def first_five_flights(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    return sampling.smallest_by(_t(spark, base_dir).flights(), "FLIGHT_ID", n)


# ---------------------------------------------------------------- quality checks
def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls per flights column; raises naming never-imputed feature columns with nulls."""
    prof = profile.null_profile(_t(spark, base_dir).flights())
    profile.check_no_nulls(prof, NEVER_IMPUTED_FEATURES)
    return prof


def duplicate_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.duplicate_count(_t(spark, base_dir).flights())


def drop_exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.drop_exact_duplicates(_t(spark, base_dir).flights())


# ---------------------------------------------------------------- delay analysis (raw rows)
def delay_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    return delays.delay_diff(_t(spark, base_dir).flights())


def delay_pattern(spark: SparkSession, base_dir: str) -> DataFrame:
    return delays.delay_patterns(_t(spark, base_dir).flights())


def pattern_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return delays.pattern_counts(_t(spark, base_dir).flights())


def conditional_delay_prob(spark: SparkSession, base_dir: str) -> DataFrame:
    return delays.conditional_delay_prob(_t(spark, base_dir).flights())


def delayed_departures(spark: SparkSession, base_dir: str) -> DataFrame:
    return delays.delayed_departures(_t(spark, base_dir).flights(F.col("DEPARTURE_DELAY") > 0))


def delay_cause_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes of arrival delay by cause, per carrier and month."""
    return delays.delay_causes(_t(spark, base_dir).flights(F.col("ARRIVAL_DELAY") >= delays.LATE_ARRIVAL_MINUTES))


def aircraft_rotation_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each flight beside the same aircraft's previous flight of the day."""
    return delays.aircraft_rotations(_t(spark, base_dir).flights(F.col("TAIL_NUMBER").isNotNull() & (F.col("CANCELLED") == 0)))


def delay_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return delays.delay_flags(_t(spark, base_dir).flights())


def delay_propagation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return delays.propagation_report(_t(spark, base_dir).flights())


def pattern_counts_by_airline(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return delays.pattern_counts_by_airline(t.flights(), t.airlines())


def conditional_prob_by_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return delays.conditional_prob_by_origin(t.flights(), t.airports())


def route_distance_check(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return delays.route_distance_check(t.flights(), t.airports())


def delay_by_departure_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return delays.delay_by_departure_hour(_t(spark, base_dir).flights())


def corr_actual_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    return delays.corr_delays(_t(spark, base_dir).flights())


def summary_diffs(spark: SparkSession, base_dir: str) -> DataFrame:
    diffs = delays.delay_diff(_t(spark, base_dir).flights()).where(
        F.col("DEPARTURE_VS_ARRIVAL_DIFF").isNotNull()
    )
    return profile.summary_column(diffs, "DEPARTURE_VS_ARRIVAL_DIFF")


def delay_cascades(spark: SparkSession, base_dir: str) -> DataFrame:
    return delays.delay_cascades(_t(spark, base_dir).flights())


def input_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month by month, how far flights and upcoming flights stray from the earlier ones."""
    t = _t(spark, base_dir)
    columns = [c for c in t.upcoming().columns if c in t.flights().columns]
    both = t.flights().select(*columns).unionByName(t.upcoming().select(*columns))
    return drift.monthly_drift(enrich.enrich_flights(both, t.airlines(), t.airports()))


def prediction_fanout_size(spark: SparkSession, base_dir: str) -> DataFrame:
    return delays.fanout_size(_t(spark, base_dir).flights(), "FLIGHT_NUMBER")


def calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return _t(spark, base_dir).flights().select(
        "FLIGHT_ID",
        F.col("DAY_OF_WEEK").cast("int").alias("DAY_OF_WEEK"),
        F.col("MONTH").cast("int").alias("MONTH"),
        hhmm_hour("SCHEDULED_DEPARTURE").alias("DEPARTURE_HOUR"),
        hhmm_hour("SCHEDULED_ARRIVAL").alias("ARRIVAL_HOUR"),
    )


def _both_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    known = F.col("DEPARTURE_DELAY").isNotNull() & F.col("ARRIVAL_DELAY").isNotNull()
    return _t(spark, base_dir).flights(known).where(known)


def auc_roc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact AUC of DEPARTURE_DELAY as a score for 'arrival late'."""
    rows = _both_delays(spark, base_dir).select("DEPARTURE_DELAY", binary_target("ARRIVAL_DELAY").alias("y"))
    return evaluate.one_value_frame(spark, "auc", evaluate.auc(rows, "DEPARTURE_DELAY", "y", num_bins=0))


def auc_roc_binned(spark: SparkSession, base_dir: str) -> DataFrame:
    """AUC from a curve down-sampled to at most 1000 points."""
    rows = _both_delays(spark, base_dir).select("DEPARTURE_DELAY", binary_target("ARRIVAL_DELAY").alias("y"))
    return evaluate.one_value_frame(spark, "auc", evaluate.auc(rows, "DEPARTURE_DELAY", "y", num_bins=1000))


def rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE of DEPARTURE_DELAY as a predictor of ARRIVAL_DELAY."""
    return evaluate.rmse(_both_delays(spark, base_dir), "ARRIVAL_DELAY", "DEPARTURE_DELAY")


# ---------------------------------------------------------------- cleaning (all enriched rows)
NINE = cl.NUMERIC_COLUMNS


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.column_profile(enriched(spark, base_dir), NINE)


def column_profile_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.column_profile(enriched(spark, base_dir), NINE, approx=True)


def fitted_cleaner(spark: SparkSession, base_dir: str) -> cl.RobustCleanerModel:
    """Medians and fences of all enriched flights, fitted and saved once per input."""
    inputs = _t(spark, base_dir).fingerprint(["flights", "airlines", "airports"])
    return workspace.saved_once(
        spark, workspace.job_folder(spark, "cleaner", inputs), cl.RobustCleanerModel.load,
        lambda: cl.RobustCleaner().fit(enriched(spark, base_dir)),
    )


def impute_median(spark: SparkSession, base_dir: str) -> DataFrame:
    stats = fitted_cleaner(spark, base_dir).stats()
    return cl.impute(enriched(spark, base_dir), {c: s[0] for c, s in stats.items()}).select("FLIGHT_ID", *NINE)


def clamp_iqr(spark: SparkSession, base_dir: str) -> DataFrame:
    stats = fitted_cleaner(spark, base_dir).stats()
    return cl.clamp(enriched(spark, base_dir), {c: (s[1], s[2]) for c, s in stats.items()}).select("FLIGHT_ID", *NINE)


def fill_unknown(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.fill_unknown(enriched(spark, base_dir)).select("FLIGHT_ID", *cl.CATEGORICAL_COLUMNS)


def cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    """All enriched flights cleaned with statistics fitted on them."""
    return fitted_cleaner(spark, base_dir).transform(enriched(spark, base_dir))


def clean_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaned(spark, base_dir).select("FLIGHT_ID", *NINE, *cl.CATEGORICAL_COLUMNS)


def describe_label(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.describe_column(cleaned(spark, base_dir), "ARRIVAL_DELAY")


def label_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaned(spark, base_dir).select("FLIGHT_ID", F.col("ARRIVAL_DELAY").alias("label"))


def delay_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    return engineer(cleaned(spark, base_dir)).select("FLIGHT_ID", "ARRIVAL_DELAY", "SCHEDULED_TIME", "DELAY_RATIO")


def haversine_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    return engineer(cleaned(spark, base_dir)).select(
        "FLIGHT_ID", "ORIGIN_LATITUDE", "ORIGIN_LONGITUDE", "DEST_LATITUDE", "DEST_LONGITUDE", "HAVERSINE_DISTANCE"
    )


def engineer_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return engineer(cleaned(spark, base_dir)).select(
        "FLIGHT_ID", "DELAY_RATIO", "HAVERSINE_DISTANCE", "DAY_OF_WEEK", "MONTH", "DEPARTURE_HOUR", "ARRIVAL_HOUR"
    )


def binary_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaned(spark, base_dir).select(
        "FLIGHT_ID",
        binary_target("DEPARTURE_DELAY").alias("DEPARTURE_DELAYED"),
        binary_target("ARRIVAL_DELAY").alias("ARRIVAL_DELAYED"),
    )


def distance_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    bucketizer = Bucketizer(splits=DISTANCE_SPLITS, inputCol="DISTANCE", outputCol="DISTANCE_BUCKET")
    return bucketizer.transform(cleaned(spark, base_dir)).select("FLIGHT_ID", "DISTANCE", "DISTANCE_BUCKET")


# ---------------------------------------------------------------- status merge
def flight_status_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the whole status feed into flights; write and return the state table.

    The table is written to a folder named by the inputs' digest, so merging
    the same inputs again rewrites identical rows.
    """
    from flightlens.operators.status import STATE_COLUMNS, merge_status

    t = _t(spark, base_dir)
    out = workspace.job_folder(spark, "status", t.fingerprint(["flights", "flight_feed"]))
    merge_status(t.flights(), t.feed()).select(*STATE_COLUMNS).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- raw CSV export
def _csv_ingested(spark: SparkSession, base_dir: str) -> str:
    """Parse the export lines once per input into the shared folder; return that folder."""
    from flightlens.sources import csv_export

    t = _t(spark, base_dir)
    out = workspace.job_folder(spark, "csv_ingest", t.fingerprint(["flight_csv_lines"]))
    if not workspace.path_exists(spark, f"{out}/parsed/_SUCCESS"):
        csv_export.ingest(t.csv_lines(), f"{out}/parsed")
    return f"{out}/parsed"


def flights_csv_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed flights rows of every valid export line (invalid lines go to the quarantine)."""
    from flightlens.sources import csv_export

    return csv_export.typed_flights(spark, _csv_ingested(spark, base_dir))


def csv_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    from flightlens.sources import csv_export

    return csv_export.quarantine(spark, _csv_ingested(spark, base_dir))


def csv_line_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    from flightlens.sources import csv_export

    return csv_export.line_counts(spark, _csv_ingested(spark, base_dir))
