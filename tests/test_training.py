"""Training runs: repeatable, safe to interrupt, from comma-separated files, and on past months only."""

from __future__ import annotations

import glob
import os
import subprocess
import sys
import time

import pytest
from pyspark.sql import functions as F

from flightlens.operators import models as mdl
from flightlens.operators.clean import RobustCleaner, RobustCleanerModel
from flightlens.plans import batch, training
from flightlens.sources.tables import CSV_OPTIONS, FlightTables

TABLES = ("flights", "airlines", "airports")


@pytest.fixture
def small_forests(monkeypatch):
    monkeypatch.setattr(mdl, "RF_TREES", 4)
    monkeypatch.setattr(mdl, "RF_DEPTH", 3)


@pytest.fixture(scope="module")
def all_flights(spark, sf001):
    """One run over all flights that the quality tests share."""
    return training.ensure(spark, sf001, training.ALL_FLIGHTS)


PREDICT = """
import sys
from pyspark.sql import SparkSession
from flightlens.operators import models
from flightlens.plans import training
models.RF_TREES, models.RF_DEPTH = 5, 6
spark = (SparkSession.builder.master(f"local[{sys.argv[1]}]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", sys.argv[1]).config("spark.checkpoint.dir", sys.argv[2]).getOrCreate())
rows = training.train(spark, sys.argv[3]).predictions().select("FLIGHT_ID", "PREDICTED_DEPARTURE_DELAY", "PREDICTED_ARRIVAL_DELAY")
print("|".join(map(str, sorted(map(tuple, rows.collect())))))
"""


def test_forests_predict_the_same_on_any_number_of_cores(sf0001, tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    found = [
        subprocess.run(
            [sys.executable, "-c", PREDICT, cores, str(tmp_path / cores), sf0001],
            env={**os.environ, "PYTHONPATH": root}, stdout=subprocess.PIPE, check=True, text=True,
        ).stdout.splitlines()[-1]
        for cores in ("2", "4")
    ]
    assert found[0] == found[1] and found[0].count("|") > 50


def test_an_interrupted_retraining_leaves_the_old_models_in_use(spark, sf0001, monkeypatch, small_forests):
    cfg = training.TrainingConfig("interrupted", sample_fraction=0.5)
    before = training.train(spark, sf0001, cfg)

    def stop(*_, **__):
        raise InterruptedError

    monkeypatch.setattr(training.evaluate, "metrics_frame", stop)
    with pytest.raises(InterruptedError):
        training.train(spark, sf0001, cfg)
    after = training.load(spark, sf0001, cfg)
    assert after.folder == before.folder and after.predictions().count() == before.predictions().count()


def _as_csv(spark, base_dir, folder):
    """The three tables as files with a header; the columns of half the flights stand in another order."""
    tables = FlightTables(spark, base_dir)
    for name in ("airlines", "airports"):
        rows = tables.read(name)
        rows.select(*reversed(rows.columns)).write.options(**CSV_OPTIONS).csv(f"{folder}/{name}.csv")
    flights = tables.flights().drop("FLIGHT_ID")
    half = F.col("DAY") % 2 == 0
    flights.where(half).write.options(**CSV_OPTIONS).csv(f"{folder}/flights.csv")
    flights.where(~half).select(*sorted(flights.columns)).write.mode("append").options(**CSV_OPTIONS).csv(f"{folder}/flights.csv")
    return FlightTables(spark, str(folder), "csv")


def test_csv_flights_without_a_needed_column_are_refused(spark, sf0001, tmp_path):
    flights = FlightTables(spark, sf0001).flights()
    flights.drop("DISTANCE").write.options(**CSV_OPTIONS).csv(f"{tmp_path}/flights.csv")
    with pytest.raises(ValueError, match="DISTANCE"):
        FlightTables(spark, str(tmp_path), "csv").flights()


def test_the_cleaner_is_fitted_once(spark, sf0001, monkeypatch):
    batch.clean_flights(spark, sf0001)
    monkeypatch.setattr(RobustCleaner, "_fit", lambda *_: pytest.fail("fitted again"))
    assert batch.impute_median(spark, sf0001).count() == batch.label_projection(spark, sf0001).count()
