"""Feature encoding, training runs and scoring on the smallest tables."""

from __future__ import annotations

import math
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from flightlens.operators import encoding
from flightlens.operators.features import FEATURES, POST_FLIGHT_COLUMNS, SCALED_FEATURES, TREE_FEATURES, TreeFeatures, stage_of
from flightlens.plans import batch, training

VOCAB_SQL = """
with c as ({cleaned}),
p as (select '{col}' as "column", {col} as label, count(*) as n from c group by 2)
select "column", label, n as "rows", (row_number() over (order by n desc, label) - 1)::integer as label_index from p"""


def test_split_ignores_partitioning(spark, sf0001):
    flights = batch.scan_flights(spark, sf0001)
    a = training.with_hash_split(flights).select("FLIGHT_ID", "SPLIT")
    b = training.with_hash_split(flights.repartition(7)).select("FLIGHT_ID", "SPLIT")
    assert sorted(a.collect()) == sorted(b.collect())
    per_id = a.groupBy("FLIGHT_ID").agg(F.countDistinct("SPLIT").alias("k"))
    assert per_id.where("k > 1").count() == 0


def test_leak_free_features_have_no_post_flight_slot(spark, sf0001):
    run = training.ensure(spark, sf0001, training.LEAK_FREE)
    names = encoding.layout(run.pipeline).slot_names()
    assert not any(n in POST_FLIGHT_COLUMNS for n in names)
    assert [m for m, _ in run.manifest["metrics"]] == [
        "departure_classification_auc", "arrival_classification_auc",
        "departure_regression_rmse", "arrival_regression_rmse",
    ]


def test_fanout_size_law(spark, sf0001):
    row = batch.prediction_fanout_size(spark, sf0001).first()
    counts = [r["n"] for r in batch.scan_flights(spark, sf0001).where("FLIGHT_NUMBER is not null")
              .groupBy("FLIGHT_NUMBER").agg(F.count("*").alias("n")).collect()]
    assert row["joined_rows"] == sum(n * n for n in counts)
    assert row["rows"] == sum(counts)


def test_forests_read_every_slot_in_a_short_vector(spark):
    """A block of 40 labels, one of 2, and two numbers: the 35th label and an unknown one, then the first labels."""
    sparse = Vectors.sparse(44, {34: 2.5, 43: -1.5})
    dense = Vectors.dense([3.0] + [0.0] * 39 + [4.0, 0.0, 7.0, 0.0])
    centred = Vectors.dense([-0.1] * 33 + [6.0] + [-0.1] * 6 + [-0.5, 0.5, -7.0, 0.0])
    rows = spark.createDataFrame([(i, v) for i, v in enumerate([sparse, dense, centred])], ["id", SCALED_FEATURES])
    short = TreeFeatures([40, 2], 2, True)
    got = [r[TREE_FEATURES].toArray().tolist() for r in short.transform(rows).orderBy("id").collect()]
    assert got == [[2, 1, 2, 0, -1.5], [0, 0, 0, 7, 0], [1, 1, 1, -7, 0]]
    assert short.columns() == [0, 0, 1, 2, 3]


def test_forests_read_the_same_from_encoded_rows_and_from_stored_vectors(spark, sf0001):
    run = training.ensure(spark, sf0001, training.SAMPLED)
    encoded = run.pipeline.transform(run.test_rows())
    stored = stage_of(run.pipeline, TreeFeatures).transform(encoded.select("FLIGHT_ID", SCALED_FEATURES))
    for_all = [sorted((r["FLIGHT_ID"], r[TREE_FEATURES].toArray().tolist()) for r in df.collect()) for df in (encoded, stored)]
    assert for_all[0] and for_all[0] == for_all[1]


def test_flights_alike_are_trained_on_one_after_another(spark, sf0001):
    flights = batch._t(spark, sf0001).flights().select("FLIGHT_ID", "ARRIVAL_DELAY", "ORIGIN_AIRPORT")
    rows = training.arranged(flights, 1000, ["ARRIVAL_DELAY"]).withColumn("PART", F.spark_partition_id()).collect()
    assert len({r["PART"] for r in rows}) == training.LEAST_PARTITIONS
    for a, b in zip(rows, rows[1:]):
        assert a["PART"] != b["PART"] or a["ARRIVAL_DELAY"] is None or a["ARRIVAL_DELAY"] <= b["ARRIVAL_DELAY"]


def test_forest_features_do_not_grow_with_the_labels(spark, sf0001):
    run = training.ensure(spark, sf0001, training.SAMPLED)
    assert encoding.layout(run.pipeline).width > 500
    assert run.models.rf_departure.numFeatures < 50
