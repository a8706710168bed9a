"""Approximate statistics stay within their stated rank or value bounds; sampling laws hold."""

from __future__ import annotations

import bisect
import math

from pyspark.sql import functions as F

from flightlens.operators.clean import NUMERIC_COLUMNS
from flightlens.plans import batch


def _rank_ok(sorted_values, value, p, tolerance):
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value)
    if lo == hi:
        return False
    target = p * len(sorted_values)
    return lo - tolerance <= target <= hi + tolerance


def test_summary_quartiles_within_rank_bound(spark, sf001):
    stats = {r["statistic"]: r["value"] for r in batch.summary_diffs(spark, sf001).collect()}
    diffs = sorted(
        r[0] for r in batch.delay_diff(spark, sf001).where("DEPARTURE_VS_ARRIVAL_DIFF is not null")
        .select("DEPARTURE_VS_ARRIVAL_DIFF").collect()
    )
    n = len(diffs)
    assert stats["count"] == n and stats["min"] == diffs[0] and stats["max"] == diffs[-1]
    assert math.isclose(stats["mean"], sum(diffs) / n, rel_tol=1e-12, abs_tol=1e-12)
    for key, p in (("25%", 0.25), ("50%", 0.5), ("75%", 0.75)):
        assert _rank_ok(diffs, stats[key], p, n / 10_000 + 1)


def test_approximate_profile_within_rank_bound(spark, sf001):
    approx = {r["column"]: r for r in batch.column_profile_approx(spark, sf001).collect()}
    exact = {r["column"]: r for r in batch.column_profile(spark, sf001).collect()}
    enriched = batch.enriched(spark, sf001)
    for c in NUMERIC_COLUMNS:
        values = sorted(r[0] for r in enriched.where(F.col(c).isNotNull()).select(c).collect())
        assert math.isclose(approx[c]["mean"], exact[c]["mean"], rel_tol=1e-12, abs_tol=1e-9)
        for key, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert _rank_ok(values, approx[c][key], p, len(values) / 1_000 + 1)


def test_binned_auc_close_to_exact(spark, sf001):
    exact = batch.auc_roc(spark, sf001).first()["auc"]
    binned = batch.auc_roc_binned(spark, sf001).first()["auc"]
    assert abs(exact - binned) <= 0.01


def test_sample_and_split_laws(spark, sf001):
    flights = batch.scan_flights(spark, sf001)
    n = flights.count()
    sample = batch.sample_flights(spark, sf001)
    s = sample.count()
    assert abs(s - 0.25 * n) <= 5 * math.sqrt(0.1875 * n)
    assert sample.exceptAll(flights).count() == 0
    split = batch.train_test_split(spark, sf001)
    assert split.count() == n
    train = split.where("SPLIT = 'train'").count()
    assert abs(train - 0.8 * n) <= 5 * math.sqrt(0.16 * n)
    assert sorted(split.collect()) == sorted(batch.train_test_split(spark, sf001).collect())
