"""Every anomaly branch, with threshold 0.25 (exact in binary)."""

from __future__ import annotations

import pytest

from harvestpanel.operators import anomaly

CASES = [
    # actual yield, predicted yield, actual production, flagged-or-range, type
    (4100.0, 4000.0, 10000.0, False, "Normal"),
    (3000.0, 4000.0, 10000.0, False, "Normal"),
    (2500.0, 4000.0, 20000.0, True, "Low Yield"),
    (5500.0, 4000.0, 10000.0, True, "High Yield"),
    (4000.0, 4000.0, 5000.0, True, "Low Production"),
    (4000.0, 4000.0, 15000.0, True, "High Production"),
    (6100.0, 6000.0, 10000.0, True, "Normal"),
    (4000.0, 0.0, 10000.0, False, "Normal"),
    (4000.0, 0.0, 5000.0, True, "High Yield"),
]


@pytest.fixture(scope="module")
def verdicts(spark):
    checks = spark.createDataFrame(
        [(i, "north", ay, py, ap, 10000.0) for i, (ay, py, ap, _, _) in enumerate(CASES)]
        + [(100, "nowhere", 6100.0, 6000.0, 10000.0, 10000.0)],
        "check_id long, District string, actual_yield double, predicted_yield double, "
        "actual_production double, predicted_production double",
    )
    stats = spark.createDataFrame([("NORTH", 2000.0, 6000.0)], "District string, yield_min double, yield_max double")
    return {r.check_id: r for r in anomaly.anomaly_report(checks, stats, threshold=0.25).collect()}


@pytest.mark.parametrize("index", range(len(CASES)))
def test_branch(verdicts, index):
    _, _, _, is_anomaly, kind = CASES[index]
    assert verdicts[index].is_anomaly == is_anomaly
    assert verdicts[index].anomaly_type == kind
    assert verdicts[index].message


def test_range_breach_only_for_known_district(verdicts):
    assert verdicts[6].outside_range is True
    assert verdicts[100].outside_range is False
    assert verdicts[100].is_anomaly is False


def test_zero_prediction_gives_zero_deviation(verdicts):
    assert verdicts[7].yield_deviation == 0.0


def test_null_actuals(spark):
    checks = spark.createDataFrame(
        [(1, "X", None, 4000.0, None, 10000.0)],
        "check_id long, District string, actual_yield double, predicted_yield double, "
        "actual_production double, predicted_production double",
    )
    dev = anomaly.relative_deviation(checks).first()
    assert dev.yield_deviation is None and dev.production_deviation is None
    verdict = anomaly.anomaly_classify(checks).first()
    assert verdict.flagged is False and verdict.anomaly_type == "Normal"


def test_rates_count_range_only_anomalies_as_normal(spark):
    checks = spark.createDataFrame(
        [(1, "NORTH", 6100.0, 6000.0, 10000.0, 10000.0), (2, "NORTH", 3000.0, 4000.0, 10000.0, 10000.0)],
        "check_id long, District string, actual_yield double, predicted_yield double, "
        "actual_production double, predicted_production double",
    )
    stats = spark.createDataFrame([("NORTH", 2000.0, 6000.0)], "District string, yield_min double, yield_max double")
    rates = {(round(r.threshold, 2), r.anomaly_type): (r.anomalies, r.share) for r in anomaly.anomaly_rate_by_threshold(checks, stats).collect()}
    assert rates[(0.5, "Normal")] == (1, 0.5)
    assert rates[(0.1, "Low Yield")] == (1, 0.5)
    assert (0.3, "Low Yield") not in rates
