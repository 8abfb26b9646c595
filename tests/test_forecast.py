"""Forecast invariants over the stored forecast requests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from harvestpanel import spec
from harvestpanel.operators import features as feat
from harvestpanel.operators import forecast, model, stats
from harvestpanel.sources.tables import read_table

SMALL = model.TrainConfig(forest_trees=6, boost_rounds=3)


@pytest.fixture(scope="module")
def inputs(spark, sf_small):
    features = feat.build_feature_table(read_table(spark, sf_small, "crop_panel")).cache()
    requests = read_table(spark, sf_small, "forecast_requests").cache()
    bundle = model.train(features, SMALL).bundle
    return features, requests, bundle


@pytest.fixture(scope="module")
def full(inputs):
    features, requests, bundle = inputs
    return forecast.batch_forecast(requests, features, bundle).cache()


def test_one_row_per_request_and_step(inputs, full):
    _, requests, _ = inputs
    expected = requests.select(F.sum(F.greatest(F.col("horizon"), F.lit(0)))).first()[0]
    assert full.count() == expected
    assert full.select("request_id", "step").distinct().count() == expected


def test_components_sum_and_floor(full):
    flat = full.select(
        "predicted_yield",
        "components.*",
        "confidence_interval.*",
    )
    parts = F.col("trend") + F.col("cyclical") + F.col("seasonal") + F.col("autocorr") + F.col("weather") + F.col("longterm")
    assert flat.filter(F.abs(parts - F.col("total_adjustment")) > 1e-6).count() == 0
    assert flat.filter(F.col("predicted_yield") < 100).count() == 0
    inside = (F.col("lower_yield") <= F.col("predicted_yield")) & (F.col("predicted_yield") <= F.col("upper_yield"))
    assert flat.filter(~inside).count() == 0


def test_same_result_under_other_partitioning(inputs, full):
    """Equal up to the reassociation of floating-point sums in the series aggregates."""
    features, requests, bundle = inputs
    other = forecast.batch_forecast(requests.repartition(5), features.repartition(3), bundle).select(
        "request_id", "step", F.col("predicted_yield").alias("y2"), F.col("predicted_production").alias("p2")
    )
    joined = full.join(other, ["request_id", "step"])
    assert joined.count() == full.count()

    def far(a, b):
        return F.abs(F.col(a) - F.col(b)) > F.lit(1e-9) * F.greatest(F.lit(1.0), F.abs(F.col(a)))

    assert joined.filter(far("predicted_yield", "y2") | far("predicted_production", "p2")).count() == 0


def test_expected_path_laws(inputs):
    features, requests, bundle = inputs
    path = forecast.forecast_expected_path(requests, features, bundle)
    base = forecast.forecast_baseline(requests, features, bundle)
    joined = path.join(base.select("request_id", F.col("predicted_yield").alias("b0")), "request_id")
    first = joined.filter("step = 1")
    assert first.filter(F.abs(F.col("yield_change") - (F.col("predicted_yield") - F.col("b0"))) > 1e-6).count() == 0
    adjustments = forecast.forecast_adjustments(requests, features)
    both = path.join(adjustments, ["request_id", "step"])
    expect = F.greatest(F.lit(100.0), F.col("base_prediction") + F.col("total_adjustment"))
    assert both.filter(F.abs(F.col("predicted_yield") - expect) > 1e-6).count() == 0
    assert base.filter(F.col("lower_yield") > F.col("predicted_yield")).count() == 0


def test_noise_free_forecast_is_the_expected_path(inputs):
    features, requests, bundle = inputs
    quiet = forecast.batch_forecast(requests, features, bundle, noise_scale=0.0).select(
        "request_id", "step", F.col("predicted_yield").alias("y")
    )
    path = forecast.forecast_expected_path(requests, features, bundle).select(
        "request_id", "step", F.col("predicted_yield").alias("y")
    )
    assert quiet.exceptAll(path).count() == 0


def test_summary_table_and_components(inputs, full):
    _, requests, bundle = inputs
    summary = forecast.forecast_summary(full)
    assert summary.count() == full.select("request_id").distinct().count()
    comps = forecast.forecast_components(full)
    assert comps.count() == 8 * full.filter("step = 1").count()


def test_forecast_completes_areas_from_history(spark, inputs):
    features, requests, bundle = inputs
    defaults = stats.key_defaults(features)
    known = defaults.orderBy("District").first()
    # Made-up requests: nothing but a district, season, year and horizon; the same areas written out; an unknown district.
    own = (float(known.major_sown), float(known.minor_sown), float(known.rainfed_sown))
    areas = [(None,) * 8, (*own, 1.0, 2.0, 3.0, 4.0, 5.0), (None,) * 8]
    names = [known.District, known.District.lower(), "NOWHERE"]
    rows = [(i, names[i], "Yala", 2023, 2, *areas[i]) for i in range(3)]
    schema = "request_id long, District string, Season string, Year int, horizon int, " + ", ".join(f"{a} double" for a in spec.AREAS)
    found = forecast.forecast_from_history(spark.createDataFrame(rows, schema), features, bundle, defaults)
    got = {(r.request_id, r.step): tuple(r)[2:] for r in found.collect()}
    assert sorted(got) == [(i, step) for i in range(3) for step in (1, 2)]
    assert got[0, 1] == got[1, 1] and got[0, 2] == got[1, 2]
    assert got[0, 1][:2] == (2024, int(sum(own))) and got[2, 1][:3] == (2024, 35000, 18000 + 9000 + 3600)
