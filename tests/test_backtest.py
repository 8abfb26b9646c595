"""Replayed forecasts and calibrated bands, on a small panel made up here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from harvestpanel import spec
from harvestpanel.operators import anomaly, series
from harvestpanel.operators.features import build_feature_table
from harvestpanel.operators.model import TrainConfig
from harvestpanel.sources import panel_store, snapshots

SMALL = TrainConfig(forest_trees=3, forest_depth=3, boost_rounds=2, boost_depth=2)
SCHEMA = ", ".join(f"{c} {panel_store.PANEL_TYPES[c]}" for c in spec.PANEL_COLUMNS)


def panel_of(spark, yields: dict[tuple[str, int], float | None]):
    areas = [500.0, 300.0, 200.0, 1000.0, 450.0, 270.0, 180.0, 900.0, 1.0, 1.0, 1.0]
    rows = [(name, *areas, y, 900.0, None if y is None else y * 0.9, "Yala", year, f"Yala_{year}") for (name, year), y in yields.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def yields():
    return {(name, year): 3000.0 + 40 * (year - 2004) + 300 * k + 50 * (year * 7 % 5) for k, name in enumerate(["A", "B", "C", "D"]) for year in range(2004, 2024)}


def test_constant_fractional_yields_have_no_spread_and_no_fit(spark):
    features = build_feature_table(panel_of(spark, {("A", year): 3456.7 for year in range(2004, 2017)}))
    assert series.quadratic_trend(features).first().r2 is None
    assert series.series_variability(features).select("yield_std", "production_std").first() == (0.0, 0.0)
    assert series.linear_trend(features).select("slope", "r2").first() == (0.0, 0.0)


def test_metrics_of_an_empty_table_name_both_targets(spark):
    empty = spark.createDataFrame([], "actual_yield double, predicted_yield double, actual_production double, predicted_production double")
    assert sorted(map(tuple, anomaly.regression_metrics(empty).collect())) == [("production", 0, None, None, None), ("yield", 0, None, None, None)]


def test_an_updated_panel_wins_over_an_older_rebuilt_one(spark, yields, tmp_path):
    path, rebuilt = f"{tmp_path}/crop_panel.parquet", f"{tmp_path}/rebuilt"
    snapshots.publish_table(panel_of(spark, {("REBUILT", 2020): 1.0}), rebuilt, panel_store.stored_state(spark, path))
    assert panel_store.read_panel(spark, path, rebuilt).first().District == "REBUILT"
    panel_of(spark, {("UPDATED", 2020): 1.0}).write.parquet(path)
    assert panel_store.read_panel(spark, path, rebuilt).first().District == "UPDATED"
