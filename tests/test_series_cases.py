"""Series profiles on small hand-made series, including degenerate ones."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from harvestpanel import spec
from harvestpanel.operators import features, series

CYCLE = [3100.0, 2800.0, 3100.0]


def _series():
    rows = []

    def add(name, years, values):
        for year, value in zip(years, values):
            rows.append((name, "Yala", year, value))

    add("LINE", range(2004, 2014), [3000.0 + 50 * k for k in range(10)])
    add("ARCH", range(2004, 2013), [4000.0 - 20 * (k - 4) ** 2 for k in range(9)])
    add("CYCLE", range(2004, 2013), CYCLE * 3)
    add("GAP", [y for y in range(2004, 2014) if y != 2007], CYCLE * 3)
    add("FLAT", range(2004, 2014), [0.0] * 10)
    add("ONE", [2004], [3000.0])
    add("TWO", [2004, 2005], [3000.0, 3200.0])
    return rows


@pytest.fixture(scope="module")
def feats(spark):
    measures = ", ".join(f"{m} double" for m in spec.MEASURES)
    schema = f"District string, {measures}, Season string, Year int, Season_Year string"
    rows = []
    for district, season, year, value in _series():
        values = {m: None for m in spec.MEASURES}
        values[spec.AVG_YIELD] = value
        values[spec.PRODUCTION] = value * 10
        rows.append((district, *[values[m] for m in spec.MEASURES], season, year, f"{season}_{year}"))
    return features.build_feature_table(spark.createDataFrame(rows, schema))


@pytest.fixture(scope="module")
def profile(feats):
    return {r[spec.KEY]: r for r in series.series_profile_with_fits(feats).collect()}


def test_line(profile, feats):
    line = profile["LINE"]
    assert line["slope"] == pytest.approx(50.0)
    assert line["trend_type"] == "linear"
    assert line["yield_std"] == pytest.approx(143.614, abs=1e-3)
    assert line["step_std"] == pytest.approx(0.0, abs=1e-9)
    assert line["autocorr_1"] == pytest.approx(1.0)
    assert line["autocorr_2"] == pytest.approx(1.0)
    cycles = series.cycle_profile(feats).filter("District = 'LINE'").collect()
    assert {r["cycle_length"] for r in cycles} == {3, 4}
    assert all(abs(r["effect"]) < 1e-9 for r in cycles)


def test_arch_prefers_the_curve(profile, feats):
    arch = profile["ARCH"]
    assert arch["slope"] == pytest.approx(0.0, abs=1e-9)
    assert arch["trend_type"] == "polynomial"
    quad = series.quadratic_trend(feats).filter("District = 'ARCH'").first()
    assert quad["r2"] == pytest.approx(1.0)
    # The trend term one step after base year 2012: Q(2013) - line(2012).
    t = 2013 - 2004
    curve = arch["c0"] + arch["c1"] * t + arch["c2"] * t * t
    assert curve - (arch["intercept"] + arch["slope"] * 2012) == pytest.approx(-366.667, abs=1e-3)


def test_cycle_of_three(feats, profile):
    assert profile["CYCLE"]["slope"] == pytest.approx(0.0, abs=1e-9)
    assert profile["CYCLE"]["trend_type"] == "linear"
    rows = series.cycle_profile(feats).filter("District = 'CYCLE'").orderBy("phase").collect()
    assert [r["cycle_length"] for r in rows] == [3, 3, 3]
    assert [round(r["effect"], 6) for r in rows] == [100.0, -200.0, 100.0]


def test_gap_positions_count_rows_not_years(feats):
    detrended = series.detrend(feats).filter("District = 'GAP' AND Year = 2008").first()
    assert detrended["position"] == 3
    assert detrended["position"] % 3 == 0
    assert (2008 - 2004) % 3 == 1


def test_flat_series(profile):
    flat = profile["FLAT"]
    assert flat["slope"] == 0.0
    assert flat["trend_type"] == "linear"
    assert flat["autocorr_1"] is None and flat["autocorr_2"] is None


def test_one_point(profile, feats):
    one = profile["ONE"]
    assert one["slope"] == 0.0 and one["intercept"] == 3000.0
    assert one["autocorr_1"] == 0.0 and one["autocorr_2"] == 0.0
    assert one["step_std"] is None
    variability = series.series_variability(feats).filter("District = 'ONE'").first()
    assert (variability["yield_std"], variability["production_std"], variability["residual_std"]) == (0.0, 0.0, 0.0)


def test_two_points(profile):
    two = profile["TWO"]
    assert two["slope"] == 0.0 and two["intercept"] == 3100.0
    assert two["autocorr_1"] is None
    assert two["autocorr_2"] == 0.0
    assert two["step_std"] == 0.0


def test_linear_r2_is_zero_for_constant_yield_and_null_without_a_line(feats):
    trends = {r[spec.KEY]: r for r in series.linear_trend(feats).collect()}
    assert trends["FLAT"]["r2"] == 0.0
    assert trends["TWO"]["r2"] is None


def test_season_effect_sums_to_zero(spark):
    rows = [Row(District="A", Season="Yala", Average_Yield=100.0), Row(District="A", Season="Maha", Average_Yield=300.0),
            Row(District="B", Season="Yala", Average_Yield=50.0), Row(District="A", Season="Maha", Average_Yield=500.0)]
    effects = {(r.District, r.Season): r.effect for r in series.season_effect(spark.createDataFrame(rows)).collect()}
    assert effects[("A", "Maha")] == pytest.approx(150.0)
    assert effects[("A", "Yala")] == pytest.approx(-150.0)
    assert effects[("B", "Yala")] == 0.0
