"""Features, summaries and request inputs against figures worked out by hand, on rows made up here."""

from __future__ import annotations

import pytest

from harvestpanel import spec
from harvestpanel.operators import features as feat
from harvestpanel.operators import series, stats


@pytest.fixture(scope="module")
def features(spark):
    def row(district, season, year, sown, harvested, crop, production):
        values = dict.fromkeys(spec.MEASURES) | dict(zip(spec.AREAS, (*sown, *harvested))) | {spec.AVG_YIELD: crop, spec.PRODUCTION: production}
        return (district, *values.values(), season, year, f"{season}_{year}")

    rows = [
        row("EAST", "Yala", 2005, (50.0, 30.0, 20.0, 100.0), (40.0, 25.0, 15.0, 80.0), 3000.0, 10.0),
        row("EAST", "Maha", 2005, (51.0, 30.0, 19.0, 100.0), (50.0, 30.0, 10.0, 90.0), 4000.0, 20.0),
        row("WEST", "Yala", 2006, (None, 5.0, 5.0, None), (None, 5.0, 5.0, 10.0), None, float("nan")),
    ]
    schema = ", ".join(["District string", *(f"{m} double" for m in spec.MEASURES), "Season string", "Year int", "Season_Year string"])
    return feat.build_feature_table(spark.createDataFrame(rows, schema)).cache()


def test_feature_table(features):
    rows = {(r.District, r.Season): r for r in features.collect()}
    east, west = rows["EAST", "Yala"], rows["WEST", "Yala"]
    derived = [spec.EFFICIENCY, spec.MAJOR_RATIO, spec.RAINFED_RATIO, spec.IS_YALA, spec.IS_MAHA, spec.YEAR_OFFSET]
    assert [east[c] for c in derived] == [0.8, 0.5, 0.2, 1, 0, 1]
    assert [west[c] for c in derived] == [0.0, 0.0, 0.0, 1, 0, 2]
    assert (west[spec.SOWN[0]], west[spec.AVG_YIELD], west[spec.PRODUCTION]) == (0.0, 0.0, 0.0)


def test_codes_and_scale(features):
    codes = feat.encode_keys(features)
    assert sorted(map(tuple, codes.collect())) == [("EAST", 0), ("WEST", 1)]
    scale = {r.feature: (r.position, r.mean, r.scale) for r in feat.standard_scale(feat.model_feature_matrix(features, codes)).collect()}
    assert scale[spec.KEY_CODE] == (12, pytest.approx(1 / 3), pytest.approx((2 / 9) ** 0.5))


def test_summaries(features):
    assert tuple(stats.dataset_overview(features).first()) == (3, 2, 2, 2005, 2006)
    assert [r[0] for r in stats.distinct_keys(features).collect()] == ["EAST", "WEST"]
    assert [(r.District, r.Season) for r in stats.recent_rows(features, 2).collect()] == [("EAST", "Maha"), ("WEST", "Yala")]
    east = stats.key_stats(features).filter("District = 'EAST'").first()
    assert (east.yield_mean, east.yield_min, east.production_max) == (3500.0, 3000.0, 20.0)
    assert east.yield_std == pytest.approx(500 * 2**0.5)
    season = stats.season_stats(features).filter("District = 'EAST' and Season = 'Maha'").first()
    assert tuple(season)[2:] == (4000.0, None, 20.0, None)
    defaults = stats.key_defaults(features).filter("District = 'EAST'").first()
    assert tuple(defaults) == ("EAST", 50, 30, 19, pytest.approx(0.85))


def test_variability_needs_no_order(features):
    spread = series.series_variability(features.union(features)).filter("District = 'EAST' and Season = 'Yala'").first()
    assert tuple(spread)[2:] == (0.0, 0.0, 0.0)
