"""Statistics of series that stay current while season files land, are revised and come late."""

from __future__ import annotations

import datetime
import statistics
import tempfile

import pytest

from harvestpanel.operators import stats
from harvestpanel.sources import releases, season_files, snapshots
from harvestpanel.sources.tables import read_table
from harvestpanel.streaming import jobs as streams

# Made-up files as (name, day it landed, lines of district, yield and production).
FILES = [
    ("2018 Yala.csv", 1, ["GALLE,3000,90", "MATARA,3456.7,12.1", "KANDY,5,6"]),
    ("2019 Yala.csv", 2, ["GALLE,9999,1", "MATARA*,3456.7,12.1"]),
    ("2019 Yala revised.csv", 5, ["GALLE,3300,", "* a footnote,1,1"]),
    ("2021 Yala.csv", 3, ["GALLE,3900,60", "MATARA,3456.7,12.1", "TOTAL,1,1"]),
    ("2021 Maha.csv", 4, ["GALLE,,7"]),
]


def landing_rows(spark, files):
    rows = []
    for name, day, lines in files:
        text = "\n".join(["District,Average_Yield,Total_Production", *lines]).encode()
        rows.append((name, datetime.datetime(2024, 1, day), len(text), bytearray(text)))
    return spark.createDataFrame(rows, season_files.LANDING_SCHEMA)


def follow(spark, source, out):
    landing = streams.season_file_stream(spark, source, files_per_batch=1)
    streams.run_to_end(streams.series_stats_stream(landing, f"{out}/stats", f"{out}/checkpoint"))
    return {(r.District, r.Season): r for r in snapshots.read_published(spark, f"{out}/stats").collect()}


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4], [2, 4, 3, 1, 0]])
def test_revised_and_late_files_replace_figures_across_restarts(spark, order):
    source, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    for i in order[:2]:
        landing_rows(spark, FILES[i : i + 1]).coalesce(1).write.mode("append").parquet(source)
    follow(spark, source, out)
    for i in order[2:]:
        landing_rows(spark, FILES[i : i + 1]).coalesce(1).write.mode("append").parquet(source)
    found = follow(spark, source, out)
    assert follow(spark, source, out) == found
    assert set(found) == {("GALLE", "Yala"), ("GALLE", "Maha"), ("MATARA", "Yala"), ("KANDY", "Yala")}

    galle = found["GALLE", "Yala"]
    assert (galle.n, galle.first_year, galle.last_year, galle.yield_min, galle.yield_max) == (3, 2018, 2021, 3000, 3900)
    assert galle.yield_mean == 3400 and galle.yield_std == pytest.approx(statistics.stdev([3000, 3300, 3900]))
    # The revision leaves production out, which counts as 0.
    assert galle.production_mean == 50 and galle.production_std == pytest.approx(statistics.stdev([90, 0, 60]))
    assert galle.slope == pytest.approx(300)

    matara = found["MATARA", "Yala"]
    assert (matara.n, matara.yield_mean, matara.yield_std, matara.production_std, matara.slope) == (3, 3456.7, 0, 0, 0)
    single = found["GALLE", "Maha"]
    assert (single.n, single.yield_mean, single.yield_std, single.production_mean, single.production_std, single.slope) == (1, 0, None, 7, None, 0)


def test_stream_equals_statistics_of_the_current_panel(spark, sf_small):
    landing = read_table(spark, sf_small, "season_files")
    source, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    landing.repartition(3, "file_name").write.mode("append").parquet(source)
    expected = stats.current_series_stats(releases.current_panel(landing)).collect()
    assert follow(spark, source, out) == {(r.District, r.Season): r for r in expected}
    assert len(expected) > 10


def test_no_files_give_no_series(spark):
    assert stats.current_series_stats(releases.current_panel(landing_rows(spark, []))).count() == 0
