"""Jobs on tables stored as files or folders, late rows, rebuilt panels, and figures at their edges."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from harvestpanel import spec
from harvestpanel.operators import anomaly, forecast, model, series
from harvestpanel.operators import features as feat
from harvestpanel.plans import jobs
from harvestpanel.sources import season_files
from harvestpanel.streaming import jobs as streams


@pytest.fixture
def tables(spark, sf_small, tmp_path):
    """A copy of the tables in which each is a folder of part files."""
    for name in ("crop_panel", "season_files", "predict_requests", "forecast_requests", "yield_checks"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def same(left, right):
    rows = [sorted(map(str, x.collect())) for x in (left, right.select(*left.columns))]
    assert rows[0] == rows[1]


@pytest.mark.parametrize("layout", ["file", "folder"])
def test_streams_equal_their_batch_jobs(spark, sf_small, tables, layout):
    where = sf_small if layout == "file" else tables
    same(jobs.anomaly_report(spark, where), jobs.stream_flag_checks(spark, where))
    same(season_files.panel_rows(spark.read.parquet(f"{where}/season_files.parquet")), jobs.stream_ingest_season_files(spark, where))


def test_requests_months_late_are_scored_once(spark, sf_small, tmp_path):
    features = jobs.feature_table(spark, sf_small)
    bundle = model.train(features, model.TrainConfig(forest_trees=2, boost_rounds=1)).bundle
    requests = spark.read.parquet(f"{sf_small}/predict_requests.parquet").limit(3).collect()
    late = requests[1].asDict() | {"submitted_at": requests[0].submitted_at.replace(year=2023)}
    schema = spark.read.parquet(f"{sf_small}/predict_requests.parquet").schema
    source, out = f"{tmp_path}/in", tempfile.mkdtemp(prefix="scores-")
    for rows in ([requests[0], requests[2]], [late, requests[0]]):
        spark.createDataFrame([tuple(r.values()) if isinstance(r, dict) else tuple(r) for r in rows], schema).write.mode("append").parquet(source)
        streams.run_to_end(streams.score_stream(streams.table_stream(spark, source, schema), bundle, f"{out}/t", f"{out}/c"))
    scored = [r.request_id for r in spark.read.parquet(f"{out}/t").collect()]
    assert sorted(scored) == sorted(r.request_id for r in requests)


def test_rebuilt_panel_is_what_other_jobs_read(spark, sf_small, tables, tmp_path_factory):
    rebuilt = season_files.panel_rows(spark.read.parquet(f"{sf_small}/season_files.parquet")).count()
    stored = spark.read.parquet(f"{sf_small}/crop_panel.parquet").count()
    assert jobs.load_or_build_features(spark, tables).count() == stored
    assert jobs.load_or_build_features(spark, tables, refresh=True).count() == rebuilt
    assert jobs.build_feature_table(spark, tables).count() == rebuilt
    # Panels that are a single file, that are missing, and that are damaged on purpose here.
    for kind in ("file", "missing", "damaged"):
        where = tmp_path_factory.mktemp(kind)
        os.symlink(f"{sf_small}/season_files.parquet", where / "season_files.parquet")
        if kind == "file":
            os.symlink(f"{sf_small}/crop_panel.parquet", where / "crop_panel.parquet")
        if kind == "damaged":
            (where / "crop_panel.parquet").write_bytes(b"no parquet file, but long enough to look like one")
        assert jobs.load_or_build_features(spark, str(where), refresh=kind == "file").count() == rebuilt
        assert jobs.dataset_overview(spark, str(where)).first()[0] == rebuilt


def test_training_queries_follow_the_panel(spark, tables):
    before = jobs.train_yield_forest(spark, tables)
    held = before.count()
    assert before.columns == [spec.KEY, spec.SEASON, spec.YEAR, "actual", "predicted"]
    more = spark.read.parquet(f"{tables}/crop_panel.parquet").withColumn(spec.KEY, F.concat(spec.KEY, F.lit(" B")))
    more.write.mode("append").parquet(f"{tables}/crop_panel.parquet")
    spark.catalog.refreshByPath(f"{tables}/crop_panel.parquet")
    after = jobs.train_yield_forest(spark, tables)
    assert after.count() > held and after.filter(F.col(spec.KEY).endswith(" B")).count() > 0


def test_constant_fractional_series_has_no_autocorrelation(spark, sf_small):
    panel = spark.read.parquet(f"{sf_small}/crop_panel.parquet").limit(1)
    years = panel.drop("Year").crossJoin(spark.range(2000, 2020).select(F.col("id").cast("int").alias("Year")))
    rows = years.withColumns({"Average_Yield": F.lit(3456.7), "District": F.lit("EAST"), "Season": F.lit("Maha")})
    found = series.autocorrelation(feat.build_feature_table(rows.select(*panel.columns))).first()
    assert (found.autocorr_1, found.autocorr_2) == (None, None)


def test_metrics_keep_a_target_without_pairs(spark):
    scored = spark.createDataFrame([(1.0, 2.0, None, 3.0)], "actual_yield double, predicted_yield double, actual_production double, predicted_production double")
    found = {r.target: (r.n, r.mae) for r in anomaly.regression_metrics(scored).collect()}
    assert found == {"yield": (1, 1.0), "production": (0, None)}


def test_small_falls_print_without_a_sign_of_their_own(spark):
    found = spark.createDataFrame([(-0.04,), (0.04,), (-1.26,)], "x double").select(forecast._signed(F.col("x"))).collect()
    assert [r[0] for r in found] == ["+0.0", "+0.0", "-1.3"]


def test_history_covers_both_seasons(spark, sf_small):
    features = jobs.feature_table(spark, sf_small)
    district = features.filter("District <> 'TOTAL'").first().District
    requests = spark.createDataFrame([(district.lower(), "Yala"), (district, "Yala"), ("NOWHERE", "Maha")], "District string, Season string")
    same(features.filter(F.col("District") == district).select("District", "Season", "Year", "Average_Yield", "Total_Production"), forecast.district_history(requests, features))
