"""Ready-to-run jobs over a folder of stored tables.

Each job takes a session and the folder holding the tables
(``crop_panel.parquet``, ``season_files.parquet``, ``predict_requests.parquet``,
``forecast_requests.parquet``, ``yield_checks.parquet``) and returns a lazy
DataFrame.  Jobs that must write (panels, model bundles, streaming progress)
write under the session's shared folder, in a sub-folder tagged by the input
folder so that different inputs never share outputs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestpanel import spec
from harvestpanel.operators import anomaly, backtest, forecast, model, scenarios, series, stats
from harvestpanel.operators import features as feat
from harvestpanel.plans import releases as plans_releases
from harvestpanel.plans import scoring as plans_scoring
from harvestpanel.session import tag_for, work_path
from harvestpanel.sources import file_checks, names, panel_store, releases, season_files, snapshots
from harvestpanel.streaming import jobs as streams
from harvestpanel.sources.tables import (
    FORECAST_REQUESTS,
    PANEL,
    PREDICT_REQUESTS,
    SEASON_FILES,
    YIELD_CHECKS,
    read_table,
    stream_path,
    table_path,
)


def rebuilt_panel_path(spark: SparkSession, tables_dir: str) -> str:
    """Where a panel rebuilt from this folder's season files is published."""
    return work_path(spark, "rebuilt_panel", tag_for(tables_dir))


def panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved panel: the newest one rebuilt from season files, else the stored table."""
    return panel_store.read_panel(spark, table_path(tables_dir, PANEL), rebuilt_panel_path(spark, tables_dir))


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.build_feature_table(panel(spark, tables_dir))


def build_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-ready feature table of the saved panel."""
    return feature_table(spark, tables_dir)


def dataset_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row, district and year counts of the saved panel."""
    return stats.dataset_overview(panel(spark, tables_dir))


def dataset_overview_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel overview with an approximate district count."""
    return stats.dataset_overview_approx(panel(spark, tables_dir))


def distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted list of districts."""
    return stats.distinct_keys(panel(spark, tables_dir))


def recent_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 most recent feature rows."""
    return stats.recent_rows(feature_table(spark, tables_dir))


def key_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-district yield and production statistics."""
    return stats.key_stats(feature_table(spark, tables_dir))


def season_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per district and season statistics, rounded for display."""
    return stats.season_stats(feature_table(spark, tables_dir))


def key_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scenario defaults per district."""
    return stats.key_defaults(feature_table(spark, tables_dir))


def encode_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District codes by sorted position."""
    return feat.encode_keys(panel(spark, tables_dir))


def model_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirteen model inputs and two targets per feature row."""
    p = panel(spark, tables_dir)
    return feat.model_feature_matrix(feat.build_feature_table(p), feat.encode_keys(p))


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and scale of each model input."""
    return feat.standard_scale(model_feature_matrix(spark, tables_dir))


# ------------------------------------------------------------------ series


def linear_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Straight-line yield trend per series."""
    return series.linear_trend(feature_table(spark, tables_dir))


def quadratic_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quadratic yield trend per series with three or more distinct years."""
    return series.quadratic_trend(feature_table(spark, tables_dir))


def trend_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear or polynomial trend per series."""
    return series.trend_selection(feature_table(spark, tables_dir))


def series_variability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of yield, production and residual per series."""
    return series.series_variability(feature_table(spark, tables_dir))


def season_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season mean yield against the district's average of season means."""
    return series.season_effect(feature_table(spark, tables_dir))


def input_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly drift of sown areas and efficiency per series."""
    return series.input_trends(feature_table(spark, tables_dir))


def detrend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residual from the series line for every point."""
    return series.detrend(feature_table(spark, tables_dir))


def cycle_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean residual per phase of 3- to 7-row cycles."""
    return series.cycle_profile(feature_table(spark, tables_dir))


def step_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of year-to-year yield changes per series."""
    return series.step_volatility(feature_table(spark, tables_dir))


def autocorrelation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag-1 and lag-2 yield autocorrelation per series."""
    return series.autocorrelation(feature_table(spark, tables_dir))


def series_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything a forecast reads about each series, in one table."""
    return series.series_profile(feature_table(spark, tables_dir))


# ------------------------------------------------------------------ checks


def _checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, YIELD_CHECKS)


def relative_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative deviation of actual from expected yield and production."""
    return anomaly.relative_deviation(_checks(spark, tables_dir))


def anomaly_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threshold flag and kind of stray per check."""
    return anomaly.anomaly_classify(_checks(spark, tables_dir))


def historical_range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks whose yield leaves the district's historical range."""
    return anomaly.historical_range_check(_checks(spark, tables_dir), key_stats(spark, tables_dir))


def anomaly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full anomaly verdict per check."""
    return anomaly.anomaly_report(_checks(spark, tables_dir), key_stats(spark, tables_dir))


def anomaly_rate_by_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomaly counts by kind for every selectable threshold."""
    return anomaly.anomaly_rate_by_threshold(_checks(spark, tables_dir), key_stats(spark, tables_dir))


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the stored expected values against actual results."""
    return anomaly.regression_metrics(_checks(spark, tables_dir))


# ------------------------------------------------------------------ requests


def _predict_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scenarios.distinct_requests(read_table(spark, tables_dir, PREDICT_REQUESTS))


def request_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model inputs of each distinct prediction request."""
    return feat.request_features(_predict_requests(spark, tables_dir))


def key_code_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trained district code of each distinct request, -1 when unseen."""
    return feat.key_code_lookup(_predict_requests(spark, tables_dir), encode_keys(spark, tables_dir))


def scenario_from_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's areas completed from district history."""
    scen = scenarios.scenario_from_history(_predict_requests(spark, tables_dir), key_defaults(spark, tables_dir))
    return scen.select(*scenarios.SCENARIO_COLUMNS)


def scenario_fixed_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The setup check's fixed-rate scenario per district."""
    return scenarios.scenario_fixed_rates(key_defaults(spark, tables_dir))


# ------------------------------------------------------------------ models


def bundle_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the bundle trained from this folder's saved panel is kept."""
    return work_path(spark, "bundles", tag_for(tables_dir))


def trained_bundle(spark: SparkSession, tables_dir: str) -> model.Bundle:
    """The bundle trained on the saved panel, training and saving it when absent."""
    bundle, _ = model.load_or_train(feature_table(spark, tables_dir), bundle_path(spark, tables_dir))
    return bundle


def train_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train both models afresh, save the bundle and report hold-out metrics."""
    run = model.train(feature_table(spark, tables_dir))
    model.save_bundle(run.bundle, bundle_path(spark, tables_dir))
    return model.training_metrics(run)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reproducible 80/20 split of the training rows."""
    split = model.train_test_split(model_feature_matrix(spark, tables_dir))
    return split.select(spec.KEY, spec.SEASON, spec.YEAR, spec.AVG_YIELD, spec.PRODUCTION, "in_test")


def train_yield_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the forest on the current panel: its yield predictions on the held-out rows."""
    return model.held_out_predictions(feature_table(spark, tables_dir), spec.AVG_YIELD)


def train_production_gbt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the boosted trees on the current panel: their production predictions on the held-out rows."""
    return model.held_out_predictions(feature_table(spark, tables_dir), spec.PRODUCTION)


BATCH_COLUMNS = ["request_id", spec.KEY, spec.SEASON, spec.YEAR]


def batch_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both models' predictions for every distinct request."""
    return model.predict(trained_bundle(spark, tables_dir), _predict_requests(spark, tables_dir), BATCH_COLUMNS)


def scenario_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions after completing each request's areas from history."""
    return plans_scoring.scenario_predict(
        trained_bundle(spark, tables_dir), _predict_requests(spark, tables_dir), key_defaults(spark, tables_dir)
    )


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of each input in each trained model."""
    return model.feature_importance(trained_bundle(spark, tables_dir), spark)


def model_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of the bundle in memory and of its saved-and-reloaded copy."""
    bundle = trained_bundle(spark, tables_dir)
    copy_path = work_path(spark, "round_trip", tag_for(tables_dir))
    model.save_bundle(bundle, copy_path)
    reloaded = model.load_bundle(spark, copy_path, use_cache=False)
    requests = _predict_requests(spark, tables_dir)
    first = model.predict(bundle, requests, ["request_id"])
    second = model.predict(reloaded, requests, ["request_id"]).select(
        "request_id",
        F.col("predicted_yield").alias("reloaded_yield"),
        F.col("predicted_production").alias("reloaded_production"),
    )
    return first.join(second, "request_id")


def load_or_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reuse the saved bundle or train one; reports which and its training size."""
    bundle, source = model.load_or_train(feature_table(spark, tables_dir), bundle_path(spark, tables_dir))
    return spark.createDataFrame([(source, bundle.train_rows)], "source string, train_rows bigint")


def flag_actuals_against_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reported result judged against the models' expectation."""
    return plans_scoring.flag_actuals_against_model(
        trained_bundle(spark, tables_dir),
        _checks(spark, tables_dir),
        key_defaults(spark, tables_dir),
        key_stats(spark, tables_dir),
    )


# ------------------------------------------------------------------ forecasts


def _forecast_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FORECAST_REQUESTS)


def profile_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series profile of each forecast request, or cold-start values."""
    return forecast.profile_lookup(_forecast_requests(spark, tables_dir), feature_table(spark, tables_dir))


def forecast_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per forecast request and future year."""
    return forecast.forecast_horizon(_forecast_requests(spark, tables_dir))


def history_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history rows behind each forecast request."""
    return forecast.history_slice(_forecast_requests(spark, tables_dir), feature_table(spark, tables_dir))


def district_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yield and production of both seasons for every district that forecast requests name."""
    return forecast.district_history(_forecast_requests(spark, tables_dir), feature_table(spark, tables_dir))


def projected_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplied areas moved along their drift, without noise."""
    return forecast.projected_inputs(_forecast_requests(spark, tables_dir), feature_table(spark, tables_dir))


def forecast_adjustments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History-based yield adjustments per forecast step."""
    return forecast.forecast_adjustments(_forecast_requests(spark, tables_dir), feature_table(spark, tables_dir))


def forecast_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base-year prediction and band per forecast request."""
    return forecast.forecast_baseline(
        _forecast_requests(spark, tables_dir), feature_table(spark, tables_dir), trained_bundle(spark, tables_dir)
    )


def forecast_expected_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast with random terms at their mean."""
    return forecast.forecast_expected_path(
        _forecast_requests(spark, tables_dir), feature_table(spark, tables_dir), trained_bundle(spark, tables_dir)
    )


def forecast_from_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast of every request, with areas it leaves out completed from district history."""
    features = feature_table(spark, tables_dir)
    return forecast.forecast_from_history(
        _forecast_requests(spark, tables_dir), features, trained_bundle(spark, tables_dir), stats.key_defaults(features)
    )


def batch_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full forecast of every request over its horizon."""
    return forecast.batch_forecast(
        _forecast_requests(spark, tables_dir), feature_table(spark, tables_dir), trained_bundle(spark, tables_dir)
    )


def forecast_noise_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The random draws of every forecast step."""
    return forecast.forecast_noise(_forecast_requests(spark, tables_dir))


def forecast_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean change, range and spread of each forecast."""
    return forecast.forecast_summary(batch_forecast(spark, tables_dir))


def forecast_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display rows of each forecast."""
    return forecast.forecast_table(
        forecast_baseline(spark, tables_dir), batch_forecast(spark, tables_dir), _forecast_requests(spark, tables_dir)
    )


def forecast_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-step components of each forecast as rows."""
    return forecast.forecast_components(batch_forecast(spark, tables_dir))


def forecast_backtest(spark: SparkSession, tables_dir: str, cut: int = backtest.CUT) -> DataFrame:
    """Errors and band coverage, per year ahead, of forecasts replayed from the year ``cut``."""
    return backtest.forecast_backtest(panel(spark, tables_dir), cut)


def calibrated_forecast(spark: SparkSession, tables_dir: str, cut: int = backtest.CUT) -> DataFrame:
    """Forecast of every request with bands that would have held 95% of the yields in a replay from ``cut``."""
    factors = backtest.band_factors(backtest.replay(panel(spark, tables_dir), cut))
    return backtest.calibrated_forecast(forecast_from_history(spark, tables_dir), factors)


def national_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National production per season for the next five years, added up from district forecasts."""
    return backtest.national_outlook(panel(spark, tables_dir), trained_bundle(spark, tables_dir))


# ------------------------------------------------------------------ ingest


def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SEASON_FILES)


def ingest_outputs(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    """Where the ingest of this folder's landing table publishes its outputs."""
    base = work_path(spark, "ingest", tag_for(tables_dir))
    return {"panel": f"{base}/panel", "rejects": f"{base}/rejected_files", "report": f"{base}/file_report"}


def ingest_season_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the landing table into a published panel, with rejects and a per-file report."""
    out = ingest_outputs(spark, tables_dir)
    return panel_store.ingest(_landing(spark, tables_dir), out["panel"], out["rejects"], out["report"])


def file_period_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season and year named by each season file."""
    return season_files.file_period_tag(_landing(spark, tables_dir))


def rejected_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season files the ingest skips, with the reason."""
    return season_files.rejected_files(_landing(spark, tables_dir))


def ingest_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel rows contributed by each loaded file."""
    return season_files.ingest_file_report(_landing(spark, tables_dir))


def export_panel_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned panel written as CSV and read back."""
    panel_rows = season_files.panel_rows(_landing(spark, tables_dir))
    folder = work_path(spark, "export", tag_for(tables_dir), "panel_csv")
    panel_store.export_panel_csv(panel_rows, folder)
    return panel_store.read_panel_csv(spark, folder, panel_store.PANEL_TYPES)


def load_or_build_features(spark: SparkSession, tables_dir: str, refresh: bool = False) -> DataFrame:
    """Features of the saved panel, rebuilding it from season files when unreadable or asked to."""
    rebuilt = rebuilt_panel_path(spark, tables_dir)
    return panel_store.load_or_build_features(
        spark, table_path(tables_dir, PANEL), _landing(spark, tables_dir), refresh=refresh, rebuilt_path=rebuilt
    )


def ingest_season_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the season CSV files in a folder into a published panel that names each row's file, with rejects and a per-file report."""
    base = work_path(spark, "folder_ingest", tag_for(folder))
    landing = season_files.landing_from_folder(spark, folder)
    return panel_store.ingest(landing, f"{base}/panel", f"{base}/rejected_files", f"{base}/file_report", (*spec.INGEST_COLUMNS, "file_name"))


def repair_district_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved panel's district lines with misspelt and starred names rejoined."""
    return names.repair_district_names(panel(spark, tables_dir))


def season_panel_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, non-numeric and derived figures per season file and district."""
    return file_checks.cell_issues(_landing(spark, tables_dir))


def reconcile_file_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each season file's printed totals beside the sums of its district lines."""
    return file_checks.total_line_gaps(_landing(spark, tables_dir))


def current_season_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published panel with one row per district, season and year, from the file that landed last."""
    path = work_path(spark, "current_panel", tag_for(tables_dir))
    return panel_store.save_panel(releases.current_panel(_landing(spark, tables_dir)), path)


def panel_release_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures that differ between the saved panel and what the season files hold now."""
    return releases.panel_changes(panel(spark, tables_dir), releases.current_panel(_landing(spark, tables_dir)))


def contradictory_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District lines whose own figures contradict each other."""
    return releases.contradictory_figures(releases.current_panel(_landing(spark, tables_dir)))


def production_change_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each year's change in national production came from area and how much from yield."""
    return releases.production_change_causes(releases.current_panel(_landing(spark, tables_dir)))


def refresh_release(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Saved panel, models and outlook under ``path`` brought up to date; by default a new folder."""
    return plans_releases.refresh_release(_landing(spark, tables_dir), path or work_path(spark, "releases", uuid.uuid4().hex))


def setup_train_and_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest, publish, train, save and run the fixed-rate check for every district."""
    base = work_path(spark, "setup", tag_for(tables_dir))
    return plans_scoring.setup_train_and_check(
        spark,
        _landing(spark, tables_dir),
        f"{base}/panel",
        f"{base}/rejected_files",
        f"{base}/file_report",
        f"{base}/bundle",
    )


# ------------------------------------------------------------------ streams


def _stream_base(spark: SparkSession, tables_dir: str, name: str) -> str:
    return work_path(spark, "streams", name, tag_for(tables_dir))


def stream_ingest_season_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the landing table as a stream and return the resulting panel table."""
    base = _stream_base(spark, tables_dir, "season_files")
    landing = streams.season_file_stream(spark, stream_path(tables_dir, SEASON_FILES))
    query = streams.ingest_stream(
        landing, f"{base}/panel", f"{base}/rejected_files", f"{base}/file_report", f"{base}/checkpoint"
    )
    streams.run_to_end(query)
    return spark.read.parquet(f"{base}/panel")


def stream_series_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow the landing table as a stream and return the statistics of every district and season."""
    base = _stream_base(spark, tables_dir, "series_stats")
    landing = streams.season_file_stream(spark, stream_path(tables_dir, SEASON_FILES))
    streams.run_to_end(streams.series_stats_stream(landing, f"{base}/stats", f"{base}/checkpoint"))
    return snapshots.read_published(spark, f"{base}/stats")


def stream_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score prediction requests as a stream and return the scored table."""
    base = _stream_base(spark, tables_dir, "requests")
    schema = read_table(spark, tables_dir, PREDICT_REQUESTS).schema
    requests = streams.table_stream(spark, stream_path(tables_dir, PREDICT_REQUESTS), schema)
    query = streams.score_stream(requests, trained_bundle(spark, tables_dir), f"{base}/scores", f"{base}/checkpoint")
    streams.run_to_end(query)
    return spark.read.parquet(f"{base}/scores")


def stream_flag_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge checks as a stream and return the verdict table."""
    base = _stream_base(spark, tables_dir, "checks")
    schema = read_table(spark, tables_dir, YIELD_CHECKS).schema
    checks = streams.table_stream(spark, stream_path(tables_dir, YIELD_CHECKS), schema)
    stats_table = streams.frozen_key_stats(key_stats(spark, tables_dir), f"{base}/key_stats")
    query = streams.check_stream(checks, stats_table, f"{base}/verdicts", f"{base}/checkpoint")
    streams.run_to_end(query)
    return spark.read.parquet(f"{base}/verdicts")
