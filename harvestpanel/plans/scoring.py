"""Scoring plans that combine scenarios, models and anomaly verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestpanel import spec
from harvestpanel.operators import anomaly, model, scenarios, stats
from harvestpanel.operators.features import build_feature_table
from harvestpanel.sources import panel_store

SCENARIO_PREDICT_COLUMNS = (
    "request_id",
    spec.KEY,
    spec.SEASON,
    spec.YEAR,
    "predicted_yield",
    "predicted_production",
    "total_sown",
    "total_harvested",
)


def scenario_predict(bundle: model.Bundle, requests: DataFrame, defaults: DataFrame) -> DataFrame:
    """Score each request after completing its areas from district history.

    The scenario's three sown areas, three harvested areas and two totals
    replace the request's own area columns before scoring.
    """
    scen = scenarios.scenario_from_history(requests, defaults)
    completed = scen.select(
        "request_id",
        spec.KEY,
        spec.SEASON,
        spec.YEAR,
        "total_sown",
        "total_harvested",
        *[col.alias(area) for area, col in scenarios.scenario_areas(scen).items()],
    )
    scored = model.predict(bundle, completed, ["request_id", spec.KEY, spec.SEASON, spec.YEAR, "total_sown", "total_harvested"])
    return scored.select(*SCENARIO_PREDICT_COLUMNS)


FLAG_COLUMNS = ("check_id", "predicted_yield", "predicted_production", "is_anomaly", "anomaly_type")


def flag_actuals_against_model(
    bundle: model.Bundle,
    checks: DataFrame,
    defaults: DataFrame,
    key_stats: DataFrame,
    threshold: float = spec.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Judge each check against the models' expectation for its district, season and year.

    Each check becomes a request with no areas, completed from history and
    scored; the verdict then uses those predictions as the expected values.
    """
    as_requests = checks.select(
        F.col("check_id").alias("request_id"),
        spec.KEY,
        spec.SEASON,
        spec.YEAR,
        *[F.lit(None).cast("double").alias(a) for a in spec.AREAS],
    )
    expected = scenario_predict(bundle, as_requests, defaults).select(
        F.col("request_id").alias("check_id"), "predicted_yield", "predicted_production"
    )
    judged_input = checks.drop("predicted_yield", "predicted_production").join(expected, "check_id")
    return anomaly.anomaly_verdicts(judged_input, key_stats, threshold).select(*FLAG_COLUMNS)


SETUP_COLUMNS = (
    spec.KEY,
    "predicted_yield",
    "predicted_production",
    "yield_deviation",
    "production_deviation",
    "is_anomaly",
    "anomaly_type",
)
SETUP_ACTUAL_SHARE = 0.7


def setup_train_and_check(
    spark: SparkSession,
    landing: DataFrame,
    panel_path: str,
    rejects_path: str,
    report_path: str,
    bundle_path: str,
    config: model.TrainConfig = model.TrainConfig(),
) -> DataFrame:
    """Set the system up from raw files and check it end to end.

    Ingests the landing table and publishes the panel with its reject list and
    per-file report, trains both models on the panel's features and saves the
    bundle, then scores each district's fixed-rate scenario and judges actual
    values of 0.7 times the predictions against them.
    """
    panel = panel_store.ingest(landing, panel_path, rejects_path, report_path).select(*spec.PANEL_COLUMNS)
    features = build_feature_table(panel)
    run = model.train(features, config)
    model.save_bundle(run.bundle, bundle_path)
    defaults = stats.key_defaults(features)
    scenario = scenarios.scenario_fixed_rates(defaults)
    rows = scenario.select(
        F.col(spec.KEY).alias("request_id"),
        spec.KEY,
        spec.SEASON,
        spec.YEAR,
        *[F.col(a).cast("double").alias(a) for a in spec.AREAS],
    )
    scored = model.predict(run.bundle, rows, ["request_id", spec.KEY])
    checks = scored.select(
        F.col(spec.KEY).alias("check_id"),
        spec.KEY,
        (F.col("predicted_yield") * F.lit(SETUP_ACTUAL_SHARE)).alias("actual_yield"),
        (F.col("predicted_production") * F.lit(SETUP_ACTUAL_SHARE)).alias("actual_production"),
        "predicted_yield",
        "predicted_production",
    )
    verdicts = anomaly.anomaly_verdicts(checks, run.bundle.key_stats)
    return verdicts.select(*SETUP_COLUMNS)
