"""Judging actual results against expected ones.

A check is flagged when its yield or production strays from the expected value
by more than a relative threshold, or when its yield leaves the district's
historical range.  All verdicts are column expressions over the checks table;
the historical range comes from a per-district aggregate joined on the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestpanel import spec
from harvestpanel.operators.features import request_key

LOW_YIELD, HIGH_YIELD = "Low Yield", "High Yield"
LOW_PRODUCTION, HIGH_PRODUCTION = "Low Production", "High Production"
NORMAL = "Normal"


def deviation(actual: Column, expected: Column) -> Column:
    """``|actual - expected| / expected`` when expected is above 0, else 0."""
    return F.when(expected > 0, F.abs(actual - expected) / expected).otherwise(F.lit(0.0))


def with_deviations(checks: DataFrame) -> DataFrame:
    return checks.withColumns(
        {
            "yield_deviation": deviation(F.col("actual_yield"), F.col("predicted_yield")),
            "production_deviation": deviation(F.col("actual_production"), F.col("predicted_production")),
        }
    )


def relative_deviation(checks: DataFrame) -> DataFrame:
    """Relative distance of actual yield and production from their expected values."""
    return with_deviations(checks).select("check_id", "yield_deviation", "production_deviation")


def _classified(checks: DataFrame, threshold: float | Column) -> DataFrame:
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    flagged = F.coalesce(F.col("yield_deviation") > t, F.lit(False)) | F.coalesce(
        F.col("production_deviation") > t, F.lit(False)
    )
    low, high = F.lit(1.0) - t, F.lit(1.0) + t
    kind = (
        F.when(F.col("actual_yield") < F.col("predicted_yield") * low, LOW_YIELD)
        .when(F.col("actual_yield") > F.col("predicted_yield") * high, HIGH_YIELD)
        .when(F.col("actual_production") < F.col("predicted_production") * low, LOW_PRODUCTION)
        .when(F.col("actual_production") > F.col("predicted_production") * high, HIGH_PRODUCTION)
        .otherwise(NORMAL)
    )
    return with_deviations(checks).withColumns(
        {"flagged": flagged, "anomaly_type": F.when(flagged, kind).otherwise(NORMAL)}
    )


def anomaly_classify(checks: DataFrame, threshold: float = spec.DEFAULT_THRESHOLD) -> DataFrame:
    """Flag checks whose deviation exceeds the threshold and name the first kind of stray."""
    return _classified(checks, threshold).select("check_id", "flagged", "anomaly_type")


def _with_range(checks: DataFrame, key_stats: DataFrame) -> DataFrame:
    ranges = key_stats.select(
        F.col(spec.KEY).alias("_range_key"), F.col("yield_min"), F.col("yield_max")
    )
    keyed = checks.withColumn("District_key", request_key(F.col(spec.KEY)))
    joined = keyed.join(ranges, keyed["District_key"] == ranges["_range_key"], "left").drop("_range_key")
    outside = (F.col("actual_yield") < F.col("yield_min")) | (F.col("actual_yield") > F.col("yield_max"))
    return joined.withColumn("outside_range", F.coalesce(outside, F.lit(False)))


def historical_range_check(checks: DataFrame, key_stats: DataFrame) -> DataFrame:
    """Flag actual yields strictly outside the district's historical minimum and maximum."""
    return _with_range(checks, key_stats).select(
        "check_id", "District_key", "yield_min", "yield_max", "outside_range"
    )


def _percent(col: Column) -> Column:
    # Rounded before formatting so the text does not depend on the engine's
    # rounding of halves.
    return F.format_string("%.1f%%", F.round(col * 100.0, 1))


def _message(threshold: Column) -> Column:
    direction = {
        LOW_YIELD: ("yield", "below", "yield_deviation", "predicted_yield"),
        HIGH_YIELD: ("yield", "above", "yield_deviation", "predicted_yield"),
        LOW_PRODUCTION: ("production", "below", "production_deviation", "predicted_production"),
        HIGH_PRODUCTION: ("production", "above", "production_deviation", "predicted_production"),
    }
    stray = F.lit(None).cast("string")
    for kind, (what, side, dev, expected) in direction.items():
        text = F.concat(
            F.lit(f"Actual {what} is "),
            _percent(F.col(dev)),
            F.lit(f" {side} the expected "),
            F.format_number(F.col(expected), 0),
        )
        stray = F.when(F.col("anomaly_type") == kind, text).otherwise(stray)
    unusual = F.when(
        F.col("flagged") & (F.col("anomaly_type") == NORMAL),
        F.concat(F.lit("Deviation above "), _percent(threshold), F.lit(" at the band edge")),
    )
    breach = F.when(
        F.col("outside_range"),
        F.concat(
            F.lit("actual yield "),
            F.format_number(F.col("actual_yield"), 0),
            F.lit(" is outside the historical range "),
            F.format_number(F.col("yield_min"), 0),
            F.lit(" to "),
            F.format_number(F.col("yield_max"), 0),
        ),
    )
    parts = F.concat_ws("; ", F.coalesce(stray, unusual), breach)
    return F.when(parts == "", F.lit("Within the expected band and the historical range")).otherwise(parts)


REPORT_COLUMNS = (
    "check_id",
    "is_anomaly",
    "anomaly_type",
    "yield_deviation",
    "production_deviation",
    "outside_range",
    "message",
)


def anomaly_verdicts(checks: DataFrame, key_stats: DataFrame, threshold: float = spec.DEFAULT_THRESHOLD) -> DataFrame:
    """All verdict columns next to the check's own columns."""
    t = F.lit(float(threshold))
    judged = _with_range(_classified(checks, t), key_stats)
    return judged.withColumns(
        {"is_anomaly": F.col("flagged") | F.col("outside_range"), "message": _message(t)}
    )


def anomaly_report(checks: DataFrame, key_stats: DataFrame, threshold: float = spec.DEFAULT_THRESHOLD) -> DataFrame:
    """Flag, kind, both deviations, range breach and a readable message per check."""
    return anomaly_verdicts(checks, key_stats, threshold).select(*REPORT_COLUMNS)


def anomaly_rate_by_threshold(
    checks: DataFrame, key_stats: DataFrame, thresholds=spec.THRESHOLD_CHOICES
) -> DataFrame:
    """Anomalies by kind for each selectable threshold, with their share of all checks.

    Each check is judged once per threshold in the same task and counted at
    once, so the nine-fold expansion never leaves the task before the partial
    aggregate.
    """
    ranged = _with_range(with_deviations(checks), key_stats)
    per_threshold = ranged.withColumn(
        "threshold", F.explode(F.array(*[F.lit(float(t)) for t in thresholds]))
    )
    judged = _classified(per_threshold.drop("yield_deviation", "production_deviation"), F.col("threshold"))
    bucket = F.when(F.col("flagged") | F.col("outside_range"), F.col("anomaly_type"))
    counts = judged.groupBy("threshold", bucket.alias("anomaly_type")).agg(F.count(F.lit(1)).alias("anomalies"))
    # Nine thresholds by at most six buckets reach this window.
    total = F.sum("anomalies").over(Window.partitionBy("threshold"))
    return (
        counts.withColumn("share", F.col("anomalies") / total)
        .filter(F.col("anomaly_type").isNotNull())
        .select("threshold", "anomaly_type", F.col("anomalies").cast("long"), "share")
    )


def regression_metrics(scored: DataFrame) -> DataFrame:
    """MAE, RMSE and R squared of stored predictions, per target.

    ``scored`` holds ``actual_yield, predicted_yield, actual_production,
    predicted_production``; each target uses the rows where both of its values
    are present.  A target without such rows has n = 0 and no figures.
    """
    pairs = scored.select(
        F.explode(
            F.array(
                F.struct(F.lit("yield").alias("target"), F.col("actual_yield").alias("a"), F.col("predicted_yield").alias("p")),
                F.struct(
                    F.lit("production").alias("target"),
                    F.col("actual_production").alias("a"),
                    F.col("predicted_production").alias("p"),
                ),
            )
        ).alias("pair")
    ).select("pair.*")
    # A row without values for each target, so that an empty table has both targets too.
    pairs = pairs.unionByName(scored.sparkSession.createDataFrame([(t, None, None) for t in spec.TARGET_NAMES.values()], "target string, a double, p double"))
    complete = F.col("a").isNotNull() & F.col("p").isNotNull()
    return metrics_of(pairs.select("target", *[F.when(complete, F.col(c)).alias(c) for c in ("a", "p")]), "target", "a", "p")


def metrics_of(pairs: DataFrame, group: str, actual: str, predicted: str) -> DataFrame:
    """Row count, MAE, RMSE and R squared = 1 - SSE / SST per group, in one aggregate."""
    err = F.col(actual) - F.col(predicted)
    agg = pairs.groupBy(group).agg(
        F.count(err).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("sse"),
        F.var_pop(actual).alias("var_a"),
    )
    r2 = F.when(F.col("var_a") > 0, F.lit(1.0) - F.col("sse") / (F.col("var_a") * F.col("n")))
    return agg.select(group, "n", "mae", F.sqrt("mse").alias("rmse"), r2.alias("r2"))
