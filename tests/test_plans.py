"""Plan shape: no Python evaluation, pruned scans, and numbering that splits a hot group."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from harvestpanel.functions.positions import ordered_position
from harvestpanel.operators import model
from harvestpanel.plans import jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "name",
    ["key_stats", "series_profile", "anomaly_report", "scenario_from_history", "forecast_adjustments", "ingest_file_report"],
)
def test_no_python_evaluation(spark, sf_small, name):
    text = plan_text(getattr(jobs, name)(spark, sf_small))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_summary_scan_reads_only_needed_columns(spark, sf_small):
    spark.catalog.clearCache()  # other tests cache the same tables
    text = plan_text(jobs.key_stats(spark, sf_small))
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read and all("Major_Schemes_Sown" not in line for line in read)
    assert any("Average_Yield" in line and "Total_Production" in line for line in read)


def test_check_filters_reach_the_scan(spark, sf_small):
    spark.catalog.clearCache()
    checks = jobs.anomaly_report(spark, sf_small).filter(F.col("check_id") == 1)
    assert "PushedFilters: [IsNotNull(check_id), EqualTo(check_id,1)]" in plan_text(checks)


def test_hot_group_positions_span_tasks(spark):
    # Keep the shuffle partitions apart so the spread of the hot group is visible.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        _check_hot_group(spark)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def _check_hot_group(spark):
    rows = spark.range(0, 60000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 97).cast("string")).alias("g"),
        ((F.col("id") * 7919) % 1000).alias("v"),
    )
    numbered = ordered_position(rows, ["g"], ["v"])
    check = numbered.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"), F.min("position").alias("lo"), F.max("position").alias("hi"),
        F.count_distinct("position").alias("d"),
    )
    assert check.filter("lo != 0 OR hi != n - 1 OR d != n").count() == 0
    hot_tasks = numbered.filter("g = 'hot'").select(F.spark_partition_id().alias("p")).distinct().count()
    assert hot_tasks > 1


def test_identical_rows_get_distinct_positions(spark):
    rows = spark.createDataFrame([("a", 1.0)] * 500 + [("b", 2.0)] * 3, "g string, v double")
    numbered = ordered_position(rows, ["g"], ["v"])
    assert numbered.filter("g = 'a'").select("position").distinct().count() == 500


def test_scoring_without_a_bundle_fails(spark, sf_small):
    with pytest.raises(ValueError):
        model.predict(None, spark.range(1), ["id"])
