"""Published outputs, the saved panel, CSV export, and streams that are stopped and restarted."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from harvestpanel import spec
from harvestpanel.operators import anomaly, model, stats
from harvestpanel.operators import features as feat
from harvestpanel.sources import panel_store, season_files, snapshots
from harvestpanel.sources.tables import read_table
from harvestpanel.streaming import jobs as streams
from tests.compare import diff


def fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"{prefix}-")


def same_rows(left, right):
    missing, extra = diff([tuple(r) for r in left.collect()], [tuple(r) for r in right.select(*left.columns).collect()])
    assert not missing and not extra, (missing, extra)


def test_failed_publish_keeps_previous_version(spark):
    base = fresh("table") + "/t"
    snapshots.publish_table(spark.range(3), base)
    # A second write that never reached its commit, as after a crash.
    version, folder, _ = snapshots.new_version(base)
    spark.range(100).write.parquet(f"{folder}/data")
    assert snapshots.read_published(spark, base).count() == 3
    snapshots.publish_table(spark.range(5), base)
    assert snapshots.read_published(spark, base).count() == 5


def test_load_or_build_features(spark, sf_small):
    landing = read_table(spark, sf_small, "season_files")
    saved = f"{sf_small}/crop_panel.parquet"
    kept = panel_store.load_or_build_features(spark, saved, landing)
    assert kept.count() == read_table(spark, sf_small, "crop_panel").count()

    target = fresh("panel") + "/panel"
    built = panel_store.load_or_build_features(spark, target, landing)
    expected = season_files.panel_rows(landing).count()
    assert built.count() == expected
    assert built.columns == list(spec.FEATURE_TABLE_COLUMNS)
    again = panel_store.load_or_build_features(spark, target, landing)
    assert again.count() == expected
    rebuilt = panel_store.load_or_build_features(spark, target, landing, refresh=True)
    assert rebuilt.count() == expected
    published = panel_store.read_panel(spark, target)
    assert published.columns == list(spec.PANEL_COLUMNS)


def test_unreadable_panel_is_rebuilt(spark, sf_small):
    landing = read_table(spark, sf_small, "season_files")
    broken = fresh("broken") + "/panel"
    spark.range(2).write.parquet(broken)  # wrong columns
    built = panel_store.load_or_build_features(spark, broken, landing)
    assert built.count() == season_files.panel_rows(landing).count()


def test_csv_export_round_trip(spark, odd_dir):
    panel = season_files.panel_rows(read_table(spark, odd_dir, "season_files"))
    folder = fresh("csv") + "/out"
    panel_store.export_panel_csv(panel, folder)
    latest = panel_store.export_panel_csv(panel, folder)  # replaces for readers, never appends
    back = panel_store.read_panel_csv(spark, folder, panel_store.PANEL_TYPES)
    assert back.count() == panel.count()
    same_rows(panel, back)
    text = spark.read.text(latest)
    assert text.filter(F.col("value").startswith("District,")).count() >= 1
    assert text.filter(F.col("value").rlike("[0-9]E[0-9-]")).count() == 0


def test_ingest_fails_without_accepted_files(spark):
    landing = spark.createDataFrame([("notes.csv", None, 0, bytearray())], season_files.LANDING_SCHEMA)
    base = fresh("ingest")
    with pytest.raises(ValueError):
        panel_store.ingest(landing, f"{base}/p", f"{base}/r", f"{base}/f")


def split_into_files(df, folder: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` Parquet files in stored order, returning the file paths."""
    numbered = df.coalesce(1).withColumn("_n", F.monotonically_increasing_id())
    total = numbered.count()
    paths = []
    for i in range(parts):
        lo, hi = total * i // parts, total * (i + 1) // parts
        chunk = numbered.filter((F.col("_n") >= lo) & (F.col("_n") < hi)).drop("_n")
        out = f"{folder}/_chunk{i}"
        chunk.coalesce(1).write.parquet(out)
        name = next(f for f in os.listdir(out) if f.endswith(".parquet"))
        paths.append((f"{out}/{name}", f"{folder}/part-{i:03d}.parquet"))
    return paths


def land(paths, which):
    for src, dst in [paths[i] for i in which]:
        os.link(src, dst)


def test_ingest_stream_survives_restart(spark, sf_small):
    landing = read_table(spark, sf_small, "season_files")
    source, out = fresh("landing"), fresh("stream")
    paths = split_into_files(landing, source, 4)
    tables = [f"{out}/panel", f"{out}/rejects", f"{out}/report", f"{out}/checkpoint"]
    land(paths, [0, 1])
    streams.run_to_end(streams.ingest_stream(streams.season_file_stream(spark, source, files_per_batch=1), *tables))
    land(paths, [2, 3])
    streams.run_to_end(streams.ingest_stream(streams.season_file_stream(spark, source, files_per_batch=1), *tables))
    streams.run_to_end(streams.ingest_stream(streams.season_file_stream(spark, source, files_per_batch=1), *tables))
    result = spark.read.parquet(f"{out}/panel")
    same_rows(season_files.panel_rows(landing), result)
    rejects = spark.read.parquet(f"{out}/rejects")
    same_rows(season_files.rejected_files(landing), rejects)


def test_score_stream_survives_restart_and_drops_repeats(spark, sf_small):
    features = feat.build_feature_table(read_table(spark, sf_small, "crop_panel"))
    bundle = model.train(features, model.TrainConfig(forest_trees=4, boost_rounds=2)).bundle
    requests = read_table(spark, sf_small, "predict_requests")
    # Send the first rows again at the end.
    resent = requests.unionByName(requests.limit(20))
    source, out = fresh("requests"), fresh("scores")
    paths = split_into_files(resent, source, 4)
    schema = requests.schema
    land(paths, [0, 1])
    streams.run_to_end(streams.score_stream(streams.table_stream(spark, source, schema, files_per_batch=1), bundle, f"{out}/t", f"{out}/c"))
    land(paths, [2, 3])
    streams.run_to_end(streams.score_stream(streams.table_stream(spark, source, schema, files_per_batch=1), bundle, f"{out}/t", f"{out}/c"))
    scored = spark.read.parquet(f"{out}/t")
    expected = model.predict(bundle, requests.dropDuplicates(["request_id"]), ["request_id", spec.KEY, spec.SEASON, spec.YEAR])
    assert scored.count() == expected.count()
    same_rows(expected, scored)


def test_check_stream_survives_restart(spark, sf_small):
    checks = read_table(spark, sf_small, "yield_checks")
    key_stats = stats.key_stats(feat.build_feature_table(read_table(spark, sf_small, "crop_panel")))
    source, out = fresh("checks"), fresh("verdicts")
    paths = split_into_files(checks, source, 3)
    frozen = streams.frozen_key_stats(key_stats, f"{out}/stats")
    land(paths, [0])
    streams.run_to_end(streams.check_stream(streams.table_stream(spark, source, checks.schema), frozen, f"{out}/t", f"{out}/c"))
    land(paths, [1, 2])
    streams.run_to_end(streams.check_stream(streams.table_stream(spark, source, checks.schema), frozen, f"{out}/t", f"{out}/c"))
    same_rows(anomaly.anomaly_report(checks, key_stats), spark.read.parquet(f"{out}/t"))
