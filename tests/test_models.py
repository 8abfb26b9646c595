"""Model invariants: split, training, scoring, importances and the saved bundle."""

from __future__ import annotations

import os
import tempfile
from types import SimpleNamespace

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from harvestpanel import spec
from harvestpanel.operators import features as feat
from harvestpanel.operators import model
from harvestpanel.sources.tables import read_table

SMALL = model.TrainConfig(forest_trees=8, boost_rounds=4)


@pytest.fixture(scope="module")
def feature_rows(spark, sf_small):
    return feat.build_feature_table(read_table(spark, sf_small, "crop_panel")).cache()


@pytest.fixture(scope="module")
def run(feature_rows):
    return model.train(feature_rows, SMALL)


def test_split_is_about_a_fifth_and_stable_under_repartitioning(feature_rows):
    matrix = feat.model_feature_matrix(feature_rows, feat.encode_keys(feature_rows))
    first = model.train_test_split(matrix)
    share = first.agg(F.avg(F.col("in_test").cast("double"))).first()[0]
    assert abs(share - 0.2) < 0.03
    second = model.train_test_split(matrix.repartition(3))
    key = [*matrix.columns]
    a = first.groupBy(*key, "in_test").count()
    b = second.groupBy(*key, "in_test").count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_copies_are_split_independently(spark):
    rows = spark.createDataFrame([(1.0,)] * 2000, "x double")
    share = model.train_test_split(rows).agg(F.avg(F.col("in_test").cast("double"))).first()[0]
    assert 0.15 < share < 0.25


def test_models_beat_the_mean(run):
    metrics = {r.target: r for r in model.training_metrics(run).collect()}
    assert metrics["yield"].r2 > 0 and metrics["production"].r2 > 0
    total = metrics["yield"].train_rows + metrics["yield"].test_rows
    assert total == run.split.count()


def test_forest_predictions_stay_within_training_range(run):
    preds = run.test_predictions()
    lo, hi = run.split.filter(~F.col("in_test")).agg(F.min(spec.AVG_YIELD), F.max(spec.AVG_YIELD)).first()
    bounds = preds.agg(F.min("pred_yield"), F.max("pred_yield")).first()
    assert lo - 1e-6 <= bounds[0] and bounds[1] <= hi + 1e-6


def test_importances_sum_to_one(run, spark):
    rows = model.feature_importance(run.bundle, spark).collect()
    assert len(rows) == 26
    for name in ("yield", "production"):
        total = sum(r.importance for r in rows if r.model == name)
        assert abs(total - 1.0) < 1e-9
    assert all(r.importance >= 0 for r in rows)
    assert model.feature_importance(None, spark).count() == 0


def test_scoring_floors_at_zero_and_scores_unknown_districts(run, spark):
    requests = spark.createDataFrame(
        [(1, "nowhere at all", "Yala", 2030, None, None, None, None, None, None, None, None),
         (2, "NOWHERE AT ALL", "Yala", 2030, None, None, None, None, None, None, None, None),
         (3, "x", "Maha", 2020, -500.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)],
        "request_id long, District string, Season string, Year int, "
        + ", ".join(f"{a} double" for a in spec.AREAS),
    )
    scored = {r.request_id: r for r in model.predict(run.bundle, requests, ["request_id"]).collect()}
    assert len(scored) == 3
    assert all(r.predicted_yield >= 0 and r.predicted_production >= 0 for r in scored.values())
    assert scored[1].predicted_yield == scored[2].predicted_yield
    codes = feat.key_code_lookup(requests, run.bundle.codes).collect()
    assert {r.District_Encoded for r in codes} == {-1}


def test_round_trip_scores_identically(run, spark, sf_mid):
    path = tempfile.mkdtemp(prefix="bundle-", dir=os.environ.get("TMPDIR", "/tmp"))
    model.save_bundle(run.bundle, path)
    loaded = model.load_bundle(spark, path, use_cache=False)
    requests = read_table(spark, sf_mid, "predict_requests").dropDuplicates(["request_id"])
    a = model.predict(run.bundle, requests, ["request_id"])
    b = model.predict(loaded, requests, ["request_id"]).select(
        "request_id", F.col("predicted_yield").alias("y2"), F.col("predicted_production").alias("p2")
    )
    joined = a.join(b, "request_id")
    assert joined.count() == requests.count()
    assert joined.filter((F.col("predicted_yield") != F.col("y2")) | (F.col("predicted_production") != F.col("p2"))).count() == 0
    assert loaded.train_rows == run.bundle.train_rows


def test_saving_nothing_and_loading_nowhere_fail(spark):
    with pytest.raises(ValueError):
        model.save_bundle(None, "/tmp/unused")
    with pytest.raises(FileNotFoundError):
        model.load_bundle(spark, tempfile.mkdtemp(prefix="empty-") + "/missing")


def test_incomplete_version_is_ignored(run, spark):
    path = tempfile.mkdtemp(prefix="bundle-")
    model.save_bundle(run.bundle, path)
    # A version folder without its manifest, as left by a failed save.
    run.bundle.codes.write.parquet(f"{path}/v9999999999999-deadbeef/codes")
    loaded = model.load_bundle(spark, path, use_cache=False)
    assert loaded.train_rows == run.bundle.train_rows


def test_load_or_train_reuses(feature_rows):
    path = tempfile.mkdtemp(prefix="bundle-") + "/b"
    first, source = model.load_or_train(feature_rows, path, SMALL)
    assert source == "trained"
    second, source = model.load_or_train(feature_rows, path, SMALL)
    assert source == "loaded" and second.train_rows == first.train_rows


def test_one_model_alone_is_fitted_on_bounded_partitions(feature_rows, monkeypatch):
    parts, forest = [], model._forest(SMALL)
    monkeypatch.setattr(model, "ROWS_PER_FIT_PARTITION", feature_rows.count() // 20)
    monkeypatch.setattr(model, "_forest", lambda _: SimpleNamespace(fit=lambda rows: parts.append(rows.rdd.getNumPartitions()) or forest.fit(rows)))
    assert model.held_out_predictions(feature_rows, spec.AVG_YIELD, SMALL).count() > 0
    assert parts[0] >= 20


def test_training_rows_fill_every_core_equally():
    assert model.fit_partitions(10, 12) == 12
    assert model.fit_partitions(39 * model.ROWS_PER_FIT_PARTITION, 12) == 48


def test_training_rows_of_one_leaf_lie_together(spark):
    rows = spark.range(4000).select(
        F.col("id").alias("n"), (F.col("id") % 4 * 100).cast("double").alias(spec.AVG_YIELD), F.lit(False).alias("in_test")
    )
    assembled = VectorAssembler(inputCols=[spec.AVG_YIELD], outputCol="features").transform(rows)
    kept = model._fit_rows(assembled, 4000, SMALL)
    runs = kept.select(spec.AVG_YIELD).rdd.glom().map(lambda part: sum(a != b for a, b in zip(part, part[1:]))).collect()
    assert kept.count() == 4000 and max(runs) <= 3
    kept.unpersist()
